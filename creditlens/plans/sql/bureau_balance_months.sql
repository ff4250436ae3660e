-- Cleaned monthly unsecured balances numbered oldest first per loan and individual, with window flags.
WITH {bureau_parse}
SELECT loan_id, cbs_individual_id_number, "order", month, balance,
       "order" BETWEEN 0 AND 5 AS in_l6m, "order" BETWEEN 0 AND 2 AS in_f3m, "order" BETWEEN 3 AND 5 AS in_l3m
FROM loan_balances
