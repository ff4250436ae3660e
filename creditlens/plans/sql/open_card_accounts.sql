-- Open accounts and open unsecured credit-card accounts per loan and individual.
WITH {bureau_parse}
SELECT loan_id, cbs_individual_id_number, count(*) AS open_accounts, CAST(sum(cc_ind) AS BIGINT) AS card_accounts
FROM loan_accounts GROUP BY ALL
