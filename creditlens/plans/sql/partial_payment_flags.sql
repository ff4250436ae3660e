-- Which of the last six months show a partial payment on any open account, per loan and individual.
WITH {bureau_parse}
SELECT loan_id, cbs_individual_id_number,
       max(CASE WHEN substr(full_payment_l6m, 1, 1) = 'n' THEN 1 ELSE 0 END) AS month6_pp,
       max(CASE WHEN substr(full_payment_l6m, 2, 1) = 'n' THEN 1 ELSE 0 END) AS month5_pp,
       max(CASE WHEN substr(full_payment_l6m, 3, 1) = 'n' THEN 1 ELSE 0 END) AS month4_pp,
       max(CASE WHEN substr(full_payment_l6m, 4, 1) = 'n' THEN 1 ELSE 0 END) AS month3_pp,
       max(CASE WHEN substr(full_payment_l6m, 5, 1) = 'n' THEN 1 ELSE 0 END) AS month2_pp,
       max(CASE WHEN substr(full_payment_l6m, 6, 1) = 'n' THEN 1 ELSE 0 END) AS month1_pp,
       month6_pp + month5_pp + month4_pp + month3_pp + month2_pp + month1_pp AS partial_payment_count_l6m
FROM loan_accounts GROUP BY ALL
