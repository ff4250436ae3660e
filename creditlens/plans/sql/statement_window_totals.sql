-- Six-month SGD deposit and withdrawal totals and number of dates in the window per base loan.
WITH {base}, {rollup},
w AS (
    SELECT loan_code, CAST(coalesce(sum(deposit_sgd), 0) AS DOUBLE) AS deposit_sgd_sum_l6m,
           CAST(coalesce(sum(withdrawal_sgd), 0) AS DOUBLE) AS withdrawal_sgd_sum_l6m, count(*) AS dates_l6m
    FROM lagged WHERE lag BETWEEN 1 AND 6 GROUP BY loan_code
)
SELECT b.loan_code, w.deposit_sgd_sum_l6m, w.withdrawal_sgd_sum_l6m, coalesce(w.dates_l6m, 0) AS dates_l6m
FROM base b LEFT JOIN w ON b.loan_code = w.loan_code
