-- SGD sums per loan code and statement date (exact decimal sums reported as double).
WITH {rollup}
SELECT loan_code, date, CAST(deposit_sgd AS DOUBLE) AS deposit_sgd, CAST(withdrawal_sgd AS DOUBLE) AS withdrawal_sgd,
       CAST(balance_sgd AS DOUBLE) AS balance_sgd, rows
FROM rollup
