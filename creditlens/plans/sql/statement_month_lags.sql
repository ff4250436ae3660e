-- Month lag of each rolled-up date before the loan's creation, with window flags.
WITH {rollup}
SELECT loan_code, date, lag, lag BETWEEN 1 AND 6 AS in_l6m, lag BETWEEN 1 AND 3 AS in_l3m, lag BETWEEN 4 AND 6 AS in_f3m
FROM lagged
