-- Each base loan's borrower workbook months at month lag 1-6.
WITH {base}, {workbooks}
SELECT loan_code, borrower_id, month, lag, lag BETWEEN 1 AND 3 AS in_l3m, lag BETWEEN 4 AND 6 AS in_f3m
FROM history WHERE lag BETWEEN 1 AND 6
