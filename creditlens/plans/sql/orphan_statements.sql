-- Statement rows with a null loan code or a code no loan has.
SELECT s.* FROM bank_statements s
WHERE s.loan_code IS NULL OR s.loan_code NOT IN (SELECT loan_code FROM loans WHERE loan_code IS NOT NULL)
