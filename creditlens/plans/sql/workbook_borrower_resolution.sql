-- Per workbook: the account-holder name resolved to a borrower id by exact match.
WITH {workbooks}
SELECT * FROM resolution
