-- Per borrower and month: SGD workbook sums, count sums and deposit-mix shares.
WITH {workbooks}
SELECT * FROM borrower_months
