-- One value per statement, borrower, period and metric from the borrower's latest loan.
WITH {line_items}
SELECT * FROM borrower_metrics
