-- Per workbook and month column: month, order from the right and the 30 named metrics.
WITH {workbooks}
SELECT * FROM matrix
