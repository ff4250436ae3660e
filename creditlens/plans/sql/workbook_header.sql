-- Per workbook: the header values and whether each header label occurs exactly once.
WITH {workbooks}
SELECT * FROM header
