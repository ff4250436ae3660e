-- Per base loan: the 19 six-month workbook features.
WITH {base}, {workbooks}, {workbook_features}
SELECT * EXCLUDE (def_ind) FROM workbook_features
