-- Newest version of each kept, mapped line item per statement, loan, period and raw label.
WITH {line_items}
SELECT * FROM latest
