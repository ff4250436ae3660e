-- One wide row per borrower and period with both statement types and previous-period values.
WITH {line_items}, {statements}
SELECT * FROM statements
