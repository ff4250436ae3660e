-- The 19 ratios of every borrower statement period.
WITH {line_items}, {statements}, {ratios}
SELECT * FROM ratios
