-- Financial features leaving out loans whose borrower has only periods after the creation date.
WITH {base}, {line_items}, {statements}, {ratios}, {financial_features}
SELECT * FROM features
WHERE period_date IS NOT NULL OR borrower_id NOT IN (SELECT borrower_id FROM statements)
