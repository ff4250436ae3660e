-- Accuracy ratio (in the screening direction) and coverage of the 37 catalogued features.
WITH {base}, {rollup}, {bank_features}, {line_items}, {statements}, {ratios}, {financial_features}, {grades},
     {bureau_parse}, {bureau_features}, {screening_long},
scored AS (SELECT feature, label, value FROM clean WHERE value IS NOT NULL),
{auc},
coverage AS (
    SELECT feature, count(*) AS total, count(value) AS scored,
           count(value) FILTER (WHERE label = 1) AS defaults
    FROM clean GROUP BY feature
)
SELECT c.feature, c.family, c.higher_is_better,
       CASE WHEN c.higher_is_better THEN -a.ar_raw ELSE a.ar_raw END AS ar,
       coalesce(v.defaults, 0) AS defaults, coalesce(v.scored, 0) AS scored, coalesce(v.total, 0) AS total
FROM screening_catalogue c LEFT JOIN coverage v ON c.feature = v.feature LEFT JOIN ar a ON c.feature = a.feature
