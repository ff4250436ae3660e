-- Accuracy ratio and coverage of each catalogued feature per loan creation year.
WITH {base}, {rollup}, {bank_features}, {line_items}, {statements}, {ratios}, {financial_features}, {grades},
     {bureau_parse}, {bureau_features}, {screening_long},
ranked AS (
    SELECT feature, vintage, label,
           rank() OVER (PARTITION BY feature, vintage ORDER BY value)
             + (count(*) OVER (PARTITION BY feature, vintage, value) - 1) / 2.0 AS avg_rank
    FROM clean WHERE value IS NOT NULL
),
auc AS (
    SELECT feature, vintage, count(*) FILTER (WHERE label = 1) AS nd, count(*) FILTER (WHERE label = 0) AS ng,
           sum(avg_rank) FILTER (WHERE label = 1) AS rd
    FROM ranked GROUP BY feature, vintage
),
coverage AS (
    SELECT feature, vintage, count(*) AS total, count(value) AS scored,
           count(value) FILTER (WHERE label = 1) AS defaults
    FROM clean GROUP BY feature, vintage
)
SELECT c.feature, c.family, c.higher_is_better,
       CASE WHEN a.nd > 0 AND a.ng > 0 THEN
            (CASE WHEN c.higher_is_better THEN -1 ELSE 1 END) * (2 * ((a.rd - a.nd * (a.nd + 1) / 2.0) / (a.nd * a.ng)) - 1)
       END AS ar,
       v.defaults, v.scored, v.total, v.vintage
FROM coverage v JOIN screening_catalogue c ON c.feature = v.feature
LEFT JOIN auc a ON a.feature = v.feature AND a.vintage = v.vintage
