ranked AS (
    SELECT feature, label, value,
           rank() OVER (PARTITION BY feature ORDER BY value)
             + (count(*) OVER (PARTITION BY feature, value) - 1) / 2.0 AS avg_rank
    FROM scored
),
auc AS (
    SELECT feature, count(*) FILTER (WHERE label = 1) AS nd, count(*) FILTER (WHERE label = 0) AS ng,
           sum(avg_rank) FILTER (WHERE label = 1) AS rd
    FROM ranked GROUP BY feature
),
ar AS (
    SELECT feature,
           CASE WHEN nd > 0 AND ng > 0
                THEN 2 * ((rd - nd * (nd + 1) / 2.0) / (nd * ng)) - 1 END AS ar_raw
    FROM auc
)
