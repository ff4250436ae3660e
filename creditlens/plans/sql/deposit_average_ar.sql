-- Accuracy ratio (higher is better, so negated) and coverage of the six-month average SGD deposit.
WITH {base}, {rollup}, {bank_features},
scored AS (
    SELECT 'deposit_sgd_avg_l6m' AS feature, def_ind AS label, deposit_sgd_avg_l6m AS value
    FROM bank_features WHERE deposit_sgd_avg_l6m IS NOT NULL AND NOT isnan(deposit_sgd_avg_l6m)
), {auc}
SELECT -(SELECT ar_raw FROM ar) AS ar,
       (SELECT count(*) FROM scored WHERE label = 1) AS defaults,
       (SELECT count(*) FROM scored) AS scored,
       (SELECT count(*) FROM bank_features) AS total
