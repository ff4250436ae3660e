agg AS (
    SELECT loan_code,
           count(*) FILTER (WHERE lag BETWEEN 4 AND 6) AS rows_f3m,
           sum(deposit_sgd) FILTER (WHERE lag BETWEEN 1 AND 6) AS dep_s6, count(deposit_sgd) FILTER (WHERE lag BETWEEN 1 AND 6) AS dep_n6,
           sum(deposit_sgd) FILTER (WHERE lag BETWEEN 4 AND 6) AS dep_sf, count(deposit_sgd) FILTER (WHERE lag BETWEEN 4 AND 6) AS dep_nf,
           sum(deposit_sgd) FILTER (WHERE lag BETWEEN 1 AND 3) AS dep_sl, count(deposit_sgd) FILTER (WHERE lag BETWEEN 1 AND 3) AS dep_nl,
           max(deposit_sgd) FILTER (WHERE lag BETWEEN 1 AND 6) AS dep_max, min(deposit_sgd) FILTER (WHERE lag BETWEEN 1 AND 6) AS dep_min,
           sum(withdrawal_sgd) FILTER (WHERE lag BETWEEN 1 AND 6) AS wd_s6, count(withdrawal_sgd) FILTER (WHERE lag BETWEEN 1 AND 6) AS wd_n6,
           sum(withdrawal_sgd) FILTER (WHERE lag BETWEEN 4 AND 6) AS wd_sf, count(withdrawal_sgd) FILTER (WHERE lag BETWEEN 4 AND 6) AS wd_nf,
           sum(withdrawal_sgd) FILTER (WHERE lag BETWEEN 1 AND 3) AS wd_sl, count(withdrawal_sgd) FILTER (WHERE lag BETWEEN 1 AND 3) AS wd_nl,
           max(withdrawal_sgd) FILTER (WHERE lag BETWEEN 1 AND 6) AS wd_max, min(withdrawal_sgd) FILTER (WHERE lag BETWEEN 1 AND 6) AS wd_min,
           sum(balance_sgd) FILTER (WHERE lag BETWEEN 1 AND 6) AS bal_s6, count(balance_sgd) FILTER (WHERE lag BETWEEN 1 AND 6) AS bal_n6,
           sum(balance_sgd) FILTER (WHERE lag BETWEEN 4 AND 6) AS bal_sf, count(balance_sgd) FILTER (WHERE lag BETWEEN 4 AND 6) AS bal_nf,
           sum(balance_sgd) FILTER (WHERE lag BETWEEN 1 AND 3) AS bal_sl, count(balance_sgd) FILTER (WHERE lag BETWEEN 1 AND 3) AS bal_nl,
           max(balance_sgd) FILTER (WHERE lag BETWEEN 1 AND 6) AS bal_max, min(balance_sgd) FILTER (WHERE lag BETWEEN 1 AND 6) AS bal_min
    FROM lagged WHERE loan_code IN (SELECT loan_code FROM base)
    GROUP BY loan_code
),
means AS (
    SELECT loan_code, rows_f3m,
           CAST(dep_s6 AS DOUBLE) / nullif(dep_n6, 0) AS deposit_sgd_avg_l6m,
           CAST(dep_sf AS DOUBLE) / nullif(dep_nf, 0) AS deposit_sgd_f3m,
           CASE WHEN rows_f3m > 0 THEN CAST(dep_sl AS DOUBLE) / nullif(dep_nl, 0) END AS deposit_sgd_l3m,
           CAST(dep_max AS DOUBLE) AS deposit_sgd_max, CAST(dep_min AS DOUBLE) AS deposit_sgd_min,
           CAST(dep_max - dep_min AS DOUBLE) / nullif(CAST(dep_max AS DOUBLE), 0) AS deposit_sgd_vol_l6m,
           CAST(wd_s6 AS DOUBLE) / nullif(wd_n6, 0) AS withdrawal_sgd_avg_l6m,
           CAST(wd_sf AS DOUBLE) / nullif(wd_nf, 0) AS withdrawal_sgd_f3m,
           CASE WHEN rows_f3m > 0 THEN CAST(wd_sl AS DOUBLE) / nullif(wd_nl, 0) END AS withdrawal_sgd_l3m,
           CAST(wd_max AS DOUBLE) AS withdrawal_sgd_max, CAST(wd_min AS DOUBLE) AS withdrawal_sgd_min,
           CAST(wd_max - wd_min AS DOUBLE) / nullif(CAST(wd_max AS DOUBLE), 0) AS withdrawal_sgd_vol_l6m,
           CAST(bal_s6 AS DOUBLE) / nullif(bal_n6, 0) AS balance_sgd_avg_l6m,
           CAST(bal_sf AS DOUBLE) / nullif(bal_nf, 0) AS balance_sgd_f3m,
           CASE WHEN rows_f3m > 0 THEN CAST(bal_sl AS DOUBLE) / nullif(bal_nl, 0) END AS balance_sgd_l3m,
           CAST(bal_max AS DOUBLE) AS balance_sgd_max, CAST(bal_min AS DOUBLE) AS balance_sgd_min,
           CAST(bal_max - bal_min AS DOUBLE) / nullif(CAST(bal_max AS DOUBLE), 0) AS balance_sgd_vol_l6m
    FROM agg
),
bank_features AS (
    SELECT b.loan_code, b.borrower_id, b.def_ind, b.created_at,
           deposit_sgd_avg_l6m, deposit_sgd_f3m, deposit_sgd_l3m,
           deposit_sgd_l3m / nullif(deposit_sgd_f3m, 0) - 1 AS deposit_sgd_trend_l6m,
           deposit_sgd_max, deposit_sgd_min, deposit_sgd_vol_l6m,
           withdrawal_sgd_avg_l6m, withdrawal_sgd_f3m, withdrawal_sgd_l3m,
           withdrawal_sgd_l3m / nullif(withdrawal_sgd_f3m, 0) - 1 AS withdrawal_sgd_trend_l6m,
           withdrawal_sgd_max, withdrawal_sgd_min, withdrawal_sgd_vol_l6m,
           balance_sgd_avg_l6m, balance_sgd_f3m, balance_sgd_l3m,
           balance_sgd_l3m / nullif(balance_sgd_f3m, 0) - 1 AS balance_sgd_trend_l6m,
           balance_sgd_max, balance_sgd_min, balance_sgd_vol_l6m
    FROM base b LEFT JOIN means m ON b.loan_code = m.loan_code
)
