-- The five bureau features per borrower, request date and individual, without the dash filter.
WITH reqs AS (
    SELECT borrower_id, cbs_request_date,
           json_extract_string(blob, '$.cbs_individual_id_number') AS ind,
           from_json(json_extract(blob, '$.cbs_account_status'),
                     '[{"product_bank_type":"VARCHAR","date_closed":"VARCHAR","cash_advance":"VARCHAR","full_payment":"VARCHAR","balance_transfer":"VARCHAR"}]') AS accs,
           from_json(json_extract(blob, '$.cbs_unsecured_balances_interest_bearing_l6m'),
                     '[{"year_month":"VARCHAR","unsecured_bal_int_bearing":"VARCHAR"}]') AS bals
    FROM reports_by_request WHERE cbs_request_date IS NOT NULL
),
accs AS (
    SELECT borrower_id, cbs_request_date, ind, accs[position + 1] AS a
    FROM (SELECT *, unnest(range(len(accs))) AS position FROM reqs)
),
acc_feats AS (
    SELECT borrower_id, cbs_request_date, ind,
           max(CASE WHEN substr(fp, 1, 1) = 'n' THEN 1 ELSE 0 END) + max(CASE WHEN substr(fp, 2, 1) = 'n' THEN 1 ELSE 0 END)
           + max(CASE WHEN substr(fp, 3, 1) = 'n' THEN 1 ELSE 0 END) + max(CASE WHEN substr(fp, 4, 1) = 'n' THEN 1 ELSE 0 END)
           + max(CASE WHEN substr(fp, 5, 1) = 'n' THEN 1 ELSE 0 END) + max(CASE WHEN substr(fp, 6, 1) = 'n' THEN 1 ELSE 0 END)
             AS partial_payment_count_l6m,
           max(CASE WHEN contains(bt, 'y') THEN 1 ELSE 0 END) AS cash_adv_ind_l6m,
           max(CASE WHEN regexp_matches(pb, '[drsw]') THEN 4 WHEN contains(pb, 'c') THEN 3
                    WHEN contains(pb, 'b') THEN 2 ELSE 1 END) AS worst_dq_status_l6m
    FROM (SELECT borrower_id, cbs_request_date, ind, substr(coalesce(a.full_payment, ''), 1, 6) AS fp,
                 substr(coalesce(a.balance_transfer, ''), 1, 6) AS bt, substr(coalesce(a.cash_advance, ''), 1, 6) AS pb
          FROM accs WHERE a.date_closed IS NULL OR trim(a.date_closed) = '')
    GROUP BY ALL
),
bals AS (
    SELECT borrower_id, cbs_request_date, ind, position,
           CAST(coalesce(try_strptime(b.year_month, '%Y-%m'), try_strptime(b.year_month, '%b %Y')) AS DATE) AS month,
           CASE WHEN isfinite(TRY_CAST(trim(b.unsecured_bal_int_bearing) AS DOUBLE))
                THEN TRY_CAST(trim(b.unsecured_bal_int_bearing) AS DOUBLE) END AS balance
    FROM (SELECT *, bals[position + 1] AS b FROM (SELECT *, unnest(range(len(bals))) AS position FROM reqs))
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY borrower_id, cbs_request_date, ind
                                 ORDER BY month, position, balance NULLS FIRST) - 1 AS ord
    FROM bals WHERE month IS NOT NULL
),
bal_feats AS (
    SELECT borrower_id, cbs_request_date, ind,
           avg(balance) FILTER (WHERE ord < 6) AS avg6, avg(balance) FILTER (WHERE ord < 3) AS f3,
           avg(balance) FILTER (WHERE ord BETWEEN 3 AND 5) AS l3
    FROM numbered GROUP BY ALL
)
SELECT coalesce(b.borrower_id, a.borrower_id) AS borrower_id,
       coalesce(b.cbs_request_date, a.cbs_request_date) AS cbs_request_date,
       coalesce(b.ind, a.ind) AS cbs_individual_id_number,
       b.avg6 AS unsecured_bal_int_bearing_avg_l6m,
       b.l3 / nullif(b.f3, 0) - 1 AS unsecured_bal_int_bearing_trend_l6m,
       CAST(a.partial_payment_count_l6m AS INTEGER) AS partial_payment_count_l6m,
       CAST(a.cash_adv_ind_l6m AS INTEGER) AS cash_adv_ind_l6m,
       CAST(a.worst_dq_status_l6m AS INTEGER) AS worst_dq_status_l6m
FROM bal_feats b FULL OUTER JOIN acc_feats a
  ON b.borrower_id = a.borrower_id AND b.cbs_request_date = a.cbs_request_date AND b.ind IS NOT DISTINCT FROM a.ind
