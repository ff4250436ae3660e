loan_reports AS (
    SELECT loan_id, created_time,
           json_extract_string(blob, '$.cbs_individual_id_number') AS ind,
           from_json(json_extract(blob, '$.cbs_account_status'),
                     '[{"product_bank_type":"VARCHAR","date_closed":"VARCHAR","cash_advance":"VARCHAR","full_payment":"VARCHAR","balance_transfer":"VARCHAR"}]') AS accs,
           from_json(json_extract(blob, '$.cbs_unsecured_balances_interest_bearing_l6m'),
                     '[{"year_month":"VARCHAR","unsecured_bal_int_bearing":"VARCHAR"}]') AS bals
    FROM reports_by_loan
),
loan_accounts_raw AS (
    SELECT loan_id, created_time, ind, position, accs[position + 1] AS a
    FROM (SELECT *, unnest(range(len(accs))) AS position FROM loan_reports)
),
loan_accounts AS (
    SELECT loan_id, created_time, ind AS cbs_individual_id_number, CAST(position AS INTEGER) AS position,
           a.product_bank_type, a.date_closed,
           CASE WHEN contains(a.product_bank_type, 'unsecured credit card') THEN 1 ELSE 0 END AS cc_ind,
           substr(coalesce(a.cash_advance, ''), 1, 6) AS payment_behaviour_l6m,
           substr(coalesce(a.full_payment, ''), 1, 6) AS full_payment_l6m,
           substr(coalesce(a.balance_transfer, ''), 1, 6) AS cash_advance_bt_l6m
    FROM loan_accounts_raw
    WHERE a.date_closed IS NULL OR trim(a.date_closed) = ''
),
loan_balances_raw AS (
    SELECT loan_id, created_time, ind, position, bals[position + 1] AS b
    FROM (SELECT *, unnest(range(len(bals))) AS position FROM loan_reports)
),
loan_balances AS (
    SELECT loan_id, ind AS cbs_individual_id_number,
           CAST(row_number() OVER (PARTITION BY loan_id, ind
                                   ORDER BY month, created_time DESC, position, balance NULLS FIRST) - 1 AS INTEGER) AS "order",
           month, balance
    FROM (
        SELECT *, CAST(coalesce(try_strptime(b.year_month, '%Y-%m'), try_strptime(b.year_month, '%b %Y')) AS DATE) AS month,
               CASE WHEN isfinite(TRY_CAST(trim(b.unsecured_bal_int_bearing) AS DOUBLE))
                    THEN TRY_CAST(trim(b.unsecured_bal_int_bearing) AS DOUBLE) END AS balance
        FROM loan_balances_raw
        WHERE NOT coalesce(contains(b.unsecured_bal_int_bearing, '-'), false)
    ) WHERE month IS NOT NULL
)
