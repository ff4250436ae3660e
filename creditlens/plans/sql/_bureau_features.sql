acc_feats AS (
    SELECT loan_id, cbs_individual_id_number,
           max(CASE WHEN substr(full_payment_l6m, 1, 1) = 'n' THEN 1 ELSE 0 END) AS month6_pp,
           max(CASE WHEN substr(full_payment_l6m, 2, 1) = 'n' THEN 1 ELSE 0 END) AS month5_pp,
           max(CASE WHEN substr(full_payment_l6m, 3, 1) = 'n' THEN 1 ELSE 0 END) AS month4_pp,
           max(CASE WHEN substr(full_payment_l6m, 4, 1) = 'n' THEN 1 ELSE 0 END) AS month3_pp,
           max(CASE WHEN substr(full_payment_l6m, 5, 1) = 'n' THEN 1 ELSE 0 END) AS month2_pp,
           max(CASE WHEN substr(full_payment_l6m, 6, 1) = 'n' THEN 1 ELSE 0 END) AS month1_pp,
           max(CASE WHEN contains(cash_advance_bt_l6m, 'y') THEN 1 ELSE 0 END) AS cash_adv_ind_l6m,
           max(CASE WHEN regexp_matches(payment_behaviour_l6m, '[drsw]') THEN 4
                    WHEN contains(payment_behaviour_l6m, 'c') THEN 3
                    WHEN contains(payment_behaviour_l6m, 'b') THEN 2 ELSE 1 END) AS worst_dq_status_l6m
    FROM loan_accounts WHERE loan_id IN (SELECT id FROM base)
    GROUP BY ALL
),
bal_feats AS (
    SELECT loan_id, cbs_individual_id_number,
           avg(balance) FILTER (WHERE "order" < 6) AS avg6,
           avg(balance) FILTER (WHERE "order" < 3) AS f3,
           avg(balance) FILTER (WHERE "order" BETWEEN 3 AND 5) AS l3
    FROM loan_balances WHERE loan_id IN (SELECT id FROM base)
    GROUP BY ALL
),
per_individual AS (
    SELECT coalesce(b.loan_id, a.loan_id) AS loan_id,
           coalesce(b.cbs_individual_id_number, a.cbs_individual_id_number) AS cbs_individual_id_number,
           b.avg6 AS unsecured_bal_int_bearing_avg_l6m,
           b.l3 / nullif(b.f3, 0) - 1 AS unsecured_bal_int_bearing_trend_l6m,
           CAST(a.month6_pp + a.month5_pp + a.month4_pp + a.month3_pp + a.month2_pp + a.month1_pp AS INTEGER) AS partial_payment_count_l6m,
           CAST(a.cash_adv_ind_l6m AS INTEGER) AS cash_adv_ind_l6m,
           CAST(a.worst_dq_status_l6m AS INTEGER) AS worst_dq_status_l6m
    FROM bal_feats b FULL OUTER JOIN acc_feats a
      ON b.loan_id = a.loan_id AND b.cbs_individual_id_number IS NOT DISTINCT FROM a.cbs_individual_id_number
),
bureau_by_loan AS (
    SELECT b.loan_code, b.def_ind, b.created_at,
           max(p.unsecured_bal_int_bearing_avg_l6m) AS unsecured_bal_int_bearing_avg_l6m,
           max(p.unsecured_bal_int_bearing_trend_l6m) AS unsecured_bal_int_bearing_trend_l6m,
           max(p.partial_payment_count_l6m) AS partial_payment_count_l6m,
           max(p.cash_adv_ind_l6m) AS cash_adv_ind_l6m,
           max(p.worst_dq_status_l6m) AS worst_dq_status_l6m
    FROM base b LEFT JOIN per_individual p ON p.loan_id = b.id
    GROUP BY b.loan_code, b.def_ind, b.created_at
)
