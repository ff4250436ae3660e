wb_feats AS (
    SELECT loan_code,
           avg(total_amt_credit_txn_sgd) FILTER (WHERE lag BETWEEN 1 AND 6) AS total_amt_credit_txn_sgd_avg_l6m,
           CASE WHEN count(*) FILTER (WHERE lag BETWEEN 4 AND 6) > 0 THEN avg(total_amt_credit_txn_sgd) FILTER (WHERE lag BETWEEN 1 AND 3) END
             / nullif(avg(total_amt_credit_txn_sgd) FILTER (WHERE lag BETWEEN 4 AND 6), 0) - 1 AS total_amt_credit_txn_sgd_trend_l6m,
           (max(total_amt_credit_txn_sgd) FILTER (WHERE lag BETWEEN 1 AND 6) - min(total_amt_credit_txn_sgd) FILTER (WHERE lag BETWEEN 1 AND 6))
             / nullif(max(total_amt_credit_txn_sgd) FILTER (WHERE lag BETWEEN 1 AND 6), 0) AS total_amt_credit_txn_sgd_vol_l6m,
           avg(total_amt_debit_txn_sgd) FILTER (WHERE lag BETWEEN 1 AND 6) AS total_amt_debit_txn_sgd_avg_l6m,
           CASE WHEN count(*) FILTER (WHERE lag BETWEEN 4 AND 6) > 0 THEN avg(total_amt_debit_txn_sgd) FILTER (WHERE lag BETWEEN 1 AND 3) END
             / nullif(avg(total_amt_debit_txn_sgd) FILTER (WHERE lag BETWEEN 4 AND 6), 0) - 1 AS total_amt_debit_txn_sgd_trend_l6m,
           (max(total_amt_debit_txn_sgd) FILTER (WHERE lag BETWEEN 1 AND 6) - min(total_amt_debit_txn_sgd) FILTER (WHERE lag BETWEEN 1 AND 6))
             / nullif(max(total_amt_debit_txn_sgd) FILTER (WHERE lag BETWEEN 1 AND 6), 0) AS total_amt_debit_txn_sgd_vol_l6m,
           avg(average_eod_balance_sgd) FILTER (WHERE lag BETWEEN 1 AND 6) AS average_eod_balance_sgd_avg_l6m,
           CASE WHEN count(*) FILTER (WHERE lag BETWEEN 4 AND 6) > 0 THEN avg(average_eod_balance_sgd) FILTER (WHERE lag BETWEEN 1 AND 3) END
             / nullif(avg(average_eod_balance_sgd) FILTER (WHERE lag BETWEEN 4 AND 6), 0) - 1 AS average_eod_balance_sgd_trend_l6m,
           (max(average_eod_balance_sgd) FILTER (WHERE lag BETWEEN 1 AND 6) - min(average_eod_balance_sgd) FILTER (WHERE lag BETWEEN 1 AND 6))
             / nullif(max(average_eod_balance_sgd) FILTER (WHERE lag BETWEEN 1 AND 6), 0) AS average_eod_balance_sgd_vol_l6m,
           avg(average_bank_balance_sgd) FILTER (WHERE lag BETWEEN 1 AND 6) AS average_bank_balance_sgd_avg_l6m,
           CASE WHEN count(*) FILTER (WHERE lag BETWEEN 4 AND 6) > 0 THEN avg(average_bank_balance_sgd) FILTER (WHERE lag BETWEEN 1 AND 3) END
             / nullif(avg(average_bank_balance_sgd) FILTER (WHERE lag BETWEEN 4 AND 6), 0) - 1 AS average_bank_balance_sgd_trend_l6m,
           (max(average_bank_balance_sgd) FILTER (WHERE lag BETWEEN 1 AND 6) - min(average_bank_balance_sgd) FILTER (WHERE lag BETWEEN 1 AND 6))
             / nullif(max(average_bank_balance_sgd) FILTER (WHERE lag BETWEEN 1 AND 6), 0) AS average_bank_balance_sgd_vol_l6m,
           avg(total_no_credit_txn) FILTER (WHERE lag BETWEEN 1 AND 6) AS total_no_credit_txn_avg_l6m,
           avg(total_no_debit_txn) FILTER (WHERE lag BETWEEN 1 AND 6) AS total_no_debit_txn_avg_l6m,
           avg(pct_cash_deposit_to_total_credit) FILTER (WHERE lag BETWEEN 1 AND 6) AS pct_cash_deposit_to_total_credit_avg_l6m,
           avg(pct_cheque_deposit_to_total_credit) FILTER (WHERE lag BETWEEN 1 AND 6) AS pct_cheque_deposit_to_total_credit_avg_l6m,
           avg(pct_card_deposit_to_total_credit) FILTER (WHERE lag BETWEEN 1 AND 6) AS pct_card_deposit_to_total_credit_avg_l6m,
           CASE WHEN count(*) FILTER (WHERE lag BETWEEN 1 AND 6) > 0 THEN coalesce(sum(total_no_inward_cheque_bounces) FILTER (WHERE lag BETWEEN 1 AND 6), 0) END AS total_no_inward_cheque_bounces_sum_l6m,
           CASE WHEN count(*) FILTER (WHERE lag BETWEEN 1 AND 6) > 0 THEN coalesce(sum(total_no_outward_cheque_bounces) FILTER (WHERE lag BETWEEN 1 AND 6), 0) END AS total_no_outward_cheque_bounces_sum_l6m
    FROM history WHERE lag BETWEEN 1 AND 6 GROUP BY loan_code
),
workbook_features AS (
    SELECT b.loan_code, b.def_ind, f.* EXCLUDE (loan_code) FROM base b LEFT JOIN wb_feats f ON b.loan_code = f.loan_code
)
