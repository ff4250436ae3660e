-- Accuracy ratio (positive when higher values go with default) and coverage of the 19 workbook features.
WITH {base}, {workbooks}, {workbook_features},
clean AS (
    SELECT feature, def_ind AS label, CASE WHEN NOT isnan(value) THEN value END AS value
    FROM (SELECT def_ind, CAST(total_amt_credit_txn_sgd_avg_l6m AS DOUBLE) AS total_amt_credit_txn_sgd_avg_l6m, CAST(total_amt_credit_txn_sgd_trend_l6m AS DOUBLE) AS total_amt_credit_txn_sgd_trend_l6m, CAST(total_amt_credit_txn_sgd_vol_l6m AS DOUBLE) AS total_amt_credit_txn_sgd_vol_l6m, CAST(total_amt_debit_txn_sgd_avg_l6m AS DOUBLE) AS total_amt_debit_txn_sgd_avg_l6m, CAST(total_amt_debit_txn_sgd_trend_l6m AS DOUBLE) AS total_amt_debit_txn_sgd_trend_l6m, CAST(total_amt_debit_txn_sgd_vol_l6m AS DOUBLE) AS total_amt_debit_txn_sgd_vol_l6m, CAST(average_eod_balance_sgd_avg_l6m AS DOUBLE) AS average_eod_balance_sgd_avg_l6m, CAST(average_eod_balance_sgd_trend_l6m AS DOUBLE) AS average_eod_balance_sgd_trend_l6m, CAST(average_eod_balance_sgd_vol_l6m AS DOUBLE) AS average_eod_balance_sgd_vol_l6m, CAST(average_bank_balance_sgd_avg_l6m AS DOUBLE) AS average_bank_balance_sgd_avg_l6m, CAST(average_bank_balance_sgd_trend_l6m AS DOUBLE) AS average_bank_balance_sgd_trend_l6m, CAST(average_bank_balance_sgd_vol_l6m AS DOUBLE) AS average_bank_balance_sgd_vol_l6m, CAST(total_no_credit_txn_avg_l6m AS DOUBLE) AS total_no_credit_txn_avg_l6m, CAST(total_no_debit_txn_avg_l6m AS DOUBLE) AS total_no_debit_txn_avg_l6m, CAST(pct_cash_deposit_to_total_credit_avg_l6m AS DOUBLE) AS pct_cash_deposit_to_total_credit_avg_l6m, CAST(pct_cheque_deposit_to_total_credit_avg_l6m AS DOUBLE) AS pct_cheque_deposit_to_total_credit_avg_l6m, CAST(pct_card_deposit_to_total_credit_avg_l6m AS DOUBLE) AS pct_card_deposit_to_total_credit_avg_l6m, CAST(total_no_inward_cheque_bounces_sum_l6m AS DOUBLE) AS total_no_inward_cheque_bounces_sum_l6m, CAST(total_no_outward_cheque_bounces_sum_l6m AS DOUBLE) AS total_no_outward_cheque_bounces_sum_l6m FROM workbook_features)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (total_amt_credit_txn_sgd_avg_l6m, total_amt_credit_txn_sgd_trend_l6m, total_amt_credit_txn_sgd_vol_l6m, total_amt_debit_txn_sgd_avg_l6m, total_amt_debit_txn_sgd_trend_l6m, total_amt_debit_txn_sgd_vol_l6m, average_eod_balance_sgd_avg_l6m, average_eod_balance_sgd_trend_l6m, average_eod_balance_sgd_vol_l6m, average_bank_balance_sgd_avg_l6m, average_bank_balance_sgd_trend_l6m, average_bank_balance_sgd_vol_l6m, total_no_credit_txn_avg_l6m, total_no_debit_txn_avg_l6m, pct_cash_deposit_to_total_credit_avg_l6m, pct_cheque_deposit_to_total_credit_avg_l6m, pct_card_deposit_to_total_credit_avg_l6m, total_no_inward_cheque_bounces_sum_l6m, total_no_outward_cheque_bounces_sum_l6m))
),
scored AS (SELECT feature, label, value FROM clean WHERE value IS NOT NULL),
{auc},
coverage AS (
    SELECT feature, count(*) AS total, count(value) AS scored, count(value) FILTER (WHERE label = 1) AS defaults
    FROM clean GROUP BY feature
)
SELECT v.feature, a.ar_raw AS ar, v.defaults, v.scored, v.total
FROM coverage v LEFT JOIN ar a ON a.feature = v.feature
