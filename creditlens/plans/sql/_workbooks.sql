wb_files AS (
    SELECT path, regexp_extract(path, '([^/]*)/[^/]*$', 1) AS officer, regexp_extract(path, '[^/]*$') AS file_name,
           CAST(row_number() OVER (PARTITION BY regexp_extract(path, '^(.*)/[^/]*$', 1) ORDER BY path) AS INTEGER) AS file_no
    FROM (SELECT DISTINCT path FROM workbook_cells
          WHERE ends_with(regexp_extract(path, '[^/]*$'), 'xlsx') AND NOT starts_with(regexp_extract(path, '[^/]*$'), '~$'))
),
wb_cells AS (
    SELECT c.path, c.row, c.col, c.value FROM workbook_cells c
    WHERE c.sheet = 'Analysis' AND c.path IN (SELECT path FROM wb_files)
),
wb_rows AS (
    SELECT path, row, max(value) FILTER (WHERE col = 2) AS label, max(value) FILTER (WHERE col = 3) AS c3
    FROM wb_cells GROUP BY path, row
),
wb_header AS (
    SELECT f.path,
           count(r.row) FILTER (WHERE r.label = 'Name of the Account Holder') AS n1, max(r.c3) FILTER (WHERE r.label = 'Name of the Account Holder') AS v1,
           count(r.row) FILTER (WHERE r.label = 'Address') AS n2, max(r.c3) FILTER (WHERE r.label = 'Address') AS v2,
           count(r.row) FILTER (WHERE r.label = 'Name of the Bank') AS n3, max(r.c3) FILTER (WHERE r.label = 'Name of the Bank') AS v3,
           count(r.row) FILTER (WHERE r.label = 'Account Number') AS n4, max(r.c3) FILTER (WHERE r.label = 'Account Number') AS v4,
           count(r.row) FILTER (WHERE r.label = 'PAN') AS n5, max(r.c3) FILTER (WHERE r.label = 'PAN') AS v5
    FROM wb_files f LEFT JOIN wb_rows r ON f.path = r.path GROUP BY f.path
),
header AS (
    SELECT path, CASE WHEN n1 = 1 THEN v1 END AS holder_name, CASE WHEN n2 = 1 THEN v2 END AS address,
           CASE WHEN n3 = 1 THEN v3 END AS bank_name, CASE WHEN n4 = 1 THEN v4 END AS account_number,
           CASE WHEN n5 = 1 THEN v5 END AS currency,
           (n1 = 1 AND n2 = 1 AND n3 = 1 AND n4 = 1 AND n5 = 1) AS header_ok
    FROM wb_header
),
resolution AS (
    SELECT h.path, h.holder_name, a.id AS borrower_id FROM header h LEFT JOIN aliases a ON a.borrower_name = h.holder_name
),
metric_map AS (
    SELECT * FROM (VALUES
        ('Total No. of Credit Transactions', 'total_no_credit_txn'),
        ('Total Amount of Credit Transactions', 'total_amt_credit_txn'),
        ('Percentage Swing of MoM Deposit', 'pct_swing_mom_deposit'),
        ('Total No. of Debit Transactions', 'total_no_debit_txn'),
        ('Total Amount of Debit Transactions', 'total_amt_debit_txn'),
        ('Total No. of Cash Deposits', 'total_no_cash_deposits'),
        ('Total Amount of Cash Deposits', 'total_amt_cash_deposits'),
        ('% of Cash deposit amt to total credit amt', 'pct_cash_deposit_amt_to_total_credit_amt'),
        ('Total No. of Cash Withdrawals', 'total_no_cash_withdrawals'),
        ('Total Amount of Cash Withdrawals', 'total_amt_cash_withdrawals'),
        ('Total No. of Cheque Deposits', 'total_no_cheque_deposits'),
        ('Total Amount of Cheque Deposits', 'total_amt_cheque_deposits'),
        ('% of Cheque deposit amt to total credit amt', 'pct_cheque_deposit_amt_to_total_credit_amt'),
        ('Total number of Card deposits', 'total_no_card_deposits'),
        ('Total amount of Card deposits', 'total_amt_card_deposits'),
        ('% of Card deposit amt to total credit amt', 'pct_card_deposit_amt_to_total_credit_amt'),
        ('Total No. of Cheque Issues', 'total_no_cheque_issues'),
        ('Total Amount of Cheque Issues', 'total_amt_cheque_issues'),
        ('Total No. of Inward Cheque Bounces', 'total_no_inward_cheque_bounces'),
        ('Total No. of Outward Cheque Bounces', 'total_no_outward_cheque_bounces'),
        ('Total number of Card debits', 'total_no_card_debits'),
        ('Total amount of Card debits', 'total_amt_card_debits'),
        ('Balance as on 1st', 'balance_as_on_1st'),
        ('Balance as on 15th', 'balance_as_on_15th'),
        ('Min EOD Balance', 'min_eod_balance'),
        ('Dates of Min EOD Balance', 'dates_of_min_eod_balance'),
        ('Max EOD Balance', 'max_eod_balance'),
        ('Date of the Max EOD Balance', 'dates_of_max_eod_balance'),
        ('Average EOD Balance', 'average_eod_balance'),
        ('Average Bank Balance', 'average_bank_balance')
    ) AS t(label, metric)
),
anchors AS (
    SELECT path, min(row) AS anchor_row FROM wb_rows WHERE label = 'Total No. of Credit Transactions' GROUP BY path
),
month_cols AS (
    SELECT a.path, a.anchor_row, unnest(range(3, l.last_col)) AS col
    FROM anchors a JOIN (SELECT path, max(col) AS last_col FROM wb_cells GROUP BY path) l ON a.path = l.path
),
month_heads AS (
    SELECT m.path, m.col, h.value AS heading
    FROM month_cols m LEFT JOIN wb_cells h ON h.path = m.path AND h.col = m.col AND h.row = m.anchor_row - 1
    WHERE h.value IS NULL OR h.value <> 'TOTAL'
),
metric_rows AS (
    SELECT r.path, r.row, mm.metric FROM wb_rows r JOIN anchors a ON r.path = a.path
    JOIN metric_map mm ON trim(r.label) = mm.label WHERE r.row >= a.anchor_row
),
metric_pivot AS (
    SELECT c.path, c.col,
           max(CASE WHEN isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) FILTER (WHERE metric = 'total_amt_credit_txn') AS total_amt_credit_txn,
           max(CASE WHEN isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) FILTER (WHERE metric = 'total_amt_debit_txn') AS total_amt_debit_txn,
           max(CASE WHEN isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) FILTER (WHERE metric = 'total_amt_cash_deposits') AS total_amt_cash_deposits,
           max(CASE WHEN isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) FILTER (WHERE metric = 'total_amt_cash_withdrawals') AS total_amt_cash_withdrawals,
           max(CASE WHEN isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) FILTER (WHERE metric = 'total_amt_cheque_deposits') AS total_amt_cheque_deposits,
           max(CASE WHEN isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) FILTER (WHERE metric = 'total_amt_cheque_issues') AS total_amt_cheque_issues,
           max(CASE WHEN isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) FILTER (WHERE metric = 'total_amt_card_deposits') AS total_amt_card_deposits,
           max(CASE WHEN isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) FILTER (WHERE metric = 'total_amt_card_debits') AS total_amt_card_debits,
           max(CASE WHEN isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) FILTER (WHERE metric = 'balance_as_on_1st') AS balance_as_on_1st,
           max(CASE WHEN isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) FILTER (WHERE metric = 'balance_as_on_15th') AS balance_as_on_15th,
           max(CASE WHEN isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) FILTER (WHERE metric = 'min_eod_balance') AS min_eod_balance,
           max(CASE WHEN isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) FILTER (WHERE metric = 'max_eod_balance') AS max_eod_balance,
           max(CASE WHEN isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) FILTER (WHERE metric = 'average_eod_balance') AS average_eod_balance,
           max(CASE WHEN isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) FILTER (WHERE metric = 'average_bank_balance') AS average_bank_balance,
           max(CASE WHEN isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) FILTER (WHERE metric = 'total_no_credit_txn') AS total_no_credit_txn,
           max(CASE WHEN isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) FILTER (WHERE metric = 'total_no_debit_txn') AS total_no_debit_txn,
           max(CASE WHEN isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) FILTER (WHERE metric = 'total_no_cash_deposits') AS total_no_cash_deposits,
           max(CASE WHEN isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) FILTER (WHERE metric = 'total_no_cash_withdrawals') AS total_no_cash_withdrawals,
           max(CASE WHEN isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) FILTER (WHERE metric = 'total_no_cheque_deposits') AS total_no_cheque_deposits,
           max(CASE WHEN isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) FILTER (WHERE metric = 'total_no_cheque_issues') AS total_no_cheque_issues,
           max(CASE WHEN isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) FILTER (WHERE metric = 'total_no_card_deposits') AS total_no_card_deposits,
           max(CASE WHEN isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) FILTER (WHERE metric = 'total_no_card_debits') AS total_no_card_debits,
           max(CASE WHEN isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) FILTER (WHERE metric = 'total_no_inward_cheque_bounces') AS total_no_inward_cheque_bounces,
           max(CASE WHEN isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) FILTER (WHERE metric = 'total_no_outward_cheque_bounces') AS total_no_outward_cheque_bounces,
           max(CASE WHEN isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) FILTER (WHERE metric = 'pct_swing_mom_deposit') AS pct_swing_mom_deposit,
           max(CASE WHEN isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) FILTER (WHERE metric = 'pct_cash_deposit_amt_to_total_credit_amt') AS pct_cash_deposit_amt_to_total_credit_amt,
           max(CASE WHEN isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) FILTER (WHERE metric = 'pct_cheque_deposit_amt_to_total_credit_amt') AS pct_cheque_deposit_amt_to_total_credit_amt,
           max(CASE WHEN isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) FILTER (WHERE metric = 'pct_card_deposit_amt_to_total_credit_amt') AS pct_card_deposit_amt_to_total_credit_amt,
           max(value) FILTER (WHERE metric = 'dates_of_min_eod_balance') AS dates_of_min_eod_balance,
           max(value) FILTER (WHERE metric = 'dates_of_max_eod_balance') AS dates_of_max_eod_balance
    FROM wb_cells c JOIN metric_rows m ON c.path = m.path AND c.row = m.row
    GROUP BY c.path, c.col
),
matrix AS (
    SELECT h.path, CAST(h.col AS INTEGER) AS col, CAST(try_strptime(h.heading, '%Y-%m-%d') AS DATE) AS month,
           CAST(row_number() OVER (PARTITION BY h.path ORDER BY h.col DESC) - 1 AS INTEGER) AS "order",
           p.total_amt_credit_txn, p.total_amt_debit_txn, p.total_amt_cash_deposits, p.total_amt_cash_withdrawals, p.total_amt_cheque_deposits, p.total_amt_cheque_issues, p.total_amt_card_deposits, p.total_amt_card_debits, p.balance_as_on_1st, p.balance_as_on_15th, p.min_eod_balance, p.max_eod_balance, p.average_eod_balance, p.average_bank_balance, p.total_no_credit_txn, p.total_no_debit_txn, p.total_no_cash_deposits, p.total_no_cash_withdrawals, p.total_no_cheque_deposits, p.total_no_cheque_issues, p.total_no_card_deposits, p.total_no_card_debits, p.total_no_inward_cheque_bounces, p.total_no_outward_cheque_bounces, p.pct_swing_mom_deposit, p.pct_cash_deposit_amt_to_total_credit_amt, p.pct_cheque_deposit_amt_to_total_credit_amt, p.pct_card_deposit_amt_to_total_credit_amt, p.dates_of_min_eod_balance, p.dates_of_max_eod_balance
    FROM month_heads h LEFT JOIN metric_pivot p ON p.path = h.path AND p.col = h.col
),
borrower_months_raw AS (
    SELECT r.borrower_id, m.month,
           coalesce(sum(total_amt_credit_txn * CASE WHEN h.currency = 'USD' THEN 1.35 ELSE 1 END), 0) AS total_amt_credit_txn_sgd, coalesce(sum(total_amt_debit_txn * CASE WHEN h.currency = 'USD' THEN 1.35 ELSE 1 END), 0) AS total_amt_debit_txn_sgd, coalesce(sum(total_amt_cash_deposits * CASE WHEN h.currency = 'USD' THEN 1.35 ELSE 1 END), 0) AS total_amt_cash_deposits_sgd, coalesce(sum(total_amt_cash_withdrawals * CASE WHEN h.currency = 'USD' THEN 1.35 ELSE 1 END), 0) AS total_amt_cash_withdrawals_sgd, coalesce(sum(total_amt_cheque_deposits * CASE WHEN h.currency = 'USD' THEN 1.35 ELSE 1 END), 0) AS total_amt_cheque_deposits_sgd, coalesce(sum(total_amt_cheque_issues * CASE WHEN h.currency = 'USD' THEN 1.35 ELSE 1 END), 0) AS total_amt_cheque_issues_sgd, coalesce(sum(total_amt_card_deposits * CASE WHEN h.currency = 'USD' THEN 1.35 ELSE 1 END), 0) AS total_amt_card_deposits_sgd, coalesce(sum(total_amt_card_debits * CASE WHEN h.currency = 'USD' THEN 1.35 ELSE 1 END), 0) AS total_amt_card_debits_sgd, coalesce(sum(balance_as_on_1st * CASE WHEN h.currency = 'USD' THEN 1.35 ELSE 1 END), 0) AS balance_as_on_1st_sgd, coalesce(sum(balance_as_on_15th * CASE WHEN h.currency = 'USD' THEN 1.35 ELSE 1 END), 0) AS balance_as_on_15th_sgd, coalesce(sum(min_eod_balance * CASE WHEN h.currency = 'USD' THEN 1.35 ELSE 1 END), 0) AS min_eod_balance_sgd, coalesce(sum(max_eod_balance * CASE WHEN h.currency = 'USD' THEN 1.35 ELSE 1 END), 0) AS max_eod_balance_sgd, coalesce(sum(average_eod_balance * CASE WHEN h.currency = 'USD' THEN 1.35 ELSE 1 END), 0) AS average_eod_balance_sgd, coalesce(sum(average_bank_balance * CASE WHEN h.currency = 'USD' THEN 1.35 ELSE 1 END), 0) AS average_bank_balance_sgd,
           coalesce(sum(total_no_credit_txn), 0) AS total_no_credit_txn, coalesce(sum(total_no_debit_txn), 0) AS total_no_debit_txn, coalesce(sum(total_no_cash_deposits), 0) AS total_no_cash_deposits, coalesce(sum(total_no_cash_withdrawals), 0) AS total_no_cash_withdrawals, coalesce(sum(total_no_cheque_deposits), 0) AS total_no_cheque_deposits, coalesce(sum(total_no_cheque_issues), 0) AS total_no_cheque_issues, coalesce(sum(total_no_card_deposits), 0) AS total_no_card_deposits, coalesce(sum(total_no_card_debits), 0) AS total_no_card_debits, coalesce(sum(total_no_inward_cheque_bounces), 0) AS total_no_inward_cheque_bounces, coalesce(sum(total_no_outward_cheque_bounces), 0) AS total_no_outward_cheque_bounces
    FROM matrix m JOIN resolution r ON m.path = r.path JOIN header h ON h.path = m.path
    WHERE r.borrower_id IS NOT NULL AND m.month IS NOT NULL
    GROUP BY r.borrower_id, m.month
),
borrower_months AS (
    SELECT *, total_amt_cash_deposits_sgd / nullif(total_amt_credit_txn_sgd, 0) AS pct_cash_deposit_to_total_credit,
           total_amt_cheque_deposits_sgd / nullif(total_amt_credit_txn_sgd, 0) AS pct_cheque_deposit_to_total_credit,
           total_amt_card_deposits_sgd / nullif(total_amt_credit_txn_sgd, 0) AS pct_card_deposit_to_total_credit
    FROM borrower_months_raw
),
history AS (
    SELECT b.loan_code, b.borrower_id, m.*  EXCLUDE (borrower_id),
           CAST((year(CAST(b.created_at AS DATE)) - year(m.month)) * 12 + month(CAST(b.created_at AS DATE)) - month(m.month) AS INTEGER) AS lag
    FROM base b JOIN borrower_months m ON m.borrower_id = b.borrower_id
)
