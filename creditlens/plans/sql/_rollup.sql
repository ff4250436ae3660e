sums AS (
    SELECT s.loan_code, s.date,
           coalesce(sum(s.deposit * CASE WHEN s.currency = 'USD' THEN 1.35 ELSE 1 END), 0) AS deposit_sgd,
           coalesce(sum(s.withdrawal * CASE WHEN s.currency = 'USD' THEN 1.35 ELSE 1 END), 0) AS withdrawal_sgd,
           coalesce(sum(s.balance * CASE WHEN s.currency = 'USD' THEN 1.35 ELSE 1 END), 0) AS balance_sgd,
           count(*) AS rows
    FROM bank_statements s
    WHERE s.loan_code IS NOT NULL AND s.date IS NOT NULL
    GROUP BY 1, 2
),
rollup AS (
    SELECT r.*, CAST(l.created_at AS DATE) AS created_at_date
    FROM sums r LEFT JOIN loans l ON r.loan_code = l.loan_code
    WHERE NOT coalesce(r.date > CAST(l.created_at AS DATE), false)
),
lagged AS (
    SELECT r.*,
           CAST((year(created_at_date) - year(date)) * 12 + month(created_at_date) - month(date) AS INTEGER) AS lag
    FROM rollup r WHERE created_at_date IS NOT NULL
)
