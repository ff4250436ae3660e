latest_period AS (
    SELECT b.loan_code, max(r.date) AS period_date
    FROM base b JOIN ratios r ON r.borrower_id = b.borrower_id AND r.date <= CAST(b.created_at AS DATE)
    GROUP BY b.loan_code
),
features AS (
    SELECT b.loan_code, b.borrower_id, b.def_ind, a.period_date, r.current_ratio, r.quick_ratio, r.cash_ratio, r.debt_ratio, r.debt_to_equity_ratio, r.total_net_worth, r.interest_coverage_ratio_ebitda, r.interest_coverage_ratio_ebit, r.interest_coverage_ratio_op, r.net_profit_margin, r.gross_margin, r.ebitda_margin, r.ebit_margin, r.return_on_assets, r.return_on_equity, r.sales_growth, r.profit_growth, r.inventory_turnover, r.receivables_turnover
    FROM base b LEFT JOIN latest_period a ON a.loan_code = b.loan_code
    LEFT JOIN ratios r ON r.borrower_id = b.borrower_id AND r.date = a.period_date
)
