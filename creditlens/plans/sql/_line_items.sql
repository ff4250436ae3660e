items AS (
    SELECT 'balance_sheet' AS statement, loan_code, date, level_3 AS label, value, created_time,
        coalesce((contains(level_3, 'current asset') OR contains(level_3, 'current liabil') OR contains(level_3, 'trade creditors') OR contains(level_3, 'trade receivables') OR contains(level_3, 'trade payables') OR contains(level_3, 'inventor') OR contains(level_3, 'total liabil') OR contains(level_3, 'total asset') OR contains(level_3, 'total net worth') OR contains(level_3, 'propert') OR contains(level_3, 'plant & equipment') OR contains(level_3, 'cash and bank') OR contains(level_3, 'retained profits') OR contains(level_3, 'share capital')) AND level_3 NOT IN ('non-current assets', 'non-current liabilities', 'total liabilities & equities', 'total liabilities and equity', 'investment property'), false) AS kept,
        CASE
            WHEN starts_with(level_3, 'current asset') THEN 'current_assets'
            WHEN starts_with(level_3, 'current liabilities') THEN 'current_liabilities'
            WHEN contains(level_3, 'trade receivables') OR contains(level_3, 'trade creditors') THEN 'trade_receivables'
            WHEN contains(level_3, 'trade payables') THEN 'trade_payables'
            WHEN contains(level_3, 'inventor') THEN 'inventory'
            WHEN contains(level_3, 'total liabil') THEN 'total_liabilities'
            WHEN contains(level_3, 'total asset') THEN 'total_assets'
            WHEN contains(level_3, 'total net worth') THEN 'total_net_worth'
            WHEN contains(level_3, 'propert') OR contains(level_3, 'plant & equipment') THEN 'property_plant_equipment'
            WHEN contains(level_3, 'cash and bank') THEN 'cash_and_cash_equivalent'
            WHEN contains(level_3, 'retained profits') THEN 'retained_earnings'
            WHEN contains(level_3, 'share capital') THEN 'share_capital'
        END AS rule_metric
    FROM balance_sheet
    UNION ALL
    SELECT 'income_statement' AS statement, loan_code, date, level_2 AS label, value, created_time,
        coalesce((contains(level_2, 'revenue') OR contains(level_2, 'ebit') OR contains(level_2, 'ebt') OR contains(level_2, 'operating profit') OR contains(level_2, 'cost of sales') OR contains(level_2, 'depreciation') OR contains(level_2, 'gross profit') OR contains(level_2, 'interest') OR contains(level_2, 'net profit') OR contains(level_2, 'income taxes')), false) AS kept,
        CASE
            WHEN contains(level_2, 'revenue') THEN 'revenue'
            WHEN contains(level_2, 'ebit') THEN 'ebit'
            WHEN contains(level_2, 'ebt') THEN 'ebt'
            WHEN contains(level_2, 'operating profit') THEN 'operating_profit'
            WHEN contains(level_2, 'cost of sales') THEN 'cost_of_sales'
            WHEN contains(level_2, 'depreciation') THEN 'depreciation_and_or_amortisation'
            WHEN contains(level_2, 'gross profit') THEN 'gross_profit'
            WHEN contains(level_2, 'interest & taxes') OR contains(level_2, 'interest and taxes') THEN 'interest_and_taxes'
            WHEN contains(level_2, 'interest expenses') THEN 'interest_expenses'
            WHEN contains(level_2, 'net profit') THEN 'net_profit_or_loss'
            WHEN contains(level_2, 'income taxes') THEN 'taxes'
        END AS rule_metric
    FROM income_statement
),
mapped AS (
    SELECT *, CASE WHEN kept THEN rule_metric END AS metric FROM items
),
latest AS (
    SELECT statement, loan_code, date, label, metric, value, created_time FROM mapped
    WHERE metric IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY statement, loan_code, date, label
                               ORDER BY created_time DESC, value DESC NULLS LAST) = 1
),
borrower_metrics AS (
    SELECT * FROM (
        SELECT t.statement, l.borrower_id, t.date, t.metric, t.value, t.loan_code
        FROM latest t JOIN loans l ON t.loan_code = l.loan_code AND l.country_code = 'SG'
        QUALIFY row_number() OVER (PARTITION BY t.statement, l.borrower_id, t.date, t.metric
                                   ORDER BY l.created_at DESC, t.loan_code DESC, t.value DESC NULLS LAST) = 1
    ) WHERE value IS NOT NULL
)
