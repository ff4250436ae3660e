balance_sheet_wide AS (
    SELECT borrower_id, date,
           max(value) FILTER (WHERE metric = 'current_assets') AS current_assets,
           max(value) FILTER (WHERE metric = 'current_liabilities') AS current_liabilities,
           max(value) FILTER (WHERE metric = 'trade_receivables') AS trade_receivables,
           max(value) FILTER (WHERE metric = 'trade_payables') AS trade_payables,
           max(value) FILTER (WHERE metric = 'inventory') AS inventory,
           max(value) FILTER (WHERE metric = 'total_liabilities') AS total_liabilities,
           max(value) FILTER (WHERE metric = 'total_assets') AS total_assets,
           max(value) FILTER (WHERE metric = 'total_net_worth') AS total_net_worth,
           max(value) FILTER (WHERE metric = 'property_plant_equipment') AS property_plant_equipment,
           max(value) FILTER (WHERE metric = 'cash_and_cash_equivalent') AS cash_and_cash_equivalent,
           max(value) FILTER (WHERE metric = 'retained_earnings') AS retained_earnings,
           max(value) FILTER (WHERE metric = 'share_capital') AS share_capital
    FROM borrower_metrics WHERE statement = 'balance_sheet' GROUP BY borrower_id, date
),
balance_sheet_final AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY borrower_id ORDER BY date DESC) - 1 AS INTEGER) AS recency_order_balance_sheet,
           lag(inventory) OVER (PARTITION BY borrower_id ORDER BY date) AS inventory_previous,
           lag(trade_receivables) OVER (PARTITION BY borrower_id ORDER BY date) AS trade_receivables_previous,
           lag(trade_payables) OVER (PARTITION BY borrower_id ORDER BY date) AS trade_payables_previous
    FROM balance_sheet_wide
),
income_statement_wide AS (
    SELECT borrower_id, date,
           max(value) FILTER (WHERE metric = 'revenue') AS revenue,
           max(value) FILTER (WHERE metric = 'ebit') AS ebit,
           max(value) FILTER (WHERE metric = 'ebt') AS ebt,
           max(value) FILTER (WHERE metric = 'operating_profit') AS operating_profit,
           max(value) FILTER (WHERE metric = 'cost_of_sales') AS cost_of_sales,
           max(value) FILTER (WHERE metric = 'depreciation_and_or_amortisation') AS depreciation_and_or_amortisation,
           max(value) FILTER (WHERE metric = 'gross_profit') AS gross_profit,
           max(value) FILTER (WHERE metric = 'interest_and_taxes') AS interest_and_taxes,
           max(value) FILTER (WHERE metric = 'interest_expenses') AS interest_expenses,
           max(value) FILTER (WHERE metric = 'net_profit_or_loss') AS net_profit_or_loss,
           max(value) FILTER (WHERE metric = 'taxes') AS taxes
    FROM borrower_metrics WHERE statement = 'income_statement' GROUP BY borrower_id, date
),
income_statement_final AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY borrower_id ORDER BY date DESC) - 1 AS INTEGER) AS recency_order_income_statement,
           lag(revenue) OVER (PARTITION BY borrower_id ORDER BY date) AS revenue_previous,
           lag(net_profit_or_loss) OVER (PARTITION BY borrower_id ORDER BY date) AS net_profit_or_loss_previous
    FROM income_statement_wide
),
statements AS (
    SELECT coalesce(b.borrower_id, i.borrower_id) AS borrower_id, coalesce(b.date, i.date) AS date,
           b.current_assets, b.current_liabilities, b.trade_receivables, b.trade_payables, b.inventory, b.total_liabilities, b.total_assets, b.total_net_worth, b.property_plant_equipment, b.cash_and_cash_equivalent, b.retained_earnings, b.share_capital,
           i.revenue, i.ebit, i.ebt, i.operating_profit, i.cost_of_sales, i.depreciation_and_or_amortisation, i.gross_profit, i.interest_and_taxes, i.interest_expenses, i.net_profit_or_loss, i.taxes,
           b.inventory_previous, b.trade_receivables_previous, b.trade_payables_previous,
           i.revenue_previous, i.net_profit_or_loss_previous,
           b.recency_order_balance_sheet, i.recency_order_income_statement
    FROM balance_sheet_final b FULL OUTER JOIN income_statement_final i
      ON b.borrower_id = i.borrower_id AND b.date = i.date
)
