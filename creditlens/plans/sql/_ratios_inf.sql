ratios_inf AS (
    SELECT borrower_id, date,
           CAST((CASE WHEN (current_liabilities) = 0 THEN (CASE WHEN (current_assets) > 0 THEN CAST('inf' AS DOUBLE) WHEN (current_assets) < 0 THEN CAST('-inf' AS DOUBLE) END) ELSE (current_assets) / (current_liabilities) END) AS DOUBLE) AS current_ratio,
           CAST((CASE WHEN (current_liabilities) = 0 THEN (CASE WHEN (current_assets - coalesce(inventory, 0)) > 0 THEN CAST('inf' AS DOUBLE) WHEN (current_assets - coalesce(inventory, 0)) < 0 THEN CAST('-inf' AS DOUBLE) END) ELSE (current_assets - coalesce(inventory, 0)) / (current_liabilities) END) AS DOUBLE) AS quick_ratio,
           CAST((CASE WHEN (current_liabilities) = 0 THEN (CASE WHEN (cash_and_cash_equivalent) > 0 THEN CAST('inf' AS DOUBLE) WHEN (cash_and_cash_equivalent) < 0 THEN CAST('-inf' AS DOUBLE) END) ELSE (cash_and_cash_equivalent) / (current_liabilities) END) AS DOUBLE) AS cash_ratio,
           CAST((CASE WHEN (total_assets) = 0 THEN (CASE WHEN (total_liabilities) > 0 THEN CAST('inf' AS DOUBLE) WHEN (total_liabilities) < 0 THEN CAST('-inf' AS DOUBLE) END) ELSE (total_liabilities) / (total_assets) END) AS DOUBLE) AS debt_ratio,
           CAST((CASE WHEN (total_assets - total_liabilities) = 0 THEN (CASE WHEN (total_liabilities) > 0 THEN CAST('inf' AS DOUBLE) WHEN (total_liabilities) < 0 THEN CAST('-inf' AS DOUBLE) END) ELSE (total_liabilities) / (total_assets - total_liabilities) END) AS DOUBLE) AS debt_to_equity_ratio,
           CAST(total_assets - total_liabilities AS DOUBLE) AS total_net_worth,
           CAST((CASE WHEN (ebit - ebt) = 0 THEN (CASE WHEN (ebit + coalesce(depreciation_and_or_amortisation, 0)) > 0 THEN CAST('inf' AS DOUBLE) WHEN (ebit + coalesce(depreciation_and_or_amortisation, 0)) < 0 THEN CAST('-inf' AS DOUBLE) END) ELSE (ebit + coalesce(depreciation_and_or_amortisation, 0)) / (ebit - ebt) END) AS DOUBLE) AS interest_coverage_ratio_ebitda,
           CAST((CASE WHEN (ebit - ebt) = 0 THEN (CASE WHEN (ebit) > 0 THEN CAST('inf' AS DOUBLE) WHEN (ebit) < 0 THEN CAST('-inf' AS DOUBLE) END) ELSE (ebit) / (ebit - ebt) END) AS DOUBLE) AS interest_coverage_ratio_ebit,
           CAST((CASE WHEN (ebit - ebt) = 0 THEN (CASE WHEN (operating_profit) > 0 THEN CAST('inf' AS DOUBLE) WHEN (operating_profit) < 0 THEN CAST('-inf' AS DOUBLE) END) ELSE (operating_profit) / (ebit - ebt) END) AS DOUBLE) AS interest_coverage_ratio_op,
           CAST((CASE WHEN (revenue) = 0 THEN (CASE WHEN (net_profit_or_loss) > 0 THEN CAST('inf' AS DOUBLE) WHEN (net_profit_or_loss) < 0 THEN CAST('-inf' AS DOUBLE) END) ELSE (net_profit_or_loss) / (revenue) END) AS DOUBLE) AS net_profit_margin,
           CAST((CASE WHEN (revenue) = 0 THEN (CASE WHEN (gross_profit) > 0 THEN CAST('inf' AS DOUBLE) WHEN (gross_profit) < 0 THEN CAST('-inf' AS DOUBLE) END) ELSE (gross_profit) / (revenue) END) AS DOUBLE) AS gross_margin,
           CAST((CASE WHEN (revenue) = 0 THEN (CASE WHEN (ebit + coalesce(depreciation_and_or_amortisation, 0)) > 0 THEN CAST('inf' AS DOUBLE) WHEN (ebit + coalesce(depreciation_and_or_amortisation, 0)) < 0 THEN CAST('-inf' AS DOUBLE) END) ELSE (ebit + coalesce(depreciation_and_or_amortisation, 0)) / (revenue) END) AS DOUBLE) AS ebitda_margin,
           CAST((CASE WHEN (revenue) = 0 THEN (CASE WHEN (ebit) > 0 THEN CAST('inf' AS DOUBLE) WHEN (ebit) < 0 THEN CAST('-inf' AS DOUBLE) END) ELSE (ebit) / (revenue) END) AS DOUBLE) AS ebit_margin,
           CAST((CASE WHEN (total_assets) = 0 THEN (CASE WHEN (net_profit_or_loss) > 0 THEN CAST('inf' AS DOUBLE) WHEN (net_profit_or_loss) < 0 THEN CAST('-inf' AS DOUBLE) END) ELSE (net_profit_or_loss) / (total_assets) END) AS DOUBLE) AS return_on_assets,
           CAST((CASE WHEN (total_assets - total_liabilities) = 0 THEN (CASE WHEN (net_profit_or_loss) > 0 THEN CAST('inf' AS DOUBLE) WHEN (net_profit_or_loss) < 0 THEN CAST('-inf' AS DOUBLE) END) ELSE (net_profit_or_loss) / (total_assets - total_liabilities) END) AS DOUBLE) AS return_on_equity,
           CAST((CASE WHEN (revenue_previous) = 0 THEN (CASE WHEN (revenue) > 0 THEN CAST('inf' AS DOUBLE) WHEN (revenue) < 0 THEN CAST('-inf' AS DOUBLE) END) ELSE (revenue) / (revenue_previous) END) - 1 AS DOUBLE) AS sales_growth,
           CAST((CASE WHEN (net_profit_or_loss_previous) = 0 THEN (CASE WHEN (net_profit_or_loss) > 0 THEN CAST('inf' AS DOUBLE) WHEN (net_profit_or_loss) < 0 THEN CAST('-inf' AS DOUBLE) END) ELSE (net_profit_or_loss) / (net_profit_or_loss_previous) END) - 1 AS DOUBLE) AS profit_growth,
           CAST((CASE WHEN ((inventory + inventory_previous) / 2) = 0 THEN (CASE WHEN (cost_of_sales) > 0 THEN CAST('inf' AS DOUBLE) WHEN (cost_of_sales) < 0 THEN CAST('-inf' AS DOUBLE) END) ELSE (cost_of_sales) / ((inventory + inventory_previous) / 2) END) AS DOUBLE) AS inventory_turnover,
           CAST((CASE WHEN ((trade_receivables + trade_receivables_previous) / 2) = 0 THEN (CASE WHEN (revenue) > 0 THEN CAST('inf' AS DOUBLE) WHEN (revenue) < 0 THEN CAST('-inf' AS DOUBLE) END) ELSE (revenue) / ((trade_receivables + trade_receivables_previous) / 2) END) AS DOUBLE) AS receivables_turnover
    FROM statements
)
