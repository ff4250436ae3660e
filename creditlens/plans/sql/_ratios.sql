ratios AS (
    SELECT borrower_id, date,
           CAST((current_assets) / nullif(current_liabilities, 0) AS DOUBLE) AS current_ratio,
           CAST((current_assets - coalesce(inventory, 0)) / nullif(current_liabilities, 0) AS DOUBLE) AS quick_ratio,
           CAST((cash_and_cash_equivalent) / nullif(current_liabilities, 0) AS DOUBLE) AS cash_ratio,
           CAST((total_liabilities) / nullif(total_assets, 0) AS DOUBLE) AS debt_ratio,
           CAST((total_liabilities) / nullif(total_assets - total_liabilities, 0) AS DOUBLE) AS debt_to_equity_ratio,
           CAST(total_assets - total_liabilities AS DOUBLE) AS total_net_worth,
           CAST((ebit + coalesce(depreciation_and_or_amortisation, 0)) / nullif(ebit - ebt, 0) AS DOUBLE) AS interest_coverage_ratio_ebitda,
           CAST((ebit) / nullif(ebit - ebt, 0) AS DOUBLE) AS interest_coverage_ratio_ebit,
           CAST((operating_profit) / nullif(ebit - ebt, 0) AS DOUBLE) AS interest_coverage_ratio_op,
           CAST((net_profit_or_loss) / nullif(revenue, 0) AS DOUBLE) AS net_profit_margin,
           CAST((gross_profit) / nullif(revenue, 0) AS DOUBLE) AS gross_margin,
           CAST((ebit + coalesce(depreciation_and_or_amortisation, 0)) / nullif(revenue, 0) AS DOUBLE) AS ebitda_margin,
           CAST((ebit) / nullif(revenue, 0) AS DOUBLE) AS ebit_margin,
           CAST((net_profit_or_loss) / nullif(total_assets, 0) AS DOUBLE) AS return_on_assets,
           CAST((net_profit_or_loss) / nullif(total_assets - total_liabilities, 0) AS DOUBLE) AS return_on_equity,
           CAST((revenue) / nullif(revenue_previous, 0) - 1 AS DOUBLE) AS sales_growth,
           CAST((net_profit_or_loss) / nullif(net_profit_or_loss_previous, 0) - 1 AS DOUBLE) AS profit_growth,
           CAST((cost_of_sales) / nullif((inventory + inventory_previous) / 2, 0) AS DOUBLE) AS inventory_turnover,
           CAST((revenue) / nullif((trade_receivables + trade_receivables_previous) / 2, 0) AS DOUBLE) AS receivables_turnover
    FROM statements
)
