screening_catalogue AS (
    SELECT * FROM (VALUES
        ('deposit_sgd_trend_l6m', 'bank', true),
        ('deposit_sgd_vol_l6m', 'bank', false),
        ('deposit_sgd_avg_l6m', 'bank', true),
        ('withdrawal_sgd_trend_l6m', 'bank', false),
        ('withdrawal_sgd_vol_l6m', 'bank', false),
        ('withdrawal_sgd_avg_l6m', 'bank', false),
        ('balance_sgd_trend_l6m', 'bank', true),
        ('balance_sgd_vol_l6m', 'bank', false),
        ('balance_sgd_avg_l6m', 'bank', true),
        ('current_ratio', 'financial', true),
        ('quick_ratio', 'financial', true),
        ('cash_ratio', 'financial', true),
        ('debt_ratio', 'financial', false),
        ('debt_to_equity_ratio', 'financial', false),
        ('total_net_worth', 'financial', true),
        ('interest_coverage_ratio_ebitda', 'financial', true),
        ('interest_coverage_ratio_ebit', 'financial', true),
        ('interest_coverage_ratio_op', 'financial', true),
        ('net_profit_margin', 'financial', true),
        ('gross_margin', 'financial', true),
        ('ebitda_margin', 'financial', true),
        ('ebit_margin', 'financial', true),
        ('return_on_assets', 'financial', true),
        ('return_on_equity', 'financial', true),
        ('sales_growth', 'financial', true),
        ('profit_growth', 'financial', true),
        ('inventory_turnover', 'financial', true),
        ('receivables_turnover', 'financial', true),
        ('brc_credit_payment_grade_score', 'grades', false),
        ('bri_payment_grade_score', 'grades', false),
        ('cbs_risk_grade_score', 'grades', false),
        ('brc_number_of_employees', 'grades', true),
        ('unsecured_bal_int_bearing_avg_l6m', 'bureau', false),
        ('unsecured_bal_int_bearing_trend_l6m', 'bureau', false),
        ('worst_dq_status_l6m', 'bureau', false),
        ('partial_payment_count_l6m', 'bureau', false),
        ('cash_adv_ind_l6m', 'bureau', false)
    ) AS t(feature, family, higher_is_better)
),
financial_rows AS (
    SELECT f.*, b.created_at FROM features f JOIN base b ON f.loan_code = b.loan_code
),
grade_rows AS (
    SELECT b.def_ind, b.created_at, CAST(s.brc_score AS INTEGER) AS brc_credit_payment_grade_score,
           CAST(CASE WHEN s.bri2 > s.bri1 THEN s.bri2 ELSE s.bri1 END AS INTEGER) AS bri_payment_grade_score,
           CAST(CASE WHEN s.cbs2 > s.cbs1 THEN s.cbs2 ELSE s.cbs1 END AS INTEGER) AS cbs_risk_grade_score,
           s.brc_number_of_employees
    FROM base b LEFT JOIN scores s ON b.loan_code = s.loan_code
),
long AS (
    SELECT feature, def_ind AS label, vintage, value FROM (
        SELECT def_ind, CAST(year(created_at) AS INTEGER) AS vintage, CAST(deposit_sgd_trend_l6m AS DOUBLE) AS deposit_sgd_trend_l6m, CAST(deposit_sgd_vol_l6m AS DOUBLE) AS deposit_sgd_vol_l6m, CAST(deposit_sgd_avg_l6m AS DOUBLE) AS deposit_sgd_avg_l6m, CAST(withdrawal_sgd_trend_l6m AS DOUBLE) AS withdrawal_sgd_trend_l6m, CAST(withdrawal_sgd_vol_l6m AS DOUBLE) AS withdrawal_sgd_vol_l6m, CAST(withdrawal_sgd_avg_l6m AS DOUBLE) AS withdrawal_sgd_avg_l6m, CAST(balance_sgd_trend_l6m AS DOUBLE) AS balance_sgd_trend_l6m, CAST(balance_sgd_vol_l6m AS DOUBLE) AS balance_sgd_vol_l6m, CAST(balance_sgd_avg_l6m AS DOUBLE) AS balance_sgd_avg_l6m FROM bank_features
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (deposit_sgd_trend_l6m, deposit_sgd_vol_l6m, deposit_sgd_avg_l6m, withdrawal_sgd_trend_l6m, withdrawal_sgd_vol_l6m, withdrawal_sgd_avg_l6m, balance_sgd_trend_l6m, balance_sgd_vol_l6m, balance_sgd_avg_l6m))
    UNION ALL
    SELECT feature, def_ind AS label, vintage, value FROM (
        SELECT def_ind, CAST(year(created_at) AS INTEGER) AS vintage, CAST(current_ratio AS DOUBLE) AS current_ratio, CAST(quick_ratio AS DOUBLE) AS quick_ratio, CAST(cash_ratio AS DOUBLE) AS cash_ratio, CAST(debt_ratio AS DOUBLE) AS debt_ratio, CAST(debt_to_equity_ratio AS DOUBLE) AS debt_to_equity_ratio, CAST(total_net_worth AS DOUBLE) AS total_net_worth, CAST(interest_coverage_ratio_ebitda AS DOUBLE) AS interest_coverage_ratio_ebitda, CAST(interest_coverage_ratio_ebit AS DOUBLE) AS interest_coverage_ratio_ebit, CAST(interest_coverage_ratio_op AS DOUBLE) AS interest_coverage_ratio_op, CAST(net_profit_margin AS DOUBLE) AS net_profit_margin, CAST(gross_margin AS DOUBLE) AS gross_margin, CAST(ebitda_margin AS DOUBLE) AS ebitda_margin, CAST(ebit_margin AS DOUBLE) AS ebit_margin, CAST(return_on_assets AS DOUBLE) AS return_on_assets, CAST(return_on_equity AS DOUBLE) AS return_on_equity, CAST(sales_growth AS DOUBLE) AS sales_growth, CAST(profit_growth AS DOUBLE) AS profit_growth, CAST(inventory_turnover AS DOUBLE) AS inventory_turnover, CAST(receivables_turnover AS DOUBLE) AS receivables_turnover FROM financial_rows
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (current_ratio, quick_ratio, cash_ratio, debt_ratio, debt_to_equity_ratio, total_net_worth, interest_coverage_ratio_ebitda, interest_coverage_ratio_ebit, interest_coverage_ratio_op, net_profit_margin, gross_margin, ebitda_margin, ebit_margin, return_on_assets, return_on_equity, sales_growth, profit_growth, inventory_turnover, receivables_turnover))
    UNION ALL
    SELECT feature, def_ind AS label, vintage, value FROM (
        SELECT def_ind, CAST(year(created_at) AS INTEGER) AS vintage, CAST(brc_credit_payment_grade_score AS DOUBLE) AS brc_credit_payment_grade_score, CAST(bri_payment_grade_score AS DOUBLE) AS bri_payment_grade_score, CAST(cbs_risk_grade_score AS DOUBLE) AS cbs_risk_grade_score, CAST(brc_number_of_employees AS DOUBLE) AS brc_number_of_employees FROM grade_rows
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (brc_credit_payment_grade_score, bri_payment_grade_score, cbs_risk_grade_score, brc_number_of_employees))
    UNION ALL
    SELECT feature, def_ind AS label, vintage, value FROM (
        SELECT def_ind, CAST(year(created_at) AS INTEGER) AS vintage, CAST(unsecured_bal_int_bearing_avg_l6m AS DOUBLE) AS unsecured_bal_int_bearing_avg_l6m, CAST(unsecured_bal_int_bearing_trend_l6m AS DOUBLE) AS unsecured_bal_int_bearing_trend_l6m, CAST(worst_dq_status_l6m AS DOUBLE) AS worst_dq_status_l6m, CAST(partial_payment_count_l6m AS DOUBLE) AS partial_payment_count_l6m, CAST(cash_adv_ind_l6m AS DOUBLE) AS cash_adv_ind_l6m FROM bureau_by_loan
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (unsecured_bal_int_bearing_avg_l6m, unsecured_bal_int_bearing_trend_l6m, worst_dq_status_l6m, partial_payment_count_l6m, cash_adv_ind_l6m))
),
clean AS (
    SELECT feature, label, vintage, CASE WHEN NOT isnan(value) THEN value END AS value FROM long
)
