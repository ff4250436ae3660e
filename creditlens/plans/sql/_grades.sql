scores AS (
    SELECT loan_code,
           CASE brc_credit_payment_grade WHEN 'STRONG' THEN 1 WHEN 'GOOD' THEN 2 WHEN 'FAIR' THEN 3
                WHEN 'MARGINAL' THEN 4 WHEN 'WEAK' THEN 5 WHEN 'POOR' THEN 6 END AS brc_score,
           CASE bri_payment_grade_1 WHEN 'AA' THEN 1 WHEN 'BB' THEN 2 WHEN 'CC' THEN 3 WHEN 'DD' THEN 4 WHEN 'EE' THEN 5
                WHEN 'FF' THEN 6 WHEN 'GG' THEN 7 WHEN 'HH' THEN 8 WHEN 'CX' THEN 9 WHEN 'GX' THEN 9 WHEN 'HX' THEN 9
                WHEN 'HZ' THEN 9 END AS bri1,
           CASE bri_payment_grade_2 WHEN 'AA' THEN 1 WHEN 'BB' THEN 2 WHEN 'CC' THEN 3 WHEN 'DD' THEN 4 WHEN 'EE' THEN 5
                WHEN 'FF' THEN 6 WHEN 'GG' THEN 7 WHEN 'HH' THEN 8 WHEN 'CX' THEN 9 WHEN 'GX' THEN 9 WHEN 'HX' THEN 9
                WHEN 'HZ' THEN 9 END AS bri2,
           CASE cbs_risk_grade_1 WHEN 'AA' THEN 1 WHEN 'BB' THEN 2 WHEN 'CC' THEN 3 WHEN 'DD' THEN 4 WHEN 'EE' THEN 5
                WHEN 'FF' THEN 6 WHEN 'GG' THEN 7 WHEN 'HH' THEN 8 WHEN 'CX' THEN 9 WHEN 'GX' THEN 9 WHEN 'HX' THEN 9
                WHEN 'HZ' THEN 9 END AS cbs1,
           CASE cbs_risk_grade_2 WHEN 'AA' THEN 1 WHEN 'BB' THEN 2 WHEN 'CC' THEN 3 WHEN 'DD' THEN 4 WHEN 'EE' THEN 5
                WHEN 'FF' THEN 6 WHEN 'GG' THEN 7 WHEN 'HH' THEN 8 WHEN 'CX' THEN 9 WHEN 'GX' THEN 9 WHEN 'HX' THEN 9
                WHEN 'HZ' THEN 9 END AS cbs2,
           CASE WHEN isfinite(TRY_CAST(trim(brc_number_of_employees) AS DOUBLE))
                THEN TRY_CAST(trim(brc_number_of_employees) AS DOUBLE) END AS brc_number_of_employees
    FROM grades WHERE loan_code IS NOT NULL
)
