-- Grade features where the worse of two grades ignores a missing one.
WITH {base}, {grades}
SELECT b.loan_code, b.def_ind, CAST(s.brc_score AS INTEGER) AS brc_credit_payment_grade_score,
       CAST(greatest(s.bri1, s.bri2) AS INTEGER) AS bri_payment_grade_score,
       CAST(greatest(s.cbs1, s.cbs2) AS INTEGER) AS cbs_risk_grade_score,
       s.brc_number_of_employees
FROM base b LEFT JOIN scores s ON b.loan_code = s.loan_code
