-- Per base loan and grades row: grade scores (the second grade wins only when known and worse) and head count.
WITH {base}, {grades}
SELECT b.loan_code, b.def_ind, CAST(s.brc_score AS INTEGER) AS brc_credit_payment_grade_score,
       CAST(CASE WHEN s.bri2 > s.bri1 THEN s.bri2 ELSE s.bri1 END AS INTEGER) AS bri_payment_grade_score,
       CAST(CASE WHEN s.cbs2 > s.cbs1 THEN s.cbs2 ELSE s.cbs1 END AS INTEGER) AS cbs_risk_grade_score,
       s.brc_number_of_employees
FROM base b LEFT JOIN scores s ON b.loan_code = s.loan_code
