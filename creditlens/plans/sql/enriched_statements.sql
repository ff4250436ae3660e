-- Statement rows with their loan, borrower, creation date and company; rows dated after creation dropped.
SELECT s.*, l.id AS loan_id, l.borrower_id, CAST(l.created_at AS DATE) AS created_at_date, m.company_name
FROM bank_statements s
LEFT JOIN loans l ON s.loan_code = l.loan_code
LEFT JOIN members m ON m.id = l.borrower_id
WHERE NOT coalesce(s.date > CAST(l.created_at AS DATE), false)
