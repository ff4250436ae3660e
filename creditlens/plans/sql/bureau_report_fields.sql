-- Top-level fields of each loan bureau report.
SELECT loan_id, created_time,
       json_extract_string(blob, '$.cbs_individual_id_number') AS cbs_individual_id_number,
       json_extract_string(blob, '$.cbs_risk_grade') AS cbs_risk_grade,
       json_extract_string(blob, '$.cbs_number_of_accounts') AS cbs_number_of_accounts,
       TRY_CAST(trim(json_extract_string(blob, '$.cbs_number_of_accounts')) AS INTEGER) AS number_of_accounts,
       CAST(coalesce(json_array_length(blob, '$.cbs_account_status'), 0) AS INTEGER) AS accounts_listed,
       CAST(coalesce(json_array_length(blob, '$.cbs_unsecured_balances_interest_bearing_l6m'), 0) AS INTEGER) AS balances_listed
FROM reports_by_loan
