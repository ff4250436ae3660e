-- Open accounts of every loan bureau report with repaired history names and six-month prefixes.
WITH {bureau_parse}
SELECT * FROM loan_accounts
