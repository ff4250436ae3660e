"""Declared schemas of the raw input tables.

Every reader in the package applies one of these, so a source that drifts (a
renamed column, a changed type) fails at the scan instead of deep in a job.
All columns are nullable; emptiness rules are enforced by the operators.
"""

from pyspark.sql import types as T

LOANS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("loan_code", T.StringType()),
    T.StructField("borrower_id", T.LongType()),
    T.StructField("product_id", T.IntegerType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("applied_amount", T.DoubleType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("applied_tenor", T.IntegerType()),
    T.StructField("tenor", T.IntegerType()),
    T.StructField("interest_rate", T.DoubleType()),
    T.StructField("interest_rate_effective", T.DoubleType()),
    T.StructField("grade", T.StringType()),
    T.StructField("origination_fee", T.DoubleType()),
])

MEMBERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("company_name", T.StringType()),
])

ALIASES = T.StructType([
    T.StructField("borrower_name", T.StringType()),
    T.StructField("id", T.LongType()),
])

MONEY = T.DecimalType(18, 2)

BANK_STATEMENTS = T.StructType([
    T.StructField("dms_id", T.StringType()),
    T.StructField("loan_code", T.StringType()),
    T.StructField("bank", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("deposit", MONEY),
    T.StructField("withdrawal", MONEY),
    T.StructField("balance", MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("source", T.StringType()),
])

BALANCE_SHEET = T.StructType([
    T.StructField("loan_code", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("level_3", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("created_time", T.TimestampNTZType()),
])

INCOME_STATEMENT = T.StructType([
    T.StructField("loan_code", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("level_2", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("created_time", T.TimestampNTZType()),
])

GRADES = T.StructType([
    T.StructField("loan_code", T.StringType()),
    T.StructField("brc_credit_payment_grade", T.StringType()),
    T.StructField("brc_number_of_employees", T.StringType()),
    T.StructField("bri_payment_grade_1", T.StringType()),
    T.StructField("bri_payment_grade_2", T.StringType()),
    T.StructField("cbs_risk_grade_1", T.StringType()),
    T.StructField("cbs_risk_grade_2", T.StringType()),
])

REPORTS_BY_LOAN = T.StructType([
    T.StructField("loan_id", T.LongType()),
    T.StructField("created_time", T.TimestampNTZType()),
    T.StructField("blob", T.StringType()),
])

REPORTS_BY_REQUEST = T.StructType([
    T.StructField("borrower_id", T.LongType()),
    T.StructField("cbs_request_date", T.DateType()),
    T.StructField("blob", T.StringType()),
])

WORKBOOK_CELLS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("col", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

# The JSON document held in each bureau report's blob column. Only the keys the
# features read are declared; unknown keys are ignored by from_json.
BUREAU_ACCOUNT = T.StructType([
    T.StructField("product_bank_type", T.StringType()),
    T.StructField("date_closed", T.StringType()),
    T.StructField("cash_advance", T.StringType()),
    T.StructField("full_payment", T.StringType()),
    T.StructField("balance_transfer", T.StringType()),
    T.StructField("credit_limit", T.StringType()),
    T.StructField("account_open_date", T.StringType()),
])

BUREAU_BALANCE = T.StructType([
    T.StructField("year_month", T.StringType()),
    T.StructField("unsecured_bal_int_bearing", T.StringType()),
])

BUREAU_REPORT = T.StructType([
    T.StructField("cbs_individual_id_number", T.StringType()),
    T.StructField("cbs_risk_grade", T.StringType()),
    T.StructField("cbs_number_of_accounts", T.StringType()),
    T.StructField("cbs_account_status", T.ArrayType(BUREAU_ACCOUNT)),
    T.StructField("cbs_unsecured_balances_interest_bearing_l6m", T.ArrayType(BUREAU_BALANCE)),
])

TABLES = {
    "loans": LOANS,
    "members": MEMBERS,
    "aliases": ALIASES,
    "bank_statements": BANK_STATEMENTS,
    "balance_sheet": BALANCE_SHEET,
    "income_statement": INCOME_STATEMENT,
    "grades": GRADES,
    "reports_by_loan": REPORTS_BY_LOAN,
    "reports_by_request": REPORTS_BY_REQUEST,
    "workbook_cells": WORKBOOK_CELLS,
}
