"""Hand-computed cases for the rules and edge cases of each operator.

All rows here are invented for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from creditlens import schemas
from creditlens.functions import expressions as X
from creditlens.operators.accuracy import accuracy_ratio
from creditlens.operators.population import development_base
from creditlens.plans import bank, bureau, financials, grades, workbooks

D = dt.date
T = dt.datetime


def loan(id_, code, borrower, created, status="SET-COMPLETE", product=8, country="SG"):
    return (id_, code, borrower, product, country, status, created, None, None, None, None, None, None, None, None)


def test_population_cutoff_is_midnight_and_exact(spark):
    loans = spark.createDataFrame([
        loan(1, "L1", 10, T(2019, 12, 31, 0, 0)),
        loan(2, "L2", 10, T(2019, 12, 31, 10, 0)),
        loan(3, "L3", 10, T(2018, 1, 1), status="set-complete"),
        loan(4, "L4", 10, T(2018, 1, 1), status="SET-DEFAULT", product=10),
        loan(5, "L5", 10, T(2018, 1, 1), country="MY"),
    ], schemas.LOANS)
    rows = {r.loan_code: r.def_ind for r in development_base(loans).collect()}
    assert rows == {"L1": 0, "L4": 1}


def test_month_lag_ignores_days(spark):
    df = spark.createDataFrame([(D(2019, 3, 1), D(2019, 2, 28)), (D(2020, 1, 31), D(2019, 12, 1))], "a date, d date")
    assert [r[0] for r in df.select(X.month_lag("a", "d")).collect()] == [1, 1]


def _statements(spark, rows):
    return spark.createDataFrame(rows, schemas.BANK_STATEMENTS)


def _money(x):
    return None if x is None else Decimal(str(x))


def test_rollup_converts_usd_and_sums_nulls_to_zero(spark):
    loans = spark.createDataFrame([loan(1, "L1", 10, T(2019, 6, 15))], schemas.LOANS)
    st = _statements(spark, [
        ("a", "L1", "b", D(2019, 1, 31), _money(100), None, None, "USD", "s"),
        ("b", "L1", "b", D(2019, 1, 31), _money(50), None, None, "SGD", "s"),
        ("c", "L1", "b", D(2019, 2, 28), None, None, None, "usd", "s"),
        ("d", "L1", "b", D(2019, 7, 31), _money(1), None, None, "SGD", "s"),
        ("e", "L1", "b", None, _money(1), None, None, "SGD", "s"),
    ])
    out = {r.date: (r.deposit_sgd, r.withdrawal_sgd, r.rows) for r in bank.statement_rollup(st, loans).collect()}
    assert out == {D(2019, 1, 31): (185.0, 0.0, 2), D(2019, 2, 28): (0.0, 0.0, 1)}


def test_enriched_keeps_null_dates_and_unknown_loans(spark):
    loans = spark.createDataFrame([loan(1, "L1", 10, T(2019, 6, 15))], schemas.LOANS)
    members = spark.createDataFrame([(10, "Example Co")], schemas.MEMBERS)
    st = _statements(spark, [
        ("a", "L1", "b", None, _money(1), None, None, "SGD", "s"),
        ("b", "L1", "b", D(2019, 6, 16), _money(1), None, None, "SGD", "s"),
        ("c", "ZZ", "b", D(2030, 1, 1), _money(1), None, None, "SGD", "s"),
        ("d", None, "b", D(2019, 1, 1), _money(1), None, None, "SGD", "s"),
    ])
    kept = {r.dms_id: r.company_name for r in bank.enriched_statements(st, loans, members).collect()}
    assert kept == {"a": "Example Co", "c": None, "d": None}
    orphans = sorted(r.dms_id for r in bank.orphan_statements(st, loans).collect())
    assert orphans == ["c", "d"]


def _monthly(spark, created, by_lag):
    loans = spark.createDataFrame([loan(1, "L1", 10, created, status="SET-DEFAULT")], schemas.LOANS)
    rows = []
    for lag, value in by_lag.items():
        y, m = created.year, created.month - lag
        while m <= 0:
            y, m = y - 1, m + 12
        rows.append((f"a{lag}", "L1", "b", D(y, m, 1), _money(value), _money(value), _money(value), "SGD", "s"))
    return loans, _statements(spark, rows)


def test_window_statistics(spark):
    loans, st = _monthly(spark, T(2019, 12, 20), {0: 999, 1: 60, 2: 50, 3: 40, 4: 30, 5: 20, 6: 10, 7: 999})
    base = development_base(loans)
    r = bank.bank_features(base, st, loans).first()
    assert r.deposit_sgd_avg_l6m == pytest.approx(35)
    assert r.deposit_sgd_trend_l6m == pytest.approx(1.5)
    assert r.deposit_sgd_vol_l6m == pytest.approx(5 / 6)
    totals = bank.statement_window_totals(base, st, loans).first()
    assert (totals.deposit_sgd_sum_l6m, totals.dates_l6m) == (210.0, 6)


def test_trend_needs_both_halves(spark):
    loans, st = _monthly(spark, T(2019, 12, 20), {1: 10, 2: 20, 3: 30})
    r = bank.bank_features(development_base(loans), st, loans).first()
    assert (r.deposit_sgd_f3m, r.deposit_sgd_l3m, r.deposit_sgd_trend_l6m) == (None, None, None)
    assert r.deposit_sgd_avg_l6m == pytest.approx(20)


def test_safe_divide(spark):
    df = spark.createDataFrame([(5.0, 0.0), (0.0, 0.0), (-1.0, 0.0), (1.0, 4.0)], "a double, b double")
    null_mode = [r[0] for r in df.select(X.safe_divide("a", "b")).collect()]
    inf_mode = [r[0] for r in df.select(X.safe_divide("a", "b", "inf")).collect()]
    assert null_mode == [None, None, None, 0.25]
    assert inf_mode == [float("inf"), None, float("-inf"), 0.25]


def test_nan_is_missing(spark):
    df = spark.createDataFrame([(10.0,), (float("nan"),)], "v double")
    assert df.select(F.avg(X.nan_to_null("v"))).first()[0] == 10.0


def _items(spark, rows, kind="balance_sheet"):
    schema = schemas.BALANCE_SHEET if kind == "balance_sheet" else schemas.INCOME_STATEMENT
    return spark.createDataFrame(rows, schema)


def test_label_rules(spark):
    df = spark.createDataFrame([("trade creditors",), ("total current assets",), ("non-current assets",),
                                ("current assets",), ("Total Assets",)], "label string")
    got = [r[0] for r in df.select(X.line_item_metric("label", financials.BALANCE_SHEET.rules)).collect()]
    assert got == ["trade_receivables", None, None, "current_assets", None]
    inc = spark.createDataFrame([("ebitda",), ("bad debts",), ("interest income",)], "label string")
    got = [r[0] for r in inc.select(X.line_item_metric("label", financials.INCOME_STATEMENT.rules)).collect()]
    assert got == ["ebit", "ebt", None]


def _fin_loans(spark):
    return spark.createDataFrame([
        loan(1, "OLD", 7, T(2019, 1, 10)),
        loan(2, "NEW", 7, T(2019, 6, 10)),
        loan(3, "NONE", 8, T(2019, 6, 10)),
        loan(4, "FUT", 9, T(2017, 6, 10)),
    ], schemas.LOANS)


def test_restatement_and_asof(spark):
    loans = _fin_loans(spark)
    t0, t1 = T(2019, 1, 1), T(2019, 6, 1)
    bs = _items(spark, [
        ("OLD", D(2018, 12, 31), "total assets", 100.0, t0),
        ("NEW", D(2018, 12, 31), "total assets", 120.0, t1),
        ("NEW", D(2018, 12, 31), "total liabilities", 20.0, t1),
        ("OLD", D(2017, 12, 31), "total assets", None, t0),
        ("FUT", D(2018, 12, 31), "total assets", 50.0, t0),
        ("OLD", D(2019, 6, 10), "total assets", 10.0, t0),
    ])
    inc = _items(spark, [], "income_statement")
    stmts = financials.financial_statements(bs, inc, loans)
    rows = {(r.borrower_id, r.date): r.total_assets for r in stmts.collect()}
    assert rows[(7, D(2018, 12, 31))] == 120.0
    assert (7, D(2017, 12, 31)) not in rows
    base = development_base(loans)
    feats = {r.loan_code: r for r in financials.financial_features(base, stmts).collect()}
    assert feats["OLD"].period_date == D(2018, 12, 31)
    assert feats["NEW"].period_date == D(2019, 6, 10)
    assert feats["NONE"].period_date is None and feats["FUT"].period_date is None
    dropped = {r.loan_code for r in financials.financial_features(base, stmts, drop_future_only=True).collect()}
    assert dropped == {"OLD", "NEW", "NONE"}
    # The later loan's filing replaces the borrower's figures for every loan of the borrower.
    assert feats["OLD"].debt_ratio == pytest.approx(20 / 120) and feats["OLD"].total_net_worth == 100.0


def test_previous_period_growth_and_quick_ratio(spark):
    loans = spark.createDataFrame([loan(1, "L1", 7, T(2019, 6, 1))], schemas.LOANS)
    t = T(2019, 1, 1)
    inc = _items(spark, [("L1", D(2015, 12, 31), "revenue", 100.0, t),
                         ("L1", D(2018, 12, 31), "revenue", 150.0, t)], "income_statement")
    bs = _items(spark, [("L1", D(2018, 12, 31), "current assets", 200.0, t),
                        ("L1", D(2018, 12, 31), "current liabilities", 100.0, t)])
    stmts = financials.financial_statements(bs, inc, loans)
    r = financials.financial_features(development_base(loans), stmts).first()
    assert r.sales_growth == pytest.approx(0.5)
    assert r.quick_ratio == pytest.approx(2.0)


def test_worst_grade(spark):
    df = spark.createDataFrame([(2, 5), (2, None), (None, 5)], "a int, b int")
    assert [r[0] for r in df.select(X.worst_grade("a", "b")).collect()] == [5, 2, None]
    assert [r[0] for r in df.select(X.worst_grade("a", "b", skip_nulls=True)).collect()] == [5, 2, 5]


def test_grade_scores_are_exact(spark):
    g = spark.createDataFrame([("L1", " FAIR", "1,200", "bb", "CC", "HZ", "-"),
                               ("L2", "POOR", " 12 ", "AA", None, None, "GG")], schemas.GRADES)
    rows = {r.loan_code: r for r in grades.grade_scores(g).collect()}
    assert rows["L1"].brc_credit_payment_grade_score is None and rows["L1"].brc_number_of_employees is None
    assert rows["L1"].bri_payment_grade_score is None and rows["L1"].cbs_risk_grade_score == 9
    assert rows["L2"].brc_credit_payment_grade_score == 6 and rows["L2"].brc_number_of_employees == 12.0
    assert rows["L2"].bri_payment_grade_score == 1 and rows["L2"].cbs_risk_grade_score is None


def _report(spark, rows):
    return spark.createDataFrame(rows, schemas.REPORTS_BY_LOAN)


def _blob(individual, accounts=None, balances=None):
    import json
    doc = {"cbs_individual_id_number": individual}
    if accounts is not None:
        doc["cbs_account_status"] = accounts
    if balances is not None:
        doc["cbs_unsecured_balances_interest_bearing_l6m"] = balances
    return json.dumps(doc)


def _acc(closed=None, ca="a", fp="y", bt="n", product="unsecured credit card"):
    return {"product_bank_type": product, "date_closed": closed, "cash_advance": ca, "full_payment": fp,
            "balance_transfer": bt}


def test_open_accounts_and_history_features(spark):
    t = T(2019, 1, 1)
    reports = _report(spark, [
        (1, t, _blob("P1", [_acc(None), _acc(""), _acc("01/02/2019"), _acc("junk")])),
        (2, t, _blob("P1", [_acc(fp="nyyyyyn"), _acc(fp="nnyyyy")])),
        (3, t, _blob("P1", [_acc(bt="nnnnnny")])),
        (4, t, _blob("P1", [_acc(ca="aabaaaw"), _acc(ca="aaacaa")])),
        (5, t, _blob("P1", None, None)),
    ])
    acc = bureau.open_accounts(bureau.parse_reports(reports), ["loan_id"])
    assert sorted(r.loan_id for r in acc.where("loan_id = 1").collect()) == [1, 1]
    feats = {r.loan_id: r for r in bureau.account_features(acc, ["loan_id", bureau.INDIVIDUAL]).collect()}
    assert feats[2].partial_payment_count_l6m == 2
    assert feats[3].cash_adv_ind_l6m == 0
    assert feats[4].worst_dq_status_l6m == 3
    assert 5 not in feats


def test_bureau_balances_oldest_six_and_worst_individual(spark):
    t = T(2019, 1, 1)
    months = [{"year_month": f"2019-{m:02d}", "unsecured_bal_int_bearing": str(m)} for m in range(1, 8)]
    months.append({"year_month": "junk", "unsecured_bal_int_bearing": "5"})
    months.append({"year_month": "Aug 2019", "unsecured_bal_int_bearing": "-5"})
    reports = _report(spark, [
        (1, t, _blob("P1", [_acc(ca="aabaaa")], months)),
        (1, t, _blob("P2", [_acc(ca="aaaaad")], [])),
    ])
    loans = spark.createDataFrame([loan(1, "L1", 10, T(2019, 12, 1))], schemas.LOANS)
    base = development_base(loans)
    per = {r.cbs_individual_id_number: r for r in bureau.features_by_individual(
        bureau.base_reports(base, reports), bureau.LOAN_REPORTS).collect()}
    assert per["P1"].unsecured_bal_int_bearing_avg_l6m == pytest.approx(3.5)
    assert per["P1"].unsecured_bal_int_bearing_trend_l6m == pytest.approx(1.5)
    assert per["P2"].unsecured_bal_int_bearing_avg_l6m is None
    rows = bureau.bureau_features_by_loan(base, reports).collect()
    assert len(rows) == 1 and rows[0].worst_dq_status_l6m == 4


def test_accuracy_ratio_example(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 1), (2.0, 0), (3.0, 0), (3.0, 1), (4.0, 0), (5.0, 0), (None, 1)],
                               "v double, def_ind int")
    r = accuracy_ratio(df, "v", higher_is_better=True).first()
    assert r.ar == pytest.approx(2 / 3)
    assert (r.defaults, r.scored, r.total) == (3, 7, 8)
    none = spark.createDataFrame([(1.0, 0), (2.0, 0)], "v double, def_ind int")
    assert accuracy_ratio(none, "v").first().ar is None


def _cells(spark, rows):
    return spark.createDataFrame(rows, schemas.WORKBOOK_CELLS)


def test_workbook_file_rules_and_aliases(spark):
    cells = _cells(spark, [
        ("/w/Ann/a.xlsx", "Analysis", 2, 2, "Name of the Account Holder"),
        ("/w/Ann/a.xlsx", "Analysis", 2, 3, "Example Holder"),
        ("/w/Ann/~$a.xlsx", "Analysis", 2, 2, "Name of the Account Holder"),
        ("/w/Ann/b.csv", "Analysis", 2, 2, "Name of the Account Holder"),
        ("/w/Bob/c.xlsx", "Analysis", 2, 2, "Name of the Account Holder"),
        ("/w/Bob/c.xlsx", "Analysis", 2, 3, "Unknown Holder"),
        ("/w/Bob/B.xlsx", "Summary", 1, 1, "x"),
    ])
    files = {r.path: (r.officer, r.file_no) for r in workbooks.workbook_files(cells).collect()}
    assert files == {"/w/Ann/a.xlsx": ("Ann", 1), "/w/Bob/B.xlsx": ("Bob", 1), "/w/Bob/c.xlsx": ("Bob", 2)}
    aliases = spark.createDataFrame([("Example Holder", 42), ("Example Holder ", 43)], schemas.ALIASES)
    resolved = {r.path: r.borrower_id for r in workbooks.borrower_resolution(workbooks.header(cells), aliases).collect()}
    assert resolved["/w/Ann/a.xlsx"] == 42 and resolved["/w/Bob/c.xlsx"] is None


def test_workbook_matrix_and_header_check(spark):
    rows = [("/w/A/x.xlsx", "Analysis", r, c, v) for r, c, v in [
        (2, 2, "Name of the Account Holder"), (2, 3, "H"), (3, 2, "Address"), (3, 3, "Somewhere"),
        (4, 2, "Name of the Bank"), (4, 3, "Bank"), (5, 2, "Account Number"), (5, 3, "1"),
        (6, 2, "PAN"), (6, 3, "USD"), (7, 2, "PAN"), (7, 3, "SGD"),
        (9, 3, "2019-01-01"), (9, 4, "2019-02-01"), (9, 5, "TOTAL"), (9, 6, "last"),
        (10, 2, "Total No. of Credit Transactions"), (10, 3, "4"), (10, 4, "6"), (10, 5, "10"),
        (11, 2, "Percentage Swing of MoM Deposit "), (11, 3, "-"), (11, 4, "0.5"),
        (12, 2, "Dates of Min EOD Balance"), (12, 3, "01/01/2019"),
    ]]
    cells = _cells(spark, rows)
    h = workbooks.header(cells).first()
    assert h.currency is None and h.header_ok is False and h.holder_name == "H"
    m = {r.col: r for r in workbooks.monthly_matrix(cells).collect()}
    assert sorted(m) == [3, 4]
    assert (m[3].order, m[4].order) == (1, 0)
    assert m[3].month == D(2019, 1, 1) and m[3].total_no_credit_txn == 4.0
    assert m[3].pct_swing_mom_deposit is None and m[4].pct_swing_mom_deposit == 0.5
    assert m[3].dates_of_min_eod_balance == "01/01/2019"


def test_duplicate_workbooks_verified_copies(spark):
    base_cells = [(2, 2, "Name of the Account Holder"), (2, 3, "H"), (5, 5, None)]
    rows = []
    for p in ("/w/A/x.xlsx", "/w/B/x.xlsx", "/w/C/y.xlsx"):
        rows += [(p, "Analysis", r, c, v) for r, c, v in base_cells]
    rows += [("/w/D/z.xlsx", "Analysis", r, c, v) for r, c, v in base_cells[:2]]
    rows += [("/w/E/q.xlsx", "Analysis", r, c, v) for r, c, v in base_cells[:2] + [(5, 5, "")]]
    rows += [("/w/B/x.xlsx", "Summary", 1, 1, "differs only outside Analysis")]
    out = {r.path: (r.copies, r.first_path) for r in workbooks.duplicate_workbooks(_cells(spark, rows)).collect()}
    assert out == {p: (3, "/w/A/x.xlsx") for p in ("/w/A/x.xlsx", "/w/B/x.xlsx", "/w/C/y.xlsx")}
