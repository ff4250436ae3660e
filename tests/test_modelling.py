"""The modelling table, request features, validation over time and scores of running loans (made-up loans)."""

import datetime as dt
import os
import random

import pytest

from creditlens import jobs
from creditlens.plans import bureau, feature_table, scorecard
from tests.compare import assert_same_rows, data_dir

BASE = "loan_code string, borrower_id long, created_at timestamp_ntz, def_ind int"


def test_families_meet_in_one_row_per_loan(spark):
    day = dt.datetime(2018, 5, 1, 9)
    base = spark.createDataFrame([("A", 1, day, 1), ("B", 1, day, 0), ("C", None, day, None)], BASE)
    grades = spark.createDataFrame([("A", 2, 50.0), ("A", 5, None), ("A", None, 7.0), ("B", None, None)],
                                   "loan_code string, cbs_risk_grade_score int, brc_number_of_employees double")
    ratios = spark.createDataFrame([("B", -1.5), ("C", None)], "loan_code string, debt_ratio double")
    got = feature_table.combine_families(base, [(grades, ("cbs_risk_grade_score", "brc_number_of_employees")),
                                                (ratios, ("debt_ratio",))])
    assert sorted(map(tuple, got.collect())) == [
        ("A", 1, day, 1, 5, 7.0, None), ("B", 1, day, 0, None, None, -1.5), ("C", None, day, None, None, None, None)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feature_table_holds_the_values_of_each_family(spark, scale):
    root = data_dir(scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    table = jobs.loan_feature_table(spark, root)
    assert table.columns == ["loan_code", *feature_table.LOAN, *feature_table.FEATURES] and len(table.columns) == 60
    assert_same_rows(table.select("loan_code", "def_ind").toPandas(),
                     jobs.development_base(spark, root).select("loan_code", "def_ind").toPandas())
    for job, names in ((jobs.bank_statement_features, feature_table.BANK), (jobs.workbook_features, jobs.workbooks.FEATURES),
                       (jobs.financial_features, jobs.financials.RATIOS), (jobs.bureau_features_by_loan, bureau.FEATURES)):
        assert_same_rows(table.select("loan_code", *names).toPandas(), job(spark, root).select("loan_code", *names).toPandas())


def test_loans_take_their_borrowers_latest_request(spark):
    def blob(balance, history):
        return ('{"cbs_individual_id_number": "%s", "cbs_account_status": [{"date_closed": null, "full_payment": "%s",'
                ' "cash_advance": "%s"}], "cbs_unsecured_balances_interest_bearing_l6m": [{"year_month": "2018-01",'
                ' "unsecured_bal_int_bearing": "%s"}]}' % (history, history, history, balance))
    reports = [(1, dt.date(2018, 1, 5), blob(100, "nb")), (1, dt.date(2018, 3, 1), blob(300, "x")),
               (1, dt.date(2018, 3, 1), blob(200, "nnc")), (1, None, blob(999, "d")), (1, dt.date(2019, 1, 1), blob(999, "d")),
               (2, dt.date(2018, 1, 1), blob(5, "n")), (2, dt.date(2018, 2, 1), '{"cbs_remarks": "no arrays"}')]
    reports = spark.createDataFrame(reports, "borrower_id long, cbs_request_date date, blob string")
    loans = [("on the day", 1, dt.datetime(2018, 3, 1, 0, 0), 0), ("before", 1, dt.datetime(2018, 2, 28, 23), 1),
             ("too early", 1, dt.datetime(2018, 1, 4), 0), ("empty latest", 2, dt.datetime(2019, 1, 1), 0),
             ("nobody", 3, dt.datetime(2019, 1, 1), 0)]
    got = bureau.bureau_features_by_request_for_loans(spark.createDataFrame(loans, BASE), reports)
    rows = {r.loan_code: (r.cbs_request_date, r.unsecured_bal_int_bearing_avg_l6m, r.partial_payment_count_l6m,
                          r.worst_dq_status_l6m) for r in got.collect()}
    assert rows == {"on the day": (dt.date(2018, 3, 1), 300.0, 2, 3), "before": (dt.date(2018, 1, 5), 100.0, 1, 2),
                    "too early": (None,) * 4, "empty latest": (dt.date(2018, 2, 1), None, None, None), "nobody": (None,) * 4}


def closed_loans(seed, flip_from=None):
    rng = random.Random(seed)
    rows = []
    for i in range(1600):
        year, risk = 2015 + i % 4, rng.gauss(0, 1)
        bad = int(risk + rng.gauss(0, 0.7) > 1)
        rows.append((f"L{i}", dt.datetime(year, 6, 1), 1 - bad if flip_from and year >= flip_from else bad,
                     risk if rng.random() > 0.1 else None, rng.gauss(0, 1)))
    return rows


MODEL = "loan_code string, created_at timestamp_ntz, def_ind int, risk double, junk double"


def test_validation_without_defaults_to_learn_from(spark):
    day = dt.datetime(2015, 1, 1)
    rows = [("A", day, 0, 1.0, 0.0), ("B", day.replace(year=2016), 1, 2.0, 0.0), ("C", day.replace(year=2017), 0, 3.0, 0.0)]
    got = {r.vintage: r for r in scorecard.validate_by_vintage(spark.createDataFrame(rows, MODEL), ["risk"]).collect()}
    assert (got[2016].mean_pd, got[2016].ar) == (None, None)
    assert got[2017].mean_pd is not None and got[2017].ar is None
    assert scorecard.validate_by_vintage(spark.createDataFrame(rows[:1], MODEL), ["risk"]).count() == 0


def test_points_are_finite_for_certain_defaults(spark):
    rows = [(f"L{i}", dt.datetime(2015, 1, 1), int(i % 2), 1.0 * (i % 2), 0.0) for i in range(40)]
    table = spark.createDataFrame(rows, MODEL)
    extreme = spark.createDataFrame([("far", rows[0][1], 0, 1e6, 0.0), ("near", rows[0][1], 0, -1e6, 0.0)], MODEL)
    got = {r.loan_code: r for r in scorecard.score(scorecard.fit_scorecard(table, ["risk"]), extreme, keep=["loan_code"]).collect()}
    assert got["far"].pd == 1 and got["near"].pd == 0 and -1e9 < got["far"].score < got["near"].score < 1e9


def test_every_running_loan_is_scored(spark):
    root = data_dir("sf0.01")
    loans = jobs.Lake(spark, root).loans.where("country_code = 'SG' and product_id in (8, 10) and status = 'ACTIVE'")
    got = jobs.active_loan_scores(spark, root)
    assert got.columns == ["loan_code", "borrower_id", "created_at", "pd"]
    assert got.where("pd between 0 and 1").count() == got.count() == loans.count() > 0
    assert_same_rows(got.drop("pd").toPandas(), loans.select("loan_code", "borrower_id", "created_at").toPandas())
