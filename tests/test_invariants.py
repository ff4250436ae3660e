"""Invariants over the test tables: one row per base loan, and results independent of partitioning."""

import pytest

from creditlens import jobs
from tests.compare import assert_same_rows, data_dir

PER_LOAN = ["bank_statement_features", "statement_window_totals", "financial_features", "bureau_features_by_loan",
            "workbook_features"]


@pytest.mark.parametrize("name", PER_LOAN)
def test_one_row_per_base_loan(spark, name):
    root = data_dir("sf0.01")
    out = getattr(jobs, name)(spark, root)
    base = jobs.development_base(spark, root)
    assert out.count() == base.count() == out.select("loan_code").distinct().count()


@pytest.mark.parametrize("name", ["screening_report", "bank_statement_features", "financial_statements",
                                  "bureau_features_by_request", "workbook_monthly_matrix"])
def test_results_do_not_depend_on_partitioning(spark, name):
    root = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(getattr(jobs, name)(spark, root).toPandas())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(results[0], results[1], rel=0.0)
