"""Tables that are replaced in parts, written in order, and kept up to date (rows made up for the tests)."""

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from creditlens import jobs
from creditlens.operators.changes import change_log
from creditlens.plans.statement_store import refresh_statements
from creditlens.sources.sinks import PartitionedStore, write_table
from tests.compare import assert_same_rows, data_dir

SCHEMA = "id int, year int, v string"


def rows(store, **kwargs):
    return sorted(map(tuple, store.read(SCHEMA, **kwargs).collect()))


def test_only_named_partitions_are_replaced(spark, scratch):
    store = PartitionedStore(spark, os.path.join(scratch, "t"))
    assert rows(store) == []
    first = [(1, 2018, "a"), (2, 2019, "b"), (3, 2020, None)]
    store.replace(spark.createDataFrame(first, SCHEMA), F.col("year"), ["2018", "2019", "2020"])
    assert rows(store) == first
    held = store._partitions()[1]
    store.replace(spark.createDataFrame([(4, 2019, "c"), (9, 2018, "ignored")], SCHEMA), F.col("year"), ["2019", "2020"])
    assert rows(store) == [(1, 2018, "a"), (4, 2019, "c")]
    assert rows(store, partitions=["2019"]) == [(4, 2019, "c")]
    assert store._partitions()[1]["2018"] == held["2018"]
    store.replace(spark.createDataFrame([], SCHEMA), F.col("year"), ["2018", "2019"])
    assert rows(store) == []


def test_a_run_that_fails_leaves_the_table_as_it_was(spark, scratch):
    store = PartitionedStore(spark, os.path.join(scratch, "t"))
    good = [(i, 2018 + i % 2, "x") for i in range(20)]
    store.replace(spark.createDataFrame(good, SCHEMA), F.col("year"), ["2018", "2019"])
    # One task fails after others may have written their files.
    bad = spark.range(20).repartition(4).select(
        F.col("id").cast("int"), F.lit(2018).alias("year"),
        F.when(F.col("id") == 13, F.raise_error(F.lit("stopped on purpose"))).otherwise("new").cast("string").alias("v"))
    with pytest.raises(Exception, match="stopped on purpose"):
        store.replace(bad, F.col("year"), ["2018"])
    assert rows(store) == sorted(good)
    store.replace(bad.where("id < 13"), F.col("year"), ["2018"])
    assert len(rows(store, partitions=["2018"])) == 13 and len(rows(store)) == 23


def test_files_read_in_sequence_are_sorted(spark, scratch):
    table = spark.range(5000).repartition(7).select(
        F.when(F.col("id") % 50 != 0, F.pmod(F.xxhash64("id"), F.lit(900))).alias("k"), "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = write_table(table, os.path.join(scratch, "sorted"), order_by=[F.desc_nulls_first("k"), F.col("id")])
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    got = [tuple(r) for f in files for r in spark.read.parquet(os.path.join(path, f)).collect()]
    assert got == sorted(map(tuple, table.collect()), key=lambda r: (r[0] is not None, -(r[0] or 0), r[1]))
    assert len(files) > 1


def test_change_log_names_what_differs(spark):
    schema = "k int, a double, B string"
    old = spark.createDataFrame([(1, 1.0, "x"), (2, float("nan"), None), (3, 1.0, "x"), (None, 1.0, None), (5, None, None)], schema)
    new = spark.createDataFrame([(1, 2.0, "y"), (2, float("nan"), None), (4, None, "z"), (None, None, None), (6, None, None)], schema)
    got = {r.k: (r.change, r.changed_columns) for r in change_log(old, new, ["k"]).collect()}
    assert got == {1: ("changed", ["B", "a"]), 3: ("removed", ["B", "a"]), 4: ("added", ["B"]), None: ("changed", ["a"]),
                   5: ("removed", []), 6: ("added", [])}


def test_stored_statements_follow_uploads(spark, scratch):
    lake = jobs.Lake(spark, data_dir("sf0.01"))
    known = F.col("created_time") < F.lit(dt.datetime(2020, 1, 1))
    early = jobs.financials.financial_statements(lake.balance_sheet.where(known), lake.income_statement.where(known), lake.loans)
    late = jobs.financials.financial_statements(lake.balance_sheet, lake.income_statement, lake.loans)
    path = os.path.join(scratch, "statements")
    first = refresh_statements(early, path)
    assert first.where("change != 'added'").count() == 0 and first.count() == early.count()
    log = refresh_statements(late, path)
    ranks = ["recency_order_balance_sheet", "recency_order_income_statement"]
    plain = late.drop(*ranks)
    stored = PartitionedStore(spark, path).read(plain.schema)
    assert_same_rows(stored.toPandas(), plain.toPandas())
    want = change_log(early.drop(*ranks), plain, ["borrower_id", "date"])
    assert log.count() == want.count() > 0 and log.exceptAll(want).count() == 0
    assert refresh_statements(late, path).count() == 0


def test_command_line_needs_no_further_settings(scratch):
    out = os.path.join(scratch, "out")
    os.makedirs(os.path.join(scratch, "conf"))
    done = subprocess.run(
        [sys.executable, "-m", "creditlens.cli", "--root", data_dir("sf0.001"), "--out", out, "deposit_average_ar"],
        env=os.environ | {"SPARK_CONF_DIR": os.path.join(scratch, "conf"), "PYTHONPATH": os.pathsep.join(sys.path),
                          "SPARK_SUBMIT_OPTS": "-Dspark.ui.enabled=false"}, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(f.endswith(".parquet") for f in os.listdir(os.path.join(out, "deposit_average_ar.parquet")))
