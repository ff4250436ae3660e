"""Streams restarted between arrivals end with exactly the batch results (rows made up for the tests)."""

import datetime as dt
import json
import os
from decimal import Decimal

from creditlens import schemas
from creditlens.plans import bank, bureau, workbooks
from creditlens.streaming.bureau import read_open_accounts, start_open_accounts
from creditlens.streaming.statements import compact_statement_rollup, read_statement_rollup, start_statement_rollup
from creditlens.streaming.workbooks import read_ingested, start_cell_ingest
from tests.compare import assert_same_rows

T = dt.datetime
D = dt.date


def test_statement_rollup_stream_handles_late_rows_and_restarts(spark, scratch):
    loans = spark.createDataFrame([(1, "L1", 10, 8, "SG", "SET-COMPLETE", T(2019, 6, 1)) + (None,) * 8],
                                  schemas.LOANS)
    rows = [("a", "L1", "b", D(2019, 5, 31), Decimal("10.00"), None, Decimal("1.00"), "USD", "s"),
            ("b", "L1", "b", D(2019, 4, 30), Decimal("5.00"), Decimal("2.00"), None, "SGD", "s"),
            ("c", "L1", "b", D(2019, 5, 31), Decimal("1.50"), None, None, "usd", "s"),
            ("d", "L1", "b", D(2019, 7, 31), Decimal("1.00"), None, None, "SGD", "s"),
            ("e", None, "b", D(2019, 5, 31), Decimal("1.00"), None, None, "SGD", "s")]
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    arrivals = [rows[:1], rows[3:], rows[1:3]]
    for i, part in enumerate(arrivals):
        spark.createDataFrame(part, schemas.BANK_STATEMENTS).write.parquet(f"{landing}/arrival-{i}")
        start_statement_rollup(spark, f"{landing}/*/*.parquet", checkpoint=ckpt, output=out).awaitTermination()
    start_statement_rollup(spark, f"{landing}/*/*.parquet", checkpoint=ckpt, output=out).awaitTermination()
    got = read_statement_rollup(spark, out, loans).toPandas()
    want = bank.statement_rollup(spark.createDataFrame(rows, schemas.BANK_STATEMENTS), loans).toPandas()
    assert_same_rows(got, want)
    assert sorted(got["deposit_sgd"]) == [5.0, 15.0]


def test_compacted_rollup_reads_the_same(spark, scratch):
    loans = spark.createDataFrame([(1, "L1", 10, 8, "SG", "SET-COMPLETE", T(2019, 6, 1)) + (None,) * 8],
                                  schemas.LOANS)
    rows = [("a", "L1", "b", D(2019, 5, 31), Decimal("10.00"), None, None, "SGD", "s"),
            ("b", "L1", "b", D(2019, 4, 30), Decimal("5.00"), None, None, "SGD", "s"),
            ("c", "L1", "b", D(2019, 5, 31), Decimal("2.00"), None, None, "SGD", "s")]
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    snap1, snap2 = os.path.join(scratch, "snap1"), os.path.join(scratch, "snap2")
    for i, part in enumerate([rows[:1], rows[1:2], rows[2:]]):
        spark.createDataFrame(part, schemas.BANK_STATEMENTS).write.parquet(f"{landing}/arrival-{i}")
        start_statement_rollup(spark, f"{landing}/*/*.parquet", checkpoint=ckpt, output=out).awaitTermination()
        if i == 1:
            compact_statement_rollup(spark, out, snap1)
    compact_statement_rollup(spark, out, snap2, previous_snapshot=snap1)
    plain = read_statement_rollup(spark, out, loans).toPandas()
    for snap in (snap1, snap2):
        assert_same_rows(read_statement_rollup(spark, out, loans, snapshot=snap).toPandas(), plain)
    assert sorted(plain["deposit_sgd"]) == [5.0, 12.0]


def test_bureau_stream_appends_each_report_once(spark, scratch):
    def blob(ind, closed):
        return json.dumps({"cbs_individual_id_number": ind, "cbs_account_status": [
            {"product_bank_type": "unsecured credit card", "date_closed": closed, "cash_advance": "abc",
             "full_payment": "nyy", "balance_transfer": "y"}]})
    rows = [(1, T(2019, 1, 1), blob("P1", None)), (1, T(2019, 1, 1), blob("P1", None)),
            (2, T(2019, 2, 1), blob("P2", "01/01/2019")), (3, T(2019, 3, 1), blob("P3", " "))]
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    for i, part in enumerate([rows[:2], rows[2:]]):
        spark.createDataFrame(part, schemas.REPORTS_BY_LOAN).write.parquet(f"{landing}/arrival-{i}")
        for _ in range(2):
            start_open_accounts(spark, f"{landing}/*/*.parquet", checkpoint=ckpt, output=out).awaitTermination()
    got = read_open_accounts(spark, out).toPandas()
    batch = bureau.open_accounts(bureau.parse_reports(spark.createDataFrame(rows, schemas.REPORTS_BY_LOAN)),
                                 ["loan_id", "created_time"]).toPandas()
    assert_same_rows(got[list(batch.columns)], batch)
    assert sorted(got["loan_id"]) == [1, 1, 3]


def test_workbook_stream_renumbers_folders_as_files_arrive(spark, scratch):
    def cells(path):
        return [(path, "Analysis", 2, 2, "Name of the Account Holder"), (path, "Analysis", 2, 3, path[-6:]),
                (path, "Summary", 1, 1, "x")]
    files = ["/w/A/b.xlsx", "/w/A/~$b.xlsx", "/w/B/c.xlsx", "/w/A/a.xlsx"]
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    for i, path in enumerate(files):
        spark.createDataFrame(cells(path), schemas.WORKBOOK_CELLS).write.parquet(f"{landing}/arrival-{i}")
        start_cell_ingest(spark, f"{landing}/*/*.parquet", checkpoint=ckpt, output=out).awaitTermination()
    got = read_ingested(spark, out).toPandas()
    every = spark.createDataFrame([c for p in files for c in cells(p)], schemas.WORKBOOK_CELLS)
    assert_same_rows(got, workbooks.ingest(every).toPandas())
    numbers = dict(zip(got["path"], got["file_no"]))
    assert numbers == {"/w/A/a.xlsx": 1, "/w/A/b.xlsx": 2, "/w/B/c.xlsx": 1}
