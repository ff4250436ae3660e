"""Bank-analysis workbooks: from decoded cells to six-month borrower features.

A workbook's ``Analysis`` sheet holds a key-value header (account holder,
address, bank, account number and currency in columns 2 and 3) above a
metric-by-month matrix: a row of month headings, then one row per metric.
Everything here works on the long cell table (path, sheet, row, col, value),
so a folder of many workbooks is processed as ordinary DataFrame joins and
aggregations keyed by path; no workbook is ever handled whole in Python.

Files sit in one folder per credit officer. Lock files (``~$``) and other
extensions are skipped; a workbook copied into two folders is read twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.expressions import convert_currency, safe_divide, to_number
from creditlens.functions.rules import (WORKBOOK_AMOUNTS, WORKBOOK_ANCHOR_LABEL, WORKBOOK_COUNTS,
                                        WORKBOOK_HEADER_LABELS, WORKBOOK_METRIC_LABELS, WORKBOOK_NUMBERS,
                                        WORKBOOK_TEXT)
from creditlens.operators.joins import lookback_join
from creditlens.operators.timeseries import lookback_flags, window_stats

SHEET = "Analysis"
METRICS = tuple(WORKBOOK_METRIC_LABELS.values())
MATRIX_METRICS = WORKBOOK_NUMBERS + WORKBOOK_TEXT
SHARES = {
    "pct_cash_deposit_to_total_credit": "total_amt_cash_deposits_sgd",
    "pct_cheque_deposit_to_total_credit": "total_amt_cheque_deposits_sgd",
    "pct_card_deposit_to_total_credit": "total_amt_card_deposits_sgd",
}
MONTH_COLUMNS = (tuple(f"{m}_sgd" for m in WORKBOOK_AMOUNTS) + WORKBOOK_COUNTS + tuple(SHARES))

# The 19 workbook features: statistic per measure.
FEATURE_STATS: dict[str, list[str]] = {
    "total_amt_credit_txn_sgd": ["avg", "trend", "vol"],
    "total_amt_debit_txn_sgd": ["avg", "trend", "vol"],
    "average_eod_balance_sgd": ["avg", "trend", "vol"],
    "average_bank_balance_sgd": ["avg", "trend", "vol"],
    "total_no_credit_txn": ["avg"],
    "total_no_debit_txn": ["avg"],
    "pct_cash_deposit_to_total_credit": ["avg"],
    "pct_cheque_deposit_to_total_credit": ["avg"],
    "pct_card_deposit_to_total_credit": ["avg"],
    "total_no_inward_cheque_bounces": ["sum"],
    "total_no_outward_cheque_bounces": ["sum"],
}
_SUFFIX = {"avg": "avg_l6m", "trend": "trend_l6m", "vol": "vol_l6m", "sum": "sum_l6m"}
FEATURES = tuple(f"{m}_{_SUFFIX[s]}" for m, stats in FEATURE_STATS.items() for s in stats)


def file_name(path: str | Column = "path") -> Column:
    """Text after the last ``/``."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def officer(path: str | Column = "path") -> Column:
    """The folder name: text between the last two ``/``."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(F.substring_index(p, "/", -2), "/", 1)


def folder(path: str | Column = "path") -> Column:
    """Everything before the last ``/``."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"^(.*)/[^/]*$", 1)


def is_workbook(path: str | Column = "path") -> Column:
    """A file name that ends in ``xlsx`` and is not an office lock file (``~$``)."""
    name = file_name(path)
    return name.endswith("xlsx") & ~name.startswith("~$")


def workbook_files(cells: DataFrame) -> DataFrame:
    """Kept workbook paths with officer, file name and 1-based file number per folder (binary path order)."""
    paths = cells.select("path").where(is_workbook("path")).distinct()
    w = Window.partitionBy("_folder").orderBy("path")
    return (paths.withColumn("_folder", folder("path"))
            .select("path", officer("path").alias("officer"), file_name("path").alias("file_name"),
                    F.row_number().over(w).cast("int").alias("file_no")))


def analysis_cells(cells: DataFrame) -> DataFrame:
    """Cells of the ``Analysis`` sheet of kept workbook files."""
    return cells.where((F.col("sheet") == F.lit(SHEET)) & is_workbook("path")).select("path", "row", "col", "value")


def ingest(cells: DataFrame) -> DataFrame:
    """Analysis cells of kept files tagged with officer and per-folder file number."""
    files = workbook_files(cells).select("path", "officer", "file_no")
    return analysis_cells(cells).join(files, "path", "inner").select("path", "officer", "file_no", "row", "col",
                                                                      "value")


def _rows(cells: DataFrame) -> DataFrame:
    """One row per (path, row) with its column-2 label and column-3 value."""
    return cells.groupBy("path", "row").agg(
        F.max(F.when(F.col("col") == 2, F.col("value"))).alias("label"),
        F.max(F.when(F.col("col") == 3, F.col("value"))).alias("c3"),
        F.count(F.when(F.col("col") == 2, F.lit(1))).alias("_has_label"))


def header(cells: DataFrame) -> DataFrame:
    """Per kept file: the five header values and whether each label occurs exactly once in column 2."""
    rows = _rows(analysis_cells(cells))
    aggs = []
    for out, label in WORKBOOK_HEADER_LABELS.items():
        hit = F.col("label") == F.lit(label)
        aggs.append(F.count(F.when(hit, F.lit(1))).alias(f"_n_{out}"))
        aggs.append(F.max(F.when(hit, F.col("c3"))).alias(f"_v_{out}"))
    per = rows.groupBy("path").agg(*aggs)
    files = workbook_files(cells).select("path")
    per = files.join(per, "path", "left")
    values = [F.when(F.col(f"_n_{o}") == 1, F.col(f"_v_{o}")).alias(o) for o in WORKBOOK_HEADER_LABELS]
    ok = F.lit(True)
    for o in WORKBOOK_HEADER_LABELS:
        ok = ok & F.coalesce(F.col(f"_n_{o}") == 1, F.lit(False))
    return per.select("path", *values, ok.alias("header_ok"))


def _annotated(a: DataFrame) -> DataFrame:
    """Analysis cells with per-row label, per-file anchor row and last column, and per-column heading.

    Every window is keyed by path first, so one shuffle by path serves them
    all: a workbook is a bounded unit and is never split across tasks.
    """
    w_path = Window.partitionBy("path")
    w_row = Window.partitionBy("path", "row")
    w_col = Window.partitionBy("path", "col")
    anchor_hit = (F.col("col") == 2) & (F.col("value") == F.lit(WORKBOOK_ANCHOR_LABEL))
    x = (a.repartition("path")
         .withColumn("label", F.max(F.when(F.col("col") == 2, F.col("value"))).over(w_row))
         .withColumn("anchor_row", F.min(F.when(anchor_hit, F.col("row"))).over(w_path))
         .withColumn("last_col", F.max("col").over(w_path)))
    for out in ("holder_name", "currency"):
        label = F.lit(WORKBOOK_HEADER_LABELS[out])
        hits = F.count(F.when((F.col("col") == 2) & (F.col("value") == label), F.lit(1))).over(w_path)
        value = F.max(F.when((F.col("col") == 3) & (F.col("label") == label), F.col("value"))).over(w_path)
        x = x.withColumn(out, F.when(hits == 1, value))
    return x.withColumn("heading", F.max(F.when(F.col("row") == F.col("anchor_row") - 1, F.col("value"))).over(w_col))


def _matrix(cells: DataFrame) -> DataFrame:
    """The monthly matrix with each file's holder name and currency; see :func:`monthly_matrix`."""
    x = _annotated(analysis_cells(cells)).where(F.col("anchor_row").isNotNull())
    header = x.groupBy("path").agg(F.first("last_col").alias("last_col"), F.first("holder_name").alias("holder_name"),
                                   F.first("currency").alias("currency"))
    label_map = F.create_map(*[v for k, m in WORKBOOK_METRIC_LABELS.items() for v in (F.lit(k), F.lit(m))])
    metric = F.when(F.col("row") >= F.col("anchor_row"), F.try_element_at(label_map, F.trim(F.col("label"))))
    in_span = (F.col("col") >= 3) & (F.col("col") < F.col("last_col"))
    valued = x.where(in_span).withColumn("metric", metric).withColumn("number", to_number("value"))
    # Every column of the span, including ones without any cell, as a placeholder cell.
    span = F.when(F.col("last_col") >= 4, F.sequence(F.lit(3), F.col("last_col") - 1)).otherwise(
        F.array().cast("array<int>"))
    empty = header.select("path", F.explode(span).alias("col")).select(
        "path", "col", F.lit(None).cast("string").alias("value"), F.lit(None).cast("double").alias("number"),
        F.lit(None).cast("string").alias("metric"), F.lit(None).cast("string").alias("heading"))
    both = valued.select("path", "col", "value", "number", "metric", "heading").unionByName(empty)
    aggs = [F.max("heading").alias("heading")]
    aggs += [F.max(F.when(F.col("metric") == F.lit(m), F.col("number"))).alias(m) for m in WORKBOOK_NUMBERS]
    aggs += [F.max(F.when(F.col("metric") == F.lit(m), F.col("value"))).alias(m) for m in WORKBOOK_TEXT]
    per_col = both.groupBy("path", "col").agg(*aggs).where(
        ~F.coalesce(F.col("heading") == F.lit("TOTAL"), F.lit(False)))
    order = (F.row_number().over(Window.partitionBy("path").orderBy(F.col("col").desc())) - 1).cast("int")
    month = F.try_to_date(F.col("heading"), "yyyy-MM-dd")
    out = per_col.join(header.select("path", "holder_name", "currency"), "path", "inner")
    return out.select("path", F.col("col").cast("int").alias("col"), month.alias("month"), order.alias("order"),
                      *[F.col(m) for m in MATRIX_METRICS], "holder_name", "currency")


def monthly_matrix(cells: DataFrame) -> DataFrame:
    """One row per (file, month column): month, order from the right and the 30 named metrics.

    The anchor is the first row labelled ``Total No. of Credit Transactions``;
    headings are in the row above it. Month columns run from column 3 to the
    file's last column (excluded), minus the ``TOTAL`` column; a column with no
    cells at all still counts. Metric rows are the anchor and the rows below
    it, named by their trimmed label. Files without an anchor give no rows.
    """
    return _matrix(cells).drop("holder_name", "currency")


def borrower_resolution(head: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each file's holder name resolved to a borrower id by exact name; unknown names give null."""
    names = aliases.select(F.col("borrower_name").alias("holder_name"), F.col("id").alias("borrower_id"))
    return head.select("path", "holder_name").join(names, "holder_name", "left").select(
        "path", "holder_name", "borrower_id")


def borrower_months(cells: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per (borrower, month): SGD-converted amount sums, count sums and three deposit-mix shares.

    Files whose holder resolves to no borrower, and months without a date,
    are dropped. Copies of one workbook count twice. Sums of only nulls are 0.
    """
    names = aliases.select(F.col("borrower_name").alias("holder_name"), F.col("id").alias("borrower_id"))
    matrix = _matrix(cells).join(names, "holder_name", "inner").where(F.col("month").isNotNull())
    aggs = [F.coalesce(F.sum(convert_currency(m, "currency", as_decimal=False)), F.lit(0.0)).alias(f"{m}_sgd")
            for m in WORKBOOK_AMOUNTS]
    aggs += [F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in WORKBOOK_COUNTS]
    sums = matrix.groupBy("borrower_id", "month").agg(*aggs)
    credit = F.col("total_amt_credit_txn_sgd")
    return sums.withColumns({share: safe_divide(F.col(num), credit) for share, num in SHARES.items()})


def history_for_loans(base: DataFrame, months: DataFrame, *, lookback: int = 6, split: int = 3) -> DataFrame:
    """Each base loan with its borrower's workbook months at month lag 1..lookback, with window flags."""
    spine = base.withColumn("_created_date", F.to_date("created_at"))
    hist = lookback_join(spine, months, by="borrower_id", anchor_date="_created_date", month="month",
                         months=lookback)
    return hist.withColumns(lookback_flags("lag", lookback, split)).drop("_created_date")


def workbook_features(base: DataFrame, cells: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per base loan: the 19 six-month workbook features; loans without months keep nulls."""
    hist = history_for_loans(base.select("loan_code", "borrower_id", "created_at"), borrower_months(cells, aliases))
    feats = window_stats(hist, ["loan_code"], list(FEATURE_STATS), FEATURE_STATS).drop("rows_l6m")
    return base.join(feats, "loan_code", "left")


def duplicate_workbooks(cells: DataFrame) -> DataFrame:
    """Kept files whose Analysis cells are identical to another kept file's, with group size and first path.

    Files are grouped by an order-independent fingerprint of their cells
    (cell count plus two independent 64-bit hash combinations), then every
    file is verified cell by cell against its group's first path, so a hash
    collision can never report false copies. No pairs are enumerated: each
    file is compared with one representative only.
    """
    a = analysis_cells(cells)
    h1 = F.xxhash64(F.col("row"), F.col("col"), F.coalesce(F.col("value"), F.lit("\u0000null")),
                    F.col("value").isNull())
    h2 = F.xxhash64(F.lit("second"), F.col("value"), F.col("col"), F.col("row"), F.col("value").isNull())
    prints = a.groupBy("path").agg(F.count(F.lit(1)).alias("_cells"), F.bit_xor(h1).alias("_h1"),
                                   F.sum(h2.cast("decimal(20,0)")).alias("_h2"))
    files = workbook_files(cells).select("path").join(prints, "path", "left").fillna({"_cells": 0})
    w = Window.partitionBy("_cells", "_h1", "_h2")
    grouped = files.withColumn("_first", F.min("path").over(w)).withColumn("_n", F.count(F.lit(1)).over(w))
    cand = grouped.where(F.col("_n") > 1).select("path", "_first", "_cells")
    mine = a.join(cand, "path", "inner").select(F.col("path"), "_first", "_cells", "row", "col",
                                                 F.col("value").alias("_v"))
    rep = a.select(F.col("path").alias("_first"), "row", "col", F.col("value").alias("_rv"))
    matched = (mine.join(rep, ["_first", "row", "col"], "inner").where(F.col("_v").eqNullSafe(F.col("_rv")))
               .groupBy("path", "_first", "_cells").agg(F.count(F.lit(1)).alias("_same")))
    same = matched.where(F.col("_same") == F.col("_cells")).select("path", F.col("_first").alias("first_path"))
    empty = cand.where(F.col("_cells") == 0).select("path", F.col("_first").alias("first_path"))
    verified = same.unionByName(empty)
    sizes = verified.groupBy("first_path").agg(F.count(F.lit(1)).cast("long").alias("copies"))
    return verified.join(sizes, "first_path", "inner").where(F.col("copies") > 1).select("path", "copies",
                                                                                           "first_path")
