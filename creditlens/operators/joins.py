"""Joins that attach features and histories to a loan spine.

Point-in-time and look-back joins are written as equi-joins on the borrower
(plus the month, where a window is fixed-width) so Spark plans hash or
sort-merge joins and never a nested loop or Cartesian product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def asof_latest(base: DataFrame, history: DataFrame, *, by: str, anchor: str,
                date: str, columns: list[str], date_alias: str | None = None) -> DataFrame:
    """Backward as-of join: each spine row gets the history row with the greatest ``date <= anchor``.

    There is no age limit and a row with nothing on or before the anchor keeps
    nulls. The match is found once per distinct (``by``, ``anchor``) pair and
    joined back on both columns, so a busy key has at most one row per day in
    the search and its spine rows spread over many join keys. ``history`` must
    be unique on (``by``, ``date``).
    """
    asked = base.select(F.col(by).alias("_asked_by"), F.col(anchor).alias("_asked_at")).distinct()
    hist = history.select(F.col(by).alias("_by"), F.struct(F.col(date).alias("_date"), *columns).alias("_row"))
    best = asked.join(hist, (F.col("_asked_by") == F.col("_by")) & (F.col("_row._date") <= F.col("_asked_at"))).groupBy(
        "_asked_by", "_asked_at").agg(F.max("_row").alias("_best"))
    joined = base.join(best, (F.col(by) == F.col("_asked_by")) & (F.col(anchor) == F.col("_asked_at")), "left")
    return joined.select(*base.columns, F.col("_best._date").alias(date_alias or date),
                         *[F.col(f"_best.{c}").alias(c) for c in columns])


def month_starts_back(anchor_date: str, months: int = 6) -> list:
    """Columns for the first day of each of the ``months`` calendar months before ``anchor_date``."""
    start = F.trunc(F.col(anchor_date), "month")
    return [F.add_months(start, -k) for k in range(1, months + 1)]


def lookback_join(base: DataFrame, history: DataFrame, *, by: str, anchor_date: str, month: str,
                  months: int = 6) -> DataFrame:
    """Each spine row with the history rows of its ``by`` key in the ``months`` calendar months before the anchor.

    The range condition is turned into an equi-join on (``by``, month start):
    every spine row is expanded into its look-back months, so the join output is
    exactly the result and a busy borrower's rows spread over many join keys.
    Adds ``lag`` (1..months).
    """
    expanded = base.select("*", F.posexplode(F.array(*month_starts_back(anchor_date, months))).alias("_pos", "_month"))
    expanded = expanded.withColumn("lag", (F.col("_pos") + 1).cast("int")).drop("_pos")
    hist = history.withColumn("_month", F.trunc(F.col(month), "month")).withColumnRenamed(by, "_by")
    joined = expanded.join(hist, (expanded[by] == hist["_by"]) & (expanded["_month"] == hist["_month"]), "inner")
    return joined.drop("_by", hist["_month"]).drop("_month")
