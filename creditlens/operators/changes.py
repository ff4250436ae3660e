"""What changed between two states of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def change_log(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key whose row differs between two tables with the same columns, both unique on ``keys``.

    ``change`` is ``added``, ``removed`` or ``changed``; ``changed_columns``
    names the columns that differ, in binary order. Nulls equal one another, as
    do NaNs, also in keys, and a missing row counts as one of nulls.
    """
    columns = sorted((c for c in after.columns if c not in keys), key=str.encode)
    both = before.select(*keys, F.struct(*columns).alias("_old"), F.lit(None).alias("_new")).unionByName(
        after.select(*keys, F.lit(None).alias("_old"), F.struct(*columns).alias("_new")))
    met = both.groupBy(*keys).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in columns]))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    return met.select(*keys, change.alias("change"), differing.alias("changed_columns")).where(
        (F.col("change") != "changed") | (F.size("changed_columns") > 0))
