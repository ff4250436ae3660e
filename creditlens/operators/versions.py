"""Picking one version of a row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple, then greatest payload.

    Nulls rank lowest in every position. This is ``DISTINCT ON`` written as a
    ``max`` over a struct, an ordinary aggregate: it combines map-side before
    the shuffle, so a hot key never funnels its raw rows into one task, and
    exact repeats collapse to one row.
    """
    cols = list(dict.fromkeys(order + payload))
    picked = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in cols])).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in cols])
