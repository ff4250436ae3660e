"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.session import materialize


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _towards_least(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the least of them and itself."""
    least = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    linked = pairs.join(least, "a")
    if larger_only:
        linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return linked.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The least node reachable from every node of ``edges`` (columns ``a`` and ``b``), as ``node`` and ``component``.

    Every pass links a node's larger neighbours, then its smaller ones, to the
    least node it knows, until nothing moves; the number of passes grows with
    the logarithm of the longest path. Nothing but one digest per pass reaches
    the driver.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct())
    before = _digest(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = materialize(_towards_least(_towards_least(both, True), False))
        after = _digest(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
