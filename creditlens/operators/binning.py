"""Exact deciles of many features at once, and what depends on them.

Deciles follow from the number of rows at smaller values, which
:func:`creditlens.operators.accuracy.running_before` finds for all features in
one pass. With ``n`` scored rows, ``before`` of them smaller, a value has
``10 * before / n`` cut points below it, rounded down and at most nine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.operators.accuracy import lower_bound, running_before
from creditlens.session import materialize

CUTS = 9
#: Bin of missing values, after those of the scored ones.
MISSING = CUTS + 1
#: Least share that a bin counts with, so that empty ones keep finite logarithms.
LEAST_SHARE = 0.0001


def _share(part: Column, whole: Column) -> Column:
    return F.greatest(F.try_divide(part, whole), F.lit(LEAST_SHARE))


def _ranked(counts: DataFrame, by: list[str]) -> DataFrame:
    """Scored values with ``before`` and the key's number of scored rows ``n``."""
    scored = counts.where(F.col("value").isNotNull())
    # Bounded: one number per key.
    size = scored.groupBy(*by).agg(F.sum("rows").alias("n"))
    return running_before(scored, by, "rows").join(F.broadcast(size), by)


def weight_of_evidence(counts: DataFrame) -> DataFrame:
    """Deciles of each feature with their default rate, weight of evidence and information value.

    ``counts`` are rows per feature and value (:func:`creditlens.operators.accuracy.value_counts`).
    Bins 0 to 9 hold scored values, equal ones together, and bin 10 the
    missing ones; empty bins have no row. Weights are null for a feature whose
    rows lack defaults or non-defaults.
    """
    counts = materialize(counts)
    decile = F.least(F.lit(CUTS), F.call_function("div", F.lit(CUTS + 1) * F.col("before"), F.col("n"))).cast("int")
    columns = ["feature", "value", "rows", "bad", "good"]
    binned = _ranked(counts, ["feature"]).select(*columns, decile.alias("bin")).unionByName(
        counts.where(F.col("value").isNull()).select(*columns, F.lit(MISSING).alias("bin")))
    bins = binned.groupBy("feature", "bin").agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value"), F.sum("rows").alias("total"),
        F.sum("bad").alias("defaults"), F.sum("good").alias("_good"))
    # At most eleven rows per feature.
    whole = Window.partitionBy("feature")
    bad, good = F.sum("defaults").over(whole), F.sum("_good").over(whole)
    b, g = _share(F.col("defaults"), bad), _share(F.col("_good"), good)
    woe = F.when((bad > 0) & (good > 0), F.log(g / b))
    return bins.select("feature", "bin", "min_value", "max_value", "total", "defaults",
                       (F.col("defaults") / F.col("total")).alias("default_rate"), woe.alias("woe"),
                       ((g - b) * woe).alias("iv"))


def stability_index(counts: DataFrame, *, drift: float = 0.25) -> DataFrame:
    """Population stability index of each feature between every two vintages.

    ``counts`` are rows per feature, vintage and value. The later vintage is
    binned by the earlier one's deciles, missing values apart; ``drifting``
    marks an index above ``drift``.
    """
    counts = materialize(counts.select("feature", "vintage", "value", "rows"))
    ranked = _ranked(counts, ["feature", "vintage"])
    # A value is the k-th cut point if it lifts the share of rows up to it to k tenths or more.
    cut = F.explode(F.sequence(F.lit(1), F.lit(CUTS)))
    reached = (F.lit(CUTS + 1) * F.col("before") < F.col("k") * F.col("n")) & (
        F.lit(CUTS + 1) * (F.col("before") + F.col("rows")) >= F.col("k") * F.col("n"))
    cuts = ranked.select("*", cut.alias("k")).where(reached).groupBy("feature", "vintage").agg(
        F.array_sort(F.collect_list("value")).alias("cuts"))
    vintages = counts.select("feature", F.col("vintage").alias("base_vintage")).distinct().join(
        cuts.withColumnRenamed("vintage", "base_vintage"), ["feature", "base_vintage"], "left")
    # Bounded: nine numbers per feature and vintage.
    pairs = counts.join(F.broadcast(vintages), "feature").where("base_vintage <= vintage")
    place = F.when(F.col("value").isNull(), MISSING).when(F.col("cuts").isNull(), 0).otherwise(
        lower_bound("cuts", F.col("value"), CUTS))
    binned = pairs.withColumn("bin", place).groupBy("feature", "base_vintage", "vintage").agg(
        F.sum("rows").alias("total"),
        F.array(*[F.sum(F.when(F.col("bin") == i, F.col("rows")).otherwise(0)) for i in range(MISSING + 1)]).alias("bins"))
    base = binned.where("base_vintage = vintage").select(
        "feature", "base_vintage", F.col("total").alias("base_total"), F.col("bins").alias("base_bins"))
    terms = []
    for i in range(MISSING + 1):
        p, q = _share(F.col("base_bins")[i], F.col("base_total")), _share(F.col("bins")[i], F.col("total"))
        terms.append((q - p) * F.log(q / p))
    psi = reduce(lambda a, b: a + b, terms)
    return binned.where("base_vintage < vintage").join(base, ["feature", "base_vintage"]).select(
        "feature", "base_vintage", "vintage", "base_total", "total", psi.alias("psi"), (psi > drift).alias("drifting"))
