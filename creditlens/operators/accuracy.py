"""Accuracy ratio (AR) and coverage of many features at once.

``AR = 2 * AUC - 1`` where AUC is the probability that a random default has
a higher value than a random non-default, ties counting one half. With, for
each distinct value, ``b`` defaults, ``g`` non-defaults and ``G<`` the
non-defaults at smaller values::

    AR = sum(b * (2 * G< + g)) / (B * G) - 1

All features are unpivoted into one long table so a single pass serves them
all. ``G<`` is a running sum in value order. Sorting a whole feature in one
task would not scale, so values are cut into buckets at approximate quantiles
of the distinct values (equal values always share a bucket): the running sum
is taken within (feature, bucket) and the bucket offsets come from a tiny
table of bucket totals. The result is exact; the quantiles only balance work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.session import materialize

_BIG = "decimal(38,0)"


def long_features(df: DataFrame, features: list[str], *, label: str = "def_ind",
                  ids: list[str] | None = None) -> DataFrame:
    """Unpivot ``features`` into (ids..., label, feature, value) with NaN read as null."""
    keep = [label] + list(ids or [])
    wide = df.select(*keep, *[F.col(f).cast("double").alias(f) for f in features])
    long = wide.unpivot(keep, features, "feature", "value")
    return long.withColumn("value", F.when(~F.isnan("value"), F.col("value")))


def value_counts(long: DataFrame, by: list[str], *, label: str = "def_ind") -> DataFrame:
    """Rows, defaults and non-defaults per (by..., value); the null-value group carries unscored rows."""
    return long.groupBy(*by, "value").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("bad"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("good"),
    )


def lower_bound(cuts: str, value: Column, n_cuts: int, *, strict: bool = True) -> Column:
    """How many of the sorted ``cuts`` are ``< value`` (``strict``) or ``<= value``.

    A binary search folded over the power-of-two step sizes, so it costs
    O(log n) comparisons per row and the expression stays small.
    """
    steps = []
    step = 1
    while step * 2 <= n_cuts:
        step *= 2
    while step >= 1:
        steps.append(step)
        step //= 2

    def advance(pos: Column, s: Column) -> Column:
        cand = pos + s
        probe = F.try_element_at(F.col(cuts), cand)
        ok = (probe < value) if strict else (probe <= value)
        return F.when((cand <= F.lit(n_cuts)) & F.coalesce(ok, F.lit(False)), cand).otherwise(pos)

    return F.aggregate(F.array(*[F.lit(x) for x in steps]), F.lit(0), advance)


def _quantile_probs(buckets: int) -> list[float]:
    return [i / buckets for i in range(1, buckets)]


def running_before(counts: DataFrame, by: list[str], amount: str, *, buckets: int = 256,
                   accuracy: int = 10000) -> DataFrame:
    """Add ``before``: the exact sum of ``amount`` over all smaller values of the same ``by`` key.

    ``counts`` has one row per key and value, without null values. See the
    module's introduction for how the running sum is divided.
    """
    # Bounded: one array of buckets - 1 doubles per key, so the broadcast size is known up front.
    cuts = counts.groupBy(*by).agg(F.percentile_approx("value", _quantile_probs(buckets), accuracy).alias("_cuts"))
    bucketed = (counts.join(F.broadcast(cuts), on=by, how="inner")
                .withColumn("_bucket", lower_bound("_cuts", F.col("value"), buckets - 1)).drop("_cuts"))
    local = Window.partitionBy(*by, "_bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # Bounded: at most `buckets` rows per key.
    offsets = bucketed.groupBy(*by, "_bucket").agg(F.sum(amount).alias("_sum")).select(
        *by, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    ranked = bucketed.withColumn("before", F.coalesce(F.sum(amount).over(local), F.lit(0))).join(
        F.broadcast(offsets), on=[*by, "_bucket"], how="inner")
    return ranked.withColumn("before", F.col("before") + F.col("_offset")).drop("_bucket", "_offset")


def exact_accuracy(counts: DataFrame, by: list[str], *, buckets: int = 256,
                   accuracy: int = 10000, materialize_counts: bool = True) -> DataFrame:
    """Exact AR statistics per ``by`` key from :func:`value_counts` output.

    Returns (by..., total, scored, defaults, ar_raw) where ``ar_raw`` is
    positive when higher values go with default, null unless both classes
    are scored. The counts are read by several branches, so by default they
    are computed once and checkpointed (an action; see
    :func:`creditlens.session.materialize`).
    """
    if materialize_counts:
        counts = materialize(counts)
    coverage = counts.groupBy(*by).agg(
        F.sum("rows").cast("long").alias("total"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("rows")).otherwise(0)).cast("long").alias("scored"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("bad")).otherwise(0)).cast("long").alias("defaults"),
    )
    ranked = running_before(counts.where(F.col("value").isNotNull()), by, "good", buckets=buckets, accuracy=accuracy)
    g_less = F.col("before").cast(_BIG)
    pairs = F.col("bad").cast(_BIG) * (F.lit(2).cast(_BIG) * g_less + F.col("good").cast(_BIG))
    stats = ranked.groupBy(*by).agg(
        F.sum(pairs).alias("_num"),
        F.sum("bad").cast("long").alias("_b"),
        F.sum("good").cast("long").alias("_g"),
    )
    ar = F.when((F.col("_b") > 0) & (F.col("_g") > 0),
                F.col("_num").cast("double") / (F.col("_b").cast("double") * F.col("_g").cast("double")) - F.lit(1.0))
    return coverage.join(stats.select(*by, ar.alias("ar_raw")), on=by, how="left")


def approx_accuracy(long: DataFrame, by: list[str], *, label: str = "def_ind", buckets: int = 1024,
                    accuracy: int = 20000, materialize_long: bool = True) -> DataFrame:
    """Approximate AR per ``by`` key without any per-value sort.

    Values are cut at approximate quantiles of the non-defaults. A value equal
    to a cut gets a bucket of its own and every open interval between cuts
    another, so real ties stay exact and the only error comes from
    non-tied pairs inside one open interval: at most the share of
    non-defaults in the largest interval, about ``1 / buckets``. Each key
    reduces to at most ``2 * buckets`` rows before the running sum.
    """
    if materialize_long:
        long = materialize(long)
    scored = long.where(F.col("value").isNotNull())
    coverage = long.groupBy(*by).agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        F.count("value").cast("long").alias("scored"),
        F.sum(F.when(F.col("value").isNotNull() & (F.col(label) == 1), 1).otherwise(0)).cast("long").alias("defaults"),
    )
    n_cuts = buckets - 1
    cuts = (scored.where(F.col(label) != 1).groupBy(*by)
            .agg(F.percentile_approx("value", _quantile_probs(buckets), accuracy).alias("_cuts")))
    b = scored.join(F.broadcast(cuts), on=by, how="left")
    b = b.withColumn("bucket", F.coalesce(lower_bound("_cuts", F.col("value"), n_cuts, strict=True)
                                          + lower_bound("_cuts", F.col("value"), n_cuts, strict=False), F.lit(0)))
    grid = b.groupBy(*by, "bucket").agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("bad"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("good"),
    )
    w = Window.partitionBy(*by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    g_less = F.coalesce(F.sum("good").over(w), F.lit(0)).cast(_BIG)
    pairs = F.col("bad").cast(_BIG) * (F.lit(2).cast(_BIG) * g_less + F.col("good").cast(_BIG))
    stats = grid.withColumn("_pairs", pairs).groupBy(*by).agg(
        F.sum("_pairs").alias("_num"), F.sum("bad").alias("_b"), F.sum("good").alias("_g"))
    ar = F.when((F.col("_b") > 0) & (F.col("_g") > 0),
                F.col("_num").cast("double") / (F.col("_b").cast("double") * F.col("_g").cast("double")) - F.lit(1.0))
    return coverage.join(stats.select(*by, ar.alias("ar_raw")), on=by, how="left")


def directed(ar_raw: Column, higher_is_better: Column) -> Column:
    """AR in the screening direction: negated when higher values are better."""
    return F.when(higher_is_better, -ar_raw).otherwise(ar_raw)


def accuracy_ratio(df: DataFrame, feature: str, *, label: str = "def_ind",
                   higher_is_better: bool = True) -> DataFrame:
    """One-row AR report (ar, defaults, scored, total) of a single feature column."""
    long = long_features(df, [feature], label=label)
    stats = exact_accuracy(value_counts(long, ["feature"], label=label), ["feature"])
    ar = -F.col("ar_raw") if higher_is_better else F.col("ar_raw")
    # An empty population still gives its one row.
    one = df.sparkSession.createDataFrame([(feature,)], "feature string").join(stats, "feature", "left")
    return one.select(ar.alias("ar"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("defaults", "scored", "total")])
