"""Rank correlation of every pair of many features.

Ranks come from the number of rows at smaller values, found for all features
at once (see :func:`creditlens.operators.accuracy.running_before`). Tasks then
add up the sums of all pairs over their rows with a few matrix products, so
the rows are read once whatever the number of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.accuracy import running_before
from creditlens.session import materialize

#: Sums kept per pair: rows where both are scored, the sums of both ranks, of their squares and of their product.
_SUMS = ("loans", "a", "b", "aa", "bb", "ab")
#: The least and the greatest rank of either feature over these rows, which tell whether it varies.
_ENDS = ("low_a", "high_a", "low_b", "high_b")
ROWS = 4096


def feature_ranks(table: DataFrame, key: str, features: list[str]) -> DataFrame:
    """Per row of ``table`` (unique on ``key``): each feature's rank among its scored rows.

    Equal values share the mean of their ranks. Ranks are stated as their
    distance from the middle rank in shares of the scored rows, between -1/2
    and 1/2, which keeps sums of squares accurate for any number of rows.
    """
    # Adding 0 makes the two zeros one value, as grouping does.
    wide = table.select(key, *[(F.col(f).cast("double") + F.lit(0.0)).alias(f) for f in features])
    long = materialize(wide.unpivot([key], features, "feature", "value").where("value is not null and not isnan(value)"))
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows"))
    # Bounded: one number per feature.
    sizes = F.broadcast(long.groupBy("feature").agg(F.count(F.lit(1)).alias("n")))
    middle = (2 * F.col("before") + F.col("rows") - F.col("n")) / (2 * F.col("n"))
    ranks = running_before(counts, ["feature"], "rows").join(sizes, "feature").select("feature", "value", middle.alias("rank"))
    # A value that most rows share makes a large join key, which adaptive execution splits.
    ranked = long.join(ranks, ["feature", "value"])
    return ranked.groupBy(key).agg(*[F.max(F.when(F.col("feature") == f, F.col("rank"))).alias(f) for f in features])


def _pair_sums(features: list[str]):
    first, second = np.triu_indices(len(features), 1)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(features)
        total = {s: np.zeros((n, n)) for s in _SUMS}
        low, high = np.full((n, n), np.inf), np.full((n, n), -np.inf)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                ranks = np.column_stack([c.fill_null(np.nan).to_numpy(zero_copy_only=False) for c in part.columns])
                scored = ~np.isnan(ranks)
                both, x = scored.astype(float), np.where(scored, ranks, 0.0)
                total["loans"] += both.T @ both
                total["a"] += x.T @ both
                total["b"] += both.T @ x
                total["aa"] += (x * x).T @ both
                total["bb"] += both.T @ (x * x)
                total["ab"] += x.T @ x
                for i in range(n):
                    rows = ranks[scored[:, i]]
                    low[:, i] = np.fmin(low[:, i], np.fmin.reduce(rows, axis=0, initial=np.inf))
                    high[:, i] = np.fmax(high[:, i], np.fmax.reduce(rows, axis=0, initial=-np.inf))
        columns = [total[s][first, second] for s in _SUMS]
        ends = [low[first, second], high[first, second], low[second, first], high[second, first]]
        yield pa.RecordBatch.from_arrays([pa.array(first), pa.array(second), *map(pa.array, columns + ends)],
                                         names=["i", "j", *_SUMS, *_ENDS])
    return sums


def rank_correlation(table: DataFrame, key: str, features: list[str]) -> DataFrame:
    """``feature_a``, ``feature_b``, ``loans`` and ``correlation`` of every pair, the lesser name first.

    ``loans`` are the rows where both features are scored, that is neither
    null nor NaN; ``correlation`` is that of their ranks over these rows. It is
    null where fewer than two rows are left or a rank does not vary in them.
    """
    features = sorted(features, key=str.encode)
    ranks = feature_ranks(table, key, features).select(*features)
    partial = ranks.mapInArrow(_pair_sums(features), "i long, j long, " + ", ".join(f"{c} double" for c in _SUMS + _ENDS))
    s = partial.groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in _SUMS], *[(F.min if c.startswith("low") else F.max)(c).alias(c) for c in _ENDS])
    n, a, b, aa, bb, ab = (F.col(c) for c in _SUMS)
    varies = (n >= 2) & (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b"))
    r = (ab - a * b / n) / (F.sqrt(aa - a * a / n) * F.sqrt(bb - b * b / n))
    # Every pair has its row, also where no row is left.
    names = table.sparkSession.createDataFrame(
        [(i, j, features[i], features[j]) for i in range(len(features)) for j in range(i + 1, len(features))],
        "i long, j long, feature_a string, feature_b string")
    return names.join(s, ["i", "j"], "left").select(
        "feature_a", "feature_b", F.coalesce(n, F.lit(0)).cast("long").alias("loans"),
        F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("correlation"))
