"""Deciles, stability and correlation of features against plain computations on made-up values."""

import math
import random
from collections import Counter
from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditlens.operators.accuracy import long_features, running_before, value_counts
from creditlens.operators.binning import stability_index, weight_of_evidence
from creditlens.operators.correlation import rank_correlation

SCHEMA = "id long, vintage int, def_ind int, ties double, wide double, rare double, none double"


def made_up(seed, count=400):
    rng = random.Random(seed)
    return [(i, 2015 + rng.choice([0, 0, 1, 2]), int(rng.random() < 0.2), rng.choice([None, -0.0, 0.0, 0.0, 1.0, 2.5]),
             rng.choice([rng.gauss(0, 9), float("nan"), float("inf")]), 7.0 if rng.random() < 0.02 else None, None)
            for i in range(count)]


def scored(values):
    return sorted(v for v in values if v is not None and v == v)


def cut_points(values):
    found = scored(values)
    return [found[math.ceil(Fraction(k * len(found), 10)) - 1] for k in range(1, 10)] if found else []


def bin_of(value, cuts):
    return 10 if value is None or value != value else sum(c < value for c in cuts)


def share(part, whole):
    return max(part / whole, 0.0001)


@pytest.mark.parametrize("buckets", [2, 256])
def test_running_counts_are_exact_for_any_division(spark, buckets):
    rows = [("f", float(i % 37), 1 + i % 3) for i in range(300)]
    counts = spark.createDataFrame(rows, "feature string, value double, rows long").groupBy("feature", "value").agg(
        F.sum("rows").alias("rows"))
    got = {r.value: (r.rows, r.before) for r in running_before(counts, ["feature"], "rows", buckets=buckets).collect()}
    for value, (_, before) in got.items():
        assert before == sum(rows for other, (rows, _) in got.items() if other < value)


def test_weight_of_evidence_equals_plain_binning(spark):
    rows = made_up(1)
    names = ["ties", "wide", "rare", "none"]
    long = long_features(spark.createDataFrame(rows, SCHEMA), names)
    got = {(r.feature, r.bin): r for r in weight_of_evidence(value_counts(long, ["feature"])).collect()}
    want = set()
    for at, name in enumerate(names, 3):
        cuts, bad = cut_points([r[at] for r in rows]), sum(r[2] for r in rows)
        for b in range(11):
            inside = [r for r in rows if bin_of(r[at], cuts) == b]
            if not inside:
                continue
            want.add((name, b))
            row, d = got[name, b], sum(r[2] for r in inside)
            kept = scored(r[at] for r in inside)
            assert (row.total, row.defaults, row.default_rate) == (len(inside), d, d / len(inside))
            assert (row.min_value, row.max_value) == ((kept[0], kept[-1]) if kept else (None, None))
            g, d = share(len(inside) - d, len(rows) - bad), share(d, bad)
            assert row.woe == pytest.approx(math.log(g / d)) and row.iv == pytest.approx((g - d) * math.log(g / d))
            assert row.iv >= 0
    assert set(got) == want


def test_weights_are_null_without_defaults(spark):
    table = spark.createDataFrame([(0, float(i)) for i in range(5)], "def_ind int, f double")
    got = weight_of_evidence(value_counts(long_features(table, ["f"]), ["feature"])).collect()
    assert len(got) == 5 and all(r.woe is None and r.iv is None and r.default_rate == 0 for r in got)


def test_stability_index_equals_plain_binning(spark):
    rows = made_up(2)
    names = ["ties", "wide", "rare", "none"]
    long = long_features(spark.createDataFrame(rows, SCHEMA), names, ids=["vintage"])
    got = {(r.feature, r.base_vintage, r.vintage): r for r in stability_index(value_counts(long, ["feature", "vintage"])).collect()}
    assert len(got) == len(names) * 3
    for (name, base, later), row in got.items():
        at = 3 + names.index(name)
        old, new = ([r[at] for r in rows if r[1] == v] for v in (base, later))
        cuts = cut_points(old)
        p, q = (Counter(bin_of(v, cuts) for v in values) for values in (old, new))
        psi = sum((share(q[b], len(new)) - share(p[b], len(old))) * math.log(share(q[b], len(new)) / share(p[b], len(old)))
                  for b in range(11))
        assert row.psi == pytest.approx(psi, abs=1e-12) and row.drifting == (psi > 0.25)
        assert (row.base_total, row.total) == (len(old), len(new))


def test_equal_distributions_are_stable_and_transforms_change_nothing(spark):
    rows = [(v, 0, x) for v in (2015, 2016) for x in [None, *map(float, range(50)), 3.0, 3.0, 3.0]]
    table = spark.createDataFrame(rows, "vintage int, def_ind int, f double").withColumn("g", F.exp("f"))
    got = stability_index(value_counts(long_features(table, ["f", "g"], ids=["vintage"]), ["feature", "vintage"])).collect()
    assert [(r.psi, r.drifting) for r in got] == [(0.0, False)] * 2


def test_rank_correlation_equals_plain_ranks(spark):
    rows = [(*r, -2 * r[4] if r[4] is not None else None) for r in made_up(3)]
    features = ["ties", "wide", "rare", "none", "Turned"]
    table = spark.createDataFrame(rows, SCHEMA + ", Turned double").repartition(5)
    got = rank_correlation(table, "id", features).collect()
    ranks = pd.DataFrame({f: pd.Series([r[3 + i] for r in rows], dtype=float) for i, f in enumerate(features)}).rank()
    assert sorted((r.feature_a, r.feature_b) for r in got) == sorted(
        (a, b) for a in features for b in features if a.encode() < b.encode())
    for r in got:
        pair = ranks[[r.feature_a, r.feature_b]].dropna()
        assert r.loans == len(pair)
        if len(pair) < 2 or pair.nunique().min() < 2:
            assert r.correlation is None, (r, pair)
        else:
            assert r.correlation == pytest.approx(pair.corr().iloc[0, 1], abs=1e-9)
    assert next(r for r in got if (r.feature_a, r.feature_b) == ("Turned", "wide")).correlation == pytest.approx(-1)


def test_no_rows_still_give_every_pair(spark):
    got = rank_correlation(spark.createDataFrame([], SCHEMA), "id", ["ties", "wide", "rare"]).collect()
    assert [(r.loans, r.correlation) for r in got] == [(0, None)] * 3
