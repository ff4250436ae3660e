"""Property tests: the distributed accuracy ratio equals a brute-force pair count."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditlens.operators.accuracy import approx_accuracy, exact_accuracy, long_features, value_counts


def brute_force_ar(rows):
    scored = [(v, y) for v, y in rows if v is not None]
    bad = [v for v, y in scored if y == 1]
    good = [v for v, y in scored if y == 0]
    if not bad or not good:
        return None
    wins = sum((b > g) + 0.5 * (b == g) for b in bad for g in good)
    return 2 * wins / (len(bad) * len(good)) - 1


def _exact(spark, rows, buckets=256, materialize=False):
    df = spark.createDataFrame(rows, "v double, def_ind int")
    counts = value_counts(long_features(df, ["v"]), ["feature"])
    return exact_accuracy(counts, ["feature"], buckets=buckets, materialize_counts=materialize).first()


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 5).map(float)), st.integers(0, 1)),
                min_size=1, max_size=40))
def test_exact_ar_matches_pair_count(spark, rows):
    got = _exact(spark, rows, buckets=4)
    want = brute_force_ar(rows)
    if want is None:
        assert got is None or got.ar_raw is None
    else:
        assert got.ar_raw == pytest.approx(want)
        assert -1 <= got.ar_raw <= 1
        assert got.total == len(rows)


def test_ar_ignores_buckets_and_monotone_transforms(spark):
    rng = random.Random(3)
    rows = [(float(rng.randint(0, 50)), int(rng.random() < 0.3)) for _ in range(400)]
    a = _exact(spark, rows, buckets=2).ar_raw
    b = _exact(spark, rows, buckets=256, materialize=True).ar_raw
    c = _exact(spark, [(v * 3 + 7, y) for v, y in rows]).ar_raw
    assert a == pytest.approx(b) == pytest.approx(c) == pytest.approx(brute_force_ar(rows))
    flipped = _exact(spark, [(-v, y) for v, y in rows]).ar_raw
    assert flipped == pytest.approx(-a)


def test_approx_ar_within_tolerance(spark):
    rng = random.Random(5)
    rows = [(rng.gauss(0, 1) + (0.7 if y else 0), y) for y in (int(rng.random() < 0.2) for _ in range(5000))]
    rows += [(0.0, 1)] * 300 + [(0.0, 0)] * 300
    df = spark.createDataFrame(rows, "v double, def_ind int")
    long = long_features(df, ["v"])
    approx = approx_accuracy(long, ["feature"], materialize_long=False).first()
    assert approx.ar_raw == pytest.approx(brute_force_ar(rows), abs=0.005)
    assert (approx.scored, approx.total) == (len(rows), len(rows))


def test_infinities_are_extreme_values(spark):
    rows = [(float("inf"), 1), (1.0, 0), (float("-inf"), 0), (2.0, 1)]
    assert _exact(spark, rows).ar_raw == pytest.approx(brute_force_ar(rows))


def test_deciles_rank_within_one_percent(spark):
    from creditlens.plans.screening import Feature, feature_deciles
    rng = random.Random(9)
    values = [rng.expovariate(1.0) for _ in range(3000)] + [None, float("nan")] * 20
    df = spark.createDataFrame([(v, int(rng.random() < 0.2)) for v in values], "x double, def_ind int")
    cat = (Feature("x", "fam", True),)
    got = {r.decile: r.value for r in feature_deciles({"fam": df}, catalogue=cat).collect()}
    scored = sorted(v for v in values if v is not None and v == v)
    n = len(scored)
    assert sorted(got) == list(range(1, 10))
    assert [got[d] for d in range(1, 10)] == sorted(got[d] for d in range(1, 10))
    for d, v in got.items():
        ranks = [i + 1 for i, s in enumerate(scored) if s == v]
        assert ranks and min(abs(r - d * n / 10) for r in ranks) <= 0.01 * n
