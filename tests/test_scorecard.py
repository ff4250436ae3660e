"""The scorecard ranks held-out loans when the label depends on the features (made-up rows)."""

import random

from creditlens.operators.accuracy import accuracy_ratio
from creditlens.plans.scorecard import coefficients, fit_scorecard, score


def test_scorecard_ranks_held_out_defaults(spark):
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        a, b = rng.gauss(0, 1), rng.gauss(0, 1)
        noise = rng.gauss(0, 1)
        bad = int(1.5 * a - 1.0 * b + noise > 1.5)
        rows.append((f"L{i}", bad, a if rng.random() > 0.1 else None, b, rng.gauss(0, 1)))
    df = spark.createDataFrame(rows, "loan_code string, def_ind int, a double, b double, junk double")
    train, test = df.randomSplit([0.7, 0.3], seed=3)
    card = fit_scorecard(train, ["a", "b", "junk"])
    scored = score(card, test, keep=["loan_code", "def_ind"])
    ar = accuracy_ratio(scored, "pd", higher_is_better=False).first().ar
    assert ar > 0.6
    coef = dict(coefficients(card))
    assert coef["a"] > 0 > coef["b"]
    points = scored.toPandas()
    assert ((points["pd"] > 0) & (points["pd"] < 1)).all()
    assert points.sort_values("pd")["score"].is_monotonic_decreasing
