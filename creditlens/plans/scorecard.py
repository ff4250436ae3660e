"""A default-probability scorecard fitted on the screened features.

The model reads one row per loan (see :mod:`creditlens.plans.feature_table`).
Missing values are filled with each feature's approximate median, features are
standardised and a regularised logistic regression is fitted with Spark ML.
Scores use the usual points scaling: 600 points at odds of 50:1 (good to bad),
20 points to double the odds.

Outcomes are known for closed loans only. A model is judged on loans created
after all those it was fitted on, and applied to loans still running.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.accuracy import exact_accuracy, value_counts
from creditlens.plans import bank, bureau, grades
from creditlens.plans.financials import RATIOS
from creditlens.session import materialize

FEATURES = bank.SCREENED + RATIOS + grades.FEATURES + bureau.FEATURES
BASE_POINTS, BASE_ODDS, POINTS_TO_DOUBLE = 600.0, 50.0, 20.0


@dataclass(frozen=True)
class Scorecard:
    """A fitted scorecard: the Spark ML pipeline, its features and the training medians used for filling."""

    model: PipelineModel
    features: tuple[str, ...]
    medians: dict[str, float]


def _finite(table: DataFrame, features: list[str]) -> DataFrame:
    return table.withColumns({f: F.when(~F.isnan(F.col(f).cast("double"))
                                        & (F.abs(F.col(f).cast("double")) != float("inf")),
                                        F.col(f).cast("double")) for f in features})


def medians(table: DataFrame, features: list[str]) -> dict[str, float]:
    """Approximate median of each feature over its finite values (0 when it has none).

    One aggregate row of bounded size (one number per feature) comes back to the driver.
    """
    row = _finite(table, features).agg(*[F.percentile_approx(f, 0.5, 1000).alias(f) for f in features]).first()
    return {f: (float(row[f]) if row[f] is not None else 0.0) for f in features}


def fill_missing(table: DataFrame, fill: dict[str, float]) -> DataFrame:
    """Missing and non-finite feature values replaced by the given (training) values."""
    return _finite(table, list(fill)).fillna(fill)


def fit_scorecard(table: DataFrame, features: list[str], *, label: str = "def_ind",
                  reg_param: float = 0.01) -> Scorecard:
    """Fit the scorecard on ``table``, which several passes read; the caller materialises it if it is costly."""
    fill = medians(table, features)
    filled = fill_missing(table, fill)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol=label, regParam=reg_param, elasticNetParam=0.0,
                           maxIter=100, probabilityCol="_prob", rawPredictionCol="_rawpred",
                           predictionCol="_pred"),
    ])
    model = pipeline.fit(filled.withColumn(label, F.col(label).cast("double")))
    return Scorecard(model, tuple(features), fill)


def score(card: Scorecard, table: DataFrame, *, keep: list[str]) -> DataFrame:
    """Probability of default and scorecard points per row; missing values get the training medians.

    Points come from the model's log-odds, which stay finite where the probability rounds to 0 or 1.
    """
    factor = POINTS_TO_DOUBLE / math.log(2.0)
    offset = BASE_POINTS - factor * math.log(BASE_ODDS)
    log_odds_bad = vector_to_array(F.col("_rawpred"))[1]
    scored = card.model.transform(fill_missing(table, card.medians))
    return scored.select(*keep, vector_to_array(F.col("_prob"))[1].alias("pd"),
                         (F.lit(offset) - F.lit(factor) * log_odds_bad).alias("score"))


def fit_and_score(train: DataFrame, table: DataFrame, features: list[str], *, keep: list[str]) -> DataFrame:
    """``keep`` and ``pd`` of every row of ``table`` by a model of ``train``; ``pd`` is null if a class is missing there."""
    seen = train.agg(F.count_if(F.col("def_ind") == 1).alias("bad"), F.count_if(F.col("def_ind") == 0).alias("good")).first()
    if not (seen.bad and seen.good):
        return table.select(*keep, F.lit(None).cast("double").alias("pd"))
    return score(fit_scorecard(train, features), table, keep=keep).drop("score")


def validate_by_vintage(table: DataFrame, features: list[str]) -> DataFrame:
    """How a model fitted on all earlier creation years does on each year but the first.

    ``table`` holds ``created_at``, ``def_ind`` and the features of closed
    loans. Returns per year the loans trained on, the year's loans, defaults
    and default rate, the mean predicted probability, and the accuracy ratio
    of the predictions. One model is fitted per year when this function is called.
    """
    table = table.withColumn("vintage", F.year("created_at").cast("int"))
    # One row per creation year.
    sizes = {r.vintage: r.loans for r in table.groupBy("vintage").agg(F.count(F.lit(1)).alias("loans")).collect()}
    years = sorted(sizes)
    scored = [fit_and_score(table.where(F.col("vintage") < year), table.where(F.col("vintage") == year), features,
                            keep=["vintage", "def_ind"]).withColumn(
        "trained_on", F.lit(sum(sizes[y] for y in years if y < year)).cast("long")) for year in years[1:]]
    nothing = table.limit(0).select("vintage", "def_ind", F.lit(None).cast("double").alias("pd"), F.lit(0).cast("long").alias("trained_on"))
    scored = materialize(reduce(DataFrame.unionByName, scored, nothing))
    counts = value_counts(scored.withColumnRenamed("pd", "value"), ["vintage"])
    accuracy = exact_accuracy(counts, ["vintage"]).select("vintage", F.col("ar_raw").alias("ar"))
    return scored.groupBy("vintage").agg(
        F.first("trained_on").alias("trained_on"), F.count(F.lit(1)).alias("loans"), F.sum("def_ind").alias("defaults"),
        F.avg("def_ind").alias("default_rate"), F.avg("pd").alias("mean_pd")).join(accuracy, "vintage")


def coefficients(card: Scorecard) -> list[tuple[str, float]]:
    """(term, coefficient) pairs on the standardised scale, intercept first."""
    lr = card.model.stages[-1]
    return [("intercept", float(lr.intercept))] + list(zip(card.features, [float(c) for c in lr.coefficients]))
