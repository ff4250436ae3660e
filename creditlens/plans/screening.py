"""Feature screening: accuracy ratio and coverage of every catalogued feature.

The four feature tables are unpivoted into one long (feature, value, label)
table and reduced to counts per distinct value with a single aggregation, so
37 features cost one pass instead of 37. The exact AR, its approximate
variant, per-vintage breakdowns and decile cut points are all computed from
that long table (see :mod:`creditlens.operators.accuracy`).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.operators.accuracy import (approx_accuracy, directed, exact_accuracy, long_features,
                                           value_counts)


@dataclass(frozen=True)
class Feature:
    """A screened feature: its family table and whether higher values are better."""

    name: str
    family: str
    higher_is_better: bool


# The screening catalogue: 9 bank, 19 financial, 4 grade and 5 bureau features
# with the direction in which each is expected to rank defaults.
CATALOGUE: tuple[Feature, ...] = (
    Feature("deposit_sgd_trend_l6m", "bank", True),
    Feature("deposit_sgd_vol_l6m", "bank", False),
    Feature("deposit_sgd_avg_l6m", "bank", True),
    Feature("withdrawal_sgd_trend_l6m", "bank", False),
    Feature("withdrawal_sgd_vol_l6m", "bank", False),
    Feature("withdrawal_sgd_avg_l6m", "bank", False),
    Feature("balance_sgd_trend_l6m", "bank", True),
    Feature("balance_sgd_vol_l6m", "bank", False),
    Feature("balance_sgd_avg_l6m", "bank", True),
    Feature("current_ratio", "financial", True),
    Feature("quick_ratio", "financial", True),
    Feature("cash_ratio", "financial", True),
    Feature("debt_ratio", "financial", False),
    Feature("debt_to_equity_ratio", "financial", False),
    Feature("total_net_worth", "financial", True),
    Feature("interest_coverage_ratio_ebitda", "financial", True),
    Feature("interest_coverage_ratio_ebit", "financial", True),
    Feature("interest_coverage_ratio_op", "financial", True),
    Feature("net_profit_margin", "financial", True),
    Feature("gross_margin", "financial", True),
    Feature("ebitda_margin", "financial", True),
    Feature("ebit_margin", "financial", True),
    Feature("return_on_assets", "financial", True),
    Feature("return_on_equity", "financial", True),
    Feature("sales_growth", "financial", True),
    Feature("profit_growth", "financial", True),
    Feature("inventory_turnover", "financial", True),
    Feature("receivables_turnover", "financial", True),
    Feature("brc_credit_payment_grade_score", "grades", False),
    Feature("bri_payment_grade_score", "grades", False),
    Feature("cbs_risk_grade_score", "grades", False),
    Feature("brc_number_of_employees", "grades", True),
    Feature("unsecured_bal_int_bearing_avg_l6m", "bureau", False),
    Feature("unsecured_bal_int_bearing_trend_l6m", "bureau", False),
    Feature("worst_dq_status_l6m", "bureau", False),
    Feature("partial_payment_count_l6m", "bureau", False),
    Feature("cash_adv_ind_l6m", "bureau", False),
)

_CATALOGUE_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType(), False),
    T.StructField("family", T.StringType(), False),
    T.StructField("higher_is_better", T.BooleanType(), False),
])


def catalogue_frame(spark: SparkSession, catalogue: tuple[Feature, ...] = CATALOGUE) -> DataFrame:
    """The catalogue as a small literal DataFrame (one row per feature)."""
    return spark.createDataFrame([(f.name, f.family, f.higher_is_better) for f in catalogue], _CATALOGUE_SCHEMA)


def family_long(tables: dict[str, DataFrame], catalogue: tuple[Feature, ...] = CATALOGUE, *,
                label: str = "def_ind", ids: list[str] | None = None) -> DataFrame:
    """One long table (ids..., label, feature, value) over all families' tables."""
    parts = []
    for family, table in tables.items():
        names = [f.name for f in catalogue if f.family == family]
        if names:
            parts.append(long_features(table, names, label=label, ids=ids))
    return reduce(lambda a, b: a.unionByName(b), parts)


def _finish(stats: DataFrame, cat: DataFrame, by_extra: list[str]) -> DataFrame:
    cols = [F.col("feature"), F.col("family"), F.col("higher_is_better"),
            directed(F.col("ar_raw"), F.col("higher_is_better")).alias("ar"),
            F.coalesce(F.col("defaults"), F.lit(0)).cast("long").alias("defaults"),
            F.coalesce(F.col("scored"), F.lit(0)).cast("long").alias("scored"),
            F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total")]
    if not by_extra:
        return cat.join(stats, "feature", "left").select(*cols)
    return stats.join(cat, "feature", "inner").select(*cols, *by_extra)


def screening_report(spark: SparkSession, tables: dict[str, DataFrame], *, label: str = "def_ind",
                     catalogue: tuple[Feature, ...] = CATALOGUE) -> DataFrame:
    """Exact AR, defaults, scored and total rows per catalogued feature, AR in its screening direction."""
    long = family_long(tables, catalogue, label=label)
    stats = exact_accuracy(value_counts(long, ["feature"], label=label), ["feature"])
    return _finish(stats, catalogue_frame(spark, catalogue), [])


def screening_by_vintage(spark: SparkSession, tables: dict[str, DataFrame], *, label: str = "def_ind",
                         catalogue: tuple[Feature, ...] = CATALOGUE, date: str = "created_at") -> DataFrame:
    """The screening report per (feature, creation year) to check stability over time."""
    with_year = {k: t.withColumn("vintage", F.year(date).cast("int")) for k, t in tables.items()}
    long = family_long(with_year, catalogue, label=label, ids=["vintage"])
    stats = exact_accuracy(value_counts(long, ["feature", "vintage"], label=label), ["feature", "vintage"])
    return _finish(stats, catalogue_frame(spark, catalogue), ["vintage"])


def approx_screening_report(spark: SparkSession, tables: dict[str, DataFrame], *, label: str = "def_ind",
                            catalogue: tuple[Feature, ...] = CATALOGUE, buckets: int = 1024) -> DataFrame:
    """The screening report with an approximate AR (exact counts) for very large populations."""
    long = family_long(tables, catalogue, label=label)
    stats = approx_accuracy(long, ["feature"], label=label, buckets=buckets)
    return _finish(stats, catalogue_frame(spark, catalogue), [])


def feature_deciles(tables: dict[str, DataFrame], *, catalogue: tuple[Feature, ...] = CATALOGUE,
                    label: str = "def_ind", accuracy: int = 10000) -> DataFrame:
    """Approximate decile cut points (decile 1-9) of each feature over its scored rows."""
    long = family_long(tables, catalogue, label=label).where(F.col("value").isNotNull())
    cuts = long.groupBy("feature").agg(
        F.percentile_approx("value", [d / 10 for d in range(1, 10)], accuracy).alias("_cuts"))
    return cuts.select("feature", F.posexplode("_cuts").alias("_i", "value")).select(
        "feature", (F.col("_i") + 1).cast("int").alias("decile"), "value")


def undirected_report(table: DataFrame, features: list[str], *, label: str = "def_ind") -> DataFrame:
    """AR (positive when higher values go with default) and coverage of each column of ``table``."""
    long = long_features(table, features, label=label)
    stats = exact_accuracy(value_counts(long, ["feature"], label=label), ["feature"])
    spark = table.sparkSession
    names = spark.createDataFrame([(f,) for f in features], "feature string")
    out = names.join(stats, "feature", "left")
    return out.select("feature", F.col("ar_raw").alias("ar"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("defaults", "scored", "total")])
