"""Risk-grade features: ordinal scores of company, payment and bureau grades and head count.

Grades are keyed in per loan; a loan can have several rows (each becomes an
output row) or none (one row of nulls). Scores are literal lookups evaluated
as Column expressions, so there is no lookup table to join or broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.expressions import grade_score, to_number, worst_grade
from creditlens.schemas import TABLES
from creditlens.sources.sheets import read_sheets

FEATURES = ("brc_credit_payment_grade_score", "bri_payment_grade_score", "cbs_risk_grade_score",
            "brc_number_of_employees")

# Screening direction: a higher head count is better; a higher grade score is worse.
HIGHER_IS_BETTER = ("brc_number_of_employees",)


def grade_scores(grades: DataFrame, *, skip_nulls: bool = False) -> DataFrame:
    """Per grades row: company score, worse payment score, worse bureau score and employee count."""
    return grades.select(
        "loan_code",
        grade_score("brc_credit_payment_grade").alias("brc_credit_payment_grade_score"),
        worst_grade(grade_score("bri_payment_grade_1"), grade_score("bri_payment_grade_2"),
                    skip_nulls=skip_nulls).alias("bri_payment_grade_score"),
        worst_grade(grade_score("cbs_risk_grade_1"), grade_score("cbs_risk_grade_2"),
                    skip_nulls=skip_nulls).alias("cbs_risk_grade_score"),
        to_number("brc_number_of_employees").alias("brc_number_of_employees"),
    )


def grade_features(base: DataFrame, grades: DataFrame, *, skip_nulls: bool = False) -> DataFrame:
    """Each base loan with each of its grades rows (repeats kept), or one row of nulls."""
    scores = grade_scores(grades.where(F.col("loan_code").isNotNull()), skip_nulls=skip_nulls)
    return base.join(scores, "loan_code", "left")


def grades_from_sheets(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The grades table as it stands in hand-filled workbook files (see :func:`read_sheets`)."""
    return read_sheets(spark, folders, TABLES["grades"].names)


def grade_features_from_sheets(spark: SparkSession, base: DataFrame, folders: list[str]) -> DataFrame:
    """Each base loan's grade features, from workbook files instead of the grades table."""
    return grade_features(base, grades_from_sheets(spark, folders)).select("loan_code", "def_ind", *FEATURES)
