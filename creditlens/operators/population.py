"""The labelled development population."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PopulationSpec:
    """Which loans form the development population.

    Matching is exact: case and spaces matter. ``cutoff`` is inclusive and is a
    timestamp, so with the default a loan created at 10:00 on the cutoff day is
    out; None sets no bound. ``start`` is an optional inclusive lower bound.
    """

    country: str = "SG"
    products: tuple[int, ...] = (8, 10)
    statuses: tuple[str, ...] = ("SET-COMPLETE", "SET-DEFAULT")
    bad_statuses: tuple[str, ...] = ("SET-DEFAULT",)
    cutoff: str | None = "2019-12-31 00:00:00"
    start: str | None = None


# Columns of the development base, in output order.
BASE_COLUMNS = ("borrower_id", "loan_code", "id", "product_id", "status", "def_ind", "created_at",
                "applied_amount", "amount", "applied_tenor", "tenor", "interest_rate",
                "interest_rate_effective", "grade", "origination_fee")


def select_population(loans: DataFrame, spec: PopulationSpec = PopulationSpec()) -> DataFrame:
    """Loans of the population; a plain filter that Parquet scans evaluate as pushed predicates."""
    cond = ((F.col("country_code") == F.lit(spec.country))
            & F.col("product_id").isin(list(spec.products))
            & F.col("status").isin(list(spec.statuses)))
    if spec.cutoff is not None:
        cond = cond & (F.col("created_at") <= F.lit(spec.cutoff).cast("timestamp_ntz"))
    if spec.start is not None:
        cond = cond & (F.col("created_at") >= F.lit(spec.start).cast("timestamp_ntz"))
    return loans.where(cond)


def default_label(status: str | Column = "status", bad_statuses: tuple[str, ...] = ("SET-DEFAULT",)) -> Column:
    """1 for a defaulted loan, else 0."""
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s.isin(list(bad_statuses)), F.lit(False)).cast("int")


def development_base(loans: DataFrame, spec: PopulationSpec = PopulationSpec()) -> DataFrame:
    """One row per population loan with its own values and the default flag ``def_ind``."""
    pop = select_population(loans, spec).withColumn("def_ind", default_label("status", spec.bad_statuses))
    return pop.select(*BASE_COLUMNS)
