"""Bank-statement features: six-month average, trend and volatility of SGD amounts.

Statement rows are account-by-date. They are tied to their loan, converted to
SGD, summed over accounts per (loan, date), given a month lag before the loan's
creation and summarised over the look-back windows.

The roll-up aggregates *before* joining the loans table: statement rows shrink
to one row per (loan, date) with map-side partial sums, so a loan holding a
large share of all rows never funnels raw rows into a single join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.expressions import money_scale, month_lag, scaled_sgd
from creditlens.operators.timeseries import lookback_flags, window_stats

MEASURES = ("deposit", "withdrawal", "balance")
SGD_MEASURES = tuple(f"{m}_sgd" for m in MEASURES)

# Output columns of the bank feature table after the three key columns.
FEATURE_COLUMNS = tuple(
    f"{m}_{s}" for m in SGD_MEASURES for s in ("avg_l6m", "f3m", "l3m", "trend_l6m", "max", "min", "vol_l6m"))

# The nine features screened for default ranking.
SCREENED = tuple(f"{m}_{s}" for m in SGD_MEASURES for s in ("trend_l6m", "vol_l6m", "avg_l6m"))


def loan_keys(loans: DataFrame) -> DataFrame:
    """Loan code with its id, borrower and creation date (any country)."""
    return loans.select(F.col("loan_code"), F.col("id").alias("loan_id"), "borrower_id",
                        F.to_date("created_at").alias("created_at_date"))


def enriched_statements(statements: DataFrame, loans: DataFrame, members: DataFrame) -> DataFrame:
    """Every statement row with its loan id, borrower, creation date and company name.

    Rows dated after the loan's creation date are dropped; rows whose date or
    creation date is missing are kept. Rows whose loan code matches no loan
    keep null loan columns. Exact repeats stay repeated.
    """
    names = members.select(F.col("id").alias("borrower_id"), "company_name")
    # Loans meet members first (a loans-sized join) so the large statement table is shuffled once.
    keys = loan_keys(loans).where(F.col("loan_code").isNotNull()).join(names, "borrower_id", "left")
    joined = statements.join(keys, "loan_code", "left")
    keep = ~F.coalesce(F.col("date") > F.col("created_at_date"), F.lit(False))
    return joined.where(keep).select(*statements.columns, "loan_id", "borrower_id", "created_at_date", "company_name")


def orphan_statements(statements: DataFrame, loans: DataFrame) -> DataFrame:
    """Statement rows that cannot be tied to a loan: null loan code or one that no loan has."""
    known = loans.select("loan_code").where(F.col("loan_code").isNotNull())
    with_code = statements.where(F.col("loan_code").isNotNull()).join(known, "loan_code", "left_anti")
    no_code = statements.where(F.col("loan_code").isNull())
    return with_code.select(*statements.columns).unionByName(no_code)


SCALE = money_scale()
SCALES = {m: SCALE for m in SGD_MEASURES}


def _sums(statements: DataFrame) -> DataFrame:
    """(loan_code, date) sums, exact as whole decimals (see ``SCALE``), and row counts."""
    return (statements
            .where(F.col("loan_code").isNotNull() & F.col("date").isNotNull())
            .groupBy("loan_code", "date")
            .agg(*[F.coalesce(F.sum(scaled_sgd(m, "currency")), F.lit(0)).alias(f"{m}_sgd")
                   for m in MEASURES],
                 F.count(F.lit(1)).alias("rows")))


def _rollup_exact(statements: DataFrame, loans: DataFrame, how: str = "left") -> DataFrame:
    """Roll-up sums with the loan's creation date; dates after creation dropped.

    ``loans`` may be any loan table (all loans, or only base loans with
    ``how="inner"``); codes it lacks keep a null creation date with ``how="left"``.
    """
    created = loans.select("loan_code", F.to_date("created_at").alias("created_at_date"))
    joined = _sums(statements).join(created, "loan_code", how)
    return joined.where(~F.coalesce(F.col("date") > F.col("created_at_date"), F.lit(False)))


def statement_rollup(statements: DataFrame, loans: DataFrame) -> DataFrame:
    """Per (loan_code, date): SGD sums of deposits, withdrawals and balances over accounts.

    A sum of only nulls is 0; sums are exact decimals reported as doubles;
    ``rows`` counts the statement rows. Codes that match no loan are kept.
    """
    r = _rollup_exact(statements, loans)
    return r.select("loan_code", "date", *[(F.col(m).cast("double") / F.lit(float(SCALE))).alias(m)
                                           for m in SGD_MEASURES],
                    F.col("rows").cast("long"))


def _lagged_exact(statements: DataFrame, loans: DataFrame, months: int = 6, split: int = 3) -> DataFrame:
    """Roll-up rows of ``loans`` (inner join) with their month lag and window flags."""
    r = _rollup_exact(statements, loans, how="inner").where(F.col("created_at_date").isNotNull())
    r = r.withColumn("lag", month_lag("created_at_date", "date"))
    return r.withColumns(lookback_flags("lag", months, split))


def statement_month_lags(statements: DataFrame, loans: DataFrame, months: int = 6, split: int = 3) -> DataFrame:
    """Month lag of each rolled-up date before its loan's creation, with window flags."""
    return _lagged_exact(statements, loans, months, split).select(
        "loan_code", "date", "lag", "in_l6m", "in_l3m", "in_f3m")


def bank_features(base: DataFrame, statements: DataFrame, loans: DataFrame, *, on_zero: str = "null",
                  months: int = 6, split: int = 3) -> DataFrame:
    """Per base loan: average, F3M, L3M, trend, max, min and volatility of SGD deposits,
    withdrawals and balances over the look-back months. Loans without statement
    months keep nulls. Extra base columns pass through. ``loans`` is accepted for
    symmetry with the other statement jobs; the base already carries creation dates."""
    lagged = _lagged_exact(statements, base, months, split)
    stats = {m: ["avg", "f3m", "l3m", "trend", "max", "min", "vol"] for m in SGD_MEASURES}
    feats = window_stats(lagged, ["loan_code"], list(SGD_MEASURES), stats, on_zero=on_zero,
                         scales=SCALES).drop("rows_l6m")
    return base.join(feats, "loan_code", "left")


def bank_statement_features(base: DataFrame, statements: DataFrame, loans: DataFrame) -> DataFrame:
    """The bank feature table: loan_code, borrower_id, def_ind and 21 feature columns."""
    return bank_features(base, statements, loans).select("loan_code", "borrower_id", "def_ind", *FEATURE_COLUMNS)


def statement_window_totals(base: DataFrame, statements: DataFrame, loans: DataFrame) -> DataFrame:
    """Per base loan: six-month SGD deposit and withdrawal totals and the number of dates in the window."""
    lagged = _lagged_exact(statements, base)
    stats = {"deposit_sgd": ["sum"], "withdrawal_sgd": ["sum"]}
    feats = window_stats(lagged, ["loan_code"], ["deposit_sgd", "withdrawal_sgd"], stats, scales=SCALES)
    out = base.select("loan_code").join(feats, "loan_code", "left")
    return out.select("loan_code", "deposit_sgd_sum_l6m", "withdrawal_sgd_sum_l6m",
                      F.coalesce(F.col("rows_l6m"), F.lit(0)).cast("long").alias("dates_l6m"))
