"""Financial statements and the 19 financial ratios.

Line items are versioned entity-attribute-value rows. Per statement type the
pipeline keeps the labels of interest, names their metric by ordered rules,
takes the newest upload per (loan, period, label), moves to the borrower
(the figure filed with the borrower's most recent loan wins), pivots to one
wide row per (borrower, period) over a fixed metric list and adds the
previous period's values. Both types are then combined with a full outer
join, ratios are computed as plain Column expressions, and each loan takes
its borrower's latest period on or before its creation date.

Every "pick one row" step is a ``max`` over a struct: an aggregate that
combines map-side, so a borrower with a large share of the items never sends
its raw rows to one task. The pivot is a single aggregate over a known metric
list, which needs no extra job to discover pivot values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.expressions import line_item_metric, label_kept, canonical_label, safe_divide
from creditlens.functions.rules import BALANCE_SHEET_RULES, INCOME_STATEMENT_RULES, LabelRules
from creditlens.operators.joins import asof_latest
from creditlens.operators.versions import latest_by


@dataclass(frozen=True)
class StatementType:
    """One statement type: its name, label column, rules and the metrics carried to the next period."""

    name: str
    label: str
    rules: LabelRules
    previous: tuple[str, ...]


BALANCE_SHEET = StatementType("balance_sheet", "level_3", BALANCE_SHEET_RULES,
                              ("inventory", "trade_receivables", "trade_payables"))
INCOME_STATEMENT = StatementType("income_statement", "level_2", INCOME_STATEMENT_RULES,
                                 ("revenue", "net_profit_or_loss"))

RATIOS = ("current_ratio", "quick_ratio", "cash_ratio", "debt_ratio", "debt_to_equity_ratio", "total_net_worth",
          "interest_coverage_ratio_ebitda", "interest_coverage_ratio_ebit", "interest_coverage_ratio_op",
          "net_profit_margin", "gross_margin", "ebitda_margin", "ebit_margin", "return_on_assets",
          "return_on_equity", "sales_growth", "profit_growth", "inventory_turnover", "receivables_turnover")

# Ratios where a lower value is better when screening; the rest are higher-is-better.
LOWER_IS_BETTER = ("debt_ratio", "debt_to_equity_ratio")


def line_item_labels(items: DataFrame, kind: StatementType) -> DataFrame:
    """Every distinct raw label of one statement type: kept flag, metric and row count."""
    lab = F.col(kind.label)
    return (items.groupBy(lab.alias("label")).agg(F.count(F.lit(1)).cast("long").alias("rows"))
            .select(F.lit(kind.name).alias("statement"), "label",
                    label_kept("label", kind.rules).alias("kept"),
                    F.when(label_kept("label", kind.rules), canonical_label("label", kind.rules)).alias("metric"),
                    "rows"))


def mapped_line_items(items: DataFrame, kind: StatementType) -> DataFrame:
    """Kept line items of one type with their metric and statement name (all versions)."""
    return (items.select(F.lit(kind.name).alias("statement"), "loan_code", "date",
                         F.col(kind.label).alias("label"), "value", "created_time")
            .withColumn("metric", line_item_metric("label", kind.rules))
            .where(F.col("metric").isNotNull()))


def newest_versions(mapped: DataFrame) -> DataFrame:
    """Newest version per (statement, loan_code, date, raw label): latest ``created_time``, then
    the larger value (nulls lowest)."""
    latest = latest_by(mapped, ["statement", "loan_code", "date", "label"], ["created_time", "value"], ["metric"])
    return latest.select("statement", "loan_code", "date", "label", "metric", "value", "created_time")


def borrower_metrics(latest: DataFrame, loans: DataFrame, country: str = "SG") -> DataFrame:
    """One value per (statement, borrower, date, metric): the figure of the borrower's latest loan.

    Items are tied to loans of ``country``. Ties go to the latest loan
    ``created_at``, then the larger loan code, then the larger value, so a later
    loan's restatement replaces an earlier loan's figure. Null values are then dropped.
    """
    owners = loans.where(F.col("country_code") == F.lit(country)).select("loan_code", "borrower_id", "created_at")
    tied = latest.join(owners, "loan_code", "inner")
    picked = latest_by(tied, ["statement", "borrower_id", "date", "metric"], ["created_at", "loan_code", "value"], [])
    return picked.where(F.col("value").isNotNull()).select("statement", "borrower_id", "date", "metric", "value",
                                                            "loan_code")


def statement_wide(metrics: DataFrame, kinds: tuple[StatementType, ...] = (BALANCE_SHEET, INCOME_STATEMENT)
                   ) -> DataFrame:
    """One row per (borrower, date) present in any type: every type's metric columns, its recency
    rank and its previous-period values.

    A single aggregation pivots all types; a single window keyed by the
    borrower then ranks each type's dates and carries the previous period's
    values. A type's previous period is the borrower's next earlier date of
    that type, so its values are carried as one struct that is non-null on
    every date of the type (even when a metric in it is null).
    """
    aggs = [F.max(F.when(F.col("statement") == F.lit(k.name), F.lit(True))).alias(f"_has_{k.name}") for k in kinds]
    for kind in kinds:
        for m in kind.rules.metrics:
            aggs.append(F.max(F.when((F.col("statement") == F.lit(kind.name)) & (F.col("metric") == F.lit(m)),
                                     F.col("value"))).alias(m))
    wide = metrics.groupBy("borrower_id", "date").agg(*aggs)
    newer = Window.partitionBy("borrower_id").orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    older = Window.partitionBy("borrower_id").orderBy(F.col("date").asc()).rowsBetween(Window.unboundedPreceding, -1)
    cols = {}
    for kind in kinds:
        has = F.coalesce(F.col(f"_has_{kind.name}"), F.lit(False))
        rank = F.coalesce(F.sum(has.cast("int")).over(newer), F.lit(0)).cast("int")
        cols[f"recency_order_{kind.name}"] = F.when(has, rank)
        carried = F.last(F.when(has, F.struct(*[F.col(m) for m in kind.previous])), ignorenulls=True).over(older)
        cols[f"_prev_{kind.name}"] = F.when(has, carried)
    wide = wide.withColumns(cols)
    prev = {f"{m}_previous": F.col(f"_prev_{kind.name}")[m] for kind in kinds for m in kind.previous}
    return wide.withColumns(prev)


def financial_statements(balance_sheet: DataFrame, income_statement: DataFrame, loans: DataFrame) -> DataFrame:
    """One wide row per (borrower, period date) present in either statement type.

    Both types share every step: one pick of the newest version, one join to
    the loans, one pick of the borrower's latest loan, one pivot and one window.
    """
    mapped = mapped_line_items(balance_sheet, BALANCE_SHEET).unionByName(
        mapped_line_items(income_statement, INCOME_STATEMENT))
    wide = statement_wide(borrower_metrics(newest_versions(mapped), loans))
    cols = (["borrower_id", "date"] + BALANCE_SHEET_RULES.metrics + INCOME_STATEMENT_RULES.metrics
            + [f"{m}_previous" for m in BALANCE_SHEET.previous + INCOME_STATEMENT.previous]
            + ["recency_order_balance_sheet", "recency_order_income_statement"])
    return wide.select(*cols)


def ratio_columns(on_zero: str = "null") -> dict[str, Column]:
    """The 19 ratios over a wide statement row. A null operand gives null unless coalesced."""
    c = F.col

    def div(a: Column, b: Column) -> Column:
        return safe_divide(a, b, on_zero)

    equity = c("total_assets") - c("total_liabilities")
    interest = c("ebit") - c("ebt")
    ebitda = c("ebit") + F.coalesce(c("depreciation_and_or_amortisation"), F.lit(0.0))
    return {
        "current_ratio": div(c("current_assets"), c("current_liabilities")),
        "quick_ratio": div(c("current_assets") - F.coalesce(c("inventory"), F.lit(0.0)), c("current_liabilities")),
        "cash_ratio": div(c("cash_and_cash_equivalent"), c("current_liabilities")),
        "debt_ratio": div(c("total_liabilities"), c("total_assets")),
        "debt_to_equity_ratio": div(c("total_liabilities"), equity),
        "total_net_worth": equity.cast("double"),
        "interest_coverage_ratio_ebitda": div(ebitda, interest),
        "interest_coverage_ratio_ebit": div(c("ebit"), interest),
        "interest_coverage_ratio_op": div(c("operating_profit"), interest),
        "net_profit_margin": div(c("net_profit_or_loss"), c("revenue")),
        "gross_margin": div(c("gross_profit"), c("revenue")),
        "ebitda_margin": div(ebitda, c("revenue")),
        "ebit_margin": div(c("ebit"), c("revenue")),
        "return_on_assets": div(c("net_profit_or_loss"), c("total_assets")),
        "return_on_equity": div(c("net_profit_or_loss"), equity),
        "sales_growth": div(c("revenue"), c("revenue_previous")) - F.lit(1.0),
        "profit_growth": div(c("net_profit_or_loss"), c("net_profit_or_loss_previous")) - F.lit(1.0),
        "inventory_turnover": div(c("cost_of_sales"), (c("inventory") + c("inventory_previous")) / F.lit(2.0)),
        "receivables_turnover": div(c("revenue"),
                                    (c("trade_receivables") + c("trade_receivables_previous")) / F.lit(2.0)),
    }


def financial_ratios(statements: DataFrame, on_zero: str = "null") -> DataFrame:
    """The 19 ratios for every (borrower, period date) row of :func:`financial_statements`."""
    ratios = ratio_columns(on_zero)
    return statements.select("borrower_id", "date", *[e.alias(k) for k, e in ratios.items()])


def financial_features(base: DataFrame, statements: DataFrame, *, on_zero: str = "null",
                       drop_future_only: bool = False) -> DataFrame:
    """Per base loan: the ratios of the borrower's latest period on or before the creation date.

    ``period_date`` is that period. A loan with no such period keeps one row
    of nulls. With ``drop_future_only`` a loan whose borrower has periods but
    all after the creation date is left out instead.
    """
    ratios = financial_ratios(statements, on_zero)
    spine = base.withColumn("_created_date", F.to_date("created_at"))
    out = asof_latest(spine, ratios, by="borrower_id", anchor="_created_date", date="date",
                      columns=list(RATIOS), date_alias="period_date")
    if drop_future_only:
        has_any = statements.select(F.col("borrower_id").alias("_bid")).distinct()
        flagged = out.join(has_any, out["borrower_id"] == has_any["_bid"], "left")
        out = flagged.where(F.col("period_date").isNotNull() | F.col("_bid").isNull()).drop("_bid")
    return out.drop("_created_date")


FEATURE_COLUMNS = ("loan_code", "borrower_id", "def_ind", "period_date") + RATIOS
