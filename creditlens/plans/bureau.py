"""Credit-bureau report features.

Each report's JSON blob is parsed once with a declared schema. One generator
emits the elements of both its arrays as rows (absent or empty arrays give
none): open accounts feed the history features, interest-bearing unsecured
balances the six-month average and trend. Features are built per (report key,
individual) and, for loan reports, the worst (maximum) over a loan's
individuals is attached to the loan. Keeping loan and individual apart keeps
one row per loan instead of multiplying rows across individuals.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens import schemas
from creditlens.functions.expressions import (char_at_is, contains_flag, history_prefix, is_blank, parse_date,
                                              to_integer, to_number)
from creditlens.operators.joins import asof_latest
from creditlens.operators.timeseries import ordinal_flags, window_stats

INDIVIDUAL = "cbs_individual_id_number"
MONTH_FORMATS = ("yyyy-MM", "MMM yyyy")

FEATURES = ("unsecured_bal_int_bearing_avg_l6m", "unsecured_bal_int_bearing_trend_l6m",
            "partial_payment_count_l6m", "cash_adv_ind_l6m", "worst_dq_status_l6m")

ACCOUNT_COLUMNS = ("cbs_individual_id_number", "position", "product_bank_type", "date_closed", "cc_ind",
                   "payment_behaviour_l6m", "full_payment_l6m", "cash_advance_bt_l6m")


@dataclass(frozen=True)
class ReportGrain:
    """How one kind of report is keyed and cleaned.

    ``keys`` identify the report subject (individual excluded); ``tiebreak``
    lists (column, descending) pairs that order balance elements of one month;
    ``drop_dash_balances`` removes balances whose text contains ``-`` before parsing.
    """

    keys: tuple[str, ...]
    tiebreak: tuple[tuple[str, bool], ...]
    drop_dash_balances: bool

    def tiebreak_columns(self) -> list[Column]:
        return [F.col(c).desc() if desc else F.col(c).asc() for c, desc in self.tiebreak]


LOAN_REPORTS = ReportGrain(("loan_id",), (("created_time", True),), True)
REQUEST_REPORTS = ReportGrain(("borrower_id", "cbs_request_date"), (), False)


def parse_reports(reports: DataFrame) -> DataFrame:
    """Reports with the blob parsed into a ``report`` struct (null fields for a non-object blob)."""
    return reports.withColumn("report", F.from_json("blob", schemas.BUREAU_REPORT)).drop("blob")


def report_fields(reports: DataFrame) -> DataFrame:
    """Top-level fields of each report: individual, risk grade, account count and array sizes."""
    r = F.col("report")
    keep = [c for c in reports.columns if c != "blob"]
    return parse_reports(reports).select(
        *keep,
        r[INDIVIDUAL].alias(INDIVIDUAL),
        r["cbs_risk_grade"].alias("cbs_risk_grade"),
        r["cbs_number_of_accounts"].alias("cbs_number_of_accounts"),
        to_integer(r["cbs_number_of_accounts"]).alias("number_of_accounts"),
        F.coalesce(F.array_size(r["cbs_account_status"]), F.lit(0)).cast("int").alias("accounts_listed"),
        F.coalesce(F.array_size(r["cbs_unsecured_balances_interest_bearing_l6m"]), F.lit(0)).cast("int")
        .alias("balances_listed"),
    )


def open_accounts(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """One row per account element whose closing date is missing or blank.

    The history columns are repaired to what they hold: ``cash_advance`` is the
    delinquency history (``payment_behaviour``) and ``balance_transfer`` the
    cash-advance history (``cash_advance_bt``). Each is cut to six months.
    """
    exploded = parsed.select(*keys, F.col("report")[INDIVIDUAL].alias(INDIVIDUAL),
                             F.posexplode(F.col("report")["cbs_account_status"]).alias("position", "acc"))
    a = F.col("acc")
    return (exploded.where(is_blank(a["date_closed"]))
            .select(*keys, INDIVIDUAL, F.col("position").cast("int").alias("position"),
                    a["product_bank_type"].alias("product_bank_type"),
                    a["date_closed"].alias("date_closed"),
                    contains_flag(a["product_bank_type"], "unsecured credit card").alias("cc_ind"),
                    history_prefix(a["cash_advance"]).alias("payment_behaviour_l6m"),
                    history_prefix(a["full_payment"]).alias("full_payment_l6m"),
                    history_prefix(a["balance_transfer"]).alias("cash_advance_bt_l6m")))


def balance_months(parsed: DataFrame, grain: ReportGrain) -> DataFrame:
    """Kept balance elements numbered oldest first per (report key, individual), with window flags.

    Elements whose month is missing or unparseable are dropped, and for loan
    reports also those whose balance text contains ``-``. Balances that do not
    parse as numbers are null. Ties within a month go to ``grain.tiebreak``,
    then array position, then balance.
    """
    keys = list(grain.keys)
    extra = [c for c in ("created_time",) if c in parsed.columns and c not in keys]
    exploded = parsed.select(*keys, *extra, F.col("report")[INDIVIDUAL].alias(INDIVIDUAL),
                             F.posexplode(F.col("report")["cbs_unsecured_balances_interest_bearing_l6m"])
                             .alias("position", "b"))
    text = F.col("b")["unsecured_bal_int_bearing"]
    cleaned = exploded.withColumn("month", parse_date(F.col("b")["year_month"], MONTH_FORMATS)).where(
        F.col("month").isNotNull())
    if grain.drop_dash_balances:
        cleaned = cleaned.where(~F.coalesce(text.contains("-"), F.lit(False)))
    cleaned = cleaned.withColumn("balance", to_number(text))
    order = [F.col("month").asc(), *grain.tiebreak_columns(), F.col("position").asc(),
             F.col("balance").asc_nulls_first()]
    w = Window.partitionBy(*keys, INDIVIDUAL).orderBy(*order)
    numbered = cleaned.withColumn("order", (F.row_number().over(w) - 1).cast("int"))
    return numbered.select(*keys, INDIVIDUAL, "order", "month", "balance").withColumns(ordinal_flags("order"))


def worst_delinquency_code(history: Column) -> Column:
    """4 for any of d, r, s, w; 3 for c; 2 for b; otherwise 1."""
    worst4 = reduce(lambda a, b: a | b, [history.contains(ch) for ch in "drsw"])
    return (F.when(worst4, 4).when(history.contains("c"), 3).when(history.contains("b"), 2).otherwise(1)).cast("int")


def payment_flags(accounts: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: month6_pp .. month1_pp (some account has 'n' at characters 1..6) and their sum."""
    names = [f"month{6 - i}_pp" for i in range(6)]
    flags = accounts.groupBy(*keys).agg(
        *[F.max(char_at_is("full_payment_l6m", i + 1, "n")).alias(n) for i, n in enumerate(names)])
    return flags.withColumn("partial_payment_count_l6m", reduce(lambda a, b: a + b, [F.col(n) for n in names]).cast("int"))


_PAID = [f"month{6 - i}_pp" for i in range(6)]


def _account_values() -> dict[str, Column]:
    """What one open account says; its greatest value over all accounts counts."""
    return {**{n: char_at_is("full_payment_l6m", i + 1, "n") for i, n in enumerate(_PAID)},
            "cash_adv_ind_l6m": contains_flag("cash_advance_bt_l6m", "y").cast("int"),
            "worst_dq_status_l6m": worst_delinquency_code(F.col("payment_behaviour_l6m"))}


def _partial_payments() -> Column:
    return reduce(lambda a, b: a + b, [F.col(n) for n in _PAID]).cast("int").alias("partial_payment_count_l6m")


def account_features(accounts: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: partial-payment count, cash-advance indicator and worst delinquency over open accounts."""
    agg = accounts.groupBy(*keys).agg(*[F.max(c).alias(n) for n, c in _account_values().items()])
    return agg.select(*keys, _partial_payments(), "cash_adv_ind_l6m", "worst_dq_status_l6m")


def report_elements(parsed: DataFrame, grain: ReportGrain) -> DataFrame:
    """The elements of both arrays as rows of one generator, so that each report is read and parsed once.

    Where ``is_account`` holds, ``acc`` is an open account, elsewhere ``b`` is a
    kept balance with its ``month`` and ``balance``. The rules are those of
    :func:`open_accounts` and :func:`balance_months`.
    """
    report, element = F.col("report"), schemas.BUREAU_REPORT
    account, unsecured = (element[n].dataType.elementType for n in (
        "cbs_account_status", "cbs_unsecured_balances_interest_bearing_l6m"))

    def rows(array: str, make) -> Column:
        return F.coalesce(F.transform(report[array], make), F.array())

    accounts = rows("cbs_account_status", lambda a, i: F.struct(
        F.lit(True).alias("is_account"), i.alias("position"), a.alias("acc"), F.lit(None).cast(unsecured).alias("b")))
    balances = rows("cbs_unsecured_balances_interest_bearing_l6m", lambda b, i: F.struct(
        F.lit(False).alias("is_account"), i.alias("position"), F.lit(None).cast(account).alias("acc"), b.alias("b")))
    extra = [c for c in ("created_time",) if c in parsed.columns]
    elements = parsed.select(*grain.keys, *extra, report[INDIVIDUAL].alias(INDIVIDUAL), F.inline(F.concat(accounts, balances)))
    text = F.col("b")["unsecured_bal_int_bearing"]
    month = parse_date(F.col("b")["year_month"], MONTH_FORMATS)
    kept = month.isNotNull()
    if grain.drop_dash_balances:
        kept = kept & ~F.coalesce(text.contains("-"), F.lit(False))
    is_open = is_blank(F.col("acc")["date_closed"])
    return elements.where(F.when(F.col("is_account"), is_open).otherwise(kept)).withColumns(
        {"month": month, "balance": to_number(text)})


def features_by_individual(parsed: DataFrame, grain: ReportGrain) -> DataFrame:
    """The five bureau features per (report key, individual); a side with no rows gives nulls.

    The six oldest balance months count. Balances are numbered before accounts
    within a key, so numbering and all features share one shuffle.
    """
    keys = [*grain.keys, INDIVIDUAL]
    is_account = F.col("is_account")
    order = [is_account.asc(), F.col("month").asc(), *grain.tiebreak_columns(), F.col("position").asc(),
             F.col("balance").asc_nulls_first()]
    number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    a = F.col("acc")
    rows = report_elements(parsed, grain).select(
        *keys, F.when(~is_account, number).alias("order"), "balance", "is_account",
        history_prefix(a["cash_advance"]).alias("payment_behaviour_l6m"),
        history_prefix(a["full_payment"]).alias("full_payment_l6m"),
        history_prefix(a["balance_transfer"]).alias("cash_advance_bt_l6m")).withColumns(ordinal_flags("order"))
    feats = window_stats(rows, keys, ["balance"], {"balance": ["avg", "trend"]},
                         more=[F.max(F.when(is_account, c)).alias(n) for n, c in _account_values().items()])
    return feats.select(*keys, F.col("balance_avg_l6m").alias("unsecured_bal_int_bearing_avg_l6m"),
                        F.col("balance_trend_l6m").alias("unsecured_bal_int_bearing_trend_l6m"),
                        _partial_payments(), "cash_adv_ind_l6m", "worst_dq_status_l6m")


def base_reports(base: DataFrame, reports_by_loan: DataFrame) -> DataFrame:
    """Loan reports of base loans only, parsed; all pulls and repeats are kept."""
    ids = base.select(F.col("id").alias("loan_id"))
    return parse_reports(reports_by_loan.join(ids, "loan_id", "left_semi"))


def bureau_features_by_loan(base: DataFrame, reports_by_loan: DataFrame) -> DataFrame:
    """Per base loan: each bureau feature's worst (maximum) over the loan's individuals."""
    per = features_by_individual(base_reports(base, reports_by_loan), LOAN_REPORTS)
    worst = per.groupBy("loan_id").agg(*[F.max(f).alias(f) for f in FEATURES])
    return base.join(worst.withColumnRenamed("loan_id", "id"), "id", "left")


def bureau_features_by_request(reports_by_request: DataFrame) -> DataFrame:
    """Per (borrower, request date, individual): the five features, no maximum over individuals."""
    dated = parse_reports(reports_by_request.where(F.col("cbs_request_date").isNotNull()))
    return features_by_individual(dated, REQUEST_REPORTS)


def bureau_features_by_request_for_loans(base: DataFrame, reports_by_request: DataFrame) -> DataFrame:
    """Per base loan: the features of its borrower's latest request on or before the creation date.

    A request is a borrower and date; each feature is its worst over the
    request's individuals. An older request never fills gaps of the latest,
    and loans without one keep a row of nulls.
    """
    requests = reports_by_request.where(F.col("cbs_request_date").isNotNull()).select("borrower_id", "cbs_request_date")
    per_individual = bureau_features_by_request(reports_by_request)
    # Every request takes part, also one whose reports give no features.
    worst = requests.unionByName(per_individual, allowMissingColumns=True).groupBy("borrower_id", "cbs_request_date").agg(
        *[F.max(f).alias(f) for f in FEATURES])
    spine = base.select("loan_code", "borrower_id", "def_ind", F.to_date("created_at").alias("_created_date"))
    return asof_latest(spine, worst, by="borrower_id", anchor="_created_date", date="cbs_request_date",
                       columns=list(FEATURES)).drop("_created_date")
