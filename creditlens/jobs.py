"""Jobs over a lake root: each reads the raw tables it needs and returns its result.

Every job takes ``(spark, root)`` where ``root`` holds one Parquet dataset
per raw table (see :mod:`creditlens.sources.tables`) and returns its result,
which the caller may collect, show or write (see :mod:`creditlens.cli`). Jobs
that read an intermediate table several times, or fit a model, run Spark jobs
when they are called and keep the table in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators.accuracy import accuracy_ratio, value_counts
from creditlens.operators.binning import stability_index, weight_of_evidence
from creditlens.operators.correlation import rank_correlation
from creditlens.operators.population import PopulationSpec
from creditlens.operators.population import development_base as _development_base
from creditlens.plans import bank, bureau, feature_table, financials, grades, scorecard, screening, workbooks
from creditlens.session import materialize
from creditlens.sources.tables import Lake


def _base(lake: Lake) -> DataFrame:
    return _development_base(lake.loans)


def development_base(spark: SparkSession, root: str) -> DataFrame:
    """The labelled development population with its default flag."""
    return _base(Lake(spark, root))


def default_rate_by_vintage(spark: SparkSession, root: str) -> DataFrame:
    """Loans, defaults and default rate of the development base by creation year and product."""
    base = _base(Lake(spark, root))
    out = base.groupBy(F.year("created_at").cast("int").alias("vintage"), "product_id").agg(
        F.count(F.lit(1)).cast("long").alias("loans"), F.sum("def_ind").cast("long").alias("defaults"))
    return out.withColumn("default_rate", F.col("defaults") / F.col("loans"))


def enriched_statements(spark: SparkSession, root: str) -> DataFrame:
    """Statement rows with loan, borrower, creation date and company; future-dated rows dropped."""
    lake = Lake(spark, root)
    return bank.enriched_statements(lake.bank_statements, lake.loans, lake.members)


def orphan_statements(spark: SparkSession, root: str) -> DataFrame:
    """Statement rows with a null loan code or a loan code no loan has."""
    lake = Lake(spark, root)
    return bank.orphan_statements(lake.bank_statements, lake.loans)


def statement_rollup(spark: SparkSession, root: str) -> DataFrame:
    """SGD sums per loan code and statement date."""
    lake = Lake(spark, root)
    return bank.statement_rollup(lake.bank_statements, lake.loans)


def statement_month_lags(spark: SparkSession, root: str) -> DataFrame:
    """Month lag and window flags of each rolled-up statement date."""
    lake = Lake(spark, root)
    return bank.statement_month_lags(lake.bank_statements, lake.loans)


def bank_statement_features(spark: SparkSession, root: str) -> DataFrame:
    """Per base loan: six-month SGD statement features."""
    lake = Lake(spark, root)
    return bank.bank_statement_features(_base(lake), lake.bank_statements, lake.loans)


def statement_window_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per base loan: six-month SGD deposit and withdrawal totals and dates in the window."""
    lake = Lake(spark, root)
    return bank.statement_window_totals(_base(lake), lake.bank_statements, lake.loans)


def deposit_average_ar(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy ratio and coverage of the six-month average SGD deposit."""
    lake = Lake(spark, root)
    feats = bank.bank_statement_features(_base(lake), lake.bank_statements, lake.loans)
    return accuracy_ratio(feats, "deposit_sgd_avg_l6m", higher_is_better=True)


def _financial_statements(lake: Lake) -> DataFrame:
    return financials.financial_statements(lake.balance_sheet, lake.income_statement, lake.loans)


def line_item_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw line-item label with its kept flag, metric and row count."""
    lake = Lake(spark, root)
    return financials.line_item_labels(lake.balance_sheet, financials.BALANCE_SHEET).unionByName(
        financials.line_item_labels(lake.income_statement, financials.INCOME_STATEMENT))


def latest_line_item_versions(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of each kept line item per loan, period and raw label."""
    lake = Lake(spark, root)
    return financials.newest_versions(
        financials.mapped_line_items(lake.balance_sheet, financials.BALANCE_SHEET).unionByName(
            financials.mapped_line_items(lake.income_statement, financials.INCOME_STATEMENT)))


def borrower_period_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One value per borrower, period and metric from the borrower's most recent loan."""
    lake = Lake(spark, root)
    return latest_line_item_versions(spark, root).transform(lambda df: financials.borrower_metrics(df, lake.loans))


def financial_statements(spark: SparkSession, root: str) -> DataFrame:
    """Wide statement row per borrower and period with previous-period values."""
    return _financial_statements(Lake(spark, root))


def financial_ratios_by_period(spark: SparkSession, root: str) -> DataFrame:
    """The 19 ratios of every borrower statement period."""
    return financials.financial_ratios(_financial_statements(Lake(spark, root)))


def _financial_features(spark: SparkSession, root: str, **kwargs) -> DataFrame:
    lake = Lake(spark, root)
    out = financials.financial_features(_base(lake), _financial_statements(lake), **kwargs)
    return out.select(*financials.FEATURE_COLUMNS)


def financial_features(spark: SparkSession, root: str) -> DataFrame:
    """Per base loan: ratios of the latest period on or before creation."""
    return _financial_features(spark, root)


def financial_features_future_drop(spark: SparkSession, root: str) -> DataFrame:
    """Financial features leaving out loans whose borrower only has later periods."""
    return _financial_features(spark, root, drop_future_only=True)


def financial_ratios_signed_infinity(spark: SparkSession, root: str) -> DataFrame:
    """Financial features where a zero denominator gives signed infinity."""
    return _financial_features(spark, root, on_zero="inf")


def _grade_features(spark: SparkSession, root: str, skip_nulls: bool) -> DataFrame:
    lake = Lake(spark, root)
    out = grades.grade_features(_base(lake), lake.grades, skip_nulls=skip_nulls)
    return out.select("loan_code", "def_ind", *grades.FEATURES)


def grade_features(spark: SparkSession, root: str) -> DataFrame:
    """Per base loan and grades row: grade scores and employee count."""
    return _grade_features(spark, root, skip_nulls=False)


def grade_features_skip_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Grade features where the worse of two grades ignores a missing one."""
    return _grade_features(spark, root, skip_nulls=True)


def bureau_report_fields(spark: SparkSession, root: str) -> DataFrame:
    """Top-level fields of each loan bureau report."""
    return bureau.report_fields(Lake(spark, root).reports_by_loan)


def bureau_open_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Open accounts of every loan bureau report, one row each."""
    parsed = bureau.parse_reports(Lake(spark, root).reports_by_loan)
    return bureau.open_accounts(parsed, ["loan_id", "created_time"])


def bureau_balance_months(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned monthly unsecured balances per loan and individual, numbered oldest first."""
    parsed = bureau.parse_reports(Lake(spark, root).reports_by_loan)
    return bureau.balance_months(parsed, bureau.LOAN_REPORTS)


def bureau_features_by_individual(spark: SparkSession, root: str) -> DataFrame:
    """The five loan bureau features per base loan and individual."""
    lake = Lake(spark, root)
    return bureau.features_by_individual(bureau.base_reports(_base(lake), lake.reports_by_loan),
                                         bureau.LOAN_REPORTS)


def partial_payment_flags(spark: SparkSession, root: str) -> DataFrame:
    """Which of the last six months show a partial payment, per loan and individual."""
    accounts = bureau_open_accounts(spark, root)
    return bureau.payment_flags(accounts, ["loan_id", bureau.INDIVIDUAL])


def open_card_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of open accounts and open unsecured credit-card accounts per loan and individual."""
    accounts = bureau_open_accounts(spark, root)
    return accounts.groupBy("loan_id", bureau.INDIVIDUAL).agg(
        F.count(F.lit(1)).cast("long").alias("open_accounts"), F.sum("cc_ind").cast("long").alias("card_accounts"))


def bureau_features_by_loan(spark: SparkSession, root: str) -> DataFrame:
    """Per base loan: the five bureau features, worst over individuals."""
    lake = Lake(spark, root)
    out = bureau.bureau_features_by_loan(_base(lake), lake.reports_by_loan)
    return out.select("loan_code", "def_ind", *bureau.FEATURES)


def bureau_features_by_request(spark: SparkSession, root: str) -> DataFrame:
    """The five bureau features per borrower, request date and individual."""
    return bureau.bureau_features_by_request(Lake(spark, root).reports_by_request)


def bureau_features_by_request_for_loans(spark: SparkSession, root: str) -> DataFrame:
    """Per base loan: the bureau features of its borrower's latest request up to the creation date."""
    lake = Lake(spark, root)
    return materialize(bureau.bureau_features_by_request_for_loans(_base(lake), lake.reports_by_request))


def loan_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The modelling table: one row per base loan with the 56 features of all five families."""
    lake = Lake(spark, root)
    return materialize(feature_table.loan_features(_base(lake), lake).select(
        "loan_code", *feature_table.LOAN, *feature_table.FEATURES))


def feature_rank_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Rank correlation of every pair of the 56 features, to keep near-copies out of a scorecard."""
    return rank_correlation(loan_feature_table(spark, root), "loan_code", list(feature_table.FEATURES))


def _family_tables(lake: Lake) -> dict[str, DataFrame]:
    base = _base(lake)
    return {
        "bank": bank.bank_features(base, lake.bank_statements, lake.loans),
        "financial": financials.financial_features(base, _financial_statements(lake)),
        "grades": grades.grade_features(base, lake.grades),
        "bureau": bureau.bureau_features_by_loan(base, lake.reports_by_loan),
    }


def screening_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact accuracy ratio and coverage of the 37 catalogued features."""
    return screening.screening_report(spark, _family_tables(Lake(spark, root)))


def accuracy_ratio_by_vintage(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy ratio and coverage of each catalogued feature per creation year."""
    return screening.screening_by_vintage(spark, _family_tables(Lake(spark, root)))


def approx_accuracy_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Approximate accuracy ratios with exact coverage counts of the 37 features."""
    return screening.approx_screening_report(spark, _family_tables(Lake(spark, root)))


def approx_feature_deciles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate decile cut points of each catalogued feature."""
    return screening.feature_deciles(_family_tables(Lake(spark, root)))


def feature_weight_of_evidence(spark: SparkSession, root: str) -> DataFrame:
    """Exact deciles of each catalogued feature with default rate, weight of evidence and information value."""
    long = screening.family_long(_family_tables(Lake(spark, root)))
    return weight_of_evidence(value_counts(long, ["feature"]))


def feature_stability_index(spark: SparkSession, root: str) -> DataFrame:
    """Population stability index of each catalogued feature between every two creation years."""
    tables = {k: t.withColumn("vintage", F.year("created_at").cast("int")) for k, t in _family_tables(Lake(spark, root)).items()}
    return stability_index(value_counts(screening.family_long(tables, ids=["vintage"]), ["feature", "vintage"]))


def workbook_file_list(spark: SparkSession, root: str) -> DataFrame:
    """Workbook files a run would read, with officer folder and per-folder file number."""
    return workbooks.workbook_files(Lake(spark, root).workbook_cells)


def workbook_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Analysis-sheet cells of kept workbook files tagged with officer and file number."""
    return workbooks.ingest(Lake(spark, root).workbook_cells)


def workbook_header(spark: SparkSession, root: str) -> DataFrame:
    """Per workbook: header values and the check that each label occurs once."""
    return workbooks.header(Lake(spark, root).workbook_cells)


def workbook_monthly_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per workbook and month column: the 30 named metrics."""
    return workbooks.monthly_matrix(Lake(spark, root).workbook_cells)


def workbook_borrower_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Per workbook: holder name resolved to a borrower id."""
    lake = Lake(spark, root)
    return workbooks.borrower_resolution(workbooks.header(lake.workbook_cells), lake.aliases)


def workbook_borrower_months(spark: SparkSession, root: str) -> DataFrame:
    """Per borrower and month: SGD workbook sums and deposit-mix shares."""
    lake = Lake(spark, root)
    return workbooks.borrower_months(lake.workbook_cells, lake.aliases)


def workbook_history_for_loans(spark: SparkSession, root: str) -> DataFrame:
    """Each base loan's borrower workbook months inside the six-month lookback."""
    lake = Lake(spark, root)
    hist = workbooks.history_for_loans(_base(lake), workbooks.borrower_months(lake.workbook_cells, lake.aliases))
    return hist.select("loan_code", "borrower_id", "month", "lag", "in_l3m", "in_f3m")


def _workbook_features(lake: Lake) -> DataFrame:
    return workbooks.workbook_features(_base(lake), lake.workbook_cells, lake.aliases)


def workbook_features(spark: SparkSession, root: str) -> DataFrame:
    """Per base loan: the 19 six-month workbook features."""
    return _workbook_features(Lake(spark, root)).select("loan_code", *workbooks.FEATURES)


def duplicate_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Workbook files whose Analysis sheets are cell-for-cell identical."""
    return workbooks.duplicate_workbooks(Lake(spark, root).workbook_cells)


def workbook_feature_screening(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy ratio (positive when higher goes with default) and coverage of the workbook features."""
    feats = _workbook_features(Lake(spark, root))
    return screening.undirected_report(feats, list(workbooks.FEATURES))


def _scorecard_table(base: DataFrame, lake: Lake) -> DataFrame:
    return materialize(feature_table.loan_features(base, lake, with_workbooks=False))


def scorecard_model(spark: SparkSession, root: str) -> DataFrame:
    """A default-probability scorecard fitted on the screened features; per base loan pd and points."""
    lake = Lake(spark, root)
    table = _scorecard_table(_base(lake), lake)
    card = scorecard.fit_scorecard(table, list(scorecard.FEATURES))
    return scorecard.score(card, table, keep=["loan_code", "def_ind"])


def scorecard_validation(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and calibration of the scorecard per creation year, fitted on the years before."""
    lake = Lake(spark, root)
    return scorecard.validate_by_vintage(_scorecard_table(_base(lake), lake), list(scorecard.FEATURES))


def active_loan_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability of default of every loan still running, by the scorecard of the closed ones."""
    lake = Lake(spark, root)
    active = _development_base(lake.loans, PopulationSpec(statuses=("ACTIVE",), cutoff=None))
    # Both populations share one pass over the sources; running loans have no outcome yet.
    base = _base(lake).unionByName(active.withColumn("def_ind", F.lit(None).cast("int")))
    table = _scorecard_table(base, lake)
    return materialize(scorecard.fit_and_score(
        table.where("def_ind is not null"), table.where("def_ind is null"), list(scorecard.FEATURES),
        keep=["loan_code", "borrower_id", "created_at"]))
