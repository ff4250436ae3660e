"""One modelling table per loan with the features of all five families.

Every family ends in rows keyed by loan code. They are stacked and reduced by
one aggregation on that key, so the table costs one shuffle of narrow rows
however many families take part, and a loan that a family lacks, or holds
several times, still has one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.plans import bank, bureau, financials, grades, workbooks
from creditlens.sources.tables import Lake

BANK = tuple(f"{m}_{s}_l6m" for m in bank.SGD_MEASURES for s in ("avg", "trend", "vol"))
FEATURES = BANK + workbooks.FEATURES + financials.RATIOS + grades.FEATURES + bureau.FEATURES
#: Columns of a loan itself.
LOAN = ("borrower_id", "created_at", "def_ind")
# Of several values the worst counts: the greatest, except for features where less is worse.
_LEAST_IS_WORST = set(grades.HIGHER_IS_BETTER)


def combine_families(base: DataFrame, families: list[tuple[DataFrame, tuple[str, ...]]]) -> DataFrame:
    """One row per row of ``base`` (unique on ``loan_code``) with the named columns of each family's table.

    A column that a family holds several times for a loan takes its worst
    non-null value; missing values stay null.
    """
    parts = [base.select("loan_code", *LOAN), *(table.select("loan_code", *names) for table, names in families)]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    columns = [*LOAN, *(name for _, names in families for name in names)]
    return rows.groupBy("loan_code").agg(*[(F.min if c in _LEAST_IS_WORST else F.max)(c).alias(c) for c in columns])


def loan_features(base: DataFrame, lake: Lake, *, with_workbooks: bool = True) -> DataFrame:
    """The feature table of any loans, each as of its own creation date."""
    statements = financials.financial_statements(lake.balance_sheet, lake.income_statement, lake.loans)
    families = [(bank.bank_features(base, lake.bank_statements, lake.loans), BANK)]
    if with_workbooks:
        families.append((workbooks.workbook_features(base, lake.workbook_cells, lake.aliases), workbooks.FEATURES))
    families += [(financials.financial_features(base, statements), financials.RATIOS),
                 (grades.grade_features(base, lake.grades), grades.FEATURES),
                 (bureau.bureau_features_by_loan(base, lake.reports_by_loan), bureau.FEATURES)]
    return combine_families(base, families)
