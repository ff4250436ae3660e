"""The financial statements kept as a stored table that follows new uploads.

A refresh rebuilds the statements, compares them with the stored ones and
replaces only the years in which something changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.changes import change_log
from creditlens.session import materialize
from creditlens.sources.sinks import PartitionedStore

KEYS = ["borrower_id", "date"]


def refresh_statements(statements: DataFrame, path: str) -> DataFrame:
    """Bring the table stored at ``path`` up to date with ``statements`` and return the log of changed periods.

    ``statements`` come from :func:`creditlens.plans.financials.financial_statements`;
    their recency ranks are not stored, as every new period would change them
    all. The first refresh stores everything and logs it as added. A refresh
    that fails leaves the stored table as it was and can be repeated.
    """
    store = PartitionedStore(statements.sparkSession, path)
    current = materialize(statements.drop("recency_order_balance_sheet", "recency_order_income_statement"))
    stored = store.read(current.schema)
    log = materialize(change_log(stored, current, KEYS))
    year = F.coalesce(F.year("date").cast("string"), F.lit("none"))
    # One short name per year comes back to the driver.
    store.replace(current, year, [r[0] for r in log.select(year).distinct().collect()])
    return log
