"""Loan bureau reports flattened into open accounts as reports arrive.

Each report row yields its accounts independently of other rows, so the
stream is stateless and appends to a Parquet file sink, whose commit log
makes the output exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditlens import schemas
from creditlens.plans.bureau import open_accounts, parse_reports


def start_open_accounts(spark: SparkSession, source: str, *, checkpoint: str, output: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start flattening Parquet report files landing in ``source`` into open-account rows."""
    reports = spark.readStream.schema(schemas.REPORTS_BY_LOAN).parquet(source)
    accounts = open_accounts(parse_reports(reports), ["loan_id", "created_time"])
    writer = (accounts.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", output))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_open_accounts(spark: SparkSession, output: str) -> DataFrame:
    """Committed open-account rows written by :func:`start_open_accounts`."""
    return spark.read.parquet(output)
