"""Idempotent micro-batch sinks shared by the streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def batch_folder_writer(output: str, transform: Callable[[DataFrame], DataFrame] = lambda batch: batch
                        ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch, transformed, to ``<output>/batch_id=<n>``.

    A batch replayed after a failure overwrites its own folder with the same
    rows, so the sink is exactly-once together with the stream's checkpoint.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch_id={batch_id}")
    return write


def read_batches(spark: SparkSession, output: str, schema) -> DataFrame:
    """All rows written by :func:`batch_folder_writer`, with their ``batch_id``."""
    return spark.read.schema(schema).option("basePath", output).parquet(f"{output.rstrip('/')}/batch_id=*")
