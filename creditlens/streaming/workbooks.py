"""Workbook cells ingested file by file as workbooks land in officer folders.

Each micro-batch holds whole files. Cells of kept workbook files are written
per batch (idempotently); the officer and the per-folder file number are
computed when reading, over the complete set of files ingested so far, so a
late file renumbers its folder exactly as the batch job would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from creditlens import schemas
from creditlens.plans.workbooks import ingest, is_workbook
from creditlens.streaming.sinks import batch_folder_writer, read_batches


def start_cell_ingest(spark: SparkSession, source: str, *, checkpoint: str, output: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start ingesting decoded-cell Parquet files (one or more whole workbooks each) from ``source``."""
    reader = spark.readStream.schema(schemas.WORKBOOK_CELLS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    kept = reader.parquet(source).where(is_workbook("path"))
    writer = (kept.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(batch_folder_writer(output)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """Ingested Analysis cells with officer and file number over all files received so far."""
    schema = T.StructType(schemas.WORKBOOK_CELLS.fields + [T.StructField("batch_id", T.LongType())])
    cells = read_batches(spark, output, schema).drop("batch_id")
    return ingest(cells.select(*[F.col(f.name) for f in schemas.WORKBOOK_CELLS.fields]))
