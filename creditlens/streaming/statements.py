"""Statement roll-up maintained while statement rows arrive as a stream.

Every micro-batch is reduced to its own (loan code, date) sums, exact whole
decimals, and written to a folder of its own. Sums add up, so reading adds the
batches' sums and applies the loan filter. This gives the rows of the batch
roll-up however statement rows were batched or ordered, and the stream keeps
no state that would grow with the loans and dates ever seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from creditlens import schemas
from creditlens.functions.expressions import scaled_sgd
from creditlens.plans.bank import MEASURES, SCALE, SGD_MEASURES
from creditlens.streaming.sinks import batch_folder_writer, read_batches

_SUM = T.DecimalType(38, 0)
SUM_SCHEMA = T.StructType(
    [T.StructField("loan_code", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(m, _SUM) for m in SGD_MEASURES] + [T.StructField("rows", T.LongType())])


def partial_sums(statements: DataFrame) -> DataFrame:
    """(loan code, date) sums of some statement rows; nulls sum to 0."""
    return (statements.where(F.col("loan_code").isNotNull() & F.col("date").isNotNull())
            .groupBy("loan_code", "date")
            .agg(*[F.coalesce(F.sum(scaled_sgd(m, "currency")), F.lit(0)).cast(_SUM).alias(f"{m}_sgd")
                   for m in MEASURES],
                 F.count(F.lit(1)).cast("long").alias("rows")))


def start_statement_rollup(spark: SparkSession, source: str, *, checkpoint: str, output: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the roll-up stream over Parquet statement files landing in ``source``."""
    reader = spark.readStream.schema(schemas.BANK_STATEMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (reader.parquet(source).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(batch_folder_writer(output, partial_sums)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


_BATCH_SCHEMA = T.StructType(SUM_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
_KEYS = ["loan_code", "date"]


def _totals(spark: SparkSession, output: str, snapshot: str | None) -> DataFrame:
    """Every key's sums over all batches, with the last batch that added to it."""
    batches = read_batches(spark, output, _BATCH_SCHEMA)
    if snapshot is not None:
        snap = spark.read.schema(_BATCH_SCHEMA).parquet(snapshot)
        # One number comes back to the driver: the last batch already folded into the snapshot.
        done = snap.agg(F.max("batch_id")).first()[0]
        if done is not None:
            batches = batches.where(F.col("batch_id") > F.lit(done))
        batches = snap.unionByName(batches)
    return batches.groupBy(*_KEYS).agg(F.max("batch_id").alias("batch_id"), *[
        F.sum(f.name).cast(f.dataType).alias(f.name) for f in SUM_SCHEMA.fields if f.name not in _KEYS])


def compact_statement_rollup(spark: SparkSession, output: str, snapshot: str, *,
                             previous_snapshot: str | None = None) -> str:
    """Write every key's total so far into a new ``snapshot`` folder (an action).

    Readers given the snapshot only scan batch folders written after it, so
    reading stays proportional to the keys, not to the number of batches. The
    stream and its batch folders are left untouched.
    """
    _totals(spark, output, previous_snapshot).write.mode("errorifexists").parquet(snapshot)
    return snapshot


def read_statement_rollup(spark: SparkSession, output: str, loans: DataFrame, *,
                          snapshot: str | None = None) -> DataFrame:
    """The current roll-up: totals per key, future-dated keys of known loans dropped."""
    totals = _totals(spark, output, snapshot).drop("batch_id")
    created = loans.select("loan_code", F.to_date("created_at").alias("_created"))
    joined = totals.join(created, "loan_code", "left")
    kept = joined.where(~F.coalesce(F.col("date") > F.col("_created"), F.lit(False)))
    return kept.select("loan_code", "date", *[(F.col(m).cast("double") / F.lit(float(SCALE))).alias(m)
                                              for m in SGD_MEASURES], "rows")
