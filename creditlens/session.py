"""Session settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints and lineage-cutting tables live there because every
    executor of the cluster can reach it. There is no fallback to a local
    folder: a job that needs one fails fast when the setting is missing.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root.rstrip("/")


def recommended_conf() -> dict[str, str]:
    """Settings the jobs are tuned for: adaptive execution with skew handling.

    Adaptive execution re-plans joins from runtime sizes (broadcasting only a
    side measured below the threshold), coalesces small shuffle partitions and
    splits skewed ones, which matters because one borrower or loan can hold a
    large share of the rows.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }


#: Bytes of a batch of rows on its way to Python. Counted in rows, a batch of long texts would take far more.
BATCH_BYTES = 4 << 20


def limit_batches(spark: SparkSession) -> None:
    """Bound the memory that batches of long texts take on their way to Python, for the rest of the session."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute ``df`` once and cut its lineage: write it as a table in the shared checkpoint folder and reread it.

    Used for intermediate tables that several branches or jobs read. Each call
    writes a new folder under ``<spark.checkpoint.dir>/tables``, so a later
    call never sees rows of an earlier one, and a lost executor costs no
    recomputation. ``compression`` is the session's unless given. The folders may be deleted once the results built on them
    have been written.
    """
    folder = f"{checkpoint_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
