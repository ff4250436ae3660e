"""Table sinks for feature tables and reports."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, *, mode: str = "overwrite", partition_by: list[str] | None = None,
                order_by: list[Column] | None = None) -> str:
    """Write ``df`` as a Parquet table at ``path`` and return the path.

    Spark's commit protocol makes the write atomic per job: a task lost to a
    failed executor is retried and only committed task output becomes visible.
    With ``order_by`` (for example ``F.desc_nulls_first("date")``) the table is
    divided by ranges of these columns, so its files, read in the order of their
    names, hold the rows in that order and no task sorts more than its range.
    """
    writer = (df.orderBy(*order_by) if order_by else df).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


class PartitionedStore:
    """A table whose partitions are replaced one by one without readers noticing.

    Rows lie under ``<path>/data`` in folders that are written once and never
    changed. ``<path>/versions`` lists for every version of the table which
    folder holds each partition. A replacement writes new folders first and
    becomes visible with its list, a single file; a run that fails before that
    leaves the table as it was. Folders that no version needs may be deleted.
    One run writes at a time.
    """

    _VERSIONS = "version long, partition string, folder string"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _partitions(self) -> tuple[int, dict[str, str]]:
        """The newest version and the folder of each of its partitions (one short row each)."""
        try:
            versions = self.spark.read.schema(self._VERSIONS).parquet(f"{self.path}/versions")
            newest = versions.agg(F.max("version")).first()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            newest = None
        if newest is None:
            return 0, {}
        rows = versions.where(F.col("version") == newest).collect()
        return newest, {r.partition: r.folder for r in rows if r.partition is not None}

    def read(self, schema: str, partitions: list[str] | None = None) -> DataFrame:
        """The current rows, of the named partitions or all; none if nothing has been written yet."""
        held = self._partitions()[1]
        folders = [folder for name, folder in held.items() if partitions is None or name in partitions]
        reader = self.spark.read.schema(schema)
        return reader.parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def replace(self, rows: DataFrame, partition: Column, names: list[str]) -> None:
        """Let the named partitions hold exactly ``rows``; the others stay as they are.

        ``partition`` gives each row's partition, a short name without special
        characters. Rows of other partitions are ignored, and a named partition
        without rows is dropped.
        """
        if not names:
            return
        version, held = self._partitions()
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        column = "_partition"
        kept = rows.withColumn(column, partition.cast("string")).where(F.col(column).isin(names))
        # One partition per task group: rows of a partition are spread by their hash when it is large.
        kept.repartition(column, F.pmod(F.xxhash64(*rows.columns), F.lit(8))).write.partitionBy(column).parquet(folder)
        found = self.spark.createDataFrame([], f"{column} string")
        if kept.limit(1).count():
            found = self.spark.read.parquet(folder).select(F.col(column).cast("string")).distinct()
        held = {name: at for name, at in held.items() if name not in names}
        held |= {r[0]: f"{folder}/{column}={r[0]}" for r in found.collect()}
        listed = [(version + 1, name, at) for name, at in held.items()] or [(version + 1, None, None)]
        self.spark.createDataFrame(listed, self._VERSIONS).coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
