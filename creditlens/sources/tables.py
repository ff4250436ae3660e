"""Scans of the raw tables with declared schemas.

A lake holds one Parquet dataset per table under a root folder
(``<root>/<name>.parquet``). Operational sources are read over JDBC with
partition bounds so a large table is pulled by many tasks in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from creditlens import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a lake root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one lake table with its declared schema.

    Filters and projections applied later are pushed into the Parquet scan by
    Catalyst, so callers never need to prune by hand.
    """
    declared = schema if schema is not None else schemas.TABLES[name]
    return spark.read.schema(declared).parquet(table_path(root, name))


def read_jdbc(spark: SparkSession, url: str, table: str, schema: T.StructType, *,
              properties: dict[str, str] | None = None, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Read a table or ``(query) alias`` over JDBC and project it onto a declared schema.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` range queries that run in parallel.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    df = reader.load()
    lowered = {c.lower(): c for c in df.columns}
    return df.select([df[lowered[f.name.lower()]].cast(f.dataType).alias(f.name) for f in schema.fields])


class Lake:
    """The raw tables of one lake root, each read with its declared schema."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
