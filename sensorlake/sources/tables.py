"""Reading the input tables with explicit schemas (no inference)."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from sensorlake.schema import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the feed's tables stored as ``<folder>/<name>.parquet``."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Spread rows evenly over tasks before per-row parsing.  A scan's own
    splits do not see to that: a file written as a single row group is read by
    one task, into however many splits it is cut.  Tasks stay small however
    large the input is, since jobs keep parsed rows, which are many times
    larger than the stored ones."""
    return df.repartition(partitions_for(df, PARSED_BYTES))


#: Shuffled rows of about so many stored bytes make one partition,
PARTITION_BYTES = 64 * 2**20
#: and of so many if they are parsed next.
PARSED_BYTES = 8 * 2**20


def partitions_for(rows: DataFrame, stored_bytes: int | None = None) -> int:
    """How many partitions a shuffle of these rows needs, from the size of the
    tables behind them; so tasks stay the same size however large the input
    is.  Rows of unknown size get the session's usual number."""
    spark = rows.sparkSession
    size = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    known = size < 2**60
    return max(spark.sparkContext.defaultParallelism, ceil(size / (stored_bytes or PARTITION_BYTES))) if known else int(spark.conf.get("spark.sql.shuffle.partitions"))


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw export lines, spread for parsing."""
    return spread_for_parsing(read_table(spark, folder, "export_lines"))


def topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Topic messages, spread for decoding."""
    return spread_for_parsing(read_table(spark, folder, "topic_messages"))


def tenants(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tenants")


def tenant_sensors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tenant_sensors")
