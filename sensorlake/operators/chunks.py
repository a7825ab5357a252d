"""Positions of lines in arrival order, chunks, and days of raw lines.

The position of every line is computed without a global window (which
would run in one task): lines are range-partitioned by arrival order, each
task numbers its own rows, and a prefix sum over the per-task counts (one
small row per task) turns local numbers into global positions.  The
numbered rows are checkpointed first so both uses see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.parse import day_of
from sensorlake.sources.tables import partitions_for


def with_positions(rows: DataFrame, order_col: str = "line_id", n_partitions: int | None = None) -> DataFrame:
    """Add ``position``: the 0-based rank of each row by ``order_col``
    (which must be unique)."""
    numbered = (
        rows.repartitionByRange(n_partitions or partitions_for(rows), order_col)
        .sortWithinPartitions(order_col)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
        .checkpoint(eager=True)
    )
    offsets = (
        numbered.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    # One row per task: its size is bounded by the partition count.
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn("position", (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )


def chunk_size(total: int, n_chunks: int) -> int:
    """Lines per chunk: ceil(total / n_chunks)."""
    if n_chunks < 1:
        raise ValueError("the number of chunks must be at least 1")
    return max(1, -(-total // n_chunks))


def assign_chunks(data: DataFrame, n_chunks: int) -> DataFrame:
    """Chunk of every data line: position div ceil(total / n_chunks), so 10
    lines in 4 chunks give 3, 3, 3, 1 and empty chunks do not exist."""
    if n_chunks < 1:
        raise ValueError("the number of chunks must be at least 1")
    positioned = with_positions(data)
    n_total = positioned.count()
    size = chunk_size(n_total, n_chunks)
    return positioned.withColumn("chunk_id", F.floor(F.col("position") / F.lit(size)).cast("int"))


def raw_day(line_col) -> object:
    """Day of a raw line for day splits: its sixth field, untrimmed, up to
    the first 'T'; null when the line has fewer than 6 fields."""
    fields = F.split(line_col, ";", -1)
    return F.when(F.size(fields) >= 6, day_of(F.get(fields, 5)))
