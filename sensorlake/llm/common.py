"""What the text operators share: reading the corpus and cutting lineage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sensorlake.session import shared_dir
from sensorlake.sources.tables import table_path


def corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """One corpus table, whole."""
    return spark.read.parquet(table_path(folder, name))


def settled(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the cluster's checkpoint
    folder, so that losing executors never repeats the work behind them."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def each(column: pa.Array) -> Iterator:
    """A column's values one by one: a batch of long texts never stands in
    memory twice."""
    return (value.as_py() for value in column)


def complete_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Each group of rows that are equal in the first ``keys`` integer
    columns, from rows that arrive sorted by them.  Groups of one row are
    left out.  Memory holds a batch and the group that is still open."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        columns = np.stack([batch.column(i).to_numpy() for i in range(keys)])
        if len(held) > 1 and all(held[0].column(i)[-1] == batch.column(i)[-1] for i in range(keys)) and (columns == columns[:, -1:]).all():
            continue  # the open group fills this batch too
        rows = pa.Table.from_batches(held).combine_chunks()
        starts = _starts(rows, keys)
        yield from _several(rows, starts)
        held = rows.slice(starts[-1]).combine_chunks().to_batches()
    if held:
        rows = pa.Table.from_batches(held).combine_chunks()
        yield from _several(rows, [*_starts(rows, keys), rows.num_rows])


def _starts(rows: pa.Table, keys: int) -> list[int]:
    columns = np.stack([rows.column(i).to_numpy() for i in range(keys)])
    return [0, *(np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(axis=0)) + 1).tolist()]


def _several(rows: pa.Table, starts: list[int]) -> Iterator[pa.Table]:
    return (rows.slice(a, b - a) for a, b in zip(starts, starts[1:], strict=False) if b - a > 1)
