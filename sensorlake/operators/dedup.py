"""Keeping one row per row key: the one that arrived last, whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.schema import READING_COLUMNS, ROW_KEY


def latest_per_key(rows: DataFrame, order_col: str = "seq", columns: list[str] | None = None) -> DataFrame:
    """The row with the largest ``order_col`` per key, taken whole (a later
    null replaces an earlier value).  ``max_by`` aggregates partially in
    every task, so exact redeliveries collapse before the shuffle."""
    cols = columns or [order_col, *READING_COLUMNS]
    whole = F.struct(*[F.col(c) for c in cols])
    return rows.groupBy(*ROW_KEY).agg(F.max_by(whole, F.col(order_col)).alias("r")).select("r.*")
