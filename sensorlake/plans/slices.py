"""Row slices of a dataset in key order, optionally limited.

With a limit the sort plans as ``TakeOrderedAndProject``: every task keeps
only its first n rows, so the limit costs no full sort or shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.plans.datasets import select_dataset
from sensorlake.schema import DEFAULT_DAY, DEFAULT_TYPE, READING_COLUMNS


def _limited(df: DataFrame, order: list[str], limit: int | None) -> DataFrame:
    ordered = df.select(*READING_COLUMNS).orderBy(*order)
    if limit is None:
        return ordered
    if limit < 0:
        raise ValueError("limit must be 0 or more")
    return ordered.limit(limit)


def hour_slice(
    readings: DataFrame,
    hour: int,
    limit: int | None = None,
    sensor_type: str = DEFAULT_TYPE,
    day: str = DEFAULT_DAY,
) -> DataFrame:
    """One hour's rows ordered by sensor id, then timestamp text."""
    rows = select_dataset(readings, sensor_type, day).where(F.col("hour") == F.lit(hour))
    return _limited(rows, ["sensor_id", "timestamp"], limit)


def sensor_slice(
    readings: DataFrame,
    hour: int,
    sensor_id: int,
    limit: int | None = None,
    sensor_type: str = DEFAULT_TYPE,
    day: str = DEFAULT_DAY,
) -> DataFrame:
    """One sensor's rows in one hour, in timestamp text order."""
    rows = select_dataset(readings, sensor_type, day).where(
        (F.col("hour") == F.lit(hour)) & (F.col("sensor_id") == F.lit(sensor_id))
    )
    return _limited(rows, ["timestamp"], limit)


def preview(readings: DataFrame, n: int = 5, sensor_type: str = DEFAULT_TYPE, day: str = DEFAULT_DAY) -> DataFrame:
    """The first n rows of a dataset in key order (hour, sensor id, timestamp)."""
    return _limited(select_dataset(readings, sensor_type, day), ["hour", "sensor_id", "timestamp"], n)


_COLS = ", ".join(READING_COLUMNS)

HOUR_SLICE_SQL = f"""
SELECT {_COLS} FROM readings
WHERE type_key = lower('{{sensor_type}}') AND day = replace('{{day}}', '_', '-') AND hour = {{hour}}
ORDER BY sensor_id, timestamp
"""

SENSOR_SLICE_SQL = f"""
SELECT {_COLS} FROM readings
WHERE type_key = lower('{{sensor_type}}') AND day = replace('{{day}}', '_', '-')
  AND hour = {{hour}} AND sensor_id = {{sensor_id}}
ORDER BY timestamp
"""

PREVIEW_SQL = f"""
SELECT {_COLS} FROM readings
WHERE type_key = lower('{{sensor_type}}') AND day = replace('{{day}}', '_', '-')
ORDER BY hour, sensor_id, timestamp
LIMIT {{n}}
"""
