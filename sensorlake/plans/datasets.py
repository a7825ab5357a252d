"""Choosing a dataset (one sensor type on one day) from the reading table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.parse import normalize_day, normalize_type
from sensorlake.sources.store import in_folder


def select_dataset(readings: DataFrame, sensor_type: str, day: str) -> DataFrame:
    """Rows of one dataset.  The type's case does not matter and the day may
    be spelled ``YYYY_MM_DD``; an absent dataset is simply empty.  The two
    literal predicates reach the Parquet scan as pushed filters.  Rows that
    carry the stored table's folder columns are filtered by them too, so only
    the dataset's own folder is read."""
    type_key, day = normalize_type(sensor_type), normalize_day(day)
    rows = readings.where((F.col("type_key") == F.lit(type_key)) & (F.col("day") == F.lit(day)))
    return rows.where(in_folder(type_key, day)) if "p_day" in readings.columns else rows
