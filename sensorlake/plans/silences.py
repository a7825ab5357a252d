"""Sensors that went silent: long intervals without a reading.

Times are first reduced to the earliest and latest of each slot as long as the
threshold.  Two times of one slot are never further apart than that, so every
long gap lies between one slot's latest and the next slot's earliest time.
Only these few rows per sensor are put in order, not all its readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?"


def reading_time(timestamp: Column) -> Column:
    """The date and time at the start of the text, without its zone; null
    where they are not valid."""
    return F.regexp_extract(timestamp, TIME, 0).try_cast("timestamp_ntz")


def microseconds(time: Column) -> Column:
    """Since 1970, counted on a clock without a zone."""
    seconds = F.unix_date(time.cast("date")).cast("bigint") * 86400 + F.hour(time) * 3600 + F.minute(time) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("bigint")


def sensor_gaps(readings: DataFrame, seconds: int = 86400, end: str = "2025-06-15 00:00:00") -> DataFrame:
    """Each interval of more than ``seconds`` between a sensor's consecutive
    readings, and its silence up to ``end``, which has no ``gap_end``.
    Readings without a valid time and those of sensor 0 are left out."""
    if seconds < 1:
        raise ValueError("seconds must be at least 1")
    sensor, longest = ["type_key", "sensor_id"], seconds * 1_000_000
    timed = readings.where("sensor_id <> 0").select(*sensor, reading_time(F.col("timestamp")).alias("at")).where("at is not null")
    slots = timed.groupBy(*sensor, F.floor(microseconds(F.col("at")) / longest).alias("slot")).agg(F.min("at").alias("first"), F.max("at").alias("gap_start"))
    following = F.lead("first").over(Window.partitionBy(*sensor).orderBy("slot"))
    until = F.coalesce("gap_end", F.lit(end).cast("timestamp_ntz"))
    gaps = slots.withColumn("gap_end", following).withColumn("gap", microseconds(until) - microseconds(F.col("gap_start")))
    return gaps.where(F.col("gap") > longest).select(
        *sensor, F.date_format("gap_start", "yyyy-MM-dd").alias("day"), "gap_start", "gap_end", (F.col("gap") / 1_000_000).alias("gap_seconds")
    )


# DuckDB reference SQL.
SENSOR_GAPS_SQL = """
WITH timed AS (
  SELECT DISTINCT type_key, sensor_id, TRY_CAST(replace(regexp_extract(timestamp,
    '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?'), 'T', ' ') AS TIMESTAMP) AS gap_start
  FROM readings WHERE sensor_id <> 0),
pairs AS (
  SELECT *, lead(gap_start) OVER (PARTITION BY type_key, sensor_id ORDER BY gap_start) AS gap_end
  FROM timed WHERE gap_start IS NOT NULL)
SELECT type_key, sensor_id, strftime(gap_start, '%Y-%m-%d') AS day, gap_start, gap_end,
       (epoch_us(coalesce(gap_end, TIMESTAMP '{end}')) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM pairs WHERE gap_seconds > {seconds}
"""
