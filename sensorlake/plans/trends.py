"""Trends of sensors over the hot window: how fast their daily means change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.parse import is_calendar_date
from sensorlake.plans.areas import finite

VALUES = ["temperature", "humidity", "pressure"]


def sensor_trends(readings: DataFrame, run_date: str = "2025-06-15", hot_days: int = 30) -> DataFrame:
    """Slopes, in units per day, of the least-squares lines through each
    sensor's daily means of the last ``hot_days`` days.

    Readings are reduced to one row per sensor and day, and the slopes come
    from sums that tasks build apart and merge, taken around the means so that
    large values such as pressures lose no digits.  A slope needs two days with
    values.
    """
    end = F.lit(run_date).cast("date")
    recent = readings.where((F.col("sensor_id") != 0) & is_calendar_date(F.col("day")) & F.col("day").between(F.date_sub(end, hot_days).cast("string"), F.lit(run_date)))
    daily = recent.groupBy("type_key", "sensor_id", "day").agg(*[F.avg(finite(c)).alias(c) for c in VALUES])
    date = F.unix_date(F.col("day").try_cast("date")).cast("double")
    slopes = [F.regr_slope(F.col(c), date).alias(f"{c}_slope") for c in VALUES]
    return daily.groupBy("type_key", "sensor_id").agg(F.count("*").alias("n_days"), *slopes)


# DuckDB reference SQL: the slope by its definition, from deviations.
SENSOR_TRENDS_SQL = """
WITH daily AS (
  SELECT type_key, sensor_id, epoch(try_strptime(day, '%Y-%m-%d')) / 86400 AS x,
         avg(temperature::DOUBLE) AS t, avg(humidity::DOUBLE) AS h, avg(pressure::DOUBLE) AS p
  FROM readings
  WHERE sensor_id <> 0 AND regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(day, '%Y-%m-%d') IS NOT NULL
    AND day BETWEEN strftime(DATE '{run_date}' - INTERVAL {hot_days} DAY, '%Y-%m-%d') AND '{run_date}'
  GROUP BY ALL),
long AS (
  SELECT type_key, sensor_id, x, unnest(['t', 'h', 'p']) AS name, unnest([t, h, p]) AS y FROM daily),
around AS (
  SELECT *, x - avg(x) OVER w AS dx, y - avg(y) OVER w AS dy FROM long WHERE y IS NOT NULL
  WINDOW w AS (PARTITION BY type_key, sensor_id, name)),
slopes AS (
  SELECT type_key, sensor_id, name, CASE WHEN count(*) > 1 THEN sum(dx * dy) / sum(dx * dx) END AS slope
  FROM around GROUP BY ALL)
SELECT d.type_key, d.sensor_id, d.n_days, t.slope AS temperature_slope, h.slope AS humidity_slope, p.slope AS pressure_slope
FROM (SELECT type_key, sensor_id, count(*)::BIGINT AS n_days FROM daily GROUP BY ALL) d
LEFT JOIN slopes t ON (t.type_key, t.sensor_id, t.name) = (d.type_key, d.sensor_id, 't')
LEFT JOIN slopes h ON (h.type_key, h.sensor_id, h.name) = (d.type_key, d.sensor_id, 'h')
LEFT JOIN slopes p ON (p.type_key, p.sensor_id, p.name) = (d.type_key, d.sensor_id, 'p')
"""
