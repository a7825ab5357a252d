"""Weather by area: comparing sensors with their neighbours, and typical
values of an area's hour.

An area is one degree of latitude by one of longitude.  Readings are first
averaged per sensor and hour, so a sensor that sends more often weighs no more
than the others, and everything after that handles one row per sensor and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AREA = ["area_lat", "area_lon"]
HOUR = [*AREA, "day", "hour"]


def finite(column: str) -> Column:
    """A reading's value as a double; null where it is not a finite number."""
    value = F.col(column).cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def in_areas(readings: DataFrame) -> DataFrame:
    """Readings of known sensors with a position, and their area."""
    placed = readings.where("sensor_id <> 0 and lat between -90 and 90 and lon between -180 and 180")
    return placed.withColumns({f"area_{c}": F.floor(c).cast("int") for c in ("lat", "lon")})


def sensor_bias(readings: DataFrame) -> DataFrame:
    """How much warmer or colder each sensor reads than the mean of the other
    sensors of its area in the same hours.

    The others' mean follows from the hour's sum without the sensor's own
    value, so sensors are never paired.  A window holds one row for each sensor
    of an area in one hour.
    """
    hourly = in_areas(readings).where(finite("temperature").isNotNull()).groupBy(*HOUR, "sensor_id").agg(F.avg(finite("temperature")).alias("value"))
    hour = Window.partitionBy(*HOUR)
    others = hourly.withColumns({"n_others": F.count("*").over(hour) - 1, "total": F.sum("value").over(hour)})
    apart = F.when(F.col("n_others") > 0, F.col("value") - F.try_divide(F.col("total") - F.col("value"), F.col("n_others")))
    return others.groupBy(*AREA, "sensor_id").agg(
        F.count("*").alias("n_hours"),
        F.count(apart).alias("n_compared"),
        F.avg(apart).alias("temperature_bias"),
    )


def area_weather(readings: DataFrame) -> DataFrame:
    """For each area and hour the sensors that reported, and the medians of
    their mean temperature, humidity and pressure, which one broken sensor
    cannot distort."""
    values = ["temperature", "humidity", "pressure"]
    hourly = in_areas(readings).groupBy(*HOUR, "sensor_id").agg(*[F.avg(finite(c)).alias(c) for c in values])
    return hourly.groupBy(*HOUR).agg(F.count("*").alias("n_sensors"), *[F.median(c).alias(c) for c in values])


_AREAS_SQL = """
SELECT floor(lat)::INTEGER AS area_lat, floor(lon)::INTEGER AS area_lon, *
FROM readings WHERE sensor_id <> 0 AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
"""

# DuckDB reference SQL: each sensor is joined with the others of its area and hour.
SENSOR_BIAS_SQL = f"""
WITH hourly AS (
  SELECT area_lat, area_lon, day, hour, sensor_id, avg(temperature::DOUBLE) AS value
  FROM ({_AREAS_SQL}) WHERE isfinite(temperature) GROUP BY ALL),
compared AS (
  SELECT a.area_lat, a.area_lon, a.sensor_id, a.value - avg(b.value) AS apart
  FROM hourly a LEFT JOIN hourly b
    ON a.area_lat = b.area_lat AND a.area_lon = b.area_lon AND a.day IS NOT DISTINCT FROM b.day
   AND a.hour IS NOT DISTINCT FROM b.hour AND a.sensor_id <> b.sensor_id
  GROUP BY a.area_lat, a.area_lon, a.day, a.hour, a.sensor_id, a.value)
SELECT area_lat, area_lon, sensor_id, count(*)::BIGINT AS n_hours, count(apart)::BIGINT AS n_compared,
       avg(apart) AS temperature_bias
FROM compared GROUP BY ALL
"""

# DuckDB reference SQL.
AREA_WEATHER_SQL = f"""
WITH hourly AS (
  SELECT area_lat, area_lon, day, hour, sensor_id,
         avg(temperature::DOUBLE) FILTER (isfinite(temperature)) AS temperature,
         avg(humidity::DOUBLE) FILTER (isfinite(humidity)) AS humidity,
         avg(pressure::DOUBLE) FILTER (isfinite(pressure)) AS pressure
  FROM ({_AREAS_SQL}) GROUP BY ALL)
SELECT area_lat, area_lon, day, hour, count(*)::BIGINT AS n_sensors, median(temperature) AS temperature,
       median(humidity) AS humidity, median(pressure) AS pressure
FROM hourly GROUP BY ALL
"""
