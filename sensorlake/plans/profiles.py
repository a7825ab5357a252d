"""Profiles of the whole reading table: sensors per type, dataset catalog,
null counts, hourly statistics, per-sensor coverage and latest readings.

All are grouped aggregates with partial (map-side) aggregation, so a sensor
or dataset holding a large share of the rows is reduced inside each task
before the shuffle.  Latest-row lookups use ``max_by`` instead of a window,
which would send every row of a hot sensor to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.parse import dataset_name, normalize_day, normalize_type
from sensorlake.schema import DEFAULT_TYPE, FLOAT_COLUMNS, READING_COLUMNS


def _non_zero_id():
    return F.when(F.col("sensor_id") != 0, F.col("sensor_id"))


def sensors_per_type(readings: DataFrame) -> DataFrame:
    """Distinct sensors (id 0 left out) and all rows per type."""
    return readings.groupBy("type_key").agg(
        F.count_distinct(_non_zero_id()).alias("n_sensors"),
        F.count(F.lit(1)).alias("n_records"),
    )


def approx_sensors_per_type(readings: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sensors per type: a fixed-size
    sketch per type instead of a shuffle of every distinct id."""
    return readings.groupBy("type_key").agg(
        F.approx_count_distinct(_non_zero_id(), relative_sd).cast("double").alias("n_sensors")
    )


def dataset_catalog(readings: DataFrame) -> DataFrame:
    """One row per dataset with its name, rows, sensors and type spellings."""
    return readings.groupBy("type_key", "day").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("sensor_id").alias("n_sensors"),
        F.count_distinct("sensor_type").alias("n_types_spelled"),
    ).select(
        "type_key",
        "day",
        dataset_name(F.col("type_key"), F.col("day")).alias("dataset_name"),
        "n_records",
        "n_sensors",
        "n_types_spelled",
    )


def null_profile(readings: DataFrame) -> DataFrame:
    """Per dataset: rows, nulls of each reading, id-0 rows and bad hours."""
    return readings.groupBy("type_key", "day").agg(
        F.count(F.lit(1)).alias("n_records"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in FLOAT_COLUMNS],
        F.count_if(F.col("sensor_id") == 0).alias("n_id_zero"),
        F.count_if(~F.col("hour").between(0, 23)).alias("n_bad_hour"),
    )


def _range_stats(column: str) -> list:
    value = F.col(column).cast("double")
    return [
        F.avg(value).alias(f"{column}_avg"),
        F.min(value).alias(f"{column}_min"),
        F.max(value).alias(f"{column}_max"),
    ]


def hourly_stats(readings: DataFrame) -> DataFrame:
    """Per dataset and hour: rows, sensors, temperature and humidity ranges."""
    return readings.groupBy("type_key", "day", "hour").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("sensor_id").alias("n_sensors"),
        *_range_stats("temperature"),
        *_range_stats("humidity"),
    )


def approx_hourly_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile of temperature per dataset and hour, from a
    mergeable quantile sketch (rank error about 1/accuracy of the group)."""
    sketch = F.percentile_approx(F.col("temperature").cast("double"), [0.5, 0.95], accuracy)
    return (
        readings.where(F.col("temperature").isNotNull())
        .groupBy("type_key", "day", "hour")
        .agg(sketch.alias("q"))
        .select(
            "type_key",
            "day",
            "hour",
            F.col("q")[0].alias("temperature_p50"),
            F.col("q")[1].alias("temperature_p95"),
        )
    )


def hourly_stats_range(readings: DataFrame, first_day: str, last_day: str, sensor_type: str = DEFAULT_TYPE) -> DataFrame:
    """Hourly statistics of one type with a row for every hour of a range of
    days, so that outages show as zeros.  The hours come from the parameters."""
    first, last = dt.date.fromisoformat(normalize_day(first_day)), dt.date.fromisoformat(normalize_day(last_day))
    days = [(first + dt.timedelta(n)).isoformat() for n in range((last - first).days + 1)]
    hours = readings.sparkSession.createDataFrame([(d, h) for d in days for h in range(24)], "day string, hour int")
    if "p_day" in readings.columns:  # calendar days have folders of their own
        readings = readings.where(F.col("p_day").between(first.isoformat(), last.isoformat()))
    of_type = readings.where((F.col("type_key") == normalize_type(sensor_type)) & F.col("day").between(first.isoformat(), last.isoformat()))
    joined = hours.join(hourly_stats(of_type).drop("type_key"), ["day", "hour"], "left")
    return joined.fillna(0, ["n_records", "n_sensors"]).orderBy("day", "hour")


def sensor_daily_counts(readings: DataFrame) -> DataFrame:
    """Per dataset and sensor: rows and distinct hours (any hour value)."""
    return readings.groupBy("type_key", "day", "sensor_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("hour").alias("n_hours"),
    )


def latest_per_sensor(readings: DataFrame) -> DataFrame:
    """Each sensor's row with the greatest timestamp text within its type, whole."""
    row = F.struct(*[F.col(c) for c in READING_COLUMNS])
    return (
        readings.groupBy("type_key", "sensor_id")
        .agg(F.max_by(row, F.col("timestamp")).alias("r"))
        .select("r.*")
    )


def sensor_directory(readings: DataFrame) -> DataFrame:
    """Every stored sensor (not id 0) with its latest position and activity.

    A first aggregate per sensor and day shrinks the rows to one per
    sensor-day, so the second one, per sensor, only moves those.
    """
    position = F.struct("location", "lat", "lon")
    per_day = (
        readings.where(F.col("sensor_id") != 0)
        .groupBy("type_key", "sensor_id", "day")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
            F.max_by(position, F.col("timestamp")).alias("pos"),
        )
    )
    return (
        per_day.groupBy("type_key", "sensor_id")
        .agg(
            F.max_by("pos", F.col("last_ts")).alias("pos"),
            F.count(F.lit(1)).alias("n_days"),
            F.sum("n").alias("n_records"),
            F.min("first_ts").alias("first_timestamp"),
            F.max("last_ts").alias("last_timestamp"),
        )
        .select(
            "type_key",
            "sensor_id",
            "pos.location",
            "pos.lat",
            "pos.lon",
            "n_days",
            F.col("n_records").cast("bigint").alias("n_records"),
            "first_timestamp",
            "last_timestamp",
        )
    )


# Physically plausible ranges of the readings (outside them a value is wrong
# whatever the sensor): temperature in degrees C, humidity in %, pressure in Pa.
PLAUSIBLE_RANGES = {
    "temperature": (-60.0, 70.0),
    "humidity": (0.0, 100.0),
    "pressure": (30000.0, 110000.0),
}


#: What a sensor's temperatures at one hour usually deviate by, in degrees, and
#: how many readings this counts as beside the sensor's own.
USUAL_DEVIATION, USUAL_WEIGHT = 3.0, 4


def reading_anomalies(readings: DataFrame, z_limit: float = 4.0) -> DataFrame:
    """Readings that look wrong for their sensor and hour of day.

    A reading is flagged when a value lies outside its plausible range, or
    when its temperature is more than ``z_limit`` deviations away from the mean
    of the sensor's other readings at that hour over all days.  The reading
    itself is left out of both, so that it cannot hide in them.  With few
    others, the deviation leans on a usual one.  Sensor 0 stands for unknown
    sensors and has no mean.

    Sums per group are one partially aggregated pass; joining them back lets
    adaptive execution broadcast them when small and split a hot sensor's
    partitions otherwise.
    """
    group = ["type_key", "sensor_id", "hour"]
    temp = F.col("temperature").cast("double")
    sums = readings.where("sensor_id <> 0").groupBy(*group).agg(F.count(temp).alias("n"), F.sum(temp).alias("total"), F.sum(temp * temp).alias("squares"))
    others = F.when(temp.isNotNull() & (F.col("n") > 1), F.col("n") - 1)
    mean = (F.col("total") - temp) / others
    squares = F.greatest(F.col("squares") - temp * temp - others * mean * mean, F.lit(0.0))
    deviation = F.sqrt((squares + F.lit(USUAL_WEIGHT * USUAL_DEVIATION**2)) / (others - 1 + USUAL_WEIGHT))
    scored = (
        readings.join(sums, group, "left")
        .withColumns({"mean_temperature": mean, "sd_temperature": deviation})
        .withColumn("z_temperature", (temp - F.col("mean_temperature")) / F.col("sd_temperature"))
    )
    reasons = [
        F.when(~F.col(c).cast("double").between(lo, hi), F.lit(f"{c} out of range"))
        for c, (lo, hi) in PLAUSIBLE_RANGES.items()
    ]
    reasons.append(F.when(F.abs("z_temperature") > z_limit, F.lit("temperature far from sensor-hour mean")))
    flagged = scored.withColumn("reasons", F.array_compact(F.array(*reasons)))
    return flagged.where(F.size("reasons") > 0).select(
        *READING_COLUMNS,
        "mean_temperature",
        "sd_temperature",
        "z_temperature",
        F.array_join("reasons", "; ").alias("reason"),
    )


SENSORS_PER_TYPE_SQL = """
SELECT type_key,
       count(DISTINCT CASE WHEN sensor_id <> 0 THEN sensor_id END)::BIGINT AS n_sensors,
       count(*)::BIGINT AS n_records
FROM readings GROUP BY type_key
"""

DATASET_CATALOG_SQL = """
SELECT type_key, day,
       replace('sensor_measurements_' || type_key || '_' || day, '-', '_') AS dataset_name,
       count(*)::BIGINT AS n_records,
       count(DISTINCT sensor_id)::BIGINT AS n_sensors,
       count(DISTINCT sensor_type)::BIGINT AS n_types_spelled
FROM readings GROUP BY type_key, day
"""

NULL_PROFILE_SQL = """
SELECT type_key, day, count(*)::BIGINT AS n_records,
       count_if(location IS NULL)::BIGINT AS null_location,
       count_if(lat IS NULL)::BIGINT AS null_lat,
       count_if(lon IS NULL)::BIGINT AS null_lon,
       count_if(pressure IS NULL)::BIGINT AS null_pressure,
       count_if(altitude IS NULL)::BIGINT AS null_altitude,
       count_if(pressure_sealevel IS NULL)::BIGINT AS null_pressure_sealevel,
       count_if(temperature IS NULL)::BIGINT AS null_temperature,
       count_if(humidity IS NULL)::BIGINT AS null_humidity,
       count_if(sensor_id = 0)::BIGINT AS n_id_zero,
       count_if(hour NOT BETWEEN 0 AND 23)::BIGINT AS n_bad_hour
FROM readings GROUP BY type_key, day
"""

HOURLY_STATS_SQL = """
SELECT type_key, day, hour, count(*)::BIGINT AS n_records,
       count(DISTINCT sensor_id)::BIGINT AS n_sensors,
       avg(temperature::DOUBLE) AS temperature_avg,
       min(temperature::DOUBLE) AS temperature_min,
       max(temperature::DOUBLE) AS temperature_max,
       avg(humidity::DOUBLE) AS humidity_avg,
       min(humidity::DOUBLE) AS humidity_min,
       max(humidity::DOUBLE) AS humidity_max
FROM readings GROUP BY type_key, day, hour
"""

HOURLY_STATS_RANGE_SQL = f"""
SELECT strftime(d.d, '%Y-%m-%d') AS day, h.hour::INTEGER AS hour,
       coalesce(n_records, 0)::BIGINT AS n_records, coalesce(n_sensors, 0)::BIGINT AS n_sensors,
       temperature_avg, temperature_min, temperature_max, humidity_avg, humidity_min, humidity_max
FROM generate_series(DATE '{{first_day}}', DATE '{{last_day}}', INTERVAL 1 DAY) d(d)
CROSS JOIN range(24) h(hour)
LEFT JOIN (SELECT * FROM ({HOURLY_STATS_SQL}) WHERE type_key = lower('{{sensor_type}}')) s
  ON s.day = strftime(d.d, '%Y-%m-%d') AND s.hour = h.hour
ORDER BY 1, 2
"""

SENSOR_DAILY_COUNTS_SQL = """
SELECT type_key, day, sensor_id, count(*)::BIGINT AS n_records,
       count(DISTINCT hour)::BIGINT AS n_hours
FROM readings GROUP BY type_key, day, sensor_id
"""

LATEST_PER_SENSOR_SQL = """
SELECT sensor_id, sensor_type, location, lat, lon, day, hour, timestamp, pressure,
       altitude, pressure_sealevel, temperature, humidity, type_key
FROM readings
QUALIFY row_number() OVER (PARTITION BY type_key, sensor_id ORDER BY timestamp DESC) = 1
"""

SENSOR_DIRECTORY_SQL = """
WITH r AS (SELECT * FROM readings WHERE sensor_id <> 0),
latest AS (
  SELECT type_key, sensor_id, location, lat, lon FROM r
  QUALIFY row_number() OVER (PARTITION BY type_key, sensor_id ORDER BY timestamp DESC) = 1),
agg AS (
  SELECT type_key, sensor_id, count(DISTINCT day)::BIGINT AS n_days, count(*)::BIGINT AS n_records,
         min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
  FROM r GROUP BY type_key, sensor_id)
SELECT type_key, sensor_id, location, lat, lon, n_days, n_records, first_timestamp, last_timestamp
FROM agg JOIN latest USING (type_key, sensor_id)
"""
