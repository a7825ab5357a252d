"""Row counts of datasets: totals, single hours, and 24-hour profiles.

Every hourly profile is computed as one aggregate holding an array of 24
conditional counts, then exploded; so empty hours give 0 without a join
against an hour spine, and a dataset that holds a third of all rows is
pre-aggregated in every task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.plans.datasets import select_dataset
from sensorlake.schema import DEFAULT_DAY, DEFAULT_TYPE

HOURS = range(24)


def _hour_array(hour_col: str = "hour"):
    return F.array(*[F.count_if(F.col(hour_col) == h) for h in HOURS])


def _explode_hours(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(
        *keys,
        F.posexplode("counts").alias("hour", "n_records"),
    ).withColumn("hour", F.col("hour").cast("int"))


def count_total(readings: DataFrame, sensor_type: str = DEFAULT_TYPE, day: str = DEFAULT_DAY) -> DataFrame:
    """All rows of one dataset, including bad hours and id 0."""
    return select_dataset(readings, sensor_type, day).agg(F.count(F.lit(1)).alias("n_records"))


def check_hour(hour) -> int:
    if isinstance(hour, bool) or not isinstance(hour, int) or not 0 <= hour <= 23:
        raise ValueError(f"hour must be an integer from 0 to 23, got {hour!r}")
    return hour


def count_hour(
    readings: DataFrame, hour: int, sensor_type: str = DEFAULT_TYPE, day: str = DEFAULT_DAY
) -> DataFrame:
    """Rows of one hour (0 to 23) of one dataset; an empty hour gives 0."""
    check_hour(hour)
    return (
        select_dataset(readings, sensor_type, day)
        .where(F.col("hour") == F.lit(hour))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def count_hour_sensor(
    readings: DataFrame,
    hour: int,
    sensor_id: int,
    sensor_type: str = DEFAULT_TYPE,
    day: str = DEFAULT_DAY,
) -> DataFrame:
    """Rows of one sensor in one hour of one dataset."""
    return (
        select_dataset(readings, sensor_type, day)
        .where((F.col("hour") == F.lit(hour)) & (F.col("sensor_id") == F.lit(sensor_id)))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def hourly_counts(readings: DataFrame, sensor_type: str = DEFAULT_TYPE, day: str = DEFAULT_DAY) -> DataFrame:
    """Always 24 rows, hours 0 to 23 in order; rows with other hours count nowhere."""
    one_row = select_dataset(readings, sensor_type, day).agg(_hour_array().alias("counts"))
    return _explode_hours(one_row, []).orderBy("hour")


def sensor_hourly_counts(
    readings: DataFrame, sensor_id: int, sensor_type: str = DEFAULT_TYPE, day: str = DEFAULT_DAY
) -> DataFrame:
    """24 hourly counts of one sensor within one dataset."""
    rows = select_dataset(readings, sensor_type, day).where(F.col("sensor_id") == F.lit(sensor_id))
    return _explode_hours(rows.agg(_hour_array().alias("counts")), []).orderBy("hour")


def hourly_report(readings: DataFrame, sensor_type: str = DEFAULT_TYPE, day: str = DEFAULT_DAY) -> DataFrame:
    """The 24 hourly counts plus a total row (hour null) that sums them."""
    one_row = select_dataset(readings, sensor_type, day).agg(_hour_array().alias("counts"))
    return one_row.select(F.inline(hours_and_total("counts"))).orderBy(F.col("hour").asc_nulls_last())


def hours_and_total(counts: str) -> Column:
    """An array of 24 counts as rows: the hours, and their sum with hour null."""
    total = F.aggregate(counts, F.lit(0).cast("bigint"), lambda acc, n: acc + n)
    return F.concat(
        F.transform(counts, lambda n, h: F.struct(h.cast("int").alias("hour"), n.alias("n_records"))),
        F.array(F.struct(F.lit(None).cast("int").alias("hour"), total.alias("n_records"))),
    )


def hourly_reports(readings: DataFrame) -> DataFrame:
    """The hourly report of every dataset, in one pass over the table."""
    per_dataset = readings.groupBy("type_key", "day").agg(_hour_array().alias("counts"))
    return per_dataset.select("type_key", "day", F.inline(hours_and_total("counts")))


def hourly_counts_all(readings: DataFrame) -> DataFrame:
    """24 hourly counts for every dataset in one pass over the table."""
    per_dataset = readings.groupBy("type_key", "day").agg(_hour_array().alias("counts"))
    return _explode_hours(per_dataset, ["type_key", "day"])


def hourly_counts_range(
    spark: SparkSession,
    readings: DataFrame,
    first_day: str,
    last_day: str,
    sensor_type: str = DEFAULT_TYPE,
) -> DataFrame:
    """24 zero-filled rows per calendar day from ``first_day`` to ``last_day``.

    The day list comes from the parameters (its size is the range length), so
    it is safe to broadcast; the per-day counts are aggregated before the join.
    """
    import datetime as dt

    first = dt.date.fromisoformat(first_day.replace("_", "-"))
    last = dt.date.fromisoformat(last_day.replace("_", "-"))
    schema = "day string, hour int, n_records bigint"
    if last < first:
        return spark.createDataFrame([], schema)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day"))).alias("d")
    ).select(F.date_format("d", "yyyy-MM-dd").alias("day"))
    if "p_day" in readings.columns:  # calendar days have folders of their own
        readings = readings.where(F.col("p_day").between(first.isoformat(), last.isoformat()))
    counts = (
        readings.where(F.col("type_key") == F.lit(sensor_type.lower()))
        .where(F.col("day").between(first.isoformat(), last.isoformat()))
        .groupBy("day")
        .agg(_hour_array().alias("counts"))
    )
    zeros = F.array_repeat(F.lit(0).cast("bigint"), 24)
    joined = F.broadcast(days).join(counts, "day", "left").select(
        "day", F.coalesce("counts", zeros).alias("counts")
    )
    return _explode_hours(joined, ["day"]).orderBy("day", "hour")


# DuckDB reference SQL over the input tables (registered as views).
# ``table`` is the table, or a query in brackets that gives its rows.
HOURLY_REPORTS_SQL = """
WITH r AS (SELECT type_key, day, hour FROM {table}),
counted AS (
  SELECT d.type_key, d.day, h.hour::INTEGER AS hour, count(r.hour)::BIGINT AS n_records
  FROM (SELECT DISTINCT type_key, day FROM r) d CROSS JOIN range(24) h(hour)
  LEFT JOIN r ON r.type_key IS NOT DISTINCT FROM d.type_key AND r.day IS NOT DISTINCT FROM d.day AND r.hour = h.hour
  GROUP BY ALL)
SELECT * FROM counted
UNION ALL
SELECT type_key, day, NULL, sum(n_records)::BIGINT FROM counted GROUP BY type_key, day
"""

COUNT_TOTAL_SQL = """
SELECT count(*)::BIGINT AS n_records FROM readings
WHERE type_key = lower('{sensor_type}') AND day = replace('{day}', '_', '-')
"""

COUNT_HOUR_SQL = """
SELECT count(*)::BIGINT AS n_records FROM readings
WHERE type_key = lower('{sensor_type}') AND day = replace('{day}', '_', '-') AND hour = {hour}
"""

COUNT_HOUR_SENSOR_SQL = """
SELECT count(*)::BIGINT AS n_records FROM readings
WHERE type_key = lower('{sensor_type}') AND day = replace('{day}', '_', '-')
  AND hour = {hour} AND sensor_id = {sensor_id}
"""

HOURLY_COUNTS_SQL = """
SELECT h.hour::INTEGER AS hour, count(r.hour)::BIGINT AS n_records
FROM range(24) h(hour)
LEFT JOIN (SELECT hour FROM readings
           WHERE type_key = lower('{sensor_type}') AND day = replace('{day}', '_', '-')) r
  ON r.hour = h.hour
GROUP BY h.hour ORDER BY h.hour
"""

SENSOR_HOURLY_COUNTS_SQL = """
SELECT h.hour::INTEGER AS hour, count(r.hour)::BIGINT AS n_records
FROM range(24) h(hour)
LEFT JOIN (SELECT hour FROM readings
           WHERE type_key = lower('{sensor_type}') AND day = replace('{day}', '_', '-')
             AND sensor_id = {sensor_id}) r
  ON r.hour = h.hour
GROUP BY h.hour ORDER BY h.hour
"""

HOURLY_REPORT_SQL = """
WITH hc AS (
  SELECT h.hour::INTEGER AS hour, count(r.hour)::BIGINT AS n_records
  FROM range(24) h(hour)
  LEFT JOIN (SELECT hour FROM readings
             WHERE type_key = lower('{sensor_type}') AND day = replace('{day}', '_', '-')) r
    ON r.hour = h.hour
  GROUP BY h.hour)
SELECT hour, n_records FROM (
  SELECT hour, n_records FROM hc
  UNION ALL
  SELECT NULL::INTEGER, sum(n_records)::BIGINT FROM hc)
ORDER BY hour NULLS LAST
"""

HOURLY_COUNTS_ALL_SQL = """
SELECT d.type_key, d.day, h.hour::INTEGER AS hour, count(r.hour)::BIGINT AS n_records
FROM (SELECT DISTINCT type_key, day FROM readings) d
CROSS JOIN range(24) h(hour)
LEFT JOIN readings r ON r.type_key = d.type_key AND r.day = d.day AND r.hour = h.hour
GROUP BY d.type_key, d.day, h.hour
"""

HOURLY_COUNTS_RANGE_SQL = """
SELECT strftime(d.d, '%Y-%m-%d') AS day, h.hour::INTEGER AS hour, count(r.hour)::BIGINT AS n_records
FROM generate_series(DATE '{first_day}', DATE '{last_day}', INTERVAL 1 DAY) d(d)
CROSS JOIN range(24) h(hour)
LEFT JOIN (SELECT day, hour FROM readings WHERE type_key = lower('{sensor_type}')) r
  ON r.day = strftime(d.d, '%Y-%m-%d') AND r.hour = h.hour
GROUP BY 1, 2 ORDER BY 1, 2
"""
