"""Jobs that answer questions about readings.

``source`` is a stored table, or a folder that holds ``readings.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.plans import areas, counts, profiles, silences, slices, trends
from sensorlake.schema import DEFAULT_DAY, DEFAULT_TYPE
from sensorlake.session import new_run_dir
from sensorlake.sources.store import ReadingStore
from sensorlake.sources.summaries import DatasetSummaries
from sensorlake.sources.tables import readings

Source = str | ReadingStore


def _rows(spark: SparkSession, source: Source) -> DataFrame:
    return source.filed_rows() if isinstance(source, ReadingStore) else readings(spark, source)


def count_total(spark: SparkSession, source: Source, sensor_type: str = DEFAULT_TYPE, day: str = DEFAULT_DAY) -> DataFrame:
    return counts.count_total(_rows(spark, source), sensor_type, day)


def count_hour(
    spark: SparkSession, source: Source, hour: int = 10, sensor_type: str = DEFAULT_TYPE, day: str = DEFAULT_DAY
) -> DataFrame:
    return counts.count_hour(_rows(spark, source), hour, sensor_type, day)


def count_hour_sensor(
    spark: SparkSession,
    source: Source,
    hour: int = 10,
    sensor_id: int = 9,
    sensor_type: str = DEFAULT_TYPE,
    day: str = DEFAULT_DAY,
) -> DataFrame:
    return counts.count_hour_sensor(_rows(spark, source), hour, sensor_id, sensor_type, day)


def hourly_counts(spark: SparkSession, source: Source, sensor_type: str = DEFAULT_TYPE, day: str = DEFAULT_DAY) -> DataFrame:
    return counts.hourly_counts(_rows(spark, source), sensor_type, day)


def sensor_hourly_counts(
    spark: SparkSession, source: Source, sensor_id: int = 9, sensor_type: str = DEFAULT_TYPE, day: str = DEFAULT_DAY
) -> DataFrame:
    return counts.sensor_hourly_counts(_rows(spark, source), sensor_id, sensor_type, day)


def hourly_report(spark: SparkSession, source: Source, sensor_type: str = DEFAULT_TYPE, day: str = DEFAULT_DAY) -> DataFrame:
    return counts.hourly_report(_rows(spark, source), sensor_type, day)


def hourly_counts_all(spark: SparkSession, source: Source) -> DataFrame:
    return counts.hourly_counts_all(_rows(spark, source))


def hourly_counts_range(
    spark: SparkSession,
    source: Source,
    first_day: str = "2025-06-01",
    last_day: str = "2025-06-14",
    sensor_type: str = DEFAULT_TYPE,
) -> DataFrame:
    return counts.hourly_counts_range(spark, _rows(spark, source), first_day, last_day, sensor_type)


def hour_slice(
    spark: SparkSession,
    source: Source,
    hour: int = 10,
    limit: int | None = None,
    sensor_type: str = DEFAULT_TYPE,
    day: str = DEFAULT_DAY,
) -> DataFrame:
    return slices.hour_slice(_rows(spark, source), hour, limit, sensor_type, day)


def sensor_slice(
    spark: SparkSession,
    source: Source,
    hour: int = 10,
    sensor_id: int = 9,
    limit: int | None = None,
    sensor_type: str = DEFAULT_TYPE,
    day: str = DEFAULT_DAY,
) -> DataFrame:
    return slices.sensor_slice(_rows(spark, source), hour, sensor_id, limit, sensor_type, day)


def preview(spark: SparkSession, source: Source, n: int = 5, sensor_type: str = DEFAULT_TYPE, day: str = DEFAULT_DAY) -> DataFrame:
    return slices.preview(_rows(spark, source), n, sensor_type, day)


def sensors_per_type(spark: SparkSession, source: Source) -> DataFrame:
    return profiles.sensors_per_type(_rows(spark, source))


def approx_sensors_per_type(spark: SparkSession, source: Source) -> DataFrame:
    return profiles.approx_sensors_per_type(_rows(spark, source))


def dataset_catalog(spark: SparkSession, source: Source) -> DataFrame:
    return profiles.dataset_catalog(_rows(spark, source))


def null_profile(spark: SparkSession, source: Source) -> DataFrame:
    return profiles.null_profile(_rows(spark, source))


def hourly_stats(spark: SparkSession, source: Source) -> DataFrame:
    return profiles.hourly_stats(_rows(spark, source))


def approx_hourly_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    return profiles.approx_hourly_quantiles(_rows(spark, source))


def hourly_stats_range(
    spark: SparkSession,
    source: Source,
    first_day: str = "2025-04-25",
    last_day: str = "2025-06-14",
    sensor_type: str = DEFAULT_TYPE,
) -> DataFrame:
    return profiles.hourly_stats_range(_rows(spark, source), first_day, last_day, sensor_type)


def sensor_daily_counts(spark: SparkSession, source: Source) -> DataFrame:
    return profiles.sensor_daily_counts(_rows(spark, source))


def sensor_directory(spark: SparkSession, source: Source) -> DataFrame:
    return profiles.sensor_directory(_rows(spark, source))


def latest_per_sensor(spark: SparkSession, source: Source) -> DataFrame:
    return profiles.latest_per_sensor(_rows(spark, source))


def sensor_gaps(spark: SparkSession, source: Source, seconds: int = 86400, end: str = "2025-06-15 00:00:00") -> DataFrame:
    return silences.sensor_gaps(_rows(spark, source), seconds, end)


def reading_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    return profiles.reading_anomalies(_rows(spark, source))


def sensor_bias(spark: SparkSession, source: Source) -> DataFrame:
    return areas.sensor_bias(_rows(spark, source))


def area_weather(spark: SparkSession, source: Source) -> DataFrame:
    return areas.area_weather(_rows(spark, source))


def sensor_trends(spark: SparkSession, source: Source, run_date: str = "2025-06-15", hot_days: int = 30) -> DataFrame:
    return trends.sensor_trends(_rows(spark, source), run_date, hot_days)


def approx_range_stats(spark: SparkSession, folder: str, first_day: str = "2025-05-01", last_day: str = "2025-05-31") -> DataFrame:
    """Store ``readings``, summarise every dataset, and answer for a range of
    days from the summaries alone."""
    root = new_run_dir(spark, "approx_range_stats")
    store = ReadingStore.fresh(spark, root)
    store.load_snapshot(readings(spark, folder))
    summaries = DatasetSummaries(store, f"{root}/summaries")
    summaries.refresh()
    return summaries.range_stats(first_day, last_day)
