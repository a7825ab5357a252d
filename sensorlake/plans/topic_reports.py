"""Reports over the message topic: redelivered keys, datasets touched per
ingest day, key co-location and ingest throughput."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.schema import ROW_KEY, VALUE_COLUMNS


def duplicate_keys(decoded: DataFrame) -> DataFrame:
    """Row keys delivered more than once: how many times, how many distinct
    versions (null equal to null) and which arrival wins."""
    version = F.struct(*[F.col(c) for c in VALUE_COLUMNS])
    return (
        decoded.groupBy(*ROW_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.count_distinct(version).alias("n_versions"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .where(F.col("n_messages") >= 2)
    )


def touched_datasets(decoded: DataFrame) -> DataFrame:
    """Per ingest day, the datasets its accepted messages land in; late when
    the reading's day is not the ingest day."""
    ingest_day = F.date_format("ingested_at", "yyyy-MM-dd")
    return (
        decoded.withColumn("ingest_day", ingest_day)
        .groupBy("ingest_day", "type_key", "day")
        .agg(F.count(F.lit(1)).alias("n_messages"))
        .withColumn("is_late", F.col("day") != F.col("ingest_day"))
    )


def key_colocation(messages: DataFrame) -> DataFrame:
    """Per message key: messages and the topic partitions they sit in."""
    return (
        messages.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.count_distinct("topic_partition").alias("n_partitions"),
            F.min("topic_partition").alias("min_partition"),
            F.max("topic_partition").alias("max_partition"),
        )
    )


def interval_start(ts_col, seconds: int):
    """Start of the aligned interval of ``seconds`` that holds ``ts_col``,
    counted from the midnight of its day."""
    midnight = F.date_trunc("day", ts_col).cast("timestamp_ntz")
    second_of_day = F.hour(ts_col) * 3600 + F.minute(ts_col) * 60 + F.floor(F.second(ts_col))
    start_second = F.floor(second_of_day / F.lit(seconds)) * F.lit(seconds)
    return midnight + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), start_second.cast("decimal(18,6)"))


def rows_per_interval(decoded: DataFrame, seconds: int) -> DataFrame:
    """``(window_start, n_rows)`` of each aligned interval with a row."""
    if seconds < 1:
        raise ValueError("the interval must be at least one second")
    started = decoded.withColumn("window_start", interval_start(F.col("ingested_at"), seconds))
    return started.groupBy("window_start").agg(F.count(F.lit(1)).alias("n_rows"))


def throughput_windows(per_interval: DataFrame, seconds: int = 10) -> DataFrame:
    """Inserted rows per aligned interval, per second, and a running total.

    The running total is a prefix sum within each day (bounded by the
    intervals of one day) plus the totals of earlier days (one row per day),
    so no window ever holds the whole history in one task.
    """
    per_window = per_interval.withColumn("d", F.to_date("window_start"))
    in_day = Window.partitionBy("d").orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    day_totals = per_window.groupBy("d").agg(F.sum("n_rows").alias("day_rows"))
    earlier = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, -1)
    offsets = day_totals.withColumn("offset", F.coalesce(F.sum("day_rows").over(earlier), F.lit(0))).select(
        "d", "offset"
    )
    return (
        per_window.withColumn("in_day", F.sum("n_rows").over(in_day))
        .join(F.broadcast(offsets), "d")
        .select(
            "window_start",
            (F.col("window_start") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))).alias(
                "window_end"
            ),
            "n_rows",
            (F.col("n_rows") / F.lit(float(seconds))).alias("rows_per_second"),
            (F.col("in_day") + F.col("offset")).cast("bigint").alias("running_total"),
        )
    )


KEY_COLOCATION_SQL = """
SELECT key, count(*)::BIGINT AS n_messages,
       count(DISTINCT topic_partition)::BIGINT AS n_partitions,
       min(topic_partition)::INTEGER AS min_partition,
       max(topic_partition)::INTEGER AS max_partition
FROM topic_messages WHERE key IS NOT NULL GROUP BY key
"""


def _decoded_sql() -> str:
    from sensorlake.operators.messages import DECODE_MESSAGES_SQL

    return DECODE_MESSAGES_SQL


DUPLICATE_KEYS_SQL = f"""
SELECT type_key, day, hour, sensor_id, timestamp, count(*)::BIGINT AS n_messages,
       count(DISTINCT {{'st': sensor_type, 'lo': location, 'la': lat, 'ln': lon, 'p': pressure,
                        'a': altitude, 'ps': pressure_sealevel, 't': temperature, 'h': humidity}})::BIGINT AS n_versions,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM ({_decoded_sql()}) d
GROUP BY type_key, day, hour, sensor_id, timestamp
HAVING count(*) >= 2
"""

TOUCHED_DATASETS_SQL = f"""
SELECT strftime(ingested_at, '%Y-%m-%d') AS ingest_day, type_key, day,
       count(*)::BIGINT AS n_messages,
       day <> strftime(ingested_at, '%Y-%m-%d') AS is_late
FROM ({_decoded_sql()}) d
GROUP BY 1, 2, 3, 5
"""

THROUGHPUT_WINDOWS_SQL = f"""
WITH w AS (
  SELECT date_trunc('day', ingested_at)::TIMESTAMP
         + to_seconds((floor(epoch(ingested_at - date_trunc('day', ingested_at)::TIMESTAMP) / {{seconds}}) * {{seconds}})::BIGINT)
         AS window_start
  FROM ({_decoded_sql()}) d)
SELECT window_start, window_start + to_seconds({{seconds}}) AS window_end,
       count(*)::BIGINT AS n_rows, count(*) / {{seconds}}.0 AS rows_per_second,
       (sum(count(*)) OVER (ORDER BY window_start))::BIGINT AS running_total
FROM w GROUP BY window_start
"""
