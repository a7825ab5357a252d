"""Administration of the stored table: resets and tiering to cold storage."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.plans import tenants as tenant_plans
from sensorlake.schema import ROW_KEY
from sensorlake.session import new_run_dir
from sensorlake.sources.namespaces import TenantNamespaces
from sensorlake.sources.store import ReadingStore
from sensorlake.sources.tables import readings, tenant_sensors, tenants


def table_reset(
    spark: SparkSession, folder: str, sensor_type: str | None = "BME280", day: str | None = "2025-06-01"
) -> DataFrame:
    """Empty one dataset of a table holding ``readings``, or with
    ``sensor_type="all"`` drop and recreate the whole namespace."""
    store = ReadingStore.fresh(spark, new_run_dir(spark, "table_reset"))
    store.load_snapshot(readings(spark, folder))
    if sensor_type is None or sensor_type.lower() == "all":
        store.reset_namespace()
    else:
        store.truncate_dataset(sensor_type, day or "")
    return store.rows()


def days_ago(run_date: str, days: int) -> str:
    return (dt.date.fromisoformat(run_date) - dt.timedelta(days=days)).isoformat()


def move_to_cold(hot: ReadingStore, cold: ReadingStore, run_date: str, hot_days: int, moves_log: str) -> DataFrame:
    """Move every dataset whose day is a valid date more than ``hot_days``
    before ``run_date`` from ``hot`` to ``cold``.

    The rows are added to ``cold``, where a retried move changes nothing and
    late rows of a moved day join the others.  Only when every key is found
    there, exactly what was copied is taken from ``hot``, in one step for all
    datasets.  Rows that arrive while this runs stay in ``hot``, count in
    ``n_left`` and go with the next move.  Only the moved days' folders are
    read on either side.  Each move is appended to ``moves_log`` with the run
    time; ``n_cold`` counts the moved keys found in cold storage.
    """
    spark = hot.spark
    seen = hot.version()
    folders = hot.before(seen, days_ago(run_date, hot_days))
    old = hot.read(seen, folders)
    cold.upsert(old, loaded=None)
    stored = cold.version()
    there = cold.read(stored, [f for f in folders if f in stored.parts])
    found = there.select(*[F.col(c).alias(f"cold_{c}") for c in ROW_KEY], F.lit(1).alias("found"))
    same_key = reduce(and_, [F.col(c).eqNullSafe(F.col(f"cold_{c}")) for c in ROW_KEY])
    checked = old.join(found, same_key, "left").groupBy("type_key", "day").agg(F.count("*").alias("n_hot"), F.count("found").alias("n_cold"))
    # One row per dataset to move: the list is bounded by the number of datasets.
    moves = checked.collect()
    missing = [(r["type_key"], r["day"]) for r in moves if r["n_cold"] != r["n_hot"]]
    if missing:
        raise RuntimeError(f"cold storage lacks rows of {missing[:5]}")
    hot.drop_folders(seen, folders)
    verified = spark.createDataFrame(
        [(r["type_key"], r["day"], r["n_hot"], r["n_cold"]) for r in moves],
        "type_key string, day string, n_hot bigint, n_cold bigint",
    )
    now = hot.version()
    left = hot.read(now, [f for f in folders if f in now.parts]).groupBy("type_key", "day").agg(F.count("*").alias("n_left"))
    result = (
        verified.join(left, ["type_key", "day"], "left")
        .select("type_key", "day", "n_hot", "n_cold", F.coalesce("n_left", F.lit(0)).cast("bigint").alias("n_left"))
        .withColumn("moved_at", F.localtimestamp())
    )
    result.write.mode("append").parquet(moves_log)
    return result.drop("moved_at")


def tier_to_cold(spark: SparkSession, folder: str, run_date: str = "2025-06-15", hot_days: int = 30) -> DataFrame:
    """Tier a table holding ``readings``: older datasets move to cold storage."""
    root = new_run_dir(spark, "tier_to_cold")
    hot = ReadingStore.fresh(spark, f"{root}/hot", prefix="hot")
    cold = ReadingStore.fresh(spark, f"{root}/cold", prefix="cold")
    hot.load_snapshot(readings(spark, folder))
    move_to_cold(hot, cold, run_date, hot_days, f"{root}/moves")
    return spark.read.parquet(f"{root}/moves").drop("moved_at")


def tenant_hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    return tenant_plans.tenant_hourly_stats(readings(spark, folder), tenants(spark, folder), tenant_sensors(spark, folder))


def tenant_namespaces(spark: SparkSession, folder: str, run_date: str = "2025-06-15", output: str | None = None) -> DataFrame:
    """Copy to each tenant's namespace the readings that it may see, hot and
    cold apart, in the place of what an earlier run left."""
    copies = tenant_plans.tenant_readings(readings(spark, folder), tenants(spark, folder), tenant_sensors(spark, folder), run_date)
    namespaces = TenantNamespaces(spark, output or f"{new_run_dir(spark, 'tenant_namespaces')}/tenants")
    namespaces.replace(copies)
    return namespaces.rows()


def tenant_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    return tenant_plans.tenant_daily_report(readings(spark, folder), tenants(spark, folder), tenant_sensors(spark, folder))


def tenant_subset_audit(spark: SparkSession, folder: str) -> DataFrame:
    return tenant_plans.tenant_subset_audit(tenants(spark, folder), tenant_sensors(spark, folder), readings(spark, folder))


_COLS = "sensor_id, sensor_type, location, lat, lon, day, hour, timestamp, pressure, altitude, pressure_sealevel, temperature, humidity, type_key"

# DuckDB reference SQL: the table after emptying one dataset.
TABLE_RESET_SQL = f"""
SELECT DISTINCT {_COLS} FROM readings
WHERE NOT (type_key = lower('{{sensor_type}}') AND day = replace('{{day}}', '_', '-'))
"""

# DuckDB reference SQL: the datasets moved to cold storage.
TIER_TO_COLD_SQL = """
SELECT type_key, day, count(*)::BIGINT AS n_hot, count(*)::BIGINT AS n_cold, 0::BIGINT AS n_left
FROM (SELECT DISTINCT * FROM readings)
WHERE regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND try_strptime(day, '%Y-%m-%d') IS NOT NULL
  AND day < strftime(DATE '{run_date}' - INTERVAL {hot_days} DAY, '%Y-%m-%d')
GROUP BY type_key, day
"""
