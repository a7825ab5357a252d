"""Tenant views: hourly statistics of each tenant's chosen sensors, and an
audit of the sensor subsets tenants registered.

A tenant reads only the sensor types it is allowed (``sensor_types``).
Statistics are computed once per sensor and hour, before they are fanned
out to the tenants that chose the sensor, so a sensor in many subsets does
not multiply the rows that are aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.parse import is_calendar_date
from sensorlake.plans.counts import hours_and_total
from sensorlake.schema import READING_COLUMNS


def tenant_types(tenants: DataFrame) -> DataFrame:
    """``(tenant_id, type_key)`` for every type a tenant may read."""
    return tenants.select("tenant_id", F.explode("sensor_types").alias("type_key")).distinct()


def readable_pairs(tenants: DataFrame, tenant_sensors: DataFrame) -> DataFrame:
    """``(tenant_id, sensor_id, type_key)``: each chosen sensor per readable type."""
    subset = tenant_sensors.select("tenant_id", "sensor_id").distinct()
    return subset.join(tenant_types(tenants), "tenant_id")


def _stats(column: str) -> list:
    value = F.col(column).cast("double")
    return [
        F.avg(value).alias(f"{column}_avg"),
        F.min(value).alias(f"{column}_min"),
        F.max(value).alias(f"{column}_max"),
    ]


def tenant_hourly_stats(readings: DataFrame, tenants: DataFrame, tenant_sensors: DataFrame) -> DataFrame:
    """One row per tenant, chosen sensor and dataset hour with readings."""
    pairs = readable_pairs(tenants, tenant_sensors)
    wanted = pairs.select("sensor_id", "type_key").distinct()
    per_sensor_hour = (
        readings.join(wanted, ["sensor_id", "type_key"], "left_semi")
        .groupBy("sensor_id", "type_key", "day", "hour")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            *_stats("temperature"),
            *_stats("humidity"),
            *_stats("pressure"),
        )
    )
    return per_sensor_hour.join(pairs, ["sensor_id", "type_key"]).select(
        "tenant_id",
        "sensor_id",
        "type_key",
        "day",
        "hour",
        "n_records",
        *[f"{c}_{s}" for c in ("temperature", "humidity", "pressure") for s in ("avg", "min", "max")],
    )


def tenant_readings(readings: DataFrame, tenants: DataFrame, tenant_sensors: DataFrame, run_date: str = "2025-06-15") -> DataFrame:
    """Every reading once for each tenant that may see it, with the tenant's
    ``namespace`` and the ``tier`` it belongs to: ``cold`` if its day is a date
    more than the tenant's ``hot_days`` before ``run_date``."""
    named = tenants.select("tenant_id", "namespace", "hot_days")
    pairs = readable_pairs(tenants, tenant_sensors).join(named, "tenant_id")
    oldest = F.date_sub(F.lit(run_date).cast("date"), F.col("hot_days")).cast("string")
    tier = F.when(is_calendar_date(F.col("day")) & (F.col("day") < oldest), "cold").otherwise("hot")
    return readings.join(pairs, ["sensor_id", "type_key"]).select("tenant_id", "namespace", tier.alias("tier"), *READING_COLUMNS)


def tenant_daily_report(readings: DataFrame, tenants: DataFrame, tenant_sensors: DataFrame) -> DataFrame:
    """Each tenant's report: for every dataset that it may read, the 24 hourly
    counts of its chosen sensors and their total (hour null).

    Rows are counted per sensor and dataset first.  Every readable dataset
    also adds a row of zeros, so those without readings are reported too.
    """
    pairs = readable_pairs(tenants, tenant_sensors)
    hours = [f"h{h}" for h in range(24)]
    per_sensor = readings.groupBy("type_key", "day", "sensor_id").agg(*[F.count_if(F.col("hour") == h).alias(f"h{h}") for h in range(24)])
    chosen = per_sensor.join(pairs, ["sensor_id", "type_key"]).select("tenant_id", "type_key", "day", *hours)
    datasets = per_sensor.select("type_key", "day").distinct().join(tenant_types(tenants), "type_key")
    zeros = datasets.select("tenant_id", "type_key", "day", *[F.lit(0).cast("bigint").alias(h) for h in hours])
    summed = chosen.unionByName(zeros).groupBy("tenant_id", "type_key", "day").agg(F.array(*[F.sum(h) for h in hours]).alias("counts"))
    return summed.select("tenant_id", "type_key", "day", F.inline(hours_and_total("counts")))


def tenant_subset_audit(tenants: DataFrame, tenant_sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Per tenant: subset rows, distinct sensors, repeated rows, sensors with
    no readings at all and sensors readable under the tenant's types."""
    per_tenant = tenant_sensors.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("sensor_id").alias("n_sensors"),
    )
    distinct_rows = tenant_sensors.distinct().groupBy("tenant_id").agg(F.count(F.lit(1)).alias("n_distinct_rows"))
    stored = readings.select("sensor_id", "type_key").distinct()
    subset = tenant_sensors.select("tenant_id", "sensor_id").distinct()
    unknown = (
        subset.join(stored.select("sensor_id").distinct(), "sensor_id", "left_anti")
        .groupBy("tenant_id")
        .agg(F.count(F.lit(1)).alias("n_unknown"))
    )
    readable = (
        readable_pairs(tenants, tenant_sensors)
        .join(stored, ["sensor_id", "type_key"], "left_semi")
        .groupBy("tenant_id")
        .agg(F.count_distinct("sensor_id").alias("n_readable"))
    )
    out = tenants.select("tenant_id")
    for part in (per_tenant, distinct_rows, unknown, readable):
        out = out.join(part, "tenant_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "tenant_id",
        F.coalesce("n_rows", zero).alias("n_rows"),
        F.coalesce("n_sensors", zero).alias("n_sensors"),
        (F.coalesce("n_rows", zero) - F.coalesce("n_distinct_rows", zero)).alias("n_repeated"),
        F.coalesce("n_unknown", zero).alias("n_unknown"),
        F.coalesce("n_readable", zero).alias("n_readable"),
    )


TENANT_HOURLY_STATS_SQL = """
WITH pairs AS (
  SELECT DISTINCT s.tenant_id, s.sensor_id, t.type_key
  FROM (SELECT DISTINCT tenant_id, sensor_id FROM tenant_sensors) s
  JOIN (SELECT DISTINCT tenant_id, unnest(sensor_types) AS type_key FROM tenants) t USING (tenant_id))
SELECT p.tenant_id, r.sensor_id, r.type_key, r.day, r.hour, count(*)::BIGINT AS n_records,
       avg(temperature::DOUBLE) AS temperature_avg, min(temperature::DOUBLE) AS temperature_min,
       max(temperature::DOUBLE) AS temperature_max,
       avg(humidity::DOUBLE) AS humidity_avg, min(humidity::DOUBLE) AS humidity_min,
       max(humidity::DOUBLE) AS humidity_max,
       avg(pressure::DOUBLE) AS pressure_avg, min(pressure::DOUBLE) AS pressure_min,
       max(pressure::DOUBLE) AS pressure_max
FROM readings r JOIN pairs p ON p.sensor_id = r.sensor_id AND p.type_key = r.type_key
GROUP BY p.tenant_id, r.sensor_id, r.type_key, r.day, r.hour
"""

TENANT_DAILY_REPORT_SQL = """
WITH types AS (SELECT DISTINCT tenant_id, unnest(sensor_types) AS type_key FROM tenants),
subset AS (SELECT DISTINCT tenant_id, sensor_id FROM tenant_sensors),
slots AS (
  SELECT t.tenant_id, d.type_key, d.day, h.hour
  FROM types t JOIN (SELECT DISTINCT type_key, day FROM readings) d USING (type_key), range(24) h(hour)),
found AS (
  SELECT s.tenant_id, r.type_key, r.day, r.hour, count(*) AS n
  FROM readings r JOIN subset s USING (sensor_id) GROUP BY ALL),
counted AS (
  SELECT s.tenant_id, s.type_key, s.day, s.hour::INTEGER AS hour, coalesce(f.n, 0)::BIGINT AS n_records
  FROM slots s LEFT JOIN found f ON f.tenant_id = s.tenant_id AND f.type_key = s.type_key
   AND f.day IS NOT DISTINCT FROM s.day AND f.hour = s.hour)
SELECT * FROM counted
UNION ALL
SELECT tenant_id, type_key, day, NULL, sum(n_records)::BIGINT FROM counted GROUP BY tenant_id, type_key, day
"""

TENANT_SUBSET_AUDIT_SQL = """
WITH stored AS (SELECT DISTINCT sensor_id, type_key FROM readings),
subset AS (SELECT DISTINCT tenant_id, sensor_id FROM tenant_sensors),
types AS (SELECT DISTINCT tenant_id, unnest(sensor_types) AS type_key FROM tenants),
counts AS (SELECT tenant_id, count(*) AS n_rows, count(DISTINCT sensor_id) AS n_sensors
           FROM tenant_sensors GROUP BY tenant_id),
dist AS (SELECT tenant_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM tenant_sensors) GROUP BY tenant_id),
unknown AS (SELECT tenant_id, count(*) AS n_unknown FROM subset
            WHERE sensor_id NOT IN (SELECT sensor_id FROM stored) GROUP BY tenant_id),
readable AS (SELECT s.tenant_id, count(DISTINCT s.sensor_id) AS n_readable
             FROM subset s JOIN types t USING (tenant_id)
             JOIN stored r ON r.sensor_id = s.sensor_id AND r.type_key = t.type_key
             GROUP BY s.tenant_id)
SELECT t.tenant_id,
       coalesce(n_rows, 0)::BIGINT AS n_rows,
       coalesce(n_sensors, 0)::BIGINT AS n_sensors,
       (coalesce(n_rows, 0) - coalesce(n_distinct, 0))::BIGINT AS n_repeated,
       coalesce(n_unknown, 0)::BIGINT AS n_unknown,
       coalesce(n_readable, 0)::BIGINT AS n_readable
FROM tenants t
LEFT JOIN counts USING (tenant_id) LEFT JOIN dist USING (tenant_id)
LEFT JOIN unknown USING (tenant_id) LEFT JOIN readable USING (tenant_id)
"""

# DuckDB reference SQL.
TENANT_READINGS_SQL = """
SELECT t.tenant_id, t.namespace,
       CASE WHEN regexp_full_match(r.day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(r.day, '%Y-%m-%d') IS NOT NULL
             AND r.day < strftime(DATE '{run_date}' - to_days(t.hot_days), '%Y-%m-%d') THEN 'cold' ELSE 'hot' END AS tier,
       r.sensor_id, r.sensor_type, r.location, r.lat, r.lon, r.day, r.hour, r.timestamp, r.pressure, r.altitude,
       r.pressure_sealevel, r.temperature, r.humidity, r.type_key
FROM tenants t
JOIN (SELECT DISTINCT tenant_id, sensor_id FROM tenant_sensors) s ON s.tenant_id = t.tenant_id
JOIN readings r ON r.sensor_id = s.sensor_id AND list_contains(t.sensor_types, r.type_key)
"""
