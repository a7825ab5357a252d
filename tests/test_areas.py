"""Areas, trends and range summaries against their definitions."""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from sensorlake.jobs import reports
from sensorlake.plans import areas, trends
from sensorlake.schema import READINGS_SCHEMA
from sensorlake.sources.store import ReadingStore
from sensorlake.sources.summaries import DatasetSummaries
from sensorlake.sources.tables import readings

from reference_tables import assert_same_rows, duck_for


def _reading(sensor, lat, temperature, hour=2, day="2025-06-01", second=0):
    """A made-up reading for the test."""
    return (sensor, "BME280", 1.0, lat, 2.5, day, hour, f"{day}T{hour:02d}:00:{second:02d}", 100_000.0, None, None, temperature, None, "bme280")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_match_reference(spark, medium, folder):
    path = medium.replace("sf0.01", folder)
    con = duck_for(path)
    assert_same_rows(reports.sensor_bias(spark, path), con.execute(areas.SENSOR_BIAS_SQL).df())
    assert_same_rows(reports.area_weather(spark, path), con.execute(areas.AREA_WEATHER_SQL).df())
    assert_same_rows(reports.sensor_trends(spark, path), con.execute(trends.SENSOR_TRENDS_SQL.format(run_date="2025-06-15", hot_days=30)).df())


def test_a_busy_area_and_a_chatty_sensor(spark):
    busy = [_reading(i, -0.5, 20.0 + i % 3, hour=h) for i in range(1, 400) for h in range(3)]
    chatty = [_reading(1000, -0.5, 50.0, second=s) for s in range(50)]
    alone = [_reading(2000, 45.0, 10.0), _reading(2001, 91.0, 10.0), _reading(0, 45.0, 99.0), _reading(2002, 45.5, math.nan)]
    rows = spark.createDataFrame(busy + chatty + alone, READINGS_SCHEMA)
    found = {(r["area_lat"], r["sensor_id"]): (r["n_hours"], r["n_compared"], r["temperature_bias"]) for r in areas.sensor_bias(rows).collect()}
    assert len(found) == 401 and found[45, 2000] == (1, 0, None)
    usual = [20.0 + i % 3 for i in range(1, 400)]
    assert found[-1, 1000] == (1, 1, pytest.approx(50 - sum(usual) / 399))
    alone_hours = 21.0 - (sum(usual) - 21.0) / 398
    first_hour = 21.0 - (sum(usual) - 21.0 + 50.0) / 399
    assert found[-1, 1] == (3, 3, pytest.approx((2 * alone_hours + first_hour) / 3))
    weather = {(r["area_lat"], r["hour"]): (r["n_sensors"], r["temperature"]) for r in areas.area_weather(rows).collect()}
    assert weather[-1, 2] == (400, 21.0) and weather[45, 2] == (2, 10.0)


def test_adding_a_constant_changes_no_trend(spark, small):
    rows = readings(spark, small)
    moved = rows.withColumn("temperature", (F.col("temperature") + 1024).cast("float"))
    before = {(r["type_key"], r["sensor_id"]): r["temperature_slope"] for r in trends.sensor_trends(rows).collect()}
    for r in trends.sensor_trends(moved).collect():
        expected = before[r["type_key"], r["sensor_id"]]
        assert r["temperature_slope"] == (None if expected is None else pytest.approx(expected, abs=1e-3))


def test_range_stats_come_from_summaries_within_their_error(spark, medium):
    root = tempfile.mkdtemp(prefix="sensorlake-summaries-")
    store = ReadingStore.fresh(spark, root)
    rows = readings(spark, medium)
    store.load_snapshot(rows)
    summaries = DatasetSummaries(store, f"{root}/summaries")
    assert summaries.refresh() == len(store.version().parts) and summaries.refresh() == 0
    store.upsert(rows.where("day = '2025-06-02'").withColumns({"seq": F.lit(1).cast("long"), "temperature": F.lit(60.0).cast("float")}))
    changed = rows.where("day = '2025-06-02'").select("type_key").distinct().count()
    assert summaries.refresh() == changed
    table = store.rows().persist()
    for first, last in (("2025-05-01", "2025-05-31"), ("2025-06-02", "2025-06-02"), ("2025-01-01", "2025-12-31"), ("2025-06-02", "2025-06-01")):
        found = {r["type_key"]: r for r in summaries.range_stats(first, last).collect()}
        within = table.where(F.col("day").between(first, last) & F.col("day").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$")).toPandas()
        assert set(found) == set(within["type_key"])
        for kind, part in within.groupby("type_key"):
            assert (found[kind]["n_days"], found[kind]["n_records"]) == (part["day"].nunique(), len(part))
            sensors = part.loc[part["sensor_id"] != 0, "sensor_id"].nunique()
            assert abs(found[kind]["n_sensors"] - sensors) <= 0.05 * sensors
            values = part["temperature"].dropna().astype(float)
            for share, name in ((0.5, "temperature_p50"), (0.95, "temperature_p95")):
                rank = math.ceil(share * len(values))
                below, upto = (values < found[kind][name]).sum() + 1, (values <= found[kind][name]).sum()
                assert below - 0.01 * len(values) <= rank <= upto + 0.01 * len(values)
