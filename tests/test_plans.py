"""Physical plans: filters reach the scan, no Python runs per row, and
aggregates are partial before their shuffle."""

from __future__ import annotations

import re
import tempfile

from sensorlake.jobs import exports, reports, topics
from sensorlake.sources.store import ReadingStore
from sensorlake.sources.tables import readings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dataset_filters_are_pushed_to_the_scan(spark, small):
    plan = _plan(reports.count_hour(spark, small, hour=10))
    assert "PushedFilters" in plan and "EqualTo(type_key,bme280)" in plan and "EqualTo(day,2025-06-01)" in plan


def test_counts_read_only_needed_columns(spark, small):
    plan = _plan(reports.hourly_counts(spark, small))
    assert "ReadSchema: struct<day:string,hour:int,type_key:string>" in plan


def test_no_python_in_any_plan(spark, small):
    for df in (
        reports.sensor_directory(spark, small),
        exports.typed_measurements(spark, small),
        topics.decode_messages(spark, small),
        topics.duplicate_keys(spark, small),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_latest_per_sensor_aggregates_partially(spark, small):
    plan = _plan(reports.latest_per_sensor(spark, small))
    assert plan.count("HashAggregate") + plan.count("ObjectHashAggregate") + plan.count("SortAggregate") >= 2
    assert "Window" not in plan


def test_reports_on_the_stored_table_read_only_their_folders(spark, small):
    store = ReadingStore.fresh(spark, tempfile.mkdtemp(prefix="sensorlake-store-"))
    store.load_snapshot(readings(spark, small))
    for job in (reports.hourly_counts, reports.count_hour, reports.preview, reports.hour_slice, reports.hourly_counts_range, reports.hourly_stats_range):
        stored = job(spark, store)
        assert re.search(r"PartitionFilters: \[[^]]*p_day", _plan(stored)), job.__name__
        assert stored.collect() == job(spark, small).collect(), job.__name__
