"""Read-side queries against their reference SQL, on the odd-rows tables."""

from __future__ import annotations

import pytest

from sensorlake.jobs import ingest, reports, topics
from sensorlake.operators import clean
from sensorlake.operators import messages as message_ops
from sensorlake.plans import counts, export_reports, profiles, silences, slices, topic_reports
from sensorlake.sources.tables import readings

from reference_tables import assert_same_rows, duck_for

P = {"sensor_type": "BME280", "day": "2025-06-01", "hour": 10, "sensor_id": 9, "n": 5}

CASES = [
    ("count_total", reports.count_total, counts.COUNT_TOTAL_SQL.format(**P)),
    ("count_hour", reports.count_hour, counts.COUNT_HOUR_SQL.format(**P)),
    ("count_hour_sensor", reports.count_hour_sensor, counts.COUNT_HOUR_SENSOR_SQL.format(**P)),
    ("hourly_counts", reports.hourly_counts, counts.HOURLY_COUNTS_SQL.format(**P)),
    ("sensor_hourly_counts", reports.sensor_hourly_counts, counts.SENSOR_HOURLY_COUNTS_SQL.format(**P)),
    ("hourly_report", reports.hourly_report, counts.HOURLY_REPORT_SQL.format(**P)),
    ("hourly_counts_all", reports.hourly_counts_all, counts.HOURLY_COUNTS_ALL_SQL),
    (
        "hourly_counts_range",
        reports.hourly_counts_range,
        counts.HOURLY_COUNTS_RANGE_SQL.format(first_day="2025-06-01", last_day="2025-06-14", **P),
    ),
    ("hour_slice", reports.hour_slice, slices.HOUR_SLICE_SQL.format(**P)),
    ("sensor_slice", reports.sensor_slice, slices.SENSOR_SLICE_SQL.format(**P)),
    ("preview", reports.preview, slices.PREVIEW_SQL.format(**P)),
    ("sensors_per_type", reports.sensors_per_type, profiles.SENSORS_PER_TYPE_SQL),
    ("dataset_catalog", reports.dataset_catalog, profiles.DATASET_CATALOG_SQL),
    ("null_profile", reports.null_profile, profiles.NULL_PROFILE_SQL),
    ("hourly_stats", reports.hourly_stats, profiles.HOURLY_STATS_SQL),
    ("sensor_daily_counts", reports.sensor_daily_counts, profiles.SENSOR_DAILY_COUNTS_SQL),
    ("sensor_directory", reports.sensor_directory, profiles.SENSOR_DIRECTORY_SQL),
    ("latest_per_sensor", reports.latest_per_sensor, profiles.LATEST_PER_SENSOR_SQL),
    ("late_lines", lambda s, f: clean_job(s, f), export_reports.LATE_LINES_SQL),
    ("lineage", lambda s, f: export_reports.lineage_counts(_lines(s, f)), export_reports.LINEAGE_COUNTS_SQL),
    ("upsert_summary", ingest.upsert_summary, export_reports.UPSERT_SUMMARY_SQL),
    ("decode_messages", topics.decode_messages, message_ops.DECODE_MESSAGES_SQL),
    ("latest_per_key", topics.latest_per_key, message_ops.LATEST_PER_KEY_SQL),
    ("duplicate_keys", topics.duplicate_keys, topic_reports.DUPLICATE_KEYS_SQL),
    ("touched_datasets", topics.touched_datasets, topic_reports.TOUCHED_DATASETS_SQL),
    ("key_colocation", topics.key_colocation, topic_reports.KEY_COLOCATION_SQL),
    ("throughput_windows", topics.throughput_windows, topic_reports.THROUGHPUT_WINDOWS_SQL.format(seconds=10)),
]


def _lines(spark, folder):
    from sensorlake.sources.tables import export_lines

    return export_lines(spark, folder)


def clean_job(spark, folder):
    return export_reports.late_lines(clean.typed_measurements(_lines(spark, folder)))


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, odd, name, job, sql):
    assert_same_rows(job(spark, odd), duck_for(odd).execute(sql).df())


def test_hourly_counts_always_has_24_rows(spark, small):
    rows = reports.hourly_counts(spark, small, sensor_type="nosuch", day="1999_01_01").collect()
    assert [r["hour"] for r in rows] == list(range(24))
    assert all(r["n_records"] == 0 for r in rows)


def test_day_may_be_spelled_with_underscores(spark, small):
    a = reports.count_total(spark, small, sensor_type="bme280", day="2025_06_01").first()[0]
    b = reports.count_total(spark, small, sensor_type="BME280", day="2025-06-01").first()[0]
    assert a == b and a > 0


@pytest.mark.parametrize("hour", [-1, 24, 2.5, "3"])
def test_count_hour_rejects_bad_hours(spark, small, hour):
    with pytest.raises(ValueError):
        reports.count_hour(spark, small, hour=hour)


def test_hourly_report_total_is_sum(spark, small):
    rows = reports.hourly_report(spark, small).collect()
    assert rows[-1]["hour"] is None
    assert rows[-1]["n_records"] == sum(r["n_records"] for r in rows[:-1])


def test_range_with_last_before_first_is_empty(spark, small):
    assert reports.hourly_counts_range(spark, small, first_day="2025-06-05", last_day="2025-06-01").count() == 0


def test_approximate_sensor_counts_are_close(spark, medium):
    exact = {r["type_key"]: r["n_sensors"] for r in reports.sensors_per_type(spark, medium).collect()}
    approx = {r["type_key"]: r["n_sensors"] for r in reports.approx_sensors_per_type(spark, medium).collect()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= max(0.05 * n, 0.5)


def test_approximate_quantiles_are_within_rank_error(spark, medium):
    import math

    con = duck_for(medium)
    truth = con.execute(
        "SELECT type_key, day, hour, list(temperature::DOUBLE ORDER BY temperature) AS v "
        "FROM readings WHERE temperature IS NOT NULL GROUP BY ALL"
    ).df()
    sorted_values = {(r.type_key, r.day, r.hour): list(r.v) for r in truth.itertuples()}
    got = reports.approx_hourly_quantiles(spark, medium).collect()
    assert len(got) == len(sorted_values)
    for r in got:
        values = sorted_values[(r["type_key"], r["day"], r["hour"])]
        n = len(values)
        for p, q in ((0.5, r["temperature_p50"]), (0.95, r["temperature_p95"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - q) < 1e-9]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


def test_anomalies_flag_out_of_range_values(spark):
    from sensorlake.plans.profiles import reading_anomalies
    from sensorlake.schema import READINGS_SCHEMA

    # Made-up readings for the test: one sensor with one impossible humidity.
    rows = [
        (1, "BME280", 1.0, 1.0, 1.0, "2025-06-01", 3, f"2025-06-01T03:0{i}:00", 100000.0, None, None, 10.0 + i % 2, 50.0, "bme280")
        for i in range(8)
    ]
    rows.append((1, "BME280", 1.0, 1.0, 1.0, "2025-06-01", 3, "2025-06-01T03:09:00", 100000.0, None, None, 10.0, 140.0, "bme280"))
    flagged = reading_anomalies(spark.createDataFrame(rows, READINGS_SCHEMA)).collect()
    assert [r["timestamp"] for r in flagged] == ["2025-06-01T03:09:00"]
    assert "humidity" in flagged[0]["reason"]


def test_anomalies_flag_one_outlier_among_eight_readings(spark):
    from sensorlake.plans.profiles import reading_anomalies
    from sensorlake.schema import READINGS_SCHEMA

    # Made-up readings: each sensor has one temperature far from its others.
    rows = [
        (sensor, "BME280", 1.0, 1.0, 1.0, f"2025-06-0{i + 1}", 3, f"2025-06-0{i + 1}T03:00:00", 100000.0, None, None, 35.0 if i == 5 else 10.0 + i % 3, 50.0, "bme280")
        for sensor in (0, 1)
        for i in range(8)
    ]
    flagged = reading_anomalies(spark.createDataFrame(rows, READINGS_SCHEMA)).collect()
    assert [(r["sensor_id"], r["day"]) for r in flagged] == [(1, "2025-06-06")]


def test_gaps_between_readings_and_up_to_the_end(spark):
    # made-up readings: two a day and a microsecond apart, two exactly a day apart, an impossible hour
    times = ["2025-06-01T00:00:00", "2025-06-02 00:00:00.000001Z", "2025-06-03T00:00:00.000001", "2025-06-03T25:00:00"]
    rows = spark.createDataFrame([("bme280", i, t) for i in (0, 7) for t in times], "type_key string, sensor_id bigint, timestamp string")
    found = silences.sensor_gaps(rows, 86400, "2025-06-05 00:00:00").orderBy("gap_start").collect()
    assert [(r["sensor_id"], r["day"], r["gap_end"] is None, r["gap_seconds"]) for r in found] == [(7, "2025-06-01", False, 86400.000001), (7, "2025-06-03", True, 172799.999999)]


def test_gaps_match_reference(spark, odd):
    for seconds in (600, 86400):
        sql = silences.SENSOR_GAPS_SQL.format(seconds=seconds, end="2025-06-15 00:00:00")
        assert_same_rows(silences.sensor_gaps(readings(spark, odd), seconds), duck_for(odd).execute(sql).df())
