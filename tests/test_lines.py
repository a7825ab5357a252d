"""Scanning, rejecting and typing export lines."""

from __future__ import annotations

from sensorlake.operators import clean
from sensorlake.schema import EXPORT_LINES_SCHEMA, HEADER
from sensorlake.sources.tables import export_lines

from reference_tables import assert_same_rows, duck_for

# Made-up export file for the test, with deliberately malformed lines.
LINES = [
    (1, "2025-06-01_bme280_000.csv", 1, HEADER),
    (2, "2025-06-01_bme280_000.csv", 2, "7;BME280;1007;48.125;2.25;2025-06-01T02:00:30;100250.5;;;21.5;52.25"),
    (3, "2025-06-01_bme280_000.csv", 3, ""),
    (4, "2025-06-01_bme280_000.csv", 4, "   "),
    (5, "2025-06-01_bme280_000.csv", 5, "8;BME280;1008;48.25;2.5;2025-06-01T10:15:00;NaN;none"),
    (6, "2025-06-01_bme280_000.csv", 6, ";;;;;;;;;;"),
    (7, "2025-06-01_bme280_000.csv", 7, '9;"BME280;1;2;3;2025-06-01T01:00:00;1;2;3;4;5;extra'),
    (8, "2025-06-01_bme280_000.csv", 8, HEADER),
    (9, "2025-06-02_bme280_000.csv", 1, "first line is dropped whatever it holds"),
    (10, "2025-06-02_bme280_000.csv", 2, "x;bme280;1;2;3;2025-06-02T05:00:00;1e39;;; 21.5\t;50"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, EXPORT_LINES_SCHEMA)


def test_scan_drops_headers_and_empty_lines(spark):
    scanned = {r["line_id"]: r["fields"] for r in clean.csv_scan(_lines(spark)).collect()}
    assert sorted(scanned) == [2, 4, 5, 6, 7, 8, 10]
    assert scanned[4] == ["   "]
    assert scanned[6] == [""] * 11
    assert scanned[7][1] == '"BME280'


def test_rejects_and_accepts_partition_the_data_lines(spark):
    rejects = {r["line_id"]: r["n_fields"] for r in clean.reject_malformed(_lines(spark)).collect()}
    assert rejects == {4: 1, 5: 8}
    accepted = {r["line_id"] for r in clean.typed_measurements(_lines(spark)).collect()}
    assert accepted == {2, 6, 7, 8, 10}


def test_typed_values(spark):
    rows = {r["line_id"]: r for r in clean.typed_measurements(_lines(spark)).collect()}
    assert rows[6]["sensor_id"] == 0 and rows[6]["sensor_type"] == "" and rows[6]["hour"] == 0
    assert rows[6]["temperature"] is None and rows[6]["day"] == ""
    assert rows[7]["sensor_type"] == '"BME280' and rows[7]["humidity"] == 5.0
    assert rows[8]["sensor_id"] == 0 and rows[8]["pressure"] is None
    assert rows[10]["sensor_id"] == 0 and rows[10]["pressure"] is None and rows[10]["temperature"] == 21.5
    assert rows[10]["type_key"] == "bme280" and rows[2]["type_key"] == "bme280"


def test_typed_measurements_match_reference_sql(spark, odd):
    assert_same_rows(
        clean.typed_measurements(export_lines(spark, odd)),
        duck_for(odd).execute(clean.TYPED_MEASUREMENTS_SQL).df(),
    )


def test_line_accounting(spark, small):
    lines = export_lines(spark, small)
    counts = {r["status"]: r["count"] for r in clean.line_status(lines).groupBy("status").count().collect()}
    n_files = lines.select("file_name").distinct().count()
    assert counts["header"] == n_files
    assert lines.count() == sum(counts.values())
    assert clean.reject_malformed(lines).count() == counts["rejected"]
