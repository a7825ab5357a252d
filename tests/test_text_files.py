"""Plain text export files: line positions, loads and streams."""

from __future__ import annotations

import tempfile
from pathlib import Path

from sensorlake.jobs.ingest import load_files
from sensorlake.schema import HEADER
from sensorlake.sources.export_files import read_export_files
from sensorlake.sources.store import ReadingStore
from sensorlake.streaming.ingest import start_file_ingest


def _line(second: int, temperature: float) -> str:
    """A made-up reading for the test."""
    return f"7;BME280;1;48.1;2.2;2025-06-01T02:00:{second:02d};100250;;;{temperature};52"


def _folder(**files: str) -> str:
    folder = tempfile.mkdtemp(prefix="sensorlake-text-")
    for name, text in files.items():
        Path(folder, f"{name}.csv").write_bytes(text.encode())
    return folder


def _temperatures(store):
    return {r["timestamp"][-2:]: r["temperature"] for r in store.rows().collect()}


def test_lines_keep_their_positions_in_split_files(spark):
    texts = {"a": [HEADER, "", "", "x;y", "  ", *(f"line {i}" for i in range(500))], "b": [HEADER, "one\rline", "last"]}
    folder = _folder(a="\n".join(texts["a"]) + "\n", b="\r\n".join(texts["b"]))
    expected = [(i, line) for name in "ab" for i, line in enumerate(texts[name], 1)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        rows = read_export_files(spark, folder).orderBy("line_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(r["line_no"], r["line"]) for r in rows] == expected
    assert [r["line_id"] for r in rows] == list(range(1, len(expected) + 1))


def test_later_files_and_loads_win_and_repeated_loads_change_nothing(spark):
    folder = _folder(a="\n".join([HEADER, _line(1, 10), _line(1, 11), _line(2, 12), " ", ""]), b="\n".join([HEADER, _line(2, 20)]))
    store = ReadingStore.fresh(spark, tempfile.mkdtemp(prefix="sensorlake-store-"))
    quarantine = tempfile.mkdtemp(prefix="sensorlake-q-")
    report = load_files(store, folder, quarantine, 100)
    assert store.keys_won(report.pop("load")) == 2
    assert report == {"lines_read": 7, "lines_empty": 0, "lines_rejected": 1, "lines_accepted": 4}
    assert _temperatures(store) == {"01": 11, "02": 20}
    load_files(store, _folder(a="\n".join([HEADER, _line(1, 30)])), quarantine, 200)
    assert _temperatures(store) == {"01": 30, "02": 20}
    load_files(store, folder, quarantine, 100)
    assert _temperatures(store) == {"01": 30, "02": 20}


def test_text_files_stream_into_the_table(spark):
    folder = _folder(a="\n".join([HEADER, _line(1, 10)]))
    store = ReadingStore.fresh(spark, tempfile.mkdtemp(prefix="sensorlake-store-"))
    work = tempfile.mkdtemp(prefix="sensorlake-stream-")
    for name, temperature in (("b", 20), ("c", 30)):
        start_file_ingest(spark, folder, store, f"{work}/ck", f"{work}/q", fmt="text").awaitTermination()
        Path(folder, f"{name}.csv").write_text("\n".join([HEADER, _line(1, temperature), "cut;off"]))
    assert _temperatures(store) == {"01": 20}
    start_file_ingest(spark, folder, store, f"{work}/ck", f"{work}/q", fmt="text").awaitTermination()
    assert _temperatures(store) == {"01": 30}
    assert spark.read.parquet(f"{work}/q").count() == 2
