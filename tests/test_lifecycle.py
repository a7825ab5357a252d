"""Consumers in parallel, compaction, cold days and lineage."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sensorlake.jobs import ingest, lifecycle, topics
from sensorlake.operators.messages import TOPIC_BACKFILL_SQL
from sensorlake.schema import DEFAULT_TOPIC_PARTITIONS
from sensorlake.sources.store import ReadingStore
from sensorlake.sources.tables import export_lines, readings, topic_messages
from sensorlake.streaming.consumers import consumer_counts, finish, partitions_of, start_consumer

from reference_tables import assert_same_rows, duck_for


def test_consumers_at_once_equal_one(spark, small):
    assert_same_rows(lifecycle.parallel_ingest(spark, small, consumers=3), duck_for(small).execute(TOPIC_BACKFILL_SQL).df())


def test_separate_applications_load_the_same_days_and_lose_nothing(spark, small):
    root = tempfile.mkdtemp(prefix="sensorlake-apps-")
    store = ReadingStore(spark, "readings", f"{root}/table").create()
    store.load_snapshot(readings(spark, small))
    package = str(Path(ingest.__file__).parents[2])
    environment = {**os.environ, "PYTHONPATH": os.pathsep.join([package, os.environ.get("PYTHONPATH", "")]), "PYSPARK_SUBMIT_ARGS": "--master local[2] --driver-memory 1g pyspark-shell"}
    command = [sys.executable, "-m", "sensorlake.streaming.consumers", topics.topic_source(small), store.location, f"{root}/work", "--consumers", "2", "--consumer"]
    running = [subprocess.Popen([*command, str(i)], env=environment, stderr=subprocess.PIPE) for i in range(2)]
    for application in running:
        errors = application.communicate(timeout=600)[1]
        assert application.returncode == 0, errors.decode()[-3000:]
    assert_same_rows(store.rows(), duck_for(small).execute(TOPIC_BACKFILL_SQL).df())
    counts = {r["consumer"]: r["consumed"] for r in consumer_counts(spark, f"{root}/work").collect()}
    assert set(counts) == {"0", "1"} and sum(counts.values()) == topic_messages(spark, small).count()


def test_another_consumer_takes_over(spark, small, monkeypatch):
    root = tempfile.mkdtemp(prefix="sensorlake-takeover-")
    store = ReadingStore.fresh(spark, root)
    store.load_snapshot(readings(spark, small))
    add, loads = ReadingStore.upsert, []

    def stopping(self, *args, **kwargs):
        load = add(self, *args, **kwargs)
        loads.append(load)
        if len(loads) == 2:
            raise ConnectionError("made up for the test")  # after the rows are added, before the progress is
        return load

    monkeypatch.setattr(ReadingStore, "upsert", stopping)
    with pytest.raises(StreamingQueryException):
        finish(start_consumer(spark, topics.topic_source(small), store, root, "first", partitions_of(0, 4)))
    monkeypatch.setattr(ReadingStore, "upsert", add)
    finish(start_consumer(spark, topics.topic_source(small), store, root, "second", list(range(DEFAULT_TOPIC_PARTITIONS))))
    assert_same_rows(store.rows(), duck_for(small).execute(TOPIC_BACKFILL_SQL).df())
    accepted = topics.decode_messages(spark, small).count()
    assert store.changes().count() == accepted


def test_compaction_matches_reference(spark, odd, small):
    for folder in (small, odd):
        assert_same_rows(lifecycle.table_compaction(spark, folder), duck_for(folder).execute(lifecycle.TABLE_COMPACTION_SQL).df())


def test_cold_readings_stay_as_they_are(spark, odd, small):
    for folder in (small, odd):
        expected = duck_for(folder).execute(lifecycle.TIERED_INGEST_SQL.format(run_date="2025-07-08", hot_days=30)).df()
        assert_same_rows(lifecycle.tiered_ingest(spark, folder), expected)


def test_loading_cold_days_again_changes_nothing(spark, small):
    root = tempfile.mkdtemp(prefix="sensorlake-tiers-")
    hot, cold = (ReadingStore.fresh(spark, f"{root}/{name}") for name in ("hot", "cold"))
    cold.load_snapshot(readings(spark, small).where("day < '2025-06-08' and day like '____-__-__'"))
    lines, found = export_lines(spark, small), []
    for _ in range(2):
        report = lifecycle.load_tiered(hot, cold, lines, f"{root}/quarantine", "2025-06-08")
        assert report["lines_stored"] + report["lines_refused"] == topics.clean.typed_measurements(lines).count()
        found.append((sorted(map(str, hot.rows().collect())), sorted(map(str, cold.rows().collect()))))
        cold.compact()
    assert found[0] == found[1] and report["lines_refused"] > 0


def test_lineage_matches_reference_and_its_laws(spark, small):
    rows = lifecycle.reading_lineage(spark, small).persist()
    assert_same_rows(rows.drop("topic_partition"), duck_for(small).execute(lifecycle.READING_LINEAGE_SQL).df())
    named = rows.where("line_id is not null")
    assert named.count() == named.select("line_id").distinct().count() == rows.where("topic_partition between 0 and 11").count()
    assert named.select("sensor_id", "topic_partition").distinct().count() == named.select("sensor_id").distinct().count()
    stored = {r["file_name"]: r["n_stored"] for r in ingest.lineage_audit(spark, small).collect() if r["n_stored"]}
    assert {r["file_name"]: r["count"] for r in named.groupBy("file_name").count().collect()} == stored


def test_readings_without_lines_are_spread_over_tasks(spark, small):
    store = ReadingStore.fresh(spark, tempfile.mkdtemp(prefix="sensorlake-lineage-"))
    store.load_snapshot(readings(spark, small))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    usual = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = lifecycle.lineage(store, export_lines(spark, small)).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)
    assert len(rows) == store.rows().count()
    assert {(r["line_id"], r["file_name"], r["n_lines"], r["was_stored"]) for r in rows} == {(None, None, 0, True)}
    assert max(Counter(r["task"] for r in rows).values()) < 0.5 * len(rows)
