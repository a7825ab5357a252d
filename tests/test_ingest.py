"""Batch and streaming loads reach the same table."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sensorlake.jobs import ingest, reports, store_admin, topics
from sensorlake.operators import messages as message_ops
from sensorlake.plans import counts, export_reports, profiles, tenants, topic_reports
from sensorlake.schema import TOPIC_SCHEMA
from sensorlake.sources.store import ReadingStore
from sensorlake.sources.tables import readings, topic_messages
from sensorlake.streaming import live_counts
from sensorlake.streaming.ingest import start_topic_ingest

from reference_tables import assert_same_rows, duck_for


def _sorted(df):
    return df.select(*sorted(df.columns))


def test_file_ingest_matches_reference(spark, odd):
    assert_same_rows(ingest.file_ingest(spark, odd), duck_for(odd).execute(export_reports.FILE_INGEST_SQL).df())


def test_topic_backfill_matches_reference(spark, odd):
    assert_same_rows(topics.topic_backfill(spark, odd), duck_for(odd).execute(message_ops.TOPIC_BACKFILL_SQL).df())


def test_stream_in_batches_with_restart_equals_backfill(spark, small):
    root = tempfile.mkdtemp(prefix="sensorlake-stream-")
    topic = topic_messages(spark, small)
    cut = topic.approxQuantile("seq", [0.5], 0.0)[0]
    landing = f"{root}/landing"
    topic.where(f"seq <= {cut}").repartitionByRange(3, "seq").write.parquet(landing)
    store = ReadingStore.fresh(spark, root)
    store.load_snapshot(readings(spark, small))
    paths = dict(checkpoint=f"{root}/ck", quarantine=f"{root}/q", metrics=f"{root}/m")
    start_topic_ingest(spark, landing, store, max_files_per_trigger=1, **paths).awaitTermination()
    start_topic_ingest(spark, landing, store, max_files_per_trigger=1, **paths).awaitTermination()
    first_metrics = spark.read.parquet(paths["metrics"]).count()
    topic.where(f"seq > {cut}").repartitionByRange(2, "seq").write.mode("append").parquet(landing)
    start_topic_ingest(spark, landing, store, max_files_per_trigger=1, **paths).awaitTermination()
    metrics = spark.read.parquet(paths["metrics"])
    assert metrics.count() > first_metrics
    assert metrics.groupBy().sum("consumed").first()[0] == topic.count()
    expected = _sorted(topics.topic_backfill(spark, small))
    got = _sorted(store.rows())
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_stream_hourly_counts_equal_batch(spark, small):
    assert_same_rows(
        topics.stream_hourly_counts(spark, small),
        duck_for(small).execute(message_ops.STREAM_HOURLY_COUNTS_SQL).df(),
    )


def test_throughput_stream_counts_late_and_last_messages(spark, small):
    root = tempfile.mkdtemp(prefix="sensorlake-tput-")
    topic = topic_messages(spark, small)
    # the later half lands first, so the earlier half arrives late
    middle = topic.selectExpr("(min(seq) + max(seq)) / 2 AS m").first()["m"]
    for part in (f"seq > {middle}", f"seq <= {middle}"):
        topic.where(part).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        live_counts.start_throughput(spark, f"{root}/landing", f"{root}/out", f"{root}/ck", 3600).awaitTermination()
    assert_same_rows(
        live_counts.current_throughput(spark, f"{root}/out", 3600),
        duck_for(small).execute(topic_reports.THROUGHPUT_WINDOWS_SQL.format(seconds=3600)).df(),
    )


def _sent(spark, folder, values):
    """Made-up messages, in one file of a topic."""
    rows = [(i, 0, "7", v, dt.datetime(2025, 6, 1, 2, 0, i)) for i, v in enumerate(values)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("values", [[], ["{bad", "null", "[]"]])
def test_live_reports_of_a_topic_without_accepted_messages_are_empty(spark, values):
    root = tempfile.mkdtemp(prefix="sensorlake-empty-")
    _sent(spark, f"{root}/topic_messages.parquet", values)
    assert topics.throughput_windows(spark, root).count() == 0
    assert topics.stream_hourly_counts(spark, root).count() == 0


def test_hourly_counts_stream_counts_only_touched_datasets_and_survives_restarts(spark, small, monkeypatch):
    root = tempfile.mkdtemp(prefix="sensorlake-live-")
    store = ReadingStore.fresh(spark, root)
    topic = topic_messages(spark, small)
    middle = topic.selectExpr("(min(seq) + max(seq)) / 2 AS m").first()["m"]
    # the later half lands first, so the earlier half arrives late
    topic.where(f"seq > {middle}").coalesce(1).write.parquet(f"{root}/landing")
    live_counts.start_hourly_counts(spark, f"{root}/landing", store, f"{root}/out", f"{root}/ck").awaitTermination()
    topic.where(f"seq <= {middle}").coalesce(1).write.mode("append").parquet(f"{root}/landing")

    def stop(*args):
        raise ConnectionError("made up for the test")

    write = live_counts.write_batch_table
    monkeypatch.setattr(live_counts, "write_batch_table", stop)
    with pytest.raises(StreamingQueryException):
        live_counts.start_hourly_counts(spark, f"{root}/landing", store, f"{root}/out", f"{root}/ck").awaitTermination()
    monkeypatch.setattr(live_counts, "write_batch_table", write)
    live_counts.start_hourly_counts(spark, f"{root}/landing", store, f"{root}/out", f"{root}/ck").awaitTermination()
    expected = duck_for(small).execute(message_ops.STREAM_HOURLY_COUNTS_SQL).df()
    assert_same_rows(live_counts.current_hourly_counts(spark, f"{root}/out"), expected)

    rows = store.rows().where("hour = 2").limit(1).drop("location")
    one = message_ops.encode_messages(rows.withColumn("location", F.lit(None).cast("float"))).first()
    _sent(spark, f"{root}/landing", [one["value"]])
    live_counts.start_hourly_counts(spark, f"{root}/landing", store, f"{root}/out", f"{root}/ck").awaitTermination()
    last = spark.read.parquet(f"{root}/out").where("batch_id = 2")
    assert last.select("type_key", "day").distinct().count() == 1
    assert_same_rows(live_counts.current_hourly_counts(spark, f"{root}/out"), expected)


def test_ingest_counters_reconcile(spark, small):
    row = topics.ingest_counters(spark, small).first()
    files = spark.read.parquet(f"{small}/export_lines.parquet").select("file_name").distinct().count()
    assert row["lines_read"] == files + row["lines_empty"] + row["lines_rejected"] + row["messages_produced"]
    assert row["rows_inserted"] == row["messages_consumed"] - row["messages_rejected"]
    assert row["keys_stored"] <= row["rows_inserted"]
    assert row["keys_stored"] == topics.latest_per_key(spark, small).count()


def test_lineage_laws(spark, small):
    rows = ingest.lineage_audit(spark, small).collect()
    assert all(r["n_lines"] == 1 + r["n_empty"] + r["n_rejected"] + r["n_accepted"] for r in rows)


def test_tenant_queries_match_reference(spark, odd):
    con = duck_for(odd)
    assert_same_rows(store_admin.tenant_hourly_stats(spark, odd), con.execute(tenants.TENANT_HOURLY_STATS_SQL).df())
    assert_same_rows(store_admin.tenant_subset_audit(spark, odd), con.execute(tenants.TENANT_SUBSET_AUDIT_SQL).df())


def test_tenant_daily_report_matches_reference(spark, small):
    expected = duck_for(small).execute(tenants.TENANT_DAILY_REPORT_SQL).df()
    assert_same_rows(store_admin.tenant_daily_report(spark, small), expected)


def test_feed_to_report_matches_reference(spark, small):
    sql = counts.HOURLY_REPORTS_SQL.format(table=f"({export_reports.FILE_INGEST_SQL})")
    assert_same_rows(topics.feed_to_report(spark, small), duck_for(small).execute(sql).df())


def test_hourly_stats_range_matches_reference(spark, small):
    sql = profiles.HOURLY_STATS_RANGE_SQL.format(first_day="2025-05-30", last_day="2025-06-16", sensor_type="BMP280")
    assert_same_rows(reports.hourly_stats_range(spark, small, "2025-05-30", "2025-06-16", "BMP280"), duck_for(small).execute(sql).df())
    assert reports.hourly_stats_range(spark, small, "2025-06-02", "2025-06-01").count() == 0


def test_table_reset_and_tiering_match_reference(spark, odd):
    con = duck_for(odd)
    assert_same_rows(
        store_admin.table_reset(spark, odd),
        con.execute(store_admin.TABLE_RESET_SQL.format(sensor_type="BME280", day="2025-06-01")).df(),
    )
    assert_same_rows(
        store_admin.tier_to_cold(spark, odd),
        con.execute(store_admin.TIER_TO_COLD_SQL.format(run_date="2025-06-15", hot_days=30)).df(),
    )
