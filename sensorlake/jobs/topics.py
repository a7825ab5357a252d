"""Jobs over the message topic: decoding, quarantine, de-duplication, topic
reports, batch backfill and the streaming consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sensorlake.jobs.exports import publish_lines
from sensorlake.operators import clean, messages
from sensorlake.operators.dedup import latest_per_key as keep_latest
from sensorlake.plans import counts, topic_reports
from sensorlake.schema import ROW_KEY
from sensorlake.session import new_run_dir
from sensorlake.sources.store import ReadingStore
from sensorlake.sources.tables import export_lines, readings, table_path, topic_messages
from sensorlake.streaming import ingest as stream_ingest_io
from sensorlake.streaming import live_counts

REJECT_COLUMNS = ["seq", "key", "value", "ingested_at", "reason"]


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.decode_messages(topic_messages(spark, folder))


def decode_rejects(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Write undecodable messages to a quarantine table and return it."""
    path = quarantine or f"{new_run_dir(spark, 'decode_rejects')}/quarantine"
    obs = Observation("rejects")
    rejects = messages.decode_rejects(topic_messages(spark, folder)).observe(obs, F.count(F.lit(1)).alias("rejected"))
    rejects.write.mode("append").parquet(path)
    return spark.read.parquet(path).select("seq", "key", "value", "ingested_at", "reason")


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return keep_latest(messages.decode_messages(topic_messages(spark, folder)))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return topic_reports.duplicate_keys(messages.decode_messages(topic_messages(spark, folder)))


def touched_datasets(spark: SparkSession, folder: str) -> DataFrame:
    return topic_reports.touched_datasets(messages.decode_messages(topic_messages(spark, folder)))


def key_colocation(spark: SparkSession, folder: str) -> DataFrame:
    return topic_reports.key_colocation(topic_messages(spark, folder))


def throughput_windows(spark: SparkSession, folder: str, seconds: int = 10) -> DataFrame:
    """Rows inserted per interval, counted while the topic streams by."""
    root = new_run_dir(spark, "throughput_windows")
    query = live_counts.start_throughput(spark, topic_source(folder), f"{root}/counts", f"{root}/_checkpoint", seconds)
    query.awaitTermination()
    return live_counts.current_throughput(spark, f"{root}/counts", seconds)


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows as replayable messages, with their row key."""
    return messages.encode_messages(readings(spark, folder), keep=tuple(ROW_KEY))


def topic_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the table from ``readings`` plus the whole topic in one batch,
    reaching the state the streaming consumer reaches."""
    root = new_run_dir(spark, "topic_backfill")
    store = ReadingStore.fresh(spark, root)
    store.load_snapshot(readings(spark, folder))
    decoded = messages.decode_with_status(topic_messages(spark, folder)).persist()
    try:
        messages.rows_where(decoded, False, REJECT_COLUMNS).write.mode("append").parquet(f"{root}/quarantine")
        store.upsert(stream_ingest_io.accepted_rows(decoded), loaded=None)
    finally:
        decoded.unpersist()
    return store.rows()


def run_topic_stream(spark: SparkSession, topic: str, before: DataFrame, root: str, max_files_per_trigger=None):
    """Create a store from ``before`` and drain ``topic`` into it."""
    store = ReadingStore.fresh(spark, root)
    store.load_snapshot(before)
    query = stream_ingest_io.start_topic_ingest(
        spark,
        topic,
        store,
        checkpoint=f"{root}/_checkpoint",
        quarantine=f"{root}/quarantine",
        metrics=f"{root}/metrics",
        max_files_per_trigger=max_files_per_trigger,
    )
    query.awaitTermination()
    return store


def topic_source(folder: str) -> str:
    """Streaming source path of the folder's topic table.  A file source
    needs a folder or a pattern; the pattern matches the table whether it is
    one Parquet file or a folder of them."""
    return table_path(folder, "topic_messages") + "*"


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the topic as a stream into a table that starts as ``readings``."""
    root = new_run_dir(spark, "stream_ingest")
    store = run_topic_stream(spark, topic_source(folder), readings(spark, folder), root)
    return store.rows()


def feed_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole way of the feed: export lines are published to a topic, the
    topic streams into a table that starts as ``readings``, and the table's
    hourly reports are returned.  The run's folder keeps rejects and counters."""
    root = new_run_dir(spark, "feed_to_report")
    lines = export_lines(spark, folder)
    clean.reject_malformed(lines).write.parquet(f"{root}/rejected_lines")
    produced = publish_lines(lines, f"{root}/topic")
    spark.createDataFrame([produced]).write.json(f"{root}/produced")
    store = run_topic_stream(spark, f"{root}/topic", readings(spark, folder), root)
    return counts.hourly_reports(store.filed_rows())


def stream_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct keys per dataset hour, maintained by a streaming query."""
    root = new_run_dir(spark, "stream_hourly_counts")
    store = ReadingStore.fresh(spark, root)
    query = live_counts.start_hourly_counts(spark, topic_source(folder), store, f"{root}/counts", f"{root}/_checkpoint")
    query.awaitTermination()
    return live_counts.current_hourly_counts(spark, f"{root}/counts")


def ingest_counters(spark: SparkSession, folder: str) -> DataFrame:
    """One run of files to topic to table, with counters collected by the
    writes themselves: the producer's topic write counts lines by status, the
    consumer's quarantine write counts consumed and rejected messages, and
    the table write counts the rows it adds.  The keys are counted in the table."""
    root = new_run_dir(spark, "ingest_counters")
    produced = publish_lines(export_lines(spark, folder), f"{root}/topic")

    consumer = Observation("consumer")
    decoded = messages.decode_with_status(topic_messages(spark, folder)).persist()
    counted = decoded.observe(
        consumer,
        F.count(F.lit(1)).alias("messages_consumed"),
        F.count_if(F.col("reason").isNotNull()).alias("messages_rejected"),
    )
    messages.rows_where(counted, False, REJECT_COLUMNS).write.mode("append").parquet(f"{root}/quarantine")
    inserted = Observation("inserted")
    store = ReadingStore.fresh(spark, root)
    load = store.upsert(
        stream_ingest_io.accepted_rows(decoded),
        loaded=None,
        observe=lambda df: df.observe(inserted, F.count(F.lit(1)).alias("rows_inserted")),
    )
    decoded.unpersist()
    p, c = produced, consumer.get
    row = {
        "lines_read": p["lines_read"],
        "lines_empty": p["lines_empty"],
        "lines_rejected": p["lines_rejected"],
        "messages_produced": p["messages_produced"],
        "messages_consumed": c["messages_consumed"],
        "messages_rejected": c["messages_rejected"],
        "rows_inserted": inserted.get["rows_inserted"],
        "keys_stored": store.keys_won(load),
    }
    schema = ", ".join(f"{k} bigint" for k in row)
    result = spark.createDataFrame([tuple(row.values())], schema)
    result.write.mode("append").parquet(f"{root}/counters")
    return spark.read.parquet(f"{root}/counters")
