"""Streaming ingestion into the stored reading table.

Each micro-batch only adds its own rows to the table, under a name made from
the stream's checkpoint and the batch's number, so a batch that runs again adds
nothing.  Spark commits the batch's offsets to the checkpoint only after that.
Progress (offsets, or the list of files already read) lives in the checkpoint
folder beside the table, which lets a restarted query, or another application,
continue where it stopped.  No watermark is set: late readings are always
applied.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.parse import micros_of
from sensorlake.operators import clean
from sensorlake.operators.messages import decode_with_status, rows_where
from sensorlake.schema import EXPORT_LINES_SCHEMA, READING_COLUMNS
from sensorlake.sources.export_files import number_lines, text_lines
from sensorlake.sources.store import BY_POSITION, ReadingStore
from sensorlake.sources.tables import spread_for_parsing
from sensorlake.sources.topic import read_topic_stream


def with_batch_time(stream: DataFrame) -> DataFrame:
    """In a stream the current time is the batch's own, also when it is run
    again."""
    return stream.withColumn("batch_time", F.current_timestamp())


def batch_time(batch: DataFrame) -> int | None:
    """The batch's time in microseconds; None for a batch without rows."""
    return batch.select(F.max(F.unix_micros("batch_time"))).first()[0]


def write_batch_table(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch_id``, replacing that batch's
    rows only, so a replayed batch does not duplicate them."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def batch_name(checkpoint: str, batch_id: int) -> str:
    """A name for a stream's batch that is the same whenever it runs."""
    return f"{uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex}-{batch_id}"


def accepted_rows(decoded: DataFrame) -> DataFrame:
    """Decoded messages as rows for the table.  The time a message arrived
    orders it among loads of other kinds, its position among messages."""
    rows = rows_where(decoded, True, [*READING_COLUMNS, "seq", "ingested_at"])
    arrived = F.coalesce(micros_of(F.col("ingested_at")), F.lit(BY_POSITION))
    return rows.withColumn("loaded", arrived.cast("bigint")).drop("ingested_at")


def ingest_messages(store: ReadingStore, messages: DataFrame, quarantine: str, metrics: str, name: str, batch_id: int) -> dict:
    """Decode one batch of messages, quarantine the undecodable ones with
    their reason and add the rest as the load ``name``.  Returns the batch's
    counters."""
    decoded = decode_with_status(spread_for_parsing(messages)).persist()
    try:
        obs = Observation(f"messages_{name}")
        counted = decoded.observe(
            obs,
            F.count(F.lit(1)).alias("consumed"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        )
        rejects = rows_where(counted, False, ["seq", "key", "value", "ingested_at", "reason"])
        write_batch_table(rejects, quarantine, batch_id)
        store.upsert(accepted_rows(decoded), loaded=None, name=name)
        counts = obs.get
        report = {
            "consumed": counts["consumed"],
            "rejected": counts["rejected"],
            "inserted": counts["consumed"] - counts["rejected"],
        }
        spark = messages.sparkSession
        row = spark.createDataFrame([report]).withColumn("batch_time", F.localtimestamp())
        write_batch_table(row, metrics, batch_id)
        return report
    finally:
        decoded.unpersist()


def start_topic_ingest(
    spark: SparkSession,
    topic: str,
    store: ReadingStore,
    checkpoint: str,
    quarantine: str,
    metrics: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str = "10 seconds",
    fmt: str = "parquet",
    kafka_options: dict[str, str] | None = None,
    partition: int | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Stream the topic, or one of its partitions, into the store.
    ``available_now`` drains what is there and stops; otherwise a micro-batch
    runs every ``processing_time``, which is also the interval of the
    consumed/rejected/inserted counters.  The table is compacted after every
    ``compact_every`` batches, if given; that can also be left to a job of its
    own."""
    stream = read_topic_stream(spark, topic, max_files_per_trigger, fmt, kafka_options)
    if partition is not None:
        stream = stream.where(F.col("topic_partition") == partition)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        ingest_messages(store, batch, quarantine, metrics, batch_name(checkpoint, batch_id), batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            store.compact()

    writer = stream.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_file_batch(store: ReadingStore, lines: DataFrame, quarantine: str, name: str, batch_id: int) -> None:
    """One micro-batch of export lines (whole files): quarantine rejects and
    add accepted lines with their line id as arrival position."""
    lines = spread_for_parsing(lines).persist()
    try:
        write_batch_table(clean.reject_malformed(lines), quarantine, batch_id)
        typed = clean.typed_measurements(lines).withColumnRenamed("line_id", "seq")
        store.upsert(typed, name=name)
    finally:
        lines.unpersist()


def ingest_text_batch(store: ReadingStore, lines: DataFrame, quarantine: str, name: str, batch_id: int) -> None:
    """One micro-batch of text files.  Its lines are numbered among
    themselves, so later batches count as later loads."""
    loaded = batch_time(lines)
    numbered = number_lines(lines)
    write_batch_table(clean.reject_malformed(numbered), quarantine, batch_id)
    typed = clean.typed_measurements(numbered).withColumnRenamed("line_id", "seq")
    store.upsert(typed, BY_POSITION if loaded is None else loaded, name)


def start_file_ingest(
    spark: SparkSession,
    landing: str,
    store: ReadingStore,
    checkpoint: str,
    quarantine: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Stream export files as they land in ``landing`` into the store: text
    files (``fmt="text"``), or Parquet files of export lines.  The checkpoint keeps
    the list of files already loaded, so a restart skips them."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "text":
        stream, ingest_batch = text_lines(reader, landing), ingest_text_batch
    else:
        stream, ingest_batch = reader.schema(EXPORT_LINES_SCHEMA).parquet(landing), ingest_file_batch
    writer = (
        with_batch_time(stream)
        .writeStream.foreachBatch(lambda df, batch_id: ingest_batch(store, df, quarantine, batch_name(checkpoint, batch_id), batch_id))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
