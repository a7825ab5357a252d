"""Jobs over the export files: scanning, quarantine, typing, day and chunk
splits, co-location and publishing to the topic."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.parse import is_calendar_date
from sensorlake.operators import clean, messages
from sensorlake.operators.chunks import assign_chunks, raw_day
from sensorlake.plans import export_reports
from sensorlake.schema import DEFAULT_TOPIC_PARTITIONS
from sensorlake.session import new_run_dir
from sensorlake.sources import topic as topic_io
from sensorlake.sources.export_files import write_semicolon_files
from sensorlake.sources.folders import Folders
from sensorlake.sources.tables import export_lines, partitions_for


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    return clean.csv_scan(export_lines(spark, folder))


def typed_measurements(spark: SparkSession, folder: str) -> DataFrame:
    return clean.typed_measurements(export_lines(spark, folder))


def reject_malformed(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Write the rejected lines to a quarantine table and return it."""
    path = quarantine or f"{new_run_dir(spark, 'reject_malformed')}/quarantine"
    clean.reject_malformed(export_lines(spark, folder)).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def late_lines(spark: SparkSession, folder: str) -> DataFrame:
    return export_reports.late_lines(clean.typed_measurements(export_lines(spark, folder)))


def _ordered(df: DataFrame, *cols: str) -> DataFrame:
    return df.repartitionByRange(*cols).sortWithinPartitions(*cols)


def extract_day(spark: SparkSession, folder: str, day: str = "2025-06-01", output: str | None = None) -> DataFrame:
    """Raw lines of one day (by their own timestamp) written as a ';' file
    with the header first.  Fails, writing nothing, when no line matches."""
    data = clean.data_lines(export_lines(spark, folder))
    kept = data.where(raw_day(F.col("line")) == F.lit(day)).select("line_id", "line")
    if kept.isEmpty():
        raise ValueError(f"no line has the day {day}")
    path = output or f"{new_run_dir(spark, 'extract_day')}/{day}"
    ordered = _ordered(kept, "line_id")
    write_semicolon_files(ordered, path)
    return kept.orderBy("line_id")


def split_by_day(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every data line with at least 6 fields, written into one folder per
    day.  Days that are not a date share the folder ``other``; the returned
    rows keep their exact text.

    Lines are range-partitioned by (day, line id), so each day's lines are
    spread over tasks in order and a day holding most lines is not one task.
    """
    data = clean.data_lines(export_lines(spark, folder))
    placed = data.select("line_id", raw_day(F.col("line")).alias("day"), "line").where(F.col("day").isNotNull())
    path = output or f"{new_run_dir(spark, 'split_by_day')}/days"
    folder = F.when(is_calendar_date(F.col("day")), F.col("day")).otherwise(F.lit("other"))
    filed = placed.select("line_id", "line", folder.alias("day"))
    write_semicolon_files(_ordered(filed, "day", "line_id"), path, partition_by=["day"])
    return placed


def write_chunks(spark: SparkSession, lines: DataFrame, n_chunks: int, output: str) -> DataFrame:
    """Assign chunks and write them twice: as header-first ';' files for
    external producers (``files``), and as a Parquet chunk table with line ids
    that the Spark producer reads one chunk of (``table``).

    Both appear only when they are complete.  The chunks of an earlier run
    then make way and are kept in a ``_replaced`` folder, which Spark and other
    readers of such folders pass over; whoever looks after the storage may
    delete it."""
    chunked = assign_chunks(clean.data_lines(lines), n_chunks)
    rows = chunked.select("line_id", "file_name", "line_no", "line", "position", "chunk_id")
    ordered = rows.repartitionByRange(partitions_for(lines), "position").sortWithinPartitions("position")
    run, folders = uuid.uuid4().hex, Folders(spark, output)
    staged = f"{output}/_staged/{run}"
    write_semicolon_files(ordered, f"{staged}/files", partition_by=["chunk_id"])
    ordered.write.partitionBy("chunk_id").parquet(f"{staged}/table")
    for kind in ("files", "table"):
        folders.move_away(f"{output}/{kind}", f"{output}/_replaced/{run}/{kind}")
        if not folders.move(f"{staged}/{kind}", f"{output}/{kind}"):
            raise RuntimeError(f"another run has just written {output}/{kind}")
    return rows


def read_chunk(spark: SparkSession, chunks: str, chunk: int) -> DataFrame:
    """The lines of one chunk; only its folder is read."""
    return spark.read.parquet(f"{chunks}/table").where(F.col("chunk_id") == chunk).select("line_id", "file_name", "line_no", "line")


def split_chunks(spark: SparkSession, folder: str, n_chunks: int = 12, output: str | None = None) -> DataFrame:
    path = output or new_run_dir(spark, "split_chunks")
    rows = write_chunks(spark, export_lines(spark, folder), n_chunks, path)
    return rows.select("line_id", "chunk_id", "position", "line")


def partition_by_sensor(spark: SparkSession, folder: str, n_partitions: int = DEFAULT_TOPIC_PARTITIONS) -> DataFrame:
    return messages.partition_by_sensor(clean.typed_measurements(export_lines(spark, folder)), n_partitions)


def publish_lines(
    lines: DataFrame,
    topic: str,
    n_partitions: int = DEFAULT_TOPIC_PARTITIONS,
    fmt: str = "parquet",
    kafka_options: dict[str, str] | None = None,
) -> dict:
    """Type and publish lines as keyed messages; counters are collected
    while the topic is written, not in a second pass."""
    obs = Observation("producer")

    def count_and_keep(rows: DataFrame) -> DataFrame:
        return rows.observe(
            obs,
            F.count(F.lit(1)).alias("lines_read"),
            F.count_if(F.col("status") == "empty").alias("lines_empty"),
            F.count_if(F.col("status") == "rejected").alias("lines_rejected"),
            F.count_if(F.col("status") == "accepted").alias("messages_produced"),
        ).where(F.col("status") == "accepted")

    topic_io.publish(
        messages.line_messages(lines, n_partitions), topic, fmt=fmt, kafka_options=kafka_options, before_write=count_and_keep
    )
    return obs.get


def file_to_topic(
    spark: SparkSession, folder: str, n_partitions: int = DEFAULT_TOPIC_PARTITIONS, topic: str | None = None
) -> DataFrame:
    """Publish every accepted line to a topic and return the topic's rows."""
    path = topic or f"{new_run_dir(spark, 'file_to_topic')}/topic"
    publish_lines(export_lines(spark, folder), path, n_partitions)
    return topic_io.read_topic(spark, path).select("key", "value", "seq", "topic_partition")


def chunk_publish(
    spark: SparkSession,
    folder: str,
    n_chunks: int = 12,
    chunk: int | None = 0,
    fallback: bool = False,
    chunks: str | None = None,
    topic: str | None = None,
    n_partitions: int = DEFAULT_TOPIC_PARTITIONS,
) -> DataFrame:
    """One producer's share: publish the lines of chunk ``chunk`` of
    ``n_chunks``, reading only that chunk's folder.  An unset, invalid or
    unwritten chunk fails unless ``fallback`` publishes the whole input."""
    root = new_run_dir(spark, "chunk_publish")
    chunk_root = chunks or f"{root}/chunks"
    if chunks is None:
        write_chunks(spark, export_lines(spark, folder), n_chunks, chunk_root)
    path = topic or f"{root}/topic"
    valid = isinstance(chunk, int) and not isinstance(chunk, bool) and 0 <= chunk < n_chunks
    lines = None
    if valid:
        lines = read_chunk(spark, chunk_root, chunk)
        if lines.isEmpty():
            lines = None
    if lines is None:
        if not fallback:
            raise ValueError(f"chunk {chunk!r} of {n_chunks} is not written")
        lines = export_lines(spark, folder)
    publish_lines(lines, path, n_partitions)
    return topic_io.read_topic(spark, path).select("key", "value", "seq", "topic_partition")
