"""Live reports kept up to date while the topic streams in.

Each batch appends what it changed to a log of its own, from which the present
report is read.  Logs have a fixed schema, so a topic without a single
accepted message gives an empty report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators.messages import decode_with_status, rows_where
from sensorlake.plans.topic_reports import rows_per_interval, throughput_windows
from sensorlake.sources.store import ReadingStore
from sensorlake.sources.tables import spread_for_parsing
from sensorlake.sources.topic import read_topic_stream
from sensorlake.streaming.ingest import accepted_rows, batch_name, write_batch_table

HOURLY_LOG = "type_key string, day string, hour int, n_records bigint, batch_id bigint"
INTERVAL_LOG = "window_start timestamp_ntz, n_rows bigint, batch_id bigint"


def open_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The log at ``path``, made if there is none."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy("batch_id").parquet(path)
    return spark.read.schema(schema).parquet(path)


def start_hourly_counts(
    spark: SparkSession,
    topic: str,
    store: ReadingStore,
    changelog: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Distinct row keys per (type_key, day, hour), updated every batch.

    A batch adds its rows to ``store`` and then counts the datasets that it
    touched, there and nowhere else.  The stream itself remembers no key, so
    what it holds does not grow with the table; late and redelivered readings
    count once, and a batch that runs again gives the same counts.
    """
    open_log(spark, changelog, HOURLY_LOG)

    def count(batch: DataFrame, batch_id: int) -> None:
        load = store.upsert(accepted_rows(decode_with_status(spread_for_parsing(batch))), loaded=None, name=batch_name(checkpoint, batch_id))
        touched = store.read(folders=store.folders_of(load))
        counts = touched.groupBy("type_key", "day", "hour").agg(F.count(F.lit(1)).alias("n_records"))
        write_batch_table(counts, changelog, batch_id)

    stream = read_topic_stream(spark, topic, max_files_per_trigger)
    return stream.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def current_hourly_counts(spark: SparkSession, changelog: str) -> DataFrame:
    """The latest count of every (type_key, day, hour) in the changelog."""
    log = open_log(spark, changelog, HOURLY_LOG)
    return log.groupBy("type_key", "day", "hour").agg(F.max_by("n_records", "batch_id").alias("n_records"))


def start_throughput(
    spark: SparkSession,
    topic: str,
    changelog: str,
    checkpoint: str,
    seconds: int = 10,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Accepted messages per ingest interval.  Each batch appends the
    intervals that it changed to ``changelog``, keyed by batch.  There is no
    watermark: late messages are added to their interval, and the latest
    interval is written like any other.  The state is one number for each
    interval, however many messages it holds."""
    open_log(spark, changelog, INTERVAL_LOG)
    accepted = rows_where(decode_with_status(read_topic_stream(spark, topic, max_files_per_trigger)), True, ["ingested_at"])
    return (
        rows_per_interval(accepted, seconds)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch_table(df, changelog, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_throughput(spark: SparkSession, changelog: str, seconds: int = 10) -> DataFrame:
    """The throughput of all intervals so far, with running totals."""
    log = open_log(spark, changelog, INTERVAL_LOG)
    return throughput_windows(log.groupBy("window_start").agg(F.max_by("n_rows", "batch_id").alias("n_rows")), seconds)
