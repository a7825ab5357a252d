"""The keyed reading topic.

By default a topic is a Parquet folder of ``(seq, topic_partition, key,
value, ingested_at)`` rows, appended to by producers and read by batch or
streaming consumers.  ``format="kafka"`` writes and reads a Kafka topic with
the same columns through Spark's Kafka connector instead; that path needs
the connector on the classpath and is not exercised by the tests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.schema import TOPIC_SCHEMA


def publish(
    messages: DataFrame,
    topic: str,
    fmt: str = "parquet",
    kafka_options: dict[str, str] | None = None,
    before_write: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Append ``(key, value, seq, topic_partition)`` rows to a topic.

    Producing needs no shuffle: the ``topic_partition`` column already puts
    all of a key's messages in one partition, and every task appends its
    own rows sorted by (partition, seq), so each file holds ordered runs of
    partitions that readers can prune by their statistics.
    ``before_write`` (for example an observation of counters) runs on the
    rows in the same pass as the write.
    """
    if before_write is not None:
        messages = before_write(messages)
    rows = messages.select(
        "seq",
        "topic_partition",
        "key",
        "value",
        F.localtimestamp().alias("ingested_at"),
    )
    if fmt == "kafka":
        (
            # one task per topic partition keeps each sensor's messages in order
            rows.repartition("topic_partition")
            .sortWithinPartitions("topic_partition", "seq")
            .select("key", "value", F.col("topic_partition").alias("partition"))
            .write.format("kafka")
            .options(**(kafka_options or {}))
            .option("topic", topic)
            .save()
        )
        return
    rows.sortWithinPartitions("topic_partition", "seq").write.mode("append").parquet(topic)


def read_topic(spark: SparkSession, topic: str) -> DataFrame:
    """The whole topic as a batch DataFrame (explicit schema)."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(topic)


def read_topic_stream(
    spark: SparkSession,
    topic: str,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
    kafka_options: dict[str, str] | None = None,
) -> DataFrame:
    """The topic as an unbounded stream with the topic schema."""
    if fmt == "kafka":
        raw = (
            spark.readStream.format("kafka")
            .options(**(kafka_options or {}))
            .option("subscribe", topic)
            .load()
        )
        return raw.select(
            F.col("offset").alias("seq"),
            F.col("partition").alias("topic_partition"),
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            F.col("timestamp").cast("timestamp_ntz").alias("ingested_at"),
        )
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(topic)
