"""Several consumers of one topic, each an application of its own if wanted.

Every topic partition is a stream with its own progress in a shared folder.
Consumers divide the partitions among them and all add to one stored table,
which needs no agreement between them.  When a consumer stops, any other can
take over its partitions: it continues from their progress, and the batch that
was under way adds its rows once.  Two consumers that run the same partition by
mistake are stopped by Spark, which finds the progress taken.

Run one of them with::

    spark-submit --packages ... consumers.py TOPIC TABLE WORK --consumer 0 --consumers 12
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.schema import DEFAULT_TOPIC_PARTITIONS
from sensorlake.session import build_session
from sensorlake.sources.store import ReadingStore
from sensorlake.streaming.ingest import start_topic_ingest

METRICS = "consumer string, topic_partition int, batch_id bigint, consumed bigint, rejected bigint, inserted bigint"


def partitions_of(consumer: int, consumers: int, partitions: int = DEFAULT_TOPIC_PARTITIONS) -> list[int]:
    """The topic partitions that belong to a consumer, numbered from 0."""
    return list(range(consumer, partitions, consumers))


def start_consumer(spark: SparkSession, topic: str, store: ReadingStore, work: str, name: str, partitions: list[int], **options) -> list[StreamingQuery]:
    """Start a consumer of some topic partitions.  ``work`` is shared by all
    consumers and keeps their progress, the undecodable messages and the
    counters; ``options`` go to the streams."""
    return [
        start_topic_ingest(
            spark,
            topic,
            store,
            checkpoint=f"{work}/progress/{p}",
            quarantine=f"{work}/quarantine/topic_partition={p}",
            metrics=f"{work}/metrics/consumer={name}/topic_partition={p}",
            partition=p,
            **options,
        )
        for p in partitions
    ]


def finish(queries: list[StreamingQuery]) -> None:
    """Wait for a consumer's streams.  If one fails, the others are stopped."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def consumer_counts(spark: SparkSession, work: str) -> DataFrame:
    """Messages that each consumer consumed, rejected and inserted."""
    counted = spark.read.schema(METRICS).parquet(f"{work}/metrics")
    return counted.groupBy("consumer").agg(*[F.sum(c).alias(c) for c in ("consumed", "rejected", "inserted")])


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Consume a share of the topic's partitions into the stored table.")
    parser.add_argument("topic")
    parser.add_argument("table", help="folder of the stored table")
    parser.add_argument("work", help="folder that all consumers share")
    parser.add_argument("--consumer", type=int, default=0)
    parser.add_argument("--consumers", type=int, default=1)
    parser.add_argument("--keep-running", action="store_true", help="wait for new messages instead of stopping at the end")
    given = parser.parse_args(arguments)
    spark = build_session(f"consumer {given.consumer}")
    store = ReadingStore(spark, "readings", given.table).create()
    mine = partitions_of(given.consumer, given.consumers)
    finish(start_consumer(spark, given.topic, store, given.work, str(given.consumer), mine, available_now=not given.keep_running))
    spark.stop()


if __name__ == "__main__":
    main()
