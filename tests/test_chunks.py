"""Chunking, positions and day splits of export lines."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sensorlake.jobs import exports
from sensorlake.operators.chunks import assign_chunks, chunk_size, with_positions
from sensorlake.operators.clean import data_lines
from sensorlake.plans import export_reports
from sensorlake.schema import HEADER
from sensorlake.sources.tables import export_lines, partitions_for, spread_for_parsing

from reference_tables import assert_same_rows, duck_for


def _numbers(spark, n):
    return spark.range(n).select(F.col("id").alias("line_id"), F.col("id").cast("string").alias("line"))


@pytest.mark.parametrize("n,k,sizes", [(10, 4, [3, 3, 3, 1]), (5, 4, [2, 2, 1]), (3, 5, [1, 1, 1]), (7, 1, [7])])
def test_chunk_sizes(spark, n, k, sizes):
    chunks = assign_chunks(_numbers(spark, n), k).groupBy("chunk_id").count().orderBy("chunk_id").collect()
    assert [r["count"] for r in chunks] == sizes


def test_zero_chunks_is_an_error():
    with pytest.raises(ValueError):
        chunk_size(10, 0)


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_positions_do_not_depend_on_partitioning(spark, small, parts):
    lines = data_lines(export_lines(spark, small)).repartition(parts)
    got = [r["line_id"] for r in with_positions(lines, n_partitions=parts).orderBy("position").collect()]
    assert got == sorted(got) and len(got) == lines.count()


def test_split_chunks_matches_reference_and_files_restore_lines(spark, odd):
    out = tempfile.mkdtemp(prefix="sensorlake-chunks-")
    rows = exports.split_chunks(spark, odd, n_chunks=5, output=out)
    assert_same_rows(rows, duck_for(odd).execute(export_reports.SPLIT_CHUNKS_SQL.format(n_chunks=5)).df())
    restored = []
    for chunk in range(5):
        for path in sorted(glob.glob(f"{out}/files/chunk_id={chunk}/part-*")):
            with open(path, encoding="utf-8") as fh:
                text = fh.read().split("\n")
            assert text[0] == HEADER
            restored.extend(text[1:-1] if text[-1] == "" else text[1:])
    expected = [r["line"] for r in rows.orderBy("position").collect()]
    assert restored == expected


def test_split_by_day_and_extract_day(spark, odd):
    con = duck_for(odd)
    assert_same_rows(exports.split_by_day(spark, odd), con.execute(export_reports.SPLIT_BY_DAY_SQL).df())
    assert_same_rows(
        exports.extract_day(spark, odd, day="2025-06-03"),
        con.execute(export_reports.EXTRACT_DAY_SQL.format(day="2025-06-03")).df(),
    )
    with pytest.raises(ValueError):
        exports.extract_day(spark, odd, day="1999-01-01")


def test_fewer_chunks_leave_none_of_the_old_ones(spark, small):
    out = tempfile.mkdtemp(prefix="sensorlake-chunks-")
    exports.split_chunks(spark, small, n_chunks=6, output=out)
    exports.split_chunks(spark, small, n_chunks=2, output=out)
    lines = exports.split_chunks(spark, small, n_chunks=2).count()
    assert sum(exports.read_chunk(spark, out, c).count() for c in range(6)) == lines
    assert {os.path.basename(d) for d in glob.glob(f"{out}/files/chunk_id=*")} == {"chunk_id=0", "chunk_id=1"}
    with pytest.raises(ValueError):
        exports.chunk_publish(spark, small, n_chunks=6, chunk=4, chunks=out)


def test_shuffles_follow_the_size_of_the_input(spark, small, monkeypatch):
    lines = export_lines(spark, small)
    assert partitions_for(lines) == spark.sparkContext.defaultParallelism
    monkeypatch.setattr("sensorlake.sources.tables.PARTITION_BYTES", 2000)
    assert partitions_for(lines) == with_positions(lines).rdd.getNumPartitions() > 20


def test_all_tasks_parse_a_file_of_one_row_group(spark):
    path = tempfile.mkdtemp(prefix="sensorlake-rows-")
    spark.range(40000).coalesce(1).write.mode("append").parquet(path)
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        rows = spark.read.parquet(path)
        assert rows.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism
        shares = spread_for_parsing(rows).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert sum(r["count"] for r in shares) == 40000
    assert max(r["count"] for r in shares) < 1.5 * 40000 / spark.sparkContext.defaultParallelism


def test_parsing_tasks_do_not_grow_with_the_input(spark):
    path = tempfile.mkdtemp(prefix="sensorlake-rows-")
    # Made-up texts that do not compress: 48 MB.
    spark.range(750000).select(F.sha2(F.col("id").cast("string"), 256).alias("text")).coalesce(1).write.mode("append").parquet(path)
    rows = spark.read.parquet(path)
    half = spread_for_parsing(rows).groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    twice = spark.read.parquet(path, path)
    whole = spread_for_parsing(twice).groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert half < 0.8 * 750000 / spark.sparkContext.defaultParallelism
    assert whole < 1.2 * half


def test_more_lines_are_published_by_more_tasks(spark, small, monkeypatch):
    monkeypatch.setattr("sensorlake.sources.tables.PARSED_BYTES", 2000, raising=False)
    topic = f"{tempfile.mkdtemp(prefix='sensorlake-topic-')}/topic"
    produced = exports.publish_lines(export_lines(spark, small), topic)
    published = spark.read.parquet(topic)
    assert published.count() == produced["messages_produced"]
    assert len(published.inputFiles()) > 20


def test_partition_by_sensor_colocates(spark, small):
    parts = exports.partition_by_sensor(spark, small, n_partitions=5)
    assert parts.groupBy("sensor_id").agg(F.count_distinct("partition").alias("n")).where("n > 1").count() == 0
    assert parts.count() == exports.typed_measurements(spark, small).count()


def test_chunk_publish_covers_file_to_topic(spark, small):
    whole = exports.file_to_topic(spark, small).select("seq", "key", "topic_partition")
    parts = None
    for c in range(3):
        part = exports.chunk_publish(spark, small, n_chunks=3, chunk=c).select("seq", "key", "topic_partition")
        parts = part if parts is None else parts.unionByName(part)
    assert parts.count() == whole.count() == parts.select("seq").distinct().count()
    assert parts.exceptAll(whole).count() == 0
    with pytest.raises(ValueError):
        exports.chunk_publish(spark, small, n_chunks=3, chunk=7)
    assert exports.chunk_publish(spark, small, n_chunks=3, chunk=None, fallback=True).count() == whole.count()
