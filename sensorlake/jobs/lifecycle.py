"""The stored table over time: consumers in parallel, compaction, loads into
days that are already cold, and where every reading came from."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.codec import encode_key
from sensorlake.functions.parse import is_calendar_date
from sensorlake.jobs.exports import publish_lines
from sensorlake.jobs.store_admin import days_ago
from sensorlake.jobs.topics import run_topic_stream, topic_source
from sensorlake.operators import clean
from sensorlake.operators.messages import DECODE_MESSAGES_SQL, topic_partition_of
from sensorlake.plans.export_reports import FILE_INGEST_SQL
from sensorlake.schema import DEFAULT_TOPIC_PARTITIONS, READING_COLUMNS, ROW_KEY
from sensorlake.session import new_run_dir
from sensorlake.sources.store import FIRST, ReadingStore, load_time
from sensorlake.sources.tables import export_lines, readings
from sensorlake.streaming.consumers import finish, partitions_of, start_consumer


def parallel_ingest(spark: SparkSession, folder: str, consumers: int = 12) -> DataFrame:
    """Consume the topic with several consumers at once into a table that
    starts as ``readings``."""
    root = new_run_dir(spark, "parallel_ingest")
    store = ReadingStore.fresh(spark, root)
    store.load_snapshot(readings(spark, folder))
    shares = [start_consumer(spark, topic_source(folder), store, root, str(c), partitions_of(c, consumers)) for c in range(consumers)]
    finish([query for share in shares for query in share])
    return store.rows()


def table_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into a table that starts as ``readings``, compact it,
    and count for each dataset what went in and what is left."""
    store = run_topic_stream(spark, topic_source(folder), readings(spark, folder), new_run_dir(spark, "table_compaction"))
    before = store.version()
    store.compact()
    kinds = {"n_stored": store.versions(before).where(F.col("loaded") == FIRST), "n_changes": store.changes(before), "n_records": store.read()}
    datasets = [rows.groupBy("type_key", "day").agg(F.count("*").alias("n"), F.lit(kind).alias("kind")) for kind, rows in kinds.items()]
    counts = reduce(DataFrame.unionByName, datasets).groupBy("type_key", "day")
    totals = counts.agg(*[F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).alias(kind) for kind in kinds])
    return totals.withColumn("n_replaced", F.col("n_stored") + F.col("n_changes") - F.col("n_records"))


def load_tiered(hot: ReadingStore, cold: ReadingStore, lines: DataFrame, quarantine: str, oldest_hot_day: str) -> dict:
    """Load export lines into a table whose days before ``oldest_hot_day`` lie
    in cold storage.

    Hot readings are replaced by their latest line.  In cold storage a stored
    reading stays as it is, and only missing ones are added: there, earlier
    loads outrank later ones.  Returns how many lines were read, rejected,
    stored, and refused because their reading is cold.
    """
    counts = Observation("lines")
    status = clean.line_status(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counted = status.observe(
            counts,
            F.count("*").alias("lines_read"),
            F.count_if(F.col("status") == "rejected").alias("lines_rejected"),
            F.count_if(F.col("status") == "accepted").alias("accepted"),
        )
        clean.reject_malformed(counted.drop("status")).write.mode("append").parquet(quarantine)
        typed = clean.typed_measurements(status.drop("status")).withColumnRenamed("line_id", "seq")
        is_cold = is_cold_day(oldest_hot_day)
        hot.upsert(typed.where(~is_cold))
        refused = cold.outcome(cold.upsert(typed.where(is_cold), -load_time()))["rows_lost"]
    finally:
        status.unpersist()
    found = counts.get
    return {"lines_read": found["lines_read"], "lines_rejected": found["lines_rejected"], "lines_stored": found["accepted"] - refused, "lines_refused": refused}


def is_cold_day(oldest_hot_day: str):
    return F.coalesce(is_calendar_date(F.col("day")) & (F.col("day") < oldest_hot_day), F.lit(False))


def tiered_ingest(spark: SparkSession, folder: str, run_date: str = "2025-07-08", hot_days: int = 30) -> DataFrame:
    """Load all export lines into ``readings`` with its older days in cold
    storage, and return both storages."""
    root, oldest = new_run_dir(spark, "tiered_ingest"), days_ago(run_date, hot_days)
    tiers = {name: ReadingStore.fresh(spark, f"{root}/{name}", name) for name in ("hot", "cold")}
    before = readings(spark, folder)
    tiers["hot"].load_snapshot(before.where(~is_cold_day(oldest)))
    tiers["cold"].load_snapshot(before.where(is_cold_day(oldest)))
    report = load_tiered(tiers["hot"], tiers["cold"], export_lines(spark, folder), f"{root}/quarantine", oldest)
    spark.createDataFrame([report]).write.json(f"{root}/load_report")
    hot, cold = (store.rows().select(F.lit(name).alias("tier"), *READING_COLUMNS) for name, store in tiers.items())
    return hot.unionByName(cold)


def lineage(store: ReadingStore, lines: DataFrame, n_partitions: int = DEFAULT_TOPIC_PARTITIONS) -> DataFrame:
    """The line behind each stored reading, how many lines told of it, and
    whether the table had it before.  ``store`` holds lines that came through
    the topic and is not compacted since."""
    of_line = F.col("loaded") > FIRST
    line_id = F.max_by(F.when(of_line, F.col("seq")), F.struct("loaded", "seq"))
    keys = store.versions().groupBy(*ROW_KEY).agg(line_id.alias("line_id"), F.count_if(of_line).alias("n_lines"), F.bool_or(~of_line).alias("was_stored"))
    partition = F.when(F.col("n_lines") > 0, topic_partition_of(encode_key(F.col("sensor_id")), n_partitions))
    named = lines.select(F.col("line_id").alias("named"), "file_name", "line_no")
    # Readings without a line have no line_id.  The second condition changes no
    # match, but deals them out by their key; else one task would get them all.
    dealt_by = F.coalesce("line_id", F.xxhash64(*ROW_KEY))
    same_line = (F.col("line_id") == F.col("named")) & (dealt_by == F.col("named"))
    return keys.join(named, same_line, "left").select(*ROW_KEY, "line_id", "file_name", "line_no", partition.alias("topic_partition"), "n_lines", "was_stored")


def reading_lineage(spark: SparkSession, folder: str, n_partitions: int = DEFAULT_TOPIC_PARTITIONS, output: str | None = None) -> DataFrame:
    """Publish the export lines, consume them into a table that starts as
    ``readings``, and write the lineage of every reading beside it, stamped
    with the time of the load."""
    root = new_run_dir(spark, "reading_lineage")
    lines = export_lines(spark, folder)
    clean.reject_malformed(lines).write.parquet(f"{root}/rejected_lines")
    publish_lines(lines, f"{root}/topic", n_partitions)
    store = run_topic_stream(spark, f"{root}/topic", readings(spark, folder), root)
    path, loaded = output or f"{root}/lineage", load_time()
    lineage(store, lines, n_partitions).withColumn("loaded", F.lit(loaded)).write.mode("append").partitionBy("loaded").parquet(path)
    return spark.read.parquet(path).where(F.col("loaded") == loaded).drop("loaded")


_KEYS = ", ".join(ROW_KEY)
_COLUMNS = ", ".join(READING_COLUMNS)

# DuckDB reference SQL.
TABLE_COMPACTION_SQL = f"""
WITH d AS ({DECODE_MESSAGES_SQL}),
s AS (SELECT DISTINCT {_KEYS} FROM readings),
k AS (SELECT {_KEYS} FROM s UNION SELECT {_KEYS} FROM d),
n AS (SELECT type_key, day, count(*) AS n FROM k GROUP BY ALL)
SELECT type_key, day, coalesce(a.n, 0)::BIGINT AS n_stored, coalesce(b.n, 0)::BIGINT AS n_changes, n.n::BIGINT AS n_records,
       (coalesce(a.n, 0) + coalesce(b.n, 0) - n.n)::BIGINT AS n_replaced
FROM n LEFT JOIN (SELECT type_key, day, count(*) AS n FROM s GROUP BY ALL) a USING (type_key, day)
LEFT JOIN (SELECT type_key, day, count(*) AS n FROM d GROUP BY ALL) b USING (type_key, day)
"""

_TYPED = clean.TYPED_MEASUREMENTS_SQL.replace("{", "{{").replace("}", "}}")

# DuckDB reference SQL; its parameters are filled in by ``format``.
TIERED_INGEST_SQL = f"""
WITH t AS ({_TYPED}),
both_sides AS (
  SELECT {_COLUMNS}, line_id, false AS stored FROM t
  UNION ALL SELECT DISTINCT {_COLUMNS}, 0, true FROM readings),
tiered AS (
  SELECT *, CASE WHEN regexp_full_match(day, '[0-9]{{{{4}}}}-[0-9]{{{{2}}}}-[0-9]{{{{2}}}}') AND try_strptime(day, '%Y-%m-%d') IS NOT NULL
                  AND day < strftime(DATE '{{run_date}}' - INTERVAL {{hot_days}} DAY, '%Y-%m-%d') THEN 'cold' ELSE 'hot' END AS tier
  FROM both_sides)
SELECT tier, {_COLUMNS} FROM tiered
QUALIFY row_number() OVER (PARTITION BY {_KEYS} ORDER BY (tier = 'cold' AND stored) DESC, stored, line_id DESC) = 1
"""

# DuckDB reference SQL, without the topic partition, which any hash may choose.
READING_LINEAGE_SQL = f"""
WITH t AS ({clean.TYPED_MEASUREMENTS_SQL}),
l AS (SELECT {_KEYS}, max(line_id) AS line_id, count(*) AS n_lines FROM t GROUP BY ALL),
k AS (SELECT {_KEYS} FROM ({FILE_INGEST_SQL})),
r AS (SELECT DISTINCT {_KEYS}, true AS was_stored FROM readings)
SELECT {_KEYS}, line_id, file_name, line_no, coalesce(n_lines, 0)::BIGINT AS n_lines, coalesce(was_stored, false) AS was_stored
FROM k LEFT JOIN l USING ({_KEYS}) LEFT JOIN r USING ({_KEYS}) LEFT JOIN export_lines USING (line_id)
"""
