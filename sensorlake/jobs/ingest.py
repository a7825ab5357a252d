"""Loading export lines into the stored reading table, with quarantine,
lineage and load summaries."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import clean
from sensorlake.plans import export_reports
from sensorlake.session import new_run_dir
from sensorlake.sources.export_files import read_export_files
from sensorlake.sources.store import BY_POSITION, ReadingStore, load_time
from sensorlake.sources.tables import export_lines, readings


def load_lines(store: ReadingStore, lines: DataFrame, quarantine: str, loaded: int = BY_POSITION) -> dict:
    """Quarantine rejected lines and add the accepted ones (seq = line id).

    The lines are read, spread and classified once and kept for both writes.
    Returns how many lines had each status, counted while the quarantine is
    written, and the load's name.
    """
    line_obs = Observation("lines")
    status = clean.line_status(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counted = status.observe(
            line_obs,
            F.count(F.lit(1)).alias("lines_read"),
            F.count_if(F.col("status") == "empty").alias("lines_empty"),
            F.count_if(F.col("status") == "rejected").alias("lines_rejected"),
            F.count_if(F.col("status") == "accepted").alias("lines_accepted"),
        )
        clean.reject_malformed(counted.drop("status")).write.mode("append").parquet(quarantine)
        typed = clean.typed_measurements(status.drop("status")).withColumnRenamed("line_id", "seq")
        load = store.upsert(typed, loaded)
        return {**line_obs.get, "load": load}
    finally:
        status.unpersist()


def load_files(store: ReadingStore, path: str, quarantine: str, loaded: int | None = None) -> dict:
    """Load a folder of semicolon-separated text files.  Later files outrank
    earlier ones by name, and the whole load outranks what is stored.  To run
    a load again, pass the time ``loaded`` of its first run."""
    loaded = load_time() if loaded is None else loaded
    return load_lines(store, read_export_files(store.spark, path), quarantine, loaded)


def file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load all export lines into a table that starts as ``readings``."""
    root = new_run_dir(spark, "file_ingest")
    store = ReadingStore.fresh(spark, root)
    store.load_snapshot(readings(spark, folder))
    report = load_lines(store, export_lines(spark, folder), f"{root}/quarantine")
    spark.createDataFrame([report]).write.mode("append").json(f"{root}/load_report")
    return store.rows()


def upsert_summary(spark: SparkSession, folder: str) -> DataFrame:
    return export_reports.upsert_summary(
        readings(spark, folder), clean.typed_measurements(export_lines(spark, folder))
    )


def lineage_audit(spark: SparkSession, folder: str, lineage: str | None = None) -> DataFrame:
    """Append one lineage record per source file, stamped with the run, and
    return this run's records."""
    path = lineage or f"{new_run_dir(spark, 'lineage_audit')}/lineage"
    run_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    counts = export_reports.lineage_counts(export_lines(spark, folder))
    (
        counts.withColumn("run_id", F.lit(run_id))
        .withColumn("run_time", F.localtimestamp())
        .write.mode("append")
        .parquet(path)
    )
    return spark.read.parquet(path).where(F.col("run_id") == run_id).drop("run_id", "run_time")
