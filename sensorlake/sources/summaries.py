"""Small summaries of every stored dataset, which answer questions about any
range of days without reading the readings.

A summary holds a dataset's number of rows and two sketches that merge: one of
its sensors and one of its temperatures.  It also names the loads that it
covers, so a refresh summarises only datasets that have changed since.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.parse import is_calendar_date
from sensorlake.plans.areas import finite
from sensorlake.sources.store import ReadingStore, Version

SCHEMA = "folder string, covers string, type_key string, day string, n_records bigint, sensors binary, temperatures binary"

#: Sketch sizes: distinct sensors within about 0.8 % (one standard error), and
#: ranks of temperatures within about 0.3 %.
SENSOR_BITS, TEMPERATURE_K = 14, 1024


class DatasetSummaries:
    """The summaries of one stored table, kept at ``path``."""

    def __init__(self, store: ReadingStore, path: str):
        self.store, self.path, self.spark = store, path, store.spark
        self.spark.createDataFrame([], SCHEMA).write.mode("append").parquet(path)

    def _wanted(self, version: Version) -> DataFrame:
        """One small row for each dataset folder: what its summary must cover."""
        listed = [(folder, " ".join(sorted(loads))) for folder, loads in version.parts.items()]
        return self.spark.createDataFrame(listed, "folder string, covers string")

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(SCHEMA).parquet(self.path)

    def refresh(self) -> int:
        """Summarise the datasets that have none or have changed.  Returns how
        many dataset folders that were."""
        version = self.store.version()
        stale = {r["folder"]: r["covers"] for r in self._wanted(version).join(self._stored(), ["folder", "covers"], "left_anti").collect()}
        if stale:
            keys = [(folder, covers, *_folder_values(folder)) for folder, covers in stale.items()]
            named = self.spark.createDataFrame(keys, "folder string, covers string, p_type string, p_day string")
            sketched = self.store.read(version, stale).groupBy("p_type", "p_day", "type_key", "day").agg(
                F.count("*").alias("n_records"),
                F.hll_sketch_agg(F.nullif("sensor_id", F.lit(0)), SENSOR_BITS).alias("sensors"),
                F.kll_sketch_agg_double(finite("temperature"), TEMPERATURE_K).alias("temperatures"),
            )
            fields = [name.split()[0] for name in SCHEMA.split(", ")]
            sketched.join(F.broadcast(named), ["p_type", "p_day"]).select(*fields).coalesce(1).write.mode("append").parquet(self.path)
        return len(stale)

    def range_stats(self, first_day: str, last_day: str) -> DataFrame:
        """For each sensor type the days and readings from ``first_day`` to
        ``last_day``, about how many sensors sent them, and their median and
        95th percentile of temperature.  Only summaries are read."""
        current = self._stored().join(self._wanted(self.store.version()), ["folder", "covers"], "left_semi")
        # two refreshes at once may both have written a summary
        chosen = current.where(is_calendar_date(F.col("day")) & F.col("day").between(first_day, last_day)).dropDuplicates(["folder", "type_key", "day"])
        merged = chosen.groupBy("type_key").agg(
            F.countDistinct("day").alias("n_days"),
            F.sum("n_records").alias("n_records"),
            F.hll_sketch_estimate(F.hll_union_agg("sensors")).cast("double").alias("n_sensors"),
            F.kll_merge_agg_double("temperatures").alias("temperatures"),
        )
        some = F.kll_sketch_get_n_double("temperatures") > 0
        quantiles = [F.when(some, F.kll_sketch_get_quantile_double("temperatures", F.lit(q))).alias(f"temperature_p{round(q * 100)}") for q in (0.5, 0.95)]
        return merged.select("type_key", "n_days", "n_records", "n_sensors", *quantiles)


def _folder_values(folder: str) -> tuple[str, str]:
    """The folder columns' values from their spelling in a path."""
    kind, day = (part.split("=", 1)[1] for part in folder.split("/"))
    return unquote(kind), unquote(day)
