"""A folder of its own for each tenant's readings, written together and
replaced one by one."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.schema import READINGS_SCHEMA
from sensorlake.sources.folders import Folders

COPY_COLUMNS = ["tenant_id", "namespace", "tier", *READINGS_SCHEMA.names]
_FOLDERS = ["p_namespace", "p_tier"]
_SCHEMA = T.StructType(
    [
        *(T.StructField(c, T.StringType()) for c in COPY_COLUMNS[:3]),
        *READINGS_SCHEMA.fields,
        *(T.StructField(c, T.StringType()) for c in _FOLDERS),
    ]
)


class TenantNamespaces:
    """Namespaces under one folder, each with a hot and a cold part."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._folders = Folders(spark, self.root)

    def replace(self, rows: DataFrame) -> list[str]:
        """Make each namespace hold exactly its share of ``rows``, which have
        the columns of ``COPY_COLUMNS``; those without a row are emptied.

        All namespaces are written in one pass, dealt out by folder, where
        adaptive execution splits large ones.  Then each changes as a whole.
        What it held is kept in ``_replaced``, which readers pass over, until
        whoever looks after the storage deletes it.  A run that stops midway
        is simply run again.  Returns the folders of the namespaces.
        """
        run = uuid.uuid4().hex
        staged = f"{self.root}/_staged/{run}"
        filed = rows.withColumns({"p_namespace": F.coalesce(F.nullif("namespace", F.lit("")), F.lit("none")), "p_tier": F.col("tier")})
        order = [*_FOLDERS, "type_key", "day", "hour", "sensor_id", "timestamp"]
        dealt = filed.select(*_SCHEMA.names).hint("rebalance", *[F.col(c) for c in _FOLDERS]).sortWithinPartitions(*order)
        dealt.write.partitionBy(*_FOLDERS).parquet(staged)
        new = self._folders.names(f"{staged}/p_namespace=*")
        for name in sorted({*new, *self._folders.names(f"{self.root}/p_namespace=*")}):
            self._folders.move_away(f"{self.root}/{name}", f"{self.root}/_replaced/{run}/{name}")
            if name in new and not self._folders.move(f"{staged}/{name}", f"{self.root}/{name}"):
                raise RuntimeError(f"another run has just written {name}")
        return new

    def rows(self, names: Iterable[str] | None = None) -> DataFrame:
        """The readings of some namespaces or of all; only their folders are read."""
        stored = self.spark.read.schema(_SCHEMA).parquet(self.root)
        chosen = stored if names is None else stored.where(F.col("p_namespace").isin(list(names)))
        return chosen.select(*COPY_COLUMNS)
