"""The stored reading table: readings by dataset (sensor type and day), shared
by any number of writing applications.

**Loads only add files.**  A load writes its own rows, sorted, into a folder
of its own, which then appears in the table in one step.  It reads nothing
and replaces nothing, so loads never wait for each other or undo each
other's rows, and a message that arrives late costs as much as any other.

**Which row wins.**  Every row keeps the time ``loaded`` and its arrival
position ``seq``.  Of the rows of one key the latest load wins, and within a
load time the largest position.  Readers apply this rule wherever a dataset
has rows of several loads, so the result depends neither on the order of the
loads nor on how often one was repeated.

**Compaction** rewrites datasets with changes, and no others, to one row per
key.  A numbered version then lists which folders hold each dataset.  Versions
are published in one step and only if no other took the number, so of two
compactions at once both may finish, but a dataset takes one result.  Loads
that arrive meanwhile stay beside it.

**Folders.**  ``p_type`` and ``p_day`` name the folder of a dataset and are
never null, so filters on them prune; the exact ``type_key`` and ``day`` text
stays inside the files.  Every calendar day has a folder of its own.  Other
days come from malformed timestamps and would make one tiny folder per
reading; they share a folder per date prefix (``2025-05-07 00:19:15`` goes to
``2025-05-07.other``) or the folder ``other``.  Files are sorted by hour,
sensor and timestamp, and carry Bloom filters of their sensors.

The storage must move a folder in one step, as HDFS and local disks do.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions.parse import is_calendar_date, normalize_day, normalize_type
from sensorlake.schema import READING_COLUMNS, READINGS_SCHEMA
from sensorlake.sources.folders import Folders
from sensorlake.sources.tables import partitions_for

PARTITION_COLUMNS = ["p_type", "p_day"]
ORIGIN_COLUMNS = ["loaded", "seq"]
STORE_COLUMNS = [*READING_COLUMNS, *ORIGIN_COLUMNS, *PARTITION_COLUMNS]
STORE_SCHEMA = T.StructType(
    [
        *READINGS_SCHEMA.fields,
        *(T.StructField(c, T.LongType()) for c in ORIGIN_COLUMNS),
        *(T.StructField(c, T.StringType()) for c in ["load", *PARTITION_COLUMNS]),
    ]
)
# The write order; it starts with the folder and ends with the full row key.
_SORT_COLUMNS = [*PARTITION_COLUMNS, "type_key", "day", "hour", "sensor_id", "timestamp"]
# The folder of types and days without text.
_NO_TEXT = "none"
# How the names of loads and of compacted rows begin.
_CHANGES, _MERGED = "changes-", "merged-"

# Load times of rows with nothing to order them by: a table's first contents,
# and sources whose positions alone decide.
FIRST, BY_POSITION = 0, 1


def partition_type(type_key: Column) -> Column:
    return F.coalesce(F.nullif(type_key, F.lit("")), F.lit(_NO_TEXT))


def partition_day(day: Column) -> Column:
    """The ``p_day`` folder of a day: the day itself when it is a calendar
    date, else the shared folder of its date prefix or of all other days."""
    prefix = F.substring(day, 1, 10)
    return (
        F.when(day.isNull() | (day == F.lit("")), F.lit(_NO_TEXT))
        .when(is_calendar_date(day), day)
        .when(is_calendar_date(prefix), F.concat(prefix, F.lit(".other")))
        .otherwise(F.lit("other"))
    )


def in_folder(type_key: str, day: str) -> Column:
    """Whether a row lies in the folder of a dataset; this prunes all others."""
    return (F.col("p_type") == partition_type(F.lit(type_key))) & (F.col("p_day") == partition_day(F.lit(day)))


def with_partition_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumn("p_type", partition_type(F.col("type_key"))).withColumn("p_day", partition_day(F.col("day")))


def load_time() -> int:
    """Now, in microseconds: later loads have larger times."""
    return time.time_ns() // 1000


def _latest_first() -> list[Column]:
    """Orders the rows of one key from the one that counts to the oldest."""
    return [F.col(c).desc_nulls_last() for c in (*ORIGIN_COLUMNS, "load")]


def latest_versions(rows: DataFrame) -> DataFrame:
    """The winning row of each key."""
    place = F.row_number().over(Window.partitionBy(*_SORT_COLUMNS).orderBy(*_latest_first()))
    return rows.withColumn("place", place).where(F.col("place") == 1).drop("place")


@dataclass(frozen=True)
class Version:
    """Which loads hold rows of each dataset folder at one moment."""

    number: int
    parts: dict[str, list[str]]
    # Loads that the parts account for; any other load counts as a whole.
    settled: frozenset[str]

    def compact(self, folder: str) -> bool:
        return len(self.parts[folder]) == 1 and self.parts[folder][0].startswith(_MERGED)


class ReadingStore:
    """A namespace: a folder of its own that holds the reading table."""

    def __init__(self, spark: SparkSession, namespace: str, location: str):
        self.spark = spark
        self.namespace = namespace
        self.location = location.rstrip("/")
        self.data = f"{self.location}/data"
        # Readers may go on with replaced files for so long.
        self.keep_seconds = 3600.0
        self._folders = Folders(spark, self.location)
        self._written: set[tuple[str, str]] = set()
        self._replaced: list[tuple[float, str, str]] = []

    @classmethod
    def fresh(cls, spark: SparkSession, root: str, prefix: str = "sensorlake") -> "ReadingStore":
        """A new namespace with a unique name under ``root``."""
        name = f"{prefix}_{uuid.uuid4().hex[:12]}"
        return cls(spark, name, f"{root.rstrip('/')}/{name}.db").create()

    # -- definition -------------------------------------------------------
    def create(self) -> "ReadingStore":
        """Create the namespace with an empty table unless it exists."""
        if not self._folders.names(f"{self.location}/versions/*"):
            self._publish(Version(1, {}, frozenset()))
        return self

    def reset_namespace(self) -> "ReadingStore":
        """Empty the whole table."""
        self.drop_folders(self.version())
        return self

    def version(self) -> Version:
        """The table's present contents."""
        number = max(map(int, self._folders.names(f"{self.location}/versions/*")), default=0)
        listed = json.loads(self._folders.read_text(f"{self.location}/versions/{number}/parts.json")) if number else {"parts": {}, "settled": []}
        parts = {folder: list(loads) for folder, loads in listed["parts"].items()}
        loads = self._folders.names(f"{self.data}/load={_CHANGES}*")
        names = frozenset(load.removeprefix("load=") for load in loads)
        for load in sorted(names - set(listed["settled"])):
            for folder in self.folders_of(load):
                parts.setdefault(folder, []).append(load)
        return Version(number, parts, names)

    def _publish(self, version: Version) -> bool:
        """Make this the table's contents, unless its number is taken."""
        mine = uuid.uuid4().hex
        listed = json.dumps({"by": mine, "settled": sorted(version.settled), "parts": version.parts})
        self._folders.write_text(f"{self.location}/staged/{mine}/parts.json", listed)
        place = f"{self.location}/versions/{version.number}"
        return self._folders.move(f"{self.location}/staged/{mine}", place) and json.loads(self._folders.read_text(f"{place}/parts.json"))["by"] == mine

    def _replace(self, seen: Version, new: dict[str, str | None]) -> list[str]:
        """Put one load, or nothing, in the place of all that ``seen`` had in
        each folder.  What has arrived since stays.  Returns the folders done;
        others were replaced by another application first."""
        while True:
            now = self.version()
            done = [f for f in new if set(seen.parts[f]) <= set(now.parts.get(f, []))]
            parts = dict(now.parts)
            for folder in done:
                kept = [load for load in now.parts.get(folder, []) if load not in seen.parts[folder]]
                parts[folder] = [*([new[folder]] if new[folder] else []), *kept]
            if not done or self._publish(Version(now.number + 1, {f: p for f, p in parts.items() if p}, now.settled)):
                moment = time.monotonic()
                self._replaced += [(moment, load, f) for f in done for load in seen.parts[f]]
                return done

    # -- reading ----------------------------------------------------------
    def _scan(self, version: Version, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.data}/load={load}/{folder}" for folder in folders for load in version.parts[folder]]
        if not paths:
            return self.spark.createDataFrame([], STORE_SCHEMA)
        return self.spark.read.schema(STORE_SCHEMA).option("basePath", self.data).parquet(*paths)

    def read(self, version: Version | None = None, folders: Iterable[str] | None = None) -> DataFrame:
        """Each key's winning row with all stored columns, in some folders or
        all.  Compacted datasets are read as they are; only those with changes
        are merged."""
        version = version or self.version()
        chosen = list(version.parts if folders is None else folders)
        changed = [f for f in chosen if not version.compact(f)]
        whole = self._scan(version, [f for f in chosen if version.compact(f)])
        if not changed:
            return whole
        merged = latest_versions(self._scan(version, changed))
        return merged if len(changed) == len(chosen) else whole.unionByName(merged)

    def rows(self, with_origin: bool = False) -> DataFrame:
        cols = [*READING_COLUMNS, *ORIGIN_COLUMNS] if with_origin else READING_COLUMNS
        return self.read().select(*cols)

    def filed_rows(self) -> DataFrame:
        """The readings with their folder columns, by which reports on single
        datasets leave out all other folders."""
        return self.read().select(*READING_COLUMNS, *PARTITION_COLUMNS)

    def folder_of(self, sensor_type: str, day: str) -> str:
        """A dataset's folder, spelled as Spark does."""
        t, d = F.lit(normalize_type(sensor_type)), F.lit(normalize_day(day))
        row = self.spark.range(1).select(partition_type(t).alias("t"), partition_day(d).alias("d")).first()
        escaped = self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
        return f"p_type={escaped(row['t'])}/p_day={escaped(row['d'])}"

    @staticmethod
    def before(version: Version, day: str) -> list[str]:
        """The folders of calendar days before ``day``."""
        days = {f: f.rpartition("p_day=")[2] for f in version.parts}
        return [f for f, d in days.items() if len(d) == len("YYYY-MM-DD") and d < day]

    def dataset(self, sensor_type: str, day: str) -> DataFrame:
        """One dataset; no other folder is even listed."""
        version, folder = self.version(), self.folder_of(sensor_type, day)
        found = self.read(version, [folder] if folder in version.parts else [])
        same = (F.col("type_key") == normalize_type(sensor_type)) & (F.col("day") == normalize_day(day))
        return found.where(same).select(*READING_COLUMNS)

    def datasets(self) -> DataFrame:
        """``(type_key, day)`` of every stored dataset with its row count."""
        return self.read().groupBy("type_key", "day").agg(F.count(F.lit(1)).alias("n_records"))

    def folders_of(self, load: str) -> list[str]:
        """The dataset folders that a load has rows in."""
        return self._folders.names(f"{self.data}/load={load}/p_type=*/p_day=*", 2)

    def versions(self, version: Version | None = None) -> DataFrame:
        """Every stored row, those that others outrank included."""
        version = version or self.version()
        return self._scan(version, version.parts)

    def changes(self, version: Version | None = None) -> DataFrame:
        """Every row that loads have added since their datasets were compacted."""
        version = version or self.version()
        loads = {f: [load for load in parts if load.startswith(_CHANGES)] for f, parts in version.parts.items()}
        added = Version(version.number, {f: p for f, p in loads.items() if p}, version.settled)
        return self._scan(added, added.parts)

    def outcome(self, load: str) -> dict[str, int]:
        """What became of a load that is not yet compacted: how many keys have
        their row from it, and how many of its rows lost to another load's."""
        version = self.version()
        touched = [f for f in self.folders_of(load) if load in version.parts.get(f, [])]
        winner = F.first("load").over(Window.partitionBy(*_SORT_COLUMNS).orderBy(*_latest_first()))
        rows = self._scan(version, touched).withColumn("winner", winner).where(F.col("load") == load)
        key = F.struct(*_SORT_COLUMNS)
        won = F.col("winner") == load
        counts = rows.groupBy(key.alias("key")).agg(F.count_if(won).alias("won"), F.count_if(~won).alias("lost"))
        return counts.agg(F.count_if(F.col("won") > 0).alias("keys_won"), F.coalesce(F.sum("lost"), F.lit(0)).alias("rows_lost")).first().asDict()

    def keys_won(self, load: str) -> int:
        """How many keys have their row from a load that is not yet compacted."""
        return self.outcome(load)["keys_won"]

    # -- writing ----------------------------------------------------------
    def _write(self, rows: DataFrame, load: str) -> list[str]:
        """Write sorted rows where no reader sees them, then show them as
        ``load`` in one step.  Returns its dataset folders."""
        staged = f"{self.location}/staged/{uuid.uuid4().hex}"
        (
            rows.select(*STORE_COLUMNS)
            .write.partitionBy(*PARTITION_COLUMNS)
            .option("parquet.bloom.filter.enabled#sensor_id", "true")
            .option("parquet.bloom.filter.expected.ndv#sensor_id", "100000")
            .parquet(staged)
        )
        folders = self._folders.names(f"{staged}/p_type=*/p_day=*", 2)
        if folders and self._folders.move(staged, f"{self.data}/load={load}"):
            self._written |= {(load, f) for f in folders}
        return folders

    def upsert(
        self,
        incoming: DataFrame,
        loaded: int | None = BY_POSITION,
        name: str | None = None,
        observe: Callable[[DataFrame], DataFrame] | None = None,
    ) -> str:
        """Add rows (reading columns plus ``seq``).  ``loaded`` is the load's
        time; with None, every row brings its own in a column ``loaded``.  A
        load with a ``name`` is added once, however often it is run.
        ``observe`` may watch the rows as they are written.  Returns the load's
        name.

        The rows are dealt out by dataset for few, sorted files; adaptive
        execution splits a dataset that holds much of them.
        """
        load = f"{_CHANGES}{name or uuid.uuid4().hex}"
        if name and self._folders.names(f"{self.data}/load={load}"):
            return load
        rows = incoming if loaded is None else incoming.withColumn("loaded", F.lit(loaded).cast("bigint"))
        rows = with_partition_columns(rows).select(*STORE_COLUMNS)
        rows = rows.hint("rebalance", *[F.col(c) for c in PARTITION_COLUMNS]).sortWithinPartitions(*_SORT_COLUMNS)
        self._write(observe(rows) if observe else rows, load)
        return load

    def _merge(self, rows: DataFrame, seen: Version, folders: list[str]) -> list[str]:
        """Store one row per key in the place of what some folders held.

        Rows are range-partitioned on the full key, which spreads even a
        dataset that holds a third of the table evenly over tasks, serves the
        per-key window without another shuffle, and leaves every task a sorted
        range to write.
        """
        load = f"{_MERGED}{uuid.uuid4().hex}"
        written = self._write(latest_versions(rows.repartitionByRange(partitions_for(rows), *_SORT_COLUMNS)), load)
        seen = Version(seen.number, {f: [] for f in written} | {f: seen.parts.get(f, []) for f in folders}, seen.settled)
        return self._replace(seen, {f: load if f in written else None for f in seen.parts})

    def load_snapshot(self, snapshot: DataFrame) -> None:
        """Load rows whose arrival order is unknown, such as an export of an
        earlier table.  Every other load outranks them."""
        rows = snapshot.select(*READING_COLUMNS, F.lit(FIRST).cast("bigint").alias("loaded"), F.lit(None).cast("bigint").alias("seq"), F.lit("").alias("load"))
        self._merge(with_partition_columns(rows), self.version(), [])

    def compact(self) -> list[str]:
        """Merge the changes of every dataset that has any, and free the space
        of what this replaces once readers are done with it.  Run it on a
        schedule; it can stop at any moment.  Returns the dataset folders."""
        version = self.version()
        changed = [f for f in version.parts if not version.compact(f)]
        done = self._merge(self._scan(version, changed), version, changed) if changed else []
        self.retire()
        return done

    def retire(self) -> int:
        """Delete files that this object wrote and that were replaced more than
        ``keep_seconds`` ago.  Returns their number of dataset folders."""
        now = time.monotonic()
        old = [(load, f) for at, load, f in self._replaced if now - at >= self.keep_seconds and (load, f) in self._written]
        self._replaced = [r for r in self._replaced if now - r[0] < self.keep_seconds]
        for load, folder in old:
            self._folders.delete(f"{self.data}/load={load}/{folder}")
            self._written.discard((load, folder))
        return len(old)

    def unused(self) -> list[str]:
        """Folders that the table does not use any more.  Those of earlier runs
        are left to whoever looks after the storage."""
        version = self.version()
        used = {f"load={load}/{folder}" for folder, loads in version.parts.items() for load in loads}
        return [f"{self.data}/{p}" for p in self._folders.names(f"{self.data}/load=*/p_type=*/p_day=*", 3) if p not in used]

    def drop_folders(self, seen: Version, folders: Iterable[str] | None = None) -> list[str]:
        """Take away what ``seen`` had in some folders, or in all.  Rows that
        arrived since stay."""
        chosen = list(seen.parts if folders is None else folders)
        return self._replace(seen, dict.fromkeys(chosen)) if chosen else []

    def truncate_dataset(self, sensor_type: str, day: str) -> None:
        """Empty one dataset; other datasets' files are not touched, and an
        absent dataset is no error.  A malformed day shares its folder, which
        is rewritten without it."""
        type_key, day = normalize_type(sensor_type), normalize_day(day)
        folder = self.folder_of(type_key, day)
        while folder in (version := self.version()).parts:
            if self.spark.range(1).select(is_calendar_date(F.lit(day))).first()[0]:
                done = self.drop_folders(version, [folder])
            else:
                dropped = F.col("type_key").eqNullSafe(type_key) & F.col("day").eqNullSafe(day)
                done = self._merge(self._scan(version, [folder]).where(~dropped), version, [folder])
            if done:
                return
