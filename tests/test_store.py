"""The stored reading table: upserts, resets and tiering."""

from __future__ import annotations

import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.jobs.store_admin import move_to_cold
from sensorlake.schema import READING_COLUMNS, READINGS_SCHEMA
from sensorlake.sources.folders import Folders
from sensorlake.sources.store import ReadingStore
from sensorlake.sources.tables import readings

# Made-up readings for the test.
ROW = (7, "BME280", 1007.0, 48.125, 2.25, "2025-06-01", 2, "2025-06-01T02:00:30", 100250.5, None, None, 21.5, 52.25, "bme280")


def _store(spark, prefix="t"):
    return ReadingStore.fresh(spark, tempfile.mkdtemp(prefix="sensorlake-store-"), prefix=prefix)


def _with_seq(spark, rows_and_seqs):
    schema = T.StructType([*READINGS_SCHEMA.fields, T.StructField("seq", T.LongType())])
    return spark.createDataFrame([(*r, s) for r, s in rows_and_seqs], schema)


def test_latest_row_wins_whole_and_nulls_replace(spark):
    store = _store(spark)
    later = list(ROW)
    later[11] = None
    other = list(ROW)
    other[7], other[6] = "2025-06-01T03:00:00", 3
    store.upsert(_with_seq(spark, [(ROW, 5), (tuple(later), 9), (tuple(other), 1)]))
    rows = {r["timestamp"]: r for r in store.rows().collect()}
    assert len(rows) == 2 and rows["2025-06-01T02:00:30"]["temperature"] is None
    store.upsert(_with_seq(spark, [(ROW, 6)]))  # a smaller position of the same source
    assert {r["timestamp"]: r for r in store.rows().collect()}["2025-06-01T02:00:30"]["temperature"] is None


def test_upsert_twice_equals_once_and_spares_other_datasets(spark, small):
    store = _store(spark)
    store.load_snapshot(readings(spark, small))
    before = {r["file"] for r in store.rows().where("day <> '2025-06-01'").select(F.input_file_name().alias("file")).distinct().collect()}
    incoming = readings(spark, small).where(F.col("day") == "2025-06-01").withColumn(
        "seq", F.monotonically_increasing_id()
    )
    store.upsert(incoming)
    once = store.rows().collect()
    store.upsert(incoming)
    assert sorted(map(tuple, store.rows().collect())) == sorted(map(tuple, once))
    after = {r["file"] for r in store.rows().where("day <> '2025-06-01'").select(F.input_file_name().alias("file")).distinct().collect()}
    assert after == before  # other datasets keep their files


def test_empty_type_and_day_survive_the_table(spark):
    store = _store(spark)
    blank = (0, "", None, None, None, "", 0, "", None, None, None, None, None, "")
    store.upsert(_with_seq(spark, [(blank, 1)]))
    row = store.rows().first()
    assert row["type_key"] == "" and row["day"] == "" and row["timestamp"] == ""


def test_reset_one_dataset_and_the_namespace(spark, small):
    store = _store(spark)
    store.load_snapshot(readings(spark, small))
    total = store.rows().count()
    n = store.dataset("bme280", "2025_06_01").count()
    assert n > 0
    store.truncate_dataset("BME280", "2025-06-01")
    store.truncate_dataset("BME280", "2025-06-01")
    assert store.dataset("bme280", "2025-06-01").count() == 0
    assert store.rows().count() == total - n
    store.truncate_dataset("nosuch", "1999-01-01")
    store.reset_namespace()
    assert store.rows().count() == 0 and store.rows().columns == READING_COLUMNS


def test_tiering_moves_old_datasets_once(spark, small):
    hot, cold = _store(spark, "hot"), _store(spark, "cold")
    hot.load_snapshot(readings(spark, small))
    total = hot.rows().count()
    log = tempfile.mkdtemp(prefix="sensorlake-moves-") + "/moves"
    moved = move_to_cold(hot, cold, "2025-06-15", 30, log).collect()
    assert moved and all(r["n_hot"] == r["n_cold"] and r["n_left"] == 0 for r in moved)
    assert all(r["day"] < "2025-05-16" for r in moved)
    assert hot.rows().count() + cold.rows().count() == total
    assert move_to_cold(hot, cold, "2025-06-15", 30, log).count() == 0


def _row_on(timestamp, day, sensor_id=7, temperature=21.5):
    row = list(ROW)
    row[0], row[5], row[7], row[11] = sensor_id, day, timestamp, temperature
    return tuple(row)


def test_malformed_days_share_overflow_folders_and_stay_exact(spark):
    store = _store(spark)
    # Made-up readings: a well-formed day, two space-separated timestamps of one
    # date, a day with no date at all, an empty day and a missing day.
    odd = [
        _row_on("2025-06-01T02:00:30", "2025-06-01"),
        _row_on("2025-06-01 02:00:30", "2025-06-01 02:00:30"),
        _row_on("2025-06-01 05:10:00", "2025-06-01 05:10:00"),
        _row_on("garbage", "garbage"),
        _row_on("", ""),
        _row_on(None, None),
    ]
    store.upsert(_with_seq(spark, [(r, i) for i, r in enumerate(odd)]))
    folders = {f.split("p_day=")[1] for f in store.version().parts}
    assert folders == {"2025-06-01", "2025-06-01.other", "other", "none"}
    assert sorted(store.rows().collect(), key=str) == sorted(spark.createDataFrame(odd, READINGS_SCHEMA).collect(), key=str)

    # A later load of one malformed day replaces only its own row.
    store.upsert(_with_seq(spark, [(_row_on("2025-06-01 05:10:00", "2025-06-01 05:10:00", temperature=30.0), 10)]))
    temps = {r["day"]: r["temperature"] for r in store.rows().collect()}
    assert temps["2025-06-01 05:10:00"] == 30.0 and temps["2025-06-01 02:00:30"] == 21.5
    assert store.rows().count() == len(odd)

    # Truncating one malformed day keeps its folder-mates; the last one goes with the folder.
    store.truncate_dataset("bme280", "2025-06-01 02:00:30")
    assert sorted(r["day"] for r in store.rows().where(F.col("day").startswith("2025-06-01 ")).collect()) == [
        "2025-06-01 05:10:00"
    ]
    assert store.dataset("bme280", "2025-06-01").count() == 1
    store.truncate_dataset("bme280", "2025-06-01 05:10:00")
    store.truncate_dataset("bme280", "garbage")
    assert not any("other" in f for f in store.version().parts)
    assert store.rows().count() == 3


def _temperatures(store):
    return {r["timestamp"]: r["temperature"] for r in store.rows().collect()}


def _days(spark, temperature, seq):
    days = [f"2025-06-0{i}" for i in range(1, 4)]
    return _with_seq(spark, [(_row_on(f"{d}T02:00:30", d, temperature=temperature), seq) for d in days])


@pytest.mark.parametrize("step", ["write_text", "move"])
@pytest.mark.parametrize("job", ["load", "compaction", "removal"])
def test_a_job_that_stops_anywhere_can_be_run_again(spark, monkeypatch, job, step):
    """Each job stops before its first, second, ... change to the storage."""
    store = _store(spark)
    store.upsert(_days(spark, 21.5, 1), 1)
    if job != "load":
        store.upsert(_days(spark, 30.0, 2), 2)
    run, before, after = {
        "load": (lambda: store.upsert(_days(spark, 30.0, 2), 2, "second"), [21.5] * 3, [30.0] * 3),
        "compaction": (store.compact, [30.0] * 3, [30.0] * 3),
        "removal": (store.reset_namespace, [30.0] * 3, []),
    }[job]
    usual, left = getattr(Folders, step), 0

    def failing(self, *args):
        nonlocal left
        if not left:
            raise ConnectionError("made up for the test")
        left -= 1
        return usual(self, *args)

    monkeypatch.setattr(Folders, step, failing)
    for steps in range(4):
        left = steps
        try:
            run()
            break
        except ConnectionError:
            assert list(_temperatures(store).values()) == before
    assert list(_temperatures(store).values()) == after
    monkeypatch.setattr(Folders, step, usual)
    run()
    assert list(_temperatures(store).values()) == after


def test_a_load_writes_only_its_own_rows_and_compaction_only_changed_datasets(spark):
    store = _store(spark)
    store.load_snapshot(_days(spark, 21.5, 0))
    first = store.version()
    assert all(first.compact(f) for f in first.parts)
    late = _row_on("2025-06-02T02:00:30", "2025-06-02", temperature=30.0)
    load = store.upsert(_with_seq(spark, [(late, 1)]), name="late")
    assert store.upsert(_with_seq(spark, [(late, 1)]), name="late") == load  # the same load again
    assert store.changes().count() == 1 and store.keys_won(load) == 1
    touched = "p_type=bme280/p_day=2025-06-02"
    changed = store.version()
    assert {f for f in changed.parts if changed.parts[f] != first.parts[f]} == {touched}
    read = sorted(store.rows().collect())
    assert store.compact() == [touched] and store.compact() == []
    last = store.version()
    assert {f for f in last.parts if last.parts[f] != first.parts[f]} == {touched}
    assert sorted(store.rows().collect()) == read and store.changes().count() == 0


def test_replaced_files_are_retired(spark):
    store = _store(spark)
    for i in range(3):
        store.upsert(_with_seq(spark, [(ROW, i)]))
    running = store.rows()
    store.compact()
    assert running.count() == 1  # a reader that began before the compaction
    assert store.retire() == 0 and len(store.unused()) == 3
    assert len(_reopened(store).unused()) == 3 and _reopened(store).retire() == 0
    store.keep_seconds = 0
    store.upsert(_with_seq(spark, [(ROW, 4)]))
    store.compact()
    assert store.rows().count() == 1


def _reopened(store):
    return ReadingStore(store.spark, store.namespace, store.location).create()


def test_a_compaction_keeps_loads_and_compactions_that_come_between(spark, monkeypatch):
    store, other = _store(spark), None
    for i in (1, 2):
        store.upsert(_days(spark, 20.0 + i, i))
    write = ReadingStore._write

    def interrupted(self, rows, load):
        nonlocal other
        folders = write(self, rows, load)
        if other is None:
            other = _reopened(store)
            other.upsert(_days(spark, 30.0, 3))
            assert len(other.compact()) == 3
            other.upsert(_with_seq(spark, [(_row_on("2025-06-01T05:00:00", "2025-06-01"), 1)]))
        return folders

    monkeypatch.setattr(ReadingStore, "_write", interrupted)
    assert store.compact() == []  # the other one was first
    assert sorted(_temperatures(store).values()) == [21.5, 30.0, 30.0, 30.0]


def test_loads_at_the_same_time_lose_nothing(spark):
    store, other = _store(spark), _store(spark)

    def load(i):
        row = _row_on(f"2025-06-01T02:00:{i:02d}", "2025-06-01", sensor_id=i)
        (store if i % 2 else other).upsert(_with_seq(spark, [(row, i)]))

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(load, range(8)))
    assert store.rows().count() == other.rows().count() == 4


def test_later_loads_outrank_earlier_ones_of_other_sources(spark):
    store = _store(spark)
    at = ROW[7]
    topic = _with_seq(spark, [(_row_on(at, ROW[5], temperature=10.0), 900)])
    store.load_snapshot(_with_seq(spark, [(ROW, 0)]))
    store.upsert(topic, 100)
    assert _temperatures(store) == {at: 10.0}
    store.upsert(_with_seq(spark, [(_row_on(at, ROW[5], temperature=20.0), 5)]), 200)
    assert _temperatures(store) == {at: 20.0}  # although its position is smaller
    store.upsert(topic, 100)
    assert _temperatures(store) == {at: 20.0}  # the same load again
    store.upsert(_with_seq(spark, [(_row_on(at, ROW[5], temperature=30.0), 901)]), 300)
    assert _temperatures(store) == {at: 30.0}


def test_late_rows_of_a_moved_day_follow_it(spark):
    hot, cold = _store(spark, "hot"), _store(spark, "cold")
    log = tempfile.mkdtemp(prefix="sensorlake-moves-") + "/moves"
    first, late = _row_on("2025-01-01T02:00:00", "2025-01-01"), _row_on("2025-01-01T03:00:00", "2025-01-01")
    for rows, kept in (([first], 1), ([late], 2)):
        hot.upsert(_with_seq(spark, [(r, 1) for r in rows]))
        assert [tuple(r) for r in move_to_cold(hot, cold, "2025-06-15", 30, log).collect()] == [("bme280", "2025-01-01", 1, 1, 0)]
        assert hot.rows().count() == 0 and cold.rows().count() == kept


def test_a_row_that_arrives_during_a_move_stays_and_follows(spark, monkeypatch):
    hot, cold = _store(spark, "hot"), _store(spark, "cold")
    log = tempfile.mkdtemp(prefix="sensorlake-moves-") + "/moves"
    first, late = _row_on("2025-01-01T02:00:00", "2025-01-01"), _row_on("2025-01-01T03:00:00", "2025-01-01")
    hot.upsert(_with_seq(spark, [(first, 1)]))
    drop = ReadingStore.drop_folders

    def after_a_load(self, *args):
        hot.upsert(_with_seq(spark, [(late, 1)]))
        return drop(self, *args)

    monkeypatch.setattr(ReadingStore, "drop_folders", after_a_load)
    assert [tuple(r) for r in move_to_cold(hot, cold, "2025-06-15", 30, log).collect()] == [("bme280", "2025-01-01", 1, 1, 1)]
    assert hot.rows().count() == cold.rows().count() == 1
    monkeypatch.setattr(ReadingStore, "drop_folders", drop)
    move_to_cold(hot, cold, "2025-06-15", 30, log)
    assert hot.rows().count() == 0 and cold.rows().count() == 2


def test_files_let_readers_skip_sensors_that_they_do_not_hold(spark):
    """Even numbers are stored, so statistics alone cannot rule out an odd one."""
    store = _store(spark)
    ids = spark.range(0, 60_000, 2)
    made = spark.createDataFrame([ROW], READINGS_SCHEMA).drop("sensor_id").crossJoin(ids.withColumnRenamed("id", "sensor_id"))
    store.load_snapshot(made)

    def rows_read(sensor):
        found = store.dataset("bme280", "2025-06-01").where(F.col("sensor_id") == sensor)
        plan = found._jdf.queryExecution().executedPlan()
        n = plan.execute().count()
        return n, plan.collectLeaves().head().metrics().apply("numOutputRows").value()

    assert rows_read(30_000)[0] == 1 and rows_read(30_000)[1] > 0
    assert rows_read(30_001) == (0, 0)
