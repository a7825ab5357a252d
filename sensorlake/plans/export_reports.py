"""Reports over the export files: late lines per file, per-file lineage and
what a load does to each dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators import clean
from sensorlake.schema import READING_COLUMNS, ROW_KEY, VALUE_COLUMNS


def late_lines(typed: DataFrame) -> DataFrame:
    """Per file: accepted lines, those whose own day differs from the file's
    day (the text before the first '_' of its name) and distinct days."""
    file_day = F.substring_index(F.col("file_name"), "_", 1)
    return (
        typed.withColumn("file_day", file_day)
        .groupBy("file_name", "file_day")
        .agg(
            F.count(F.lit(1)).alias("n_accepted"),
            F.count_if(F.col("day") != F.col("file_day")).alias("n_other_day"),
            F.count_distinct("day").alias("n_days"),
        )
    )


def stored_line_ids(typed: DataFrame) -> DataFrame:
    """The accepted line that each row key keeps: the one with the largest
    line id.  Partially aggregated, so repeated keys shrink before the shuffle."""
    return typed.groupBy(*ROW_KEY).agg(
        F.max("line_id").alias("line_id"),
        F.max_by("file_name", "line_id").alias("file_name"),
    )


def lineage_counts(lines: DataFrame) -> DataFrame:
    """Per file: lines read, empty, rejected, accepted, stored, overwritten.

    Two aggregates (per file over all lines; per key over accepted lines, then
    per file) joined on the file name; both sides are one row per file.
    """
    status = clean.line_status(lines)
    per_file = status.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("status") == "empty").alias("n_empty"),
        F.count_if(F.col("status") == "rejected").alias("n_rejected"),
        F.count_if(F.col("status") == "accepted").alias("n_accepted"),
    )
    stored = (
        stored_line_ids(clean.typed_measurements(lines))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("n_stored"))
    )
    return (
        per_file.join(stored, "file_name", "left")
        .withColumn("n_stored", F.coalesce("n_stored", F.lit(0)).cast("bigint"))
        .withColumn("n_overwritten", F.col("n_accepted") - F.col("n_stored"))
        .select("file_name", "n_lines", "n_empty", "n_rejected", "n_accepted", "n_stored", "n_overwritten")
    )


def upsert_summary(before: DataFrame, typed: DataFrame) -> DataFrame:
    """Per dataset: rows before and after a load and how its keys change.

    Stored rows and the loaded winners meet in one aggregate per key (one
    shuffle, no join); rows are compared column by column, null equal to null.
    """
    values = F.struct(*[F.col(c) for c in VALUE_COLUMNS])
    old = before.select(*ROW_KEY, values.alias("v"), F.lit(None).cast("bigint").alias("line_id"))
    new = typed.select(*ROW_KEY, values.alias("v"), F.col("line_id"))
    per_key = (
        old.unionByName(new)
        .groupBy(*ROW_KEY)
        .agg(
            F.count_if(F.col("line_id").isNull()).alias("n_old"),
            F.count_if(F.col("line_id").isNotNull()).alias("n_new"),
            F.first(F.when(F.col("line_id").isNull(), F.col("v")), ignorenulls=True).alias("old_v"),
            F.max_by(F.col("v"), F.col("line_id")).alias("new_v"),
        )
    )
    in_before = F.col("n_old") > 0
    loaded = F.col("n_new") > 0
    same = F.col("old_v").eqNullSafe(F.col("new_v"))
    return (
        per_key.groupBy("type_key", "day")
        .agg(
            F.count_if(in_before).alias("n_before"),
            F.count(F.lit(1)).alias("n_after"),
            F.count_if(loaded & ~in_before).alias("n_added"),
            F.count_if(loaded & in_before & ~same).alias("n_changed"),
            F.count_if(loaded & in_before & same).alias("n_same"),
            F.count_if(in_before & ~loaded).alias("n_untouched"),
        )
    )


LATE_LINES_SQL = f"""
SELECT file_name, split_part(file_name, '_', 1) AS file_day,
       count(*)::BIGINT AS n_accepted,
       count_if(day <> split_part(file_name, '_', 1))::BIGINT AS n_other_day,
       count(DISTINCT day)::BIGINT AS n_days
FROM ({clean.TYPED_MEASUREMENTS_SQL}) t
GROUP BY file_name
"""

LINEAGE_COUNTS_SQL = f"""
WITH s AS (
  SELECT file_name,
         CASE WHEN line_no = 1 THEN 'header' WHEN line = '' THEN 'empty'
              WHEN len(string_split(line, ';')) < 11 THEN 'rejected' ELSE 'accepted' END AS status
  FROM export_lines),
f AS (
  SELECT file_name, count(*)::BIGINT AS n_lines,
         count_if(status = 'empty')::BIGINT AS n_empty,
         count_if(status = 'rejected')::BIGINT AS n_rejected,
         count_if(status = 'accepted')::BIGINT AS n_accepted
  FROM s GROUP BY file_name),
t AS ({clean.TYPED_MEASUREMENTS_SQL}),
w AS (
  SELECT arg_max(file_name, line_id) AS file_name FROM t
  GROUP BY type_key, day, hour, sensor_id, timestamp),
st AS (SELECT file_name, count(*)::BIGINT AS n_stored FROM w GROUP BY file_name)
SELECT f.file_name, n_lines, n_empty, n_rejected, n_accepted,
       coalesce(n_stored, 0)::BIGINT AS n_stored,
       (n_accepted - coalesce(n_stored, 0))::BIGINT AS n_overwritten
FROM f LEFT JOIN st USING (file_name)
"""

_READING_COLS = ", ".join(READING_COLUMNS)

FILE_INGEST_SQL = f"""
WITH t AS ({clean.TYPED_MEASUREMENTS_SQL}),
loaded AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY type_key, day, hour, sensor_id, timestamp
                                 ORDER BY line_id DESC) AS rn FROM t) WHERE rn = 1),
kept AS (
  SELECT DISTINCT {_READING_COLS} FROM readings r
  WHERE NOT EXISTS (SELECT 1 FROM loaded l
                    WHERE l.type_key = r.type_key AND l.day = r.day AND l.hour = r.hour
                      AND l.sensor_id = r.sensor_id AND l.timestamp = r.timestamp))
SELECT {_READING_COLS} FROM loaded
UNION ALL
SELECT {_READING_COLS} FROM kept
"""

UPSERT_SUMMARY_SQL = f"""
WITH t AS ({clean.TYPED_MEASUREMENTS_SQL}),
l AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY type_key, day, hour, sensor_id, timestamp
                                                 ORDER BY line_id DESC) = 1),
b AS (SELECT DISTINCT {_READING_COLS} FROM readings),
k AS (
  SELECT coalesce(b.type_key, l.type_key) AS type_key, coalesce(b.day, l.day) AS day,
         b.type_key IS NOT NULL AS in_b, l.type_key IS NOT NULL AS in_l,
         ({" AND ".join(f"b.{c} IS NOT DISTINCT FROM l.{c}" for c in VALUE_COLUMNS)}) AS same
  FROM b FULL OUTER JOIN l
    ON b.type_key = l.type_key AND b.day = l.day AND b.hour = l.hour
   AND b.sensor_id = l.sensor_id AND b.timestamp = l.timestamp)
SELECT type_key, day,
       count_if(in_b)::BIGINT AS n_before, count(*)::BIGINT AS n_after,
       count_if(in_l AND NOT in_b)::BIGINT AS n_added,
       count_if(in_l AND in_b AND NOT same)::BIGINT AS n_changed,
       count_if(in_l AND in_b AND same)::BIGINT AS n_same,
       count_if(in_b AND NOT in_l)::BIGINT AS n_untouched
FROM k GROUP BY type_key, day
"""

_DATA_LINES = "SELECT * FROM export_lines WHERE line_no <> 1 AND line <> ''"

SPLIT_CHUNKS_SQL = f"""
WITH d AS (SELECT line_id, line, row_number() OVER (ORDER BY line_id) - 1 AS position FROM ({_DATA_LINES})),
n AS (SELECT count(*) AS total FROM d)
SELECT line_id, (position // greatest(1, (total + {{n_chunks}} - 1) // {{n_chunks}}))::INTEGER AS chunk_id,
       position::BIGINT AS position, line
FROM d, n
"""

SPLIT_BY_DAY_SQL = f"""
SELECT line_id, split_part(string_split(line, ';')[6], 'T', 1) AS day, line
FROM ({_DATA_LINES}) WHERE len(string_split(line, ';')) >= 6
"""

EXTRACT_DAY_SQL = f"""
SELECT line_id, line FROM ({SPLIT_BY_DAY_SQL}) WHERE day = '{{day}}' ORDER BY line_id
"""

INGEST_COUNTERS_SQL = f"""
WITH d AS ({{decoded}})
SELECT (SELECT count(*) FROM export_lines)::BIGINT AS lines_read,
       (SELECT count(*) FROM export_lines WHERE line_no <> 1 AND line = '')::BIGINT AS lines_empty,
       (SELECT count(*) FROM ({_DATA_LINES}) WHERE len(string_split(line, ';')) < 11)::BIGINT AS lines_rejected,
       (SELECT count(*) FROM ({_DATA_LINES}) WHERE len(string_split(line, ';')) >= 11)::BIGINT AS messages_produced,
       (SELECT count(*) FROM topic_messages)::BIGINT AS messages_consumed,
       ((SELECT count(*) FROM topic_messages) - (SELECT count(*) FROM d))::BIGINT AS messages_rejected,
       (SELECT count(*) FROM d)::BIGINT AS rows_inserted,
       (SELECT count(*) FROM (SELECT DISTINCT type_key, day, hour, sensor_id, timestamp FROM d))::BIGINT AS keys_stored
"""
