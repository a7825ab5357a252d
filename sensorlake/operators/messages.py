"""Keyed JSON messages: encoding rows, strict decoding, and placing a
sensor's messages in one topic partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.codec import decode_frame, encode_key, encode_value
from sensorlake.functions.parse import day_of, hour_of, type_key_of
from sensorlake.schema import DEFAULT_TOPIC_PARTITIONS, READING_COLUMNS


def encode_messages(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``key`` (the id as text) and ``value`` (12-field JSON with nulls)."""
    return rows.select(*keep, encode_key(F.col("sensor_id")).alias("key"), encode_value().alias("value"))


def topic_partition_of(key_col, n_partitions: int):
    """Partition of a message key: a hash of the key, so one key always lands
    in the same partition (which one is not meaningful)."""
    return F.pmod(F.xxhash64(key_col), F.lit(n_partitions)).cast("int")


def to_topic_messages(typed: DataFrame, n_partitions: int = DEFAULT_TOPIC_PARTITIONS) -> DataFrame:
    """Typed lines as topic rows: key, value, seq (the line id) and partition."""
    return encode_messages(typed, keep=("line_id",)).select(
        "key",
        "value",
        F.col("line_id").alias("seq"),
        topic_partition_of(F.col("key"), n_partitions).alias("topic_partition"),
    )


def line_messages(lines: DataFrame, n_partitions: int = DEFAULT_TOPIC_PARTITIONS) -> DataFrame:
    """Every export line with its status and, for accepted lines, the message
    it publishes (seq = line id); other lines carry no usable message."""
    from sensorlake.operators.clean import line_status, split_fields, with_typed_fields

    status = line_status(lines).select("status", "line_id", split_fields(F.col("line")).alias("fields"))
    return with_typed_fields(status).select(
        "status",
        F.col("line_id").alias("seq"),
        *READING_COLUMNS,
    ).select(
        "status",
        "seq",
        encode_key(F.col("sensor_id")).alias("key"),
        encode_value().alias("value"),
        topic_partition_of(encode_key(F.col("sensor_id")), n_partitions).alias("topic_partition"),
    )


def decode_with_status(messages: DataFrame) -> DataFrame:
    """Every message with its typed fields and a reject ``reason`` (null when
    accepted).  Day and hour come from the timestamp; the message's own day
    is ignored and the key is not consulted."""
    frame, typed, reason = decode_frame(messages)
    with_reason = frame.withColumns({**{f"_t_{k}": v for k, v in typed.items()}, "reason": reason})
    ts = F.col("_t_timestamp")
    derived = {
        **{k: F.col(f"_t_{k}") for k in typed},
        "day": day_of(ts),
        "hour": hour_of(ts),
        "type_key": type_key_of(F.col("_t_sensor_type")),
    }
    return with_reason.select(
        "seq",
        "key",
        "value",
        "ingested_at",
        *[derived[c].alias(c) for c in READING_COLUMNS],
        "reason",
    )


def rows_where(status: DataFrame, accepted: bool, columns: list[str]) -> DataFrame:
    """Accepted (or rejected) rows of a decoded frame.

    Rows are kept by a generator that emits zero or one row each, not by a
    filter on ``reason``: the optimizer would push such a filter below the
    decoding projections and decode every message a second time inside it.
    """
    keep = F.col("reason").isNull() if accepted else F.col("reason").isNotNull()
    one = F.array(F.struct(*[F.col(c) for c in columns]))
    return status.select(F.inline(F.filter(one, lambda _: keep)))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Accepted messages as typed rows; redeliveries stay separate rows."""
    return rows_where(decode_with_status(messages), True, ["seq", "ingested_at", *READING_COLUMNS])


def decode_rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, unchanged, with the reason."""
    return rows_where(decode_with_status(messages), False, ["seq", "key", "value", "ingested_at", "reason"])


def partition_by_sensor(typed: DataFrame, n_partitions: int) -> DataFrame:
    """Hash-partition rows by sensor id and order each partition by sensor,
    then arrival.  All of a sensor's rows share one partition, so one busy
    sensor makes one partition larger; that is the point of co-location."""
    if n_partitions < 1:
        raise ValueError("partition count must be at least 1")
    return (
        typed.repartition(n_partitions, "sensor_id")
        .sortWithinPartitions("sensor_id", "line_id")
        .select("line_id", "sensor_id", F.spark_partition_id().alias("partition"))
    )



def _duck_decode_select() -> str:
    def kind(name: str) -> str:
        return f"json_type(v, '$.{name}')"

    def text(name: str) -> str:
        return f"json_extract_string(v, '$.{name}')"

    checks = [
        f"({kind('sensor_id')} IS NULL OR {kind('sensor_id')} = 'NULL' OR "
        f"({kind('sensor_id')} IN ('BIGINT', 'UBIGINT') AND TRY_CAST({text('sensor_id')} AS BIGINT) IS NOT NULL))"
    ]
    for name in ("sensor_type", "day", "timestamp"):
        checks.append(f"({kind(name)} IS NULL OR {kind(name)} IN ('NULL', 'VARCHAR'))")
    floats = ["location", "lat", "lon", "pressure", "altitude", "pressure_sealevel", "temperature", "humidity"]
    for name in floats:
        checks.append(
            f"({kind(name)} IS NULL OR {kind(name)} = 'NULL' OR ({kind(name)} IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"AND NOT isinf(TRY_CAST({text(name)} AS FLOAT))))"
        )
    accepted = " AND ".join(["v IS NOT NULL", *checks])
    ts = f"coalesce({text('timestamp')}, '')"
    hour_part = f"regexp_extract({ts}, '^[^T]*T([^:T]*)', 1)"
    typed = [
        f"coalesce(TRY_CAST({text('sensor_id')} AS BIGINT), 0) AS sensor_id",
        f"coalesce({text('sensor_type')}, '') AS sensor_type",
        *[f"TRY_CAST({text(n)} AS FLOAT) AS {n}" for n in ("location", "lat", "lon")],
        f"split_part({ts}, 'T', 1) AS day",
        f"coalesce(CASE WHEN regexp_full_match({hour_part}, '[+-]?[0-9]+') THEN TRY_CAST({hour_part} AS INTEGER) END, 0) AS hour",
        f"{ts} AS timestamp",
        *[f"TRY_CAST({text(n)} AS FLOAT) AS {n}" for n in ("pressure", "altitude", "pressure_sealevel", "temperature", "humidity")],
        f"lower(coalesce({text('sensor_type')}, '')) AS type_key",
    ]
    return accepted, ",\n       ".join(typed)


_ACCEPTED, _TYPED = _duck_decode_select()

_VALID = """
(SELECT *, CASE WHEN json_valid(value) THEN
          CASE WHEN json_type(value) = 'OBJECT' THEN value::JSON END END AS v
 FROM topic_messages)"""

# DuckDB reference SQL: the accepted messages, typed.
DECODE_MESSAGES_SQL = f"""
SELECT seq, ingested_at,
       {_TYPED}
FROM {_VALID}
WHERE coalesce({_ACCEPTED}, false)
"""

# DuckDB reference SQL: the messages that cannot be decoded.
DECODE_REJECTS_SQL = f"""
SELECT seq, key, value, ingested_at FROM {_VALID}
WHERE NOT coalesce({_ACCEPTED}, false)
"""

_READING_COLS = ", ".join(READING_COLUMNS)
_KEY = "type_key, day, hour, sensor_id, timestamp"

# DuckDB reference SQL: the latest accepted message per row key.
LATEST_PER_KEY_SQL = f"""
SELECT seq, {_READING_COLS} FROM ({DECODE_MESSAGES_SQL}) d
QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY seq DESC) = 1
"""

# DuckDB reference SQL: the table after applying the whole topic to readings.
TOPIC_BACKFILL_SQL = f"""
WITH loaded AS ({LATEST_PER_KEY_SQL}),
kept AS (
  SELECT DISTINCT {_READING_COLS} FROM readings r
  WHERE NOT EXISTS (SELECT 1 FROM loaded l
                    WHERE l.type_key = r.type_key AND l.day = r.day AND l.hour = r.hour
                      AND l.sensor_id = r.sensor_id AND l.timestamp = r.timestamp))
SELECT {_READING_COLS} FROM loaded
UNION ALL
SELECT {_READING_COLS} FROM kept
"""

# DuckDB reference SQL: distinct row keys per dataset hour among accepted messages.
STREAM_HOURLY_COUNTS_SQL = f"""
SELECT type_key, day, hour, count(*)::BIGINT AS n_records
FROM (SELECT DISTINCT {_KEY} FROM ({DECODE_MESSAGES_SQL}) d)
GROUP BY type_key, day, hour
"""
