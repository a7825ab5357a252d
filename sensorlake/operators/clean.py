"""From raw export lines to typed measurement rows.

A data line is any line except the first line of its file and lines equal
to ''.  It is split on ';' with no quoting; under 11 fields it is a reject,
otherwise its first 11 fields are trimmed and typed.  Everything is one
narrow projection, so it pipelines with the scan in one code-generated stage
and works the same on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.parse import (
    day_of,
    finite,
    float32_candidate,
    hour_text,
    int_or_zero,
    type_key_of,
    unicode_trim,
)
from sensorlake.schema import FIELD_POSITIONS, FLOAT_COLUMNS, N_FIELDS, READING_COLUMNS


def split_fields(line: Column) -> Column:
    """Split on every ';', keeping trailing empty fields; quotes are ordinary."""
    return F.split(line, ";", -1)


def data_lines(lines: DataFrame) -> DataFrame:
    """Drop each file's first line and the empty lines."""
    return lines.where((F.col("line_no") != 1) & (F.col("line") != ""))


def csv_scan(lines: DataFrame) -> DataFrame:
    """Data lines split into fields, untrimmed, with their position."""
    return data_lines(lines).select(
        "line_id", "file_name", "line_no", split_fields(F.col("line")).alias("fields")
    )


def with_field_count(lines: DataFrame) -> DataFrame:
    return data_lines(lines).withColumn("n_fields", F.size(split_fields(F.col("line"))).cast("int"))


def reject_malformed(lines: DataFrame) -> DataFrame:
    """Data lines with fewer than 11 fields, unchanged, with a reason."""
    return (
        with_field_count(lines)
        .where(F.col("n_fields") < N_FIELDS)
        .select(
            "line_id",
            "file_name",
            "line_no",
            "line",
            "n_fields",
            F.format_string("expected at least 11 ';'-separated fields, found %d", F.col("n_fields")).alias("reason"),
        )
    )


def accepted_lines(lines: DataFrame) -> DataFrame:
    return with_field_count(lines).where(F.col("n_fields") >= N_FIELDS)


def with_typed_fields(df: DataFrame, fields_col: str = "fields") -> DataFrame:
    """Add the typed measurement columns computed from an array column of at
    least 11 raw fields.

    Three projections, each reading the previous one's columns: trim every
    field once, then check and cast, then drop infinities and derive the
    day, hour and type.  Written as one expression, every use of a trimmed
    field would repeat the trim (and the cast inside conditional branches).
    """
    raw = df.withColumns(
        {f"_raw_{n}": unicode_trim(F.get(F.col(fields_col), pos)) for n, pos in FIELD_POSITIONS.items()}
    )
    ts = F.col("_raw_timestamp")
    cast = raw.withColumns(
        {
            "_id": int_or_zero(F.col("_raw_sensor_id"), "bigint"),
            "_hour": int_or_zero(hour_text(ts)),
            **{f"_num_{n}": float32_candidate(F.col(f"_raw_{n}")) for n in FLOAT_COLUMNS},
        }
    )
    typed = {
        "sensor_id": F.col("_id"),
        "sensor_type": F.col("_raw_sensor_type"),
        "timestamp": ts,
        "day": day_of(ts),
        "hour": F.col("_hour"),
        "type_key": type_key_of(F.col("_raw_sensor_type")),
        **{n: finite(F.col(f"_num_{n}")) for n in FLOAT_COLUMNS},
    }
    helpers = [c for c in cast.columns if c.startswith(("_raw_", "_num_")) or c in ("_id", "_hour")]
    return cast.withColumns(typed).drop(*helpers)


def typed_measurements(lines: DataFrame, keep: tuple[str, ...] = ("line_id", "file_name")) -> DataFrame:
    """Every accepted data line as a typed measurement row."""
    accepted = accepted_lines(lines).select(*keep, split_fields(F.col("line")).alias("fields"))
    return with_typed_fields(accepted).select(*keep, *READING_COLUMNS)


def line_status(lines: DataFrame) -> DataFrame:
    """Every line with its status: header, empty, rejected or accepted."""
    n_fields = F.size(split_fields(F.col("line")))
    status = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(F.col("line") == "", F.lit("empty"))
        .when(n_fields < N_FIELDS, F.lit("rejected"))
        .otherwise(F.lit("accepted"))
    )
    return lines.withColumn("status", status)


# DuckDB reference SQL for the typing rules.
_WS = r"[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _duck_trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _duck_float(expr: str) -> str:
    t = _duck_trim(expr)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND NOT isinf(TRY_CAST({t} AS FLOAT)) THEN TRY_CAST({t} AS FLOAT) END)"
    )


def _duck_typed_select() -> str:
    f = {name: f"f[{pos + 1}]" for name, pos in {
        "sensor_id": 0, "sensor_type": 1, "location": 2, "lat": 3, "lon": 4, "timestamp": 5,
        "pressure": 6, "altitude": 7, "pressure_sealevel": 8, "temperature": 9, "humidity": 10}.items()}
    sid = _duck_trim(f["sensor_id"])
    ts = _duck_trim(f["timestamp"])
    hour_part = f"regexp_extract({ts}, '^[^T]*T([^:T]*)', 1)"
    return f"""
    line_id, file_name,
    COALESCE(CASE WHEN regexp_full_match({sid}, '[+-]?[0-9]+') THEN TRY_CAST({sid} AS BIGINT) END, 0) AS sensor_id,
    {_duck_trim(f['sensor_type'])} AS sensor_type,
    {_duck_float(f['location'])} AS location,
    {_duck_float(f['lat'])} AS lat,
    {_duck_float(f['lon'])} AS lon,
    split_part({ts}, 'T', 1) AS day,
    COALESCE(CASE WHEN regexp_full_match({hour_part}, '[+-]?[0-9]+') THEN TRY_CAST({hour_part} AS INTEGER) END, 0) AS hour,
    {ts} AS timestamp,
    {_duck_float(f['pressure'])} AS pressure,
    {_duck_float(f['altitude'])} AS altitude,
    {_duck_float(f['pressure_sealevel'])} AS pressure_sealevel,
    {_duck_float(f['temperature'])} AS temperature,
    {_duck_float(f['humidity'])} AS humidity,
    lower({_duck_trim(f['sensor_type'])}) AS type_key"""


CSV_SCAN_SQL = """
SELECT line_id, file_name, line_no, string_split(line, ';') AS fields
FROM export_lines WHERE line_no <> 1 AND line <> ''
"""

REJECT_MALFORMED_SQL = """
SELECT line_id, file_name, line_no, line, len(string_split(line, ';'))::INTEGER AS n_fields
FROM export_lines
WHERE line_no <> 1 AND line <> '' AND len(string_split(line, ';')) < 11
"""

TYPED_MEASUREMENTS_SQL = f"""
SELECT {_duck_typed_select()}
FROM (SELECT line_id, file_name, string_split(line, ';') AS f FROM export_lines
      WHERE line_no <> 1 AND line <> '' AND len(string_split(line, ';')) >= 11)
"""
