"""JSON encoding and strict decoding of reading messages.

Encoding writes the twelve message fields in order with nulls spelled out.
Decoding accepts a value only when it is one complete JSON object whose
known fields have the right JSON type; Spark's lenient JSON reader would turn
a number into a string or the text "NaN" into a float, so the decoder
inspects the JSON type of each field through the VARIANT type instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.schema import FLOAT_COLUMNS, MESSAGE_FIELDS

TEXT_FIELDS = ["sensor_type", "day", "timestamp"]
_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER_KINDS = (*_INTEGER_KINDS, "DECIMAL", "DOUBLE", "FLOAT")
_JSON_SPACE = "[ \\t\\r\\n]*"


def encode_value() -> Column:
    """The message value: a JSON object of ``MESSAGE_FIELDS`` with explicit nulls."""
    return F.to_json(
        F.struct(*[F.col(name) for name in MESSAGE_FIELDS]),
        {"ignoreNullFields": "false"},
    )


def encode_key(sensor_id: Column) -> Column:
    """The message key: the sensor id as decimal text."""
    return sensor_id.cast("string")


def _kind(name: str) -> Column:
    return F.col(f"_k_{name}")


def _absent(name: str) -> Column:
    return _kind(name).isNull() | (_kind(name) == "VOID")


def _is_number(name: str) -> Column:
    return _kind(name).isin(*_NUMBER_KINDS)


def _closed_inside(value: Column) -> Column:
    """A bracket in the value must not close the array around it: such text
    fails to parse inside an object."""
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), value, F.lit("}")))
    return F.when(value.contains("]"), in_object.isNotNull()).otherwise(F.lit(True))


def decode_frame(df: DataFrame, value_col: str = "value") -> tuple[DataFrame, dict[str, Column], Column]:
    """Parse message values once and return the frame with helper columns,
    the typed field expressions and the reject reason (null when accepted).

    The value is parsed into a VARIANT of ``[value]``: a second array element
    or a parse failure means the text is not one complete JSON object (the
    variant parser alone ignores text after the object).  Each field's JSON
    type is reduced to one word (``BIGINT``, ``DECIMAL``, ``STRING``, ...);
    values are used only when their type is right; a float is rounded once,
    from its decimal text straight to float32.  Missing or null fields default to 0 for ``sensor_id``, ``''``
    for text and null for floats; unknown fields are ignored; names match
    exactly.
    """
    value = F.col(value_col)
    parsed = df.withColumns(
        {
            "_w": F.try_parse_json(F.concat(F.lit("["), value, F.lit("]"))),
            "_shape_ok": value.rlike("^" + _JSON_SPACE + "\\{") & value.rlike("\\}" + _JSON_SPACE + "$"),
        }
    )
    fields = parsed.withColumns(
        {
            "_whole_ok": F.col("_w").isNotNull() & F.try_variant_get("_w", "$[1]", "variant").isNull() & _closed_inside(value),
            **{f"_v_{n}": F.try_variant_get("_w", f"$[0].{n}", "variant") for n in MESSAGE_FIELDS},
        }
    ).drop("_w")
    numbers = fields.withColumns(
        {
            **{
                f"_k_{n}": F.substring_index(F.schema_of_variant(f"_v_{n}"), "(", 1)
                for n in MESSAGE_FIELDS
            },
            **{f"_f_{n}": F.try_variant_get(f"_v_{n}", "$", "string").try_cast("float") for n in FLOAT_COLUMNS},
        }
    )

    reason = F.when(value.isNull(), F.lit("null value")).when(
        ~(F.col("_shape_ok") & F.col("_whole_ok")), F.lit("not one complete JSON object")
    )
    reason = reason.when(
        ~(_absent("sensor_id") | _kind("sensor_id").isin(*_INTEGER_KINDS)),
        F.lit("sensor_id is not an integer within 64 bits"),
    )
    for name in TEXT_FIELDS:
        reason = reason.when(~(_absent(name) | (_kind(name) == "STRING")), F.lit(f"{name} is not a string"))
    for name in FLOAT_COLUMNS:
        finite = F.abs(F.col(f"_f_{name}")) < F.lit(float("inf"))
        reason = reason.when(~(_absent(name) | (_is_number(name) & finite)), F.lit(f"{name} is not a float32 number"))

    typed = {
        "sensor_id": F.coalesce(F.try_variant_get("_v_sensor_id", "$", "bigint"), F.lit(0).cast("bigint")),
        **{n: F.coalesce(F.try_variant_get(f"_v_{n}", "$", "string"), F.lit("")) for n in TEXT_FIELDS},
        **{n: F.col(f"_f_{n}").cast("float") for n in FLOAT_COLUMNS},
    }
    return numbers, typed, reason
