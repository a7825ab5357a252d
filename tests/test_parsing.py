"""Typing rules of raw fields, table-driven."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sensorlake.functions.parse import day_of, hour_of, parse_float32, parse_sensor_id, unicode_trim

FLOAT_CASES = [
    ("", None),
    ("NaN", None),
    ("nan", None),
    ("Inf", None),
    ("1e39", None),
    ("none", None),
    ("unavailable", None),
    ("1,5", None),
    ("1.5f", None),
    ("0x1p3", None),
    (".5", 0.5),
    ("5.", 5.0),
    ("+1.5", 1.5),
    ("1e2", 100.0),
    ("-3.75", -3.75),
    ("16777217", 16777216.0),
    ("3.4028235e38", 3.4028234663852886e38),
]

ID_CASES = [("", 0), ("x", 0), ("12.0", 0), ("1e3", 0), ("+12", 12), ("-3", -3), ("007", 7),
            ("99999999999999999999", 0), ("9223372036854775807", 9223372036854775807)]

HOUR_CASES = [
    ("2025-06-01T02:00:30", "2025-06-01", 2),
    ("2025-06-01 02:00:30", "2025-06-01 02:00:30", 0),
    ("2025-06-01Txx:00:00", "2025-06-01", 0),
    ("2025-06-01T25:00:00", "2025-06-01", 25),
    ("2025-06-01T23:30:00+02:00", "2025-06-01", 23),
    ("2025-06-01T07:15:00.250", "2025-06-01", 7),
    ("", "", 0),
    ("T5", "", 5),
]


def _one(spark, text, expr):
    return spark.createDataFrame([(text,)], "t string").select(expr(F.col("t")).alias("v")).first()["v"]


@pytest.mark.parametrize("text,expected", FLOAT_CASES)
def test_float_fields(spark, text, expected):
    assert _one(spark, text, parse_float32) == expected


@pytest.mark.parametrize("text,expected", ID_CASES)
def test_sensor_ids(spark, text, expected):
    assert _one(spark, text, parse_sensor_id) == expected


@pytest.mark.parametrize("ts,day,hour", HOUR_CASES)
def test_day_and_hour(spark, ts, day, hour):
    assert _one(spark, ts, day_of) == day
    assert _one(spark, ts, hour_of) == hour


def test_unicode_white_space_is_trimmed(spark):
    padded = "\t  21.5 \n"
    assert _one(spark, padded, unicode_trim) == "21.5"
    assert _one(spark, padded, lambda c: parse_float32(unicode_trim(c))) == 21.5
