"""Message encoding and strict decoding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import messages
from sensorlake.schema import READING_COLUMNS, TOPIC_SCHEMA
from sensorlake.sources.tables import readings, topic_messages

GOOD = (
    '{"sensor_id":7,"sensor_type":"BME280","location":1007,"lat":48.125,"lon":2.25,"day":"2025-06-02",'
    '"timestamp":"2025-06-01T02:00:30","pressure":100250.5,"altitude":null,"pressure_sealevel":null,'
    '"temperature":21.5,"humidity":52.25}'
)

# Made-up message values for the test, most of them deliberately broken.
CASES = [
    (GOOD, True),
    ("{}", True),
    ('{"sensor_id":1,"extra":"' + "x" * 3000 + '"}', True),
    ('{"Sensor_ID":"x"}', True),
    ("{bad", False),
    ("{}]}", False),
    ('{"sensor_id":1}] junk }', False),
    ('{"note":"a ] b","sensor_id":1}', True),
    ("[]", False),
    ("null", False),
    (None, False),
    ('{"sensor_id":"1"}', False),
    ('{"sensor_id":1.0}', False),
    ('{"sensor_id":1e3}', False),
    ('{"sensor_id":123456789012345678901}', False),
    ('{"sensor_type":5}', False),
    ('{"lat":"NaN"}', False),
    ('{"lat":1e39}', False),
    ('{"timestamp":true}', False),
    ('{"sensor_id":1} x', False),
    ('{"sensor_id":1}{"sensor_id":2}', False),
    (GOOD[:60], False),
]


def _topic(spark, values):
    t0 = dt.datetime(2025, 6, 1)
    return spark.createDataFrame([(i, 0, "7", v, t0) for i, v in enumerate(values)], TOPIC_SCHEMA)


def test_acceptance_rules(spark):
    status = messages.decode_with_status(_topic(spark, [v for v, _ in CASES])).orderBy("seq").collect()
    assert [r["reason"] is None for r in status] == [ok for _, ok in CASES]


def test_decoded_values(spark):
    rows = messages.decode_messages(_topic(spark, [GOOD, "{}"])).orderBy("seq").collect()
    good, empty = rows
    assert good["day"] == "2025-06-01" and good["hour"] == 2 and good["type_key"] == "bme280"
    assert good["location"] == 1007.0 and good["altitude"] is None and good["temperature"] == 21.5
    assert (empty["sensor_id"], empty["sensor_type"], empty["timestamp"], empty["lat"]) == (0, "", "", None)


def test_every_message_is_accepted_or_rejected(spark, odd):
    topic = topic_messages(spark, odd)
    accepted = messages.decode_messages(topic).count()
    rejected = messages.decode_rejects(topic).count()
    assert accepted + rejected == topic.count()


def test_decode_undoes_encode(spark, odd):
    stored = readings(spark, odd)
    encoded = messages.encode_messages(stored).withColumns(
        {"seq": F.monotonically_increasing_id(), "ingested_at": F.localtimestamp()}
    )
    decoded = messages.decode_messages(encoded).select(*READING_COLUMNS)
    assert decoded.exceptAll(stored).count() == 0 and stored.exceptAll(decoded).count() == 0


def test_encoded_value_has_fields_in_order_with_nulls(spark, small):
    value = messages.encode_messages(readings(spark, small)).first()["value"]
    names = [part.split(":")[0].strip('{"') for part in value.split(',"')]
    assert names == [
        "sensor_id", "sensor_type", "location", "lat", "lon", "day", "timestamp",
        "pressure", "altitude", "pressure_sealevel", "temperature", "humidity",
    ]
    assert '"altitude":null' in value


@pytest.mark.parametrize("n_partitions", [1, 3, 12])
def test_topic_partition_is_stable_per_key(spark, small, n_partitions):
    from sensorlake.jobs.exports import typed_measurements

    topic = messages.to_topic_messages(typed_measurements(spark, small), n_partitions)
    per_key = topic.groupBy("key").agg(F.count_distinct("topic_partition").alias("n")).where("n > 1")
    assert per_key.count() == 0
    assert topic.where((F.col("topic_partition") < 0) | (F.col("topic_partition") >= n_partitions)).count() == 0
