"""Sources and sinks on inputs built here."""

from __future__ import annotations

import datetime as dt


from inlet.functions.csv import decode_csv
from inlet.operators.messages import decode_messages
from inlet.sinks.topics import publish, read_topic
from inlet.sources.topics import kafka_to_log, parse_topic_list, subscribe


def test_topic_list_parsing():
    assert parse_topic_list("a,b,a, a") == ["a", "b", " a"]


def test_kafka_records_map_to_log_layout(spark):
    ts = dt.datetime(2026, 3, 2, 1, 2, 3)
    # a made-up broker record for the test
    records = spark.createDataFrame(
        [(b"k", b'{"x":1}', "t1", 3, 10, ts, 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    log = kafka_to_log(records)
    assert log.columns == ["topic", "part_no", "msg_offset", "msg_key", "msg_value", "msg_ts", "ts_type"]
    assert subscribe(log, "t1,t2").count() == 1 and subscribe(log, "T1").count() == 0


def test_decode_with_a_callers_decoder(spark):
    # made-up CSV payloads for the test
    msgs = spark.createDataFrame([(b"a,1,x",), (b"",), (None,)], "msg_value binary")
    rows = decode_messages(msgs, lambda t: decode_csv(t, ["name", "id", "address"])).collect()
    assert [(r.name, r.id, r.address) for r in rows] == [("a", "1", "x")]
    json_rows = decode_messages(spark.createDataFrame([(b'{"a":2}',)], "msg_value binary"), schema="a BIGINT").collect()
    assert json_rows[0].a == 2


def test_topic_sink_round_trip(spark, tmp_path):
    rows = spark.createDataFrame([("k1", "v1", 1), (None, "v2", 2)], "key string, value string, n int")
    publish(rows, str(tmp_path / "topic"), "sink")
    back = sorted(((r.key, r.value, r.n, r.topic) for r in read_topic(spark, str(tmp_path / "topic")).collect()), key=lambda x: x[2])
    assert back == [("k1", "v1", 1, "sink"), (None, "v2", 2, "sink")]
