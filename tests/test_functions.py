"""Column functions on small rows built here, including odd ones."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from inlet.functions.csv import decode_csv, whole_decimal_from_text
from inlet.functions.json import DEVICE_EVENT_DDL, json_shape, parse_declared
from inlet.functions.text import payload_text
from inlet.operators.messages import parse_members, quarantine_reason


def test_payload_text_replaces_each_bad_byte(spark):
    # made-up payloads for the test, with deliberately invalid UTF-8 bytes
    df = spark.createDataFrame([(b"ab\xff\xfecd",), (b"\xef\xbb\xbf{}",), (None,), (b"",)], "v binary")
    got = [r[0] for r in df.select(payload_text(F.col("v"))).collect()]
    assert got == ["ab��cd", "﻿{}", None, ""]


def test_json_shape_and_reason(spark):
    # made-up payloads for the test, some deliberately malformed
    rows = [
        (b'{"a":1}',), (b"\xef\xbb\xbf{\"a\":1}",), (b"[{\"a\":1}]",), (b'{"a":',), (b"",), (b"  \n",),
        (None,), (b"123",), (b'"text"',), (b"{}",),
    ]
    df = spark.createDataFrame(rows, "msg_value binary").withColumn("text", payload_text(F.col("msg_value")))
    p = parse_declared(F.col("text"), "a BIGINT")
    out = df.select(quarantine_reason(F.col("msg_value"), json_shape(F.col("text"), p.getField("_corrupt_record")))).collect()
    assert [r[0] for r in out] == [
        None, None, "not_object", "malformed", "empty", "empty", "null_payload", "not_object", "not_object", None,
    ]


def test_declared_parse_nulls_only_the_bad_field(spark):
    # a made-up event for the test
    text = '{"ip":"10.0.0.1","hostname":{"a": 1},"body":{"user":"u","money":"7.5","city":"x","phone":null},"zz":1}'
    df = spark.createDataFrame([(text,)], "t string")
    r = df.select(parse_declared(F.col("t"), DEVICE_EVENT_DDL).alias("p")).first().p
    assert r.ip is None and r.hostname == '{"a":1}'
    assert r.body.user == "u" and r.body.money is None and r.body.city == "x" and r.body.phone is None


def test_member_id_must_be_a_whole_json_number(spark):
    # made-up member messages for the test
    rows = [
        (b'{"name":"a","id":123456789012345678901234567,"address":"x"}',),
        (b'{"name":"b","id":1.000000e+26,"address":"x"}',),
        (b'{"name":"c","id":"123","address":"x"}',),
        (b'{"name":"d","id":1.5}',),
        (b'{"name":"e","id":1234567890123456789012345678901234567890}',),
        (b'{"NAME":"f","id":null}',),
        (b'{"name":{"k":1}}',),
        (b"[1]",),
        (b"",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "msg_value binary")
    got = [(r.name, r.id, r.is_bad) for r in parse_members(df).collect()]
    assert got == [
        ("a", Decimal("123456789012345678901234567"), False),
        ("b", Decimal("100000000000000000000000000"), False),
        ("c", None, True),
        ("d", None, True),
        ("e", None, True),
        (None, None, False),
        ('{"k":1}', None, False),
        (None, None, True),
        (None, None, False),
        (None, None, False),
    ]


def test_a_filter_on_parsed_members_adds_one_parse_for_each_field(spark):
    # made-up member messages for the test, one sent twice
    texts = [b'{"name":"a","id":12,"address":"x"}'] * 2 + [b'{"name":"b","id":1.0e1}', b'{"id":"13"}', b'{"id":null,"name":7}', b'{"id":14', b" ", None]
    parsed = parse_members(spark.createDataFrame([(t,) for t in texts], "msg_value binary"))
    good = parsed.where(~F.col("is_bad") & F.col("id").isNotNull()).select("name", "id", "address")
    assert sorted(tuple(r) for r in good.collect()) == [("a", Decimal(12), "x"), ("a", Decimal(12), "x"), ("b", Decimal(10), None)]
    assert [r["shape"] for r in parsed.collect()] == ["object"] * 5 + ["malformed", "empty", None]
    parses, with_filter = (df._jdf.queryExecution().optimizedPlan().toString().count("from_json") for df in (parsed, good))
    assert (parses, with_filter) == (4, 3 * 4)  # the filter repeats the expression for is_bad and for id, and no more


def test_csv_records(spark):
    # made-up CSV member records for the test
    rows = [('"Doe, J",123,"say ""hi"""',), ("name,id,address",), ("a,1.5,b",), ("only",), ("x,,y,extra",)]
    df = spark.createDataFrame(rows, "t string")
    r = df.select(decode_csv(F.col("t"), ["name", "id", "address"]).alias("r")).select(
        "r.name", whole_decimal_from_text(F.col("r.id")).alias("id"), "r.address"
    ).collect()
    assert [tuple(x) for x in r] == [
        ("Doe, J", Decimal(123), 'say "hi"'),
        ("name", None, "address"),
        ("a", None, "b"),
        ("only", None, None),
        ("x", None, "y"),
    ]


def test_bad_bytes_are_replaced_one_by_one(spark):
    from inlet.functions.text import payload_text

    rows = {b"abc": "abc", b"\xe2\x82x": "\ufffd\ufffdx", b"\xc3\xa9\xff\xe2\x82\xac": "é\ufffd€", b"\xed\xa0\x80": "\ufffd" * 3, b"\xf0\x9f\x98": "\ufffd" * 3}
    got = spark.createDataFrame([(b,) for b in rows], "b binary").select("b", payload_text(F.col("b")).alias("t")).collect()
    assert {bytes(r.b): r.t for r in got} == rows


def test_one_json_object_and_nothing_else(spark):
    from inlet.functions.json import CORRUPT, json_shape, parse_declared

    rows = {
        '{"ip":1}': "object", ' {"ip":1}\n': "object", '{"ip":1,"ip":2}': "object", "[1]": "not_object", "3": "not_object", "": "empty",
        '{"ip":1} x': "malformed", '{"ip":1}{"ip":2}': "malformed", '{"ip":1}]': "malformed", "{'ip':1}": "malformed", '{"money":NaN}': "malformed",
    }
    df = spark.createDataFrame([(t,) for t in rows], "t string").withColumn("p", parse_declared(F.col("t"), "ip BIGINT"))
    got = df.select("t", json_shape(F.col("t")).alias("a"), json_shape(F.col("t"), F.col(f"p.{CORRUPT}")).alias("b")).collect()
    assert {r.t: (r.a, r.b) for r in got} == {t: (shape, shape) for t, shape in rows.items()}
