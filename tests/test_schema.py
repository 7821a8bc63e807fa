"""Schema merge, field selection, registry and inference."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StructType
from inlet.plans import schemas


def st(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def test_registry_latest_and_compat(spark, sf01):
    latest = {r.topic: r for r in schemas.registry_latest_schema(spark, sf01).collect()}
    assert latest["device_events"].version == 4
    assert latest["member_profiles"].columns == ["name", "id", "address", "x"]
    assert "x INT" in latest["member_profiles"].schema_ddl
    assert "Device_Events" in latest and "ops_heartbeat" in latest
    compat = {(r.topic, r.version): r for r in schemas.schema_version_compat(spark, sf01).collect()}
    assert compat[("device_events", 2)].added == ["body.phone"] and compat[("device_events", 2)].compatible
    assert compat[("device_events", 4)].changed == ["body.money"] and not compat[("device_events", 4)].compatible


def test_validate_against_schema(spark):
    from inlet.operators.registry import validate_messages

    schema = st("ip BIGINT, body STRUCT<user: STRING, money: DOUBLE>, id DECIMAL(38,0)")
    # made-up messages for the test
    rows = [
        (b'{"ip":1,"body":{"user":"u","money":2}}',),
        (b'{"ip":"1.2.3.4","body":{"user":"u","money":"2"}}',),
        (b'{"ip":1,"body":{"user":{"a":1},"money":null,"extra":1},"zz":0}',),
        (b'{"id":1.000000e+26}',),
        (b'{"id":1.5}',),
        (b"[1]",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "msg_value binary")
    got = [(r.problem, r.path) for r in validate_messages(df, schema).collect()]
    assert got == [
        (None, None),
        ("type_mismatch", "body.money"),
        ("unknown_key", "body.extra"),
        (None, None),
        ("type_mismatch", "id"),
        ("not_object", None),
        ("not_object", None),
    ]
