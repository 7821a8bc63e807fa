"""Validation against the registry, against a plain-Python validator."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import (
    BooleanType, DecimalType, DoubleType, IntegerType, LongType, StringType, StructType,
)

from inlet.plans import schemas
from tests.helpers import bag, text_of

RANGES = {LongType: 2**63, IntegerType: 2**31}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path



def fits(v, dt) -> bool:
    if v is None:
        return True
    if isinstance(dt, StringType):
        return True
    if isinstance(dt, StructType):
        return isinstance(v, dict)
    if isinstance(v, bool):
        return isinstance(dt, BooleanType)
    if isinstance(dt, (LongType, IntegerType)):
        return isinstance(v, int) and -RANGES[type(dt)] <= v < RANGES[type(dt)]
    if isinstance(dt, DoubleType):
        return isinstance(v, (int, Decimal))
    if isinstance(dt, DecimalType):
        if not isinstance(v, (int, Decimal)):
            return False
        d = Decimal(v)
        return d == d.to_integral_value() and len(str(abs(int(d)))) <= dt.precision
    return False


def problems(obj, schema: StructType, prefix=""):
    mism, unknown = [], []
    declared = {f.name: f.dataType for f in schema.fields}
    for k in obj:
        if k not in declared:
            unknown.append(prefix + k)
    for name, dt in declared.items():
        if name not in obj:
            continue
        v = obj[name]
        if not fits(v, dt):
            mism.append(prefix + name)
        elif isinstance(dt, StructType) and isinstance(v, dict):
            m, u = problems(v, dt, prefix + name + ".")
            mism += m
            unknown += u
    return mism, unknown


def test_validate_against_registry(spark, tables):
    latest = {r.topic: StructType.fromDDL(r.schema_ddl) for r in schemas.registry_latest_schema(spark, tables).collect()}
    rows = pq.read_table(f"{tables}/topic_messages.parquet").to_pylist()
    msgs = {(r["topic"], r["part_no"], r["msg_offset"]): r for r in rows}
    want = []
    for (topic, part, off), m in msgs.items():
        if topic not in ("device_events", "member_profiles", "ops_heartbeat"):
            continue
        t = text_of(m["msg_value"])
        obj = None
        if t is not None:
            s = t[1:] if t.startswith("﻿") else t
            try:
                obj = json.loads(s, parse_float=Decimal)
            except ValueError:
                obj = None
        if not isinstance(obj, dict):
            want.append((topic, part, off, "not_object", None))
            continue
        mism, unknown = problems(obj, latest[topic])
        if mism:
            want.append((topic, part, off, "type_mismatch", min(mism)))
        elif unknown:
            want.append((topic, part, off, "unknown_key", min(unknown)))
        else:
            want.append((topic, part, off, None, None))
    assert bag(schemas.validate_against_registry(spark, tables).collect()) == bag(want)
