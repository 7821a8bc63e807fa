"""Landing by registered schemas and loading with a preset one, on made-up messages and on the test tables."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from inlet.functions.json import is_whole_number, parse_exact
from inlet.operators.messages import parse_lines
from inlet.plans import schemas
from inlet.streaming import topic_tables
from inlet.streaming.topic_tables import TopicTables
from inlet.workspace import new_workspace
from tests.helpers import as_object, text_of

LOG = "topic string, part_no int, msg_offset long, msg_key binary, msg_value binary, msg_ts timestamp, ts_type int"
DECLARED = {"a": (3, "id DECIMAL(38,0), name STRING, deep STRUCT<x: BIGINT>"), "b": (1, "money STRING")}


def test_whole_numbers_in_any_notation(spark):
    texts = ["12", "-0.0", "1.50", "1.5e1", "1.55e1", "1200e-2", "1201e-2", "1e400", "9007199254740993.5", "0e-99999999999", "x", "1 ", "1\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_whole_number(F.col("t")).alias("w")).collect()
    assert [r.t for r in rows if r.w] == ["12", "-0.0", "1.5e1", "1200e-2", "1e400", "0e-99999999999"]


def test_numbers_keep_their_text(spark):
    # made-up JSON with digits, quotes and escapes inside strings
    texts = {'{"s": 1.50, "t": "a 12, \\"3\\" \\\\"}': ("1.50", 'a 12, "3" \\'), '{"s":-1E+30,"t":[1.0,"2"]}': ("-1E+30", '[1.0,"2"]'), '{"s": true, "t": "{1}"}': ("true", "{1}")}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_exact(F.col("t"), StructType.fromDDL("s STRING, t STRING")).alias("p"))
    assert {r.t: tuple(r.p) for r in rows.collect()} == texts


def test_a_text_is_parsed_once_for_all_its_fields(spark):
    schema = StructType.fromDDL("a STRING, b STRUCT<c: STRING, d: STRING, e: STRUCT<f: STRING>>")
    rows = spark.createDataFrame([('{"b": {"c": 1.0}}',)], "t string").select(parse_exact(F.col("t"), schema).alias("p"))
    assert rows.first().p.asDict(recursive=True) == {"a": None, "b": {"c": "1.0", "d": None, "e": None}}
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 2  # as declared, and with numbers as they were sent


def test_only_text_fields_are_parsed_again_for_numbers_as_sent(spark):
    # made-up JSON, some of it deliberately not fitting
    texts = {
        '{"n": 1, "s": 1.50, "b": {"m": 2.5, "t": 3.0}, "c": {"k": 4}}': (1, "1.50", (2.5, "3.0"), (4,)),
        '{"n": "1", "s": null, "b": {"m": "2", "t": "3"}, "c": 5}': (None, None, (None, "3"), None),
        '{"b": {}}': (None, None, (None, None), None),
        "": None,
        None: None,
    }
    schema = StructType.fromDDL("n BIGINT, s STRING, b STRUCT<m: DOUBLE, t: STRING>, c STRUCT<k: BIGINT>")
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_exact(F.col("t"), schema).alias("p"))
    found = {r.t: r.p for r in rows.collect()}
    assert {t: found[t] for t in texts if texts[t]} == {t: p for t, p in texts.items() if p}
    assert all(found[t] == (None,) * 4 for t in texts if not texts[t])
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("LongType"), plan.count("DoubleType"), plan.count("regexp_replace")) == (2, 1, 1)


def test_failure_between_tables_loses_and_repeats_nothing(spark, monkeypatch):
    payloads = {
        "a": ['{"id": 1e3, "name": 12.50, "deep": {"x": null}}', '{"id": 9007199254740993.5, "name": "é"}', '{"id": 1} junk', '{"id": "7", "deep": 1}'],
        "b": ['{"money": 1.10}', '{"money": {"k": 1}}', "[1]"],
        "c": ['{"money": 1}'],
    }
    rows = [(t, 0, i, None, p.encode(), dt.datetime(2026, 3, 2), 0) for t, texts in payloads.items() for i, p in enumerate(texts)]
    declared = {topic: (version, StructType.fromDDL(ddl)) for topic, (version, ddl) in DECLARED.items()}
    ws = new_workspace(spark, "test_topics")
    spark.createDataFrame(rows, LOG).repartition(1).write.parquet(ws.path("log"))
    job, replace, calls = TopicTables(spark, ws.path("log"), ws, declared), topic_tables.replace_batch, []

    def failing(session, data, table):
        calls.append(table)
        if len(calls) == 3:
            raise RuntimeError("stopped before the second topic")
        replace(session, data, table)

    monkeypatch.setattr(topic_tables, "replace_batch", failing)
    with pytest.raises(Exception, match="stopped before the second topic"):
        job.run()
    again = TopicTables(spark, ws.path("log"), ws, declared)
    again.run()
    again.run()
    assert sorted(tuple(r) for r in again.landed().collect()) == [
        ("a", 0, 0, 3, '{"id":1000,"name":"12.50","deep":{}}'),
        ("a", 0, 1, 3, '{"name":"é"}'),
        ("a", 0, 3, 3, "{}"),
        ("b", 0, 0, 1, '{"money":"1.10"}'),
        ("b", 0, 1, 1, '{"money":"{\\"k\\":1}"}'),
    ]
    assert sorted(tuple(r) for r in spark.table(again.quarantine).select("topic", "raw_text").collect()) == [("a", '{"id": 1} junk'), ("b", "[1]")]
    with pytest.raises(ValueError, match="another schema"):
        TopicTables(spark, ws.path("log"), ws, {"b": (2, StructType.fromDDL("money DOUBLE"))})


def test_every_json_object_lands_under_its_topic(spark, sf001):
    found = {(r.topic, r.part_no, r.msg_offset): r for r in schemas.land_topics_by_registry(spark, sf001).collect()}
    log = spark.read.parquet(f"{sf001}/topic_messages.parquet").where("topic IN ('device_events', 'member_profiles', 'ops_heartbeat')")
    objects = {(m.topic, m.part_no, m.msg_offset): as_object(text_of(m.msg_value)) for m in log.collect()}
    assert set(found) == {k for k, o in objects.items() if o is not None}
    for key, row in found.items():
        if key[0] == "member_profiles":
            value = json.loads(row.row_json, parse_float=Decimal).get("id")
            sent = objects[key].get("id")
            fits = isinstance(sent, (int, float)) and not isinstance(sent, bool) and sent == int(sent) and abs(int(sent)) < 10**38
            assert value == (int(sent) if fits else None)


def test_lines_with_a_preset_schema(spark):
    lines = ['﻿ {"a": 12, "z": 3, "tags": ["x", 1], "meta": {"k": 5}} \r', "  ", '{"A": "other key", "z": "3"}', '{"meta": "no", "t": {"b": 1.0}}', "# note", '{"tags": [', '{"a": null, "meta": {"k": "5"}}', "{} {}"]
    found = parse_lines(spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "line_no int, line string"), schemas.SAMPLES_DDL)
    rows = {r.line_no: (r.a, r.z, r.tags, r.t, r.meta and r.meta.k, r.bad_line) for r in found.collect()}
    assert rows == {
        0: ("12", 3.0, ["x", "1"], None, 5, None),
        2: (None, None, None, None, None, lines[2]),
        3: (None, None, None, '{"b":1.0}', None, lines[3]),
        4: (None,) * 5 + (lines[4],),
        5: (None,) * 5 + (lines[5],),
        6: (None, None, None, None, None, lines[6]),
        7: (None,) * 5 + (lines[7],),
    }


def test_preset_schema_loads_every_line(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/landed_lines.parquet").where("folder = 'inbox/samples'").collect()
    full = [r for r in lines if r.line.replace("﻿", "").strip()]
    found = {(r.file_name, r.file_ts, r.line_no): r for r in schemas.load_json_with_preset_schema(spark, sf001).collect()}
    assert len(found) == len(full)
    for r in full:
        value, got = as_object(r.line.replace("﻿", "").strip()), found[r.file_name, r.file_ts, r.line_no]
        if value is None:
            assert (got.a, got.z, got.tags, got.t, got.meta_k, got.bad_line) == (None,) * 5 + (r.line,)
        else:
            assert got.z == (float(value["z"]) if type(value.get("z")) in (int, float) else None)
            assert got.a == value.get("a") if isinstance(value.get("a"), str) else True
            assert (got.bad_line is not None) == (isinstance(value.get("z"), (str, dict, list)) or not isinstance(value.get("meta"), (dict, type(None))) or not isinstance(value.get("tags"), (list, type(None)))), r.line
