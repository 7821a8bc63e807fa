"""CSV members landed by address, and member changes published to chosen partitions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from inlet.plans import members
from inlet.sinks.topics import publish_in_order, read_topic
from inlet.streaming.csv_members import CsvMemberIngest
from inlet.workspace import new_workspace

LOG = "topic string, part_no int, msg_offset long, msg_key binary, msg_value binary, msg_ts timestamp, ts_type int"


def test_csv_records_land_or_are_set_aside(spark):
    # made-up records: what lands as (name, id, address), or else the reason
    records = {
        "ann,1,Oslo": ("ann", 1, "Oslo"),
        '﻿"a, ""b""",-7,"x\ny",more\r\n': ('a, "b"', -7, "x\ny"),
        "name,id,address": ("name", None, "address"),
        'in"side,12\n': ('in"side', 12, None),
        ',"12\n",': (None, None, None),
        "n," + "9" * 39 + ",": ("n", None, None),
        '"open,1,x': "malformed",
        '"shut"x,1,y': "malformed",
        "a,1,b\nc": "malformed",
        "\n": "empty",
        "": "empty",
        None: "null_payload",
    }
    rows = [("member_profiles_csv", 0, i, None, t if t is None else t.encode(), dt.datetime(2026, 3, 2), 0) for i, t in enumerate(records)]
    job = CsvMemberIngest(spark, "unused", new_workspace(spark, "test_csv_members"))
    for _ in range(2):  # the second time as a replay
        job.land_batch(spark.createDataFrame(rows, LOG), 0)
    landed = [(n, i and Decimal(i), a) for n, i, a in (r for r in records.values() if isinstance(r, tuple))]
    assert sorted(map(str, (tuple(r) for r in job.landed().collect()))) == sorted(map(str, landed))
    aside = {r.raw_text: r.reason for r in job.quarantine().collect()}
    assert aside == {t: r for t, r in records.items() if isinstance(r, str)}


def test_members_keep_their_partition_and_order(spark, sf001):
    found = members.republish_members_by_partition(spark, sf001).collect()
    log = spark.read.parquet(f"{sf001}/topic_messages.parquet")
    changes = {(r.part_no, r.msg_offset): r for r in members.member_changes(log.where("topic = 'member_profiles'").dropDuplicates(["part_no", "msg_offset"])).collect()}
    assert sorted((r.part_no, r.msg_offset) for r in found) == sorted(changes)
    for r in found:
        change = changes[r.part_no, r.msg_offset]
        assert (r.key, r.sink_part_no) == (str(change.id), int(change.id) % 8)
        assert (r.value is None) == change.deleted


def test_published_partitions_are_in_order(spark):
    folder = new_workspace(spark, "test_publish").path("topic")
    rows = spark.range(100).selectExpr("cast(id % 3 as int) AS partition", "99 - id AS place", "cast(id as string) AS key", "'v' AS value")
    publish_in_order(rows, folder, "t", ["place"], 3)
    for part in range(3):
        places = [r.place for r in read_topic(spark, folder).where(f"partition = {part}").collect()]
        assert places == sorted(places)
        assert len(places) in (33, 34)
    with pytest.raises(Exception, match="partition isn't in 0 to 1"):
        publish_in_order(rows, folder, "t", ["place"], 2)
