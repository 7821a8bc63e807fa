"""Laws and brute-force checks for landing variants, archives and publishing."""

from __future__ import annotations

import collections
import json
import unicodedata

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from inlet.plans import landing, schemas, streams
from inlet.sinks.tables import spread_by_size
from tests.helpers import as_double, as_object, as_string, bag, text_of


@pytest.fixture(scope="module")
def device_messages(sf01):
    rows = pq.read_table(f"{sf01}/topic_messages.parquet").to_pylist()
    return [m for m in {(r["topic"], r["part_no"], r["msg_offset"]): r for r in rows}.values() if m["topic"] == "device_events"]


def body_of(m):
    o = as_object(text_of(m["msg_value"]))
    if o is None:
        return None
    return o.get("body") if isinstance(o.get("body"), dict) else {}


def test_spread_splits_a_hot_partition(spark):
    rows = spark.range(10_000).select(
        F.when(F.col("id") < 9_000, F.lit("hot")).otherwise(F.concat(F.lit("c"), (F.col("id") % 7).cast("string"))).alias("city"),
        F.col("id"),
    )
    spread = spread_by_size(spark, rows, ["city"], rows_per_file=1_000, cap=100)
    per_task = spread.groupBy(F.spark_partition_id().alias("task"), "city").count()
    hot_tasks = per_task.where(F.col("city") == "hot").count()
    assert hot_tasks > 1
    assert bag(spread.collect()) == bag(rows.collect())


def test_canonical_partitions_laws(spark, sf01):
    rows = streams.canonical_city_partitions(spark, sf01).collect()
    for r in rows:
        for v in (r.city, r.phone):
            if v is not None:
                assert v == unicodedata.normalize("NFC", v.strip().lower()) and v != ""
    assert len(rows) == landing.landed_rows(spark, sf01).count()


def test_archive_keeps_payloads_per_topic_day(spark, sf01):
    rows = pq.read_table(f"{sf01}/topic_messages.parquet").to_pylist()
    msgs = {(r["topic"], r["part_no"], r["msg_offset"]): r for r in rows}
    want = []
    for m in msgs.values():
        if m["msg_value"] is None:
            continue
        t = text_of(m["msg_value"])
        if t.endswith("\n"):
            t = t[:-1]
        want.append((m["topic"], m["msg_ts"].date(), t))
    assert bag(streams.archive_messages_to_folder(spark, sf01).collect()) == bag(want)


def test_per_batch_sql_filter(spark, sf01, device_messages):
    want = []
    for m in device_messages:
        b = body_of(m)
        if b is None:
            continue
        money = as_double(b.get("money"))
        if money is not None and money >= 1000:
            want.append((as_string(b.get("user")), money, as_string(b.get("city")) or None, as_string(b.get("phone")) or None))
    assert bag(streams.per_batch_sql_filter(spark, sf01).collect()) == bag(want)


def test_evolving_landing_columns(spark, sf01, device_messages):
    want = []
    for m in device_messages:
        b = body_of(m)
        if b is None:
            continue
        want.append((
            as_string(b.get("user")), as_double(b.get("money")), as_string(b.get("app_ver")), as_string(b.get("note")),
            as_string(b.get("city")) or None, as_string(b.get("phone")) or None,
        ))
    assert bag(schemas.land_device_events_evolving(spark, sf01).collect()) == bag(want)


def test_add_nullable_column(spark, sf01, device_messages):
    import datetime as dt

    cut = dt.datetime(2026, 3, 12, tzinfo=dt.timezone.utc)
    want = []
    for m in device_messages:
        b = body_of(m)
        if b is None:
            continue
        ts = m["msg_ts"] if m["msg_ts"].tzinfo else m["msg_ts"].replace(tzinfo=dt.timezone.utc)
        app = b.get("app_ver") if ts >= cut and isinstance(b.get("app_ver"), str) else None
        want.append((as_string(b.get("user")), as_double(b.get("money")), app, as_string(b.get("city")) or None, as_string(b.get("phone")) or None))
    assert bag(schemas.add_nullable_column(spark, sf01).collect()) == bag(want)


def test_merge_legacy_has_no_phone_before_the_split(spark, sf01, device_messages):
    import datetime as dt

    cut = dt.datetime(2026, 3, 7, tzinfo=dt.timezone.utc)
    want = []
    for m in device_messages:
        o = as_object(text_of(m["msg_value"]))
        if o is None:
            continue
        b = o.get("body") if isinstance(o.get("body"), dict) else {}
        ts = m["msg_ts"] if m["msg_ts"].tzinfo else m["msg_ts"].replace(tzinfo=dt.timezone.utc)
        ip = o.get("ip") if isinstance(o.get("ip"), int) and not isinstance(o.get("ip"), bool) else None
        phone = as_string(b.get("phone")) if ts >= cut else None
        want.append((ip, as_string(o.get("hostname")), as_string(b.get("user")), as_string(b.get("city")), as_double(b.get("money")), phone))
    assert bag(schemas.merge_legacy_and_current(spark, sf01).collect()) == bag(want)


def test_publish_and_csv_topics_round_trip(spark, sf01):
    pub = streams.publish_device_events(spark, sf01)
    assert pub.count() == landing.flatten_device_events(spark, sf01).count()
    assert pub.where(F.col("value").contains("null")).count() == 0
    for r in streams.csv_members_to_json_topic(spark, sf01).collect():
        doc = json.loads(r.value)
        assert r.key == str(r.id)
        assert list(doc) == [k for k, v in (("name", r.name), ("id", r.id), ("address", r.address)) if v is not None]


def test_spread_batch_partitions_keeps_rows(spark, sf01):
    got = streams.spread_batch_partitions(spark, sf01).collect()
    want = [(r.part_no, r.msg_offset, r.value) for r in streams.stream_dedup_messages(spark, sf01).where("topic = 'device_events'").collect()]
    assert bag(got) == bag(want)
    assert collections.Counter((r.part_no, r.msg_offset) for r in got).most_common(1)[0][1] == 1
