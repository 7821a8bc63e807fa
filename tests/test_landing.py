"""The device event landing: stream ingest equals a plain reading of the payloads,
whatever the batch split, and replays change nothing.
"""

from __future__ import annotations

import collections

import pyarrow.parquet as pq

from inlet.plans import landing
from tests.helpers import as_double, as_object, as_string, bag, text_of


def expected_landed(tables_dir):
    rows = pq.read_table(f"{tables_dir}/topic_messages.parquet").to_pylist()
    msgs = {(r["part_no"], r["msg_offset"]): r for r in rows if r["topic"] == "device_events"}
    out = collections.Counter()
    for m in msgs.values():
        o = as_object(text_of(m["msg_value"]))
        if o is None:
            continue
        b = o.get("body") if isinstance(o.get("body"), dict) else {}
        city, phone = as_string(b.get("city")), as_string(b.get("phone"))
        out[(as_string(b.get("user")), as_double(b.get("money")), city or None, phone or None)] += 1
    return bag(out.elements())


def _raw_expected(tables_dir):
    rows = pq.read_table(f"{tables_dir}/topic_messages.parquet").to_pylist()
    msgs = {(r["part_no"], r["msg_offset"]): r for r in rows if r["topic"] == "device_events"}
    out = collections.Counter()
    for m in msgs.values():
        o = as_object(text_of(m["msg_value"]))
        if o is not None:
            b = o.get("body") if isinstance(o.get("body"), dict) else {}
            out[(None, as_double(b.get("money")), as_string(b.get("city")) or None, as_string(b.get("phone")) or None)] += 1
    return out


def test_land_device_events_matches_plain_reading(spark, sf001):
    got = landing.land_device_events(spark, sf001).collect()
    assert bag(got) == expected_landed(sf001)


def test_partition_cap_refuses_whole_write(spark, sf001):
    rows = {r.cap: r for r in landing.partition_cap_check(spark, sf001, caps=(1000, 2)).collect()}
    assert rows[1000].accepted and rows[1000].n_rows_written == sum(expected_landed(sf001).values())
    assert not rows[2].accepted and rows[2].n_rows_written == 0


def test_partition_totals(spark, sf001):
    got = {(r.city, r.phone): (r.n_rows, r.cents, r.n_null_money) for r in landing.partition_totals_check(spark, sf001).collect()}
    want = collections.defaultdict(lambda: [0, 0, 0])
    for (user, money, city, phone), n in _raw_expected(sf001).items():
        w = want[(city, phone)]
        w[0] += n
        if money is None:
            w[2] += n
        else:
            from decimal import ROUND_HALF_UP, Decimal

            w[1] += n * int(Decimal(repr(money * 100)).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    assert got == {k: tuple(v) for k, v in want.items()}


def test_ingest_batch_report(spark, sf001):
    rows = landing.ingest_batch_report(spark, sf001).collect()
    msgs = spark.read.parquet(f"{sf001}/topic_messages.parquet").where("topic = 'device_events'")
    n_messages = msgs.dropDuplicates(["topic", "part_no", "msg_offset"]).count()
    landed = expected_landed(sf001)
    assert sum(r.n_staged for r in rows) == n_messages
    assert sum(r.n_landed for r in rows) == sum(landed.values())
    assert all(r.n_staged == r.n_landed + r.n_quarantined for r in rows)
    assert sum(r.n_partitions for r in rows) == len({(k[2], k[3]) for k in landed})
