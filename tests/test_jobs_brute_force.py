"""Jobs against a plain-Python reading of the same tables."""

from __future__ import annotations

import collections
import csv
import io
import json
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from inlet.plans import landing, members, streams
from tests.helpers import as_double, as_object, as_string, bag, text_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path



@pytest.fixture(scope="module")
def messages(tables):
    rows = pq.read_table(f"{tables}/topic_messages.parquet").to_pylist()
    return list({(r["topic"], r["part_no"], r["msg_offset"]): r for r in rows}.values())


@pytest.fixture(scope="module")
def lines(tables):
    return pq.read_table(f"{tables}/landed_lines.parquet").to_pylist()


def kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float, Decimal)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def walk(obj, prefix=""):
    for k, v in obj.items():
        path = prefix + k
        yield path, v
        if isinstance(v, dict):
            yield from walk(v, path + ".")


def test_flatten_device_events(spark, tables, messages):
    want = []
    for m in messages:
        if m["topic"] != "device_events":
            continue
        o = as_object(text_of(m["msg_value"]))
        if o is None:
            continue
        b = o.get("body") if isinstance(o.get("body"), dict) else {}
        ip = o.get("ip")
        ip = ip if isinstance(ip, int) and not isinstance(ip, bool) and -(2**63) <= ip < 2**63 else None
        want.append((
            m["part_no"], m["msg_offset"], m["msg_ts"], ip, as_string(o.get("hostname")),
            as_string(b.get("user")), as_string(b.get("city")), as_double(b.get("money")), as_string(b.get("phone")),
        ))
    assert bag(landing.flatten_device_events(spark, tables).collect()) == bag(want)


def _csv_decimal(s):
    if s is None or s == "":
        return None
    t = s.strip()
    if t.lstrip("+-").isdigit() and len(t.lstrip("+-")) <= 38 and t == s:
        return Decimal(t)
    return None


def test_decode_csv_member_topic(spark, tables, messages):
    want = []
    for m in messages:
        if m["topic"] != "member_profiles_csv":
            continue
        t = text_of(m["msg_value"])
        if not t:
            continue
        rec = next(csv.reader(io.StringIO(t)), [])
        rec = (rec + [None, None, None])[:3]
        rec = [None if x == "" else x for x in rec]
        want.append((m["part_no"], m["msg_offset"], rec[0], _csv_decimal(rec[1]), rec[2]))
    assert bag(members.decode_csv_member_topic(spark, tables).collect()) == bag(want)


def _member(m):
    """(shape ok, name, id, address, is_bad) of a member message, as plain Python reads it."""
    t = text_of(m["msg_value"])
    if t is None or not (t[1:] if t.startswith("﻿") else t).strip(" \t\r\n"):
        return None
    try:
        o = json.loads(t[1:] if t.startswith("﻿") else t, parse_float=Decimal)
    except ValueError:
        return ("bad", None, None, None, True)
    if not isinstance(o, dict):
        return ("bad", None, None, None, True)
    i = o.get("id")
    fits = i is None or (
        not isinstance(i, bool) and isinstance(i, (int, Decimal)) and Decimal(i) == Decimal(i).to_integral_value()
        and len(str(abs(int(Decimal(i))))) <= 38
    )
    idv = int(Decimal(i)) if i is not None and fits else None
    return ("object", as_string(o.get("name")), idv, as_string(o.get("address")), not fits)


def test_parse_declared_member_json(spark, tables, messages):
    want = []
    for m in messages:
        if m["topic"] != "member_profiles":
            continue
        r = _member(m)
        want.append((m["part_no"], m["msg_offset"], *(r[1:] if r else (None, None, None, False))))
    assert bag(members.parse_declared_member_json(spark, tables).collect()) == bag(want)


def test_stream_sql_view_and_member_topic(spark, tables, messages):
    groups = collections.defaultdict(lambda: [0, 0])
    selected = []
    for m in messages:
        if m["topic"] != "member_profiles":
            continue
        r = _member(m)
        if not r or r[0] != "object":
            continue
        g = groups[r[3]]
        g[0] += 1
        g[1] += r[2] is not None
        if r[3] == "hangzhou":
            selected.append((r[1], r[2], r[3]))
    assert bag(streams.stream_sql_view(spark, tables).collect()) == bag([(k, v[0], v[1]) for k, v in groups.items()])
    got = streams.member_stream_to_topic(spark, tables).collect()
    assert bag([(r.name, r.user_id, r.city) for r in got]) == bag(selected)
    for r in got:
        doc = json.loads(r.value, parse_float=Decimal)
        assert list(doc) == [k for k, v in (("name", r.name), ("user_id", r.user_id), ("city", r.city)) if v is not None]
        assert " " not in r.value.replace(r.name or "", "").replace(r.city or "", "")


def _watched(lines, folder="inbox/device_events"):
    rows = {(r["file_name"], r["file_ts"], r["line_no"]): r for r in lines if r["folder"] == folder}
    first = {}
    for (name, ts, _), _r in rows.items():
        first[name] = min(first.get(name, ts), ts)
    out = []
    for (name, ts, no), r in rows.items():
        if ts == first[name]:
            v = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
            out.append((name, no, v))
    return out


def test_watch_folder_and_bridge(spark, tables, lines):
    watched = _watched(lines)
    assert bag(streams.watch_folder_console(spark, tables).collect()) == bag(watched)
    want = [(f"{n}#{no}", v) for n, no, v in watched if v.strip(" \t\r\n")]
    assert bag(streams.lines_to_topic(spark, tables).collect()) == bag(want)


def test_file_landing_to_table(spark, tables, lines):
    want = []
    for _, _, v in _watched(lines):
        t = v[1:] if v.startswith("﻿") else v
        if not t.strip(" \t\r\n"):
            continue
        o = as_object(t)
        if o is None:
            continue
        b = o.get("body") if isinstance(o.get("body"), dict) else {}
        want.append((as_string(b.get("user")), as_double(b.get("money")), as_string(b.get("city")) or None, as_string(b.get("phone")) or None))
    assert bag(streams.file_landing_to_table(spark, tables).collect()) == bag(want)


def test_resume_from_group_offsets(spark, tables, messages):
    commits = pq.read_table(f"{tables}/consumer_offsets.parquet").to_pylist()
    latest = {}
    for c in {tuple(sorted(c.items())): c for c in commits}.values():
        if c["group_id"] != "landing-events" or c["topic"] != "device_events":
            continue
        k = c["part_no"]
        if k not in latest or (c["committed_at"], c["committed_offset"]) > latest[k]:
            latest[k] = (c["committed_at"], c["committed_offset"])
    want = []
    for m in messages:
        if m["topic"] != "device_events":
            continue
        start = latest.get(m["part_no"], (None, -1))[1]
        if start < 0 or m["msg_offset"] >= start:
            want.append((m["part_no"], m["msg_offset"], text_of(m["msg_value"])))
    assert bag(streams.resume_from_group_offsets(spark, tables).collect()) == bag(want)


def test_encode_round_trip(spark, tables):
    from pyspark.sql import functions as F

    enc = streams.encode_events_json(spark, tables)
    flat = landing.flatten_device_events(spark, tables)
    back = enc.select("part_no", "msg_offset", "value", F.from_json("value", "ip BIGINT, hostname STRING, body STRUCT<user: STRING, city: STRING, money: DOUBLE, phone: STRING>").alias("r"))
    joined = back.join(flat, ["part_no", "msg_offset"])
    mism = joined.where(
        ~(F.col("r.ip").eqNullSafe(F.col("ip")) & F.col("r.hostname").eqNullSafe(F.col("hostname"))
          & F.col("r.body.user").eqNullSafe(F.col("user")) & F.col("r.body.city").eqNullSafe(F.col("city"))
          & F.col("r.body.money").eqNullSafe(F.col("money")) & F.col("r.body.phone").eqNullSafe(F.col("phone")))
    )
    assert mism.count() == 0
    assert enc.where(F.col("value").contains("null")).count() == 0
    assert enc.count() == flat.count()


def test_approximations_within_bounds(spark, tables):
    from pyspark.sql import functions as F

    rows = landing.landed_rows(spark, tables)
    exact_pairs = rows.select("city", "phone").distinct().count()
    est = landing.approx_distinct_partitions(spark, tables).first().estimate
    assert abs(est - exact_pairs) <= 0.05 * exact_pairs
    events = landing.flatten_device_events(spark, tables)
    for r in landing.approx_field_cardinality(spark, tables).collect():
        exact = events.where(F.col(r.field).isNotNull()).select(r.field).distinct().count()
        assert abs(r.estimate - exact) <= 0.05 * max(exact, 1), r.field
    money = collections.defaultdict(list)
    for r in rows.select("city", "money").collect():
        if r.money is not None:
            money[r.city].append(r.money)
    for r in landing.approx_money_quantiles(spark, tables).collect():
        vals = sorted(money.get(r.city, []))
        assert r.n == len(vals)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if not vals:
                assert est is None
                continue
            assert est in vals
            ranks = [i for i, v in enumerate(vals) if v == est]
            assert any(abs(i - q * len(vals)) <= 0.01 * len(vals) + 1 for i in ranks)


def test_top_users(spark, tables):
    rows = landing.landed_rows(spark, tables).collect()
    counts = collections.Counter(r.user for r in rows if r.user is not None)
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    want = [(i + 1, u, n, n / len(rows)) for i, (u, n) in enumerate(top)]
    assert bag(landing.top_users_by_messages(spark, tables).collect()) == bag(want)
