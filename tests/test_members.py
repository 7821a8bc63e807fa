"""Member parsing and the member table against a plain reading of the topic."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq

from inlet.operators.members import member_versions
from inlet.plans import members
from tests.helpers import bag


def _member_messages(tables_dir):
    rows = pq.read_table(f"{tables_dir}/topic_messages.parquet").to_pylist()
    return list({(r["part_no"], r["msg_offset"]): r for r in rows if r["topic"] == "member_profiles"}.values())


def _fits_id(v):
    if isinstance(v, bool) or not isinstance(v, (int, Decimal)):
        return False
    d = Decimal(v)
    return d == d.to_integral_value() and len(str(abs(int(d)))) <= 38


def test_latest_members_brute_force(spark, sf01):
    state = {}
    counts = {}
    for m in sorted(_member_messages(sf01), key=lambda r: r["msg_offset"]):
        v = m["msg_value"]
        if v is None:
            key = (m["msg_key"] or b"").decode("ascii", "replace")
            if key.isdigit():
                i = int(key)
                counts[i] = counts.get(i, 0) + 1
                if i not in state or state[i][0] < m["msg_offset"]:
                    state[i] = (m["msg_offset"], None)
            continue
        t = v.decode("utf-8", "replace").lstrip("﻿")
        try:
            o = json.loads(t, parse_float=Decimal)
        except ValueError:
            continue
        if not isinstance(o, dict) or not _fits_id(o.get("id")):
            continue
        i = int(Decimal(o["id"]))
        name = o.get("name")
        name = name if name is None or isinstance(name, str) else json.dumps(name, separators=(",", ":"))
        counts[i] = counts.get(i, 0) + 1
        if i not in state or state[i][0] < m["msg_offset"]:
            state[i] = (m["msg_offset"], (name, o.get("address"), m["msg_ts"]))
    want = [(i, s[1][0], s[1][1], s[1][2], counts[i]) for i, s in state.items() if s[1] is not None]
    got = members.latest_member_profile_batch(spark, sf01).collect()
    assert bag(got) == bag(want)
    streamed = members.latest_member_profile(spark, sf01).collect()
    assert bag(streamed) == bag(want)


def test_like_filter_is_case_sensitive(spark, sf01):
    rows = members.filter_like_wildcard(spark, sf01).collect()
    assert rows and all(r.city.startswith("hangzhou") for r in rows)


def test_preview_cuts_cells(spark, sf01):
    rows = members.preview_first_rows(spark, sf01).collect()
    assert [r.rank for r in rows] == [1, 2, 3, 4, 5]
    assert all(len(r.id) == 20 and r.id.endswith("...") for r in rows if r.id)


def test_member_table_over_many_batches(spark, sf01, tmp_path):
    from inlet.streaming.members import MemberTable
    from inlet.workspace import new_workspace

    log = spark.read.parquet(f"{sf01}/topic_messages.parquet").where("topic = 'member_profiles'")
    folder = str(tmp_path / "members_log")
    # the same messages in several files, oldest offsets first, with a re-read file at the end
    log.repartitionByRange(4, "msg_offset").write.parquet(folder)
    log.limit(50).write.mode("append").parquet(folder)
    ws = new_workspace(spark, "test_members")
    table = MemberTable(spark, ws, buckets=4)
    table.run(folder, ws.path("ck"), max_files_per_trigger=1)
    assert bag(table.members().collect()) == bag(members.latest_member_profile_batch(spark, sf01).collect())


def test_member_versions(spark):
    ddl = "id decimal(38,0), deleted boolean, name string, address string, msg_offset long, part_no int, msg_ts timestamp"
    at = [datetime(2026, 3, day) for day in range(1, 10)]
    one, two = Decimal(1), Decimal(2)
    changes = [
        (one, True, None, None, 0, 0, at[0]),  # nothing to delete yet
        (one, False, "ann", None, 1, 0, at[1]),
        (one, False, "ann", None, 1, 1, at[2]),  # says the same
        (one, False, "ann", "rome", 2, 0, at[3]),
        (one, True, None, None, 3, 0, at[5]),
        (one, True, None, None, 4, 0, at[6]),
        (one, False, "ann", "rome", 5, 0, at[4]),  # back again, with an earlier time
        (two, False, None, None, 9, 0, at[8]),
    ]
    got = member_versions(spark.createDataFrame(changes[::-1], ddl)).collect()
    assert bag(got) == bag([
        (one, 1, "ann", None, at[1], at[3]),
        (one, 2, "ann", "rome", at[3], at[5]),
        (one, 3, "ann", "rome", at[4], None),
        (two, 1, None, None, at[8], None),
    ])


def test_open_versions_are_the_latest_profiles(spark, sf001):
    history = members.member_profile_history(spark, sf001).where("valid_to IS NULL").select("id", "name", "address")
    latest = members.latest_member_profile_batch(spark, sf001).select("id", "name", "address")
    assert bag(history.collect()) == bag(latest.collect())
