"""Audit jobs against expected-result SQL and against brute force over the tables."""

from __future__ import annotations

import collections
import os

import pyarrow.parquet as pq
import pytest

from inlet.plans import audit_sql, landing, landing_sql
from tests.conftest import duck
from tests.helpers import bag

LOG = ["topic_messages"]

@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path



@pytest.mark.parametrize(
    "job, sql, views",
    [
        (landing.synthetic_events, landing_sql.SYNTHETIC_EVENTS_SQL, LOG),
    ],
)
def test_matches_expected_sql(spark, tables, job, sql, views):
    got = job(spark, tables).collect()
    want = duck(sql, tables, views)
    assert bag(got) == bag(want)


def test_late_messages_small_blocks(spark, tables):
    from inlet.operators.offsets import late_messages

    log = spark.read.parquet(f"{tables}/topic_messages.parquet")
    assert bag(late_messages(log, block_size=7).collect()) == bag(duck(audit_sql.LATE_MESSAGES_SQL, tables, LOG))


def _distinct(tables_dir):
    rows = pq.read_table(f"{tables_dir}/topic_messages.parquet").to_pylist()
    return list({(r["topic"], r["part_no"], r["msg_offset"]): r for r in rows}.values())


def test_relanded_files_on_built_landings(spark):
    import datetime as dt

    from inlet.operators.offsets import relanded_files

    t = [dt.datetime(2026, 3, 2, h) for h in range(5)]
    # made-up landings: a file, its copy, a later re-landing, a look-alike and a file with lines swapped
    rows = []
    for name, ts, lines in [
        ("a.jsonl", t[0], ["x", "y"]),
        ("a-copy.jsonl", t[1], ["x", "y"]),
        ("a.jsonl", t[2], ["x", "y"]),
        ("b.jsonl", t[3], ["x", "z"]),
        ("c.jsonl", t[4], ["y", "x"]),
    ]:
        rows += [("in", name, i + 1, line, ts) for i, line in enumerate(lines)]
    rows.append(("in", "a.jsonl", 1, "x", t[0]))
    df = spark.createDataFrame(rows, "folder string, file_name string, line_no int, line string, file_ts timestamp")
    got = [tuple(r) for r in relanded_files(df).collect()]
    assert got == [("in", ["a-copy.jsonl", "a.jsonl"], 3, 2, t[0], t[2])]
