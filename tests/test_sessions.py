"""Sessions of activity against a plain walk over the messages."""

from __future__ import annotations

import collections
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from inlet.plans import streams
from tests.helpers import as_double, as_object, as_string, bag, text_of


def test_user_sessions_brute_force(spark, sf001):
    rows = pq.read_table(f"{sf001}/topic_messages.parquet").to_pylist()
    events = collections.defaultdict(list)
    for m in {(r["part_no"], r["msg_offset"]): r for r in rows if r["topic"] == "device_events"}.values():
        o = as_object(text_of(m["msg_value"]))
        body = o.get("body") if o is not None and isinstance(o.get("body"), dict) else {}
        user, money = as_string(body.get("user")), as_double(body.get("money"))
        if user is not None:
            cents = 0 if money is None else int(Decimal(repr(money * 100)).quantize(Decimal(1), rounding=ROUND_HALF_UP))
            events[user].append((m["msg_ts"], cents))
    want = []
    for user, found in events.items():
        last = None
        for at, cents in sorted(found):
            if last is None or at - last > timedelta(minutes=30):
                want.append([user, at, at, 0, 0])
            last = want[-1][2] = at
            want[-1][3] += 1
            want[-1][4] += cents
    assert bag(streams.user_sessions(spark, sf001).collect()) == bag(want)
