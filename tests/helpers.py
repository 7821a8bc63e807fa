"""Comparison helpers and a plain-Python reading of message payloads."""

from __future__ import annotations

import collections
import datetime as dt
import json
from decimal import Decimal


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def text_of(payload: bytes | None) -> str | None:
    if payload is None:
        return None
    text, at = "", 0
    while at < len(payload):  # each byte that belongs to no valid sequence counts by itself
        for size in (1, 2, 3, 4):
            try:
                text += payload[at : at + size].decode()
                break
            except UnicodeDecodeError:
                continue
        else:
            text, size = text + "\ufffd", 1
        at += size
    return text


def as_object(text: str | None):
    """The JSON object in a payload text, or None when it is not one object."""
    if text is None:
        return None
    t = text[1:] if text.startswith("﻿") else text
    if not t.strip(" \t\r\n"):
        return None
    try:
        o = json.loads(t)
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


def as_string(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def as_double(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
