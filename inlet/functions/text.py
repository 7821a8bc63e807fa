"""Turning message payload bytes into text.

A payload is decoded as UTF-8; every byte that is not part of a valid sequence
becomes one U+FFFD, and valid text is untouched.
JSON parsing additionally ignores one leading byte-order mark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid UTF-8 sequences of two to four bytes, one character for each byte.
SEQUENCES = "|".join([
    r"[\xC2-\xDF][\x80-\xBF]",
    r"\xE0[\xA0-\xBF][\x80-\xBF]",
    r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}",
    r"\xED[\x80-\x9F][\x80-\xBF]",
    r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
    r"[\xF1-\xF3][\x80-\xBF]{3}",
    r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
])
BOM = "﻿"


def payload_text(payload: Column) -> Column:
    """UTF-8 text of a binary payload, bad bytes as U+FFFD; null stays null."""
    text = payload.cast("string")
    # one character for each byte: marks surround what is not a valid sequence, and nothing else
    marked = F.regexp_replace(F.decode(payload, "ISO-8859-1"), f"({SEQUENCES})|([\\x80-\\xFF])", "$1\uE000$2\uE001")
    replaced = F.regexp_replace(F.regexp_replace(marked, "\uE000[\\x80-\\xFF]\uE001", "\u00EF\u00BF\u00BD"), "\uE000\uE001", "")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.decode(F.encode(replaced, "ISO-8859-1"), "UTF-8"))


def strip_bom(text: Column) -> Column:
    """Drop one leading U+FEFF, as JSON readers do for a byte-order mark."""
    return F.when(text.startswith(BOM), F.substr(text, F.lit(2))).otherwise(text)


def is_blank(text: Column) -> Column:
    """True when nothing but JSON white space (space, tab, CR, LF) is left."""
    return F.regexp_like(text, F.lit(r"^[ \t\r\n]*$"))


def drop_one_trailing_cr(line: Column) -> Column:
    """Remove one trailing carriage return, as a line reader does for CRLF files."""
    return F.regexp_replace(line, r"\r\z", "")
