"""Decoding one CSV record per message, as a caller-supplied decoder for a topic.

Records follow RFC 4180: comma separated, a field may be enclosed in double
quotes, inside which commas are data and a doubled quote is one quote.
Empty fields are null; missing trailing fields are null; extra ones are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def is_csv_record(text: Column) -> Column:
    """Whether the text is one record: quoted fields close and end there, and line breaks are only inside them."""
    quoted, plain = r'"[^"]*+(?:""[^"]*+)*+"', r'[^",\r\n][^,\r\n]*+'
    return text.rlike(rf"\A(?:{quoted}|{plain})?+(?:,(?:{quoted}|{plain})?+)*+\z")


def decode_csv(text: Column, field_names: list[str]) -> Column:
    """Struct of string fields decoded from one CSV record."""
    ddl = ", ".join(f"`{n}` STRING" for n in field_names)
    return F.from_csv(text, F.lit(ddl), CSV_OPTIONS)


def whole_decimal_from_text(text: Column) -> Column:
    """DECIMAL(38,0) of text holding a whole number of at most 38 digits, else null."""
    digits = F.regexp_like(text, F.lit(r"\A-?[0-9]{1,38}\z"))
    return F.when(digits, text.try_cast("decimal(38,0)"))
