"""Typed views of topic messages: device events, member profiles and quarantine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.csv import decode_csv, whole_decimal_from_text
from ..functions.json import (
    CORRUPT,
    DEVICE_EVENT_DDL,
    MEMBER_DDL,
    json_shape,
    once,
    parse_declared,
    parse_exact,
    strict_whole_decimal,
)
from ..functions.text import payload_text, strip_bom
from .schema import parse_ddl

DEVICE_FIELDS = ["ip", "hostname", "user", "city", "money", "phone"]
LANDED_FIELDS = ["user", "money", "city", "phone"]


def quarantine_reason(payload: Column, shape: Column) -> Column:
    """Why a message cannot be landed, or null when it is one JSON object."""
    return (
        F.when(payload.isNull(), F.lit("null_payload"))
        .when(shape == "object", F.lit(None).cast("string"))
        .otherwise(shape)
    )


def parse_device_events(messages: DataFrame, text_col: str | None = None) -> DataFrame:
    """Parse device event payloads against the declared event schema.

    Adds ``text`` (the decoded payload), ``reason`` (null for landable
    messages) and the flat fields ip, hostname, user, city, money, phone.
    ``text_col`` names a column already holding the text, such as a staged one;
    otherwise ``msg_value`` is decoded.
    """
    text = F.col(text_col) if text_col else payload_text(F.col("msg_value"))
    payload = F.col("msg_value") if "msg_value" in messages.columns else F.col(text_col)
    parsed = messages.withColumn("text", text).withColumn("_p", parse_declared(F.col("text"), DEVICE_EVENT_DDL))
    shape = json_shape(F.col("text"), F.col(f"_p.{CORRUPT}"))
    return parsed.select(
        *[c for c in messages.columns if c != "text"],
        "text",
        quarantine_reason(payload, shape).alias("reason"),
        F.col("_p.ip").alias("ip"),
        F.col("_p.hostname").alias("hostname"),
        F.col("_p.body.user").alias("user"),
        F.col("_p.body.city").alias("city"),
        F.col("_p.body.money").alias("money"),
        F.col("_p.body.phone").alias("phone"),
        F.col("_p.body").isNotNull().alias("has_body"),
    )


def landed_events(parsed: DataFrame) -> DataFrame:
    """Rows that land: messages whose text is one JSON object."""
    return parsed.where(F.col("reason").isNull())


def quarantined(parsed: DataFrame) -> DataFrame:
    """Rows set aside, with the reason and the raw text."""
    return parsed.where(F.col("reason").isNotNull())


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add ``text`` and ``reason`` for any topic, without a declared schema."""
    text = payload_text(F.col("msg_value"))
    return messages.withColumn("text", text).withColumn("reason", quarantine_reason(F.col("msg_value"), json_shape(F.col("text"))))


def member_profile(text: Column) -> Column:
    """Struct of a member message: ``shape``, name, id, address and ``is_bad``, as in ``parse_members``.

    One expression gives all of them, so a filter on some parses each text once.
    """

    def checked(text: Column) -> Column:
        return once(
            parse_declared(text, MEMBER_DDL),
            lambda parsed: F.struct(
                json_shape(text, parsed.getField(CORRUPT)).alias("shape"),
                strict_whole_decimal(text, "id", parsed.getField("id")).alias("id"),
                parsed.getField("name").alias("name"),
                parsed.getField("address").alias("address"),
            ),
        )

    def judged(member: Column) -> Column:
        shape, value = member.getField("shape"), member.getField("id").getField("value")
        is_object = shape == "object"
        misfit = is_object & value.isNull() & ~member.getField("id").getField("absent")
        return F.struct(
            shape.alias("shape"),
            F.when(is_object, member.getField("name")).alias("name"),
            F.when(is_object, value).alias("id"),
            F.when(is_object, member.getField("address")).alias("address"),
            F.coalesce(shape.isin("not_object", "malformed") | misfit, F.lit(False)).alias("is_bad"),
        )

    return once(once(text, checked), judged)


def parse_members(messages: DataFrame) -> DataFrame:
    """Member profiles parsed against name STRING, id DECIMAL(38,0), address STRING.

    ``is_bad`` marks text that is not one JSON object and objects whose id did
    not fit (text, a fraction, or more than 38 digits). Empty and null payloads
    give null fields and are not bad. Adds ``shape`` for callers that keep only
    real objects.
    """
    rows = messages.withColumn("_m", member_profile(payload_text(F.col("msg_value"))))
    return rows.select(*[c for c in messages.columns if c != "text"], "_m.*")


def parse_lines(lines: DataFrame, schema: str, text_col: str = "line") -> DataFrame:
    """Parse JSON lines against a schema given beforehand; blank lines are skipped.

    Adds the schema's fields and ``bad_line``. A value that doesn't fit its type
    makes only that field null. The line is then kept in ``bad_line`` as it was,
    and so is one that isn't one JSON object, all of whose fields are null.
    """
    text = F.regexp_replace(strip_bom(F.trim(F.regexp_replace(text_col, r"\A\s+", ""))), r"\A\s+|\s+\z", "")
    rows = lines.withColumn("_t", text).where("_t <> ''").withColumn("_p", parse_declared(F.col("_t"), schema))
    is_object = json_shape(F.col("_t"), F.col(f"_p.{CORRUPT}")) == "object"
    rows = rows.withColumn("_exact", parse_exact(F.col("_t"), parse_ddl(schema)))
    fields = [F.when(is_object, F.col("_exact").getField(c)).alias(c) for c in parse_ddl(schema).fieldNames()]
    bad = ~is_object | F.col(f"_p.{CORRUPT}").isNotNull()
    return rows.select(*lines.columns, *fields, F.when(bad, F.col(text_col)).alias("bad_line"))


def decode_messages(messages: DataFrame, decoder: Callable[[Column], Column] | None = None, schema: str | None = None) -> DataFrame:
    """Decode payload text with a caller's decoder into the fields of its struct.

    ``decoder`` maps the text column to a struct column (for instance a
    ``from_csv`` call); without one, the text is parsed as JSON against
    ``schema``. Empty and null payloads give no row.
    """
    if decoder is None:
        if schema is None:
            raise ValueError("a JSON decoder needs a schema")

        def decoder(text: Column) -> Column:
            return parse_declared(text, schema)

    text = payload_text(F.col("msg_value"))
    rows = messages.withColumn("text", text).where(F.col("text").isNotNull() & (F.col("text") != ""))
    return rows.withColumn("_d", decoder(F.col("text"))).select(*messages.columns, "_d.*")


def decode_member_csv(messages: DataFrame) -> DataFrame:
    """Member profiles sent as one CSV record ``name,id,address`` per message.

    Empty and null payloads give no row. A header line is an ordinary record.
    """
    text = payload_text(F.col("msg_value"))
    rows = messages.withColumn("text", text).where(F.col("text").isNotNull() & (F.col("text") != ""))
    rec = decode_csv(F.col("text"), ["name", "id", "address"])
    return rows.withColumn("_r", rec).select(
        *[c for c in messages.columns],
        F.col("_r.name").alias("name"),
        whole_decimal_from_text(F.col("_r.id")).alias("id"),
        F.col("_r.address").alias("address"),
    )


__all__ = [
    "DEVICE_FIELDS",
    "LANDED_FIELDS",
    "classify_messages",
    "decode_member_csv",
    "decode_messages",
    "landed_events",
    "parse_device_events",
    "parse_lines",
    "parse_members",
    "quarantine_reason",
    "quarantined",
]
