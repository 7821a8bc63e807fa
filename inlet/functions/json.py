"""Parsing message text against a declared schema, and telling bad messages apart.

Declared parsing uses Spark's ``from_json`` in PERMISSIVE mode: keys match
case-sensitively, unknown keys are ignored and a value that does not fit its
type nulls only that field (partial results). The rules this gives, which the
ingest jobs rely on:

* a quoted number never becomes a BIGINT or DOUBLE; whole numbers become doubles;
* an object or array given for a STRING field becomes its compact JSON text;
* a top-level array, a scalar or truncated text yields no fields and is flagged.

``from_json`` is lenient in one place the ingest rules are not: a DECIMAL
field accepts quoted digits and rounds fractions. ``strict_whole_decimal``
closes that gap for identifier fields.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from .text import is_blank, strip_bom

CORRUPT = "_corrupt_record"

# The device event payload as producers send it.
DEVICE_EVENT_DDL = (
    "ip BIGINT, hostname STRING, "
    "body STRUCT<user: STRING, city: STRING, money: DOUBLE, phone: STRING>"
)

# The member profile payload: id is an arbitrary-precision integer.
MEMBER_DDL = "name STRING, id DECIMAL(38,0), address STRING"

PERMISSIVE = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once for each row, however often it is used.

    Spark computes an expression anew wherever it occurs in a condition, which
    is costly when that expression parses a text.
    """
    return F.transform(F.array(value), use).getItem(0)


def with_corrupt_field(schema: str | StructType) -> StructType:
    """The schema plus a trailing ``_corrupt_record`` string field."""
    st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    if CORRUPT in st.fieldNames():
        return st
    return StructType(list(st.fields)).add(CORRUPT, "string")


def parse_declared(text: Column, schema: str | StructType) -> Column:
    """Struct of the declared fields plus ``_corrupt_record`` (set for any bad record)."""
    return F.from_json(strip_bom(text), with_corrupt_field(schema), PERMISSIVE)


def json_shape(text: Column, corrupt: Column | None = None) -> Column:
    """Classify message text: ``object``, ``not_object``, ``malformed``, ``empty`` or null.

    ``corrupt`` is the ``_corrupt_record`` of a declared parse of the same text.
    When given, the extra object check runs only for flagged rows, so clean
    messages are parsed once.
    """

    def shape(t: Column) -> Column:
        # parsers stop after the first value: in brackets, text behind it shows
        alone = (F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1) & F.json_object_keys(F.concat(F.lit('{"m":'), t, F.lit("}"))).isNotNull()
        strict = F.from_json(t, f"{CORRUPT} STRING", PERMISSIVE).getField(CORRUPT).isNull()
        is_object = F.json_object_keys(t).isNotNull() & alone & strict
        classified = (
            F.when(is_blank(t), F.lit("empty"))
            .when(is_object, F.lit("object"))
            .when(F.try_parse_json(t).isNotNull() & alone, F.lit("not_object"))
            .otherwise(F.lit("malformed"))
        )
        if corrupt is not None:
            classified = F.when(corrupt.isNull() & ~is_blank(t) & alone, F.lit("object")).otherwise(classified)
        return classified

    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(once(strip_bom(text), shape))


def numbers_as_text(text: Column) -> Column:
    """The JSON text with every number in quotes, so that parsing it as a string gives the number as it was sent."""
    string = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
    return F.regexp_replace(text, rf'(?s)\G((?:[^"0-9-]++|{string})*+)(-?[0-9][0-9.eE+-]*+)', '$1"$2"')


def text_fields(schema: StructType) -> StructType:
    """The STRING fields of a schema, within the structs that they are in."""
    found = StructType()
    for field in schema.fields:
        if isinstance(field.dataType, StringType):
            found.add(field)
        elif isinstance(field.dataType, StructType) and (inner := text_fields(field.dataType)).fields:
            found.add(field.name, inner)
    return found


def parse_exact(text: Column, schema: StructType) -> Column:
    """``parse_declared``, but numbers given for STRING fields keep the text that was sent.

    Spark reads such a number as a double first, which turns 1.50 into 1.5.
    The text with numbers in quotes is therefore parsed too, but only for the
    STRING fields: a quoted number fits no other type, and each misfit costs
    more than the parse.
    """
    t = strip_bom(text)

    def merged(parsed: Column, quoted: Column, struct: StructType, texts: StructType) -> list[Column]:
        fields = []
        for field in struct.fields:
            value, as_sent = parsed.getField(field.name), quoted.getField(field.name)
            if isinstance(field.dataType, StructType):
                inner = texts[field.name].dataType if field.name in texts.names else StructType()
                value = F.when(value.isNotNull(), F.struct(*merged(value, as_sent, field.dataType, inner)))
            elif isinstance(field.dataType, StringType):
                value = F.when(value.rlike(r"\A[\[{]"), value).otherwise(F.coalesce(as_sent, value))
            fields.append(value.alias(field.name))
        return fields

    texts = text_fields(schema)
    as_sent = F.from_json(numbers_as_text(t), with_corrupt_field(texts), PERMISSIVE)
    both = F.struct(parse_declared(t, schema).alias("parsed"), as_sent.alias("as_sent"))
    return once(both, lambda b: F.struct(*merged(b.getField("parsed"), b.getField("as_sent"), schema, texts)))


def is_whole_number(text: Column) -> Column:
    """Whether the text of a JSON number, in any notation, stands for a whole number."""

    def whole(number: Column) -> Column:
        part = lambda group: F.regexp_extract(number, r"\A-?(\d+)(?:\.(\d+))?(?:[eE]([+-]?\d+))?\z", group)
        digits = F.concat(part(1), part(2))
        significant = F.length(F.regexp_replace(digits, r"0+\z", ""))
        exponent = F.when(part(3) == "", 0).otherwise(part(3).try_cast("int"))
        # places after the decimal point that hold something other than zero
        return (digits != "") & ((significant == 0) | (F.length(part(2)) - exponent - (F.length(digits) - significant) <= 0))

    return once(text, lambda number: number.rlike(r"\A-?\d+\z") | whole(number))


def strict_whole_decimal(text: Column, field: str, lenient_value: Column) -> Column:
    """Struct of a JSON number field that must be a whole number: its ``value``, and whether it is ``absent``.

    ``lenient_value`` is what ``from_json`` produced for the field as
    DECIMAL(38,0). The value is null unless the field is a JSON number (not
    text) that is whole and has at most 38 digits. JSON null counts as absent.
    """
    t = strip_bom(text)
    is_number = F.from_json(t, f"`{field}` DOUBLE").getField(field).isNotNull()

    def checked(as_text: Column) -> Column:
        value = F.when(lenient_value.isNotNull() & is_whole_number(as_text) & is_number, lenient_value)
        return F.struct(value.alias("value"), as_text.isNull().alias("absent"))

    return once(F.from_json(numbers_as_text(t), f"`{field}` STRING").getField(field), checked)


def encode_json(struct_col: Column) -> Column:
    """Compact JSON text of a struct; null fields are left out, a null struct gives null."""
    return F.to_json(struct_col, {"ignoreNullFields": "true"})
