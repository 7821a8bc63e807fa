"""The schema registry: current schema per topic, version compatibility and
validation of messages against a declared schema.

The registry is a small table (a row per registered version). Its DDL texts
are parsed on the driver into StructTypes; everything over messages is
built from Spark expressions. Validation walks each message as a VARIANT,
guided by the declared schema, so it needs one parse per message.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
)

from ..functions.json import is_whole_number, json_shape
from ..functions.text import payload_text, strip_bom


def chosen_versions(registry: DataFrame) -> DataFrame:
    """One schema per (topic, version): the latest registration, ties to the smaller DDL text."""
    rows = registry.where(F.col("schema_ddl").isNotNull()).distinct()
    w = Window.partitionBy("topic", "version").orderBy(F.col("registered_at").desc(), F.col("schema_ddl").asc())
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def latest_schemas(registry: DataFrame) -> DataFrame:
    """One row per topic (compared exactly): its highest version's chosen schema."""
    chosen = chosen_versions(registry)
    w = Window.partitionBy("topic").orderBy(F.col("version").desc())
    return chosen.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def schema_periods(registry: DataFrame) -> DataFrame:
    """When which schema was current: ``topic, since, until, version, schema_ddl``; the last ``until`` is null.

    A period starts with each registration, and its schema is the one that
    ``latest_schemas`` picks from what was registered by then.
    """
    known = registry.where(F.col("schema_ddl").isNotNull())
    starts = known.select("topic", F.col("registered_at").alias("since")).distinct()
    best = Window.partitionBy("topic", "since").orderBy(F.desc("version"), F.desc("registered_at"), "schema_ddl")
    picked = starts.join(known, "topic").where("registered_at <= since").withColumn("_n", F.row_number().over(best)).where("_n = 1")
    until = F.lead("since").over(Window.partitionBy("topic").orderBy("since"))
    return picked.select("topic", "since", until.alias("until"), "version", "schema_ddl")


# -- validation ------------------------------------------------------------

_INTEGRAL = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _child(node: Column, key: str) -> Column:
    return F.try_variant_get(node, "$[" + json.dumps(key) + "]", "variant")


def _is_decimal_kind(kind: Column) -> Column:
    return kind.startswith("DECIMAL")


def _fits(node: Column, kind: Column, dt: DataType) -> Column:
    """Whether a present, non-null JSON value fits a declared type."""
    numeric = kind.isin(*_INTEGRAL, "DOUBLE", "FLOAT") | _is_decimal_kind(kind)
    if isinstance(dt, StringType):
        return F.lit(True)
    if isinstance(dt, (LongType, IntegerType, ShortType, ByteType)):
        spark_type = dt.simpleString()
        return kind.isin(*_INTEGRAL) & F.try_variant_get(node, "$", spark_type).isNotNull()
    if isinstance(dt, (DoubleType, FloatType)):
        return numeric
    if isinstance(dt, DecimalType):
        as_dec = F.try_variant_get(node, "$", f"decimal({dt.precision},{dt.scale})")
        whole = as_dec.isNotNull() & is_whole_number(F.to_json(node))
        return numeric & whole if dt.scale == 0 else numeric & as_dec.isNotNull()
    if isinstance(dt, BooleanType):
        return kind == "BOOLEAN"
    if isinstance(dt, StructType):
        return kind.startswith("OBJECT")
    if isinstance(dt, ArrayType):
        return kind.startswith("ARRAY")
    return F.try_variant_get(node, "$", dt.simpleString()).isNotNull()


def _problems(node: Column, schema: StructType, prefix: str) -> tuple[list[Column], list[Column]]:
    """Columns holding arrays of mismatching paths and of undeclared-key paths under ``node``."""
    mismatches: list[Column] = []
    unknowns: list[Column] = []
    declared = [f.name for f in schema.fields]
    keys = F.map_keys(F.try_variant_get(node, "$", "map<string,variant>"))
    undeclared = F.filter(keys, lambda k: ~k.isin(*declared)) if declared else keys
    unknowns.append(F.transform(undeclared, lambda k: F.concat(F.lit(prefix), k)))
    for f in schema.fields:
        child = _child(node, f.name)
        kind = F.schema_of_variant(child)
        present = child.isNotNull() & (kind != "VOID")
        bad = present & ~_fits(child, kind, f.dataType)
        mismatches.append(F.when(bad, F.array(F.lit(prefix + f.name))).otherwise(F.array().cast("array<string>")))
        if isinstance(f.dataType, StructType):
            sub_m, sub_u = _problems(child, f.dataType, prefix + f.name + ".")
            is_obj = present & kind.startswith("OBJECT")
            empty = F.array().cast("array<string>")
            mismatches += [F.when(is_obj, m).otherwise(empty) for m in sub_m]
            unknowns += [F.when(is_obj, u).otherwise(empty) for u in sub_u]
    return mismatches, unknowns


def _check_columns(schema: StructType) -> tuple[Column, Column]:
    """Sorted arrays of mismatching and of undeclared paths for a message parsed as ``_v``."""
    mismatches, unknowns = _problems(F.col("_v"), schema, "")
    return F.array_sort(F.flatten(F.array(*mismatches))), F.array_sort(F.flatten(F.array(*unknowns)))


def _validate(messages: DataFrame, cases: list[tuple[Column, StructType]]) -> DataFrame:
    text = strip_bom(payload_text(F.col("msg_value")))
    df = messages.withColumn("_t", text).withColumn("_v", F.try_parse_json(F.col("_t")))
    is_object = F.coalesce(json_shape(F.col("_t")) == "object", F.lit(False))
    empty = F.array().cast("array<string>")
    mism, unk = empty, empty
    for condition, schema in reversed(cases):
        m, u = _check_columns(schema)
        mism = F.when(condition, m).otherwise(mism)
        unk = F.when(condition, u).otherwise(unk)
    df = df.withColumn("_obj", is_object).withColumn("_m", mism).withColumn("_u", unk)
    problem = (
        F.when(~F.col("_obj"), F.lit("not_object"))
        .when(F.size("_m") > 0, F.lit("type_mismatch"))
        .when(F.size("_u") > 0, F.lit("unknown_key"))
    )
    path = F.when(F.size("_m") > 0, F.col("_m")[0]).when(F.size("_u") > 0, F.col("_u")[0])
    return df.withColumn("problem", problem).withColumn("path", F.when(F.col("_obj"), path)).drop(
        "_t", "_v", "_obj", "_m", "_u"
    )


def validate_messages_by_topic(messages: DataFrame, schemas: dict[str, StructType]) -> DataFrame:
    """Add ``problem`` and ``path``: each message's first problem against its topic's schema.

    not_object (null payload or not one JSON object) comes first, then
    type_mismatch, then unknown_key; ``path`` is the smallest offending path
    in code-point order. One pass: each message is parsed once as a VARIANT
    and only its own topic's checks run (a CASE on the topic).
    """
    return _validate(messages, [(F.col("topic") == t, s) for t, s in schemas.items()])


def validate_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """Like ``validate_messages_by_topic``, with one schema for every message."""
    return _validate(messages, [(F.lit(True), schema)])
