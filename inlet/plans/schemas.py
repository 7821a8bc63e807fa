"""Jobs over schemas: the registry, inference, evolution, merging and lookup."""

from __future__ import annotations

import datetime as dt
import functools
import io
import sys
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..catalog.tables import create_empty_table, table_schema
from ..functions.json import encode_json, once, parse_declared
from ..functions.text import payload_text
from ..operators import inference, registry
from ..operators.messages import classify_messages, landed_events, parse_device_events, parse_lines
from ..operators.schema import leaf_paths, merge_paths_known_wins, merge_strict, select_fields, unite_by_name
from ..sinks.tables import spread_for_write
from ..sources import table_path
from ..sources.folders import folder_lines
from ..sources.topics import distinct_messages, read_topic_log, subscribe
from ..streaming.evolving import EvolvingIngest
from ..streaming.topic_tables import TopicTables, declared_row
from ..workspace import new_workspace
from .guards import RefusalMissing, must_fail
from .landing import device_events

SAMPLES_FOLDER = "inbox/samples"
SAMPLES_DDL = "a STRING, z DOUBLE, tags ARRAY<STRING>, t STRING, meta STRUCT<k: BIGINT>"
JSON_TOPICS = ("device_events", "member_profiles", "ops_heartbeat")
PREVIEW_ROWS = 5
PREVIEW_WIDTH = 20


def _registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "topic_schemas"))


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic_log(spark, table_path(data_dir, "topic_messages"))


def registry_latest_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current declared value schema of each topic, with its column names."""
    reg = _registry(spark, data_dir)
    latest = registry.latest_schemas(reg).join(registry.ddl_catalog(spark, reg), "schema_ddl")
    return latest.select("topic", "version", "schema_ddl", "registered_at", "columns")


def registered_schema(spark: SparkSession, data_dir: str, topic: str, version: int | None = None) -> StructType | None:
    """A topic's schema from the registry: a given version, or the current one."""
    reg = _registry(spark, data_dir)
    rows = registry.chosen_versions(reg).where(F.col("topic") == topic)
    if version is not None:
        rows = rows.where(F.col("version") == version)
    row = rows.orderBy(F.col("version").desc()).select("schema_ddl").first()
    return None if row is None else StructType.fromDDL(row[0])


def land_topics_by_registry(spark: SparkSession, data_dir: str, topics: tuple[str, ...] = JSON_TOPICS) -> DataFrame:
    """Land every JSON topic in a table of its own, with the columns that its current schema declares."""
    rows = registry.latest_schemas(_registry(spark, data_dir)).where(F.col("topic").isin(*topics)).collect()  # one row for each topic
    schemas = {r["topic"]: (r["version"], StructType.fromDDL(r["schema_ddl"])) for r in rows}
    job = TopicTables(spark, table_path(data_dir, "topic_messages"), new_workspace(spark, "topics"), schemas)
    job.run()
    return job.landed()


def messages_by_schema_in_force(spark: SparkSession, data_dir: str, topics: tuple[str, ...] = JSON_TOPICS) -> DataFrame:
    """Read every JSON message by the schema that its topic had when the message was created.

    ``fields`` lists the declared leaf paths that hold a value. Messages from
    before the first registration have no version and no row.
    """
    periods = registry.schema_periods(_registry(spark, data_dir)).where(F.col("topic").isin(*topics)).collect()  # one row for each registration
    messages = classify_messages(distinct_messages(subscribe(_log(spark, data_dir), list(topics)))).where("reason IS NULL")
    version, ddl = F.lit(None).cast("int"), F.lit(None).cast("string")
    for p in periods:
        current = (F.col("topic") == p["topic"]) & (F.col("msg_ts") >= F.lit(p["since"]))
        current = current & (F.col("msg_ts") < F.lit(p["until"])) if p["until"] else current
        version, ddl = F.when(current, F.lit(p["version"])).otherwise(version), F.when(current, F.lit(p["schema_ddl"])).otherwise(ddl)
    messages = messages.select("topic", "part_no", "msg_offset", "text", version.alias("version"), ddl.alias("_ddl"))
    read = F.struct(F.array().cast("array<string>").alias("fields"), F.lit(None).cast("string").alias("row_json"))
    for text in sorted({p["schema_ddl"] for p in periods}):
        schema = StructType.fromDDL(text)

        def held(row: Column, schema: StructType = schema) -> Column:
            value = lambda path: functools.reduce(lambda column, key: column.getField(key), path.split("."), row)
            return F.array_compact(F.array(*(F.when(value(path).isNotNull(), F.lit(path)) for path, _ in sorted(leaf_paths(schema)))))

        row = once(declared_row(F.col("text"), schema), lambda r: F.struct(held(r).alias("fields"), encode_json(r).alias("row_json")))
        read = F.when(F.col("_ddl") == text, row).otherwise(read)
    return messages.select("topic", "part_no", "msg_offset", "version", read.alias("_read")).select("topic", "part_no", "msg_offset", "version", "_read.*")


def load_json_with_preset_schema(spark: SparkSession, data_dir: str, folder: str = SAMPLES_FOLDER, schema: str = SAMPLES_DDL) -> DataFrame:
    """Load a folder's JSON lines into a table whose schema is known beforehand, keeping lines that don't fit."""
    lines = spark.read.parquet(table_path(data_dir, "landed_lines")).where(F.col("folder") == folder)
    rows = parse_lines(lines, schema)
    table = new_workspace(spark, "preset").table("samples")
    rows.select("file_name", "file_ts", "line_no", "a", "z", "tags", "t", F.col("meta.k").alias("meta_k"), "bad_line").write.saveAsTable(table)
    return spark.table(table)


def schema_version_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each registered version only adds fields to the one before it."""
    return registry.version_compat(spark, _registry(spark, data_dir))


def current_schemas(spark: SparkSession, data_dir: str, topics: list[str]) -> dict[str, StructType]:
    """The current registered schema of each named topic, from one read of the registry."""
    latest = registry.latest_schemas(_registry(spark, data_dir)).where(F.col("topic").isin(topics))
    return {r.topic: StructType.fromDDL(r.schema_ddl) for r in latest.select("topic", "schema_ddl").collect()}


def validate_against_registry(spark: SparkSession, data_dir: str, topics: tuple[str, ...] = ("device_events", "member_profiles", "ops_heartbeat")) -> DataFrame:
    """The first problem of each message against its topic's current schema."""
    found = current_schemas(spark, data_dir, list(topics))
    current = {t: found[t] for t in topics if t in found}
    msgs = distinct_messages(subscribe(_log(spark, data_dir), list(current)))
    checked = registry.validate_messages_by_topic(msgs, current)
    return checked.select("topic", "part_no", "msg_offset", "problem", "path")


def _device_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = distinct_messages(subscribe(_log(spark, data_dir), ["device_events"]))
    text = payload_text(F.col("msg_value"))
    return msgs.select(text.alias("text"), "msg_ts").where(F.col("text").isNotNull() & (F.col("text") != ""))


def infer_json_column_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested schema inferred from every device_events payload."""
    ws = new_workspace(spark, "infer")
    schema = inference.infer_json_column(_device_texts(spark, data_dir), F.col("text"), ws.path("texts"))
    return inference.schema_frame(spark, schema)


def sampled_schema_inference(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    """The device_events schema inferred from a random fraction of the payloads.

    The sample is drawn before staging, so only that fraction of the texts
    is copied and read by the inference.
    """
    ws = new_workspace(spark, "sampled")
    sample = _device_texts(spark, data_dir).sample(withReplacement=False, fraction=fraction, seed=seed)
    schema = inference.infer_json_column(sample, F.col("text"), ws.path("texts"))
    return inference.schema_frame(spark, schema)


def _sample_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = folder_lines(spark.read.parquet(table_path(data_dir, "landed_lines")), SAMPLES_FOLDER)
    return lines.select(F.col("line").alias("text"))


def show_text(df: DataFrame, n: int = PREVIEW_ROWS, width: int = PREVIEW_WIDTH) -> str:
    """The first ``n`` rows as ``show`` prints them, cells over ``width`` characters cut."""
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.show(n, truncate=width)
    return buf.getvalue()


def infer_and_preview_json(spark: SparkSession, data_dir: str, out=None) -> DataFrame:
    """Infer the nested schema of the inbox/samples JSON lines and show five rows."""
    ws = new_workspace(spark, "preview")
    folder = inference.stage_json_lines(_sample_lines(spark, data_dir), F.col("text"), ws.path("samples"))
    schema = inference.infer_json_folder(spark, folder)
    with inference.case_sensitive(spark):
        sample = spark.read.schema(schema).json(folder)
        text = show_text(sample)
    (out or sys.stdout).write(text)
    return inference.schema_frame(spark, schema)


def schema_to_empty_table(spark: SparkSession, data_dir: str, partition_col: str = "code") -> DataFrame:
    """Save the inferred inbox/samples schema as an empty managed JSON table partitioned by a column."""
    ws = new_workspace(spark, "empty")
    folder = inference.stage_json_lines(_sample_lines(spark, data_dir), F.col("text"), ws.path("samples"))
    schema = inference.infer_json_folder(spark, folder)
    table = ws.table("samples_schema")
    with inference.case_sensitive(spark):
        create_empty_table(spark, table, schema, "json", [partition_col])
        must_fail(lambda: create_empty_table(spark, table, schema, "json", [partition_col]), "creating an existing table")
        cols = spark.catalog.listColumns(table)
    rows = [(i + 1, c.name, c.dataType, bool(c.isPartition)) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "position int, col_name string, data_type string, is_partition boolean")


def cumulative_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day by day, merge each day's inferred device_events schema into the running one.

    Texts are staged once, partitioned by day; each day's inference reads only
    its own partition. Paths already known keep their type.
    """
    ws = new_workspace(spark, "evolve")
    msgs = classify_messages(distinct_messages(subscribe(_log(spark, data_dir), ["device_events"])))
    objs = msgs.where(F.col("reason").isNull())
    day = F.date_from_unix_date(F.floor(F.unix_micros("msg_ts") / F.lit(86_400_000_000)).cast("int"))
    staged = ws.path("by_day")
    line = F.regexp_replace(F.regexp_replace(F.col("text"), "^﻿", ""), r"[\r\n]", " ")
    objs.select(line.alias("value"), day.alias("day")).write.partitionBy("day").mode("errorifexists").text(staged)
    days = sorted(r[0] for r in spark.read.text(staged).select("day").distinct().collect())
    known: dict[str, str] = {}
    rows = []
    for d in days:
        day_dir = f"{staged}/day={d.isoformat() if isinstance(d, dt.date) else d}"
        schema = inference.infer_json_folder(spark, day_dir, keep_corrupt=False)
        added = merge_paths_known_wins(known, leaf_paths(schema))
        rows.append((d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)), len(known), added))
    return spark.createDataFrame(rows, "day date, n_fields int, new_paths array<string>")


def merge_legacy_and_current(spark: SparkSession, data_dir: str, split: str = "2026-03-07 00:00:00") -> DataFrame:
    """Unite old-schema (no phone) and new-schema device events by field name."""
    v1 = registered_schema(spark, data_dir, "device_events", 1)
    v2 = registered_schema(spark, data_dir, "device_events", 2)
    msgs = parse_device_events(distinct_messages(subscribe(_log(spark, data_dir), ["device_events"])))
    good = landed_events(msgs)
    cut = F.unix_micros("msg_ts") < F.unix_micros(F.to_timestamp(F.lit(f"{split}+00:00")))
    old = good.where(cut).select(parse_declared(F.col("text"), v1).alias("r")).select("r.*").drop("_corrupt_record")
    new = good.where(~cut).select(parse_declared(F.col("text"), v2).alias("r")).select("r.*").drop("_corrupt_record")
    if check_merge_conflict(spark, data_dir) is None:
        raise RefusalMissing("merging versions with a changed field type must fail")
    merged = unite_by_name(old, new)
    return merged.select(
        "ip", "hostname", F.col("body.user").alias("user"), F.col("body.city").alias("city"),
        F.col("body.money").alias("money"), F.col("body.phone").alias("phone"),
    )


def check_merge_conflict(spark: SparkSession, data_dir: str) -> str | None:
    """Merging registry versions 3 and 4 of device_events; returns the conflict message."""
    v3 = registered_schema(spark, data_dir, "device_events", 3)
    v4 = registered_schema(spark, data_dir, "device_events", 4)
    try:
        merge_strict(v3, v4)
    except ValueError as e:
        return str(e)
    return None


def parse_with_table_schema(spark: SparkSession, data_dir: str, version: int = 3) -> DataFrame:
    """Parse device events against the schema of a stored table built from a registry version."""
    ws = new_workspace(spark, "lookup")
    table = ws.table("device_events_v")
    create_empty_table(spark, table, registered_schema(spark, data_dir, "device_events", version), "parquet", [])
    schema = table_schema(spark, table)
    msgs = distinct_messages(subscribe(_log(spark, data_dir), ["device_events"]))
    if schema is None:
        return spark.createDataFrame(
            [], "part_no int, msg_offset bigint, ip bigint, hostname string, user string, city string, "
            "money double, phone string, app_ver string, trace_id string",
        )
    text = payload_text(F.col("msg_value"))
    parsed = msgs.withColumn("text", text).withColumn("r", parse_declared(F.col("text"), schema))
    objs = classify_messages(parsed.drop("text")).where(F.col("reason").isNull())
    return objs.select(
        "part_no", "msg_offset", F.col("r.ip").alias("ip"), F.col("r.hostname").alias("hostname"),
        F.col("r.body.user").alias("user"), F.col("r.body.city").alias("city"), F.col("r.body.money").alias("money"),
        F.col("r.body.phone").alias("phone"), F.col("r.body.app_ver").alias("app_ver"), F.col("r.trace_id").alias("trace_id"),
    )


def select_fields_in_schema_order(spark: SparkSession, data_dir: str, names: tuple[str, ...] = ("phone", "user", "money")) -> DataFrame:
    """The requested fields of landed events, in the dataset's own column order."""
    flat = landed_events(device_events(spark, data_dir)).select("ip", "hostname", "user", "city", "money", "phone")
    return select_fields(flat, set(names))


def land_device_events_evolving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land device events into a target that gains a column for each new body key."""
    ws = new_workspace(spark, "evolving")
    job = EvolvingIngest(spark, table_path(data_dir, "topic_messages"), ws)
    job.run()
    return job.landed().select("user", "money", "app_ver", "note", "city", "phone")


def add_nullable_column(spark: SparkSession, data_dir: str, cut: str = "2026-03-12 00:00:00") -> DataFrame:
    """Land early events, add a commented nullable app_ver column, then land the rest with app_ver."""
    ws = new_workspace(spark, "addcol")
    table = ws.table("landed")
    spark.sql(f"CREATE TABLE {table} (user STRING, money DOUBLE, city STRING, phone STRING) USING parquet PARTITIONED BY (city, phone)")
    events = landed_events(device_events(spark, data_dir))
    app_ver = F.when(
        F.schema_of_variant(F.try_variant_get(F.try_parse_json(F.regexp_replace("text", "^﻿", "")), "$.body.app_ver", "variant")) == "STRING",
        F.try_variant_get(F.try_parse_json(F.regexp_replace("text", "^﻿", "")), "$.body.app_ver", "string"),
    )
    rows = events.select(
        "msg_ts", "user", "money", app_ver.alias("app_ver"),
        F.nullif("city", F.lit("")).alias("city"), F.nullif("phone", F.lit("")).alias("phone"),
    )
    early = F.unix_micros("msg_ts") < F.unix_micros(F.to_timestamp(F.lit(f"{cut}+00:00")))
    insert_rows = rows.where(early).select("user", "money", "city", "phone")
    spread_for_write(spark, insert_rows, ["city", "phone"]).write.insertInto(table)
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS (app_ver STRING COMMENT 'client version')")
    must_fail(lambda: spark.sql(f"ALTER TABLE {table} ADD COLUMNS (app_ver STRING)"), "adding an existing column")
    late = rows.where(~early).select("user", "money", "app_ver", "city", "phone")
    spread_for_write(spark, late, ["city", "phone"]).write.insertInto(table)
    return spark.table(table).select("user", "money", "app_ver", "city", "phone")
