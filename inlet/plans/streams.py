"""Streaming jobs: dedup, stream SQL, per-batch SQL, hourly totals, folder
watching, publishing to topics and restarting from committed offsets.

Each job reads its input as a stream (a topic log or the landed-lines table,
file by file), runs to the end of the available input with a checkpoint, and
returns what its sink holds afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import MEMBER_DDL, encode_json
from ..functions.normalize import canonical
from ..functions.text import is_blank, payload_text, strip_bom
from ..operators.messages import decode_member_csv, landed_events, parse_device_events, parse_members
from ..operators.offsets import latest_group_offsets
from ..operators.profile import cents
from ..operators.sessions import user_sessions as sessions_of
from ..sinks.tables import check_partition_cap, overwrite_batch_partitions, spread_for_write
from ..sinks.topics import publish, publish_stream, read_topic
from ..sources import table_path
from ..sources.topics import MESSAGE_KEY, distinct_messages, read_topic_log, stream_topic_log, subscribe
from ..streaming.ingest import DEFAULT_PARTITION_CAP, DeviceEventIngest
from ..streaming.runner import (
    batch_partition_writer,
    create_batch_table,
    run_available,
    snapshot_writer,
    upsert_partitions_writer,
)
from ..streaming.watcher import FolderWatcher
from ..workspace import new_workspace

DEVICE_INBOX = "inbox/device_events"
MONEY_SQL = (
    "SELECT body.user AS user, body.money AS money, body.city AS city, body.phone AS phone "
    "FROM staged WHERE body.money >= 1000"
)
PEOPLE_SQL = "SELECT address AS city, count(*) AS n, count(id) AS n_with_id FROM people GROUP BY address"
MEMBER_QUERY = "SELECT name, id AS user_id, address AS city FROM people WHERE address LIKE 'hangzhou'"


def _topic_stream(spark: SparkSession, data_dir: str, topics: list[str], max_files_per_trigger: int | None = None) -> DataFrame:
    log = stream_topic_log(spark, table_path(data_dir, "topic_messages"), max_files_per_trigger)
    return distinct_messages(subscribe(log, topics))


def _lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_topic_log(spark, table_path(data_dir, "landed_lines"))


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of the log read as a stream, repeated deliveries dropped by key in checkpointed state."""
    ws = new_workspace(spark, "sdedup")
    table = ws.table("messages")
    create_batch_table(spark, table, "topic STRING, part_no INT, msg_offset BIGINT, msg_ts TIMESTAMP, value STRING")
    stream = distinct_messages(stream_topic_log(spark, table_path(data_dir, "topic_messages")))
    rows = stream.select(*MESSAGE_KEY, "msg_ts", payload_text(F.col("msg_value")).alias("value"))
    run_available(rows, ws.path("checkpoints", "dedup"), batch_partition_writer(table))
    return spark.table(table).drop("micro_batch")


def _people(spark: SparkSession, data_dir: str) -> DataFrame:
    members = parse_members(_topic_stream(spark, data_dir, ["member_profiles"]))
    return members.where(F.col("shape") == "object")


def stream_sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """A continuous SQL aggregate over the typed member stream, registered as view ``people``."""
    ws = new_workspace(spark, "sqlview")
    _people(spark, data_dir).createOrReplaceTempView("people")
    table = ws.table("people_by_city")
    run_available(spark.sql(PEOPLE_SQL), ws.path("checkpoints", "people"), snapshot_writer(table), output_mode="complete")
    return spark.table(table)


def per_batch_sql_filter(spark: SparkSession, data_dir: str, sql: str = MONEY_SQL) -> DataFrame:
    """Each micro-batch: stage parsed events, run the user's SQL on that batch only, append the result."""
    ws = new_workspace(spark, "batchsql")
    job = DeviceEventIngest(spark, table_path(data_dir, "topic_messages"), ws, name="filtered", batch_sql=sql)
    job.run()
    return job.landed()


def _hour(ts: str) -> F.Column:
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def _landed_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    events = landed_events(parse_device_events(_topic_stream(spark, data_dir, ["device_events"], max_files_per_trigger)))
    return events.select("msg_ts", "user", "money", F.nullif("city", F.lit("")).alias("city"))


def city_money_by_hour(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Money per city and hour of create time, kept up to date over the stream, nothing dropped.

    The stream keeps one state row per (hour, city, user) and emits the groups
    each batch changed (update mode); they replace their rows in a table
    partitioned by day, so a batch rewrites only the days it touched. Users
    are counted from that table, because distinct counts are not incremental.
    """
    ws = new_workspace(spark, "hourly")
    table = ws.table("city_user_hour")
    spark.sql(
        f"CREATE TABLE {table} (hour TIMESTAMP, city STRING, user STRING, n BIGINT, c BIGINT, day DATE) "
        "USING parquet PARTITIONED BY (day)"
    )
    events = _landed_stream(spark, data_dir, max_files_per_trigger)
    day = F.date_from_unix_date(F.floor(F.unix_micros("msg_ts") / F.lit(86_400_000_000)).cast("int"))
    per_user = events.groupBy(day.alias("day"), _hour("msg_ts").alias("hour"), "city", "user").agg(
        F.count(F.lit(1)).alias("n"), F.sum(cents(F.col("money"))).alias("c")
    )
    writer = upsert_partitions_writer(table, ["day", "hour", "city", "user"], "day")
    run_available(per_user, ws.path("checkpoints", "hourly"), writer, output_mode="update")
    return spark.table(table).groupBy("hour", "city").agg(
        F.sum("n").cast("bigint").alias("n_messages"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("cents"),
        F.count("user").alias("n_users"),
    )


def city_money_by_hour_watermarked(spark: SparkSession, data_dir: str, delay: str = "2 hours") -> DataFrame:
    """Hourly city totals finalised by an event-time watermark; messages later than ``delay`` are dropped.

    Two chained windowed aggregations in append mode: per (hour, city, user),
    then per (hour, city) over the first one's window time, so users are
    counted exactly. An hour is written once the watermark passes its end, so the
    newest hours stay out until later events arrive; ``city_money_by_hour`` has them.
    """
    ws = new_workspace(spark, "hourlywm")
    table = ws.table("city_hour_final")
    create_batch_table(spark, table, "hour TIMESTAMP, city STRING, n_messages BIGINT, cents BIGINT, n_users BIGINT")
    per_user = (
        _landed_stream(spark, data_dir)
        .withWatermark("msg_ts", delay)
        .groupBy(F.window("msg_ts", "1 hour").alias("w"), "city", "user")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(cents(F.col("money"))).alias("c"))
    )
    per_city = (
        per_user.groupBy(F.window(F.window_time("w"), "1 hour").alias("h"), "city")
        .agg(
            F.sum("n").cast("bigint").alias("n_messages"),
            F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("cents"),
            F.count("user").alias("n_users"),
        )
        .select(F.col("h.start").alias("hour"), "city", "n_messages", "cents", "n_users")
    )
    run_available(per_city, ws.path("checkpoints", "hourlywm"), batch_partition_writer(table))
    return spark.table(table).drop("micro_batch")


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's sessions of device events, parted by pauses of over 30 minutes.

    A stream appends the events to a table; sessions are formed when it is read,
    so an event that comes late can still extend a session or join two.
    """
    ws = new_workspace(spark, "sessions")
    table = ws.table("session_events")
    create_batch_table(spark, table, "user STRING, msg_ts TIMESTAMP, cents BIGINT")
    events = landed_events(parse_device_events(_topic_stream(spark, data_dir, ["device_events"])))
    rows = events.where(F.col("user").isNotNull()).select("user", "msg_ts", cents(F.col("money")).alias("cents"))
    run_available(rows, ws.path("checkpoints", "sessions"), batch_partition_writer(table))
    return sessions_of(spark.table(table))


def watch_folder_console(spark: SparkSession, data_dir: str, num_rows: int = 10) -> DataFrame:
    """Lines of files arriving in inbox/device_events; each batch's first rows go to the console."""
    ws = new_workspace(spark, "console")
    table = ws.table("lines")
    create_batch_table(spark, table, "file_name STRING, line_no INT, value STRING")
    writer = batch_partition_writer(table, ["file_name", "line_no", "value"])
    watcher = FolderWatcher(spark, ws, "console")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        lines = watcher.read_lines(batch.where(F.col("folder") == DEVICE_INBOX), batch_id)
        lines = lines.select("file_name", "line_no", "value").persist()
        lines.show(num_rows, truncate=False)
        writer(lines, batch_id)
        lines.unpersist()

    run_available(_lines_stream(spark, data_dir), ws.path("checkpoints", "console"), on_batch)
    return spark.table(table).drop("micro_batch")


def console_batches(spark: SparkSession, data_dir: str, num_rows: int = 10) -> DataFrame:
    """Print the first ``num_rows`` records of each micro-batch; returns the records printed."""
    ws = new_workspace(spark, "batches")
    table = ws.table("printed")
    create_batch_table(spark, table, "folder STRING, file_name STRING, line_no INT, line STRING")
    writer = batch_partition_writer(table, ["folder", "file_name", "line_no", "line"])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        first = batch.select("folder", "file_name", "line_no", "line").limit(num_rows).persist()
        first.show(num_rows, truncate=False)
        writer(first, batch_id)
        first.unpersist()

    run_available(_lines_stream(spark, data_dir), ws.path("checkpoints", "batches"), on_batch)
    return spark.table(table).drop("micro_batch")


def lines_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every non-blank line of the watched inbox as a keyed message; read the sink back."""
    ws = new_workspace(spark, "bridge")
    watcher = FolderWatcher(spark, ws, "bridge")
    sink = ws.path("topics", "device_lines")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        lines = watcher.read_lines(batch.where(F.col("folder") == DEVICE_INBOX), batch_id)
        msgs = lines.where(~is_blank(F.col("value"))).select(
            F.concat_ws("#", "file_name", F.col("line_no").cast("string")).alias("key"), "value"
        )
        msgs.write.mode("overwrite").parquet(f"{sink}/batch={batch_id:012d}")

    run_available(_lines_stream(spark, data_dir), ws.path("checkpoints", "bridge"), on_batch)
    return spark.read.parquet(sink).select(F.col("key").cast("string"), F.col("value").cast("string"))


def file_landing_to_table(spark: SparkSession, data_dir: str, cap: int = DEFAULT_PARTITION_CAP) -> DataFrame:
    """Land the device event lines of the watched inbox into the city/phone partitioned target."""
    ws = new_workspace(spark, "filelanding")
    target = ws.table("landed")
    quarantine = ws.table("quarantine")
    spark.sql(
        f"CREATE TABLE {target} (user STRING, money DOUBLE, city STRING, phone STRING, ingest_batch BIGINT) "
        "USING parquet PARTITIONED BY (city, phone, ingest_batch)"
    )
    spark.sql(
        f"CREATE TABLE {quarantine} (file_name STRING, line_no INT, raw_text STRING, reason STRING, ingest_batch BIGINT) "
        "USING parquet PARTITIONED BY (ingest_batch)"
    )
    watcher = FolderWatcher(spark, ws, "filelanding")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        bs = batch.sparkSession
        lines = watcher.read_lines(batch.where(F.col("folder") == DEVICE_INBOX), batch_id)
        lines = lines.where(~is_blank(strip_bom(F.col("value"))))
        parsed = parse_device_events(lines, text_col="value").persist()
        bad = parsed.where(F.col("reason").isNotNull()).select(
            "file_name", "line_no", F.col("text").alias("raw_text"), "reason", F.lit(batch_id).cast("bigint").alias("ingest_batch")
        )
        overwrite_batch_partitions(bs, bad, quarantine)
        rows = parsed.where(F.col("reason").isNull()).select(
            "user", "money", "city", "phone", F.lit(batch_id).cast("bigint").alias("ingest_batch")
        )
        try:
            overwrite_batch_partitions(bs, rows, target, cap=cap)
        finally:
            parsed.unpersist()

    run_available(_lines_stream(spark, data_dir), ws.path("checkpoints", "filelanding"), on_batch)
    return spark.table(target).select("user", "money", "city", "phone")


def member_stream_to_topic(spark: SparkSession, data_dir: str, sql: str = MEMBER_QUERY) -> DataFrame:
    """Run SQL over the typed member stream and publish the selected rows as JSON messages."""
    ws = new_workspace(spark, "members2topic")
    _people(spark, data_dir).select("name", "id", "address").createOrReplaceTempView("people")
    selected = spark.sql(sql)
    value = encode_json(F.struct(*[F.col(c) for c in selected.columns]))
    sink = ws.path("topics", "hangzhou_members")
    query = publish_stream(selected.select(value.alias("value")), sink, "hangzhou_members", ws.path("checkpoints", "m2t"))
    query.awaitTermination()
    back = read_topic(spark, sink)
    decoded = F.from_json("value", "name STRING, user_id DECIMAL(38,0), city STRING")
    return back.select(decoded.alias("r"), "value").select("r.name", "r.user_id", "r.city", "value")


def _event_json(rows: DataFrame) -> F.Column:
    body = F.when(F.col("has_body"), F.struct("user", "city", "money", "phone"))
    return encode_json(F.struct("ip", "hostname", body.alias("body")))


def encode_events_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical nested JSON text of every parsed device event, null fields left out."""
    log = read_topic_log(spark, table_path(data_dir, "topic_messages"))
    events = landed_events(parse_device_events(distinct_messages(subscribe(log, ["device_events"]))))
    return events.select("part_no", "msg_offset", _event_json(events).alias("value"))


def publish_device_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish re-encoded device events to a sink topic and decode what the topic holds."""
    ws = new_workspace(spark, "publish")
    sink = ws.path("topics", "device_events_canonical")
    publish(encode_events_json(spark, data_dir), sink, "device_events_canonical")
    back = read_topic(spark, sink)
    decoded = F.from_json("value", "ip BIGINT, hostname STRING, body STRUCT<user: STRING, city: STRING, money: DOUBLE, phone: STRING>")
    return back.select("part_no", "msg_offset", "value", decoded.alias("r")).select(
        "part_no", "msg_offset", "value", "r.ip", "r.hostname",
        F.col("r.body.user").alias("user"), F.col("r.body.city").alias("city"),
        F.col("r.body.money").alias("money"), F.col("r.body.phone").alias("phone"),
    )


def csv_members_to_json_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-publish CSV member records with an id as keyed JSON messages; read the sink back."""
    ws = new_workspace(spark, "csv2json")
    sink = ws.path("topics", "member_profiles_json")
    log = read_topic_log(spark, table_path(data_dir, "topic_messages"))
    rows = decode_member_csv(distinct_messages(subscribe(log, ["member_profiles_csv"]))).where(F.col("id").isNotNull())
    msgs = rows.select(
        "part_no", "msg_offset", F.col("id").cast("string").alias("key"),
        encode_json(F.struct("name", "id", "address")).alias("value"),
    )
    publish(msgs, sink, "member_profiles_json")
    back = read_topic(spark, sink)
    decoded = F.from_json("value", MEMBER_DDL)
    return back.select("part_no", "msg_offset", "key", "value", decoded.alias("r")).select(
        "part_no", "msg_offset", "key", "value", "r.name", "r.id", "r.address"
    )


def archive_messages_to_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive payloads as text lines in one directory per topic and UTC day; read the folder back."""
    ws = new_workspace(spark, "archive")
    folder = ws.path("archive")
    log = read_topic_log(spark, table_path(data_dir, "topic_messages"))
    msgs = distinct_messages(log).where(F.col("msg_value").isNotNull())
    day = F.date_from_unix_date(F.floor(F.unix_micros("msg_ts") / F.lit(86_400_000_000)).cast("int"))
    line = F.regexp_replace(payload_text(F.col("msg_value")), r"\n\z", "")
    msgs.select("topic", day.alias("day"), line.alias("value")).hint("rebalance", "topic", "day").write.partitionBy(
        "topic", "day"
    ).text(folder)
    back = spark.read.option("basePath", folder).text(folder)
    return back.select("topic", F.col("day").cast("date"), "value")


def resume_from_group_offsets(spark: SparkSession, data_dir: str, group: str = "landing-events", topic: str = "device_events") -> DataFrame:
    """Stream a topic from where a consumer group's latest commits left off, with a checkpoint."""
    ws = new_workspace(spark, "resume")
    table = ws.table("resumed")
    create_batch_table(spark, table, "part_no INT, msg_offset BIGINT, value STRING")
    commits = spark.read.parquet(table_path(data_dir, "consumer_offsets"))
    starts = latest_group_offsets(commits.where((F.col("group_id") == group) & (F.col("topic") == topic))).select(
        "part_no", F.col("committed_offset").alias("start_offset")
    )
    stream = _topic_stream(spark, data_dir, [topic])
    picked = stream.join(starts, "part_no", "left").where(
        F.col("start_offset").isNull() | (F.col("start_offset") < 0) | (F.col("msg_offset") >= F.col("start_offset"))
    )
    rows = picked.select("part_no", "msg_offset", payload_text(F.col("msg_value")).alias("value"))
    run_available(rows, ws.path("checkpoints", "resume"), batch_partition_writer(table))
    return spark.table(table).drop("micro_batch")


def spread_batch_partitions(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    """Device event texts, each micro-batch spread over ``n`` partitions before use; rows unchanged."""
    ws = new_workspace(spark, "spread")
    table = ws.table("spread")
    create_batch_table(spark, table, "part_no INT, msg_offset BIGINT, value STRING")
    writer = batch_partition_writer(table)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        writer(batch.repartition(n), batch_id)

    rows = _topic_stream(spark, data_dir, ["device_events"]).select(
        "part_no", "msg_offset", payload_text(F.col("msg_value")).alias("value")
    )
    run_available(rows, ws.path("checkpoints", "spread"), on_batch)
    return spark.table(table).drop("micro_batch")


def canonical_city_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land device events with city and phone in canonical form, so spelling variants share a partition."""
    ws = new_workspace(spark, "canonical")
    table = ws.table("landed_canonical")
    log = read_topic_log(spark, table_path(data_dir, "topic_messages"))
    events = landed_events(parse_device_events(distinct_messages(subscribe(log, ["device_events"]))))
    rows = events.select(
        "user", "money", canonical(F.col("city")).alias("city"), canonical(F.col("phone")).alias("phone")
    ).persist()
    spark.sql(f"CREATE TABLE {table} (user STRING, money DOUBLE, city STRING, phone STRING) USING parquet PARTITIONED BY (city, phone)")
    try:
        check_partition_cap(rows, ["city", "phone"], DEFAULT_PARTITION_CAP)
        spread_for_write(spark, rows, ["city", "phone"]).write.insertInto(table)
    finally:
        rows.unpersist()
    return spark.table(table)

