"""Jobs over the member topics: typed parsing, CSV decoding, filters, previews,
the up-to-date member table and member tables written in several layouts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.json import encode_json
from ..operators.members import cut_cell, latest_members, member_changes, member_versions
from ..operators.messages import decode_member_csv, parse_members
from ..sinks.topics import publish_in_order, read_topic
from ..sources import table_path
from ..sources.topics import distinct_messages, read_topic_log, stream_topic_log, subscribe
from ..streaming.csv_members import CsvMemberIngest
from ..streaming.members import MemberTable
from ..streaming.runner import batch_partition_writer, create_batch_table, run_available
from ..workspace import new_workspace

PREVIEW_ROWS = 5


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct member_profiles messages parsed against the declared member schema."""
    log = read_topic_log(spark, table_path(data_dir, "topic_messages"))
    return parse_members(distinct_messages(subscribe(log, ["member_profiles"])))


def parse_declared_member_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member topic as a typed table, with messages that do not fit marked bad."""
    return members(spark, data_dir).select("part_no", "msg_offset", "name", "id", "address", "is_bad")


def typed_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good member rows with an id: name, user_id, address."""
    rows = members(spark, data_dir).where(~F.col("is_bad") & F.col("id").isNotNull())
    return rows.select("part_no", "msg_offset", "name", F.col("id").alias("user_id"), "address")


def decode_csv_member_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CSV member topic decoded into typed name, id and address."""
    log = read_topic_log(spark, table_path(data_dir, "topic_messages"))
    rows = decode_member_csv(distinct_messages(subscribe(log, ["member_profiles_csv"])))
    return rows.select("part_no", "msg_offset", "name", "id", "address")


def filter_like_wildcard(spark: SparkSession, data_dir: str, pattern: str = "hangzhou%") -> DataFrame:
    """Members whose address matches a SQL LIKE pattern, renamed as user_id and city."""
    rows = members(spark, data_dir).where(F.col("address").like(pattern))
    return rows.select("part_no", "msg_offset", "name", F.col("id").alias("user_id"), F.col("address").alias("city"))


def preview_first_rows(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first member rows in offset order, each cell cut for display.

    ``orderBy(...).limit(n)`` plans as a top-k per task, so no full sort happens.
    """
    rows = members(spark, data_dir).where((F.col("shape") == "object") & ~F.col("is_bad"))
    first = rows.orderBy("part_no", "msg_offset").limit(n)
    rank = F.row_number().over(Window.orderBy("part_no", "msg_offset"))
    return first.select(
        rank.cast("int").alias("rank"),
        cut_cell(F.col("name")).alias("name"),
        cut_cell(F.col("id").cast("string")).alias("id"),
        cut_cell(F.col("address")).alias("address"),
    )


def latest_member_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member table kept up to date from the topic: one row per id, updates and deletes applied."""
    ws = new_workspace(spark, "members")
    table = MemberTable(spark, ws)
    table.run(table_path(data_dir, "topic_messages"), ws.path("checkpoints", "members"))
    return table.members()


def republish_members_by_partition(spark: SparkSession, data_dir: str, n_partitions: int = 8) -> DataFrame:
    """Publish member updates and deletes to another topic, all of a member's to one partition and in their order.

    The partition is the id modulo the number of partitions. Returns the sink
    topic read back.
    """
    log = read_topic_log(spark, table_path(data_dir, "topic_messages"))
    changes = member_changes(distinct_messages(subscribe(log, ["member_profiles"])))
    value = F.when(~F.col("deleted"), encode_json(F.struct("name", "id", "address")))
    messages = changes.select(
        "part_no", "msg_offset", F.pmod("id", F.lit(n_partitions)).cast("int").alias("partition"), F.col("id").cast("string").alias("key"), value.alias("value")
    )
    folder = new_workspace(spark, "members_by_partition").path("topic")
    publish_in_order(messages, folder, "members_by_id", ["msg_offset", "part_no"], n_partitions)
    return read_topic(spark, folder).select("part_no", "msg_offset", F.col("partition").alias("sink_part_no"), "key", "value")


def land_member_profiles_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the CSV member topic in a table partitioned by address, and read the table back."""
    job = CsvMemberIngest(spark, table_path(data_dir, "topic_messages"), new_workspace(spark, "csv_members"))
    job.run()
    return job.landed()


def latest_member_profile_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same member table computed in one batch pass over the topic."""
    log = read_topic_log(spark, table_path(data_dir, "topic_messages"))
    return latest_members(distinct_messages(subscribe(log, ["member_profiles"])))


def member_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each member's profile, to look a member up as of any date.

    A stream appends the topic's updates and deletes to a history table, one
    replaceable partition per micro-batch. Versions are derived when reading,
    so a change that arrives late still takes its place in offset order.
    """
    ws = new_workspace(spark, "history")
    table = ws.table("member_changes")
    create_batch_table(
        spark, table,
        "id DECIMAL(38,0), name STRING, address STRING, msg_ts TIMESTAMP, msg_offset BIGINT, part_no INT, deleted BOOLEAN",
    )
    log = stream_topic_log(spark, table_path(data_dir, "topic_messages"))
    changes = member_changes(distinct_messages(subscribe(log, ["member_profiles"])))
    run_available(changes, ws.path("checkpoints", "history"), batch_partition_writer(table))
    return member_versions(spark.table(table))
