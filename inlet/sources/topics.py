"""A topic log as a DataFrame.

A topic log holds one row per message read from a topic:
``topic, part_no, msg_offset, msg_key, msg_value, msg_ts, ts_type``. It is the
offline transport of this library: a Parquet table or folder of files, which a
batch job reads whole and a stream reads file by file. A message is identified
by ``(topic, part_no, msg_offset)``; an at-least-once reader may have stored it
more than once, always with identical columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import payload_text

MESSAGE_KEY = ["topic", "part_no", "msg_offset"]


def read_topic_log(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a topic log table (file or folder)."""
    return spark.read.parquet(path)


def stream_topic_log(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a topic log: every file is read once, in arrival order.

    A single-file table is streamed from its folder with a file-name filter,
    because a file stream watches folders.
    """
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_single_file(batch, path):
        name = path.rstrip("/").rsplit("/", 1)[-1]
        reader = reader.option("pathGlobFilter", name)
        path = path.rstrip("/")[: -len(name)] or "."
    return reader.parquet(path)


def is_single_file(table: DataFrame, path: str) -> bool:
    """Whether ``path`` names one data file rather than a folder of them (any file system)."""
    files = table.inputFiles()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return len(files) == 1 and files[0].rstrip("/").rsplit("/", 1)[-1] == name


def stream_kafka_topics(
    spark: SparkSession, bootstrap_servers: str, topics: str, options: dict[str, str] | None = None
) -> DataFrame:
    """A topic-log shaped stream from Kafka brokers (needs Spark's Kafka connector).

    ``topics`` is a comma-separated list; repeated names are dropped. Columns
    are renamed to the topic-log layout, so every operator here applies.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(parse_topic_list(topics)))
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return kafka_to_log(reader.load())


def kafka_to_log(records: DataFrame) -> DataFrame:
    """Rename Kafka source columns to the topic-log layout."""
    return records.select(
        "topic",
        F.col("partition").alias("part_no"),
        F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("msg_ts"),
        F.col("timestampType").alias("ts_type"),
    )


def distinct_messages(log: DataFrame) -> DataFrame:
    """One row per message: rows repeated by a re-read collapse to one.

    Copies of a message are equal in every column, so any copy will do. The
    shuffle is on the full message key, which spreads even a hot partition,
    and columns no later step uses are pruned from the scan. A stream keeps
    only the keys it has seen in its state.
    """
    return log.dropDuplicates(MESSAGE_KEY)


def parse_topic_list(topics: str) -> list[str]:
    """Split a comma-separated topic list, keeping the first of repeated names.

    Names are taken exactly as written: no trimming, case-sensitive.
    """
    seen: dict[str, None] = {}
    for name in topics.split(","):
        seen.setdefault(name, None)
    return list(seen)


def subscribe(log: DataFrame, topics: str | list[str]) -> DataFrame:
    """Messages of the named topics only."""
    names = parse_topic_list(topics) if isinstance(topics, str) else list(dict.fromkeys(topics))
    return log.where(F.col("topic").isin(names))


def with_text(log: DataFrame, name: str = "value") -> DataFrame:
    """Add the payload decoded as UTF-8 text (bad bytes as U+FFFD)."""
    return log.withColumn(name, payload_text(F.col("msg_value")))


def message_values(log: DataFrame) -> DataFrame:
    """Drop keys and keep each distinct message's payload as text."""
    return with_text(distinct_messages(log)).select(*MESSAGE_KEY, "value")
