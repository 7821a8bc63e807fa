"""Publishing rows as messages on a topic.

A sink topic takes rows with an optional ``key`` and a ``value`` (text or
bytes, sent as UTF-8). With ``transport="kafka"`` it is Spark's Kafka sink
(``kafka.bootstrap.servers`` and ``topic`` options); with the default file
transport, a topic is a folder of Parquet files holding
``topic, key binary, value binary`` plus the caller's extra columns. A
streaming publish writes each micro-batch into its own sub-folder and
replaces it on replay, so a restart publishes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_message(rows: DataFrame, topic: str) -> DataFrame:
    cols = rows.columns
    key = F.col("key").cast("binary") if "key" in cols else F.lit(None).cast("binary")
    extra = [c for c in cols if c not in ("key", "value", "topic")]
    return rows.select(F.lit(topic).alias("topic"), key.alias("key"), F.col("value").cast("binary").alias("value"), *extra)


def publish_in_order(
    rows: DataFrame, folder: str, topic: str, order: list[str], n_partitions: int, transport: str = "file", kafka_options: dict | None = None
) -> None:
    """Publish rows to the sink partition that their ``partition`` column names, each partition's in ``order``.

    ``partition`` counts from 0 to ``n_partitions - 1``; another value is an
    error. One task writes all of a partition, as its order demands.
    """
    number = F.col("partition")
    checked = F.when(number.between(0, n_partitions - 1), number).otherwise(F.raise_error(F.lit(f"partition isn't in 0 to {n_partitions - 1}")).cast("int"))
    placed = rows.withColumn("partition", checked.cast("int")).repartitionById(n_partitions, "partition")
    publish(placed.sortWithinPartitions(*order), folder, topic, transport, kafka_options)


def _for_kafka(messages: DataFrame) -> DataFrame:
    """The columns that Spark's Kafka sink takes; without ``partition``, it chooses one by the key."""
    return messages.select("topic", "key", "value", *(F.col(c).cast("int") for c in messages.columns if c == "partition"))


def publish(rows: DataFrame, folder: str, topic: str, transport: str = "file", kafka_options: dict | None = None) -> None:
    """Publish a batch of rows to a sink topic."""
    msgs = _as_message(rows, topic)
    if transport == "kafka":
        _for_kafka(msgs).write.format("kafka").options(**(kafka_options or {})).save()
        return
    msgs.write.mode("append").parquet(folder)


def publish_stream(rows: DataFrame, folder: str, topic: str, checkpoint: str, transport: str = "file", kafka_options: dict | None = None):
    """Start publishing a stream of rows to a sink topic; returns the running query."""
    msgs = _as_message(rows, topic)
    if transport == "kafka":
        return (
            _for_kafka(msgs).writeStream.format("kafka")
            .options(**(kafka_options or {})).option("checkpointLocation", checkpoint).start()
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch={batch_id:012d}")

    return msgs.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def console_stream(rows: DataFrame, checkpoint: str, num_rows: int = 10, trigger_seconds: int | None = None):
    """Start printing the first ``num_rows`` records of every micro-batch to the console."""
    writer = rows.writeStream.format("console").option("numRows", num_rows).option("truncate", "false")
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=f"{trigger_seconds} seconds") if trigger_seconds else writer.trigger(availableNow=True)
    return writer.start()


def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Read back a file-transport topic, with key and value as text."""
    df = spark.read.option("basePath", folder).parquet(folder)
    cols = [c for c in df.columns if c not in ("key", "value", "batch")]
    return df.select(*cols, F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
