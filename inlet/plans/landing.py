"""Jobs that land device events and look at what landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profile
from ..operators.messages import DEVICE_FIELDS, landed_events, parse_device_events
from ..sinks.tables import PartitionCapExceeded, check_partition_cap, count_partitions, write_partitioned_table
from ..sources import table_path
from ..sources.synthetic import synthetic_events as make_synthetic_events
from ..sources.topics import distinct_messages, read_topic_log, subscribe
from ..streaming.ingest import DEFAULT_PARTITION_CAP, DeviceEventIngest
from ..workspace import new_workspace


def device_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct device_events messages parsed against the declared event schema."""
    log = read_topic_log(spark, table_path(data_dir, "topic_messages"))
    return parse_device_events(distinct_messages(subscribe(log, ["device_events"])))


def land_device_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream device_events from the topic log into a city/phone partitioned table.

    Runs the checkpointed micro-batch ingest (staging, quarantine, partition
    cap, replay-safe writes) until the log is consumed, then reads the target
    back: user, money, city, phone per landed message.
    """
    ws = new_workspace(spark, "land")
    job = DeviceEventIngest(spark, table_path(data_dir, "topic_messages"), ws)
    job.run()
    return job.landed()


def ingest_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the device event landing and report each micro-batch: staged, landed, quarantined, partitions."""
    ws = new_workspace(spark, "report")
    job = DeviceEventIngest(spark, table_path(data_dir, "topic_messages"), ws, name="reported")
    job.run()
    return job.batch_report()


def landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the landing writes, computed directly (empty city or phone reads back null)."""
    rows = landed_events(device_events(spark, data_dir))
    return rows.select(
        "user", "money", F.nullif("city", F.lit("")).alias("city"), F.nullif("phone", F.lit("")).alias("phone")
    )


def flatten_device_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat row per landable message with its coordinates and create time."""
    rows = landed_events(device_events(spark, data_dir))
    return rows.select("part_no", "msg_offset", "msg_ts", *DEVICE_FIELDS)


def partition_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, money in cents and null-money rows per landed (city, phone) partition."""
    return profile.partition_totals(land_device_events(spark, data_dir))


def partition_cap_check(spark: SparkSession, data_dir: str, caps: tuple[int, ...] = (DEFAULT_PARTITION_CAP, 100)) -> DataFrame:
    """For each cap: partitions a dynamic write would create, and whether it is accepted.

    The partition count is exact; the row count is what a write within the
    cap would write, 0 for a refused write.
    """
    rows = landed_rows(spark, data_dir).persist()
    ws = new_workspace(spark, "cap")
    n_parts = count_partitions(rows, ["city", "phone"])
    data = []
    for cap in caps:
        table = ws.table(f"capped_{cap}")
        try:
            check_partition_cap(rows, ["city", "phone"], cap)
        except PartitionCapExceeded:
            data.append((cap, n_parts, False, 0))
            continue
        write_partitioned_table(rows, table, ["city", "phone"])
        data.append((cap, n_parts, True, spark.table(table).count()))
    rows.unpersist()
    return spark.createDataFrame(data, "cap int, n_partitions bigint, accepted boolean, n_rows_written bigint")


def approx_distinct_partitions(spark: SparkSession, data_dir: str, cap: int = DEFAULT_PARTITION_CAP) -> DataFrame:
    """HyperLogLog estimate of the (city, phone) partitions a landing write creates."""
    est = landed_rows(spark, data_dir).agg(profile.approx_distinct_pairs(["city", "phone"]).cast("double").alias("estimate"))
    return est.select("estimate", F.lit(cap).cast("int").alias("cap"), (F.col("estimate") > F.lit(cap)).alias("over_cap"))


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-null values of each landed device event field."""
    rows = landed_events(device_events(spark, data_dir))
    return profile.approx_field_cardinality(rows, DEVICE_FIELDS)


def approx_money_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and upper quantiles of landed money per city."""
    return profile.approx_quantiles(landed_rows(spark, data_dir), "city", "money", [0.5, 0.9, 0.99])


def top_users_by_messages(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The users with the most landed events and their share of all landed rows."""
    return profile.top_by_count(landed_rows(spark, data_dir), "user", k)



def synthetic_events(spark: SparkSession, data_dir: str, seed: int = 42, with_phone: bool = True) -> DataFrame:
    """As many stand-in events as there are distinct device_events messages, each field a seeded hash.

    Only the message count travels to the driver; the rows come from a
    distributed ``range``.
    """
    log = read_topic_log(spark, table_path(data_dir, "topic_messages"))
    n = distinct_messages(subscribe(log, ["device_events"])).count()
    return make_synthetic_events(spark, n, seed, with_phone)
