"""Stand-in device events whose every field is a seeded hash of the row number.

Field f of row id is drawn from h(f) = the first 8 hex digits of
md5('<seed>:<f>:<id>') read as an unsigned integer, so any engine that has
MD5 can reproduce the table exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The value lists the producers draw from, in producer order.
CITIES = ["beijing", "berlin", "tokyo", "newyork", "hangzhou"]
PHONES = ["huawei", "apple", "xiaomi", "oppo", "vivio", "other"]


def field_hash(seed: int, field: str, row: Column) -> Column:
    """h(field) for each row: first 8 hex digits of md5('seed:field:row') as a number."""
    text = F.concat(F.lit(f"{seed}:{field}:"), row.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def synthetic_events(spark: SparkSession, n: int, seed: int = 42, with_phone: bool = True) -> DataFrame:
    """Rows 0..n-1 of stand-in events, flattened: id, ip, hostname, user, city, money, phone."""
    rows = spark.range(n)
    i = F.col("id")

    def pick(values: list[str], field: str) -> Column:
        arr = F.array(*[F.lit(v) for v in values])
        return F.element_at(arr, (field_hash(seed, field, i) % len(values) + 1).cast("int"))

    return rows.select(
        i.alias("id"),
        (field_hash(seed, "ip", i) % 1000).alias("ip"),
        F.concat(F.lit("host"), (field_hash(seed, "hostname", i) % 100).cast("string")).alias("hostname"),
        F.concat(F.lit("user"), (field_hash(seed, "user", i) % 100).cast("string")).alias("user"),
        pick(CITIES, "city").alias("city"),
        ((field_hash(seed, "money", i) % 100000) / F.lit(100000.0)).alias("money"),
        (pick(PHONES, "phone") if with_phone else F.lit(None).cast("string")).alias("phone"),
    )
