"""Sessions of activity: a user's events without a long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def user_sessions(events: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """One row per session of events (user, msg_ts, cents).

    A session ends when the user's next event comes more than ``pause`` later.
    Events without a user belong to no session. Events of one user at one time
    are added up first, so that busy users reach the window with fewer rows.
    """
    moments = events.where(F.col("user").isNotNull()).groupBy("user", "msg_ts").agg(F.count("*").alias("n"), F.sum("cents").alias("cents"))
    order = Window.partitionBy("user").orderBy("msg_ts")
    starts = F.col("msg_ts") > F.lag("msg_ts").over(order) + F.expr(f"INTERVAL {pause}")
    numbered = moments.withColumn("_starts", F.coalesce(starts, F.lit(False)).cast("int")).withColumn("_session", F.sum("_starts").over(order))
    return numbered.groupBy("user", "_session").agg(
        F.min("msg_ts").alias("session_start"),
        F.max("msg_ts").alias("session_end"),
        F.sum("n").alias("n_messages"),
        F.coalesce(F.sum("cents"), F.lit(0)).cast("bigint").alias("cents"),
    ).drop("_session")
