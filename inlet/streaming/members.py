"""A member table kept up to date from the member topic: upserts and tombstone deletes.

The table holds one row per id with its last change (including deleted ids,
as tombstones, so an older change arriving later cannot bring them back).
Each micro-batch folds its changes into the previous version and writes the
next version as a new table; a version pointer table names the current one.
A replayed batch rewrites the same version from the same inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.members import live_members, member_changes, merge_member_state
from ..sources.topics import distinct_messages, stream_topic_log, subscribe
from ..streaming.runner import run_available
from ..workspace import Workspace


class MemberTable:
    def __init__(self, spark: SparkSession, ws: Workspace, name: str = "members", buckets: int = 16):
        self.spark = spark
        self.ws = ws
        self.name = name
        self.buckets = buckets
        self.pointer = ws.table(f"{name}_current")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.pointer} (batch_id BIGINT) USING parquet")

    def version_table(self, batch_id: int) -> str:
        return self.ws.table(f"{self.name}_v{batch_id:012d}")

    def current_batch(self, spark: SparkSession, before: int | None = None) -> int | None:
        rows = spark.table(self.pointer)
        if before is not None:
            rows = rows.where(F.col("batch_id") < before)
        row = rows.agg(F.max("batch_id")).first()
        return None if row is None else row[0]

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = self.current_batch(spark, before=batch_id)
        state = spark.table(self.version_table(prev)) if prev is not None else None
        merged = merge_member_state(state, member_changes(batch))
        merged.write.mode("overwrite").bucketBy(self.buckets, "id").sortBy("id").saveAsTable(self.version_table(batch_id))
        spark.createDataFrame([(batch_id,)], "batch_id bigint").write.mode("append").saveAsTable(self.pointer)

    def run(self, source_path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
        log = stream_topic_log(self.spark, source_path, max_files_per_trigger)
        run_available(distinct_messages(subscribe(log, ["member_profiles"])), checkpoint, self.apply_batch)

    def members(self) -> DataFrame:
        current = self.current_batch(self.spark)
        if current is None:
            return self.spark.createDataFrame([], "id decimal(38,0), name string, address string, updated_at timestamp, n_updates bigint")
        return live_members(self.spark.table(self.version_table(current)))
