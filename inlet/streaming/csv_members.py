"""The ingest of member profiles sent as CSV records, into a table partitioned by address."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.csv import decode_csv, is_csv_record, whole_decimal_from_text
from ..functions.text import strip_bom
from .ingest import DeviceEventIngest


@dataclass
class CsvMemberIngest(DeviceEventIngest):
    """Lands CSV members as ``DeviceEventIngest`` lands events, however many addresses there are.

    Null payloads, empty texts and texts that aren't one record are set aside.
    """

    name: str = "csv_members"
    topic: str = "member_profiles_csv"
    partition_cap: int | None = None
    target_ddl: ClassVar[str] = "name STRING, id DECIMAL(38,0), ingest_batch STRING, address STRING"
    partitioned_by: ClassVar[tuple[str, ...]] = ("address",)

    def parse(self, texts: DataFrame) -> DataFrame:
        record = F.regexp_replace(strip_bom(F.col("text")), r"(?:\r\n|\r|\n)\z", "")
        reason = (
            F.when(F.col("text").isNull(), F.lit("null_payload"))
            .when(record == "", F.lit("empty"))
            .when(~is_csv_record(record), F.lit("malformed"))
        )
        fields = decode_csv(record, ["name", "id", "address"])
        return texts.withColumn("reason", reason).withColumn("_r", F.when(F.col("reason").isNull(), fields)).select(
            *texts.columns, "reason", "_r.name", whole_decimal_from_text(F.col("_r.id")).alias("id"), "_r.address"
        )

    def target_rows(self, spark: SparkSession, good: DataFrame, batch_id: int) -> DataFrame:
        return good.select("name", "id", "address")

    def landed(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.tables.target)
        return self.spark.table(self.tables.target).select("name", "id", "address")
