"""One stream that lands several JSON topics, each in a table with its own declared schema.

Every micro-batch is decoded and classified once. Each topic's rows then
replace the batch's partition of that topic's table. A batch that fails after
some of the tables is retried or replayed as a whole, and the tables that had
it already get the same partition again: nothing is lost or landed twice.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from ..catalog.tables import quote
from ..functions.json import encode_json, once, parse_exact, strict_whole_decimal
from ..operators.messages import classify_messages
from ..sinks.tables import replace_batch
from ..sources.topics import MESSAGE_KEY, distinct_messages, stream_topic_log, subscribe
from ..workspace import Workspace
from .ingest import QUARANTINE_DDL
from .runner import run_available

#: Where a landed row came from, beside the columns that its topic declares.
ORIGIN_DDL = "_message STRUCT<part_no: INT, msg_offset: BIGINT, version: INT>, ingest_batch STRING"


def declared_row(text: Column, schema: StructType) -> Column:
    """Struct of the declared fields of a JSON object; whole decimals only take whole numbers."""

    def strict(parsed: Column) -> Column:
        columns = []
        for field in schema.fields:
            value = parsed.getField(field.name)
            if isinstance(field.dataType, DecimalType) and field.dataType.scale == 0:
                value = strict_whole_decimal(text, field.name, value).getField("value")
            columns.append(value.alias(field.name))
        return F.struct(*columns)

    return once(parse_exact(text, schema), strict)


@dataclass
class TopicTables:
    """The stream and its tables. ``schemas`` holds each topic's version and schema; other topics land nothing."""

    spark: SparkSession
    source_path: str
    workspace: Workspace
    schemas: dict[str, tuple[int, StructType]]
    name: str = "topics"
    max_files_per_trigger: int | None = None

    def __post_init__(self) -> None:
        self.tables = {topic: self.workspace.table(f"{self.name}_{re.sub(r'\W', '_', topic).lower()}") for topic in self.schemas}
        if len(set(self.tables.values())) < len(self.tables):
            raise ValueError(f"topics whose tables would have the same name: {sorted(self.schemas)}")
        self.quarantine = self.workspace.table(f"{self.name}_quarantine")
        self.checkpoint = self.workspace.path("checkpoints", self.name)
        self.run_tag = uuid.uuid5(uuid.NAMESPACE_URL, self.checkpoint).hex[:12]
        create = "CREATE TABLE IF NOT EXISTS {} ({}) USING parquet PARTITIONED BY (ingest_batch)"
        self.spark.sql(create.format(self.quarantine, QUARANTINE_DDL))
        for topic, (_, schema) in self.schemas.items():
            columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
            self.spark.sql(create.format(self.tables[topic], f"{columns}, {ORIGIN_DDL}"))
            stored = [(f.name, f.dataType) for f in self.spark.table(self.tables[topic]).schema.fields[: len(schema.fields)]]
            if stored != [(f.name, f.dataType) for f in schema.fields]:
                raise ValueError(f"{self.tables[topic]} has another schema than {topic} now declares; land it under another name")

    def land_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark, tag = batch.sparkSession, F.lit(f"{self.run_tag}-{batch_id:012d}")
        messages = classify_messages(batch).select(*MESSAGE_KEY, "text", "reason").persist()
        try:
            bad = messages.where("reason IS NOT NULL").withColumnRenamed("text", "raw_text")
            replace_batch(spark, bad.withColumn("ingest_batch", tag), self.quarantine)
            for topic, (version, schema) in self.schemas.items():
                good = messages.where((F.col("topic") == topic) & F.col("reason").isNull())
                origin = F.struct("part_no", "msg_offset", F.lit(version).alias("version")).alias("_message")
                rows = good.select(declared_row(F.col("text"), schema).alias("_row"), origin)
                replace_batch(spark, rows.select("_row.*", "_message", tag.alias("ingest_batch")), self.tables[topic])
        finally:
            messages.unpersist()

    def run(self) -> None:
        """Land what is available; a later run goes on from the checkpoint."""
        log = stream_topic_log(self.spark, self.source_path, self.max_files_per_trigger)
        run_available(distinct_messages(subscribe(log, list(self.schemas))), self.checkpoint, self.land_batch)

    def landed(self) -> DataFrame:
        """All tables' rows: topic, part_no, msg_offset, version and ``row_json`` of the declared columns."""
        found = None
        for topic, (_, schema) in self.schemas.items():
            self.spark.catalog.refreshTable(self.tables[topic])
            row = encode_json(F.struct(*(F.col(quote(c)) for c in schema.fieldNames()))).alias("row_json")
            rows = self.spark.table(self.tables[topic]).select(F.lit(topic).alias("topic"), "_message.*", row)
            found = rows if found is None else found.unionByName(rows)
        return found
