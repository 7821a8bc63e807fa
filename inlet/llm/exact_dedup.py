"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A batch of documents is
reduced to its distinct digests, compared with the index by a sort-merge
anti-join in which only the batch is shuffled, and what is new is appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inlet.llm.tables import join_groups, read_table, written
from inlet.workspace import new_workspace

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: str = "text"):
    """SHA-256 of a text column in lowercase hex, each run of ASCII white space as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")), WHITE_SPACE, " "), 256)


class DigestIndex:
    """Digests of all texts seen so far, each with the document that first held it."""

    def __init__(self, spark: SparkSession, table: str, buckets: int | None = None):
        """``table`` is a catalog table, made if missing. Its digests are spread over ``buckets`` files per batch."""
        self.spark, self.table = spark, table
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _append(self, found: DataFrame) -> None:
        found = found.repartition(self.buckets, "text_sha256").sortWithinPartitions("text_sha256")
        found.write.mode("append").format("parquet").bucketBy(self.buckets, "text_sha256").sortBy("text_sha256").saveAsTable(self.table)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Index a batch and say which of its rows stay.

        Returns one row per row of ``docs``: ``id_col, keep_id, group_size,
        kept, text_sha256``. ``keep_id`` is the document that first held the
        text: one of an earlier batch, or the smallest id in this one (the rows
        of a repeated id are copies, and all of them count as that document).
        ``group_size`` counts the batch's rows with the text. Null and empty
        texts are equal. An empty batch gives no rows.
        """
        rows = written(docs.select(id_col, text_digest(text_col).alias("text_sha256")), "digests")
        batch = rows.groupBy("text_sha256").agg(F.min(id_col).alias("keep_id"), F.count("*").alias("group_size"))
        batch = written(batch, "digest_groups")
        own = batch.select("text_sha256", "keep_id")
        if self.spark.catalog.tableExists(self.table):
            seen = self.spark.table(self.table)
            self._append(own.hint("merge").join(seen.select("text_sha256"), "text_sha256", "left_anti"))
        else:
            self._append(own)
        self.spark.catalog.refreshTable(self.table)
        index = self.spark.table(self.table)
        groups = batch.select("text_sha256", "group_size").hint("merge").join(index, "text_sha256")
        return join_groups(rows, groups, "text_sha256", "group_size").select(
            id_col, "keep_id", "group_size", (F.col(id_col) == F.col("keep_id")).alias("kept"), "text_sha256"
        )


def corpus_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate all documents against an index that starts empty."""
    index = DigestIndex(spark, new_workspace(spark, "exact_dedup").table("digests"))
    return index.add(read_table(spark, tables_dir, "documents"))
