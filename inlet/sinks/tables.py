"""Writes into catalog tables: dynamic partitions under a cap, replay-safe overwrites,
appends and inserts matched by column name.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


DYNAMIC_OVERWRITE = ("spark.sql.sources.partitionOverwriteMode", "dynamic")


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Hold a session setting for a statement and put the former one back."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def same_values(left: str, right: str, cols: list[str]) -> Column:
    """Whether rows of two aliased sides agree in ``cols``, null being a value."""
    return functools.reduce(lambda a, b: a & b, (F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols))


def sql_text(value: str | None) -> str:
    """A partition value in a SQL statement."""
    return "'__HIVE_DEFAULT_PARTITION__'" if value is None else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class PartitionCapExceeded(RuntimeError):
    """A dynamic-partition write would create more partitions than allowed."""


def count_partitions(rows: DataFrame, partition_cols: list[str], cap: int | None = None) -> int:
    """Distinct partition values a write of ``rows`` would touch.

    With a ``cap``, counting stops after ``cap + 1`` values: enough to decide.
    Empty text is counted as null, as it is stored.
    """
    values = rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in partition_cols]).distinct()
    if cap is not None:
        values = values.limit(cap + 1)
    return values.count()


def check_partition_cap(rows: DataFrame, partition_cols: list[str], cap: int) -> int:
    """Raise ``PartitionCapExceeded`` when ``rows`` would create more than ``cap`` partitions."""
    n = count_partitions(rows, partition_cols, cap)
    if n > cap:
        raise PartitionCapExceeded(f"write would create more than {cap} partitions of {partition_cols}")
    return n


def spread_for_write(spark: SparkSession, rows: DataFrame, parts: list[str]) -> DataFrame:
    """Rebalance rows on the partition columns before a partitioned write.

    Each partition's rows go to few tasks (few files per directory), while
    adaptive execution still splits a hot partition across tasks. The
    partition-count hint keeps small batches spread over the cluster's
    parallelism instead of coalescing them into a single writing task.
    """
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.hint("rebalance", n, *parts)


ROWS_PER_FILE = 1_000_000


def spread_by_size(
    spark: SparkSession, rows: DataFrame, parts: list[str], rows_per_file: int = ROWS_PER_FILE, cap: int | None = None
) -> DataFrame:
    """Spread rows for a partitioned write without relying on adaptive execution.

    Micro-batches run without adaptive execution, so a rebalance cannot split
    a hot partition there. Instead, each partition value's row count sets its
    number of writers: ``ceil(rows / rows_per_file)``. Rows are salted with a
    hash of their columns within that count, so a partition holding a third
    of the rows is written by several tasks while small partitions stay in
    one file. The per-partition counts are as many rows as there are
    partition values; with ``cap`` they are checked to be at most the cap
    before they are broadcast.
    """
    counts = rows.groupBy(*parts).agg(F.count(F.lit(1)).alias("_rows"))
    if cap is not None and counts.limit(cap + 1).count() > cap:
        raise PartitionCapExceeded(f"write would create more than {cap} partitions of {parts}")
    small = F.broadcast(counts) if cap is not None else counts
    r, c = rows.alias("_r"), small.alias("_c")
    cond = None
    for p in parts:
        eq = F.col(f"_r.{p}").eqNullSafe(F.col(f"_c.{p}"))
        cond = eq if cond is None else cond & eq
    writers = F.greatest(F.lit(1), F.ceil(F.col("_c._rows") / F.lit(rows_per_file))).cast("bigint")
    salt = F.pmod(F.xxhash64(*[F.col(f"_r.{x}") for x in rows.columns]), writers)
    salted = r.join(c, cond, "left").select(*[F.col(f"_r.{x}").alias(x) for x in rows.columns], salt.alias("_salt"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return salted.repartition(n, *parts, "_salt").drop("_salt")


def table_columns(spark: SparkSession, table: str) -> list[str]:
    return [f.name for f in spark.table(table).schema.fields]


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def overwrite_batch_partitions(
    spark: SparkSession, rows: DataFrame, table: str, cap: int | None = None, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Replace exactly the partitions present in ``rows`` (dynamic partition overwrite).

    Rows are aligned to the table's columns by name and spread by partition
    size (see ``spread_by_size``), so each partition gets few files and a
    hot one is split. With ``cap``, a write touching more partition values
    is refused before anything is written. The overwrite mode is set on this
    session only for the statement.
    """
    cols = table_columns(spark, table)
    parts = partition_columns(spark, table)
    aligned = rows.select(*cols)
    if parts:
        aligned = spread_by_size(spark, aligned, parts, rows_per_file, cap)
    with session_setting(spark, *DYNAMIC_OVERWRITE):
        aligned.write.insertInto(table, overwrite=True)


def replace_batch(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Replace one batch's partition of a table partitioned by batch only.

    All rows go to one partition, so each task writes the rows it has and
    nothing is shuffled.
    """
    with session_setting(spark, *DYNAMIC_OVERWRITE):
        rows.select(*table_columns(spark, table)).write.insertInto(table, overwrite=True)


def land_batch_rows(
    spark: SparkSession, rows: DataFrame, table: str, batch_col: str, batch: str, replayed: bool, cap: int | None
) -> None:
    """Add one batch's rows to a partitioned table whose ``batch_col`` is an ordinary column.

    A write touching more than ``cap`` partitions, if given, is refused. With
    ``replayed``, an earlier attempt may have written some or all of the
    rows: the partitions they belong to are then rewritten with the other
    batches' rows and this batch's, so each row is there once. Other
    partitions are neither read nor written, because a replayed batch holds
    the same rows as before.
    """
    parts = partition_columns(spark, table)
    aligned = rows.select(*table_columns(spark, table))
    if not replayed:
        spread_by_size(spark, aligned, parts, cap=cap).write.insertInto(table)
        return
    touched = aligned.select(*parts).distinct()
    if cap is not None:
        check_partition_cap(aligned, parts, cap)
        touched = F.broadcast(touched)  # at most ``cap`` rows
    spark.catalog.refreshTable(table)
    others = spark.table(table).where(F.col(batch_col) != batch).alias("o")
    touched = touched.alias("t")
    overwrite_batch_partitions(spark, others.join(touched, same_values("o", "t", parts), "left_semi").unionByName(aligned), table, cap=cap)


def insert_by_name(spark: SparkSession, rows: DataFrame, table: str, by_position: bool = False) -> None:
    """Append ``rows`` to ``table`` matching columns by name.

    A source column the table lacks is an error and nothing is written; a
    table column the source lacks is filled with null. ``by_position``
    appends positionally instead (the column counts must agree).
    """
    if by_position:
        rows.write.insertInto(table)
        return
    target = spark.table(table).schema
    names = {f.name for f in target.fields}
    extra = [c for c in rows.columns if c not in names]
    if extra:
        raise ValueError(f"columns not in {table}: {extra}")
    aligned = rows.select(
        *[
            (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.fields
        ]
    )
    parts = partition_columns(spark, table)
    if parts:
        aligned = spread_for_write(spark, aligned, parts)
    aligned.write.insertInto(table)


def write_partitioned_table(
    rows: DataFrame, table: str, partition_cols: list[str], fmt: str = "parquet", mode: str = "errorifexists"
) -> None:
    """Save ``rows`` as a catalog table partitioned by ``partition_cols``."""
    (
        spread_for_write(rows.sparkSession, rows, partition_cols)
        .write.format(fmt)
        .mode(mode)
        .partitionBy(*partition_cols)
        .saveAsTable(table)
    )
