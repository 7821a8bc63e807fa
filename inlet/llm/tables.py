"""Helpers that the training-data operators share: written tables, text batches and skewed joins."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inlet.workspace import shared_root


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    every later step sees the same rows.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark).rstrip('/')}/inlet/{label}_{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_one_task(sample: DataFrame, fit: Callable[..., Any], order: str) -> Any:
    """What ``fit`` makes of a bounded sample, called in one task with a list for each column.

    Rows come sorted by the column ``order``, which is left out. Only the
    pickled result reaches the driver.
    """
    columns = [c for c in sample.columns if c != order]

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch.select(columns).to_pydict() for batch in batches]
        result = fit(*([x for part in rows for x in part[c]] for c in columns))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(result)], pa.binary())], names=["result"])

    found = sample.repartition(1).sortWithinPartitions(order).mapInArrow(fitted, "result binary").first()
    return pickle.loads(found[0]) if found else fit(*([] for _ in columns))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def text_slices(batches: Iterator[pa.RecordBatch], size: int = 4 << 20) -> Iterator[tuple[pa.Array, list[str]]]:
    """Cut Arrow batches of (id, text) into slices of about ``size`` bytes of text.

    A longer text is a slice of its own; null texts come as empty strings.
    """
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        lengths = texts.cast(pa.large_string()).fill_null("")
        start, held = 0, 0
        for row, n_bytes in enumerate(pa.compute.binary_length(lengths).to_pylist()):
            if held and held + n_bytes > size:
                yield ids.slice(start, row - start), lengths.slice(start, row - start).to_pylist()
                start, held = row, 0
            held += n_bytes
        if start < batch.num_rows:
            yield ids.slice(start), lengths.slice(start).to_pylist()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), lambda x: body(x)), 0)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, shares: int = 200) -> DataFrame:
    """Give every row the columns of its group, however large a group is.

    ``groups`` has one row per ``key`` with its number of rows in ``size``. A
    group with more than one in ``shares`` of all rows is joined by broadcast:
    there are fewer than ``shares`` such groups, whatever the input. The others
    meet their rows in a shuffle join, where no key is hot.
    """
    limit = rows.count() // shares
    hot = F.broadcast(groups.where(F.col(size) > limit))
    return rows.join(hot, key).unionByName(rows.join(hot.select(key), key, "left_anti").join(groups.where(F.col(size) <= limit), key))


def matching(rows: DataFrame, keys: DataFrame, key: str, how: str = "left_semi", limit: int = 1_000_000) -> DataFrame:
    """The rows whose ``key`` is in ``keys``, or with ``how="left_anti"`` the others.

    Up to ``limit`` keys are broadcast; more go through a shuffle join.
    """
    few = keys.limit(limit + 1).count() <= limit
    return rows.join(F.broadcast(keys) if few else keys, key, how)
