"""The trie of shared conversation beginnings, for prompt caching and deduplicated storage.

Conversations are sorted by the digests of their turns, so that all that begin
alike stand side by side. Within a block of sorted rows, the longest common
prefixes of neighbours go into a sparse table of range minima. Every prefix then
finds the rows that share it by two independent binary searches, to the left
and to the right. A prefix whose rows reach over the edge of a block is counted
in parts, and Spark adds these up. So no prefix, however common, has to fit one
task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inlet.llm.tables import join_groups, written

#: Rows and turns that are held in memory at once; a longer conversation is a block of its own.
BLOCK_ROWS, BLOCK_TURNS = 50_000, 1_000_000
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODES = (
    "block long, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, chars_before long, chars_to long, last_ends boolean, ends string, ends_sha256 string"
)


def range_minima(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: entry ``i`` of level ``k`` is the minimum of ``2**k`` values from ``i`` on."""
    levels = [values]
    while (step := 1 << len(levels) - 1) * 2 <= len(values):
        levels.append(np.minimum(levels[-1][:-step], levels[-1][step:]))
    return levels


def minimum_between(levels: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The minimum of the values from ``first`` to ``last``, both included."""
    level = np.frexp((last - first + 1).astype(float))[1] - 1
    out = np.empty(len(first), levels[0].dtype)
    for k in np.unique(level):
        at = level == k
        out[at] = np.minimum(levels[k][first[at]], levels[k][last[at] - (1 << k) + 1])
    return out


def left_extent(levels: list[np.ndarray], rows: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """The first row that shares ``depths`` turns with ``rows``; ``levels`` are minima of common prefixes."""
    left = rows.copy()
    for k in reversed(range(len(levels))):
        start = left - (1 << k) + 1
        fits = (start > 0) & (levels[k][np.clip(start, 0, len(levels[k]) - 1)] >= depths)
        left -= fits.astype(np.int64) << k
    return left


def right_extent(levels: list[np.ndarray], rows: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """The last row that shares ``depths`` turns with ``rows``."""
    right = rows.copy()
    for k in reversed(range(len(levels))):
        start = right + 1
        fits = (start < len(levels[k])) & (levels[k][np.minimum(start, len(levels[k]) - 1)] >= depths)
        right += fits.astype(np.int64) << k
    return right


def common_prefixes(turns: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Turns that each row has in common with the row before it; -1 for the first row."""
    start = np.cumsum(length) - length
    row = np.repeat(np.arange(len(length)), length)
    place = np.arange(len(turns)) - start[row]
    other = np.maximum(row - 1, 0)
    differs = place >= length[other]
    differs[~differs] = (turns[~differs] != turns[(start[other] + place)[~differs]]).any(1)
    common = length.copy()
    np.minimum.at(common, row[differs], place[differs])
    common[0] = -1
    return common


def prefix_keys(path: bytes) -> list[bytes]:
    """A digest for each prefix of a path of 16-byte turns, from the empty one on."""
    whole, keys = hashlib.md5(), []
    for at in range(0, len(path) + 1, 16):
        keys.append(whole.digest())
        whole.update(path[at : at + 16])
    return keys


def block_nodes(conv: np.ndarray, paths: list[bytes], chars: np.ndarray, block: int) -> pa.RecordBatch:
    """All prefixes of a block of sorted conversations, with figures over the rows of this block.

    Prefixes of the first or the last row may go on in another block. They
    carry a ``key``, and their children a ``parent_key``.
    """
    n = len(conv)
    length = np.array([len(p) // 16 for p in paths], np.int64)
    common = common_prefixes(np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2), length)
    base = np.cumsum(length) - length  # where a row's characters start
    total = np.concatenate([[0], np.cumsum(chars)])
    upto = lambda rows, depths: total[base[rows] + np.maximum(depths, 0)] - total[base[rows]]

    # a prefix stands first in the row that has it, but not in common with the row before
    fresh = length - common
    first = np.repeat(np.arange(n), fresh)
    ahead = np.cumsum(fresh) - fresh
    depth = np.arange(len(first)) - ahead[first] + common[first] + 1
    minima = range_minima(common)
    left, right = left_extent(minima, first, depth), right_extent(minima, first, depth)
    above = left_extent(minima, first, np.maximum(depth - 1, 0))
    parent = np.where(depth > 0, ahead[above] + depth - 2 - common[above], 0)

    smallest = minimum_between(range_minima(conv), left, right)
    leaf = np.concatenate([[0], np.cumsum(common[1:] < length[:-1])])  # a row that the next one doesn't continue
    shared = np.cumsum(upto(np.arange(n), common))
    before = upto(first, depth - 1)
    saved = shared[right] - shared[left] - (right - left) * before
    same = np.concatenate([[False], (common[1:] == length[1:]) & (length[1:] == length[:-1]), [False]])
    run_end = np.flatnonzero(~same[1:])  # the last row of each run of equal conversations
    open_ = (left == 0) | (right == n - 1)
    ends, digests = [None] * len(first), [NO_ENDS] * len(first)
    for node in np.flatnonzero(length[first] == depth).tolist():
        row = first[node]
        ids = ",".join(map(str, conv[row : run_end[np.searchsorted(run_end, row)] + 1].tolist()))
        if open_[node]:
            ends[node] = ids
        else:
            digests[node] = hashlib.sha256(ids.encode()).hexdigest()

    keys = [None] * len(first)
    from_first, from_last = prefix_keys(paths[0]), prefix_keys(paths[-1])
    for node in np.flatnonzero(open_).tolist():
        keys[node] = (from_first if left[node] == 0 else from_last)[depth[node]]
    columns = {
        "block": pa.array(np.full(len(first), block)),
        "key": pa.array(keys, pa.binary()),
        "parent_key": pa.array([keys[p] if d else None for p, d in zip(parent.tolist(), depth.tolist(), strict=True)], pa.binary()),
        "conv_id": pa.array(smallest),
        "depth": pa.array(depth),
        "parent_conv_id": pa.array(smallest[parent], mask=depth == 0),
        "n_convs": pa.array(right - left + 1),
        "n_children": pa.array(np.bincount(parent[depth > 0], minlength=len(first))),
        "n_leaves": pa.array(leaf[right] - leaf[left] + 1),
        "saved_tokens": pa.array(saved),
        "chars_before": pa.array(before),
        "chars_to": pa.array(upto(first, depth)),
        "last_ends": pa.array((right == n - 1) & (length[-1] == depth)),
        "ends": pa.array(ends, pa.string()),
        "ends_sha256": pa.array(digests, pa.string()),
    }
    return pa.RecordBatch.from_pydict(columns)


def _all_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted rows (conv_id, path, chars) into blocks and give the prefixes of each."""
    number = TaskContext.get().partitionId() << 32
    held: list[pa.RecordBatch] = []

    def nodes() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        chars = np.concatenate([np.zeros(0, np.int64), *(b.column(2).flatten().to_numpy() for b in held)])
        return block_nodes(rows.column(0).to_numpy(), rows.column(1).to_pylist(), chars, number)

    n_rows = n_turns = 0
    for batch in batches:
        sizes = np.cumsum(np.maximum(batch.column(2).value_lengths().to_numpy(), 1))
        start = 0
        while start < len(batch):
            used = int(sizes[start - 1]) if start else 0
            stop = max(int(np.searchsorted(sizes, used + BLOCK_TURNS - n_turns, "right")), start + (not held))
            stop = min(stop, start + BLOCK_ROWS - n_rows, len(batch))
            if stop > start:
                held.append(batch.slice(start, stop - start))
                n_rows, n_turns = n_rows + stop - start, n_turns + int(sizes[stop - 1]) - used
            if stop < len(batch):
                yield nodes()
                held, n_rows, n_turns, number = [], 0, 0, number + 1
            start = stop
    if held:
        yield nodes()


def _digests_of_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's lists of ids joined by commas; rows come sorted by key and block."""
    key, digest = None, None
    for batch in batches:
        found = []
        for new, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if new != key:
                if key is not None:
                    found.append((key, digest.hexdigest()))
                key, digest = new, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.binary()), pa.array([d for _, d in found], pa.string())], names=["key", "digest"])
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], names=["key", "digest"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, chars``: a conversation's turns in order, as 16-byte digests and numbers of characters."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", digest.alias("digest"), F.length(text).cast("long").alias("chars")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    found = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return found.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.chars").alias("chars"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``; turns are ordered by ``turn``,
    nulls first, and equal ones by a digest of role and text. Null roles and
    texts count as empty, rows without a ``conv_id`` are left out, and other
    columns are ignored. ``conversations`` may name further ``conv_id`` without
    any turn. Without conversations there are no rows.

    Returns ``conv_id`` (the smallest that begins so), ``depth`` in turns,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (characters that storing each beginning once saves, here
    and below) and ``ends_sha256`` of the ids that end here, joined by commas.
    """
    paths = written(conversation_paths(turns, conversations), "conversation_paths")
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = written(ordered.mapInArrow(_all_nodes, NODES), "conversation_prefixes")

    # prefixes in several blocks: neighbours on either side of an edge share the turns of the deepest of them
    by_block = Window.partitionBy("key").orderBy("block")
    parts = nodes.where("key IS NOT NULL").withColumn("continued", F.lag("last_ends").over(by_block))
    edges = parts.where("continued IS NOT NULL").groupBy("block").agg(F.max(F.struct("depth", "chars_to", "continued")).alias("edge"))
    parts = parts.join(edges, "block", "left").withColumn("edge", F.when(F.col("continued").isNotNull(), F.col("edge")))
    add = lambda name, more: F.sum(F.col(name) + F.coalesce(more.cast("long"), F.lit(0))).alias(name)
    merged = parts.groupBy("key", "parent_key", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        add("n_children", -(F.col("edge.depth") > F.col("depth")).cast("int")),
        add("n_leaves", -F.col("edge.continued").cast("int")),
        add("saved_tokens", F.col("edge.chars_to") - F.col("chars_before")),
    )
    ends = nodes.where("key IS NOT NULL AND ends IS NOT NULL").select("key", "block", "ends").repartition("key").sortWithinPartitions("key", "block")
    digests = ends.select("key", "ends").mapInArrow(_digests_of_ends, "key binary, digest string")
    merged = merged.join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("digest", F.lit(NO_ENDS)))
    merged = written(merged.drop("digest"), "common_prefixes")

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = nodes.where("key IS NULL")
    below = inner.drop("parent_conv_id").unionByName(merged, allowMissingColumns=True).where("parent_key IS NOT NULL")
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("parent_size"))
    top = merged.where("parent_key IS NULL").withColumn("parent_conv_id", F.lit(None).cast("long"))
    found = join_groups(below, parents, "parent_key", "parent_size")
    return inner.where("parent_key IS NULL").select(columns).unionByName(found.select(columns)).unionByName(top.select(columns))
