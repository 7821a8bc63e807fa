"""Groups documents whose sets of word n-grams are alike: an exact Jaccard join.

The join is a sparse matrix product of documents by n-grams with its transpose,
in blocks of columns. Only the columns that come first in each document, by
hash, take part: two alike documents must share a certain number of them. The
blocks add up how many each pair shares, and pairs below the bound that follows
from their sizes are discarded. The remaining pairs are counted in full.

Documents with equal sets are one row of the matrix. Columns of very many
documents don't enumerate their pairs. There, documents meet the first one of
the column, and afterwards only those of other groups that share enough such
columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inlet.llm.components import connected_components
from inlet.llm.tables import join_groups, matching, read_table, text_slices, written

WORDS = 5
#: Texts are hashed together up to so many bytes; some forty bytes of memory are needed for each.
SLICE_BYTES = 1 << 20
#: Columns of more documents are handled apart from the others.
WIDE_COLUMN = 32
SKETCH_BITS = 1024
#: The matrix is cut into blocks of about so many entries, each held by one task.
BLOCK_SHINGLES = 4_000_000
#: Documents of a wide column are compared in parts of about so many, two parts at a time.
PART_DOCUMENTS = 2048

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTE = np.where(_SPACE, 0, np.random.default_rng(11).integers(1, 1 << 63, 256)).astype(np.uint64)
_ODD = np.random.default_rng(12).integers(1, 1 << 62, WORDS + 2).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, one to one."""
    for shift in (32, 29):
        x = (x ^ (x >> np.uint64(shift))) * _ODD[-1]
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The hashes of each text's different runs of WORDS words, in ascending order.

    A-Z count as a-z, and words end at ASCII white space. A text with fewer words
    has one run, all of it; a text without words has none.
    """
    parts = [text.encode().translate(_LOWER) for text in texts]
    data = np.frombuffer(b" ".join([b"", *parts, b""]), np.uint8)
    gap = _SPACE[data]
    starts = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
    if not len(starts):
        return [np.zeros(0, np.uint64)] * len(texts)
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(data)]])))
    power = np.cumprod(np.full(int(place[starts[0] :].max(initial=0)) + 1, _ODD[0]))
    place[: starts[0]] = 0
    words = _mix(np.add.reduceat(_BYTE[data] * power[place], starts))
    runs = np.zeros(len(words), np.uint64)
    for k in range(WORDS):
        runs[: len(words) - k] += words[k:] * _ODD[k]
    runs = _mix(runs)
    ends = np.searchsorted(starts, np.cumsum([len(p) + 1 for p in parts]) + 1)
    sets = []
    for first, end in zip([0, *ends.tolist()], ends.tolist(), strict=False):
        if end - first >= WORDS:
            sets.append(np.unique(runs[first : end - WORDS + 1]))
        else:
            whole = np.add.reduce(words[first:end] * _ODD[: end - first], dtype=np.uint64) + np.uint64(end - first)
            sets.append(_mix(np.array([whole][: end - first], np.uint64)))
    return sets


def prefix_length(size: np.ndarray) -> np.ndarray:
    """How many of a set's first columns take part.

    Two sets with a similarity of 0.8 share all but a fifth of the larger one, so
    a fifth and one more would do to share one. With a further fifth, alike sets
    share about half of these columns, which a common passage rarely reaches.
    """
    return size - (8 * size + 9) // 10 + 1 + size // 5


def least_shared(a: Column, b: Column) -> Column:
    """How many prefix columns sets of these sizes share at least if their similarity is 0.8.

    The intersection has 4/9 of both sizes together, and all of it that lies
    behind the prefix of one set is at most what that set has there.
    """
    behind = lambda size: F.ceil(size * 8 / 10) - 1 - F.floor(size / 5)
    return F.greatest(F.ceil((a + b) * 4 / 9) - F.greatest(behind(a), behind(b)), F.lit(1))


def sketch(columns: np.ndarray) -> bytes:
    """SKETCH_BITS parities: a column turns over the one that its hash names."""
    return np.packbits(np.bincount((columns >> np.uint64(40)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS) & 1).tobytes()


def _may_be_alike(a: str, b: str) -> Column:
    """Whether two sets (size, sketch) can have a similarity of 0.8.

    Parities that differ are no more than the columns in one set only, and
    these are at most a ninth of both sizes together.
    """
    differ = sum((F.bit_count(F.get(f"{a}.sketch", F.lit(i)).bitwiseXOR(F.get(f"{b}.sketch", F.lit(i)))) for i in range(SKETCH_BITS // 64)), F.lit(0))
    return (differ * 9 <= F.col(f"{a}.size") + F.col(f"{b}.size")) & _like_sized(F.col(f"{a}.size"), F.col(f"{b}.size"))


def _crossing_pairs(table: pa.Table) -> pa.Table:
    """Pairs (a, b) of different groups that may be alike, between two parts of a wide column or within one.

    Pairs that also share an earlier one of their ``columns`` are left to that column.
    """
    column, one, other = (table[name][0].as_py() for name in ("column", "one", "other"))
    part, doc, size, group = (table[name].to_numpy() for name in ("part", "doc", "size", "group_doc"))
    sketches = pa.compute.list_flatten(table["sketch"]).to_numpy().view(np.uint64).reshape(len(doc), -1)
    columns = pa.compute.list_flatten(table["columns"]).to_numpy()
    rows = np.repeat(np.arange(len(doc)), pa.compute.list_value_length(table["columns"]).to_numpy())
    names, place = np.unique(columns[columns < column], return_inverse=True)
    earlier = np.zeros((len(doc), len(names)), bool)
    earlier[rows[columns < column], place] = True
    earlier = np.packbits(earlier, axis=1)

    left, right = np.flatnonzero(part == one), np.flatnonzero(part == other)
    found = [np.zeros((2, 0), np.int64)]
    for start in range(0, len(left), 64):
        some = left[start : start + 64]
        differ = np.zeros((len(some), len(right)), np.uint16)
        for a, b in zip(sketches[some].T, np.ascontiguousarray(sketches[right].T), strict=True):
            differ += np.bitwise_count(a[:, None] ^ b)
        a, b = np.nonzero(differ * np.uint16(9) <= size[some][:, None] + size[right])
        a, b = some[a], right[b]
        new = (group[a] != group[b]) & (10 * np.minimum(size[a], size[b]) >= 8 * np.maximum(size[a], size[b])) & ((one != other) | (doc[a] < doc[b]))
        a, b = a[new], b[new]
        new = ~(earlier[a] & earlier[b]).any(axis=1)
        found.append(np.sort([doc[a[new]], doc[b[new]]], axis=0))
    return pa.table(dict(zip("ab", np.concatenate(found, axis=1), strict=True)))


def _like_sized(a: Column, b: Column) -> Column:
    return F.least(a, b) * 10 >= F.greatest(a, b) * 8


def set_keys(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, key, sketch``: the size of each document's set, 128 bits that name it, and its parities."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches, SLICE_BYTES):
            sets = shingle_sets(texts)
            names = [np.array([s.sum(), _mix(s + _ODD[1]).sum()], np.uint64).tobytes() for s in sets]
            parities = pa.FixedSizeListArray.from_arrays(pa.array(np.frombuffer(b"".join(map(sketch, sets)), np.int64)), SKETCH_BITS // 64)
            columns = [ids, pa.array([len(s) for s in sets], pa.int64()), pa.array(names, pa.binary()), parities.cast(pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "key", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(keys, "doc_id long, n_shingles long, key binary, sketch array<long>")


def incidence_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """The prefix columns of each document, packed by block of columns.

    Each row holds, for some documents: ids and sizes, how many columns of the
    block each has, and 32 further bits of these columns' hashes.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches, 16 << 20):
            ids = ids.to_numpy(zero_copy_only=False).astype(np.int64)
            sets = [s for part in range(0, len(texts), 512) for s in shingle_sets(texts[part : part + 512])]
            sizes = np.array([len(s) for s in sets])
            taken = np.where(sizes > 0, prefix_length(sizes), 0)
            columns = np.concatenate([s[:n] for s, n in zip(sets, taken, strict=True)])
            rows = np.repeat(np.arange(len(sets)), taken)
            block = (columns % np.uint64(blocks)).astype(np.int32)
            order = np.argsort(block, kind="stable")
            bounds = np.searchsorted(block[order], np.arange(blocks + 1))
            out = {"block": [], "ids": [], "sizes": [], "counts": [], "columns": []}
            for b in range(blocks):
                part = order[bounds[b] : bounds[b + 1]]
                if len(part):
                    seen, counts = np.unique(rows[part], return_counts=True)
                    out["block"].append(b)
                    out["ids"].append(ids[seen].tobytes())
                    out["sizes"].append(sizes[seen].astype(np.int32).tobytes())
                    out["counts"].append(counts.astype(np.int32).tobytes())
                    out["columns"].append((columns[part] // np.uint64(blocks)).astype(np.uint32).tobytes())
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    schema = pa.schema([("block", pa.int32()), ("ids", pa.binary()), ("sizes", pa.binary()), ("counts", pa.binary()), ("columns", pa.binary())])
    return docs.select("doc_id", "text").mapInArrow(pack, "block int, ids binary, sizes binary, counts binary, columns binary")


def _block_product(table: pa.Table) -> pa.Table:
    """Pairs of documents with the number of columns they share in one block, and the entries of wide columns."""
    joined = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
    ids, sizes, counts, columns = joined("ids", np.int64), joined("sizes", np.int32), joined("counts", np.int32), joined("columns", np.uint32)
    rows = np.repeat(np.arange(len(ids)), counts)
    order = np.argsort(columns, kind="stable")
    starts = np.flatnonzero(np.diff(columns[order], prepend=columns[order[:1]] + np.uint32(1)))
    width = np.diff(np.append(starts, len(order)))
    pairs = [np.zeros(0, np.int64)]
    for n in range(2, WIDE_COLUMN + 1):
        members = rows[order[starts[width == n][:, None] + np.arange(n)]]
        left, right = np.triu_indices(n, 1)
        a, b = members[:, left].ravel(), members[:, right].ravel()
        alike = 10 * np.minimum(sizes[a], sizes[b]) >= 8 * np.maximum(sizes[a], sizes[b])
        swap = ids[a] > ids[b]
        a, b = np.where(swap, b, a)[alike], np.where(swap, a, b)[alike]
        pairs.append(a * len(ids) + b)
    pairs, shared = np.unique(np.concatenate(pairs), return_counts=True)
    a, b = pairs // max(len(ids), 1), pairs % max(len(ids), 1)
    wide = np.flatnonzero(width > WIDE_COLUMN)
    entries = order[np.repeat(starts[wide], width[wide]) + np.arange(width[wide].sum()) - np.repeat(np.cumsum(width[wide]) - width[wide], width[wide])]
    doc, column = rows[entries], columns[entries].astype(np.int64) << 20 | table["block"][0].as_py()
    none = pa.nulls(len(a), pa.int64())
    return pa.table({
        "a": np.concatenate([ids[a], ids[doc]]),
        "b": pa.chunked_array([pa.array(ids[b]), pa.nulls(len(doc), pa.int64())]),
        "size_a": np.concatenate([sizes[a], sizes[doc]]).astype(np.int64),
        "size_b": pa.chunked_array([pa.array(sizes[b].astype(np.int64)), pa.nulls(len(doc), pa.int64())]),
        "shared": pa.array(np.concatenate([shared, np.ones(len(doc), np.int64)])),
        "column": pa.chunked_array([none, pa.array(column)]),
    })


def _alike(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets have a similarity of 0.8 or more."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches, SLICE_BYTES):
            found = shingle_sets(texts)
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            values = pa.array(np.concatenate(found).view(np.int64))
            yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(pa.array(ends), values)], names=["id", "shingles"])

    needed = written(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "pair_documents")
    found = written(matching(docs.select("doc_id", "text"), needed, "doc_id").mapInArrow(sets, "id long, shingles array<long>"), "pair_sets")
    both = pairs.select("a", "b").join(found.toDF("a", "left"), "a").join(found.toDF("b", "right"), "b")
    shared, total = F.size(F.array_intersect("left", "right")), F.size("left") + F.size("right")
    return both.where(100 * shared >= 80 * (total - shared)).select("a", "b")


def link_sets(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """``node, component`` of documents (doc_id, text) with different sets that others are alike to.

    ``sets`` has the ``size`` and ``sketch`` of each ``doc_id``.
    """
    known = lambda side: sets.select(F.col("doc_id").alias(side), F.struct("size", "sketch").alias(f"set_{side}"))
    n_shingles = sets.agg(F.sum("size")).first()[0] or 0
    blocks = max(8, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_shingles // BLOCK_SHINGLES)
    schema = "a long, b long, size_a long, size_b long, shared long, column long"
    product = written(incidence_blocks(docs, blocks).groupBy("block").applyInArrow(_block_product, schema), "product")
    wide = product.where("column IS NOT NULL").select(F.col("a").alias("doc"), F.col("size_a").alias("size"), "column")
    in_wide = written(wide.groupBy("doc", "size").agg(F.count("*").alias("n_wide")), "wide_documents")

    pairs = product.where("column IS NULL").groupBy("a", "b", "size_a", "size_b").agg(F.sum("shared").alias("shared"))
    for side in ("a", "b"):
        pairs = pairs.join(in_wide.select(F.col("doc").alias(side), F.col("n_wide").alias(f"wide_{side}")), side, "left")
    unseen = F.least(F.coalesce("wide_a", F.lit(0)), F.coalesce("wide_b", F.lit(0)))
    pairs = pairs.where(F.col("shared") + unseen >= least_shared(F.col("size_a"), F.col("size_b"))).select("a", "b")

    # documents that could be alike through wide columns alone meet the first such document of each column
    able = in_wide.where(F.col("n_wide") >= F.greatest(F.floor(F.col("size") / 5) - 1, F.lit(1))).select("doc")
    wide = written(wide.join(able, "doc"), "wide_columns")
    first = wide.groupBy("column").agg(F.min(F.struct("doc", "size")).alias("first"), F.count("*").alias("n"))
    met = join_groups(wide, written(first, "wide_firsts"), "column", "n").where(_like_sized(F.col("size"), F.col("first.size")))
    pairs = pairs.union(met.select("first.doc", "doc")).where("a <> b").distinct()
    pairs = written(pairs.join(known("a"), "a").join(known("b"), "b").where(_may_be_alike("set_a", "set_b")).select("a", "b"), "pairs")

    # one pair for each document first; other pairs only matter between the groups that these make
    tried = written(pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), "first_pairs")
    links = written(_alike(tried, docs), "alike")
    groups = written(connected_components(links), "groups")
    grouped = lambda df, col: df.join(groups.toDF(col, f"group_{col}"), col, "left").withColumn(f"group_{col}", F.coalesce(f"group_{col}", col))
    apart = grouped(grouped(pairs.join(tried, ["a", "b"], "left_anti"), "a"), "b").where("group_a <> group_b").select("a", "b")
    members = written(grouped(wide, "doc"), "wide_groups")
    # documents that share enough wide columns also share one of the first, if each leaves out fewer than it must share
    order, all_columns = Window.partitionBy("doc").orderBy("column"), Window.partitionBy("doc")
    must = F.greatest(F.floor(F.col("size") / 5) - 1, F.lit(1))
    members = members.withColumn("early", F.row_number().over(order) <= F.count("*").over(all_columns) - must + 1).where("early")
    members = members.withColumn("columns", F.collect_list("column").over(all_columns))
    # all pairs of a column are compared, in parts, so that neither a task nor their number grows with its square at once
    mixed = members.groupBy("column").agg(F.countDistinct("group_doc").alias("n"), F.ceil(F.count("*") / PART_DOCUMENTS).alias("parts")).where("n > 1")
    members = members.join(mixed.select("column", "parts"), "column").join(sets.select(F.col("doc_id").alias("doc"), "sketch"), "doc")
    members = members.withColumn("part", F.expr("pmod(xxhash64(doc), parts)")).withColumn("with", F.explode(F.expr("sequence(0L, parts - 1)")))
    members = members.select("column", F.least("part", "with").alias("one"), F.greatest("part", "with").alias("other"), "part", "doc", "size", "group_doc", "sketch", "columns")
    crossing = members.groupBy("column", "one", "other").applyInArrow(_crossing_pairs, "a long, b long")
    rest = written(apart.union(crossing).distinct(), "other_pairs")
    return groups if rest.isEmpty() else connected_components(links.union(_alike(rest, docs)))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document (doc_id, text).

    Documents are linked when the Jaccard similarity of their sets of 5-word runs
    is 0.8 or more; a component is all that links connect, named by its smallest
    id. Texts without words are linked with nothing. Ids must be unique.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = written(set_keys(docs), "set_keys")
    full = rows.where("n_shingles > 0")
    equal = written(full.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("size")), "equal_sets")
    firsts = equal.select(F.col("first").alias("doc_id"))
    sets = written(matching(full, firsts, "doc_id").select("doc_id", F.col("n_shingles").alias("size"), "sketch"), "sketches")
    linked = link_sets(matching(docs, firsts, "doc_id"), sets)
    named = equal.join(linked.withColumnRenamed("node", "first"), "first", "left").select("key", F.coalesce("component", "first").alias("component_id"), "size")
    found = join_groups(full.select("doc_id", "n_shingles", "key"), written(named, "named_sets"), "key", "size").select("doc_id", "n_shingles", "component_id")
    return found.union(rows.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id"))


def corpus_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
