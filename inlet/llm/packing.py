"""Packing tokenised documents into as few fixed-length training sequences as possible.

Which lengths share a sequence is decided on the histogram of piece lengths,
whose size doesn't depend on the corpus. A configuration is a multiset of
lengths that fits one sequence. The linear program over all configurations is
solved by multiplicative weights: lengths that are still short of cover gain
weight, and a knapsack over the weights prices the next configuration. The
solution is rounded to whole sequences, and what is left is filled best fit
first. Spark then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import functools
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inlet.llm.byte_bpe import SPLIT_PATTERN, parse_ranks
from inlet.llm.tables import read_table, text_slices, written

#: This string in a text is one token.
END_OF_TEXT = "<|endoftext|>"
#: Rows of one length are numbered in so many parallel groups.
GROUPS = 256


@functools.cache
def _tokenizer(ranks_path: str) -> tiktoken.Encoding:
    """The encoder for a rank file, in which END_OF_TEXT is the id after the last rank."""
    with open(ranks_path, "rb") as file:
        ranks = parse_ranks(file.read())
    return tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_pieces(
    docs: DataFrame, ranks_path: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, piece, start, length, ids binary``: every document's ids, cut to at most ``capacity``.

    A document is the ids of its whole text (none if null or empty) and
    ``end_id``. Only longer documents are cut, and their first piece takes the
    remainder. ``ids`` holds little-endian 32-bit integers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _tokenizer(ranks_path).encode_to_numpy, np.array([end_id], "<u4").tobytes()
        for keys, texts in text_slices(batches):
            rows, piece, start, length, ids = [], [], [], [], []
            for row, text in enumerate(texts):
                coded = encode(text, allowed_special="all").astype("<u4").tobytes() + end
                total = len(coded) // 4
                bounds = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for k, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    rows.append(row)
                    piece.append(k)
                    start.append(a)
                    length.append(b - a)
                    ids.append(coded[4 * a : 4 * b])
            columns = [keys.take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, "piece", "start", "length", "ids"])

    key = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(cut, f"`{id_col}` {key}, piece int, start long, length long, ids binary")


def best_configuration(value: np.ndarray, capacity: int) -> Counter:
    """The multiset of lengths of the highest total value that fits ``capacity``; ``value[n]`` is that of length n."""
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        total = value[1 : room + 1] + best[room - 1 :: -1][:room]
        choice[room] = length = int(total.argmax()) + 1
        best[room] = total[length - 1]
    found, room = Counter(), capacity
    while room and value[choice[room]] > 0:
        found[int(choice[room])] += 1
        room -= int(choice[room])
    return found


def fractional_cover(counts: np.ndarray, capacity: int, rounds: int = 400, step: float = 0.1) -> list[tuple[Counter, float]]:
    """Configurations and how often to use each, covering all ``counts`` with near the fewest sequences."""
    cover, used = np.zeros(capacity + 1), {}
    present = counts > 0
    for _ in range(rounds):
        behind = np.where(present, cover / np.maximum(counts, 1), 0)
        weight = np.where(present, np.exp(-(behind - behind[present].min()) / step) / np.maximum(counts, 1), 0)
        found = best_configuration(weight, capacity)
        times = step * min(counts[n] / k for n, k in found.items())
        key = tuple(sorted(found.items()))
        used[key] = used.get(key, 0) + times
        for n, k in key:
            cover[n] += k * times
    least = min((cover[present] / counts[present]).min(), 1) or 1
    return [(Counter(dict(key)), times / least) for key, times in used.items()]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Configurations with whole numbers of sequences that hold exactly ``counts`` pieces of each length."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []

    def use(found: Counter, times: int) -> None:
        times = min(times, *(int(left[n]) // k for n, k in found.items()))
        if times > 0:
            plan.append((found, times))
            for n, k in found.items():
                left[n] -= k * times

    use(Counter({capacity: 1}), int(left[capacity]))
    if left.any():
        for found, times in sorted(fractional_cover(left.astype(float), capacity), key=lambda x: -x[1]):
            use(found, int(times))
    while left.any():
        room, found = capacity, Counter()
        while (fits := np.flatnonzero(left[: room + 1] > 0)).size:
            n = next((int(n) for n in fits[::-1] if left[n] > found[n]), 0)
            if not n:
                break
            found[n] += 1
            room -= n
        use(found, int(left.max()))
    return plan


def pack(pieces: DataFrame, capacity: int, id_col: str = "doc_id") -> DataFrame:
    """Adds ``sequence_id, offset`` to pieces of ``length`` 1 to ``capacity``.

    Pieces lie in their sequence without gaps from offset 0. ``pieces`` must
    give the same rows whenever it is read, as a written table does.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most capacity rows
    places, sequence = [], 0
    taken: Counter = Counter()
    for found, times in plan_sequences(counts, capacity):
        offset = 0
        for length, copies in sorted(found.items(), reverse=True):
            places.append((length, taken[length], taken[length] + times * copies, copies, sequence, offset))
            taken[length] += times * copies
            offset += length * copies
        sequence += times
    schema = "length long, first long, until long, copies long, first_sequence long, first_offset long"
    places = F.broadcast(spark.createDataFrame(places, schema))  # its rows follow from the histogram, not from the corpus

    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(id_col, "piece"), F.lit(GROUPS)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = grouped.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    starts = starts.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("length", "_group").orderBy(id_col, "piece")) - 1
    ranked = grouped.withColumn("_number", number).join(F.broadcast(starts), ["length", "_group"])  # capacity * GROUPS rows at most
    ranked = ranked.withColumn("_rank", F.col("_number") + F.col("_before"))
    placed = ranked.join(places, (ranked["length"] == places["length"]) & F.col("_rank").between(F.col("first"), F.col("until") - 1))
    turn = F.col("_rank") - F.col("first")
    return placed.select(
        *(ranked[c] for c in pieces.columns),
        (F.col("first_sequence") + F.floor(turn / F.col("copies"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + turn % F.col("copies") * ranked["length"]).cast("long").alias("offset"),
    )


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Where each piece of each document goes: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``."""
    pieces = token_pieces(docs, ranks_path, capacity, end_id)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(written(pieces, "pieces"), capacity)


def pack_corpus(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    return pack_documents(read_table(spark, tables_dir, "documents"), path)
