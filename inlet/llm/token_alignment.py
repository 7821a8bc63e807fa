"""Alignment of two tokenizers' tokens by the bytes that they cover.

Texts are cut into units at single spaces, where both tokenizers always start a
new token, and each distinct unit is aligned once. For a batch of units, the
tokens of either side and the bytes of the text form a sparse incidence matrix
in compressed rows. Multiplying one with the transpose of the other, row by row,
links all tokens that overlap. Places where tokens of both sides end cut the
bytes into groups, and products of the incidence of tokens and groups link all
tokens of a group.

Over a corpus, links are counted by pair of ids in a first pass. In a second
one, every document adds up the counts of its links. The most frequent pairs
are known to each task; the others are few in any document and are joined.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from inlet.llm.byte_bpe import SPLIT_PATTERN
from inlet.llm.tables import read_table, text_slices, written
from inlet.llm.token_counts import byte_letters

#: A worker forgets all units once it knows so many, or so many links in them.
MEMO_UNITS, MEMO_LINKS = 600_000, 8_000_000
#: So many of the most frequent id pairs, 16 bytes each, are sent to every task.
KNOWN_PAIRS = 1_000_000

#: A space with other characters than white space on both sides.
_single_space = re.compile(r"(?<=\S) (?=\S)").split


def incidence(row_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows that cover successive columns, ``row_sizes`` each: where each row starts, and the columns."""
    return np.concatenate([[0], np.cumsum(row_sizes)]), np.arange(int(row_sizes.sum()))


def transposed(starts: np.ndarray, columns: np.ndarray, n_columns: int) -> tuple[np.ndarray, np.ndarray]:
    """The transpose of a matrix in compressed rows."""
    rows = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    return np.concatenate([[0], np.cumsum(np.bincount(columns, minlength=n_columns))]), rows[np.argsort(columns, kind="stable")]


def row_product(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gustavson's product of two matrices of ones in compressed rows: rows, columns and values.

    Each row of the result adds up those rows of ``right`` that the same row of ``left`` names.
    """
    rows = np.repeat(np.arange(len(left[0]) - 1), np.diff(left[0]))
    size = np.diff(right[0])[left[1]]
    ends = np.cumsum(size)
    columns = right[1][np.repeat(right[0][left[1]] - ends + size, size) + np.arange(int(size.sum()))]
    rows = np.repeat(rows, size)
    order = np.argsort(rows * (int(columns.max(initial=0)) + 1) + columns, kind="stable")
    rows, columns = rows[order], columns[order]
    first = np.flatnonzero(np.diff(rows, prepend=-1) | np.diff(columns, prepend=-1))
    return rows[first], columns[first], np.diff(first, append=len(rows))


def byte_ranks(path: str) -> dict[bytes, int]:
    """Bytes and id of each token in a byte-level BPE file whose ids follow the order of merges."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    vocab, code = spec["model"]["vocab"], {letter: byte for byte, letter in enumerate(byte_letters())}
    merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path} doesn't number its tokens in the order of merges")
    special = {t["content"] for t in spec["added_tokens"]}
    return {bytes(code[c] for c in token): i for token, i in vocab.items() if token not in special}


def overlap_links(size_a: np.ndarray, size_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens that cover a common byte, for two lists of token sizes over the same bytes."""
    a, b = incidence(size_a), incidence(size_b)
    return row_product(a, transposed(*b, len(a[1])))[:2]


def token_groups(size_a: np.ndarray, size_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of either side; a group ends where tokens of both sides end."""
    ends_a, ends_b = np.cumsum(size_a), np.cumsum(size_b)
    cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
    return np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)


def shared_group_links(group_a: np.ndarray, group_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens that are in the same group."""
    starts = np.arange(len(group_a) + 1)
    n_groups = int(max(group_a.max(initial=-1), group_b.max(initial=-1))) + 1
    return row_product((starts, group_a), transposed(np.arange(len(group_b) + 1), group_b, n_groups))[:2]


class Aligner:
    """Aligned units of text and their figures, for a byte-level BPE file (A) and a sentencepiece model (B)."""

    def __init__(self, path_a: str, path_b: str):
        self.b = SentencePieceProcessor(model_file=path_b)
        as_bytes = lambda piece: bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", piece) else piece.replace("▁", " ").encode()
        self.bytes_b = [as_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        ranks = byte_ranks(path_a)
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.size_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.size_a[[*ranks.values()]] = [len(token) for token in ranks]
        self.size_b = np.array([len(x) for x in self.bytes_b], np.int64)
        ids = [b"%d" % i for i in range(max(len(self.size_a), len(self.size_b)))]
        self.printed = [i + mark for mark in (b",", b"|", b";", b"\n") for i in ids]
        self.clear()

    def clear(self, spelled: bool = True) -> None:
        """Forget all units; ``spelled`` says whether to write out the groups of those to come."""
        self.spelled = spelled
        self.number: dict[str, int] = {}
        self.ragged: set[str] = set()
        self.groups: list[bytes] = []
        self.figures = np.zeros((0, 6), np.int64)  # bytes alike, n_a, n_b, n_groups, n_links, n_shared
        self.link_starts, self.pairs = np.zeros(1, np.int64), np.zeros(0, np.int64)
        self.rate(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))

    def rate(self, known: np.ndarray, counts: np.ndarray, best: np.ndarray) -> None:
        """Forget the links' ratings, and take new ones from a sorted table of pairs."""
        self.known, self.counts, self.best = known, counts, best
        self.totals = np.zeros((0, 3), np.int64)  # of a unit's links: sum of counts, best ones, unknown ones
        self.unknown = np.zeros(0, bool)

    def rate_new(self) -> None:
        """Rate the links of units that were learnt since."""
        new = self.pairs[len(self.unknown) :]
        at = np.minimum(np.searchsorted(self.known, new), len(self.known) - 1)
        hit = self.known[at] == new if len(self.known) else np.zeros(len(new), bool)
        values = np.zeros((len(new), 3), np.int64)
        values[hit, 0], values[hit, 1], values[~hit, 2] = self.counts[at[hit]], self.best[at[hit]], 1
        self.totals = np.concatenate([self.totals, sums(values, np.diff(self.link_starts[len(self.totals) :]))])
        self.unknown = np.concatenate([self.unknown, ~hit])

    def _ids_b(self, units: list[str]) -> tuple[list[int], list[bool]]:
        """B's ids of units one after another, and which units they give back; others have no ids."""
        ids = self.b.encode(" ".join(units), num_threads=1)
        spell = lambda x: b"".join(map(self.bytes_b.__getitem__, x))
        if spell(ids) == (" " + " ".join(units)).encode():
            return ids, [True] * len(units)
        each = self.b.encode(units, num_threads=1)
        alike = [spell(x) == (" " + u).encode() for x, u in zip(each, units, strict=True)]
        return [i for x, ok in zip(each, alike, strict=True) if ok for i in x], alike

    def learn(self, units: list[str]) -> None:
        """Align new units, each read as if a space stood before it."""
        plain, ragged = [u for u in units if u not in self.ragged], [u for u in units if u in self.ragged]
        # plain units are encoded together, as they would be in a text
        parts = [plain[i : i + 500] for i in range(0, len(plain), 500)] + [[u] for u in ragged]
        coded = [self._ids_b(part) for part in parts]
        units, alike = plain + ragged, np.array([ok for _, part in coded for ok in part], bool)
        all_b = np.array([i for ids, _ in coded for i in ids], np.int64)
        kept = [[u for u, ok in zip(part, fits, strict=True) if ok] for part, (_, fits) in zip(parts, coded, strict=True)]
        all_a = np.concatenate([np.zeros(0, np.int64), *(self.a.encode_to_numpy(" " + " ".join(part)) for part in kept if part)]).astype(np.int64)
        size_a, size_b = self.size_a[all_a], self.size_b[all_b]
        ends = np.cumsum(np.array([len(u.encode()) + 1 for u in units]) * alike)
        count = lambda places: np.diff(np.searchsorted(places, ends, "right"), prepend=0)
        n_a, n_b = count(np.cumsum(size_a)), count(np.cumsum(size_b))
        unit_of_a = np.repeat(np.arange(len(units)), n_a)

        at_a, at_b = overlap_links(size_a, size_b)
        links = np.bincount(unit_of_a[at_a], minlength=len(units))
        pairs = all_a[at_a] << 32 | all_b[at_b]
        group_a, group_b = token_groups(size_a, size_b)
        in_a, in_b = np.bincount(group_a), np.bincount(group_b)
        unit_of_group = unit_of_a[np.cumsum(in_a) - 1]
        n_groups = np.bincount(unit_of_group, minlength=len(units))
        shared = np.bincount(unit_of_group, in_a * in_b, minlength=len(units)).astype(np.int64)  # counted, as groups can be long

        self.number.update(zip(units, range(len(self.figures), len(self.figures) + len(units)), strict=True))
        if self.spelled:
            # "," follows an id within a group, "|" A's last one, ";" B's last one and a line feed that of the unit
            mark_a = np.diff(group_a, append=-1) != 0
            mark_b = 2 * (np.diff(group_b, append=-1) != 0)
            mark_b[np.cumsum(n_b)[alike] - 1] = 3
            order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
            places = np.concatenate([mark_a, mark_b]) * (len(self.printed) // 4) + np.concatenate([all_a, all_b])
            lines = iter(b"".join(map(self.printed.__getitem__, places[order].tolist())).split(b"\n"))
            self.groups += [next(lines) if ok else b"" for ok in alike.tolist()]
        self.figures = np.concatenate([self.figures, np.stack([alike, n_a, n_b, n_groups, links, shared], 1).astype(np.int64)])
        self.link_starts = np.concatenate([self.link_starts, self.link_starts[-1] + np.cumsum(links)])
        self.pairs = np.concatenate([self.pairs, pairs])

    def units(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The units of all texts, by number, and how many each text has; texts with bytes that a side changes have none."""
        cut = [text.split(" ") for text in texts]
        known = self.number
        distinct = set().union(*cut)
        new = distinct.difference(known)
        # white space at the edge of a word may belong to a token with the space beside it
        ragged = {w for w in new if not w or w[0].isspace() or w[-1].isspace()}
        self.ragged |= ragged
        ragged |= distinct & self.ragged
        if ragged:
            cut = [_single_space(text) if text and not ragged.isdisjoint(words) else words for text, words in zip(texts, cut, strict=True)]
            new = set().union(*cut).difference(known)
            self.ragged.update(w for w in new if w and (w[0].isspace() or w[-1].isspace()))
        new.discard("")
        if new:
            self.learn(sorted(new))
        found = [np.fromiter(map(known.__getitem__, words), np.int64, len(words)) if text else np.zeros(0, np.int64) for text, words in zip(texts, cut, strict=True)]
        found = [x if self.figures[x, 0].all() else x[:0] for x in found]
        return np.concatenate([np.zeros(0, np.int64), *found]), np.array([len(x) for x in found], np.int64)

    def full(self) -> bool:
        return len(self.figures) > MEMO_UNITS or len(self.pairs) > MEMO_LINKS


@functools.cache
def _aligner(path_a: str, path_b: str) -> Aligner:
    return Aligner(path_a, path_b)


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of successive runs of ``sizes`` rows of ``values``."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, 0)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def pair_counts(docs: DataFrame, path_a: str, path_b: str, text_col: str = "text") -> DataFrame:
    """``pair, n``: how often tokens with these two ids overlap in all texts. A pair is ``id_a * 2**32 + id_b``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(path_a, path_b)
        aligner.clear(spelled=False)
        times = np.zeros(0, np.int64)

        def counted() -> pa.RecordBatch:
            weight = np.repeat(times, np.diff(aligner.link_starts[: len(times) + 1]))
            seen = np.flatnonzero(weight)
            pairs, place = np.unique(aligner.pairs[seen], return_inverse=True)
            n = np.bincount(place, weight[seen], minlength=len(pairs)).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])

        for _, texts in text_slices(batches):
            if aligner.full():
                yield counted()
                aligner.clear(spelled=False)
                times = np.zeros(0, np.int64)
            found = np.bincount(aligner.units(texts)[0], minlength=len(aligner.figures))
            times = found + np.pad(times, (0, len(found) - len(times)))
        yield counted()

    texts = docs.select(F.lit(0).alias("_"), F.col(text_col).cast("string"))
    return texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def frequent(pairs: DataFrame, most: int) -> DataFrame:
    """The pairs whose count reaches a power of two that at most ``most`` pairs reach."""
    sizes = sorted(pairs.groupBy(F.floor(F.log2("n")).alias("power")).count().collect(), reverse=True)  # 64 rows at most
    total, least = 0, 62
    for power, n in sizes:
        total += n
        if total > most:
            break
        least = power
    return pairs.where(F.col("n") >= F.lit(1 << least).cast("long"))


def align(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text", known_pairs: int = KNOWN_PAIRS) -> DataFrame:
    """Align both tokenizers' tokens in every text, and rate the links by how common they are in all texts.

    ``path_a`` is a byte-level BPE file of the tokenizers library, which reads a
    text behind a space, and ``path_b`` a sentencepiece model, which adds that
    space itself. A text that is null, empty or not given back byte by byte has
    no tokens. Repeated rows stay repeated and count each time, and other
    columns are ignored.

    Returns ``id_col, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256, n_shared``. ``n_best`` counts the links to a token of B whose
    pair of ids is the most frequent for that token's id, ``count_sum`` adds up
    the frequencies of all links' pairs, and ``n_shared`` counts the pairs of
    tokens that share a group.
    """
    pairs = written(pair_counts(docs, path_a, path_b, text_col), "token_pairs")
    id_b = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)).alias("id_b")
    highest = pairs.groupBy(id_b).agg(F.max("n").alias("highest"))  # one row for each id of the vocabulary
    pairs = pairs.withColumn("id_b", id_b).join(F.broadcast(highest), "id_b").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    pairs = written(pairs, "rated_pairs")
    table = frequent(pairs, known_pairs).toArrow().sort_by("pair")
    rated = docs.sparkSession.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("pair", "n", "best")))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, table = _aligner(path_a, path_b), rated.value
        if aligner.known is not table[0]:
            aligner.clear()
            aligner.rate(*table)
        row = TaskContext.get().partitionId() << 40
        for ids, texts in text_slices(batches):
            if aligner.full():
                aligner.clear()
                aligner.rate(*table)
            units, sizes = aligner.units(texts)
            aligner.rate_new()
            figures = sums(np.concatenate([aligner.figures[units, 1:], aligner.totals[units]], 1), sizes)
            ends = np.cumsum(sizes)
            groups, rare = [], []
            for start, end, missing in zip((ends - sizes).tolist(), ends.tolist(), figures[:, 7].tolist(), strict=True):
                own = units[start:end]
                groups.append(hashlib.sha256(b";".join(map(aligner.groups.__getitem__, own.tolist()))).hexdigest() if end > start else "")
                own = own[aligner.totals[own, 2] > 0].tolist() if missing else []
                spans = [slice(aligner.link_starts[u], aligner.link_starts[u + 1]) for u in own]
                rare.append([pair for span in spans for pair in aligner.pairs[span][aligner.unknown[span]].tolist()])
            n_a, n_b, n_groups, n_links, n_shared, count_sum, n_best, _ = figures.T
            columns = [ids, row + np.arange(len(ids)), n_a, n_b, n_groups, n_links, n_best, count_sum, groups, n_shared]
            yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in columns), pa.array(rare, pa.list_(pa.int64()))], names=names)
            row += len(ids)

    key = docs.schema[id_col].dataType.simpleString()
    kinds = {"_row": "long", "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "n_best": "long", "count_sum": "long"}
    kinds |= {"groups_sha256": "string", "n_shared": "long", "_rare": "array<long>"}
    names = [id_col, *kinds]
    schema = f"`{id_col}` {key}, " + ", ".join(f"{c} {kind}" for c, kind in kinds.items())
    found = written(docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(rate, schema), "aligned")
    if table.num_rows == pairs.count():
        return found.drop("_row", "_rare")
    links = found.select("_row", F.explode("_rare").alias("pair")).groupBy("_row", "pair").agg(F.count("*").alias("times"))
    more = links.join(pairs, "pair").groupBy("_row").agg(F.sum(F.col("n") * F.col("times")).alias("_sum"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best"))
    found = found.join(more, "_row", "left")
    found = found.withColumn("n_best", F.col("n_best") + F.coalesce("_best", F.lit(0))).withColumn("count_sum", F.col("count_sum") + F.coalesce("_sum", F.lit(0)))
    return found.drop("_row", "_rare", "_sum", "_best")


def corpus_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align a byte-level BPE with a sentencepiece BPE over all documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align(read_table(spark, tables_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
