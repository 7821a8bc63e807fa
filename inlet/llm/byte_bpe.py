"""Byte-level BPE encoding and decoding of whole texts by a file of merge ranks.

Pre-tokens are merged with a queue of merge ranks. Each rank has a bucket of
positions in a linked list of parts, and a hierarchy of 64-bit words marks the
ranks whose bucket holds something. Find-first-set on one word per level gives
the next rank, and entries whose pair has changed meanwhile are skipped. A
pre-token of n bytes takes O(n log n) steps, so a text without a single space
costs no more per byte than prose.
"""

from __future__ import annotations

import base64
import functools
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inlet.llm.tables import read_table, text_slices

#: How texts are split before merging; merges never cross these pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words and pre-tokens that a worker remembers with their ids before it starts afresh.
MEMO_WORDS, MEMO_PIECES = 700_000, 700_000
#: Rows are decoded together up to so many bytes; a longer row alone.
DECODED_BYTES = 4 << 20


class RankQueue:
    """Buckets of positions by merge rank; ``pop`` empties the bucket of the smallest rank."""

    def __init__(self, n_ranks: int):
        self.buckets: dict[int, list[int]] = {}
        self.levels: list[list[int]] = []
        size = n_ranks
        while not self.levels or size > 1:
            size = (size + 63) // 64
            self.levels.append([0] * size)

    def push(self, rank: int, positions: list[int]) -> None:
        """Add positions to a rank's bucket, and mark the rank on every level if it was empty."""
        bucket = self.buckets.get(rank)
        if bucket is not None:
            bucket += positions
            return
        self.buckets[rank] = positions
        for level in self.levels:
            word = rank >> 6
            marked = level[word]
            level[word] = marked | 1 << (rank & 63)
            if marked:
                return
            rank = word

    def pop(self) -> tuple[int, list[int]]:
        """The smallest rank with its positions from left to right."""
        rank = 0
        for level in reversed(self.levels):
            marked = level[rank]
            rank = rank << 6 | (marked & -marked).bit_length() - 1
        word = rank
        for level in self.levels:
            bit, word = word & 63, word >> 6
            level[word] &= ~(1 << bit)
            if level[word]:
                break
        return rank, sorted(self.buckets.pop(rank))


class ByteBpe:
    """Encoder and decoder for one table of ``bytes -> rank``, where the rank is the token's id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        self.find_pieces = regex.compile(SPLIT_PATTERN).findall
        self.words: dict[str, bytes | None] = {}
        self.pieces: dict[str, bytes] = {}
        tokens = [b""] * self.size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_length = np.array([len(t) for t in tokens], np.int64)
        self.token_start = np.cumsum(self.token_length) - self.token_length
        self.byte_id = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int32)
        self.pair_rank = np.array([ranks.get(bytes([b >> 8, b & 255]), -1) for b in range(1 << 16)], np.int32)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each pre-token as little-endian 32-bit integers.

        All pre-tokens stand in one linked list, with a wall after each that no
        merge crosses, and share one queue: within each of them merges still
        happen in the order of their ranks.
        """
        data = b"\0".join(pieces) + b"\0"
        code = np.frombuffer(data, np.uint8)
        ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
        wall = np.zeros(len(data) + 1, np.uint8)
        wall[ends] = wall[-1] = 1
        start_rank = np.full(len(data) + 1, -1, np.int32)
        start_rank[:-2] = self.pair_rank[code[:-1].astype(np.int32) << 8 | code[1:]]
        start_rank[wall == 1] = start_rank[np.maximum(ends - 1, 0)] = -1
        queue, rank_of = RankQueue(self.size), self.ranks.get
        order = np.argsort(start_rank, kind="stable")
        order = order[np.searchsorted(start_rank[order], 0) :]
        firsts = np.flatnonzero(np.diff(start_rank[order], prepend=-1))
        for group in np.split(order, firsts[1:]) if len(order) else []:
            queue.push(int(start_rank[group[0]]), group.tolist())
        walls, pair = wall.tobytes(), array("i", start_rank.tobytes())
        token = array("i", np.append(self.byte_id[code], -1).astype(np.int32).tobytes())
        after, before = array("i", range(1, len(data) + 2)), array("i", range(-1, len(data)))
        buckets = queue.buckets
        while buckets:
            rank, lefts = queue.pop()
            for i, left in enumerate(lefts):
                if pair[left] != rank:
                    continue  # one of the two parts has been merged with another since
                gone = after[left]
                end = after[left] = after[gone]
                before[end] = left
                token[left], token[gone], pair[gone], pair[left] = rank, -1, -1, -1
                lowest = rank
                if not walls[end] and (new := rank_of(data[left : after[end]])) is not None:
                    pair[left] = lowest = new
                    if new in buckets:
                        buckets[new].append(left)
                    else:
                        queue.push(new, [left])
                start = before[left]
                if start >= 0 and not walls[start]:
                    new = rank_of(data[start:end])
                    pair[start] = -1 if new is None else new
                    if new in buckets:
                        buckets[new].append(start)
                        lowest = min(lowest, new)
                    elif new is not None:
                        queue.push(new, [start])
                        lowest = min(lowest, new)
                if lowest < rank and i + 1 < len(lefts):
                    queue.push(rank, lefts[i + 1 :])
                    break
        ids = np.frombuffer(token, np.int32)[:-1].copy()
        ids[ends] = -1
        held = ids >= 0
        until = np.cumsum(held)[ends] * 4
        joined = ids[held].astype("<i4").tobytes()
        return [joined[a:b] for a, b in zip([0, *until.tolist()], until.tolist(), strict=False)]

    def _split_word(self, word: str) -> list[str]:
        """The pre-tokens of a space and ``word``; plain words, the most frequent kind, need no pattern."""
        if word.isalpha():
            return [" " + word]
        if word[-1] in ".,;:!?" and word[:-1].isalpha():
            return [" " + word[:-1], word[-1]]
        return self.find_pieces(" " + word)

    def _learn(self, pieces: set[str]) -> None:
        """Encode the pre-tokens that aren't known yet."""
        new = [p for p in pieces if p not in self.pieces]
        raw = [p.encode() for p in new]
        whole = [self.ranks.get(p) for p in raw]
        self.pieces.update((p, w.to_bytes(4, "little")) for p, w in zip(new, whole, strict=True) if w is not None)
        if rest := [i for i, w in enumerate(whole) if w is None]:
            self.pieces.update(zip([new[i] for i in rest], self.merge([raw[i] for i in rest]), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each whole text as little-endian 32-bit integers.

        A single space between other characters always starts a pre-token. So
        texts are cut there, and each distinct word is split and merged once. A
        text with longer white space around a space is split as a whole.
        """
        if len(self.words) > MEMO_WORDS:
            self.words.clear()
        if len(self.pieces) > MEMO_PIECES:
            self.pieces.clear()
        cut = [text.split(" ") for text in texts]
        new = set().union(*(words[1:] for words in cut)).difference(self.words)
        split = {w: self._split_word(w) for w in new if w and not w[0].isspace() and not w[-1].isspace()}
        firsts = [self.find_pieces(words[0]) for words in cut]
        self._learn(set().union(*split.values(), *firsts))
        self.words.update(dict.fromkeys(new))
        piece = self.pieces.__getitem__
        self.words.update((w, b"".join(map(piece, pieces))) for w, pieces in split.items())
        out = []
        for text, words, first in zip(texts, cut, firsts, strict=True):
            rest = [*map(self.words.__getitem__, words[1:])]
            if rest and (words[0][-1:].isspace() or None in rest):
                first, rest = self.find_pieces(text), []
                self._learn(set(first))
            out.append(b"".join([*map(piece, first), *rest]))
        return out

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of ``ids``, joined, and where each id's bytes end."""
        length = self.token_length[ids]
        ends = np.cumsum(length)
        place = np.repeat((self.token_start[ids] - ends + length).astype(np.int32), length)
        place += np.arange(len(place), dtype=np.int32)
        return self.token_bytes[place], ends

    def encode_lists(self, texts: list[str]) -> pa.ListArray:
        """The ids of each whole text."""
        coded = self.encode(texts)
        ends = np.cumsum([0, *(len(x) // 4 for x in coded)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(coded), "<i4")))

    def decode_lists(self, tokens: pa.ListArray) -> Iterator[tuple[int, pa.Array]]:
        """The bytes of successive rows of ids, about ``DECODED_BYTES`` at a time, and where each part starts."""
        rows = np.concatenate([[0], np.cumsum(tokens.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
        ids = tokens.flatten().to_numpy(zero_copy_only=False)
        sizes = np.concatenate([[0], np.cumsum(self.token_length[ids])])[rows]
        start = 0
        while start < len(tokens):
            stop = max(int(np.searchsorted(sizes, sizes[start] + DECODED_BYTES, "right")) - 1, start + 1)
            text, _ = self.decode(ids[rows[start] : rows[stop]])
            offsets = pa.py_buffer((sizes[start : stop + 1] - sizes[start]).astype(np.int32))
            yield start, pa.Array.from_buffers(pa.binary(), stop - start, [None, offsets, pa.py_buffer(text)])
            start = stop


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Token and rank of each line ``<base64 token> <rank>``."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


@functools.cache
def _coder(ranks_path: str) -> ByteBpe:
    with open(ranks_path, "rb") as file:
        return ByteBpe(parse_ranks(file.read()))


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, token_ids array<int>`` of every row's whole text; a null or empty text has no ids.

    ``ranks_path`` is a rank file that every worker can open. Other columns of
    ``docs`` are left out, whatever their names, and repeated rows stay repeated.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks_path)
        for ids, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([ids, coder.encode_lists(texts)], names=[id_col, "token_ids"])

    key = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(encode, f"`{id_col}` {key}, token_ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Adds ``decoded binary``, the bytes that ``token_ids`` stands for; null ids give no bytes."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks_path)
        for batch in batches:
            for start, decoded in coder.decode_lists(batch.column("token_ids")):
                part = batch.slice(start, len(decoded))
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())]))


def round_trip(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``encode_texts`` and ``decode_ids`` in one step, so that a task needs one Python worker instead of two."""

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks_path)
        for ids, texts in text_slices(batches):
            tokens = coder.encode_lists(texts)
            for start, decoded in coder.decode_lists(tokens):
                columns = [ids.slice(start, len(decoded)), tokens.slice(start, len(decoded)), decoded]
                yield pa.RecordBatch.from_arrays(columns, names=[id_col, "token_ids", "decoded"])

    key = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(both, f"`{id_col}` {key}, token_ids array<int>, decoded binary")


def corpus_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; return digests of its ids and of the decoded bytes.

    One row per document: ``doc_id, n_tokens, ids_sha256`` (of the decimal ids
    joined by commas) and ``decoded_sha256``.
    """
    ranks_path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    return round_trip(read_table(spark, tables_dir, "documents"), ranks_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
