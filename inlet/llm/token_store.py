"""Binary files of token ids with constant-time access by document id.

Documents are stored in ascending order of their ids, in shards. A shard file
holds, all little-endian:

* the payload from the first byte on: the token ids of all documents, one after
  another, nothing else;
* the index, an Arrow stream (see ``build_index``);
* a tail of four 64-bit numbers: format version, bytes per token id (2 or 4),
  number of token ids, bytes of the index.

The index is a minimal perfect hash over the shard's document ids. Level by
level, ids are hashed to bits; an id alone on its bit is placed, the others go
on to the next level. The rank of its bit is the id's slot, which holds a
fingerprint of the id and its place in the payload. A look-up reads a few bits
and one slot, however many documents there are, and ids that aren't stored fail
the fingerprint (but for one in four thousand million).
"""

from __future__ import annotations

import functools
import os
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from inlet.llm.tables import read_table, text_slices, written
from inlet.llm.token_counts import WORD_END
from inlet.workspace import shared_root

VERSION = 1
TAIL = "<4q"
#: Shards are cut for about so many bytes of text.
SHARD_BYTES = 1 << 30
#: Bits per id on each level of the hash, and levels before the rest is looked up by value.
SPARSE, LEVELS = 2, 24
#: Chunks of text that a worker remembers with their ids before it starts afresh.
MEMO_CHUNKS = 1_000_000
#: Documents next to each other in a shard are read together, up to so many bytes.
READ_BYTES = 8 << 20

MANIFEST = "shard int, path string, first_id long, last_id long, n_docs long, n_tokens long"
MANIFEST_TYPES = [("shard", pa.int32()), ("path", pa.string()), *((c, pa.int64()) for c in ("first_id", "last_id", "n_docs", "n_tokens"))]


def mixed(ids: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of 64-bit ids (multiply and shift, three times)."""
    x = ids.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
    return x ^ x >> np.uint64(31)


@dataclass
class PerfectHash:
    """Slots 0 to n - 1 for n distinct ids."""

    sizes: list[int]  # bits on each level
    bits: np.ndarray  # of all levels, in 64-bit words
    ranks: np.ndarray  # bits set before each word
    rest: np.ndarray  # sorted ids that no level could place

    @classmethod
    def build(cls, ids: np.ndarray) -> PerfectHash:
        sizes, words, left = [], [], np.asarray(ids, np.int64)
        for level in range(LEVELS):
            if not len(left):
                break
            size = -(-SPARSE * len(left) // 64) * 64
            place = (mixed(left, level) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            sizes.append(size)
            words.append(np.packbits(alone, bitorder="little").view("<u8"))
            left = left[~alone[place]]
        bits = np.concatenate([*words, np.zeros(1, "<u8")])
        ranks = np.cumsum(np.bitwise_count(bits), dtype=np.int64)
        return cls(sizes, bits, np.concatenate([[0], ranks[:-1]]), np.sort(left))

    def slots(self, ids: np.ndarray) -> np.ndarray:
        """The slot of each id; ids that were not built in get some slot or -1."""
        ids = np.asarray(ids, np.int64)
        slot, open_, start = np.full(len(ids), -1), np.arange(len(ids)), 0
        for level, size in enumerate(self.sizes):
            place = start + (mixed(ids[open_], level) % np.uint64(size)).astype(np.int64)
            word, bit = self.bits[place >> 6], (place & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & (np.uint64(1) << bit) - np.uint64(1))
            slot[open_[hit]] = (self.ranks[place >> 6] + below)[hit]
            open_, start = open_[~hit], start + size
        if len(self.rest) and len(open_):
            at = np.minimum(np.searchsorted(self.rest, ids[open_]), len(self.rest) - 1)
            slot[open_] = np.where(self.rest[at] == ids[open_], self.ranks[-1] + at, -1)
        return slot


def build_index(ids: np.ndarray, ends: np.ndarray) -> bytes:
    """The index of documents with ascending ``ids`` whose tokens end at ``ends``.

    ``fingerprint``, ``first`` and ``copies`` belong to slots: which document
    is the first with the slot's id, and how many have it. ``ends`` belongs to
    documents. The hash is in the schema's metadata.
    """
    distinct, first, copies = np.unique(ids, return_index=True, return_counts=True)
    places = PerfectHash.build(distinct)
    order = np.empty(len(distinct), np.int64)
    order[places.slots(distinct)] = np.arange(len(distinct))
    slots = [(mixed(distinct, 97) >> np.uint64(32)).astype(np.uint32)[order], first[order].astype(np.int64), copies[order].astype(np.int64)]
    filled = [pa.array(np.concatenate([x, np.zeros(len(ids) - len(x), x.dtype)])) for x in slots]
    parts = {"sizes": np.array(places.sizes, "<i8"), "bits": places.bits, "rest": places.rest}
    batch = pa.RecordBatch.from_arrays([*filled, pa.array(ends.astype(np.int64))], names=["fingerprint", "first", "copies", "ends"])
    batch = batch.replace_schema_metadata({k: v.tobytes() for k, v in parts.items()})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


class Shard:
    """Reader of one shard file."""

    def __init__(self, path: str):
        system, name = pyarrow.fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        end = self.file.size() - struct.calcsize(TAIL)
        version, self.width, self.n_tokens, size = struct.unpack(TAIL, self.file.read_at(struct.calcsize(TAIL), end))
        if version != VERSION:
            raise ValueError(f"{path} has format version {version}, not {VERSION}")
        batch = pa.ipc.open_stream(self.file.read_at(size, end - size)).read_next_batch()
        bits, sizes, rest = (np.frombuffer(batch.schema.metadata[k], t) for k, t in ((b"bits", "<u8"), (b"sizes", "<i8"), (b"rest", "<i8")))
        ranks = np.cumsum(np.bitwise_count(bits), dtype=np.int64)
        self.hash = PerfectHash(sizes.tolist(), bits, np.concatenate([[0], ranks[:-1]]), rest)
        self.fingerprint, self.first, self.copies, ends = (c.to_numpy() for c in batch.columns)
        self.bounds = np.concatenate([[0], ends])

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of ``ids``: positions in ``ids``, and numbers of documents in the shard."""
        slot = self.hash.slots(ids)
        held = np.flatnonzero(slot >= 0)
        held = held[self.fingerprint[slot[held]] == (mixed(ids[held], 97) >> np.uint64(32)).astype(np.uint32)]
        copies = self.copies[slot[held]]
        turn = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        return np.repeat(held, copies), np.repeat(self.first[slot[held]], copies) + turn

    def read(self, docs: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each document's number with its token ids, for ascending ``docs``; neighbours are read together."""
        most = READ_BYTES // self.width
        at = 0
        while at < len(docs):
            start, stop = self.bounds[docs[at]], at + 1
            while stop < len(docs) and docs[stop] <= docs[stop - 1] + 1 and self.bounds[docs[stop] + 1] - start <= most:
                stop += 1
            size = int(self.bounds[docs[stop - 1] + 1] - start) * self.width
            ids = np.frombuffer(self.file.read_at(size, int(start) * self.width), f"<u{self.width}")
            for doc in docs[at:stop].tolist():
                yield doc, ids[self.bounds[doc] - start : self.bounds[doc + 1] - start]
            at = stop


class WordEncoder:
    """Token ids of whole texts by a tokenizer whose words end at white space."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self.tokenizer = Tokenizer.from_file(path)
        vocab = self.tokenizer.get_vocab()
        self.width = 2 if max(vocab.values()) < 1 << 16 else 4
        self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self.ends_word[[i for token, i in vocab.items() if token.endswith(WORD_END)]] = True
        self.stems: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def _encode_all(self, texts: list[str]) -> np.ndarray:
        coded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.array([i for e in coded for i in e.ids], f"<u{self.width}")

    def _learn(self, stems: set[str]) -> None:
        """Encode new stems: plain words together, told apart by their last tokens, and others one by one."""
        new = [s for s in stems if s not in self.stems]
        words = [s for s in new if s.isalpha()]
        ids = self._encode_all([" ".join(words[i : i + 500]) for i in range(0, len(words), 500)])
        ends = (np.flatnonzero(self.ends_word[ids]) + 1) * self.width
        if len(ends) == len(words):
            joined, ends = ids.tobytes(), ends.tolist()
            self.stems.update(zip(words, [joined[a:b] for a, b in zip([0, *ends], ends, strict=False)], strict=True))
            new = [s for s in new if not s.isalpha()]
        coded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.stems.update((s, np.array(e.ids, ids.dtype).tobytes()) for s, e in zip(new, coded, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, little-endian. Every distinct word is encoded once, without the mark behind it."""
        if len(self.chunks) > MEMO_CHUNKS:
            self.chunks.clear()
            self.stems.clear()
        cut = [text.replace("\n", " ").split(" ") for text in texts]
        split = {}
        for chunk in set().union(*cut).difference(self.chunks):
            # a Latin word and a mark never share a token
            marked = len(chunk) > 1 and chunk[-1] in ".,;:!?" and chunk[-2] < "ɐ" and chunk[:-1].isalpha()
            split[chunk] = (chunk[:-1], chunk[-1]) if marked else (chunk,)
        self._learn(set().union(*split.values()))
        self.chunks.update((c, b"".join(map(self.stems.__getitem__, parts))) for c, parts in split.items())
        return [b"".join(map(self.chunks.__getitem__, words)) for words in cut]


@functools.cache
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def shard_bounds(docs: DataFrame, shard_bytes: int) -> np.ndarray:
    """Ids at which the next shard starts. An id that fills several shards by itself comes several times."""
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(n_bytes // shard_bytes + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    found = docs.agg(F.percentile_approx("id", [k / n for k in range(1, n)], 10 * n)).first()[0] if n > 1 else None
    return np.array(found or [], np.int64)


def write_store(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Encode all texts, write them to shard files in ``folder`` and return the manifest: one row per shard.

    ``folder`` is a path or URI that every worker can write to. Ids are whole
    numbers. Each document's tokens end with ``end_id`` if one is given. A null
    text counts as empty. A row with a null id has no key to be found by and is
    left out. Documents with equal ids are all stored, and other columns are
    ignored. Every attempt at a shard writes a file of its own, and the manifest
    lists those that count.
    """
    end = [] if end_id is None else [end_id]
    keyed = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id IS NOT NULL")
    bounds = shard_bounds(keyed, shard_bytes)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _encoder(tokenizer_path)
        tail = np.array(end, f"<u{coder.width}").tobytes()
        for ids, texts in text_slices(batches):
            low, high = (np.searchsorted(bounds, ids.to_numpy(), side) for side in ("left", "right"))
            shard = high - np.arange(len(ids)) % np.maximum(high - low, 1)  # a very frequent id is dealt over its shards
            coded = pa.array([x + tail for x in coder.encode(texts)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(shard.astype(np.int32)), ids, coded], names=["shard", "id", "ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, keys, sizes, out = _encoder(tokenizer_path).width, [], [], None
        for batch in filter(len, batches):
            if out is None:
                shard = batch.column(0)[0].as_py()
                path = f"{folder}/shard-{shard:06d}-{uuid.uuid4().hex[:12]}.tokens"
                system, name = pyarrow.fs.FileSystem.from_uri(path)
                system.create_dir(os.path.dirname(name), recursive=True)
                out = system.open_output_stream(name)
            payload = batch.column(2).to_pylist()
            keys.append(batch.column(1).to_numpy())
            sizes.append(np.array([len(x) // width for x in payload], np.int64))
            out.write(b"".join(payload))
        if out is not None:
            ids, ends = np.concatenate(keys), np.cumsum(np.concatenate(sizes))
            index = build_index(ids, ends)
            out.write(index + struct.pack(TAIL, VERSION, width, int(ends[-1]), len(index)))
            out.close()
            row = {"shard": shard, "path": path, "first_id": int(ids[0]), "last_id": int(ids[-1]), "n_docs": len(ids), "n_tokens": int(ends[-1])}
            yield pa.RecordBatch.from_pylist([row], pa.schema(MANIFEST_TYPES))

    encoded = keyed.mapInArrow(encode, "shard int, id long, ids binary")
    shards = encoded.repartitionById(len(bounds) + 1, "shard").sortWithinPartitions("id", "ids")
    return written(shards.mapInArrow(write, MANIFEST), "token_shards")


@functools.lru_cache(maxsize=2)
def _shard(path: str) -> Shard:
    return Shard(path)


def read_documents(manifest: DataFrame, keys: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The stored documents of ``keys``: ``id_col, start, n_tokens, ids``.

    ``start`` counts the token ids of all documents before, and ``ids`` holds
    little-endian unsigned 32-bit numbers. A key gives one row for each
    document stored under it, and none if there is none.
    """
    shards = manifest.orderBy("shard").toPandas()  # one row for each SHARD_BYTES of text
    firsts, lasts, paths = shards["first_id"].to_numpy(), shards["last_id"].to_numpy(), shards["path"].tolist()
    starts = np.cumsum(shards["n_tokens"].to_numpy()) - shards["n_tokens"].to_numpy()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.sort(batch.column(0).to_numpy())
            low, high = np.searchsorted(lasts, ids, "left"), np.searchsorted(firsts, ids, "right")
            for number in range(int(low.min()), int(high.max())) if len(ids) else ():
                here = ids[(low <= number) & (number < high)]
                if not len(here):
                    continue
                shard = _shard(paths[number])
                at, docs = shard.find(here)
                order = np.argsort(docs, kind="stable")
                rows, held = [], 0
                for key, (doc, tokens) in zip(here[at[order]].tolist(), shard.read(docs[order]), strict=True):
                    rows.append((key, int(starts[number] + shard.bounds[doc]), len(tokens), tokens.astype("<u4").tobytes()))
                    held += 4 * len(tokens)
                    if held > READ_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names=[id_col, "start", "n_tokens", "ids"])
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names=[id_col, "start", "n_tokens", "ids"])

    near = keys.select(F.col(id_col).cast("long").alias(id_col)).where(F.col(id_col).isNotNull()).repartitionByRange(id_col)
    return near.mapInArrow(read, f"`{id_col}` long, start long, n_tokens long, ids binary")


def corpus_token_store(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, end_id: int = 2) -> DataFrame:
    """Store the token ids of every document, and look all of them up: ``doc_id, start, n_tokens, ids_crc32``."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    docs = read_table(spark, tables_dir, "documents")
    folder = f"{shared_root(spark).rstrip('/')}/inlet/tokens_{uuid.uuid4().hex[:12]}"
    manifest = write_store(docs, path, folder, end_id)
    found = read_documents(manifest, docs.select("doc_id").distinct())
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
