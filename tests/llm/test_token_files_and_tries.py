"""Token alignment, token files and prefix tries against brute-force versions and the tokenizers themselves."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from inlet.llm import prefix_trie, token_alignment, token_store
from inlet.llm.token_counts import byte_letters
from inlet.workspace import new_workspace

# made-up texts: null, empty, odd white space, bytes that one tokenizer changes, special strings, no spaces at all
ODD = [None, "", " ", "  ", "a", "a  b ", "\n x\n\ny \n", "é́ \x1c x", "x▁y", "<|endoftext|> z </s>", "\ttab\r\nline", "日本語 текст", "Word, word. 'tis 12345", "same text", "same text"]
LONG = ["ab" * 60_000, "日本" * 20_000 + " end", "w " * 40_000]


def made_up_texts(n: int = 60) -> list[str | None]:
    pick = random.Random(3)
    words = ["river", "stone,", "Übung", "señor", "don't", "x", "日本", "unbelievably", "\n", "", "..."]
    return ODD + LONG + [" ".join(pick.choices(words, k=pick.randint(1, 50))) for _ in range(n)]


def frame(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string, pair long")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def aligned_by_hand(texts):
    """Both tokenizers on whole texts, and all overlaps by comparing byte ranges."""
    a_side, b_side = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    a_side.encode_special_tokens = True
    code = {letter: byte for byte, letter in enumerate(byte_letters())}
    piece_bytes = lambda p: bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()
    docs, count = [], Counter()
    for text in texts:
        a, b = a_side.encode(" " + (text or ""), add_special_tokens=False).ids, b_side.encode(text or "")
        bytes_a = [bytes(code[c] for c in a_side.id_to_token(i)) for i in a]
        bytes_b = [piece_bytes(b_side.id_to_piece(i)) for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            docs.append(([], [], [], ""))
            continue
        ends_a, ends_b = np.cumsum([len(x) for x in bytes_a]), np.cumsum([len(x) for x in bytes_b])
        first, last = np.searchsorted(ends_b, ends_a - [len(x) for x in bytes_a], "right"), np.searchsorted(ends_b, ends_a)
        links = [(a[i], b[j]) for i in range(len(a)) for j in range(first[i], last[i] + 1)]
        count.update(links)
        groups, at_a, at_b = [], 0, 0
        for cut in sorted({*ends_a.tolist()} & {*ends_b.tolist()}):
            to_a, to_b = int(np.searchsorted(ends_a, cut)) + 1, int(np.searchsorted(ends_b, cut)) + 1
            groups.append(",".join(map(str, a[at_a:to_a])) + "|" + ",".join(map(str, b[at_b:to_b])))
            at_a, at_b = to_a, to_b
        docs.append((a, b, links, ";".join(groups)))
    highest = Counter()
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    return [
        (i, len(a), len(b), groups.count("|"), len(links), sum(count[x] == highest[x[1]] for x in links), sum(count[x] for x in links), groups and hashlib.sha256(groups.encode()).hexdigest())
        for i, (a, b, links, groups) in enumerate(docs)
    ]


@pytest.mark.parametrize("known_pairs", [1_000_000, 40])
def test_alignment_equals_byte_ranges(spark, known_pairs):
    """With few known pairs, most links are counted by a join."""
    texts = made_up_texts()
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    found = token_alignment.align(frame(spark, texts), *files, known_pairs=known_pairs)
    assert sorted(tuple(r)[:8] for r in found.collect()) == aligned_by_hand(texts)
    assert token_alignment.align(frame(spark, texts).limit(0), *files).count() == 0


def test_row_products_link_overlaps_and_groups():
    a, b = np.array([2, 3, 1, 2]), np.array([1, 2, 2, 3])  # both end after 5 and 8 bytes
    links = list(zip(*map(np.ndarray.tolist, token_alignment.overlap_links(a, b)), strict=True))
    assert links == [(0, 0), (0, 1), (1, 1), (1, 2), (2, 3), (3, 3)]
    shared = token_alignment.shared_group_links(*token_alignment.token_groups(a, b))
    assert list(zip(*map(np.ndarray.tolist, shared), strict=True)) == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1), (1, 2), (2, 3), (3, 3)]


def test_perfect_hash_fills_all_slots():
    ids = np.unique(np.random.default_rng(2).integers(-(1 << 63), 1 << 62, 5000))
    found = token_store.PerfectHash.build(ids)
    assert sorted(found.slots(ids).tolist()) == list(range(len(ids)))
    assert token_store.PerfectHash.build(ids[:0]).slots(ids[:3]).tolist() == [-1] * 3


@pytest.mark.parametrize("shard_bytes", [1 << 30, 2000])
def test_token_store_round_trip(spark, shard_bytes):
    texts = made_up_texts()
    keys = [7 * i - 20 for i in range(len(texts))]
    rows = [*zip(keys, texts, strict=True), *[(100, f"copy {i}") for i in range(30)], (None, "no key")]
    docs = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "doc_id long, text string")
    path, folder = tokenizer_file("word_bpe_49k.json"), new_workspace(spark, "test_tokens").path("store")
    manifest = token_store.write_store(docs, path, folder, end_id=2, shard_bytes=shard_bytes)
    wanted = spark.createDataFrame([(k,) for k in [*keys, 100, None, 5_000_000, -21]], "doc_id long")
    found = sorted((r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_store.read_documents(manifest, wanted).collect())
    encode = lambda text: [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 2]
    assert sorted((k, ids) for k, _, ids in found) == sorted((k, encode(t)) for k, t in rows if k is not None)
    ends = np.cumsum([len(ids) for _, _, ids in found])
    assert [start for _, start, _ in found] == [0, *ends[:-1].tolist()]
    empty = token_store.write_store(docs.limit(0), path, folder)
    assert token_store.read_documents(empty, wanted).count() == 0


def trie_by_hand(conversations: dict[int, tuple]) -> list[tuple]:
    members, children = defaultdict(list), Counter()
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members[conversations[c][:depth]].append(c)
    children.update(p[:-1] for p in members if p)
    out = []
    for p, convs in members.items():
        below = [q for q in members if q[: len(p)] == p]
        saved = sum((len(members[q]) - 1) * len(q[-1][1]) for q in below if q)
        ends = ",".join(str(c) for c in convs if conversations[c] == p)
        parent = members[p[:-1]][0] if p else None
        out.append((convs[0], len(p), parent, len(convs), children[p], sum(not children[q] for q in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda r: r[:2])


@pytest.mark.parametrize(("rows", "turns"), [(50_000, 1_000_000), (1, 1_000_000), (4, 1_000_000), (50_000, 5)])
def test_prefix_trie_equals_all_prefixes(spark, monkeypatch, rows, turns):
    """Also when blocks are so small that most prefixes lie in several of them."""
    monkeypatch.setattr(prefix_trie, "BLOCK_ROWS", rows)
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", turns)
    pick, said = random.Random(8), {}
    for c in range(70):  # made-up turns from few texts, so that many conversations begin alike or are equal
        said[c * 3] = tuple((pick.choice(["user", ""]), pick.choice(["hello", "", "Grüße"])) for _ in range(pick.choice([0, 1, 2, 3, 3, 9])))
    said |= {c: (("user", "hello"), ("", "same")) for c in range(1000, 1040)}
    data = [(c, None if n == 0 else n, r or None, t or None, "clash") for c, turn in said.items() for n, (r, t) in enumerate(turn)]
    schema = "conv_id long, turn long, role string, text string, depth string"
    ids = spark.createDataFrame([(c,) for c in said], "conv_id long")
    found = prefix_trie.prefix_trie(spark.createDataFrame(data + [(None, 0, "user", "x", "")], schema), ids)
    assert sorted((tuple(r) for r in found.collect()), key=lambda r: r[:2]) == trie_by_hand(said)
    if rows == 4:
        assert prefix_trie.prefix_trie(spark.createDataFrame([], schema)).count() == 0


def test_digests_name_the_stored_ids(spark, tmp_path):
    """The job over a folder of tables returns places and checksums of all documents."""
    texts = made_up_texts(5)
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer, start, expected = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), 0, []
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in token_store.corpus_token_store(spark, str(tmp_path)).collect()) == expected
