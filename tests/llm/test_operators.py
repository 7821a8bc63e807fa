"""Training-data operators against brute-force versions and exact libraries, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from inlet.llm import exact_dedup, language, licenses, line_dedup, ngram_join, packing, token_counts, toxicity
from inlet.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode_ids, encode_texts, parse_ranks, round_trip
from inlet.llm.components import connected_components
from inlet.workspace import new_workspace

WORDS = ["river", "stone", "the", "of", "Übung", "señor", "12", "glass,", "don't", "x", "日本", "long"]
ODD = [None, "", " ", "\n\n", "a", "a  b ", "é́ \x1c x", "x" * 30_000, "<|endoftext|> z", "\ttab\r\nline", "日本語 текст", "same text", "same text"]
SCHEMA = "doc_id long, text string, token_ids string, key string"


def made_up_texts(n: int, seed: int = 5) -> list[str | None]:
    pick = random.Random(seed)
    return ODD + [" ".join(pick.choices(WORDS, k=pick.randint(1, 60))) for _ in range(n)]


def frame(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(texts)], SCHEMA)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_dedup_keeps_the_first_and_remembers_batches(spark):
    texts = made_up_texts(40) + ["a b"]
    index = exact_dedup.DigestIndex(spark, new_workspace(spark, "test_digests").table("digests"), buckets=3)
    digest = [hashlib.sha256(re.sub("[\x20\x09-\x0d]+", " ", t or "").encode()).hexdigest() for t in texts]
    sizes = Counter(digest)
    got = sorted(tuple(r) for r in index.add(frame(spark, texts)).collect())
    assert got == [(i, digest.index(d), sizes[d], digest.index(d) == i, d) for i, d in enumerate(digest)]
    later = {r.doc_id: r for r in index.add(spark.createDataFrame([(900, "a  b"), (901, "new")], "doc_id long, text string")).collect()}
    assert (later[900].kept, later[900].keep_id) == (False, digest.index(hashlib.sha256(b"a b").hexdigest()))
    assert later[901].kept
    assert index.add(frame(spark, texts).limit(0)).count() == 0


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def near_components(texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))]


def test_ngram_join_equals_all_pairs(spark):
    pick = random.Random(9)
    texts = made_up_texts(30)
    base = [f"w{i}" for i in range(80)]
    for _ in range(60):  # more near copies than a column enumerates, some linked only through others
        words = list(base)
        for _ in range(pick.randint(0, 3)):
            words[pick.randrange(80)] = f"e{pick.random()}"
        texts.append(" ".join(words))
    passage = " ".join(f"p{i}" for i in range(40))
    texts += [passage + " " + " ".join(f"u{k}_{i}" for i in range(12 + k % 9)) for k in range(50)]
    got = sorted(tuple(r) for r in ngram_join.near_duplicates(frame(spark, texts)).collect())
    assert got == near_components(texts)


def test_ngram_join_compares_common_columns_in_few_tasks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "PART_DOCUMENTS", 40)
    pick = random.Random(12)
    texts = []
    for _ in range(300):  # copies with so many edits that few are alike, but all share columns
        words = [f"w{i}" for i in range(120)]
        for _ in range(pick.randint(1, 5)):
            words[pick.randrange(120)] = f"e{pick.random()}"
        texts.append(" ".join(words))
    splits = {"skewedPartitionThresholdInBytes": "1k", "skewedPartitionFactor": "1"}
    settings = {f"spark.sql.adaptive.skewJoin.{k}": v for k, v in splits.items()} | {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    context, group = spark.sparkContext, "common columns"
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        context.setJobGroup(group, group)
        got = sorted(tuple(r) for r in ngram_join.near_duplicates(frame(spark, texts)).collect())
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert got == near_components(texts)
    status = context.statusTracker()
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup(group) for s in status.getJobInfo(job).stageIds]
    assert max(s.numTasks for s in stages if s) < 100


def test_byte_bpe_equals_tiktoken_and_decodes_back(spark):
    import tiktoken

    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = parse_ranks(file.read())
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = made_up_texts(50)
    rows = {r.doc_id: r for r in decode_ids(encode_texts(frame(spark, texts), path), path).collect()}
    for i, text in enumerate(texts):
        assert rows[i].token_ids == library.encode_ordinary(text or "")
        assert bytes(rows[i].decoded).decode() == (text or "")
    assert {r.doc_id: r for r in round_trip(frame(spark, texts), path).collect()} == rows


def test_byte_bpe_with_a_rank_below_the_one_before():
    # merging "ab" makes "abc", whose rank is lower than that of the next "ab"
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 300, b"abc": 256}
    assert np.frombuffer(ByteBpe(ranks).merge([b"abcabx"])[0], "<i4").tolist() == [256, 300, ord("x")]


def test_line_edits_and_dedup(spark):
    pick = random.Random(3)
    base = "abcdefgh" * 3
    lines = {base}
    while len(lines) < 60:
        i, c = pick.randrange(len(base)), pick.choice("abé")
        lines.add(pick.choice([base[:i] + c + base[i + 1 :], base[:i] + base[i + 1 :], base[:i] + c + base[i:]]))
    lines = sorted(lines)
    links = line_dedup.near_lines(spark.createDataFrame([*enumerate(lines)], "id long, line string"))
    assert {r.component for r in connected_components(links).collect()} == {0}

    long = "this line is long enough to count"
    texts = [f"{long}\nfirst", None, "", f"short\n{long}\nshort", f"{long}!", f"another line that nobody repeats\n{long}"]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(frame(spark, texts)).collect()}
    assert [got[i].text for i in range(6)] == [f"{long}\nfirst", None, "", "short\nshort", "", "another line that nobody repeats"]
    assert [got[i].n_dropped for i in range(6)] == [0, 0, 0, 1, 1, 1]
    assert got[0].token_ids == "clash"


def test_line_dedup_drops_equal_short_sentences(spark):
    texts = ["今天天气很好。\nSee you soon.\n}\nYes.\nMenu one", "今天天气很好。\n今天天气不好。\nSee you soon.\nSee you soon!\n}\nYes.\nMenu one"]
    rows = line_dedup.drop_repeated_lines(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], "今天天气不好。\nSee you soon!\n}\nYes.\nMenu one"]


def test_line_dedup_computes_line_keys_in_compiled_code(spark, monkeypatch):
    plans, write = {}, line_dedup.written

    def seen(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, label)

    monkeypatch.setattr(line_dedup, "written", seen)
    line_dedup.drop_repeated_lines(frame(spark, ["a line that is long enough"] * 2))
    assert "xxhash64" in plans["lines"]
    assert "lambda" not in plans["lines"]  # Spark interprets lambda functions row by row


@pytest.mark.parametrize("edits", [1, 2])
def test_bit_parallel_distance(spark, edits):
    pick = random.Random(4)
    word = lambda: "".join(pick.choices("abé", k=pick.randint(1, 6)))
    rows = [(word(), word()) for _ in range(300)]
    df = spark.createDataFrame(rows, "a string, b string")
    got = df.selectExpr("a", "b", "levenshtein(a, b) AS d").withColumn("near", line_dedup.within_edits("a", "b", edits)).collect()
    assert all(r.near == (r.d <= edits) for r in got)


def test_packing_is_gapless_and_tight(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    texts = made_up_texts(150)
    ids = [[*library.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    pieces = packing.token_pieces(frame(spark, texts), tokenizer_file("byte_bpe_50k.tiktoken"), 64, 2).collect()
    found = {}
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(found.setdefault(r.doc_id, [])) and (r.piece == 0 or r.length == 64)
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert [found[i] for i in range(len(texts))] == ids
    rows = packing.pack_documents(frame(spark, texts), tokenizer_file("byte_bpe_50k.tiktoken"), 64).collect()
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64 and len(ends) <= 1.03 * sum(map(len, ids)) / 64 + 1


def test_token_counts_and_prefixes_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    texts = made_up_texts(60)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(frame(spark, texts), path).collect()}
    assert got == {i: (len((t or "").encode()), count(t or "")) for i, t in enumerate(texts)}
    with open(path, encoding="utf-8") as file:
        counter = token_counts.parse_tokenizer(file.read())
    for word in ("unbelievable", "señorita", "12", "日本語"):
        if word.isalpha():
            assert counter.prefix_counts(word) == [count(word[:i]) for i in range(len(word) + 1)]
    long = "qunbelievablestonezriver"
    words, chars = counter.truncate(f"the {long} river", 3)
    assert words == 1 and count(f"the {long[:chars]}") <= 3 < count(f"the {long[: chars + 1]}")


def test_toxicity_learns_words_from_labels(spark):
    pick = random.Random(6)
    filler = [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(10)]
    texts, labels = [], []
    for i in range(400):  # made-up insults
        words = pick.choices(filler, k=40)
        if i % 5 == 0:
            words[pick.randrange(40)] = pick.choice(["grumblo", "snarfix"])
        texts.append(" ".join(words))
        labels.append(int(i % 5 == 0))
    model = toxicity.fit(texts, labels)
    rows = toxicity.score(frame(spark, [None, "", "hello grumblo!", "SNARFIX", "hello there"]), model).orderBy("doc_id").collect()
    assert [r.score >= toxicity.THRESHOLD for r in rows] == [False, False, True, True, False]
    assert toxicity.fit([], []).scores([""], {})[0] < 0.1


def test_language_network_learns_and_marks_texts_without_letters(spark):
    pick = random.Random(8)
    kinds = {"aa": ["kotu", "mika", "sano"], "bb": ["schtr", "pfing", "wurz"]}
    rows = [(" ".join(pick.choices(kinds[k], k=30)), k) for k in kinds for _ in range(60)]
    network = language.train([t for t, _ in rows], [k for _, k in rows])
    texts = [None, "", "123 !?", "kotu sano mika kotu mika sano", "pfing wurz schtr " * 300]
    got = language.predict(frame(spark, texts), network).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["und", "und", "und", "aa", "bb"]
    assert all(0 <= r.score <= 1 for r in got)


def test_license_notices_are_found_in_long_texts(spark):
    filler = "Nothing of the kind is written here at all. " * 50
    texts = [None, "", filler, filler + "Licensed under the Apache License,\nVersion 2.0. " + filler, "ALL RIGHTS RESERVED", "Released under the MIT License."]
    got = {(r.doc_id, r.license) for r in licenses.scan(frame(spark, texts)).collect()}
    assert got == {(3, "Apache-2.0"), (4, "reserved"), (5, "MIT")}


def test_license_notices_are_found_in_mid_text_and_over_many_lines(spark):
    filler = "Nothing of the kind is written here at all. " * 50
    long = "Permission is hereby granted,\n# free of charge,\n# to any person\n# obtaining a copy\n# of this software\n# and associated\n# documentation files"
    texts = [filler + "Copyright 2024 Acme, all rights reserved, " + filler, filler + "All\nrights\nreserved\n" + filler, filler + long + "\n" + filler]
    got = {(r.doc_id, r.license, r.contained, r.first_window) for r in licenses.scan(frame(spark, texts)).collect()}
    assert got == {(0, "reserved", 1.0, 453), (1, "reserved", 1.0, 450), (2, "MIT", 1.0, 450)}


def test_license_scan_equals_exact_containment_in_all_windows(spark):
    pick = random.Random(8)
    split = lambda text: re.findall(r"[a-z0-9]+", text.lower())
    texts = []
    for _, notice in licenses.NOTICES * 6:  # whole notices and ones with words changed, left out or put in
        said = split(notice)
        for _ in range(pick.randint(0, 2)):
            at = pick.randrange(len(said))
            said[at : at + pick.randint(0, 1)] = pick.choices(["other", "2", "the"], k=pick.randint(0, 2))
        texts.append(" ".join(pick.choices(["the", "license", "under", "all", "of"], k=pick.randint(0, 40)) + said + pick.choices(["rights", "terms", "3"], k=pick.randint(0, 40))))
    expected = {}
    for doc, text in enumerate(texts):
        words = split(text)
        for name, notice in licenses.NOTICES:
            said = split(notice)
            length = min(5, len(said))
            runs = lambda of, length=length: [tuple(of[i : i + length]) for i in range(len(of) - length + 1)]
            wanted, found = runs(said), runs(words)
            share = max((len({*wanted} & {*found[i : i + 2 * len(wanted)]}) / len({*wanted}) for i in range(len(found))), default=0)
            if share >= 0.8:
                expected[doc, name] = max(share, expected.get((doc, name), 0))
    assert len(expected) > 100
    assert {(r.doc_id, r.license): r.contained for r in licenses.scan(frame(spark, texts)).collect()} == expected


def test_license_notices_between_other_scripts_and_of_like_licenses(spark):
    texts = [
        "本软件" * 40 + "Released under the MIT License发布" + "本软件" * 40,
        "word " * 300 + "and it is, as said, Released under the MIT License like the rest " + "word " * 300,
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This is free and unencumbered software released into the public domain.",
        "This work is licensed under the GNU General Public License, version 2",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ]
    got = {(r.doc_id, r.license) for r in licenses.scan(frame(spark, texts)).collect()}
    assert got == {(0, "MIT"), (1, "MIT"), (2, "MPL-2.0"), (3, "Unlicense"), (4, "GPL-2.0"), (5, "LGPL")}
