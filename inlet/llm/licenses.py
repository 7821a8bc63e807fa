"""Scans documents for licence notices, in DataFrame operations only.

A text is read as one row of words, so line breaks and sentences don't matter.
A window begins at every word and is twice as long as the notice it is compared
with. All word runs of all notices are looked up in the text, so no window that
holds one is missed, and the exact share of the notice's runs that the window
contains decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from inlet.llm.tables import let, read_table

CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Notices by licence, as they are commonly worded. Where licences differ in one word or
#: number, the notice is so short that this word is in more than a fifth of its runs.
NOTICES = [
    ("AGPL", "under the terms of the GNU Affero General Public License"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "under the Apache License 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSL-1.0", "under the Boost Software License, Version 1.0"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *((f"CC-{k}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License") for k, name in CREATIVE_COMMONS.items()),
    *((f"CC-{k}-4.0", f"Licensed under CC {k} 4.0") for k in CREATIVE_COMMONS),
    ("EPL-2.0", "under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "under the terms of the Eclipse Public License v. 2.0"),
    ("GPL-2.0", "under the GNU General Public License, version 2"),
    ("GPL-3.0", "under the GNU General Public License, version 3"),
    ("GPL", "under the terms of the GNU General Public License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("ISC", "under the ISC License"),
    ("LGPL", "under the terms of the GNU Lesser General Public License"),
    ("MIT", "under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "under the Mozilla Public License 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"),
    ("reserved", "All rights reserved"),
]

SHINGLE, CONTAINED = 5, 0.8
#: Kana, ideographs and Hangul, which are written without spaces next to Latin words.
UNSPACED = r"([\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af])"


def split_words(text: Column) -> Column:
    """The words of a text, lower-cased and without marks; each UNSPACED character is a word."""
    spaced = F.regexp_replace(F.lower(text), UNSPACED, " $1 ")
    return F.split(F.trim(F.regexp_replace(spaced, r"[^\p{L}\p{N}]+", " ")), " ")


def run_at(words: Column, place: Column, length: Column | int) -> Column:
    """Hash of the ``length`` words from ``place``, counted from 0."""
    return F.xxhash64(F.slice(words, place + 1, length))


def _read_notices(spark: SparkSession, notices: list[tuple[str, str]]) -> list[Row]:
    """``license, words, length, runs`` of each notice: its runs of SHINGLE words, or of all its words if it has fewer."""
    rows = spark.createDataFrame(notices, "license string, notice string").select("license", split_words(F.col("notice")).alias("words"))
    rows = rows.withColumn("length", F.least(F.size("words"), F.lit(SHINGLE)))
    starts = F.sequence(F.lit(0), F.size("words") - F.col("length"))
    return rows.withColumn("runs", F.array_distinct(F.transform(starts, lambda i: run_at(F.col("words"), i, F.col("length"))))).collect()


def _known_runs(words: Column, notices: list[Row]) -> Column:
    """``place, run`` of every run in a text that some notice has, in order of place for each length of run."""

    def of_length(length: int) -> Column:
        same = [n for n in notices if n["length"] == length]
        firsts = {w for n in same for w in n["words"][: len(n["words"]) - length + 1]}
        runs = {r for n in same for r in n["runs"]}
        # the first word rules out most places before anything is hashed
        places = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.get(words, i).isin(firsts))
        hashed = F.transform(places, lambda i: F.struct(i.alias("place"), run_at(words, i, length).alias("run")))
        return F.filter(hashed, lambda x: x["run"].isin(runs))

    return F.concat(*(of_length(n) for n in sorted({n["length"] for n in notices})))


def _windows(known: Column, notice: Column) -> Column:
    """``place, contained`` of the windows, beginning with a run of the notice, that hold CONTAINED of its runs."""
    n_runs = F.size(notice["runs"])

    def share(own: Column, first: Column, i: Column) -> Column:
        ahead = F.filter(F.slice(own, i + 1, 2 * n_runs), lambda x: x["place"] < first["place"] + 2 * n_runs)
        return F.size(F.array_distinct(F.transform(ahead, lambda x: x["run"]))) / n_runs

    own = F.filter(known, lambda x: F.array_contains(notice["runs"], x["run"]))
    shares = let(own, lambda own: F.transform(own, lambda x, i: F.struct(x["place"].alias("place"), share(own, x, i).alias("contained"))))
    return F.filter(shares, lambda x: x["contained"] >= CONTAINED)


def scan(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, license, contained, windows, first_window`` for each document and licence found in its whole text.

    ``contained`` is the largest share of a notice's runs in one window,
    CONTAINED at least; ``windows`` counts the windows that begin with a run of a
    notice and hold it, and ``first_window`` is the word, counted from 0, at which
    the first one begins. Documents without a notice, null and empty texts give no
    rows; repeated rows count together.
    """
    read = _read_notices(docs.sparkSession, notices)
    wanted = F.array(*(F.struct(F.lit(n["license"]).alias("license"), F.lit(n["runs"]).alias("runs")) for n in read))
    held = lambda known: F.transform(wanted, lambda n: F.struct(n["license"].alias("license"), _windows(known, n).alias("found")))
    matches = let(let(split_words(F.col(text_col)), lambda words: _known_runs(words, read)), held)
    found = docs.select(id_col, F.inline(F.filter(matches, lambda x: F.size(x["found"]) > 0)))
    return (
        found.select(id_col, "license", F.inline("found"))
        .groupBy(id_col, "license")
        .agg(F.max("contained").alias("contained"), F.countDistinct("place").alias("windows"), F.min("place").alias("first_window"))
    )


def corpus_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan(read_table(spark, tables_dir, "documents"))
