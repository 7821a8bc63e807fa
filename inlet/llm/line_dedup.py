"""Removes lines that repeat across documents, up to one edit, in DataFrame operations only.

Two lines within one edit share one of two halves: lines are split into
threshold-plus-one segments, and each line probes the segments of lines as long
as itself or one character shorter. Groups of lines with a common segment are
compared by a banded bit-parallel edit distance. A group that is too large for
that is split again: where one half is common, the edit lies in the other half,
and its two halves are segments in turn, down to a single character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inlet.llm.components import connected_components
from inlet.llm.tables import join_groups, let, matching, read_table, written

#: Shorter lines, without outer spaces, are left alone unless they are whole sentences.
MIN_CHARS = 20
#: Two words or more, or two kana or ideographs, up to a mark that ends a sentence.
SENTENCE = r"^\P{L}*(\p{L}.*\s.*\p{L}|.*[\u3040-\u30ff\u3400-\u9fff]{2}).*[.!?。！？][\"'”’」』)）]*$"
#: Groups of up to so many lines are compared pair by pair.
SMALL_GROUP = 16


def within_edits(a: str, b: str, edits: int) -> Column:
    """Whether two texts are at most ``edits`` insertions, deletions or replacements apart.

    Bit d of state e says that b can be read d characters further than a (less
    ``edits``) with e edits. Reading a character of a moves all bits at once.
    """
    band, full = range(2 * edits + 1), (1 << (2 * edits + 1)) - 1

    def read(chars: Column) -> Column:
        def step(state: Column, char: Column) -> Column:
            at = state["at"]
            equal = sum((F.when(F.get(chars, at + (d - edits)) == char, 1 << d).otherwise(0) for d in band), F.lit(0))
            new = []
            for e in range(edits + 1):
                bits = state[f"e{e}"].bitwiseAND(equal)
                if e:
                    before = state[f"e{e - 1}"]
                    bits = bits.bitwiseOR(before).bitwiseOR(F.shiftright(before, 1)).bitwiseOR(F.shiftleft(new[-1], 1)).bitwiseAND(F.lit(full))
                new.append(bits)
            return F.struct((at + 1).alias("at"), *(bits.cast("int").alias(f"e{e}") for e, bits in enumerate(new)))

        start = F.struct(F.lit(0).alias("at"), *(F.lit(sum(1 << edits + k for k in range(e + 1))).alias(f"e{e}") for e in range(edits + 1)))
        return F.aggregate(F.split(a, ""), start, step)[f"e{edits}"]

    end = let(F.split(b, ""), read)  # b is split once, not for every character
    apart = F.length(b) - F.length(a)
    return F.when(F.abs(apart) <= edits, F.expr(f"1 << ({edits} + length({b}) - length({a}))").bitwiseAND(end) > 0).otherwise(False)


def _segment_key(line: Column, frame: Column, start: Column, end: Column, longer: Column) -> Column:
    """Hash of a line without the characters from ``start`` to ``end``, where an edit may lie.

    Places are those of a line of ``frame`` characters; a line one character
    longer leaves out one more.
    """
    rest = F.substring(line, end + 1 + longer, F.length(line))
    return F.xxhash64(frame, start, end, F.substring(line, F.lit(1), start), rest)


def _segments(line: str, *fields: str) -> Column:
    """The halves where an edit may lie, in lines as long as this one and in lines one character shorter.

    Each has the given ``fields``, or else all of them.
    """
    parts = []
    for longer in (0, 1):
        frame = F.length(line) - longer
        half = F.floor(frame / 2).cast("int")
        for start, end in ((F.lit(0), half), (half, frame)):
            key = _segment_key(F.col(line), frame, start, end, F.lit(longer))
            found = {"longer": F.lit(longer), "frame": frame, "start": start, "end": end, "key": key}
            parts.append(F.struct(*(found[field].alias(field) for field in fields or found)))
    return F.array(*parts)


def _groups(members: DataFrame) -> DataFrame:
    """Size of each segment's group that has at least one pair to compare."""
    sizes = members.groupBy("key").agg(F.count("*").alias("size"), F.min("longer").alias("_shortest"))
    return sizes.where("size > 1 AND _shortest = 0").select("key", "size")


def near_lines(lines: DataFrame) -> DataFrame:
    """Links (a, b) between ids of different lines (id, line) that connect all lines one edit apart."""
    members = lines.select("id", "line", F.inline(_segments("line")))
    links = None
    while True:
        members = written(members, "segments")
        grouped = written(join_groups(members, _groups(members), "key", "size"), "segment_groups")
        small = grouped.where(F.col("size") <= SMALL_GROUP)
        left = small.where("longer = 0").select("key", F.col("id").alias("a"), F.col("line").alias("line_a"))
        right = small.select("key", "longer", F.col("id").alias("b"), F.col("line").alias("line_b"))
        pairs = left.join(right, "key").where("longer = 1 OR a < b").dropDuplicates(["a", "b"])
        pairs = pairs.where(within_edits("line_a", "line_b", 1)).select("a", "b")
        # where one character is left, lines of equal length are one edit apart, and a longer one if it has that character
        large = grouped.where(F.col("size") > SMALL_GROUP)
        last = large.where("end - start <= 1")
        char = lambda k: F.substring("line", F.col("start") + k, F.lit(1))
        same = last.where("longer = 0").select("id", "key", char(1).alias("char"))
        firsts = same.groupBy("key").agg(F.min("id").alias("a"))
        more = last.where("longer = 1").select("id", "key", F.explode(F.array(char(1), char(2))).alias("char"))
        found = pairs.union(same.join(firsts, "key").select("a", "id")).union(more.join(same.withColumnRenamed("id", "a"), ["key", "char"]).select("a", "id"))
        found = written(found.where("a <> b").distinct(), "near_lines")
        links = found if links is None else links.union(found)
        rest = large.where("end - start > 1")
        if rest.isEmpty():
            return links
        half = F.floor((F.col("start") + F.col("end")) / 2).cast("int")
        parts = F.array(F.struct(F.col("start"), half.alias("end")), F.struct(half.alias("start"), F.col("end")))
        rest = rest.select("id", "line", "longer", "frame", F.inline(parts))
        key = _segment_key(F.col("line"), F.col("frame"), F.col("start"), F.col("end"), F.col("longer"))
        members = rest.distinct().withColumn("key", key)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep the first of all equal or nearly equal lines of a corpus and remove the others.

    Returns the rows of ``docs`` with ``text_col`` rewritten and two new columns:
    ``n_lines`` and ``n_dropped``, unless ``docs`` has columns of these names,
    which keep their values. Lines are equal when they are without outer
    spaces; they are nearly equal when a chain of single edits leads from one to
    the other. First is the line with the smallest document id, then the smallest
    place. Of the lines under MIN_CHARS characters, whole sentences are removed if
    they are equal to an earlier one, and all others stay. Null and empty texts
    stay as they are, and a document whose lines are all repeats stays with an
    empty text. Ids should be unique: rows of one id lose the same lines.
    """
    line = F.trim("_line")
    lines = docs.select(id_col, F.posexplode(F.split(text_col, "\n")).alias("_place", "_line")).select(id_col, "_place", line.alias("line"))
    long = F.length("line") >= MIN_CHARS
    lines = lines.where(long | F.col("line").rlike(SENTENCE)).withColumn("id", F.unhex(F.md5("line")))
    segments = F.when(long, _segments("line", "key", "longer"))  # none: only equal lines count
    thin = written(lines.select(id_col, "_place", "id", segments.alias("segments")), "lines")

    keyed = thin.select("id", F.inline("segments").alias("key", "longer")).distinct()
    shared = keyed.join(_groups(keyed), "key", "left_semi").select("id").distinct()
    texts = matching(lines.select("id", "line"), written(shared, "line_candidates"), "id").dropDuplicates(["id"])
    classes = connected_components(near_lines(written(texts, "line_texts")))

    classed = thin.select(id_col, "_place", "id").join(classes.withColumnRenamed("node", "id"), "id", "left")
    classed = written(classed.select(id_col, "_place", F.coalesce("component", "id").alias("class")), "line_classes")
    firsts = classed.groupBy("class").agg(F.min(F.struct(id_col, "_place")).alias("_first"), F.count("*").alias("_size")).where("_size > 1")
    repeats = join_groups(classed, written(firsts, "repeated_lines"), "class", "_size").where(F.struct(id_col, "_place") != F.col("_first"))
    dropped = repeats.groupBy(id_col).agg(F.collect_set("_place").alias("_dropped"))

    split = F.split(text_col, "\n")
    kept = F.array_join(F.filter(split, lambda x, i: ~F.array_contains("_dropped", i)), "\n")
    counts = {"n_lines": F.coalesce(F.size(split), F.lit(0)), "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0))}
    return docs.join(dropped, id_col, "left").select(
        *(F.when(F.col("_dropped").isNull(), F.col(c)).otherwise(kept).alias(c) if c == text_col else F.col(c) for c in docs.columns),
        *(count.alias(c) for c, count in counts.items() if c not in docs.columns),
    )


def corpus_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without their repeated lines: ``doc_id, text, n_lines, n_dropped``."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
