"""Exact token counts of texts and of all their prefixes, without encoding anything twice.

For a word, dynamic programming finds the last token of every prefix: it is the
one suffix in the vocabulary that stands next to the last token of what comes
before it, where two tokens stand together if merging their joined characters
gives just these two. The count of a prefix is then one more than the count of
the prefix before its last token. Counts of texts, truncations to a budget and
checks of a limit are all read from these tables.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inlet.llm.tables import read_table, text_slices

#: How lower-cased text is split into words; white space is dropped.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"
#: Chunks and words that a worker remembers before it starts afresh.
MEMO_ENTRIES = 700_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the characters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class PrefixCounter:
    """Token counts by a word-level BPE vocabulary with an end-of-word mark."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], special: list[str]):
        self.vocab = vocab
        self.longest = max(len(t.removesuffix(WORD_END)) for t in vocab)
        self.rank = {tuple(pair): i for i, pair in enumerate(merges)}
        self.letters = {b: c for b, c in enumerate(byte_letters())}
        self.find_words = regex.compile(WORD_PATTERN).findall
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")").split if special else None
        self.special = set(special)
        self.together: dict[tuple[str, str], bool] = {}
        self.chunks: dict[str, int] = {}
        self.words: dict[str, int] = {}
        self.table_of, self.last, self.inner = "", [""], [0]  # last token and count of each prefix inside a word

    def _merged(self, left: str, right: str) -> list[str]:
        """The tokens that merging gives for two tokens' characters."""
        ended = right.endswith(WORD_END)
        parts = list(left + right.removesuffix(WORD_END))
        if ended:
            parts[-1] += WORD_END
        while len(parts) > 1:
            rank, at = min((self.rank.get(pair, 1 << 30), i) for i, pair in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == 1 << 30:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stand(self, left: str, right: str) -> bool:
        known = self.together.get((left, right))
        if known is None:
            known = self.together[left, right] = self._merged(left, right) == ([left, right] if left else [right])
        return known

    def prefix_counts(self, word: str) -> list[int]:
        """Tokens of ``word`` cut after each of its characters, from the empty prefix to all of it."""
        return self._table(word, every=True)

    def _table(self, word: str, every: bool) -> list[int]:
        """Counts of all prefixes as words of their own, or of the whole word alone.

        The table of the word before is kept as far as both words begin alike.
        """
        raw = "".join(map(self.letters.__getitem__, word.encode()))
        vocab, stand, longest, last, inner = self.vocab, self._stand, self.longest, self.last, self.inner
        kept = len(os.path.commonprefix([raw, self.table_of])) + 1
        del last[kept:], inner[kept:]
        for end in range(len(last), len(raw)):
            for start in range(end - 1, max(0, end - longest) - 1, -1):
                token = raw[start:end]
                if token in vocab and last[start] is not None and stand(last[start], token):
                    last.append(token)
                    inner.append(inner[start] + 1)
                    break
            else:
                last.append(None)
                inner.append(0)
        self.table_of = raw[: len(last) - 1]
        ends = [*accumulate(len(c.encode()) for c in word)] if every else [len(raw)]
        counts = [0]
        for end in ends:
            for start in range(end - 1, max(0, end - longest) - 1, -1):
                token = raw[start:end] + WORD_END
                if token in vocab and last[start] is not None and stand(last[start], token):
                    counts.append(inner[start] + 1)
                    break
        return counts

    def _chunk_words(self, text: str) -> Iterator[str]:
        """The words of a text; a special string comes as one word."""
        for part in self.split_special(text) if self.split_special and "<|" in text else [text]:
            if part in self.special:
                yield part
            else:
                lowered = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                yield from self.find_words(lowered)

    def _word(self, word: str) -> int:
        if word in self.special:
            return 1
        count = self.words.get(word)
        if count is None:
            count = self.words[word] = self._table(word, every=False)[-1]
        return count

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of whole texts. Spaces never belong to a token, so each distinct chunk is counted once."""
        for memo in (self.chunks, self.words, self.together):
            if len(memo) > MEMO_ENTRIES:
                memo.clear()
        cut, known = [text.split(" ") for text in texts], self.chunks
        new = {chunk: [*self._chunk_words(chunk)] for chunk in set().union(*cut).difference(known)}
        for word in sorted(set().union(*new.values()).difference(self.words)):  # neighbours share prefixes
            self._word(word)
        known.update((chunk, sum(map(self._word, words))) for chunk, words in new.items())
        return [sum(map(known.__getitem__, chunks)) for chunks in cut]

    def truncate(self, text: str, budget: int) -> tuple[int, int]:
        """How many words fit in ``budget`` tokens, and how many characters of the next word after them."""
        words = [*self._chunk_words(text)]
        totals = [0, *accumulate(map(self._word, words))]
        whole = bisect_right(totals, budget) - 1
        if whole == len(words) or words[whole] in self.special:
            return whole, 0
        counts, word = self.prefix_counts(words[whole]), words[whole]
        if len(word) == 3 and word in ("'re", "'ve", "'ll"):  # cut after two characters, these are two words
            counts[2] = self._word("'") + self._word(word[1])
        return whole, max(i for i, n in enumerate(counts) if totals[whole] + n <= budget)


def parse_tokenizer(text: str) -> PrefixCounter:
    """A counter from a tokenizer's JSON file with a ``model`` of kind BPE."""
    spec = json.loads(text)
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
    return PrefixCounter(spec["model"]["vocab"], merges, [t["content"] for t in spec["added_tokens"]])


@functools.cache
def _counter(path: str) -> PrefixCounter:
    with open(path, encoding="utf-8") as file:
        return parse_tokenizer(file.read())


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_bytes, n_tokens`` of every row's whole text; null counts as empty.

    ``tokenizer_path`` is a file that every worker can open. Other columns are
    left out, whatever their names, and repeated rows stay repeated.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_path)
        for ids, texts in text_slices(batches):
            counts = counter.count(texts)
            sizes = [len(text.encode()) for text in texts]
            yield pa.RecordBatch.from_arrays([ids, pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())], names=[id_col, "n_bytes", "n_tokens"])

    key = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(count, f"`{id_col}` {key}, n_bytes long, n_tokens long")


def corpus_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 2048) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of ``limit`` tokens."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    counts = count_tokens(read_table(spark, tables_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
