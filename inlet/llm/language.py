"""Language identification with a small convolutional network over bytes.

Texts are cut into fixed-length windows of UTF-8 bytes. Filters of several
widths run over the embedded bytes, the maximum of each filter over the window
feeds a softmax, and a text's prediction is the mean over all its windows. The
network is trained in numpy on labelled texts and applied in batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inlet.llm.tables import in_one_task, read_table, text_slices
from inlet.llm.toxicity import held_out

#: The network is trained on at most so many texts of each language.
SAMPLE_PER_LANGUAGE = 800
WINDOW, BATCH = 192, 256
WIDTHS, FILTERS, EMBEDDING = (2, 3, 4, 5), 8, 8
UNDETERMINED = "und"

_letter = regex.compile(r"\p{L}").search


def windows(data: bytes) -> np.ndarray:
    """All bytes of a text in rows of WINDOW, the last one filled with zeros."""
    rows = max(1, -(-len(data) // WINDOW))
    return np.frombuffer(data.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


@dataclass
class ByteNetwork:
    """Embedding, filters and output layer; a filter narrower than the widest has zeros in its last places."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def _unrolled(self, rows: np.ndarray) -> np.ndarray:
        """For each position its next bytes' embeddings side by side."""
        padded = np.pad(rows, ((0, 0), (0, max(WIDTHS) - 1)))
        places = np.lib.stride_tricks.sliding_window_view(padded, max(WIDTHS), axis=1)
        return self.embedding[places].reshape(*rows.shape, -1)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Softmax over the languages for each window."""
        table = np.ascontiguousarray(self.embedding)
        found = np.empty((len(rows), self.filters.shape[1]), np.float32)
        width, size = max(WIDTHS), EMBEDDING
        for at in range(0, len(rows), 64):
            part = np.pad(rows[at : at + 64], ((0, 0), (0, width - 1)))
            embedded = table[part]
            view = np.lib.stride_tricks.as_strided(
                embedded, (len(part), WINDOW, width * size), (embedded.strides[0], embedded.strides[1], embedded.strides[2])
            )
            found[at : at + 64] = (view.reshape(-1, width * size) @ self.filters).reshape(len(part), WINDOW, -1).max(1)
        return softmax(np.maximum(found + self.bias, 0) @ self.out + self.out_bias)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def train(texts: list[str], labels: list[str], epochs: int = 8, rate: float = 0.004, seed: int = 7) -> ByteNetwork:
    """Train on random windows of labelled texts, a fifth of them cut short, with Adam."""
    random = np.random.default_rng(seed)
    languages = sorted(set(labels))
    width, n = max(WIDTHS), FILTERS * len(WIDTHS)
    mask = np.concatenate([np.repeat(np.arange(width) < w, EMBEDDING)[:, None].repeat(FILTERS, 1) for w in WIDTHS], 1).astype(np.float32)
    net = ByteNetwork(
        languages,
        random.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
        (random.normal(0, 0.3, (width * EMBEDDING, n)) * mask).astype(np.float32),
        np.zeros(n, np.float32),
        random.normal(0, 0.3, (n, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    rows, target = [], []
    for text, label in zip(texts, labels, strict=True):
        data = text.encode()
        for start in random.integers(0, max(1, len(data) - WINDOW // 2), 3):
            length = WINDOW if random.random() > 0.2 else random.integers(16, WINDOW)
            rows.append(windows(data[start : start + length])[0])
            target.append(languages.index(label))
    rows, target = np.array(rows), np.array(target)
    params = [net.embedding, net.filters, net.bias, net.out, net.out_bias]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for at in range(0, len(rows), BATCH):
            pick = order[at : at + BATCH]
            seen = net._unrolled(rows[pick])
            response = (seen.reshape(-1, seen.shape[2]) @ net.filters).reshape(len(pick), WINDOW, n)
            where = response.argmax(1)
            pooled = np.take_along_axis(response, where[:, None], 1)[:, 0] + net.bias
            active = np.maximum(pooled, 0)
            wrong = softmax(active @ net.out + net.out_bias)
            wrong[np.arange(len(pick)), target[pick]] -= 1
            wrong /= len(pick)
            back = (wrong @ net.out.T) * (pooled > 0)
            best = seen[np.arange(len(pick))[:, None], where]  # the bytes at each filter's maximum
            by_byte = (back[:, :, None] * net.filters.T[None]).reshape(len(pick), n, width, EMBEDDING)
            padded = np.pad(rows[pick], ((0, 0), (0, width - 1)))
            codes = padded[np.arange(len(pick))[:, None, None], where[:, :, None] + np.arange(width)]
            embedding = np.zeros_like(net.embedding)
            np.add.at(embedding, codes.ravel(), by_byte.reshape(-1, EMBEDDING))
            slopes = [embedding, np.einsum("bf,bfk->kf", back, best) * mask, back.sum(0), active.T @ wrong, wrong.sum(0)]
            step += 1
            for p, g, m, v in zip(params, slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def train_on_documents(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> ByteNetwork:
    """Train on rows of ``docs`` (doc_id, text, lang) with a known language, ``per_language`` of each at most."""
    known = docs.where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'").select("doc_id", "lang")
    languages = [r["lang"] for r in known.select("lang").distinct().collect()]  # the values of a small, fixed vocabulary
    picked = None
    for lang in sorted(languages):
        part = known.where(F.col("lang") == lang).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_language)
        picked = part if picked is None else picked.unionByName(part)
    if picked is None:
        return train([""], [UNDETERMINED], epochs=0)
    return in_one_task(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"), train, "doc_id")


def predict(docs: DataFrame, network: ByteNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, lang_pred, score`` for every row's whole text.

    ``score`` is the mean probability of the predicted language over the text's
    windows. A null text, or one without a letter, is ``und`` with score 0.
    """

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            parts = [windows(text.encode()) for text in texts]
            firsts = np.cumsum([0, *(len(p) for p in parts[:-1])])
            mean = np.add.reduceat(network.probabilities(np.concatenate(parts)), firsts) / np.array([[len(p)] for p in parts])
            letters = [bool(_letter(text)) for text in texts]
            names = [network.languages[i] if ok else UNDETERMINED for i, ok in zip(mean.argmax(1), letters, strict=True)]
            scores = np.clip(mean.max(1), 0, 1).astype(float) * letters
            yield pa.RecordBatch.from_arrays([ids, pa.array(names, pa.string()), pa.array(scores)], names=[id_col, "lang_pred", "score"])

    key = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(predicted, f"`{id_col}` {key}, lang_pred string, score double")


def train_corpus(spark: SparkSession, tables_dir: str) -> ByteNetwork:
    """The network for a folder of tables, trained without the held-out quarter of its documents."""
    return train_on_documents(read_table(spark, tables_dir, "documents").where(~held_out(4, 2)))


def corpus_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document: ``doc_id, held_out, lang_pred, score``."""
    found = predict(read_table(spark, tables_dir, "documents"), train_corpus(spark, tables_dir))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
