"""Toxicity scores from weak supervision.

Labelled texts only serve to mine many weak voters: words and word beginnings
that occur in toxic texts alone, and a few patterns of style. A generative
label model then estimates, without looking at labels, how often each voter is
right and which voters repeat each other, and turns the votes on every text of
the sample into a probability. A linear classifier is trained on these
posterior labels, and scores whole texts at scale.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inlet.llm.tables import in_one_task, read_table, text_slices

#: The classifier is fitted on at most so many texts with the label 0 and with the label 1.
SAMPLE_PER_LABEL = (6000, 1500)
#: Documents from this score on are toxic.
THRESHOLD = 0.7
PREFIX_LENGTHS = (4, 5, 6)
MEMO_WORDS = 300_000

_NO_TERMS: frozenset[str] = frozenset()
_letters = re.compile(r"[^\W\d_]+").findall
_shouting = re.compile(r"\b[^\W\d_a-zà-ÿ]{3,}\b").search
_marks = re.compile(r"[!?]{2,}").search


def word_terms(word: str) -> list[str]:
    """A word and its beginnings; a beginning ends with ``*``."""
    return [word, *(word[:n] + "*" for n in PREFIX_LENGTHS if n < len(word))]


@dataclass
class ToxicityModel:
    """A linear classifier over lexicon terms and style patterns."""

    weights: dict[str, float] = field(default_factory=dict)
    any_term: float = 0.0
    shouting: float = 0.0
    marks: float = 0.0
    intercept: float = -4.0

    def scores(self, texts: list[str], memo: dict[str, frozenset[str]]) -> list[float]:
        """Probability that each whole text is toxic; an empty text has that of the intercept."""
        if len(memo) > MEMO_WORDS:
            memo.clear()
        chunks = [text.split() for text in texts]
        for chunk in set().union(*chunks).difference(memo):
            found = [t for word in _letters(chunk.lower()) for t in word_terms(word) if t in self.weights]
            memo[chunk] = frozenset(found) if found else _NO_TERMS
        out = []
        for text, words in zip(texts, chunks, strict=True):
            found = frozenset().union(*filter(None, map(memo.__getitem__, words)))
            total = self.intercept + self.any_term * bool(found) + sum(map(self.weights.__getitem__, sorted(found)))
            total += self.shouting * bool(_shouting(text)) + self.marks * bool(_marks(text))
            out.append(float(1 / (1 + np.exp(-np.clip(total, -30, 30)))))
        return out


def mine_terms(texts: list[str], labels: list[int], support: int = 4, margin: float = 0.0) -> list[str]:
    """Words and word beginnings that mark toxic texts.

    A term must occur in ``support`` or more different surroundings, so that
    copies of one text don't make a lexicon of all its words. Its split between
    toxic and clean texts must be so unlikely by chance that no such term would
    be expected among all candidates, by a factor of e to the power ``margin``.
    Longer terms that a shorter one covers are left out.
    """
    toxic_words = [_letters(text.lower()) for text, label in zip(texts, labels, strict=True) if label]
    occurrences, in_toxic, in_clean = Counter(), Counter(), Counter()
    for words in toxic_words:
        occurrences.update(t for word in words for t in word_terms(word))
        in_toxic.update({t for word in set(words) for t in word_terms(word)})
    # only terms of toxic texts are counted in clean ones, and only those that still qualify get their surroundings listed
    kept = {t for t, n in occurrences.items() if n >= support}
    for text, label in zip(texts, labels, strict=True):
        if not label:
            in_clean.update({t for word in set(_letters(text.lower())) for t in word_terms(word)} & kept)
    around = {t: set() for t in kept if in_toxic[t] > 0.97 * (in_toxic[t] + in_clean[t])}
    for words in toxic_words:
        for before, word, after in zip(["", *words], words, [*words[1:], ""], strict=False):
            for term in word_terms(word):
                if term in around:
                    around[term].add((before, after))
    share, needed, good = np.mean(labels), np.log(max(len(occurrences), 1)) + margin, set()
    for term, places in around.items():
        toxic, clean = min(in_toxic[term], len(places)), in_clean[term]
        part = toxic / (toxic + clean)
        surprise = toxic * np.log(part / share) + (clean * np.log((1 - part) / (1 - share)) if clean else 0)
        if len(places) >= support and part > 0.97 and surprise >= needed:
            good.add(term)
    covered = lambda t: any(t[:n] + "*" in good for n in PREFIX_LENGTHS if n < len(t.rstrip("*")))
    return sorted(t for t in good if not covered(t))


def label_model(votes: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Posterior probability of the label 1 for rows of votes 1, -1 or 0 (abstains).

    Expectation-maximisation estimates each voter's rates of voting for and
    against in either class, first as if voters were independent. Then their
    correlations within the classes are measured, each voter's evidence is
    divided by the sum of its positive ones, and the rates are estimated again.
    """
    share = 0.5 + 0.45 * np.sign(votes.sum(1))
    discount = np.ones(votes.shape[1])
    for step in range(2 * rounds):
        classes = np.stack([1 - share, share])
        mass = classes.sum(1, keepdims=True)
        rate = np.stack([(classes @ (votes == v) + 0.01) / (mass + 0.03) for v in (-1, 0, 1)])  # vote, class, voter
        if step == rounds:
            error = votes - classes.T @ (rate[2] - rate[0])
            error /= error.std(0) + 1e-6
            discount = np.maximum(np.clip(error.T @ error / len(votes), 0, 1).sum(0), 1)
        evidence = np.log(rate[:, 1] / rate[:, 0]) / discount
        total = np.log((mass[1, 0] + 1) / (mass[0, 0] + 1)) + sum((votes == v) @ evidence[v + 1] for v in (-1, 0, 1))
        share = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
    return share


def fit(texts: list[str], labels: list[int], lexicons: int = 40) -> ToxicityModel:
    """Mine voters, estimate posterior labels and train the linear classifier on them.

    Without toxic or without clean texts every text gets the same low score.
    """
    terms = mine_terms(texts, labels) if len(set(labels)) == 2 else []
    if not terms:
        return ToxicityModel()
    column = {t: i for i, t in enumerate(terms)}
    hits = np.zeros((len(texts), len(terms) + 3), np.float32)
    for row, text in enumerate(texts):
        found = {column[t] for word in set(_letters(text.lower())) for t in word_terms(word) if t in column}
        hits[row, [*found]] = 1
        hits[row, -3:] = bool(found), bool(_shouting(text)), bool(_marks(text))
    # terms are dealt over lexicons by frequency, so that each lexicon votes on many texts
    order = np.argsort(-hits[:, : len(terms)].sum(0), kind="stable")
    groups = [order[i::lexicons] for i in range(min(lexicons, len(terms)))]
    votes = np.stack([hits[:, g].max(1) for g in groups] + [2 * hits[:, -3] - 1, hits[:, -2] * hits[:, -1]], 1)
    target = label_model(votes)
    weights = logistic_regression(hits, target)
    return ToxicityModel(dict(zip(terms, weights.tolist(), strict=False)), *weights[-4:].tolist())


def logistic_regression(rows: np.ndarray, target: np.ndarray, shrink: float = 1e-3, rounds: int = 12) -> np.ndarray:
    """Weights and, last, the intercept for probabilities as labels, by Newton's method with equal class weights."""
    rows = np.column_stack([rows, np.ones(len(rows))]).astype(float)
    balance = target / max(target.mean(), 1e-3) + (1 - target) / max(1 - target.mean(), 1e-3)
    balance /= balance.sum()
    weights, penalty = np.zeros(rows.shape[1]), np.full(rows.shape[1], shrink)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ ((p - target) * balance) + penalty * weights
        weights -= np.linalg.solve((rows * (balance * np.maximum(p * (1 - p), 1e-4))[:, None]).T @ rows + np.diag(penalty), slope)
    return weights


def fit_on_labels(docs: DataFrame, labels: DataFrame, per_label: tuple[int, int] = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Fit on ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks, on ``per_label`` of the labels 0 and 1 at most."""
    known = labels.where("toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    picked = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for y, n in enumerate(per_label)]
    picked = F.broadcast(picked[0].unionByName(picked[1]))  # sum(per_label) rows at most
    return in_one_task(docs.where("text IS NOT NULL").select("doc_id", "text").join(picked, "doc_id"), fit, "doc_id")


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score``: the probability that each whole text is toxic; null counts as empty."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo: dict[str, frozenset[str]] = {}
        for ids, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([ids, pa.array(model.scores(texts, memo), pa.float64())], names=[id_col, "score"])

    key = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(scored, f"`{id_col}` {key}, score double")


def held_out(parts: int, part: int, id_col: str = "doc_id"):
    """Whether a row is left out of training: CRC-32 of its decimal id leaves ``part`` when divided by ``parts``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part


def fit_corpus(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """The classifier for a folder of tables, fitted without the held-out third of its labels."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out(3, 1))
    return fit_on_labels(read_table(spark, tables_dir, "documents"), labels)


def corpus_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``."""
    scores = score(read_table(spark, tables_dir, "documents"), fit_corpus(spark, tables_dir))
    return scores.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
