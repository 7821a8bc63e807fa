"""From raw documents to packed training sequences.

Each stage takes the documents that the one before left, and the folder of
tables from which classifiers are fitted. All but the last return documents
with their columns; the last returns where each piece of a document is packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inlet.llm import language, line_dedup, ngram_join, packing, toxicity
from inlet.llm.tables import matching, read_table, written

#: A language must have this mean probability over a text for the text to stay.
LANGUAGE_SCORE = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    scores = toxicity.score(docs, toxicity.fit_corpus(spark, sf_dir))
    rejected = written(scores.where(F.col("score") >= toxicity.THRESHOLD).select("doc_id"), "toxic")
    return matching(docs, rejected, "doc_id", "left_anti").select(docs.columns)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the classifier knows."""
    found = language.predict(docs, language.train_corpus(spark, sf_dir))
    unknown = (F.col("lang_pred") == language.UNDETERMINED) | (F.col("score") < LANGUAGE_SCORE)
    return matching(docs, written(found.where(unknown).select("doc_id"), "unknown_language"), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that occur earlier in the corpus."""
    cleaned = line_dedup.drop_repeated_lines(docs).select(docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    groups = ngram_join.near_duplicates(docs)
    rejected = written(groups.where("doc_id <> component_id").select("doc_id"), "near_duplicates")
    return matching(docs, rejected, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents' tokens in sequences of 1,024."""
    return packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


STAGES = [
    ("toxicity", drop_toxic),
    ("language identification", drop_unknown_languages),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), "stage_" + "_".join(name.lower().replace("-", " ").split()))
    return STAGES[-1][1](spark, docs, sf_dir)
