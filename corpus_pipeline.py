"""Prepares documents for language-model training: filter, deduplicate, pack.

Each stage takes the documents that the one before it kept and returns documents of the same columns; the
last returns where their tokens lie in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.llm import language, line_dedup, ngram_join, queries, toxicity
from riskledger.llm.rows import staged


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold, learned from the labelled ones among them."""
    labels = queries.table(spark, sf_dir, "labels")
    model = toxicity.train_toxicity_model(docs, labels.where(~queries.held_out(4)))
    scored = toxicity.score_toxicity(docs, model, "_toxicity")
    return scored.where(F.col("_toxicity") < queries.TOXIC_FROM).select(*docs.columns)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters in one of the languages that the labelled documents are written in."""
    model = language.train_language_model(docs)
    found = language.identify_language(docs, model, "_found")
    return found.where("_found.known").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those of which nothing is left go."""
    rows = line_dedup.delete_repeated_lines(docs).where((F.col("n_deleted") == 0) | (F.trim("text") != ""))
    return rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates, also where ids are null or repeat."""
    return ngram_join.first_of_groups(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of the remaining documents lies in training sequences."""
    return queries.packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written to the shared work folder and read again."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
