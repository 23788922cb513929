"""The corpus preparation as a whole, over a made-up folder of tables."""

from __future__ import annotations

import random

import corpus_pipeline
from riskledger.session import fresh_folder
from tests.llm.made_up import COLUMNS, odd_texts, sentence


def made_up_folder(spark) -> tuple[str, dict[str, list[int]]]:
    """Tables with known toxic, foreign, repeated and clean documents; all words are made up for the test."""
    rng = random.Random(12)
    rows, kinds = [], {"clean": [], "toxic": [], "copy": []}

    def add(kind: str | None, text: str | None, lang: str | None = "aa") -> None:
        if kind:
            kinds[kind].append(len(rows))
        rows.append((len(rows), text, lang, "made up", len(text or "")))

    for _ in range(300):
        add("clean", sentence(rng, 60))
    for _ in range(100):
        words = sentence(rng, 60).split()
        words[rng.randrange(60)] = "snurfling"
        add("toxic", " ".join(words))
    for i in range(20):
        add("copy", rows[i][1])
    for text in odd_texts():
        add(None, text, None)
    folder = fresh_folder(spark, "made-up-tables")
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i in kinds["toxic"])) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, kinds


def test_pipeline_keeps_clean_documents_and_drops_the_others(spark):
    folder, kinds = made_up_folder(spark)
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert len(packed & set(kinds["clean"])) > 0.97 * len(kinds["clean"])
    assert len(packed & set(kinds["toxic"])) < 0.05 * len(kinds["toxic"])
    assert not packed & set(kinds["copy"])


def test_stages_return_the_columns_of_documents(spark):
    folder, _ = made_up_folder(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).schema == docs.schema
        assert stage(spark, docs.where("false"), folder).count() == 0
