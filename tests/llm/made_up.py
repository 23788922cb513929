"""Small made-up documents for the tests, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


def sentence(rng: random.Random, words: int, syllables: str = "ba be bi bo du da ko ki la lo ma mi no nu") -> str:
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))


def documents(spark: SparkSession, texts: list[str | None], first: int = 0) -> DataFrame:
    """One row for each text, with ids that rise from ``first``."""
    return spark.createDataFrame([(first + i, t, None, "made up", len(t or "")) for i, t in enumerate(texts)], COLUMNS)


def odd_texts() -> list[str | None]:
    """Null, empty, blank, repeated, very long and unusual texts."""
    rng = random.Random(3)
    long = sentence(rng, 30_000)
    return [None, "", " \n\t ", "a", "same words here", "same words here", "x" * 50_000, long, long, "é́ \x1c \x85 　 日本語\U0001f600", "<|endoftext|> a<|endoftext|>", "I'll  don't\r\n\r\n  1234 !!!", "\x00\x01 \x0b\x0c"]
