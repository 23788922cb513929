"""Toxicity scores from averaged subword embeddings under a linear softmax.

A word is the average of the embeddings of its character n-grams, and a document is as toxic as its three
most toxic words on average: a few abusive words are not diluted by a long clean text, and one odd word
doesn't condemn it. Misspelt and newly coined words share n-grams with known ones. Embeddings and
softmax weights are trained together.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORDS = re.compile(r"[^\W\d_]+")
_REMEMBERED_WORDS = 200_000
#: N-grams of the training words that are looked up together.
_GRAMS_AT_ONCE = 500_000
#: The most toxic words of a text that its score averages; shorter texts have fewer.
STRONGEST_WORDS = 3


def subwords(word: str, buckets: int) -> list[int]:
    """Hash buckets of the whole marked word and of its character n-grams of three to six letters."""
    marked = f"<{word}>"
    found = {marked} | {marked[i : i + n] for n in (3, 4, 5, 6) for i in range(len(marked) - n + 1)}
    return [crc32(g.encode()) % buckets for g in found]


def _words(text: str | None) -> list[str]:
    return _WORDS.findall((text or "").lower())


class ToxicityModel:
    """``slope`` holds each bucket's embedding times the difference of the two softmax columns."""

    def __init__(self, slope: np.ndarray, bias: float):
        self.slope, self.bias = slope, bias
        self.known: dict[str, float] = {}

    def _word(self, word: str) -> float:
        at = subwords(word, len(self.slope))
        return float(self.slope[at].sum()) / len(at)

    def score(self, text: str | None) -> float:
        """Probability of the toxic class for the most toxic words of the whole text."""
        words, known = _words(text), self.known
        if new := set(words).difference(known):
            if len(known) + len(new) > _REMEMBERED_WORDS:
                known.clear()
                new = set(words)
            for w in new:
                known[w] = self._word(w)
        logits = np.fromiter(map(known.__getitem__, words), np.float64, len(words)) if words else np.zeros(1)
        if len(logits) > STRONGEST_WORDS:
            logits = np.partition(logits, -STRONGEST_WORDS)[-STRONGEST_WORDS:]
        return float(1 / (1 + np.exp(-np.clip(logits.mean() + self.bias, -500, 500))))


def fit(texts: list[str] | pa.ChunkedArray, toxic: list[int], *, buckets: int = 1 << 17, dims: int = 8, epochs: int = 150, rate: float = 0.05, decay: float = 0.2, seed: int = 7) -> ToxicityModel:
    """Train embeddings and softmax jointly by full-batch Adam steps on the documents' labels.

    Early steps spread a document's label over all of its words, later ones put it ever more on those that
    the model finds most toxic, and the last fifth on the few that a score averages.
    """
    if len(set(toxic)) < 2:
        rate_toxic = min(max(float(np.mean(toxic)) if toxic else 0.0, 0.01), 0.99)
        return ToxicityModel(np.zeros(buckets, np.float32), float(np.log(rate_toxic / (1 - rate_toxic))))
    place: dict[str, int] = {}
    token_word, sizes = [], []
    for text in map(str, texts):
        words = _words(text) or [""]
        token_word.append(np.fromiter((place.setdefault(w, len(place)) for w in words), np.int32, len(words)))
        sizes.append(len(words))
    grams, ends = array("i"), array("i", [0])
    for word in place:
        grams.extend(subwords(word, buckets))
        ends.append(len(grams))
    gram_at, gram_count = np.frombuffer(grams, np.int32), np.diff(np.frombuffer(ends, np.int32))
    gram_end = np.cumsum(gram_count)
    # Words are gone through in blocks, which bounds the memory for their n-grams.
    edges = np.unique([0, *np.searchsorted(gram_end, np.arange(_GRAMS_AT_ONCE, gram_end[-1], _GRAMS_AT_ONCE)), len(place)])
    blocks = [(slice(a, b), gram_at[gram_end[a] - gram_count[a] : gram_end[b - 1]]) for a, b in zip(edges[:-1], edges[1:])]
    doc_start = np.cumsum(sizes) - sizes
    token_word = np.concatenate(token_word)
    token_doc = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    place_in_doc = np.arange(len(token_doc)) - doc_start[token_doc]
    y = np.asarray(toxic, float)

    rng = np.random.default_rng(seed)
    table, softmax, bias = rng.normal(0, 0.1, (buckets, dims)), rng.normal(0, 0.5, (dims, 2)), np.array([np.log(y.mean() / (1 - y.mean()))])
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (table, softmax, bias)]
    for step in range(1, epochs + 1):
        direction = softmax[:, 1] - softmax[:, 0]
        slope = table @ direction
        word = np.concatenate([np.add.reduceat(slope[at], np.cumsum(gram_count[w]) - gram_count[w]) for w, at in blocks]) / gram_count
        logits = word[token_word]
        if step <= 0.8 * epochs:
            sharp = 8.0 * max(0.0, step / epochs - 0.1)
            part = np.exp(np.clip(sharp * (logits - np.maximum.reduceat(logits, doc_start)[token_doc]), -50, 0))
        else:
            part = np.empty(len(logits))
            part[np.lexsort((-logits, token_doc))] = place_in_doc < STRONGEST_WORDS
        part /= np.add.reduceat(part, doc_start)[token_doc]
        z = np.add.reduceat(part * logits, doc_start) + bias[0]
        error = (1 / (1 + np.exp(-np.clip(z, -500, 500))) - y) / len(y)
        to_word = np.bincount(token_word, part * error[token_doc], len(place)) / gram_count
        to_bucket = sum(np.bincount(at, np.repeat(to_word[w], gram_count[w]), buckets) for w, at in blocks)
        to_direction = table.T @ to_bucket
        slopes = (np.outer(to_bucket, direction), np.stack([-to_direction, to_direction], 1), np.array([error.sum()]))
        for value, slope_of, (first, second) in zip((table, softmax, bias), slopes, moments):
            first += 0.1 * (slope_of - first)
            second += 0.01 * (slope_of**2 - second)
            if value is not bias:
                value *= 1 - rate * decay
            value -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel((table @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[0]))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, toxic_docs: int = 1500, clean_docs: int = 3000) -> ToxicityModel:
    """Fit on the whole texts of a bounded sample of labelled documents, taken in the order of a hash of their id.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1; null teaches nothing). Without both classes the
    model answers the share of toxic labels for every text.
    """
    order = F.xxhash64("doc_id"), "doc_id"

    def first(toxic: int, most: int) -> DataFrame:
        return labels.where((F.col("toxic") == toxic) & F.col("doc_id").isNotNull()).select("doc_id", "toxic").orderBy(*order).limit(most)

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(first(1, toxic_docs).union(first(0, clean_docs))), "doc_id")
    sample = rows.select("doc_id", "toxic", "text").distinct().orderBy(*order, "text", "toxic").select("text", "toxic").toArrow()
    return fit(sample["text"], sample["toxic"].to_pylist())


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with one more column: the probability that the whole text is toxic. Only ``text`` is read.

    Null texts and texts without a letter get the score of a text without evidence. A column of the same
    name is replaced; rows are neither moved nor merged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(map(shared.value.score, texts), dtype=float)
        # The worker goes on to other stages, which need the memory.
        shared.value.known.clear()

    return docs.withColumn(column, score("text"))
