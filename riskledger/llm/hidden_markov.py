"""A hidden Markov language model over words, trained on a whole corpus.

Latent states emit word classes. Each frequent word is a class of its own; the others share classes by
their first and last bytes, and within a class a word has its smoothed share of the corpus counts. So
the tables of the chain have a fixed size, while the word counts grow with the corpus and stay distributed.
The classes of all texts are stored once; Baum-Welch steps over them add up expected counts over the partitions. The scaled forward recursion then gives the
exact likelihood of each whole text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.llm.rows import ascii_words, staged

STATES = 6
FREQUENT_WORDS = 50_000
SHARED_CLASSES = 4096
#: Documents on which the first steps run, before the steps over the whole corpus.
STARTING_DOCS, STARTING_STEPS = 400, 12
#: Steps over the whole corpus end when one raises the log likelihood by less than this share.
LEAST_RISE = 0.001
_END = b"\n"
#: Training cuts longer texts into parts of this many words; scoring never does. Parts after the first begin in the
#: states that the chain settles in, so only one in this many steps from word to word is left out.
_PART_WORDS = 400
_WORDS_AT_ONCE = 400_000
_SMOOTHING = 0.01
_DOC_KEY = b" "


def _tokens(text: str | None) -> list[bytes]:
    return [*ascii_words(text), _END]


@dataclass
class Vocabulary:
    """Word counts of the corpus: ``counts`` (``word``, ``n``) for all words, the frequent ones also in memory."""

    counts: DataFrame
    train_tokens: int
    distinct: int
    frequent: dict[bytes, tuple[int, int]]
    class_size: np.ndarray

    @property
    def classes(self) -> int:
        return len(self.frequent) + SHARED_CLASSES


def _shared_class(word: bytes) -> int:
    return crc32(word[:2] + b" " + word[-2:]) % SHARED_CLASSES


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all texts, with one end for each text; tasks add up their own words first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(_tokens(text.as_py()))
                if len(held) > 1_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], names=["word", "n"])
                    held = Counter()
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _level() -> Column:
    return F.floor(F.log2("n") * 16)


def _least_level(counts: DataFrame) -> int:
    """A level of counts at which there are enough frequent words, so that tasks send hardly any others."""
    words = 0
    for r in counts.groupBy(_level().alias("level")).count().orderBy(F.desc("level")).collect():
        words += r["count"]
        if words >= FREQUENT_WORDS:
            return r["level"]
    return 0


def learn_vocabulary(docs: DataFrame) -> Vocabulary:
    counts = staged(count_words(docs), "word-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    top = counts.where(_level() >= _least_level(counts)).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect()
    frequent = {bytes(r.word): (i, r.n) for i, r in enumerate(top)}
    known = docs.sparkSession.sparkContext.broadcast(set(frequent))

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(SHARED_CLASSES, np.int64)
        for batch in batches:
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if word not in known.value:
                    found[_shared_class(word)] += n + 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(SHARED_CLASSES)), pa.array(found)], names=["class", "size"])

    class_size = np.ones(SHARED_CLASSES, np.int64)  # one more for words that the corpus lacks
    for r in counts.mapInArrow(sizes, "class long, size long").groupBy("class").agg(F.sum("size").alias("size")).collect():
        class_size[r["class"]] += r["size"]
    return Vocabulary(counts, total.n, total.v, frequent, class_size)


@dataclass
class Chain:
    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray  # class by state

    @staticmethod
    def of_counts(start: np.ndarray, step: np.ndarray, emit: np.ndarray, prior: np.ndarray) -> Chain:
        """Probabilities from expected counts; unseen classes keep a share in proportion to the corpus."""
        emit = emit + _SMOOTHING * prior[:, None] * emit.sum(0) + 1e-9 * prior[:, None]
        start, step = start + _SMOOTHING, step + _SMOOTHING
        return Chain(start / start.sum(), step / step.sum(1, keepdims=True), emit / emit.sum(0))

    def settled(self) -> np.ndarray:
        """The share of each state far behind the beginning of a text."""
        return self.start @ np.linalg.matrix_power(self.step, 1024)


def _columns(sequences: list[np.ndarray]) -> list[np.ndarray]:
    """The words of many texts by their place, for texts sorted by falling length."""
    sizes = np.array([len(s) for s in sequences])
    starts, flat = np.cumsum(sizes) - sizes, np.concatenate(sequences)
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
    return [flat[starts[:n] + t] for t, n in enumerate(active)]


def log_likelihoods(chain: Chain, sequences: list[np.ndarray]) -> np.ndarray:
    """The natural logarithm of each class sequence's probability, by the scaled forward recursion."""
    order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
    found, state = np.zeros(len(sequences)), None
    for words in _columns([sequences[i] for i in order]):
        state = chain.emit[words] * (chain.start if state is None else state[: len(words)] @ chain.step)
        scale = state.sum(1)
        state /= scale[:, None]
        found[: len(words)] += np.log(scale)
    back = np.empty(len(sequences))
    back[order] = found
    return back


def expected_counts(chain: Chain, sequences: list[np.ndarray], classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, steps and emissions of the sequences under the chain (one Baum-Welch step's counts)."""
    return _counts_and_likelihood(chain, sequences, classes)[:3]


def _counts_and_likelihood(chain: Chain, sequences: list[np.ndarray], classes: int, begins: list[bool] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Expected counts and the log likelihood; ``begins`` tells which sequences begin a text (all by default)."""
    order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
    columns = _columns([sequences[i] for i in order])
    first = np.ones(len(order), bool) if begins is None else np.asarray(begins)[order]
    emitted = [chain.emit[words] for words in columns]
    forward, scales = [], []
    for here in emitted:
        state = here * (forward[-1][: len(here)] @ chain.step if forward else np.where(first[:, None], chain.start, chain.settled()))
        scales.append(state.sum(1, keepdims=True))
        forward.append(state / scales[-1])
    step, behind, shares = np.zeros_like(chain.step), np.ones_like(forward[-1]), []
    for t in range(len(columns) - 1, -1, -1):
        here = np.ones_like(forward[t])
        if t + 1 < len(columns):
            ahead = emitted[t + 1] * behind / scales[t + 1]
            step += forward[t][: len(ahead)].T @ ahead
            here[: len(ahead)] = ahead @ chain.step.T
        behind = here
        shares.append(forward[t] * behind)
    shares.reverse()
    flat, share = np.concatenate(columns), np.concatenate(shares)
    emit = np.stack([np.bincount(flat, share[:, k], classes) for k in range(share.shape[1])], 1)
    return shares[0][first].sum(0), step * chain.step, emit, float(sum(np.log(x).sum() for x in scales))


def _parts(classes: np.ndarray) -> list[tuple[np.ndarray, bool]]:
    """A text's parts, and whether each is the first."""
    return [(classes[i : i + _PART_WORDS], i == 0) for i in range(0, len(classes), _PART_WORDS)]


class _Classes:
    """Looks up the class of each word; frequent words have a class of their own."""

    def __init__(self, frequent: dict[bytes, tuple[int, int]]):
        self.own = {w: i for w, (i, _) in frequent.items()}

    def __call__(self, words: list[bytes]) -> np.ndarray:
        found = np.fromiter(map(self.own.get, words, repeat(-1)), np.int32, len(words))
        for i in np.flatnonzero(found < 0).tolist():
            found[i] = len(self.own) + _shared_class(words[i])
        return found


def word_classes(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``key``, a hash of each row's id and text, and ``classes``, the classes of its words as 32-bit integers."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.frequent)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = _Classes(shared.value)
        for batch in batches:
            found = [of(_tokens(text.as_py())).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["key", "classes"])

    return docs.select(F.xxhash64("doc_id", "text").alias("key"), "text").mapInArrow(look_up, "key long, classes binary")


def _starting_texts(texts: DataFrame) -> list[np.ndarray]:
    """The classes of a few whole texts, each text once, chosen by their hash."""
    keys = texts.select("key").distinct().orderBy("key").limit(STARTING_DOCS)
    rows = texts.join(F.broadcast(keys), "key", "left_semi").dropDuplicates(["key"]).collect()
    return [np.frombuffer(r.classes, np.int32) for r in sorted(rows, key=lambda r: r.key)]


def _starting_chain(vocabulary: Vocabulary, texts: list[np.ndarray], states: int, prior: np.ndarray) -> Chain:
    """A first chain from a few documents: states begin as longer documents that are least like those before them."""
    classes = vocabulary.classes
    texts = texts or [_Classes(vocabulary.frequent)([_END])]
    docs = sorted(texts, key=len, reverse=True)[: max(states, len(texts) // 2)]
    chosen: list[np.ndarray] = []
    nearest = np.full(len(docs), -np.inf)
    at = 0
    for _ in range(states):
        emit = 0.5 * np.bincount(docs[at], minlength=classes) / len(docs[at]) + 0.5 * prior
        chosen.append(emit)
        nearest = np.maximum(nearest, [np.log(emit[d] / prior[d]).mean() for d in docs])
        at = int(np.argmin(nearest))
    step = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    chain = Chain(np.full(states, 1 / states), step / step.sum(1, keepdims=True), np.stack(chosen, 1))
    parts, begins = zip(*(p for d in texts for p in _parts(d)))
    for _ in range(STARTING_STEPS):
        chain = Chain.of_counts(*_counts_and_likelihood(chain, parts, classes, begins)[:3], prior)
    return chain


def _corpus_step(texts: DataFrame, chain: Chain, prior: np.ndarray) -> tuple[Chain, float]:
    """The chain after one Baum-Welch step over the classes of all texts, and their log likelihood before it.

    Tasks sum their expected counts, Spark sums those of the tasks.
    """
    shared = texts.sparkSession.sparkContext.broadcast(chain)
    classes, states = chain.emit.shape
    names = ["row", *(f"s{k}" for k in range(states))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held, size = np.zeros((classes + states + 2, states)), [], 0

        def add() -> None:
            start, step, emit, likelihood = _counts_and_likelihood(shared.value, [p for p, _ in held], classes, [begins for _, begins in held])
            total[:classes] += emit
            total[classes:-2] += step
            total[-2] += start
            total[-1, 0] += likelihood

        for batch in batches:
            for text in batch.column(0):
                words = np.frombuffer(text.as_py(), np.int32)
                held += _parts(words)
                size += len(words)
                if size > _WORDS_AT_ONCE:
                    add()
                    held, size = [], 0
        if held:
            add()
        some = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(total[some, k]) for k in range(states))], names=names)

    counted = texts.select("classes").mapInArrow(count, ", ".join(["row long", *(f"{n} double" for n in names[1:])]))
    rows = counted.groupBy("row").agg(*(F.sum(n).alias(n) for n in names[1:])).toPandas()
    total = np.zeros((classes + states + 2, states))
    total[rows["row"].to_numpy()] = rows[names[1:]].to_numpy()
    return Chain.of_counts(total[-2], total[classes:-2], total[:classes], prior), float(total[-1, 0])


def train(docs: DataFrame, states: int = STATES, least_rise: float = LEAST_RISE) -> tuple[Vocabulary, Chain]:
    """Learn the word counts and the chain from all texts of ``docs``; null texts count as empty.

    A few documents only start the chain. Steps over all texts follow until their likelihood hardly rises.
    """
    docs = docs.select("doc_id", "text")
    vocabulary = learn_vocabulary(docs)
    first = len(vocabulary.frequent)
    prior = np.ones(vocabulary.classes)
    prior[:first] = [n + 1 for _, n in vocabulary.frequent.values()]
    prior[first:] = vocabulary.class_size
    prior /= prior.sum()
    texts = staged(word_classes(docs, vocabulary), "word-classes")
    chain = _starting_chain(vocabulary, _starting_texts(texts), states, prior)
    before = -np.inf
    while True:
        chain, likelihood = _corpus_step(texts, chain, prior)
        if likelihood - before <= least_rise * abs(likelihood):
            return vocabulary, chain
        before = likelihood


def score(docs: DataFrame, vocabulary: Vocabulary, chain: Chain) -> DataFrame:
    """Log10 probabilities of every whole text, its end included.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that the corpus has), ``train_tokens``, ``base_score``
    (word frequencies alone, one added to each count) and ``score`` (the chain's). Null and empty texts are
    an end alone. Rows are kept one for one. Counts of rare words are joined by a shuffle, as they have no bound.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary.frequent, vocabulary.class_size, chain))
    spread = vocabulary.train_tokens + vocabulary.distinct + 1

    def score_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, class_size, now = shared.value
        of, first, part, row = _Classes(frequent), len(frequent), TaskContext.get().partitionId() << 40, 0
        log_count = np.log10(np.array([n + 1 for _, n in frequent.values()], float)) if frequent else np.zeros(0)
        log_class = np.concatenate([np.zeros(first), np.log10(class_size)])

        def out(held: list[tuple]) -> pa.RecordBatch:
            chained = log_likelihoods(now, [c for _, c, _ in held]) / np.log(10)
            columns: list[list] = [[], [], [], [], [], [], []]
            for (doc_id, classes, rare), likelihood in zip(held, chained):
                nonlocal row
                own = classes[classes < first]
                tokens = [_DOC_KEY + str(part + row).encode(), *rare]
                more = len(rare)
                values = (tokens, [part + row] * (more + 1), [doc_id] * (more + 1), [0, *rare.values()], [len(classes)] + [0] * more, [float(log_count[own].sum())] + [0.0] * more, [float(likelihood - log_class[classes].sum())] + [0.0] * more)
                for column, value in zip(columns, values):
                    column += value
                row += 1
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["word", "row", "doc_id", "times", "n_tokens", "frequent_part", "chain_part"])

        types = [pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        held, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = _tokens(text.as_py())
                classes = of(words)
                held.append((doc_id, classes, Counter(w for w, c in zip(words, classes.tolist()) if c >= first)))
                size += len(words)
                if size > _WORDS_AT_ONCE:
                    yield out(held)
                    held, size = [], 0
        if held:
            yield out(held)

    schema = "word binary, row long, doc_id long, times long, n_tokens long, frequent_part double, chain_part double"
    words = docs.select("doc_id", "text").mapInArrow(score_tasks, schema)
    rare = vocabulary.counts.where(F.col("n") <= min((n for _, n in vocabulary.frequent.values()), default=0))
    rows = words.join(rare, "word", "left")
    log_count = F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1.0))
    sums = rows.groupBy("row", "doc_id").agg(F.sum("n_tokens").alias("n_tokens"), F.sum(F.when(F.col("n").isNull(), F.col("times")).otherwise(0)).alias("unknown"), log_count.alias("rare_part"), F.sum("frequent_part").alias("frequent_part"), F.sum("chain_part").alias("chain_part"))
    base = F.col("frequent_part") + F.col("rare_part") - F.col("n_tokens") * float(np.log10(spread))
    return sums.select("doc_id", "n_tokens", (F.col("n_tokens") - F.col("unknown")).alias("n_known"), F.lit(vocabulary.train_tokens).cast("long").alias("train_tokens"), base.alias("base_score"), (F.col("chain_part") + F.col("rare_part")).alias("score"))
