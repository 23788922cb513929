"""Models and fingerprints: brute force where a result is exact, held-out accuracy where it is learned."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskledger.llm import fingerprint, hidden_markov, language, toxicity
from tests.llm.made_up import documents, odd_texts, sentence

#: Syllables of three made-up languages.
LANGUAGES = {"aa": "ka ta ma ra sa na ki ti mi", "bb": "oth eth ing and ure est ion", "cc": "schl eich zu über keit ung ä"}


def fewest_phrases(known: str, text: str) -> int:
    """Longest matches one after the other, found by searching."""
    count = at = 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at : at + size + 1] in known:
            size += 1
        count, at = count + 1, at + size
    return count


def test_phrases_equal_search():
    rng = random.Random(1)
    known = "".join(rng.choices("abc ", k=400))
    automaton = language.SuffixAutomaton(known)
    texts = ["".join(rng.choices("abc x", k=rng.randint(0, 40))) for _ in range(200)]
    chars, sizes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32), np.array([len(t) for t in texts])
    assert automaton.phrases(chars, sizes).tolist() == [fewest_phrases(known, t) for t in texts]


def test_languages_of_unseen_texts(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, 40, LANGUAGES[x]), x, None, 0) for i, x in enumerate(itertools.islice(itertools.cycle(LANGUAGES), 240))]
    docs = spark.createDataFrame(rows, documents(spark, [""]).schema)
    model = language.train_language_model(docs.where("doc_id < 120"))
    unseen = language.identify_language(docs.where("doc_id >= 120"), model).select("lang", "language.*").collect()
    assert np.mean([r.lang == r.lang_pred for r in unseen]) > 0.95 and all(0 <= r.score <= 1 for r in unseen)


def test_languages_never_learned_are_not_known(spark):
    rng = random.Random(13)
    rows = [(i, sentence(rng, 40, LANGUAGES[x]), x, None, 0) for i, x in enumerate(itertools.islice(itertools.cycle(LANGUAGES), 240))]
    docs = spark.createDataFrame([*rows, (240, "K.", "aa", None, 0)], documents(spark, [""]).schema)
    for left_out in LANGUAGES:
        model = language.train_language_model(docs.where(F.col("doc_id") < 120).where(F.col("lang") != left_out))
        unseen = language.identify_language(docs.where("doc_id >= 120"), model).select("doc_id", "lang", "language.known").collect()
        assert np.mean([r.known for r in unseen if r.lang != left_out]) > 0.97
        assert np.mean([r.known for r in unseen if r.lang == left_out and r.doc_id < 240]) < 0.05
        assert left_out == "aa" or unseen[-1].known


def test_odd_texts_have_a_language_or_none(spark):
    docs = documents(spark, odd_texts()).withColumn("language", F.lit("clash"))
    model = language.train_language_model(docs.withColumn("lang", F.lit("aa")))
    got = {r.doc_id: r.language for r in language.identify_language(docs, model).collect()}
    assert [got[i].lang_pred for i in range(4)] == ["und", "und", "und", "aa"] and got[0].score == 0
    untaught = language.train_language_model(docs.where("false"))
    assert {r.language.lang_pred for r in language.identify_language(docs, untaught).collect()} == {"und"}


def test_misspelt_abuse_scores_high(spark):
    """The words of abuse are made up for the test."""
    rng = random.Random(3)
    abuse, misspelt = ["grobnik", "snurfling", "vexwort"], ["grobbnik", "snurflingg", "vexworts"]
    texts, labels = [], []
    for i in range(1600):
        words = sentence(rng, rng.randint(5, 80)).split()
        if i % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(abuse if i < 1200 else misspelt)
        texts.append(" ".join(words))
        labels.append((i, int(i % 4 == 0)))
    docs, marked = documents(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(docs, marked.where("doc_id < 1200"))
    got = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    unseen = range(1200, 1600)
    assert np.mean([got[i] >= 0.3 for i in unseen if i % 4 == 0]) > 0.9
    assert np.mean([got[i] >= 0.3 for i in unseen if i % 4]) < 0.1


def test_toxicity_of_odd_texts_and_without_labels(spark):
    docs = documents(spark, odd_texts()).withColumn("toxicity", F.lit("clash"))
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, none)).collect()
    assert len(rows) == len(odd_texts()) and all(0 <= r.toxicity <= 1 for r in rows)


def test_edited_texts_and_equal_fingerprints(spark):
    texts = odd_texts()
    plain = [t or "" for t in texts]
    for ranges in (1, 5):
        got = {r.doc_id: r for r in fingerprint.fingerprint_edits(documents(spark, texts), ranges).collect()}
        for i, text in enumerate(plain):
            following, half = plain[i - 1], len(text) // 2
            edited = text[: len(text) - half] + following[:half]
            assert (got[i].n_chars, got[i].edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
            assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
        assert got[4].fingerprint == got[5].fingerprint and got[7].fingerprint == got[8].fingerprint and got[5].near_next == 1
    assert fingerprint.fingerprint_edits(documents(spark, texts).where("false")).count() == 0


def test_shared_passages_are_alike_wherever_they_stand():
    rng = random.Random(4)
    passage = sentence(rng, 2000)
    alone, moved, other = fingerprint.fingerprints([passage, sentence(rng, 37) + passage + sentence(rng, 51), sentence(rng, 2000)])
    assert fingerprint.likeness(alone, moved) > 0.8 and fingerprint.likeness(alone, other) < 0.1


def test_likelihood_equals_the_sum_over_all_paths():
    rng = np.random.default_rng(5)
    chance = lambda *shape: (x := rng.random(shape)) / x.sum(-1, keepdims=True)
    chain = hidden_markov.Chain(chance(3), chance(3, 3), chance(3, 4).T)
    texts = [np.array(x) for x in ([0], [1, 2, 3], [3, 3, 0, 1, 2])]
    want = []
    for words in texts:
        total = 0.0
        for path in itertools.product(range(3), repeat=len(words)):
            steps = math.prod(chain.step[a, b] for a, b in itertools.pairwise(path))
            total += chain.start[path[0]] * steps * math.prod(chain.emit[w, s] for w, s in zip(words, path))
        want.append(math.log(total))
    assert np.allclose(hidden_markov.log_likelihoods(chain, texts), want)


def test_training_steps_raise_the_likelihood():
    rng = np.random.default_rng(6)
    texts = [np.concatenate([rng.integers(0, 5, 10), rng.integers(5, 10, 10)]) for _ in range(30)]
    prior = np.full(10, 0.1)
    chain = hidden_markov.Chain.of_counts(np.array([2.0, 1.0]), np.eye(2) + 1, rng.random((10, 2)), prior)
    likelihoods = []
    for _ in range(8):
        likelihoods.append(hidden_markov.log_likelihoods(chain, texts).sum())
        chain = hidden_markov.Chain.of_counts(*hidden_markov.expected_counts(chain, texts, 10), prior)
    assert likelihoods[-1] > likelihoods[0] + 50 and all(b > a - 1 for a, b in itertools.pairwise(likelihoods))


def test_texts_outside_the_starting_sample_shape_the_chain(spark, monkeypatch):
    """Further steps over all texts hardly raise their likelihood, though the chain starts from two of them."""
    monkeypatch.setattr(hidden_markov, "STARTING_DOCS", 2)
    rng = random.Random(15)
    docs = documents(spark, [sentence(rng, 40, LANGUAGES[x]) for x in LANGUAGES for _ in range(30)])
    likelihood = lambda least_rise: hidden_markov.score(docs, *hidden_markov.train(docs, least_rise=least_rise)).agg(F.sum("score")).first()[0]
    one_step, trained, longer = likelihood(math.inf), likelihood(hidden_markov.LEAST_RISE), likelihood(hidden_markov.LEAST_RISE / 10)
    assert trained > one_step and longer - trained < 0.02 * abs(trained)


@pytest.mark.parametrize("frequent_words", [4, 50_000])
def test_word_scores_equal_plain_counts(spark, monkeypatch, frequent_words):
    """Also where most words are rare and have their counts joined."""
    monkeypatch.setattr(hidden_markov, "FREQUENT_WORDS", frequent_words)
    rng = random.Random(7)
    texts = [*odd_texts(), *(sentence(rng, 30, LANGUAGES["aa"]) for _ in range(40)), "never seen before"]
    docs = documents(spark, texts).withColumn("word", F.lit("clash"))
    tokens = [[*hidden_markov.ascii_words(t), b"\n"] for t in texts]
    counts = Counter(w for t in tokens[:-1] for w in t)
    total, distinct = sum(counts.values()), len(counts)
    vocabulary, chain = hidden_markov.train(docs.where(F.col("doc_id") < len(texts) - 1))
    rows = hidden_markov.score(docs, vocabulary, chain).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_language_model_without_documents(spark):
    none = documents(spark, [""]).where("false")
    vocabulary, chain = hidden_markov.train(none)
    assert hidden_markov.score(none, vocabulary, chain).count() == 0
    row = hidden_markov.score(documents(spark, ["some words"]), vocabulary, chain).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and math.isfinite(row.score)


def test_number_signs_are_no_letters_and_late_words_are_learned(spark):
    """A word that only stands far behind the beginning of long labelled texts still tells languages and toxicity."""
    rng = random.Random(31)
    start = {lang: [sentence(rng, 8000, "ba be bi bo du") for _ in range(3)] for lang in ("aa", "bb")}
    ends = {"aa": " ".join(["qwxyz"] * 4000), "bb": " ".join(["vjkpf"] * 4000)}
    rows = [(i * 2 + n, f"{t} {ends[lang]}", lang) for n, lang in enumerate(start) for i, t in enumerate(start[lang])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language_model(docs)
    asked = ["½", "² ¾ 12", "qwxyz qwxyz qwxyz", "vjkpf vjkpf vjkpf"]
    assert [p[0] for p in model.predict(asked)] == ["und", "und", "aa", "bb"]
    labels = spark.createDataFrame([(r[0], int(r[2] == "bb")) for r in rows], "doc_id long, toxic int")
    toxic = toxicity.train_toxicity_model(docs, labels)
    assert toxic.score("vjkpf vjkpf vjkpf") > 0.5 > toxic.score("qwxyz qwxyz qwxyz")
