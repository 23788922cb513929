"""Near-duplicate texts, vectors and passages against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskledger.llm import line_dedup, near_vectors, ngram_join
from riskledger.llm.components import connected_components
from tests.llm.made_up import documents, odd_texts, sentence


def smallest_reachable(nodes: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    found = {n: n for n in nodes}
    while True:
        before = dict(found)
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
        if found == before:
            return found


def word_sets(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(100, 160)]
    links = [*chain, *((7, i) for i in range(8, 40)), (50, 51), (51, 52), (52, 50), (60, 60), (70, None)]
    rng.shuffle(links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if b is not None and a != b]
    assert got == smallest_reachable(sorted({n for p in real for n in p}), real)


@pytest.mark.parametrize("common_share", [0.0, 1.0])
def test_similar_texts_equal_brute_force(spark, common_share, monkeypatch):
    """Also with tiles cut into blocks, and with every or no shingle taken as common."""
    monkeypatch.setattr(ngram_join, "_TILE_ROWS", 7)
    rng = random.Random(11)
    texts = odd_texts()
    shared = sentence(rng, 30)
    for _ in range(12):
        words = sentence(rng, rng.choice([3, 5, 20, 60, 200])).split()
        texts.append(" ".join(words))
        for _ in range(6):  # copies that drift away step by step, so chains of links arise
            words[rng.randrange(len(words))] = sentence(rng, 1)
            if rng.random() < 0.4:
                words += sentence(rng, max(1, len(words) // 9)).split()
            texts.append(" ".join(words))
            texts.append(f"{shared} {' '.join(words)}".upper())
    sets = [word_sets(t) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    want = smallest_reachable(list(range(len(texts))), links)
    rows = ngram_join.similar_groups(documents(spark, texts), common_share).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), want[i]) for i, s in enumerate(sets)}


def test_one_row_of_each_group_stays_with_null_and_repeated_ids(spark):
    rng = random.Random(14)
    a, b, c, d = (sentence(rng, 60) for _ in range(4))
    near = lambda text: f"{text} more"
    rows = [(None, a), (None, near(a)), (1, b), (1, b), (1, near(b)), (2, c), (1, near(c)), (2, d), (None, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.text) for r in ngram_join.first_of_groups(docs).collect()]
    assert len(got) == len(set(got)) == 6 and {(1, near(c)), (2, d), (None, None), (3, "")} <= set(got)
    assert len({(None, a), (None, near(a))} & set(got)) == len({(1, b), (1, near(b))} & set(got)) == 1


def test_bitmaps_never_understate_the_overlap():
    rng = np.random.default_rng(2)
    for _ in range(200):
        pool = rng.integers(0, 1 << 63, 400, dtype=np.uint64)
        a, b = (np.unique(rng.choice(pool, rng.integers(1, 300))) for _ in range(2))
        common = len(np.intersect1d(a, b))
        assert ngram_join.overlap_bound(ngram_join.bitmap(a), len(a), ngram_join.bitmap(b), len(b)) >= common


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors: list[list[float | None] | None] = []
    for _ in range(25):
        middle = rng.normal(size=12)
        vectors += [(middle + rng.normal(size=12) * rng.choice([0.05, 0.15, 0.3])).tolist() for _ in range(8)]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[1]], None, [], [0.0] * 12, [None] + [1.0] * 11, [float("nan")] + [1.0] * 11, [float("inf")] * 12, [1e300] * 12, [1e-300] * 12]
    fine = {i for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and np.any(v)}
    unit = {i: np.array(vectors[i]) / np.abs(vectors[i]).max() for i in fine}
    unit = {i: v / np.sqrt(v @ v) for i, v in unit.items()}
    links = [(i, j) for i in fine for j in fine if j < i and unit[i] @ unit[j] >= 0.9]
    want = smallest_reachable(list(range(len(vectors))), links)
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    rows = near_vectors.near_duplicates(table, block_rows=32).collect()
    assert len(rows) == len(vectors)
    for r in rows:
        assert (r.n_links, r.component_id, r.kept) == (sum(r.vec_id in p for p in links), want[r.vec_id], want[r.vec_id] == r.vec_id)


def test_patience_diff_fixes_unique_lines_first():
    assert line_dedup.patience_diff([1, 2, 3, 4], [9, 1, 2, 8, 4]) == [(0, 1), (1, 2), (3, 4)]
    assert [j for _, j in line_dedup.patience_diff([1, 1, 5, 1], [1, 5, 1, 1])] == [0, 1, 3]
    assert line_dedup.patience_diff([], [1]) == []


def test_patience_diff_aligns_equal_lines_in_rising_order():
    rng = random.Random(15)
    for _ in range(300):
        a, b = ([rng.randrange(rng.choice([2, 5, 40])) for _ in range(rng.randrange(30))] for _ in range(2))
        pairs = line_dedup.patience_diff(a, b)
        assert all(a[i] == b[j] for i, j in pairs) and bool(pairs) == bool(set(a) & set(b))
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))


def test_texts_of_two_repeated_lines_are_aligned_by_occurrence():
    pairs = line_dedup.patience_diff([0, 1] * 20_000 + [2], [3] + [1, 0] * 20_000)
    assert len(pairs) == 20_000


def test_shared_words_hold_all_common_runs():
    """All that brute force finds is shared; further words lie in lines or between passages that are aligned."""
    rng = random.Random(16)
    for _ in range(60):
        pool = [sentence(rng, rng.randint(3, 25)) + rng.choice([".", "", "\n"]) for _ in range(8)]
        a, b = (" ".join(rng.choices(pool, k=6) + [sentence(rng, 5)]) for _ in range(2))
        first, later = a.split(), b.split()
        runs = {tuple(first[i : i + 10]) for i in range(len(first) - 9)}
        want = {i + k for i in range(len(later) - 9) if tuple(later[i : i + 10]) in runs for k in range(10)}
        got = set(np.flatnonzero(line_dedup.shared_words(line_dedup.Words.of(a), line_dedup.Words.of(b), 10)).tolist())
        assert want <= got and all(later[i] in first for i in got)


def test_copies_with_changed_words_leave_only_those(spark):
    """No run of ten words holds the words between the changes; only their alignment shows that they are copied."""
    rng = random.Random(17)
    left, right, own = sentence(rng, 30), sentence(rng, 30), sentence(rng, 12)
    between = [sentence(rng, 6, "fa fe fi fo fu") for _ in range(3)]
    texts = [f"{left} one {between[0]} two {between[1]} three {between[2]} {right}", f"{own} {left} FIRST {between[0]} SECOND {between[1]} THIRD {between[2]} {right}"]
    got = {r.doc_id: r.text for r in line_dedup.delete_repeated_lines(documents(spark, texts)).collect()}
    assert got == {0: texts[0], 1: f"{own} FIRST SECOND THIRD"}


def test_short_phrases_between_shared_passages_stay_in_other_text(spark):
    """Two documents with the same head and foot keep their own bodies, common phrases included."""
    rng = random.Random(18)
    head, foot, phrase = sentence(rng, 30), sentence(rng, 30), sentence(rng, 6)
    bodies = [f"{sentence(rng, 40, s)} {phrase} {sentence(rng, 40, s)}" for s in ("fa fe fi fo fu", "ra re ri ro ru")]
    got = {r.doc_id: r.text for r in line_dedup.delete_repeated_lines(documents(spark, [f"{head} {b} {foot}" for b in bodies])).collect()}
    assert got == {0: f"{head} {bodies[0]} {foot}", 1: bodies[1]}


def test_repeated_passages_stay_only_in_the_first_document(spark):
    rng = random.Random(8)
    passage = "\n".join(sentence(rng, 15) for _ in range(4))
    own = ["\n".join(sentence(rng, 12) for _ in range(3)) for _ in range(6)]
    texts = [own[0], f"{own[1]}\n{passage}\n{own[2]}", f"{own[3]}\n{passage}\n{own[4]}", passage, own[5], f"{own[5]}"]
    got = {r.doc_id: r.text for r in line_dedup.delete_repeated_lines(documents(spark, texts)).collect()}
    assert got[0] == own[0] and got[1] == texts[1] and got[4] == own[5]
    assert got[2] == f"{own[3]}\n{own[4]}" and got[3] == "" and got[5] == ""


def test_passages_inside_a_paragraph_are_found(spark):
    rng = random.Random(9)
    shared = ". ".join(sentence(rng, 20) for _ in range(3)) + "."
    texts = [f"{sentence(rng, 9)}. {shared} {sentence(rng, 9)}.", f"{sentence(rng, 9)}. {shared} {sentence(rng, 9)}."]
    got = {r.doc_id: r.text for r in line_dedup.delete_repeated_lines(documents(spark, texts)).collect()}
    assert got[0] == texts[0] and shared not in got[1] and got[1] == texts[1].replace(f"{shared} ", "")


def test_passages_that_begin_and_end_inside_sentences_are_found(spark):
    """Also with a changed word in their middle, and where the parts stand in another order."""
    rng = random.Random(10)
    left, right = sentence(rng, 30), sentence(rng, 30)
    own = [sentence(rng, 12) for _ in range(8)]
    texts = [f"{own[0]} {left} {right} {own[1]}", f"{own[2]} {left} changed {right}\n{own[3]}", f"{own[4]} {right} {own[5]} {left} {own[6]}", own[7]]
    got = {r.doc_id: (r.text, r.n_lines, r.n_deleted) for r in line_dedup.delete_repeated_lines(documents(spark, texts)).collect()}
    assert got == {0: (texts[0], 1, 0), 1: (f"{own[2]} changed\n{own[3]}", 2, 1), 2: (f"{own[4]} {own[5]} {own[6]}", 1, 1), 3: (own[7], 1, 0)}


def test_duplicates_with_odd_rows(spark):
    texts = odd_texts()
    docs = documents(spark, texts).withColumn("n_lines", F.lit("clash")).withColumn("line", F.lit(1)).withColumn("size", F.lit(2))
    docs = docs.union(docs.limit(3)).union(docs.where("doc_id = 5").withColumn("doc_id", F.lit(None).cast("long")))
    rows = line_dedup.delete_repeated_lines(docs)
    assert rows.count() == docs.count() and rows.columns == [*(c for c in docs.columns if c != "n_lines"), "n_lines", "n_deleted"]
    assert ngram_join.similar_groups(docs).count() == docs.count()
    none = docs.where("false")
    assert line_dedup.delete_repeated_lines(none).count() == ngram_join.similar_groups(none).count() == 0
    no_vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert near_vectors.near_duplicates(no_vectors).count() == 0
