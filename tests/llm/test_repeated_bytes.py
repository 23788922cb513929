"""Deleting repeated strings against a count of all windows, and maximal repeats against their definition."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from riskledger.llm import repeated_bytes
from riskledger.llm.repeated_bytes import delete_repeated_bytes
from riskledger.llm.suffix_arrays import maximal_repeats
from tests.llm.made_up import documents, odd_texts, sentence


def _expected(texts: list[str | None], size: int) -> list[tuple[int, list[tuple[int, int]], bytes]]:
    raws = [(t or "").encode() for t in texts]
    windows = Counter(r[i : i + size] for r in raws for i in range(len(r) - size + 1))
    found = []
    for raw in raws:
        gone = bytearray(len(raw))
        for i in range(len(raw) - size + 1):
            if windows[raw[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        edges = [i for i in range(len(raw) + 1) if (i and gone[i - 1]) != (i < len(raw) and gone[i])]
        found.append((len(raw), list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(raw, gone) if not g)))
    return found


def _texts() -> list[str | None]:
    """Made-up texts that share passages of many lengths, some of them many times."""
    rng = random.Random(11)
    passages = [sentence(rng, n) for n in (4, 8, 9, 10, 30, 200)]
    texts = [t[:3000] if t else t for t in odd_texts()]
    for _ in range(60):
        texts.append(" ".join(rng.choice([sentence(rng, 12), rng.choice(passages), rng.choice(passages)[rng.randint(0, 20) :]]) for _ in range(6)))
    return texts + [texts[-1], texts[-2][:-1], "ab" * 700, "ab" * 650, "c" * 1500, "é" * 90]


@pytest.mark.parametrize("size", [50, 200])
@pytest.mark.parametrize("name_bytes, frequent_from", [(1 << 22, 2000), (500, 2000), (1 << 22, 3)])
def test_deletes_what_a_count_of_all_windows_finds(spark, monkeypatch, size, name_bytes, frequent_from):
    """Also when a name has too much text for one suffix array, and when names are frequent."""
    monkeypatch.setattr(repeated_bytes, "_FREQUENT_FROM", frequent_from)
    texts = _texts()
    if name_bytes == 1 << 22:
        rows = delete_repeated_bytes(documents(spark, texts), size).collect()
        got = {r.doc_id: (r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in rows}
        assert len(rows) == len(texts) and got == dict(enumerate(_expected(texts, size)))
        return
    monkeypatch.setattr(repeated_bytes, "_NAME_BYTES", name_bytes)
    raws = sorted({(t or "").encode() for t in texts if t and len(t.encode()) >= size})
    comparison = repeated_bytes.Comparison(size)
    results = [f for i, raw in enumerate(raws) for f in comparison.add(1, raw, (i, 0, 0, len(raw) - size + 1))] + list(comparison.finish())
    assert results and all(name is not None for *_, name in results)
    times = Counter(name for *_, name in results)
    unique = {(place[0], at) for place, at, _, name in results if times[name] == 1}
    windows = Counter(r[i : i + size] for r in raws for i in range(len(r) - size + 1))
    assert unique == {(n, i) for n, r in enumerate(raws) for i in range(len(r) - size + 1) if windows[r[i : i + size]] == 1}


def test_rows_without_ids_or_with_one_id(spark):
    text = "x1 " * 100
    docs = spark.createDataFrame([(None, text, 1), (None, "short", 2), (7, text + "y", 3), (7, "z" * 150, 4)], "doc_id long, text string, start int")
    rows = {(r.doc_id, r.n_bytes): sum(s.end - s.begin for s in r.spans) for r in delete_repeated_bytes(docs).collect()}
    assert rows == {(None, 300): 300, (None, 5): 0, (7, 301): 300, (7, 150): 0}
    assert delete_repeated_bytes(documents(spark, [])).count() == 0


def test_maximal_repeats_are_all_strings_that_cannot_grow():
    rng = random.Random(2)
    for _ in range(40):
        pieces = ["".join(rng.choices("ab", k=rng.randint(1, 30))).encode() for _ in range(rng.randint(1, 5))]
        codes = np.frombuffer(b"".join(p + b"\xff" for p in pieces), np.uint8)
        room = np.concatenate([np.arange(len(p), -1, -1) for p in pieces])
        places: dict[bytes, list[int]] = {}
        for at, left in enumerate(room.tolist()):
            for n in range(3, left + 1):
                places.setdefault(codes[at : at + n].tobytes(), []).append(at)
        want = set()
        for text, found in places.items():
            before = {codes[p - 1] if p and codes[p - 1] != 0xFF else ("start", p) for p in found}
            after = {codes[p + len(text)] if codes[p + len(text)] != 0xFF else ("end", p) for p in found}
            if len(found) > 1 and len(before) > 1 and len(after) > 1:
                want.add((len(text), tuple(found)))
        got = [(r.length, tuple(sorted(r.places.tolist()))) for r in maximal_repeats(codes, room, 3)]
        assert len(got) == len(set(got)) and set(got) == want
