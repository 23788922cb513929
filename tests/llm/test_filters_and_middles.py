"""The filter audit and fill-in-the-middle texts against plain Python, odd rows included."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import permutations

from riskledger.llm.fill_middle import LineIndex, fill_in_middle, restored_text
from riskledger.llm.filter_audit import FILTERS, audit_filters, order_steps
from tests.llm.made_up import documents, odd_texts, sentence

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _lines(text: str) -> list[str]:
    return re.findall(r"[^\n]*\n|[^\n]+", text)


def test_line_ends_agree_with_cutting_at_line_breaks():
    rng = random.Random(5)
    for size in (0, 1, 5, 300):
        for last in ("", "\n", "é"):
            text = "".join(rng.choice(["a", "é", "日", "\U0001f600", "\r", "\x85", "\n"]) for _ in range(size)) + last
            index, lines = LineIndex(text, block_bytes=8), _lines(text)
            assert index.lines == len(lines)
            for n in range(len(lines) + 1):
                before = "".join(lines[:n])
                assert index.end_of(n) == (len(before.encode()), len(before))


def _moved(text: str, doc_id: int) -> tuple:
    lines, digest = _lines(text), sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_moved_middles_match_plain_python_and_can_be_undone(spark):
    rng = random.Random(8)
    lined = ["\n".join(sentence(rng, rng.randint(0, 9)) for _ in range(rng.randint(1, 400))) for _ in range(30)]
    texts = [*odd_texts(), *lined, "has <S> in it\nand more", "<", "\n", "\n\n"]
    rows = fill_in_middle(documents(spark, texts)).withColumn("restored", restored_text()).collect()
    assert len(rows) == len(texts) and {"psm", "spm", "plain"} == {r.form for r in rows}
    for r in rows:
        assert tuple(r)[1:6] == _moved(texts[r.doc_id] or "", r.doc_id)
        assert r.restored == (texts[r.doc_id] or "")


def test_no_rows_and_no_ids(spark):
    assert fill_in_middle(documents(spark, [])).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(documents(spark, []), labels).count() == 0
    unnamed = spark.createDataFrame([(None, "a\nb", None), (None, "a\nb", None)], "doc_id long, text string, source string")
    assert len({r.output for r in fill_in_middle(unnamed).collect()}) == 1
    assert {r.removed for r in audit_filters(unnamed, labels).where("filter_order like 'E%' and step = 1").collect()} == {0}


def test_each_order_is_walked_once():
    for n in range(1, 5):
        steps = order_steps({0: (1, 0, 0)}, FILTERS[:n])
        assert sorted({s[0] for s in steps}) == sorted("".join(p) for p in permutations(FILTERS[:n]))
        assert len(steps) == len(set(steps)) == n * len({s[0] for s in steps})


def _failures(texts: list[str | None]) -> list[set[str]]:
    found = []
    for i, text in enumerate(texts):
        text = text or ""
        words = _WORD.findall(text)
        tests = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": text in [t or "" for t in texts[:i]],
        }
        found.append({f for f, failed in tests.items() if failed})
    return found


def test_audit_matches_running_the_filters_in_every_order(spark):
    rng = random.Random(4)
    texts = odd_texts() + [None]
    for _ in range(80):
        text = sentence(rng, rng.choice([30, 250]), rng.choice(["ba be", "ba be bi bo du da ko ki la lo ma mi"]))
        texts.append(rng.choice([text, text.upper(), text + " 5 %", rng.choice(texts)]))
    sources = [rng.choice(["web", "web", "books", None]) for _ in texts]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, len(texts), 2)}
    docs = spark.createDataFrame([(i, t, s, "clash") for i, (t, s) in enumerate(zip(texts, sources))], "doc_id long, text string, source string, mask string")
    table = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in audit_filters(docs, table).collect()}
    failures, want = _failures(texts), {}
    for part in {s or "" for s in sources}:
        rows = [i for i, s in enumerate(sources) if (s or "") == part]
        shares = dict.fromkeys(FILTERS, 0)
        for order in permutations(FILTERS):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in failures[i]]
                shares[f] += len(gone)
                left = [i for i in left if f not in failures[i]]
                failing = [i for i in rows if f in failures[i]]
                lost = [sum(labels.get(i, (0, 0))[k] == 1 for i in gone) for k in (0, 1)]
                want[part, "".join(order), step] = (len(left), len(gone), len(failing) - len(gone), sum(failures[i] == {f} for i in rows), *lost, f)
        for key in [k for k in want if k[0] == part]:
            want[key] = (*want[key][:-1], shares[want[key][-1]])
    assert got == want
