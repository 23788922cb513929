"""Removing passages that repeat across documents, by aligning documents line by line and word by word.

Short runs of words lead from each later document to the first one that has them, so a passage in a million
documents gives a million pairs, not their square. They stand where a line begins or are chosen by their
content, so a passage shows the same ones wherever it starts. The two documents of a pair are aligned by patience
diff: lines that stand once in both, in the same order, are fixed points, and the gaps between them are
aligned the same way. Passages inside the lines left over are found by their runs of words, and between two shared
passages the words are aligned like lines, so a copy with changed words leaves only those. What is shared is
deleted from the later document. A line ends at a line break or after a sentence.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.llm.rows import map_rows, span_names, staged

#: Words that a common passage needs to be deleted.
BLOCK_WORDS = 10
_BLANK = np.isin(np.arange(256), [*b" \t\r\n"])
_SENTENCE_END = np.isin(np.arange(256), [*b".!?"])
_BYTE_NAMES = np.random.default_rng(20240303).integers(1, 1 << 63, 256, dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """A text's words: where each begins and ends in its UTF-8 form, and its name; and the lines they form."""

    starts: np.ndarray
    ends: np.ndarray
    names: np.ndarray
    #: The first word of each line, and the number of words at the end.
    line_at: np.ndarray
    lines: np.ndarray

    @staticmethod
    def of(text: str) -> Words:
        codes = np.frombuffer(text.encode() + b" ", np.uint8)
        edges = np.flatnonzero(np.diff(_BLANK[codes], prepend=True))
        starts, ends = edges[::2], edges[1::2]
        symbols = _BYTE_NAMES[codes]
        line_at = np.searchsorted(starts, [0, *_line_ends(codes[:-1]), len(codes)])
        first, behind = line_at[:-1], line_at[1:]
        lines, some = np.zeros(len(first), np.uint64), behind > first
        lines[some] = _mix(span_names(symbols, starts[first[some]], ends[behind[some] - 1]))
        return Words(starts, ends, _mix(span_names(symbols, starts, ends)), line_at, lines)

    def runs(self, size: int) -> np.ndarray:
        """The names of all runs of ``size`` words, by the word they begin with."""
        n = max(0, len(self.names) - size + 1)
        found = np.zeros(n, np.uint64)
        for i in range(size):
            found = found * np.uint64(0x9E3779B97F4A7C15) + self.names[i : i + n]
        return _mix(found)


def _line_ends(codes: np.ndarray) -> np.ndarray:
    """Places behind a line break, and behind a space that follows the end of a sentence."""
    after_sentence = np.concatenate([[False], _SENTENCE_END[codes[:-1]]])[: len(codes)] & (codes == ord(" "))
    return np.flatnonzero((codes == ord("\n")) | after_sentence) + 1


def anchors(words: Words, size: int) -> np.ndarray:
    """Names of the runs of ``size`` words that begin a line or have the smallest name among ``size`` neighbouring ones.

    So two texts that share ``2 * size - 1`` words in a row share an anchor among them, and the runs chosen by name
    leave no word between them.
    """
    runs = words.runs(size)
    if not len(runs):
        return runs
    n = max(1, len(runs) - size + 1)
    least = np.min([runs[i : i + n] for i in range(min(size, len(runs) - n + 1))], 0)
    return np.unique(np.concatenate([runs[words.line_at[words.line_at < len(runs)]], least]))


def _rising(points: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of the points, sorted by their first place, that also rises in the second."""
    tops: list[int] = []
    ends: list[int] = []
    back = [-1] * len(points)
    for i, (_, b) in enumerate(points):
        at = bisect_left(tops, b)
        back[i] = ends[at - 1] if at else -1
        tops[at : at + 1], ends[at : at + 1] = [b], [i]
    found, i = [], ends[-1] if ends else -1
    while i >= 0:
        found.append(points[i])
        i = back[i]
    return found[::-1]


def _numbered(lines: list[int]) -> list[tuple[int, int]]:
    """Each line with how often it came before, which tells repeated lines apart."""
    seen: dict[int, count] = {}
    return [(x, next(seen.setdefault(x, count()))) for x in lines]


def patience_diff(first: list[int], later: list[int]) -> list[tuple[int, int]]:
    """Places in ``first`` and ``later`` of equal lines that are aligned, rising in both.

    In a gap where every common line is repeated, its first occurrences are aligned with each other, then its second ones.
    """
    aligned, gaps = [], [(0, len(first), 0, len(later))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and first[a] == later[b]:
            aligned.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and first[a_end - 1] == later[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            aligned.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        in_first, in_later = Counter(first[a:a_end]), Counter(later[b:b_end])
        place = {x: i for i, x in enumerate(later[b:b_end], b) if in_later[x] == 1}
        points = _rising([(i, place[x]) for i, x in enumerate(first[a:a_end], a) if in_first[x] == 1 and x in place])
        if points:
            aligned += points
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip([(a - 1, b - 1), *points], [*points, (a_end, b_end)])]
        elif in_first.keys() & in_later.keys():
            place = {x: i for i, x in enumerate(_numbered(later[b:b_end]), b)}
            aligned += _rising([(i, place[x]) for i, x in enumerate(_numbered(first[a:a_end]), a) if x in place])
    return sorted(aligned)


def common_blocks(first: list[int], later: list[int], words: list[int], least_words: int) -> list[tuple[int, int]]:
    """The aligned places that lie in blocks of neighbouring lines of ``later`` with enough words."""
    found, block = [], []
    for pair in [*patience_diff(first, later), None]:
        if block and (pair is None or pair[1] != block[-1][1] + 1):
            if sum(words[j] for _, j in block) >= least_words:
                found += block
            block = []
        block.append(pair)
    return found


def shared_words(first: Words, later: Words, least_words: int) -> np.ndarray:
    """For each word of ``later``, whether it lies in a passage of enough words that ``first`` has, too.

    Between two such passages, fewer than ``least_words`` changed words don't save the words around them.
    """
    partner, sizes = np.full(len(later.names), -1), np.diff(later.line_at)
    for i, j in common_blocks(first.lines.tolist(), later.lines.tolist(), sizes.tolist(), least_words):
        partner[later.line_at[j] : later.line_at[j + 1]] = np.arange(first.line_at[i], first.line_at[i + 1])
    runs, wanted = first.runs(least_words), later.runs(least_words)
    if len(runs) and (partner < 0).any():
        order = np.argsort(runs, kind="stable")
        found = order[np.minimum(np.searchsorted(runs, wanted, sorter=order), len(runs) - 1)]
        begins = np.flatnonzero(runs[found] == wanted)
        for i in range(least_words):
            free = partner[begins + i] < 0
            partner[begins[free] + i] = found[begins[free]] + i
    shared = partner >= 0
    # A longer gap has more changes or a run of its own.
    longest = least_words * least_words
    for begin, end in _spans(~shared).reshape(-1, 2).tolist():
        if 0 < begin and end < len(shared) and end - begin < longest:
            a, a_end = partner[begin - 1] + 1, partner[end]
            if a < a_end < a + longest:
                aligned = patience_diff(first.names[a:a_end].tolist(), later.names[begin:end].tolist())
                if max(a_end - a, end - begin) - len(aligned) < least_words:
                    shared[[begin + j for _, j in aligned]] = True
    return shared


def _spans(marked: np.ndarray) -> np.ndarray:
    """Where each run of marked places begins and ends, one after the other."""
    return np.flatnonzero(np.diff(marked, prepend=False, append=False))


def without_words(text: str, spans: list[int]) -> tuple[str, int]:
    """The text without the words in the spans, and the number of lines that lose some.

    A passage that begins a line goes with the white space behind it, another one with that before it.
    """
    raw, words = text.encode(), Words.of(text)
    marked = np.zeros(len(words.names), bool)
    for begin, end in zip(spans[::2], spans[1::2]):
        marked[begin:end] = True
    lines = np.array([0, *_line_ends(np.frombuffer(raw, np.uint8)), len(raw)])
    kept, at, touched = [], 0, np.zeros(len(lines) - 1, bool)
    for begin, end in _spans(marked).reshape(-1, 2).tolist():
        if begin == 0 or b"\n" in raw[words.ends[begin - 1] : words.starts[begin]]:
            cut, then = words.starts[begin] if begin else 0, words.starts[end] if end < len(marked) else len(raw)
        else:
            cut, then = words.ends[begin - 1], words.ends[end - 1]
        kept.append(raw[at:cut])
        at = then
        touched |= (lines[:-1] < words.ends[end - 1]) & (lines[1:] > words.starts[begin])
    return b"".join([*kept, raw[at:]]).decode(), int(touched.sum())


def delete_repeated_lines(docs: DataFrame, least_words: int = BLOCK_WORDS) -> DataFrame:
    """All rows and columns of ``docs``, with ``text`` freed of passages that an earlier document has.

    Documents are ordered by ``doc_id``. Adds ``n_lines`` and ``n_deleted``, the lines that lost words. A passage
    has ``least_words`` words or more and may begin and end inside a line; between two passages that follow each other
    in both documents with fewer changed words than that, only the changed words stay. Of passages with at least twice as many
    words, fewer than ``least_words`` stay at either end; a shorter one is found if it begins with a line
    or holds a run chosen by its content. Words are compared as written, whatever white space is
    between them. Passages that repeat within one document only stay, as do null and empty texts.
    Equal rows count as one document; rows with one id and different texts are told apart by a hash. Further
    columns may have any name except these two, which are replaced.
    """
    kept = [c for c in docs.columns if c not in ("n_lines", "n_deleted")]
    # Both parts may be null, as in stored tables: keys of unlike types would be cast, and all texts shuffled once more.
    key = F.struct("doc_id", F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("version"))
    texts = docs.where("text is not null").select(key.alias("doc"), "text")

    def describe():
        return lambda r: [(d["doc_id"], d["version"], anchors(Words.of(t), least_words).view(np.int64)) for d, t in zip(r["doc"], r["text"])]

    described = staged(map_rows(texts, describe, "doc_id long, version long, anchors array<long>"), "document-anchors")
    anchored = described.select(F.struct("doc_id", "version").alias("doc"), F.explode("anchors").alias("anchor")).where("anchor is not null").repartition("anchor")
    first = anchored.groupBy("anchor").agg(F.min("doc").alias("first"), F.count("*").alias("n")).where("n > 1").select("anchor", "first")
    pairs = staged(anchored.join(first, "anchor").where("doc != first").select("doc", "first").distinct(), "document-pairs")

    def align():
        def on_slice(r):
            for d, a, b in zip(r["doc"], r["first_text"], r["text"]):
                if len(found := _spans(shared_words(Words.of(a), Words.of(b), least_words))):
                    yield d["doc_id"], d["version"], found.astype(np.int32)

        return on_slice

    # Stored, so that Spark knows how small it is before it would move all texts to find the few in a pair.
    paired = staged(pairs.select("doc").union(pairs.select("first")).distinct(), "paired-documents")
    texts = texts.join(paired, "doc", "left_semi").dropDuplicates(["doc"])
    both = pairs.join(texts.select(F.col("doc").alias("first"), F.col("text").alias("first_text")), "first").join(texts, "doc").select("doc", "first_text", "text")
    deleted = map_rows(both, align, "doc_id long, version long, spans array<int>")
    deleted = deleted.groupBy(F.struct("doc_id", "version").alias("_doc")).agg(F.flatten(F.collect_list("spans")).alias("_spans"))
    deleted = staged(deleted, "deleted-passages")

    @F.pandas_udf("text string, n_deleted int")
    def cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, 0) if s is None else without_words(t, s) for t, s in zip(text, spans)], columns=["text", "n_deleted"])

    rows = docs.select(*kept, key.alias("_doc")).join(deleted, "_doc", "left")
    rows = rows.withColumn("_rest", cut(F.when(F.col("_spans").isNotNull(), F.col("text")), "_spans"))
    text = F.coalesce("_rest.text", "text").alias("text")
    n_lines = F.coalesce(F.size(F.split("text", r"(?<=\n|[.!?] )")), F.lit(0)).alias("n_lines")
    return rows.select(*(text if c == "text" else F.col(f"`{c}`") for c in kept), n_lines, F.col("_rest.n_deleted").alias("n_deleted"))
