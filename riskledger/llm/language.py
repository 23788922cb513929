"""Language identification by cross-parsing.

Each language has a suffix automaton of labelled text. Parsing a text into the longest phrases that
occur in that text needs few phrases in its own language and many in another. Phrases end at word
ends, so a word has one phrase count per language wherever it stands, and is parsed once for many texts.
"""

from __future__ import annotations

import math
import re
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskledger.llm.rows import span_names

UNDETERMINED = "und"
#: Letters, and signs like fractions that Python counts among them; see :func:`_words`.
_LETTERS = re.compile(r"[^\W\d_]+")
#: Words in a row that a text gives when it can't be learned whole.
_PASSAGE_WORDS = 50
#: Longer runs of letters, as in languages without spaces, count as several words.
_LONGEST_WORD = 64
#: Texts are parsed together up to this length, each of their words once.
_CHARS_AT_ONCE = 500_000
#: Texts in a language need up to this many times the usual bits; those in one never learned mostly need more.
_MOST_TIMES_USUAL = 1.5
_CHAR_NAMES = np.random.default_rng(20240302).integers(1, 1 << 63, 1 << 12, dtype=np.uint64)


class SuffixAutomaton:
    """The smallest automaton that accepts every substring of a text."""

    def __init__(self, text: str):
        steps: list[dict[str, int]] = [{}]
        link, length, last = [-1], [0], 0
        for c in text:
            new = len(steps)
            steps.append({})
            length.append(length[last] + 1)
            link.append(0)
            p = last
            while p >= 0 and c not in steps[p]:
                steps[p][c] = new
                p = link[p]
            if p >= 0:
                q = steps[p][c]
                if length[q] == length[p] + 1:
                    link[new] = q
                else:
                    copy = len(steps)
                    steps.append(dict(steps[q]))
                    length.append(length[p] + 1)
                    link.append(link[q])
                    link[q] = link[new] = copy
                    while p >= 0 and steps[p].get(c) == q:
                        steps[p][c] = copy
                        p = link[p]
            last = new
        alphabet = sorted(set(text))
        codes = {c: i for i, c in enumerate(alphabet)}
        #: The code of each character up to the alphabet's highest; -1 stands for one that isn't in the text.
        self.codes = np.full(ord(max(alphabet, default=" ")) + 2, -1, np.int32)
        self.codes[[ord(c) for c in alphabet]] = range(len(alphabet))
        moves = sorted((s * len(codes) + codes[c], t) for s, step in enumerate(steps) for c, t in step.items())
        kind = np.int32 if len(steps) * len(codes) < np.iinfo(np.int32).max else np.int64
        #: Where each state goes by each code, sorted, with one more key behind the last.
        self.keys = np.array([k for k, _ in moves] + [np.iinfo(kind).max], kind)
        self.targets = np.array([t for _, t in moves] + [0], kind)
        self.from_start = np.array([steps[0][c] for c in alphabet] + [0], kind)
        #: Bits that name one phrase: its place in the text.
        self.phrase_bits = math.log2(len(text) + 2)

    def phrases(self, chars: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The number of longest-match phrases that make up each word; an unseen character is one by itself.

        ``chars`` holds the code points of all words, one after the other. All words are followed at once,
        one character at a time, the longest ones first.
        """
        codes = self.codes[np.minimum(chars, len(self.codes) - 1)]
        order = np.argsort(-sizes, kind="stable")
        starts, width = (np.cumsum(sizes) - sizes)[order], len(self.from_start) - 1
        longer = len(sizes) - np.cumsum(np.bincount(sizes, minlength=1))
        state, count = np.zeros(len(sizes), self.keys.dtype), np.zeros(len(sizes), np.int64)
        for at, n in enumerate(longer[:-1]):
            code, now = codes[starts[:n] + at], state[:n]
            key = now * width + code
            move = np.searchsorted(self.keys, key)
            follows = (self.keys[move] == key) & (code >= 0)
            count[:n] += ~follows
            count[:n] += (code < 0) & (now > 0)
            state[:n] = np.where(follows, self.targets[move], self.from_start[code])
        found = np.empty_like(count)
        found[order] = count + (state > 0)
        return found


@cache
def _is_letter() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def _words(text: str) -> list[str]:
    """The runs of letters of a text in lower case; signs like fractions aren't letters."""
    return [w for w in _LETTERS.findall(text.lower()) if w.isalpha()]


def _spread_passages(words: list[str], chars: int) -> list[str]:
    """Passages from all over the words, of about so many characters together; all words if they are no more."""
    total = sum(map(len, words)) + len(words)
    if total <= chars:
        return words
    kept = [i for i in range(-(-len(words) // _PASSAGE_WORDS)) if (i + 1) * chars // total > i * chars // total]
    return [w for i in kept for w in words[i * _PASSAGE_WORDS : (i + 1) * _PASSAGE_WORDS]]


def _marked(words: list[str]) -> str:
    return " " + " ".join(words) + " "


class LanguageModel:
    def __init__(self, labelled: list[tuple[str, str]], chars_per_language: int):
        words: dict[str, list[str]] = defaultdict(list)
        seen: dict[str, int] = defaultdict(int)
        unlearned: dict[str, list[str]] = defaultdict(list)
        for lang, text in labelled:
            seen[lang] += 1
            if seen[lang] % 10 == 2:  # the second, so that two texts are enough
                unlearned[lang].append(text.lower() + " ")
            else:
                words[lang] += _words(text)
        self.languages = sorted(words)
        self.automata = [SuffixAutomaton(_marked(_spread_passages(words[x], chars_per_language))) for x in self.languages]
        self.bits = np.array([a.phrase_bits for a in self.automata])
        #: For each language, the most bits per letter beside two phrases, by labelled texts that aren't in the automata.
        self.most_bits = np.array([self._usual_bits(i, unlearned[x]) * _MOST_TIMES_USUAL for i, x in enumerate(self.languages)])

    def _usual_bits(self, language: int, texts: list[str]) -> float:
        """The median of the bits per letter that the texts need in their language; without texts there is no limit."""
        found = [bits[language] / letters for bits, letters in self._needs(texts) if letters]
        return float(np.median(found)) if found else math.inf

    def predict(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float, float, bool]]:
        """For each text, the language, its share of the likelihood, the bits per letter that it needs, and if those are few enough."""
        group, size = [], 0
        for text in texts:
            group.append((text or "").lower() + " ")
            size += len(group[-1])
            if size >= _CHARS_AT_ONCE:
                yield from self._predict(group)
                group, size = [], 0
        yield from self._predict(group)

    def _predict(self, group: list[str]) -> Iterator[tuple[str, float, float, bool]]:
        for bits, letters in self._needs(group):
            if not letters or not self.languages:
                yield UNDETERMINED, 0.0, 0.0, False
                continue
            best = int(np.argmin(bits))
            share = 1 / np.exp2(np.clip(bits[best] - bits, -1000, 0)).sum()
            known = bits[best] <= 2 * self.bits[best] + self.most_bits[best] * letters
            yield self.languages[best], float(share), float(bits[best] / letters), bool(known)

    def _needs(self, group: list[str]) -> Iterator[tuple[np.ndarray, int]]:
        """For each text, the bits that it needs in each language, and its number of letters."""
        chars = np.frombuffer("".join(group).encode("utf-32-le"), np.uint32)
        edges = np.flatnonzero(np.diff(_is_letter()[chars], prepend=False))
        starts, sizes = _cut(edges[::2], edges[1::2] - edges[::2])
        of_text = np.searchsorted(starts, np.cumsum([0, *map(len, group)]))
        counts = self._phrases(chars, starts, sizes)
        for at, end in pairwise(of_text):
            yield counts[at:end].sum(0) * self.bits, int(sizes[at:end].sum())

    def _phrases(self, chars: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The phrases of each word in each language; equal words are parsed once, with a space on either side."""
        if not len(starts) or not self.languages:
            return np.zeros((len(starts), 0), np.int64)
        names = span_names(_CHAR_NAMES[chars % len(_CHAR_NAMES)] + chars, starts, starts + sizes)
        _, first, place = np.unique(names, return_index=True, return_inverse=True)
        # In alphabetical order, words that begin alike are next to each other and look up the same moves.
        alike = sum(chars[np.minimum(starts[first] + i, len(chars) - 1)].astype(np.uint64) << np.uint64(48 - 16 * i) for i in range(4))
        order = np.argsort(alike)
        first = first[order]
        marked = sizes[first] + 2
        ends = np.cumsum(marked)
        at = np.arange(ends[-1]) + np.repeat(starts[first] - 1 - (ends - marked), marked)
        words = chars[np.minimum(at, len(chars) - 1)]
        words[ends - 1] = words[ends - marked] = ord(" ")
        counts = np.empty((len(first), len(self.automata)), np.int64)
        counts[order] = np.stack([a.phrases(words, marked) for a in self.automata], 1)
        return counts[place]


def _cut(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same runs of letters, cut where they are longer than a word may be."""
    parts = -(-sizes // _LONGEST_WORD)
    before = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * _LONGEST_WORD
    return np.repeat(starts, parts) + before, np.minimum(np.repeat(sizes, parts) - before, _LONGEST_WORD)


def labelled_sample(docs: DataFrame, docs_per_language: int) -> DataFrame:
    """For each language, a fixed number of whole documents in the order of a hash of their id."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = docs.where("lang is not null and text is not null").select("doc_id", "lang").withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= docs_per_language)
    rows = docs.select("doc_id", "text")
    return rows.join(F.broadcast(ids), "doc_id").select("lang", "text", "doc_id").distinct()


def train_language_model(labelled: DataFrame, docs_per_language: int = 100, chars_per_language: int = 100_000) -> LanguageModel:
    """Fit the automata on a bounded sample of labelled text: ``chars_per_language`` characters for each ``lang``.

    They come as short passages from all over ``docs_per_language`` whole documents.
    Rows without label or text teach nothing. With no labelled row at all, every text is undetermined.
    """
    rows = labelled_sample(labelled, docs_per_language).orderBy("lang", F.xxhash64("doc_id"), "doc_id", "text").collect()
    return LanguageModel([(r.lang, r.text) for r in rows], chars_per_language)


def identify_language(docs: DataFrame, model: LanguageModel, column: str = "language") -> DataFrame:
    """``docs`` with one more column: ``lang_pred``, ``score`` (0 to 1) and ``bits_per_letter`` of the whole text, and ``known``.

    A text is ``known`` if it needs about as few bits as labelled texts of its language that the model hasn't learned;
    two phrases are allowed on top, as a single letter may need them. Only ``text`` is read. Null texts and texts without a letter are ``und`` with score 0. Ties go to the
    first language in alphabetical order. A column of the same name is replaced; rows are neither moved nor merged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, bits_per_letter double, known boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(shared.value.predict(texts), columns=["lang_pred", "score", "bits_per_letter", "known"])

    return docs.withColumn(column, predict("text"))
