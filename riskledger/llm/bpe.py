"""Byte-level BPE encoding and decoding by walking a trie of distinct words.

The last token of every prefix is enough to rebuild the encoding of a word. A prefix ends in the
one vocabulary token that may stand behind the last token of the shorter prefix before it, so
each trie node's state follows from its ancestors, and words that share a prefix share the work.
Sorted words are the trie's nodes in depth-first order: the stack holds the path to the last word.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from hashlib import sha256

import numpy as np
import regex
from pyspark.sql import DataFrame

from riskledger.llm.chunks import piece_encoder
from riskledger.llm.rows import map_rows

#: How byte-level vocabularies cut a text into words before they merge.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_NEVER = 1 << 62
#: Verdicts on token pairs that a worker remembers.
_REMEMBERED_PAIRS = 1_000_000
_CODECS: dict[str, TrieBpe] = {}


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in vocabulary files: printable ones for themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TrieBpe:
    def __init__(self, tokenizer_json: str):
        parsed = json.loads(tokenizer_json)
        letters = _byte_letters()
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        ids = {text: i for text, i in parsed["model"]["vocab"].items() if text not in self.special}
        self.id_of = {bytes(letters[c] for c in text): i for text, i in ids.items()}
        self.longest = max(map(len, self.id_of))
        self.bytes_of = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in self.id_of.items():
            self.bytes_of[i] = token
        for text, i in self.special.items():
            self.bytes_of[i] = text.encode()
        self.rank: dict[tuple[int, int], int] = {}
        self.made_from: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(parsed["model"]["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            self.rank[ids[a], ids[b]] = rank
            self.made_from.setdefault(ids[a + b], (ids[a], ids[b], rank))
        self.edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self.may_follow: dict[int, bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens at one end of a token while it is merged, smallest first, each with the rank that ends it."""
        if (known := self.edges.get((token, side))) is None:
            known, top, ends = [], token, _NEVER
            while top in self.made_from:
                known.append((top, ends))
                ends = self.made_from[top][2]
                top = self.made_from[top][side]
            known.append((top, ends))
            known.reverse()
            self.edges[token, side] = known
        return known

    def _follows(self, left: int, right: int) -> bool:
        """Whether no merge across the border comes before the merges that build the two tokens."""
        key = left * len(self.bytes_of) + right
        if (verdict := self.may_follow.get(key)) is None:
            ends, starts, i, j = self._edge(left, 1), self._edge(right, 0), 0, 0
            while True:
                (x, x_until), (y, y_until) = ends[i], starts[j]
                across = self.rank.get((x, y), _NEVER)
                if across < x_until and across <= y_until and across != _NEVER:
                    verdict = False
                    break
                if x_until == y_until == _NEVER:
                    verdict = True
                    break
                if x_until <= y_until:
                    i += 1
                else:
                    j += 1
            if len(self.may_follow) >= _REMEMBERED_PAIRS:
                self.may_follow.clear()
            self.may_follow[key] = verdict
        return verdict

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, list[int]]:
        """The ids of each distinct word, visiting the trie of all words depth first."""
        id_of, follows, bytes_of = self.id_of, self._follows, self.bytes_of
        found: dict[bytes, list[int]] = {}
        last: list[int] = [-1]  # by depth: the last token of the prefix that ends there
        before = b""
        for word in sorted(set(words)):
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - self.longest), end):
                    token = id_of.get(word[start:end])
                    if token is not None and (start == 0 or follows(last[start], token)):
                        last.append(token)
                        break
            ids, end = [], len(word)
            while end:
                ids.append(last[end])
                end -= len(bytes_of[last[end]])
            ids.reverse()
            found[word] = ids
            before = word
        return found

    def encode_pieces(self, new: list[str]) -> list[list[int]]:
        """The ids of pieces of text; special tokens in them keep their own ids."""
        cut: list[list[bytes | int]] = []
        for piece in new:
            parts: list[bytes | int] = []
            for part in self.cut_special.split(piece) if self.cut_special and "<" in piece else [piece]:
                parts += [self.special[part]] if part in self.special else [w.encode() for w in _WORDS.findall(part)]
            cut.append(parts)
        ids = self.encode_words(w for parts in cut for w in parts if isinstance(w, bytes))
        return [[i for w in parts for i in (ids[w] if isinstance(w, bytes) else (w,))] for parts in cut]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def _codec(tokenizer_json: str) -> TrieBpe:
    key = sha256(tokenizer_json.encode()).hexdigest()
    if key not in _CODECS:
        _CODECS[key] = TrieBpe(tokenizer_json)
    return _CODECS[key]


def encode_texts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Token ids of every whole text: ``doc_id``, ``ids`` (little-endian unsigned 32-bit integers), ``decoded``.

    A null or empty text has no ids and decodes to an empty text. Rows are kept one for one, repeated
    rows included; other columns are not read. Nothing is shuffled.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def make():
        codec = _codec(definition.value)
        encoder = piece_encoder("trie " + sha256(definition.value.encode()).hexdigest(), lambda: codec.encode_pieces)

        def on_slice(rows):
            for doc_id, ids in zip(rows["doc_id"], encoder.encode(rows["text"])):
                yield doc_id, ids, codec.decode(np.frombuffer(ids, "<u4").tolist())

        return on_slice

    return map_rows(docs.select("doc_id", "text"), make, "doc_id long, ids binary, decoded string")
