"""Enhanced suffix arrays over short pieces of text, and the maximal repeats that they show.

A maximal repeat is a string that occurs several times and can't be made longer without losing an
occurrence. Its occurrences are neighbours in the suffix array: they form an interval whose suffixes share a
prefix of that length, and the bytes before them differ. The intervals nest, so one scan with a stack finds all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Ends each piece; no byte of UTF-8 text has this value.
END = 0xFF
#: The least numbers with two, three and more significant bytes, after 1.
_BYTE_LIMITS = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)


def words_at(codes: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number that sorts like them; behind the end stand zeros."""
    padded = np.concatenate([codes, np.zeros(16, np.uint8)])
    found = np.empty(len(codes) + 8, np.uint64)
    for i in range(8):
        part = padded[i : i + (len(padded) - i) // 8 * 8].view(">u8")
        found[i::8] = part[: len(found[i::8])]
    return found


def _groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal neighbours begin, and their sizes."""
    begins = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return begins, np.diff(begins, append=len(values))


def suffix_array(codes: np.ndarray, room: np.ndarray) -> np.ndarray:
    """The places of ``codes`` in the order of their suffixes, each read up to the end of its piece.

    ``room`` tells for each place how many bytes its piece still has. Prefix doubling: suffixes sorted by
    their first bytes are sorted by twice as many through the ranks of what follows. Only suffixes that aren't
    alone in their class yet are sorted again.
    """
    words = words_at(codes)[: len(codes)]
    order = np.argsort(words)
    begins, sizes = _groups(words[order])
    rank = np.zeros(len(codes) + 1, np.uint64)
    rank[order] = np.repeat(begins, sizes) + 1
    slots, span = np.flatnonzero(np.repeat(sizes, sizes) > 1), 8
    while len(slots := slots[room[order[slots]] >= span]):
        places = order[slots]
        keys = (rank[places] << np.uint64(32)) | rank[places + span]
        again = np.argsort(keys)
        order[slots] = places = places[again]
        begins, sizes = _groups(keys[again])
        rank[places] = np.repeat(slots[begins], sizes) + 1
        slots, span = slots[np.repeat(sizes, sizes) > 1], span * 2
    return order


def shared_prefixes(words: np.ndarray, first: np.ndarray, second: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many bytes each pair of places has in common, up to ``most``."""
    shared, active = np.zeros(len(first), np.int64), np.arange(len(first))
    while len(active):
        at = shared[active]
        differ = words[first[active] + at] ^ words[second[active] + at]
        shared[active] = at + 8 - np.searchsorted(_BYTE_LIMITS, differ, side="right")
        active = active[(differ == 0) & (shared[active] < most[active])]
    return np.minimum(shared, most)


@dataclass(frozen=True)
class Repeat:
    """A string that occurs several times: its length and all places where it does."""

    length: int
    places: np.ndarray


def maximal_repeats(codes: np.ndarray, room: np.ndarray, least: int) -> Iterator[Repeat]:
    """All maximal repeats of at least ``least`` bytes within pieces that each end with :data:`END`.

    Pieces are cut from longer texts, so two occurrences at the start of pieces count as preceded by different bytes.
    """
    order = suffix_array(codes, room)
    order = order[room[order] >= least]
    words = words_at(codes)
    # Neighbours that share the least length form classes, and repeats lie within one.
    alike = shared_prefixes(words, order[:-1], order[1:], np.full(max(0, len(order) - 1), least)) >= least
    edges = np.flatnonzero(np.diff(alike, prepend=False, append=False)) if len(alike) else np.empty(0, np.int64)
    if not len(edges):
        return
    edges[1::2] += 1
    before = np.append(np.where(order > 0, codes[order - 1], END), 0)
    lowest, highest = np.minimum.reduceat(before, edges)[::2], np.maximum.reduceat(before, edges)[::2]
    # With one byte before all of them, the occurrences belong to a longer repeat that begins earlier.
    chosen = edges.reshape(-1, 2)[(lowest != highest) | (highest == END)]
    sizes = chosen[:, 1] - chosen[:, 0] - 1
    pairs = np.repeat(chosen[:, 0] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    common = shared_prefixes(words, order[pairs], order[pairs + 1], np.minimum(room[order[pairs]], room[order[pairs + 1]])).tolist()
    at = 0
    for begin, end in chosen.tolist():
        yield from _scan(order[begin:end], common[at : at + end - begin - 1], before[begin:end].tolist())
        at += end - begin - 1


def _scan(places: np.ndarray, common: list[int], before: list[int]) -> Iterator[Repeat]:
    """The nested intervals of one class whose occurrences follow different bytes, inner ones first.

    ``common[i]`` is what ``places[i]`` and the next one share. The stack holds open intervals: the shared length,
    where they begin, and the byte before all their occurrences, or None once these differ.
    """
    stack: list[tuple[int, int, int | None]] = []
    for i, length in enumerate([*common, 0]):
        begin, byte = i, before[i] if before[i] != END else None
        while stack and stack[-1][0] >= length:
            closed, begin, other = stack.pop()
            byte = byte if byte == other else None
            if closed == length:
                break
            if byte is None:
                yield Repeat(closed, places[begin : i + 1])
        if length:
            stack.append((length, begin, byte))
