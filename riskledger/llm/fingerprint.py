"""Document fingerprints by locally consistent parsing.

Deterministic coin tossing marks phrase borders from a few neighbouring symbols alone, so equal
substrings are cut alike wherever they stand, except near their ends. Each phrase gets a name from
its content; the names are parsed again, level by level. A fingerprint samples the names of the
higher levels, and texts that share long passages share names.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.llm.rows import SLICE_ROWS

#: Names kept in a fingerprint, one for each equal range of hash values, as four hexadecimal digits.
RANGES = 64
_EMPTY = 0xFFFF
_LOWEST_LEVEL = 2
_CHARS_AT_ONCE = 100_000
_EDITS = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(1 << 62, 1 << 63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWEST_BIT = np.array([0] + [(i & -i).bit_length() - 1 for i in range(1, 256)], np.uint8)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of a common integer hash)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _coin_toss(names: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Small labels, different for neighbours of one text, each found from a few symbols to its left."""
    differ = names[1:] ^ names[:-1]
    bit = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1))
    labels = np.empty(len(names), np.uint8)
    labels[1:] = 2 * bit + ((names[1:] >> bit.astype(np.uint64)) & np.uint64(1)).astype(np.uint8)
    labels[starts] = (names[starts] & np.uint64(1)).astype(np.uint8)
    for _ in range(3):
        bit = _LOWEST_BIT[labels[1:] ^ labels[:-1]]
        first = labels[starts] & 1
        labels[1:] = 2 * bit + ((labels[1:] >> bit) & 1)
        labels[starts] = first
    return labels


def _phrases(names: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level of parsing for texts laid end to end: the phrases' names and where each text starts in them.

    Runs of one symbol first become one symbol; a phrase then begins at each label above its neighbours.
    """
    begins = np.empty(len(names), bool)
    begins[0] = True
    np.not_equal(names[1:], names[:-1], out=begins[1:])
    begins[starts] = True
    if not begins.all():
        at = np.flatnonzero(begins)
        runs = np.diff(np.append(at, len(names))).astype(np.uint64)
        names = np.where(runs > 1, _mix(names[at] + runs * np.uint64(0x9E3779B97F4A7C15)), names[at])
        starts = np.searchsorted(at, starts)
    labels = _coin_toss(names, starts)
    peak = np.zeros(len(names), bool)
    peak[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] >= labels[2:])
    peak[starts[1:] - 1] = False
    peak[starts] = True
    at = np.flatnonzero(peak)
    within = np.arange(len(names)) - np.repeat(at, np.diff(np.append(at, len(names))))
    return _mix(np.add.reduceat(_mix(names) * _FACTORS[within % len(_FACTORS)], at)), np.searchsorted(at, starts)


def fingerprints(texts: list[str]) -> np.ndarray:
    """For each text, the lowest name in each range of hash values over its phrases of the second level and above."""
    lowest = np.full(len(texts) * RANGES, np.iinfo(np.uint64).max)
    group, size = [], 0
    for i, text in enumerate(texts):
        if text:
            group.append(i)
            size += len(text)
        if group and (size >= _CHARS_AT_ONCE or i == len(texts) - 1):
            _parse([texts[j] for j in group], np.array(group), lowest)
            group, size = [], 0
    filled = lowest != np.iinfo(np.uint64).max
    return np.where(filled, (lowest >> np.uint64(20)) % np.uint64(_EMPTY), _EMPTY).astype(np.uint16).reshape(-1, RANGES)


def _parse(texts: list[str], owner: np.ndarray, lowest: np.ndarray) -> None:
    names = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])[:-1]])
    level = 0
    while len(owner):
        names, starts = _phrases(names, starts)
        level += 1
        if level < _LOWEST_LEVEL:
            continue
        sizes = np.diff(np.append(starts, len(names)))
        np.minimum.at(lowest, np.repeat(owner, sizes) * RANGES + (names >> np.uint64(58)).astype(np.int64), names)
        if not (more := sizes > 1).all():
            names, owner, sizes = names[np.repeat(more, sizes)], owner[more], sizes[more]
            starts = np.cumsum(sizes) - sizes


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of equal names among the ranges that either fingerprint fills; 1 for two empty texts."""
    filled = (a != _EMPTY) | (b != _EMPTY)
    return float(((a == b) & filled).sum() / filled.sum()) if filled.any() else 1.0


def in_hex(sketch: np.ndarray) -> str:
    return sketch.astype(">u2").tobytes().hex()


def _last_of_ranges(docs: DataFrame, ranges: int) -> tuple[list[int], dict[int, int]]:
    """Cuts between ranges of ids, and for each range's last id the range that follows (after the last: the first)."""
    cuts = sorted(set(docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.1 / ranges))) if ranges > 1 else []
    cuts = [int(c) for c in cuts]
    last = docs.select("doc_id", _ranges(cuts, {})("doc_id")[0].alias("range")).groupBy("range").agg(F.max("doc_id").alias("last")).orderBy("range").collect()
    return cuts, {r.last: last[(i + 1) % len(last)].range for i, r in enumerate(last)}


def _ranges(cuts: list[int], copied_to: dict[int, int]):
    """The range of an id, and with it the range that also needs the row as its predecessor."""

    @F.pandas_udf("array<int>")
    def ranges(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(cuts, ids.to_numpy(), side="left")
        return pd.Series([[int(r), copied_to[i]] if i in copied_to else [int(r)] for r, i in zip(own, ids)])

    return ranges


def fingerprint_edits(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Fingerprint every whole text and an edited form whose last half comes from the next document.

    Documents follow one another by descending ``doc_id`` (rows with one id: by descending text), the first
    after the last. The edited text replaces the last ``n_chars // 2`` code points by as many from the start
    of the next text, or all of it where that is shorter. Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``, the likeness to the edited
    and to the next text. Null texts count as empty; rows without an id are left out, as they have no place
    in the order. The texts are shuffled once, into ranges of ids; each range also gets its predecessor's row.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts, copied_to = _last_of_ranges(docs.select("doc_id"), ranges or 4 * parts)
    placed = docs.select("doc_id", "text", F.posexplode(_ranges(cuts, copied_to)("doc_id")).alias("copy", "range"))
    ordered = placed.repartition(parts, "range").sortWithinPartitions("range", F.desc("copy"), "doc_id", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, before_print = "", fingerprints([""])
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(at, SLICE_ROWS)
                texts = rows.column(1).to_pylist()
                kept = [t[: len(t) - len(t) // 2] for t in texts]
                edited = [k + n[: len(t) // 2] for k, t, n in zip(kept, texts, [before, *texts])]
                prints, edited_prints = fingerprints(texts), fingerprints(edited)
                following = np.concatenate([before_print, prints])
                before, before_print = texts[-1], prints[-1:]
                columns = [
                    rows.column(0),
                    pa.array([len(t) for t in texts], pa.int64()),
                    pa.array([sha256(t.encode()).hexdigest() for t in edited]),
                    pa.array(map(in_hex, prints)),
                    pa.array(map(in_hex, edited_prints)),
                    pa.array(map(likeness, prints, edited_prints), pa.float64()),
                    pa.array(map(likeness, prints, following), pa.float64()),
                ]
                table = pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in _EDITS.split(", ")])
                yield table.filter(pc.equal(rows.column(2), 0))

    return ordered.select("doc_id", "text", "copy").mapInArrow(compare, _EDITS)
