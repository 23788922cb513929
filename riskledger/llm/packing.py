"""Packing documents into training sequences of a fixed length by best-fit decreasing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.llm.chunks import library_encoder
from riskledger.llm.rows import map_rows

#: Documents packed together by one task. A share this large leaves almost no room unused.
DOCS_PER_SHARE = 100_000


class OpenBins:
    """Open sequences by the room left in them, under a segment tree that counts them."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        at = room + self.size
        while at:
            self.count[at] += change
            at >>= 1

    def put(self, bin_id: int, room: int) -> None:
        self.bins[room].append(bin_id)
        self._add(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Take out the sequence with the least room that still holds this length, and tell its room."""
        at, count = length + self.size, self.count
        while not count[at]:
            while at & 1:
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.size:
            at *= 2
            at += not count[at]
        room = at - self.size
        self._add(room, -1)
        return self.bins[room].pop(), room


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For lengths in descending order, each one's sequence number and place in that sequence."""
    open_bins, made = OpenBins(capacity), 0
    bin_of, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        found = open_bins.take_tightest(length)
        if found is None:
            found = made, capacity
            made += 1
        bin_of[i], room = found
        offset[i] = capacity - room
        if room > length:
            open_bins.put(found[0], room - length)
    return bin_of, offset


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    """The ids of every whole text (null: empty) with the end id, cut only where they exceed the capacity.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it in its document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). Other columns than ``doc_id`` and ``text`` are not read.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def make():
        encoder, end = library_encoder(definition.value), np.array([end_id], "<u4").tobytes()

        def on_slice(rows):
            if rows is None:
                # Packing ends a pipeline whose first stages may run next in this worker.
                encoder.forget()
                return
            for doc_id, ids in zip(rows["doc_id"], encoder.encode(rows["text"])):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    yield doc_id, piece, at // 4, len(part) // 4, part

        return on_slice

    return map_rows(docs.select("doc_id", "text"), make, "doc_id long, piece int, start long, length long, ids binary", finish=True)


def pack(pieces: DataFrame, capacity: int, shares: int) -> DataFrame:
    """Place pieces (``doc_id``, ``piece``, ``length`` and further columns) into sequences of the capacity.

    Adds ``sequence_id`` and ``offset``; sequences have no gaps. The pieces are dealt to the given number of
    shares by a hash, each packed on its own by descending length, so no task holds them all; each share
    can leave one sequence part-filled. Repeated rows are placed one by one.
    """
    columns = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = list(batches)
        if not sum(b.num_rows for b in got):
            return
        table = pa.Table.from_batches(got).sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        bins, offset = best_fit(table.column("length").to_numpy(), capacity)
        bins += TaskContext.get().partitionId() << 40
        table = table.append_column("sequence_id", pa.array(bins)).append_column("offset", pa.array(offset))
        yield from table.combine_chunks().to_batches()

    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes) + ", sequence_id long, offset long"
    return pieces.repartition(shares, F.xxhash64("doc_id", "piece")).mapInArrow(place, schema).select(*columns, "sequence_id", "offset")


def shares_for(docs: DataFrame, docs_per_share: int = DOCS_PER_SHARE) -> int:
    return max(1, -(-docs.count() // docs_per_share))
