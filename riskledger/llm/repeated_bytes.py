"""Deleting all strings of a given length that occur more than once in the corpus, wherever they stand.

A window is a string of that length. Each window is named by the least hash among the short strings in it, so
equal windows have one name, and neighbouring windows mostly share theirs: a text is a row of runs of windows
with one name. A run whose name no other run has holds nothing repeated. The text of the others is sent to
the task of their name, where a suffix array over all of them shows the maximal repeats, and so which windows
occur only there. What a document loses is everything except its own unique windows; so a passage in any number
of documents is never gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.llm.rows import map_rows, span_names, staged
from riskledger.llm.suffix_arrays import END, maximal_repeats

#: Windows in a run at most; longer ones (of one letter, say) are cut.
_RUN_WINDOWS = 1024
#: Bytes that a suffix array is built over at once, and those that texts of one name may have for it.
_BLOCK_BYTES, _NAME_BYTES = 1 << 20, 1 << 22
#: Names so frequent that their windows are compared by hash, spread over all tasks; a bounded list.
_FREQUENT_NAMES, _FREQUENT_FROM = 10_000, 2_000
#: Hashes of pieces that a task remembers to send no piece more than twice; then it starts afresh.
_REMEMBERED = 200_000
#: Places in a text are told apart up to this many bytes.
_PLACES = 1 << 20
_BYTE_NAMES = np.random.default_rng(20240611).integers(1, 1 << 63, 256, dtype=np.uint64)
Place = tuple[int | None, int, int, int]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Windows:
    """The runs of a text's windows of ``size`` bytes: their names, where they start and how many windows they have.

    ``inner`` tells which runs may hold equal windows: those that owe their name to several places.
    """

    def __init__(self, raw: bytes, size: int):
        self.raw, self.size = raw, size
        self.count = max(0, len(raw) - size + 1)
        self._symbols = _BYTE_NAMES[np.frombuffer(raw, np.uint8)]
        if not self.count:
            self.names = self.starts = self.sizes = np.empty(0, np.int64)
            return
        short = max(1, size // 6)
        # The low bits hold the place, so that of equal hashes the first one counts.
        hashes = _mix(self._spans(short)) & ~np.uint64(_PLACES - 1)
        least, wide = hashes | (np.arange(len(hashes), dtype=np.uint64) & np.uint64(_PLACES - 1)), 1
        while wide < size - short + 1:
            step = min(wide, size - short + 1 - wide)
            least, wide = np.minimum(least[:-step], least[step:]), wide + step
        moved = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        names = (least[moved] // np.uint64(_PLACES)).view(np.int64)
        first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
        begins, places = moved[first], np.diff(first, append=len(moved))
        pieces = -(-np.diff(begins, append=self.count) // _RUN_WINDOWS)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        self.starts = np.repeat(begins, pieces) + nth * _RUN_WINDOWS
        self.sizes = np.diff(self.starts, append=self.count)
        self.names = np.repeat(names[first], pieces)
        self.inner = (np.repeat(places, pieces) > 1) | (self.starts // _PLACES != (self.starts + self.sizes + size) // _PLACES)

    def _spans(self, size: int) -> np.ndarray:
        return span_names(self._symbols, slice(0, len(self.raw) - size + 1), slice(size, None))

    def piece_names(self) -> np.ndarray:
        """A hash of the text of each run."""
        return _mix(span_names(self._symbols, self.starts, self.starts + self.sizes + self.size - 1))

    def window_names(self) -> np.ndarray:
        """A hash of each window."""
        return _mix(self._spans(self.size))


def _seen_twice(name: int, seen: dict[int, int]) -> bool:
    """Whether this task has already sent two pieces of this name, which is enough to show that it repeats."""
    times = seen.get(name, 0)
    if not times and len(seen) >= _REMEMBERED:
        seen.clear()
    seen[name] = times + 1
    return times >= 2


def pieces_to_compare(raw: bytes, lone: Iterable[int], frequent: set[int], size: int, seen: dict[int, int]) -> Iterator[tuple]:
    """``name``, ``piece``, ``start`` and ``windows`` for each run whose name repeats.

    Windows of a frequent name are sent one by one, each under its own hash and without text.
    """
    runs = Windows(raw, size)
    open_ = ~np.isin(runs.starts, np.fromiter(lone, np.int64))
    if not open_.any():
        return
    windows, hashes = None, runs.piece_names()[open_].tolist()
    for name, start, count, piece in zip(runs.names[open_].tolist(), runs.starts[open_].tolist(), runs.sizes[open_].tolist(), hashes):
        if name in frequent:
            windows = runs.window_names() if windows is None else windows
            for i, window in enumerate(windows[start : start + count].view(np.int64).tolist(), start):
                if not _seen_twice(window, seen):
                    yield window, None, i, 1
        elif not _seen_twice(piece, seen):
            yield name, raw[start : start + count + size - 1], start, count


def unique_windows(pieces: list[bytes], size: int) -> list[np.ndarray]:
    """For each of several different pieces, whether each of its windows occurs nowhere else among them."""
    codes = np.frombuffer(b"".join(p + b"\xff" for p in pieces), np.uint8)
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    ends = np.cumsum(lengths + 1) - 1
    room = np.repeat(ends, lengths + 1) - np.arange(len(codes))
    covered = np.zeros(len(codes) + 1, np.int64)
    for repeat in maximal_repeats(codes, room, size):
        covered[repeat.places] += 1
        covered[repeat.places + repeat.length - size + 1] -= 1
    unique = np.cumsum(covered) == 0
    return [unique[end - n : end - size + 1] for n, end in zip(lengths.tolist(), ends.tolist())]


def _intervals(marked: np.ndarray) -> list[list[int]]:
    """Begin and end of each run of marked places."""
    return np.flatnonzero(np.diff(marked, prepend=False, append=False)).reshape(-1, 2).tolist()


class Comparison:
    """Goes through pieces sorted by name and text and tells which of their windows occur only once.

    Results are ``(place, begin, windows, hash)``; a hash means that the window is still to be compared by it,
    because its name has more text than fits into memory.
    """

    def __init__(self, size: int):
        self._size = size
        self._block: list[tuple[bytes, Place, bool]] = []
        self._group: list[tuple[bytes, Place, bool]] = []
        self._block_bytes = self._group_bytes = 0
        self._name: int | None = None
        self._overflowing = False

    def add(self, name: int, piece: bytes | None, place: Place) -> Iterator[tuple]:
        if name != self._name:
            yield from self._close_group()
            self._name = name
        if self._overflowing:
            yield from self._by_hash(piece, place)
        elif self._group and self._group[-1][0] == piece:
            self._group[-1] = (piece, self._group[-1][1], False)
        else:
            self._group.append((piece, place, True))
            self._group_bytes += len(piece or b"")
            if self._group_bytes > _NAME_BYTES:
                self._overflowing = True
                for text, at, alone in self._group:
                    for _ in range(1 if alone else 2):
                        yield from self._by_hash(text, at)
                self._group = []

    def finish(self) -> Iterator[tuple]:
        yield from self._close_group()
        yield from self._compare()

    def _by_hash(self, piece: bytes | None, place: Place) -> Iterator[tuple]:
        for i, window in enumerate(Windows(piece or b"", self._size).window_names().view(np.int64).tolist()):
            yield place, place[2] + i, 1, window

    def _close_group(self) -> Iterator[tuple]:
        group, self._group, self._overflowing = self._group, [], False
        if group and group[0][0] is None:
            # A single window under its own hash.
            if group[0][2]:
                yield group[0][1], group[0][1][2], 1, None
        elif len(group) > 1 or group and group[0][2]:
            self._block += group
            self._block_bytes += self._group_bytes
        self._group_bytes = 0
        if self._block_bytes > _BLOCK_BYTES:
            yield from self._compare()

    def _compare(self) -> Iterator[tuple]:
        block, self._block, self._block_bytes = self._block, [], 0
        if not block:
            return
        for (_, place, alone), unique in zip(block, unique_windows([piece for piece, _, _ in block], self._size)):
            if alone:
                for begin, end in _intervals(unique):
                    yield place, place[2] + begin, end - begin, None


def removed_spans(n_bytes: int, starts: list[int], counts: list[int], size: int) -> list[tuple[int, int]]:
    """The byte spans covered by windows other than the given unique ones."""
    repeated = np.ones(max(0, n_bytes - size + 1), bool)
    for start, count in zip(starts, counts):
        repeated[start : start + count] = False
    spans: list[tuple[int, int]] = []
    for begin, end in _intervals(repeated):
        if spans and begin <= spans[-1][1]:
            spans[-1] = (spans[-1][0], end + size - 1)
        else:
            spans.append((begin, end + size - 1))
    return spans


def delete_repeated_bytes(docs: DataFrame, size: int = 200) -> DataFrame:
    """Every document without the bytes that lie in a string of ``size`` bytes that also starts anywhere else.

    Texts are taken as UTF-8; a null one is empty. Other places are those in any document, the same one included,
    and may overlap; all are judged on the texts as given. Returns ``doc_id``, ``n_bytes``, ``spans`` (array of begin
    and end of the removed runs) and ``kept``, the remaining bytes, which may begin or end inside a character.
    All copies of a repeated string go, the first one too. Repeated rows are copies of each other. Rows with one id are told apart by
    a checksum of their text. Other columns are neither read nor returned; an empty table gives no rows.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    row = f"doc_id {id_type}, version long"

    def describe():
        def on_slice(rows):
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                raw = (text or "").encode()
                if len(raw) >= size:
                    runs = Windows(raw, size)
                    yield doc_id, crc32(raw), runs.names, runs.starts.astype(np.int32), runs.sizes.astype(np.int32), runs.inner

        return on_slice

    runs = map_rows(docs.select("doc_id", "text"), describe, f"{row}, names array<long>, starts array<int>, sizes array<int>, inner array<boolean>")
    runs = runs.select("doc_id", "version", F.explode(F.arrays_zip("names", "starts", "sizes", "inner")).alias("run"))
    place = {"doc_id": "doc_id", "version": "version", "start": "run.starts", "windows": "run.sizes"}
    counted = runs.groupBy(F.col("run.names").alias("name")).agg(F.sum(F.when(F.col("run.inner"), 2).otherwise(1)).alias("n"), *[F.min(c).alias(n) for n, c in place.items()])
    # Where the count is one, the least values are those of the only run.
    counted = staged(counted.where((F.col("n") == 1) | (F.col("n") >= _FREQUENT_FROM)), "window-names")
    lone = counted.where("n = 1").select(*place)
    often = counted.where(F.col("n") >= _FREQUENT_FROM).orderBy(F.desc("n"), "name").limit(_FREQUENT_NAMES).select("name").collect()
    frequent = docs.sparkSession.sparkContext.broadcast({r.name for r in often})

    texts = docs.select("doc_id", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("version"), "text")

    def with_unique(unique: DataFrame) -> DataFrame:
        """Each text with its unique windows."""
        listed = unique.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "windows")).alias("unique"))
        listed = listed.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.col("unique.start").alias("starts"), F.col("unique.windows").alias("windows"))
        same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))
        return texts.join(listed.hint("shuffle_hash"), same, "left").select("doc_id", "version", "text", "starts", "windows")

    def cut():
        seen: dict[int, int] = {}

        def on_slice(rows):
            for doc_id, version, text, starts in zip(rows["doc_id"], rows["version"], rows["text"], rows["starts"]):
                for name, piece, start, windows in pieces_to_compare((text or "").encode(), starts or (), frequent.value, size, seen):
                    yield name, piece, doc_id, version, start, windows

        return on_slice

    pieces = map_rows(with_unique(lone).drop("windows"), cut, f"name long, piece binary, {row}, start int, windows int")

    def compare():
        comparison = Comparison(size)

        def on_slice(rows):
            results = comparison.finish() if rows is None else (
                found
                for name, piece, *place in zip(*(rows[c] for c in ("name", "piece", "doc_id", "version", "start", "windows")))
                for found in comparison.add(name, piece, tuple(place))
            )
            for place, start, windows, name in results:
                yield place[0], place[1], start, windows, name

        return on_slice

    sorted_pieces = pieces.repartition("name").sortWithinPartitions("name", "piece")
    compared = staged(map_rows(sorted_pieces, compare, f"{row}, start int, windows int, name long", finish=True), "unique-windows")
    by_hash = compared.where("name is not null").groupBy("name").agg(F.count("*").alias("n"), *[F.min(c).alias(c) for c in place]).where("n = 1")
    unique = lone.union(compared.where("name is null").select(*place)).union(by_hash.select(*place))

    def delete():
        def on_slice(rows):
            for doc_id, text, starts, windows in zip(rows["doc_id"], rows["text"], rows["starts"], rows["windows"]):
                raw = (text or "").encode()
                spans = removed_spans(len(raw), starts or [], windows or [], size)
                edges = [0, *(x for span in spans for x in span), len(raw)]
                yield doc_id, len(raw), [{"begin": a, "end": b} for a, b in spans], b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))

        return on_slice

    return map_rows(with_unique(unique), delete, f"doc_id {id_type}, n_bytes long, spans array<struct<begin:int,end:int>>, kept binary")
