"""Groups of documents whose sets of five-word shingles are alike, found without comparing all pairs.

Two sets with a Jaccard similarity of 0.8 or more share a shingle among the first fifth of either, in
any fixed order. Documents that share such a shingle and have similar sizes form a tile. Within
a tile, hashed bitmaps bound the overlap of two sets from above: each differing bit is a shingle that only
one of them has. What passes is settled by intersecting the sorted sets. Shingles common in the corpus
come last in the order, so passages that many documents share do not form tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.llm.components import connected_components
from riskledger.llm.rows import map_rows, span_names, staged

SHINGLE_WORDS = 5
#: Linked when 100 times the intersection reaches this many times the union.
PERCENT = 80
#: A shingle is common when more than this share of all documents has it (and at least twenty).
COMMON_SHARE = 1 / 2000
_TILE_ROWS = 1000
#: Ids up to this number are sent to every task to pick out rows; more are joined by a shuffle.
_SENT_IDS = 4_000_000
_BYTES_AT_ONCE = 1 << 20
_BLANK = np.isin(np.arange(256), [*b" \t\n\v\f\r"])
_RANDOM = np.random.default_rng(20240301)
#: A random number for each byte, the same for both cases of A-Z and 0 for blanks.
_BYTE_NAMES = np.where(_BLANK, 0, _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64))
_BYTE_NAMES[65:91] = _BYTE_NAMES[97:123]
_WORD_FACTORS = _RANDOM.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _word_names(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and its 64-bit name, a polynomial in its bytes; the text ends with a blank."""
    codes = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(_BLANK[codes], prepend=True))
    starts, ends = edges[::2], edges[1::2]
    return starts, _mix(span_names(_BYTE_NAMES[codes], starts, ends))


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """For each text, the sorted 64-bit names of its distinct shingles; a shorter text is one shingle, an empty one has none."""
    raw, size = [], 0
    for text in texts:
        raw.append((text or "").encode() + b" ")
        size += len(raw[-1])
        if size >= _BYTES_AT_ONCE // 2:
            yield from _sets_of(raw)
            raw, size = [], 0
    if raw:
        yield from _sets_of(raw)


def _sets_of(raw: list[bytes]) -> Iterator[np.ndarray]:
    starts, names = _word_names(b"".join(raw))
    ends = np.searchsorted(starts, np.cumsum([len(r) for r in raw]))
    padded = np.concatenate([names, np.zeros(SHINGLE_WORDS, np.uint64)])
    joined = _mix(sum(padded[i : i + len(names)] * f for i, f in enumerate(_WORD_FACTORS)))
    at = 0
    for end in ends.tolist():
        if end - at >= SHINGLE_WORDS:
            found = np.sort(joined[at : end - SHINGLE_WORDS + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif end > at:
            yield _mix((names[at:end] * _WORD_FACTORS[: end - at]).sum(keepdims=True) + np.uint64(end - at))
        else:
            yield np.zeros(0, np.uint64)
        at = end


def prefix_size(n: int) -> int:
    """How many shingles in the common order a set must show so that every similar set shares one of them."""
    return n - -(-PERCENT * n // 100) + 1


def content_name(names: np.ndarray) -> int:
    return int.from_bytes(blake2b(names.tobytes(), digest_size=8).digest(), "little", signed=True)


def linked(common: int, n: int, m: int) -> bool:
    return 100 * common >= PERCENT * (n + m - common)


def bitmap(names: np.ndarray) -> bytes:
    """A hashed bitmap of the power of two that gives each shingle two to four bits.

    A bit tells whether an odd number of shingles falls on it, so those that two sets have in common cancel out.
    """
    size = max(64, 1 << (2 * len(names) - 1).bit_length())
    fallen = np.bincount((names >> np.uint64(20)).astype(np.int64) & (size - 1), minlength=size)
    return np.packbits((fallen & 1).astype(np.uint8), bitorder="little").tobytes()


def overlap_bound(a: bytes, n: int, b: bytes, m: int) -> int:
    """The most shingles that two sets can have in common, from their bitmaps; the longer one is folded."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    if len(x) != len(y):
        short, long = sorted((x, y), key=len)
        x, y = short, np.bitwise_xor.reduce(long.reshape(-1, len(short)))
    return (n + m - int(np.bitwise_count(x ^ y).sum())) // 2


def _common_shingles(docs: DataFrame, share: float) -> np.ndarray:
    """Names of shingles in many documents. They only steer the order, so counts of single tasks may miss some."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            names, counts = np.unique(np.concatenate(held), return_counts=True)
            kept = counts >= max(3, len(held) * share / 2)
            return pa.RecordBatch.from_arrays([pa.array(names[kept].view(np.int64)), pa.array(counts[kept].astype(np.int64))], names=["shingle", "n"])

        held, size = [], 0
        for batch in batches:
            for names in shingle_sets(batch.column(0).to_pylist()):
                held.append(names)
                size += len(names)
                if size > 4_000_000:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    least = max(20, int(docs.count() * share))
    counted = docs.select("text").mapInArrow(count, "shingle long, n long")
    rows = counted.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("shingle").toPandas()
    return np.sort(rows["shingle"].to_numpy(np.int64).view(np.uint64))


def _described(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """Each document's set: its size, a name for its content, and prefix and bitmap where the task hasn't given that set's yet."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def make():
        last, given = shared.value, set()

        def on_slice(rows):
            for doc_id, row_key, names in zip(rows["doc_id"], rows["row_key"], shingle_sets(rows["text"])):
                if not len(names):
                    yield doc_id, row_key, 0, None, None, None
                    continue
                size, content, prefix, bits = len(names), content_name(names), None, None
                if content not in given:
                    given.add(content)
                    bits = bitmap(names)
                    if len(last):
                        often = last[np.minimum(np.searchsorted(last, names), len(last) - 1)] == names
                        names = np.concatenate([names[~often], names[often]])
                    prefix = names[: prefix_size(size)].view(np.int64)
                yield doc_id, row_key, size, content, prefix, bits

        return on_slice

    return map_rows(docs, make, "doc_id long, row_key long, n_shingles long, content long, prefix array<long>, bits binary")


def _bounded(pairs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The pairs of contents (``a``, ``b``) that may be linked by their sizes and bitmaps."""

    def check():
        def on_slice(r):
            for a, b, n, x, m, y in zip(r["a"], r["b"], r["n_a"], r["bits_a"], r["n_b"], r["bits_b"]):
                if linked(overlap_bound(x, n, y, m), n, m):
                    yield a, b

        return on_slice

    side = lambda s: bitmaps.select(F.col("content").alias(s), F.col("n").alias(f"n_{s}"), F.col("bits").alias(f"bits_{s}"))
    near = 100 * F.least("n_a", "n_b") >= PERCENT * F.greatest("n_a", "n_b")
    return map_rows(pairs.join(side("a"), "a").join(side("b"), "b").where(near), check, "a long, b long")


def _linked_pairs(pairs: DataFrame, docs: DataFrame, described: DataFrame) -> DataFrame:
    """The pairs of contents (``a``, ``b``) that are linked, by the whole sets of a document that has each."""
    contents = pairs.select(F.explode(F.array("a", "b")).alias("content")).distinct()
    wanted = staged(described.select("row_key", "content").join(contents, "content").groupBy("content").agg(F.min("row_key").alias("row_key")), "shingle-wanted")

    def sets():
        def on_slice(rows):
            for content, names in zip(rows["content"], shingle_sets(rows["text"])):
                if len(names) and content_name(names) == content:  # another row may have the same key
                    yield content, names.tobytes()

        return on_slice

    def check():
        def on_slice(r):
            for a, b, x, y in zip(r["a"], r["b"], r["names_a"], r["names_b"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                if linked(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y)):
                    yield a, b

        return on_slice

    chosen = F.broadcast(wanted) if wanted.count() <= _SENT_IDS else wanted
    found = staged(map_rows(docs.join(chosen, "row_key"), sets, "content long, names binary").dropDuplicates(["content"]), "shingle-sets")
    side = lambda s: found.select(F.col("content").alias(s), F.col("names").alias(f"names_{s}"))
    return map_rows(pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "names_a", "names_b"), check, "a long, b long")


def _tile_candidates(tile: list[tuple], nearest: bool) -> Iterator[tuple[int, int]]:
    """Pairs of a tile's rows (content, component, set size, bitmap) in different components that may be linked.

    With ``nearest``, only each row's most similar one, so that a large tile gives few pairs.
    """
    tile = sorted(tile, key=lambda row: len(row[3]))
    content, component, n = (np.array([row[i] for row in tile], np.int64) for i in range(3))
    best, best_of = np.zeros(len(tile)), np.full(len(tile), -1)
    size, folded = 0, np.zeros((0, 0), np.uint64)
    for i in range(len(tile) - 1):
        if len(tile[i][3]) != size:
            size, first = len(tile[i][3]), i
            folded = np.stack([np.bitwise_xor.reduce(np.frombuffer(row[3], np.uint64).reshape(-1, size // 8)) for row in tile[i:]])
        differ = np.bitwise_count(folded[i - first] ^ folded[i - first + 1 :]).sum(1, dtype=np.int64)
        total = n[i] + n[i + 1 :]
        common = np.minimum((total - differ) // 2, np.minimum(n[i], n[i + 1 :]))
        found = np.flatnonzero((100 * common >= PERCENT * (total - common)) & (component[i] != component[i + 1 :]))
        if not nearest:
            yield from ((min(content[i], content[j]), max(content[i], content[j])) for j in found + i + 1)
        elif len(found):
            likeness, others = (common / (total - common))[found], found + i + 1
            if (most := likeness.max()) > best[i]:
                best[i], best_of[i] = most, others[likeness.argmax()]
            closer = likeness > best[others]
            best[others[closer]], best_of[others[closer]] = likeness[closer], i
    for i in np.flatnonzero(best_of >= 0):
        yield min(content[i], content[best_of[i]]), max(content[i], content[best_of[i]])


def _tile_pairs(members: DataFrame, bitmaps: DataFrame, nearest: bool) -> DataFrame:
    """Pairs of contents in different components that share a tile and may be linked by their bitmaps.

    ``members`` holds ``tile``, ``content``, ``component`` and ``size``, the rows with that tile. It is split into
    parts that take one band of set sizes and the band below, as sizes further apart can't be similar. Large tiles
    are cut into blocks, and each pair of blocks is compared on its own.
    """
    band = F.floor(F.log(F.col("n").cast("double")) / float(-np.log(PERCENT / 100)) + 1e-9).cast("int")
    rows = members.join(bitmaps, "content").withColumn("home", band)
    blocks = F.ceil(F.col("size") / _TILE_ROWS).cast("int")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("content"), blocks).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).withColumn("band", F.explode(F.array("home", F.col("home") + 1)))
    keys = ["tile", "band", "low", "high"]
    rows = rows.select("tile", "band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "content", "component", "n", "bits")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(found: set[tuple[int, int]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

        key, tile, found = None, [], set()
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns]
            for at, row in zip(zip(*columns[:4]), zip(*columns[4:])):
                if at != key:
                    found.update(_tile_candidates(tile, nearest))
                    key, tile = at, []
                tile.append(row)
            if len(found) > 100_000:
                yield out(found)
                found = set()
        found.update(_tile_candidates(tile, nearest))
        yield out(found)

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long").distinct()


def _row_key() -> Column:
    """A name for a row's id and text, which is never null; rows with both equal share it."""
    return F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text")


def similar_groups(docs: DataFrame, common_share: float = COMMON_SHARE) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest document id reachable over links.

    Documents link when their shingle sets have a Jaccard similarity of 0.8 or more; every link between
    different sets takes effect. Words are runs without white space, A-Z in lower case; fewer than five
    make one shingle. Null, empty and blank texts have no shingle and stay alone. Rows are kept one for one.
    Sets and words go by 64-bit names; equal sets are one node, so copies cost nothing more.
    """
    rows = _grouped_rows(docs, common_share)
    first = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("first"))
    return rows.join(first, "component", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def first_of_groups(docs: DataFrame, common_share: float = COMMON_SHARE) -> DataFrame:
    """One row of ``docs`` for each group of similar documents: the one with the smallest ``doc_id``.

    A null id counts as the largest; of several texts with that id, one stays. Null, empty and blank texts stay,
    but rows with the same id and text are one.
    """
    rows = _grouped_rows(docs, common_share)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    group = F.struct(F.col("component").isNull().alias("alone"), F.coalesce("component", "row_key").alias("name"))
    first = rows.groupBy(group.alias("group")).agg(F.min(place).alias("first")).select(F.col("first.row_key").alias("_row_key"))
    return docs.withColumn("_row_key", _row_key()).join(first, "_row_key", "left_semi").dropDuplicates(["_row_key"]).select(*docs.columns)


def _grouped_rows(docs: DataFrame, common_share: float) -> DataFrame:
    """``doc_id``, ``row_key``, ``n_shingles`` and ``component`` of every row; null where there is no shingle."""
    docs = docs.select("doc_id", _row_key().alias("row_key"), "text")
    described = staged(_described(docs, _common_shingles(docs, common_share)), "shingle-prefixes")
    given = described.where("prefix is not null")
    bitmaps = staged(given.select("content", F.col("n_shingles").alias("n"), "bits").dropDuplicates(["content"]), "shingle-bitmaps")
    shown = given.select(F.explode("prefix").alias("shingle"), "content").repartition("shingle").distinct()
    tiles = shown.groupBy("shingle").agg(F.min("content").alias("lead"), F.count("*").alias("size"), F.bit_xor(F.xxhash64("content")).alias("names")).where("size > 1")
    tiles = tiles.groupBy("lead", "size", "names").agg(F.min("shingle").alias("shingle")).drop("names")  # one of those with equal members
    members = staged(shown.join(tiles, "shingle"), "shingle-tiles")

    to_lead = members.where("content != lead").select(F.col("lead").alias("a"), F.col("content").alias("b")).distinct()
    links = staged(_linked_pairs(staged(_bounded(to_lead, bitmaps), "shingle-pairs"), docs, described), "shingle-links")
    # Shingles with one lead mostly stand in the same texts, so they form one tile and a pair is compared once.
    tiled = staged(members.where("size > 2").select(F.col("lead").alias("tile"), "content").distinct(), "shingle-tiles")
    for nearest in (True, False):
        groups = connected_components(links).withColumnRenamed("node", "content")
        placed = tiled.join(groups, "content", "left").select("tile", "content", F.coalesce("component", "content").alias("component"))
        open_tiles = placed.groupBy("tile").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size")).where("low < high").select("tile", "size")
        more = staged(_tile_pairs(placed.join(open_tiles, "tile"), bitmaps, nearest), "shingle-pairs")
        links = staged(links.union(_linked_pairs(more, docs, described)), "shingle-links")
    groups = connected_components(links).withColumnRenamed("node", "content")

    rows = described.select("doc_id", "row_key", "n_shingles", "content").join(groups, "content", "left")
    return rows.select("doc_id", "row_key", "n_shingles", F.coalesce("component", "content").alias("component"))
