"""All pairs of embeddings with a high cosine, by an epsilon grid order join.

Unit vectors with a cosine of t or more lie within sqrt(2 - 2t). Vectors are rotated to their principal
directions and sorted by grid cells of that width on the leading ones; the sequence is cut into blocks.
Two blocks are joined by halving their intervals, and intervals whose boxes lie further apart than the
width are skipped. Cosines come from the unrotated vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.llm.components import connected_components
from riskledger.llm.rows import map_rows, staged

BLOCK_ROWS = 4096
#: Below this many vectors two intervals are compared directly.
_LEAF_ROWS = 512
_GRID_DIRECTIONS = 4
_BOX_DIRECTIONS = 8
#: Vectors from which the principal directions are found; any directions give the same links.
_FITTED_VECTORS = 5000


def _unit(vector: list[float | None] | None) -> bytes | None:
    """A vector of length 1 as doubles; nothing for null and zero vectors and those with null or non-finite parts."""
    if not vector or None in vector:
        return None
    v = np.array(vector, np.float64)
    if not np.isfinite(v).all() or not (most := np.abs(v).max()):
        return None
    v /= most
    return (v / np.sqrt(v @ v) + 0.0).tobytes()


def _matrix(units: list[bytes], width: int) -> np.ndarray:
    found = np.zeros((len(units), width))
    for row, unit in zip(found, units):
        row[: len(unit) // 8] = np.frombuffer(unit)
    return found


def _boxes_apart(a: np.ndarray, b: np.ndarray) -> float:
    """The squared distance between the boxes around two sets of points."""
    gap = np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)))
    return float(gap @ gap)


def _intervals(a: np.ndarray, b: np.ndarray, same: bool, reach: float) -> Iterator[tuple[slice, slice]]:
    """Pairs of intervals of two sequences that may hold links; of one sequence with itself, each pair once."""
    open_pairs = [(0, len(a), 0, len(b))]
    while open_pairs:
        i, i_end, j, j_end = open_pairs.pop()
        if (same and i > j) or _boxes_apart(a[i:i_end], b[j:j_end]) > reach:
            continue
        if max(i_end - i, j_end - j) <= _LEAF_ROWS:
            yield slice(i, i_end), slice(j, j_end)
            continue
        halves = lambda s, e: [(s, e)] if e - s <= _LEAF_ROWS else [(s, (m := s + -(-(e - s) // (2 * _LEAF_ROWS)) * _LEAF_ROWS)), (m, e)]
        open_pairs += [(*x, *y) for x in halves(i, i_end) for y in halves(j, j_end) if x[0] < x[1] and y[0] < y[1]]


def _spanning(links: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column reaches over the links of this table."""
    of_rows, of_columns, most = rows.copy(), columns.copy(), np.iinfo(np.int64).max
    while True:
        lower = np.minimum(of_columns, np.where(links, of_rows[:, None], most).min(0))
        of_rows_next = np.minimum(of_rows, np.where(links, lower, most).min(1))
        if (lower == of_columns).all() and (of_rows_next == of_rows).all():
            return of_rows, of_columns
        of_rows, of_columns = of_rows_next, lower


def near_duplicates(vectors: DataFrame, threshold: float = 0.9, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for vectors in columns ``vec_id`` and ``embedding``.

    ``n_links`` counts the other vectors with a cosine of the threshold or more, ``component_id`` is the
    smallest id reachable over such links, and ``kept`` marks the vector that stands for its component.
    Null, empty and zero vectors and those with null or non-finite parts have no links. Shorter vectors count
    as filled up with zeros. Equal directions are joined once and counted with their number. Rows with an
    equal id are taken as different vectors that share a component.
    """
    spark = vectors.sparkSession
    units = staged(map_rows(vectors.select("vec_id", "embedding"), lambda: lambda r: [(i, _unit(v)) for i, v in zip(r["vec_id"], r["embedding"])], "vec_id long, unit binary"), "unit-vectors")
    directions = staged(units.where("unit is not null").groupBy("unit").agg(F.min("vec_id").alias("lead"), F.count("*").alias("copies")), "directions")
    size = directions.agg(F.count("*").alias("n"), F.coalesce(F.max(F.length("unit")), F.lit(8)).alias("bytes")).first()
    width, reach = size.bytes // 8, 2 - 2 * threshold + 1e-9
    fitted = _matrix([r.unit for r in directions.orderBy(F.xxhash64("unit")).limit(_FITTED_VECTORS).select("unit").collect()], width)
    turn = np.linalg.eigh(np.cov(fitted.T).reshape(width, width) if len(fitted) > 1 else np.eye(width))[1][:, ::-1][:, :_BOX_DIRECTIONS]

    def cells():
        def on_slice(r):
            grid = np.floor(_matrix(r["unit"], width) @ turn[:, :_GRID_DIRECTIONS] / np.sqrt(reach)).astype(int).tolist()
            return zip(r["lead"], r["copies"], r["unit"], grid)

        return on_slice

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, made = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, block_rows):
                rows = batch.slice(at, block_rows)
                matrix = _matrix(rows.column(2).to_pylist(), width)
                lead = matrix @ turn
                yield pa.RecordBatch.from_pydict({
                    "block": [(part << 32) + made],
                    "cells": pa.array([sorted({int(c) + d for c in np.floor(lead[:, 0] / np.sqrt(reach)) for d in (0, 1)})], pa.list_(pa.int32())),
                    "leads": [rows.column(0).to_numpy().astype(np.int64).tobytes()],
                    "copies": [rows.column(1).to_numpy().astype(np.int64).tobytes()],
                    "units": [matrix.tobytes()],
                })
                made += 1

    gridded = map_rows(directions.select("lead", "copies", "unit"), cells, "lead long, copies long, unit binary, grid array<int>")
    parts = max(1, -(-size.n // block_rows))
    ordered = gridded.repartitionByRange(parts, "grid", "lead").sortWithinPartitions("grid", "lead").drop("grid")
    blocks = staged(ordered.mapInArrow(block, "block long, cells array<int>, leads binary, copies binary, units binary"), "vector-blocks")
    by_cell = blocks.select("block", F.explode("cells").alias("cell"))
    pairs = by_cell.withColumnRenamed("block", "a").join(by_cell.withColumnRenamed("block", "b"), "cell").where("a <= b").select("a", "b").distinct()

    def join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                r = batch.slice(i, 1).to_pylist()[0]
                x, y = (np.frombuffer(r[f"units_{s}"]).reshape(-1, width) for s in "ab")
                (ids_x, n_x), (ids_y, n_y) = ((np.frombuffer(r[f"leads_{s}"], np.int64), np.frombuffer(r[f"copies_{s}"], np.int64)) for s in "ab")
                same = r["a"] == r["b"]
                for p, q in _intervals(x @ turn, y @ turn, same, reach):
                    links = x[p] @ y[q].T >= threshold
                    one = same and p == q
                    if one:
                        np.fill_diagonal(links, False)
                    if not links.any():
                        continue
                    to_x, to_y = _spanning(links, ids_x[p], ids_y[q])
                    sides = [(ids_x[p], links @ n_y[q], to_x)] + [(ids_y[q], n_x[p] @ links, to_y)] * (not one)
                    for ids, counts, to in sides:
                        some = counts > 0
                        yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(counts[some]), pa.array(to[some])], names=["lead", "links", "to"])

    side = lambda s: blocks.select(F.col("block").alias(s), *(F.col(c).alias(f"{c}_{s}") for c in ("leads", "copies", "units")))
    found = staged(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(join_blocks, "lead long, links long, to long"), "vector-links")
    links = found.groupBy("lead").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("lead").alias("a"), F.col("to").alias("b"))).withColumnRenamed("node", "lead")
    rows = units.join(directions, "unit", "left").join(links, "lead", "left").join(groups, "lead", "left")
    component = F.coalesce("component", "lead", "vec_id")
    n_links = F.coalesce(F.col("links"), F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    return rows.select("vec_id", n_links.alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
