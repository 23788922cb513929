"""Helpers shared by the text operators: batches of rows, words and staged tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskledger.session import fresh_folder

#: Rows handled at once inside a task; keeps memory bounded when texts are long.
SLICE_ROWS = 256

_LOWER_ASCII = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def ascii_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8: runs without space, tab or line breaks, A-Z in lower case."""
    return (text or "").encode().translate(_LOWER_ASCII).split()


def _powers(base: int, n: int) -> np.ndarray:
    found = np.full(n, base, np.uint64)
    found[0] = 1
    return np.multiply.accumulate(found)


_BASE, _POWERS = 0x9E3779B97F4A7C17, 1 << 20
_UP, _DOWN = _powers(_BASE, _POWERS), _powers(pow(_BASE, -1, 1 << 64), _POWERS)


def span_names(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit name for each span of symbols, a polynomial in them; equal spans have equal names wherever they stand."""
    n = len(symbols)
    up, down = (_UP, _DOWN) if n <= _POWERS else (_powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols * up[:n])])
    return (sums[ends] - sums[starts]) * down[starts]


def map_rows(df: DataFrame, make: Callable[[], Callable[[dict[str, list] | None], Iterator[tuple] | list[tuple]]], schema: str, finish: bool = False) -> DataFrame:
    """Run Python over column lists of at most ``SLICE_ROWS`` rows.

    ``make`` is called once per task and returns the function for the slices, so that what it
    prepares (a tokenizer, a model) is prepared once. That function yields output tuples. With ``finish`` it
    is called once more with None after the task's last row.
    """

    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        on_slice = make()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                yield from _batches(on_slice({n: part.column(i).to_pylist() for i, n in enumerate(part.schema.names)}), fields)
        if finish:
            yield from _batches(on_slice(None), fields)
        # The worker goes on to other stages, which need the memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def _batches(rows: Any, fields: pa.Schema) -> Iterator[pa.RecordBatch]:
    if rows := list(rows):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), fields)], schema=fields)


def staged(df: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """Write a table to the shared work folder and read it back, which ends its lineage."""
    spark: SparkSession = df.sparkSession
    folder = fresh_folder(spark, label)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
