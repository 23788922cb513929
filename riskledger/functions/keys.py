"""Joins with a part of a table's keys that move only the rows they concern.

The keys are hashed into a bitmap, which every task gets whole. Rows whose bit is not set have none of the keys and stay
where they are; the others, among them a few by chance, take part in an exact join or comparison.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of 64 bits: an upper bound of what each task gets, however many keys there are.
BITMAP_WORDS = 1 << 19


def key_hash(*columns: str) -> Column:
    """A 64-bit hash of one or more key columns; null keys have one too."""
    return F.xxhash64(*columns)


def split_by_hash(rows: DataFrame, hashes: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose key may be among the hashed ones, and rows whose key is surely not.

    ``hashes`` has :func:`key_hash` values as its only column. ``rows`` is read once for each part.
    """
    word, bit = F.pmod("_hash", F.lit(BITMAP_WORDS)), F.pmod(F.shiftright("_hash", 19), F.lit(64)).cast("int")
    places = hashes.toDF("_hash").select(word.alias("_word"), bit.alias("_bit"))
    bitmap = places.groupBy("_word").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bit"))).alias("_bits"))
    hashed = rows.withColumn("_hash", key_hash(*columns)).withColumns({"_word": word, "_bit": bit})
    marked = hashed.join(F.broadcast(bitmap), "_word", "left").withColumn("_may", F.coalesce(F.getbit("_bits", F.col("_bit")) == 1, F.lit(False)))
    return marked.where("_may").select(*rows.columns), marked.where("NOT _may").select(*rows.columns)


def rows_with_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose key occurs in ``keys``."""
    likely, _ = split_by_hash(rows, keys.select(key_hash(key)), [key])
    return likely.join(keys.select(key), key, "left_semi").select(*rows.columns)
