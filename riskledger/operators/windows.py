"""The two framed counts behind the velocity and merchant-repeat rules.

Both counts restart at UTC midnight, so the day is always part of the key and
many days can be scored in one pass.

Neither count sends a whole (user, day) group to one task. One account can
hold a large share of all rows; a plain window over it would sort that share
in a single task. For scoring, which needs both counts, each day is cut into
slices of time (:func:`add_window_counts`). Each count by itself is joined back
from a small table:

* the ten-minute count is a window over per-second row counts, at most 86,400
  rows per user and day, joined back on (user, day, second);
* the repeat count only needs each row's position up to six, so the first five
  rows of each (user, merchant, day) group are found with a top-k that Spark
  trims inside every map task before the shuffle, and joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskledger.schema import DAY, KEY


def _join_back(df: DataFrame, side: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join ``side`` onto ``df`` on null-safe equal keys, keeping df's columns and side's extras."""
    renamed = side.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[c for c in side.columns if c not in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & df[k].eqNullSafe(renamed[f"_k_{k}"])
    return df.join(renamed, cond, "left").drop(*[f"_k_{k}" for k in keys])


def epoch_second(ts: str = "timestamp") -> Column:
    """Whole seconds since 1970-01-01 UTC, fraction dropped."""
    return F.unix_seconds(F.col(ts))


def per_second_trailing_counts(
    df: DataFrame,
    by: Sequence[str] = ("user_id",),
    seconds: int = 600,
    out: str = "txn_count_10min",
    day: str = DAY,
    ts: str = "timestamp",
) -> DataFrame:
    """For each (by, day, second) holding rows, the rows of (by, day) in [second - seconds, second]."""
    keys = [*by, day]
    per_second = (
        df.select(*keys, epoch_second(ts).alias("_sec"))
        .groupBy(*keys, "_sec")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    frame = Window.partitionBy(*keys).orderBy("_sec").rangeBetween(-seconds, 0)
    return per_second.select(*keys, "_sec", F.sum("_n").over(frame).cast("long").alias(out))


def trailing_time_count(
    df: DataFrame,
    by: Sequence[str] = ("user_id",),
    seconds: int = 600,
    out: str = "txn_count_10min",
    day: str = DAY,
    ts: str = "timestamp",
) -> DataFrame:
    """Add ``out``: rows of the same user and day whose epoch second lies in [s - seconds, s].

    Both ends are included, the row itself counts, and so do rows later in the
    same second.
    """
    keys = [*by, day]
    counts = per_second_trailing_counts(df, by, seconds, out, day, ts)
    with_sec = df.withColumn("_sec", epoch_second(ts))
    return _join_back(with_sec, counts, [*keys, "_sec"]).drop("_sec")


def leading_positions(
    df: DataFrame,
    by: Sequence[str] = ("user_id", "merchant"),
    first: int = 5,
    day: str = DAY,
    order: Sequence[str] = ("timestamp", KEY),
) -> DataFrame:
    """The first ``first`` rows of each (by, day) group in ``order``, with their 1-based position."""
    keys = [*by, day]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return (
        df.select(*keys, *[c for c in order if c not in keys])
        .withColumn("_pos", F.row_number().over(w))
        .where(F.col("_pos") <= first)
    )


def trailing_row_count(
    df: DataFrame,
    by: Sequence[str] = ("user_id", "merchant"),
    preceding: int = 5,
    out: str = "merchant_repeat_count",
    day: str = DAY,
    order: Sequence[str] = ("timestamp", KEY),
    counted: Column | None = None,
) -> DataFrame:
    """Add ``out``: this row and up to ``preceding`` earlier rows of the same group that day.

    Rows are ordered by ``order`` (time, then transaction id), which must be
    unique within a group. The count equals min(position, preceding + 1). With
    ``counted``, only rows that meet that condition count, and others have 0.
    """
    keys = [*by, day]
    firsts = leading_positions(df if counted is None else df.where(counted), by, preceding, day, order)
    joined = _join_back(df, firsts, [*keys, *[c for c in order if c not in keys]])
    count = F.coalesce(F.col("_pos"), F.lit(preceding + 1)).cast("long")
    return joined.withColumn(out, count if counted is None else F.when(counted, count).otherwise(0)).drop("_pos")


def add_window_counts(
    df: DataFrame,
    seconds: int = 600,
    preceding: int = 5,
    day: str = DAY,
    ts: str = "timestamp",
) -> DataFrame:
    """Add ``txn_count_10min`` and ``merchant_repeat_count`` together, moving the rows only once.

    Each user's day is cut into slices of time, so a hot account is spread over
    many tasks. What a slice must know of earlier ones comes as a few narrow
    rows: the counts of the last seconds before it, and for each merchant how
    many payments came before. They take part in both windows and are then dropped.
    """
    length = max(3600, seconds)
    columns, user_day = df.columns, ["user_id", day]
    # Rows without a time come last in their day.
    slice_ = F.coalesce(F.floor(epoch_second(ts) / length), F.lit(1 << 40))
    rows = df.withColumns({"_sec": epoch_second(ts), "_slice": slice_, "_timed": F.lit(1), "_placed": F.lit(1), "_is_row": F.lit(True)})

    last_seconds = rows.where(F.pmod("_sec", F.lit(length)) >= length - seconds).groupBy(*user_day, "_slice", "_sec").agg(F.count("*").alias("_timed"))
    before_slice = last_seconds.withColumn("_slice", F.col("_slice") + 1)

    group = ["user_id", "merchant", day]
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    per_slice = rows.groupBy(*group, "_slice").agg(F.count("*").alias("_n"))
    # Their second lies before any that the ten-minute window reaches.
    repeats = per_slice.select(*group, "_slice", F.sum("_n").over(earlier).alias("_placed"), (F.col("_slice") * length - 2 * seconds).alias("_sec")).where("_placed > 0")

    both = rows.unionByName(before_slice, allowMissingColumns=True).unionByName(repeats, allowMissingColumns=True).repartition(*user_day, "_slice")
    trailing = Window.partitionBy(*user_day, "_slice").orderBy("_sec").rangeBetween(-seconds, 0)
    position = Window.partitionBy(*user_day, "_slice", "merchant").orderBy(F.col("_is_row").asc_nulls_first(), F.col(ts).asc_nulls_last(), KEY).rowsBetween(Window.unboundedPreceding, 0)
    counted = both.withColumn("txn_count_10min", F.sum("_timed").over(trailing)).withColumn("_place", F.sum("_placed").over(position))
    repeat_count = F.least("_place", F.lit(preceding + 1)).cast("long").alias("merchant_repeat_count")
    return counted.where("_is_row").select(*columns, "txn_count_10min", repeat_count)
