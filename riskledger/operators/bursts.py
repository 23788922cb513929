"""Bursts of rapid payments: runs of a user's transactions with small gaps, within one day.

Rows in the same second always share a burst, so rows are first reduced to
one per (user, day, second), at most 86,400 per user and day. The run
detection (a gap flag and a running sum) then works on that bounded series,
never on a hot account's raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskledger.functions.money import large_money, money, total_2dp
from riskledger.schema import DAY


def velocity_bursts(dated: DataFrame, gap_seconds: int = 600, min_rows: int = 6) -> DataFrame:
    """Maximal runs with at most ``gap_seconds`` between neighbours, ``min_rows`` or more rows long."""
    keys = ["user_id", DAY]
    per_second = (
        dated.withColumn("_sec", F.unix_seconds("timestamp"))
        .groupBy(*keys, "_sec")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(money("amount")).alias("_amount"),
            F.sum(large_money("amount")).alias("_large"),
            F.min("timestamp").alias("_first"),
            F.max("timestamp").alias("_last"),
        )
    )
    order = Window.partitionBy(*keys).orderBy("_sec")
    gap = F.col("_sec") - F.lag("_sec").over(order)
    starts = per_second.withColumn("_start", F.when(gap.isNull() | (gap > gap_seconds), 1).otherwise(0))
    runs = starts.withColumn("_run", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        runs.groupBy(*keys, "_run")
        .agg(
            F.min("_first").alias("burst_start"),
            F.max("_last").alias("burst_end"),
            F.sum("_n").cast("long").alias("txns"),
            total_2dp(F.sum("_amount"), F.sum("_large")).alias("total_amount"),
        )
        .where(F.col("txns") >= min_rows)
        .select(*keys, "burst_start", "burst_end", "txns", "total_amount")
    )
