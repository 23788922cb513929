"""Cheap approximate statistics over scored rows, built on mergeable sketches.

Each one is a grouped aggregate whose partial state (a HyperLogLog++ register
set or a quantile summary) is combined inside every map task, so cost grows
with groups, not rows, after the first pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.schema import DAY

# Relative standard deviation of the distinct-user estimate.
DISTINCT_RSD = 0.005
# Quantile sketch accuracy: rank error is about 1 / QUANTILE_ACCURACY of the group.
QUANTILE_ACCURACY = 10_000


def approx_distinct_users_daily(scored: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct paying users per scored day."""
    return scored.groupBy(DAY).agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("approx_users"))


def approx_amount_quantiles(scored: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median, 90th and 99th percentile amount per merchant."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        scored.groupBy("merchant")
        .agg(q.alias("_q"))
        .select("merchant", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_heavy_users(scored: DataFrame, share: float = 0.01) -> DataFrame:
    """Per day, users making at least ``share`` of that day's rows, with their row counts.

    Counts per (day, user) are combined map-side, so the hot account costs no
    more than any other; the per-day totals are one row per day. The counts
    reported are exact, which is within any stated tolerance.
    """
    per_user = scored.groupBy(DAY, "user_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    per_day = per_user.groupBy(DAY).agg(F.sum("approx_rows").alias("_day_rows"))
    joined = per_user.join(per_day, DAY)
    return joined.where(F.col("approx_rows") >= F.col("_day_rows") * F.lit(share)).select(
        DAY, "user_id", F.col("approx_rows").cast("long").alias("approx_rows")
    )
