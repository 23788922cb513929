"""Reports over the scored table.

"Flagged" means ``is_flagged_fraud`` is true; a null verdict counts in totals
but not as fraud. Money is summed as decimals and rates are integer ratios,
each rounded once to two places, half away from zero. Every sort ends with
the report's key so the order is total.

All reports are grouped aggregates with partial (map-side) aggregation, so a
hot user or merchant is combined inside each map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.functions.money import exact_avg_2dp, exact_pct_2dp, money_sum_2dp
from riskledger.schema import DAY, HOUR

FLAGGED = "is_flagged_fraud"


def _count_true(c: Column) -> Column:
    return F.count(F.when(c, F.lit(1)))


def daily_summary(scored: DataFrame) -> DataFrame:
    """One row per day, newest first: rows, flagged rows, flagged rate, total and flagged amount."""
    agg = scored.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("total_txns"),
        _count_true(F.col(FLAGGED)).alias("fraud_count"),
        money_sum_2dp("amount").alias("total_amount"),
        money_sum_2dp("amount", F.col(FLAGGED)).alias("fraud_amount"),
    )
    return agg.select(
        DAY,
        "total_txns",
        "fraud_count",
        exact_pct_2dp(F.col("fraud_count"), F.col("total_txns")).alias("fraud_rate_pct"),
        "total_amount",
        "fraud_amount",
    ).orderBy(F.col(DAY).desc_nulls_last())


def high_value_flagged(scored: DataFrame, above: float = 5000.0) -> DataFrame:
    """Every flagged row strictly above ``above``, largest first, with its rule flags."""
    return (
        scored.where(F.col(FLAGGED) & (F.col("amount") > F.lit(above)))
        .select(
            "transaction_id",
            "user_id",
            "timestamp",
            "amount",
            "merchant",
            "transaction_country",
            "user_home_country",
            "fraud_score",
            "flag_geo_anomaly",
            "flag_high_amount",
            "flag_velocity",
            "flag_merchant_abuse",
        )
        .orderBy(F.col("amount").desc(), F.col("transaction_id").asc())
    )


def user_summary(scored: DataFrame) -> DataFrame:
    """Per-user totals over all scored rows, flagged or not."""
    return scored.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_txns"),
        _count_true(F.col(FLAGGED)).alias("fraud_count"),
        money_sum_2dp("amount").alias("total_spent"),
        money_sum_2dp("amount", F.col(FLAGGED)).alias("fraud_amount"),
        F.max("fraud_score").cast("int").alias("max_fraud_score"),
    )


def top_flagged_users(scored: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most flagged rows (at least one), ties by user id."""
    return (
        user_summary(scored)
        .where(F.col("fraud_count") >= 1)
        .orderBy(F.col("fraud_count").desc(), F.col("user_id").asc())
        .limit(k)
    )


def merchant_summary(scored: DataFrame) -> DataFrame:
    """One row per merchant, most flagged first: rows, flagged rows, rate and mean amount."""
    agg = scored.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("total_txns"),
        _count_true(F.col(FLAGGED)).alias("fraud_count"),
        exact_avg_2dp("amount", F.count(F.lit(1))).alias("avg_txn_amount"),
    )
    return agg.select(
        "merchant",
        "total_txns",
        "fraud_count",
        exact_pct_2dp(F.col("fraud_count"), F.col("total_txns")).alias("fraud_rate_pct"),
        "avg_txn_amount",
    ).orderBy(F.col("fraud_count").desc(), F.col("merchant").asc_nulls_first())


def country_summary(scored: DataFrame) -> DataFrame:
    """One row per transaction country, highest rounded flagged rate first, with the amount at risk."""
    agg = scored.groupBy("transaction_country").agg(
        F.count(F.lit(1)).alias("total_txns"),
        _count_true(F.col(FLAGGED)).alias("flagged_count"),
        money_sum_2dp("amount", F.col(FLAGGED)).alias("at_risk_amount"),
    )
    return agg.select(
        "transaction_country",
        "total_txns",
        "flagged_count",
        exact_pct_2dp(F.col("flagged_count"), F.col("total_txns")).alias("fraud_rate_pct"),
        "at_risk_amount",
    ).orderBy(F.col("fraud_rate_pct").desc(), F.col("transaction_country").asc_nulls_first())


def hourly_summary(scored: DataFrame) -> DataFrame:
    """Rows, flagged rows and amount per UTC day and hour."""
    return (
        scored.groupBy(DAY, HOUR)
        .agg(
            F.count(F.lit(1)).alias("total_txns"),
            _count_true(F.col(FLAGGED)).alias("fraud_count"),
            money_sum_2dp("amount").alias("total_amount"),
        )
        .orderBy(DAY, HOUR)
    )


def score_distribution(scored: DataFrame) -> DataFrame:
    """Rows per fraud score (null is its own score) and how many carry a true label."""
    return (
        scored.groupBy("fraud_score")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            _count_true(F.col("is_fraud_label")).alias("labelled_fraud"),
        )
        .orderBy(F.col("fraud_score").asc_nulls_first())
    )


def rule_coverage(scored: DataFrame) -> DataFrame:
    """Per day, how often each rule fires, how many rows are flagged and how many geo verdicts are unknown."""
    return (
        scored.groupBy(DAY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            _count_true(F.col("flag_geo_anomaly")).alias("geo"),
            _count_true(F.col("flag_high_amount")).alias("high_amount"),
            _count_true(F.col("flag_velocity")).alias("velocity"),
            _count_true(F.col("flag_merchant_abuse")).alias("merchant_abuse"),
            _count_true(F.col(FLAGGED)).alias("flagged"),
            F.count(F.when(F.col("flag_geo_anomaly").isNull(), F.lit(1))).alias("geo_unknown"),
        )
        .orderBy(DAY)
    )


def user_day_activity(scored: DataFrame) -> DataFrame:
    """Per user and day: rows, peak window counts, flagged rows and amount."""
    return scored.groupBy("user_id", DAY).agg(
        F.count(F.lit(1)).alias("txns"),
        F.max("txn_count_10min").cast("long").alias("peak_10min"),
        F.max("merchant_repeat_count").cast("long").alias("peak_merchant_repeat"),
        _count_true(F.col(FLAGGED)).alias("flagged"),
        money_sum_2dp("amount").alias("amount_total"),
    )
