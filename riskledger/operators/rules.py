"""The four fraud rules, the weighted score, the verdict and the whole scoring stage.

Nulls propagate on purpose: a missing country leaves the geo rule unknown,
and an unknown rule leaves the score and verdict unknown rather than
defaulting them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.config import DEFAULT_RULES, RuleConfig
from riskledger.operators import windows
from riskledger.schema import CLEANED_COLUMNS, DAY, KEY, SCORE_FIELDS


def flag_geo_anomaly(df: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """True when the transaction country is listed and differs from the home country."""
    country = F.col("transaction_country")
    return df.withColumn(
        "flag_geo_anomaly",
        (country != F.col("user_home_country")) & country.isin(*rules.risky_countries),
    )


def flag_high_amount(df: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """True when the amount is strictly above the limit."""
    return df.withColumn("flag_high_amount", F.col("amount") > F.lit(rules.high_amount_above))


def flag_velocity(df: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """True when the trailing ten-minute count is above the limit (six or more by default)."""
    return df.withColumn("flag_velocity", F.col("txn_count_10min") > F.lit(rules.velocity_above))


def flag_merchant_abuse(df: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """True for a purchase above the amount limit that is at least the fourth at that merchant that day."""
    return df.withColumn(
        "flag_merchant_abuse",
        (F.col("merchant_repeat_count") > F.lit(rules.merchant_above))
        & (F.col("amount") > F.lit(rules.merchant_amount_above)),
    )


def weighted_score(df: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Add ``fraud_score``: the weights of the rules that fired; null when any rule is unknown."""
    score = (
        F.col("flag_geo_anomaly").cast("int") * rules.weight_geo
        + F.col("flag_high_amount").cast("int") * rules.weight_high_amount
        + F.col("flag_velocity").cast("int") * rules.weight_velocity
        + F.col("flag_merchant_abuse").cast("int") * rules.weight_merchant
    )
    return df.withColumn("fraud_score", score.cast("int"))


def flag_by_score(df: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Add ``is_flagged_fraud``: the score reaches the threshold (inclusive); null with the score."""
    return df.withColumn("is_flagged_fraud", F.col("fraud_score") >= F.lit(rules.flag_at_least))


def dated(cleaned: DataFrame) -> DataFrame:
    """The cleaned rows that can be scored: those with a day."""
    return cleaned.where(F.col(DAY).isNotNull())


def add_window_counts(d: DataFrame, rules: RuleConfig = DEFAULT_RULES, day: str = DAY) -> DataFrame:
    """Add both window counts to dated cleaned rows; they start anew with each value of ``day``."""
    if rules.merchant_counts_above is not None:
        return add_merchant_count(windows.trailing_time_count(d, seconds=rules.velocity_seconds, day=day), rules, day)
    return windows.add_window_counts(d, rules.velocity_seconds, rules.merchant_preceding, day)


def add_merchant_count(d: DataFrame, rules: RuleConfig = DEFAULT_RULES, day: str = DAY) -> DataFrame:
    """Add the count behind the merchant rule alone."""
    above = rules.merchant_counts_above
    return windows.trailing_row_count(d, preceding=rules.merchant_preceding, day=day, counted=None if above is None else F.col("amount") > above)


def apply_rules(counted: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Add the four flags, the score and the verdict to rows with both window counts."""
    return (
        counted.transform(flag_geo_anomaly, rules)
        .transform(flag_high_amount, rules)
        .transform(flag_velocity, rules)
        .transform(flag_merchant_abuse, rules)
        .transform(weighted_score, rules)
        .transform(flag_by_score, rules)
    )


def score_transactions(cleaned: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """The whole scoring stage over cleaned rows: window counts, four flags, score and verdict.

    Undated rows are not scored and not returned. Windows run per user and UTC
    day, so any number of days is scored together without crossing midnight.
    """
    d = dated(cleaned).select(*CLEANED_COLUMNS)
    scored = apply_rules(add_window_counts(d, rules), rules)
    return scored.select(*CLEANED_COLUMNS, *SCORE_FIELDS.fieldNames())


def rule_change_backtest(cleaned: DataFrame, changed: RuleConfig, current: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Transactions whose score differs under a changed rule set, with both scores and verdicts and the label.

    Both sets are applied to the same rows in one pass; window counts are only
    computed again where the sets define them differently. Unknown scores equal
    each other, so rows whose score is null under both sets aren't listed.
    """
    old = {"fraud_score": "old_score", "is_flagged_fraud": "old_flagged"}
    rows = apply_rules(add_window_counts(dated(cleaned).select(*CLEANED_COLUMNS), current), current).withColumnsRenamed(old)
    if changed.velocity_seconds != current.velocity_seconds:
        rows = windows.trailing_time_count(rows.drop("txn_count_10min"), seconds=changed.velocity_seconds)
    if (changed.merchant_preceding, changed.merchant_counts_above) != (current.merchant_preceding, current.merchant_counts_above):
        rows = add_merchant_count(rows.drop("merchant_repeat_count"), changed)
    new = {"fraud_score": "new_score", "is_flagged_fraud": "new_flagged"}
    compared = apply_rules(rows, changed).withColumnsRenamed(new)
    return compared.where(~F.col("old_score").eqNullSafe(F.col("new_score"))).select(
        KEY, DAY, "old_score", "new_score", "old_flagged", "new_flagged", "is_fraud_label"
    )
