"""How the rule verdict compares with the ground-truth label.

Each report is one aggregate pass over the scored rows; the per-rule and
per-threshold rows are unpivoted from that single result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rule names in report order, with the scored column each one reads.
RULE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("geo", "flag_geo_anomaly"),
    ("high_amount", "flag_high_amount"),
    ("velocity", "flag_velocity"),
    ("merchant_abuse", "flag_merchant_abuse"),
    ("flagged", "is_flagged_fraud"),
)


def verdict_vs_label(scored: DataFrame) -> DataFrame:
    """Rows per (label, verdict) pair, null being a value of its own."""
    return scored.groupBy("is_fraud_label", "is_flagged_fraud").agg(F.count(F.lit(1)).alias("rows"))


def _ratio(num, den):
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(None).cast("double"))


def rule_precision(scored: DataFrame) -> DataFrame:
    """Per rule and for the verdict: fired, true hits, labelled frauds, precision and recall."""
    labelled = scored.where(F.col("is_fraud_label").isNotNull())
    truth = F.col("is_fraud_label")
    aggs = [F.count(F.when(truth, F.lit(1))).alias("labelled")]
    for name, col in RULE_COLUMNS:
        aggs.append(F.count(F.when(F.col(col), F.lit(1))).alias(f"{name}_fired"))
        aggs.append(F.count(F.when(F.col(col) & truth, F.lit(1))).alias(f"{name}_hits"))
    totals = labelled.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("rule"), F.col(f"{name}_fired").alias("fired"), F.col(f"{name}_hits").alias("true_hits"))
            for name, _ in RULE_COLUMNS
        ]
    )
    per_rule = totals.select(F.inline(rows), "labelled")
    return per_rule.select(
        "rule",
        F.col("fired").cast("long").alias("fired"),
        F.col("true_hits").cast("long").alias("true_hits"),
        F.col("labelled").cast("long").alias("labelled"),
        _ratio(F.col("true_hits"), F.col("fired")).alias("precision"),
        _ratio(F.col("true_hits"), F.col("labelled")).alias("recall"),
    )


def threshold_sweep(scored: DataFrame, thresholds: tuple[int, ...] = tuple(range(0, 101, 10))) -> DataFrame:
    """For each score threshold: rows reaching it, true hits among them, precision and recall."""
    rows = scored.where(F.col("fraud_score").isNotNull() & F.col("is_fraud_label").isNotNull())
    score, truth = F.col("fraud_score"), F.col("is_fraud_label")
    aggs = [F.count(F.when(truth, F.lit(1))).alias("labelled")]
    for t in thresholds:
        aggs.append(F.count(F.when(score >= t, F.lit(1))).alias(f"f{t}"))
        aggs.append(F.count(F.when((score >= t) & truth, F.lit(1))).alias(f"h{t}"))
    totals = rows.agg(*aggs)
    per_threshold = totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(t).cast("int").alias("threshold"), F.col(f"f{t}").alias("flagged"), F.col(f"h{t}").alias("true_hits"))
                    for t in thresholds
                ]
            )
        ),
        "labelled",
    )
    return per_threshold.select(
        "threshold",
        F.col("flagged").cast("long").alias("flagged"),
        F.col("true_hits").cast("long").alias("true_hits"),
        _ratio(F.col("true_hits"), F.col("flagged")).alias("precision"),
        _ratio(F.col("true_hits"), F.col("labelled")).alias("recall"),
    )
