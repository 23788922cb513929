"""A learned alternative to the fixed rule weights: logistic regression on the ground-truth label.

Features are the rule inputs and outputs (amount, window counts, the four
flags, whether the card was used abroad or in a listed country, the hour).
Rows are split into training and held-out sets by a hash of the transaction
id, so the split is the same on every run and any partitioning. Training is
Spark ML's distributed optimiser; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.config import DEFAULT_RULES, RuleConfig
from riskledger.schema import KEY

FEATURES: tuple[str, ...] = (
    "log_amount",
    "txn_count_10min",
    "merchant_repeat_count",
    "geo",
    "high_amount",
    "velocity",
    "merchant_abuse",
    "abroad",
    "risky_country",
    "hour_partition",
)


def _flag(c: str):
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0))


def _div(a: str, b: str):
    return F.when(F.col(b) > 0, F.col(a) / F.col(b))


def model_features(scored: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Numeric features and the 0/1 label for scored rows with a known label."""
    country = F.col("transaction_country")
    return scored.where(F.col("is_fraud_label").isNotNull()).select(
        KEY,
        F.col("is_fraud_label").cast("double").alias("label"),
        F.log1p(F.greatest(F.col("amount"), F.lit(0.0))).alias("log_amount"),
        F.col("txn_count_10min").cast("double").alias("txn_count_10min"),
        F.col("merchant_repeat_count").cast("double").alias("merchant_repeat_count"),
        _flag("flag_geo_anomaly").alias("geo"),
        _flag("flag_high_amount").alias("high_amount"),
        _flag("flag_velocity").alias("velocity"),
        _flag("flag_merchant_abuse").alias("merchant_abuse"),
        F.coalesce((country != F.col("user_home_country")).cast("double"), F.lit(0.0)).alias("abroad"),
        F.coalesce(country.isin(*rules.risky_countries).cast("double"), F.lit(0.0)).alias("risky_country"),
        F.col("hour_partition").cast("double").alias("hour_partition"),
        F.col("is_flagged_fraud").alias("rule_verdict"),
    )


def holdout_split(features: DataFrame, test_percent: int = 20) -> tuple[DataFrame, DataFrame]:
    """Deterministic train / held-out split by a hash of the transaction id."""
    bucket = F.pmod(F.xxhash64(F.col(KEY)), F.lit(100))
    return features.where(bucket >= test_percent), features.where(bucket < test_percent)


def fit_fraud_model(train: DataFrame, model_path: str, reg_param: float = 0.01) -> PipelineModel:
    """Fit the feature assembler and a class-weighted logistic regression, saved at ``model_path``.

    The model is returned as loaded back from storage: that is the form other
    jobs use, and it carries no training summary tied to this session.
    """
    positives = F.avg("label")
    rate = train.agg(positives.alias("r")).first()["r"] or 0.5
    weighted = train.withColumn("weight", F.when(F.col("label") == 1.0, 1.0 - rate).otherwise(rate))
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=reg_param, maxIter=50),
    ]
    Pipeline(stages=stages).fit(weighted).write().overwrite().save(model_path)
    return PipelineModel.load(model_path)


def evaluate(model: PipelineModel, rows: DataFrame, split: str) -> DataFrame:
    """One metrics row for ``rows``: size, positives, AUC, accuracy, precision and recall of model and rules."""
    pred = model.transform(rows)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(pred)
    hit = F.col("prediction") == 1.0
    pos = F.col("label") == 1.0
    rule_hit = F.coalesce(F.col("rule_verdict"), F.lit(False))
    m = pred.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(pos, 1)).alias("positives"),
        F.count(F.when(hit == pos, 1)).alias("_correct"),
        F.count(F.when(hit, 1)).alias("_hits"),
        F.count(F.when(hit & pos, 1)).alias("_true_hits"),
        F.count(F.when(rule_hit, 1)).alias("_rule_hits"),
        F.count(F.when(rule_hit & pos, 1)).alias("_rule_true_hits"),
    )
    return m.select(
        F.lit(split).alias("split"),
        F.col("rows").cast("long"),
        F.col("positives").cast("long"),
        F.lit(float(auc)).alias("auc"),
        _div("_correct", "rows").alias("accuracy"),
        _div("_true_hits", "_hits").alias("precision"),
        _div("_true_hits", "positives").alias("recall"),
        _div("_rule_true_hits", "_rule_hits").alias("rule_precision"),
        _div("_rule_true_hits", "positives").alias("rule_recall"),
    )


def fraud_label_model(scored: DataFrame, model_path: str, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Train on most labelled rows, save the model, and report model and rule metrics on both splits.

    The features are stored once beside the model: training and metrics read them several times, and scoring is costly.
    """
    stored = f"{model_path.rstrip('/')}-features"
    model_features(scored, rules).write.mode("overwrite").parquet(stored)
    train, test = holdout_split(scored.sparkSession.read.parquet(stored))
    model = fit_fraud_model(train, model_path)
    return evaluate(model, train, "train").unionByName(evaluate(model, test, "held_out"))
