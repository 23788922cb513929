"""The learned fraud score."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskledger.operators.clean import clean_transactions
from riskledger.operators.model import fraud_label_model
from riskledger.operators.rules import score_transactions
from tests.test_storage import _record, landed, scratch


def test_training_and_metrics_compute_the_scored_rows_once(spark):
    rows = [_record(f"t{i}", f"2024-01-01T10:{i % 60:02d}:00", f"{10 + i}.00", f"u{i}", is_fraud_label="true" if i % 3 else "false") for i in range(60)]
    read = spark.sparkContext.accumulator(0)

    def counted(amount):
        read.add(1)
        return amount

    scored = score_transactions(clean_transactions(landed(spark, rows, "f")))
    found = fraud_label_model(scored.withColumn("amount", F.udf(counted, "double").asNondeterministic()("amount")), f"{scratch()}/model").collect()
    assert sum(r["rows"] for r in found) == 60 and read.value == 60
