"""Cleaning on made-up dirty records: coercion, completeness, survivors and reject accounting."""

from __future__ import annotations

import datetime as dt

from riskledger.operators.clean import cleaning_rejects, clean_transactions, coerce_types
from riskledger.schema import LANDED_SCHEMA, RECORD_FIELDS

UP = dt.datetime(2024, 1, 2, 0, 0, 0)


def landed(spark, records, file_path="raw/transactions/year=2024/month=01/day=02/b1.json"):
    rows = [tuple(r.get(f) for f in RECORD_FIELDS) + (r.get("file_path", file_path), UP) for r in records]
    return spark.createDataFrame(rows, LANDED_SCHEMA)


# Made-up dirty records for the test: copies, bad amounts, bad times, missing keys.
DIRTY = [
    {"transaction_id": "d1", "user_id": "u", "timestamp": "2024-01-01T10:00:00.000001", "amount": "10.5", "card_last4": "0042"},
    {"transaction_id": "d1", "user_id": "u", "timestamp": "2024-01-01T10:00:00.000001", "amount": "10.5", "card_last4": "0042"},
    {"transaction_id": "d1", "user_id": "u", "timestamp": "2024-01-01T11:00:00", "amount": "99"},
    {"transaction_id": "d2", "user_id": "u", "timestamp": "2024-01-01T09:00:00", "amount": "abc"},
    {"transaction_id": "d2", "user_id": "u", "timestamp": "2024-01-01T10:00:00", "amount": "20"},
    {"transaction_id": "d3", "user_id": "u", "timestamp": "not-a-time", "amount": "30"},
    {"transaction_id": "d4", "user_id": "u", "timestamp": "2024-01-01T10:00:00", "amount": "-5", "is_fraud_label": "maybe"},
    {"transaction_id": "d5", "user_id": "u", "timestamp": "2024-01-01T10:00:00", "amount": "NaN"},
    {"transaction_id": "d6", "timestamp": "2024-01-01T10:00:00", "amount": "1"},
    {"user_id": "u", "timestamp": "2024-01-01T10:00:00", "amount": "1"},
]


def test_dirty_survivors(spark):
    out = {r["transaction_id"]: r for r in clean_transactions(landed(spark, DIRTY)).collect()}
    assert sorted(out) == ["d1", "d2", "d3", "d4"]
    assert out["d1"]["amount"] == 10.5 and out["d1"]["card_last4"] == "0042"
    assert out["d1"]["timestamp"] == dt.datetime(2024, 1, 1, 10, 0, 0, 1)
    assert out["d2"]["amount"] == 20.0
    assert out["d3"]["timestamp"] is None and out["d3"]["date_partition"] is None and out["d3"]["hour_partition"] is None
    assert out["d4"]["amount"] == -5.0 and out["d4"]["is_fraud_label"] is None


def test_coercion_forms(spark):
    texts = [
        (" 1e3 ", "2024-03-05 10:59:59.999999", " TRUE "),
        ("1,250.00", "2024-02-30T10:00:00", "0"),
        ("$40.00", "2024-03-05T10:59:43.1234567", "yes"),
        ("+.5", "2024-03-05T10:59", "N"),
        ("", "2024-03-05T10:59:43+01:00", "unknown"),
    ]
    recs = [{"transaction_id": f"t{i}", "user_id": "u", "amount": a, "timestamp": t, "is_fraud_label": lab} for i, (a, t, lab) in enumerate(texts)]
    got = {r["transaction_id"]: r for r in coerce_types(landed(spark, recs)).collect()}
    assert got["t0"]["amount"] == 1000.0
    assert got["t0"]["timestamp"] == dt.datetime(2024, 3, 5, 10, 59, 59, 999999)
    assert got["t0"]["is_fraud_label"] is True
    assert got["t1"]["amount"] is None and got["t1"]["timestamp"] is None and got["t1"]["is_fraud_label"] is False
    assert got["t2"]["amount"] is None and got["t2"]["timestamp"] is None and got["t2"]["is_fraud_label"] is True
    assert got["t3"]["amount"] == 0.5 and got["t3"]["timestamp"] is None and got["t3"]["is_fraud_label"] is False
    assert got["t4"]["amount"] is None and got["t4"]["timestamp"] is None and got["t4"]["is_fraud_label"] is None


def test_rejects_account_for_every_row(spark):
    two_files = DIRTY + [dict(r, file_path="raw/transactions/year=2024/month=01/day=02/b2.json") for r in DIRTY[:5]]
    raw = landed(spark, two_files)
    rejects = {(r["file_path"].rsplit("/", 1)[1], r["reason"]): r["rejected_rows"] for r in cleaning_rejects(raw).collect()}
    kept = clean_transactions(raw).count()
    assert sum(rejects.values()) + kept == len(two_files)
    assert rejects[("b1.json", "missing_transaction_id")] == 1
    assert rejects[("b1.json", "missing_user_id")] == 1
    assert rejects[("b1.json", "bad_amount")] == 2


def test_rejects_do_not_depend_on_the_layout(spark, sf001):
    from pyspark.sql import functions as F

    from riskledger.operators.clean import clean_transactions, rejected_rows
    from riskledger.schema import LANDED_SCHEMA

    raw = spark.read.schema(LANDED_SCHEMA).parquet(f"{sf001}/txn_landed.parquet")
    raw = raw.unionByName(raw.limit(50)).repartition(7)
    want = raw.count() - clean_transactions(raw).count()
    assert rejected_rows(raw).count() == rejected_rows(raw.repartition(3, F.rand())).count() == want
