"""Rule boundaries on hand-built rows: window counts, flags and scores, nulls included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskledger.operators.rules import score_transactions
from riskledger.operators.windows import add_window_counts, trailing_row_count, trailing_time_count
from riskledger.schema import CLEANED_SCHEMA

# id, user, time, amount, merchant, country, home, expected 10-minute count, repeat count, score
CASES = [
    ("g1", "g1", "2024-01-01 10:00:00", 10.0, "M0", "KP", "US", 1, 1, 40),
    ("g2", "g2", "2024-01-01 10:00:00", 10.0, "M0", "BR", "BR", 1, 1, 0),
    ("g3", "g3", "2024-01-01 10:00:00", 10.0, "M0", "CH", "US", 1, 1, 0),
    ("g4", "g4", "2024-01-01 10:00:00", 4000.0, "M0", None, "US", 1, 1, None),
    ("g5", "g5", "2024-01-01 10:00:00", 10.0, "M0", "US", None, 1, 1, 0),
    ("g6", "g6", "2024-01-01 10:00:00", 10.0, "M0", "NG", None, 1, 1, None),
    ("h1", "h1", "2024-01-01 10:00:00", 3000.0, "M0", "US", "US", 1, 1, 0),
    ("h2", "h2", "2024-01-01 10:00:00", 3000.01, "M0", "US", "US", 1, 1, 30),
    ("v1", "v", "2024-01-01 10:00:00", 10.0, "M1", "US", "US", 1, 1, 0),
    ("v2", "v", "2024-01-01 10:02:00", 10.0, "M2", "US", "US", 2, 1, 0),
    ("v3", "v", "2024-01-01 10:04:00", 10.0, "M3", "US", "US", 3, 1, 0),
    ("v4", "v", "2024-01-01 10:06:00", 10.0, "M4", "US", "US", 4, 1, 0),
    ("v5", "v", "2024-01-01 10:10:00.1", 10.0, "M5", "US", "US", 6, 1, 20),
    ("v6", "v", "2024-01-01 10:10:00.9", 4000.0, "M6", "US", "US", 6, 1, 50),
    ("v7", "v", "2024-01-01 10:12:01", 10.0, "M7", "US", "US", 5, 1, 0),
    ("m1", "m", "2024-01-01 01:00:00", 10.0, "M0", "US", "US", 1, 1, 0),
    ("m2", "m", "2024-01-01 02:00:00", 10.0, "M0", "US", "US", 1, 2, 0),
    ("m3", "m", "2024-01-01 03:00:00", 600.0, "M0", "US", "US", 1, 3, 0),
    ("m4", "m", "2024-01-01 04:00:00", 600.0, "M0", "US", "US", 1, 4, 10),
    ("m5", "m", "2024-01-01 05:00:00", 500.0, "M0", "US", "US", 1, 5, 0),
    ("m6", "m", "2024-01-01 06:00:00", 4000.0, "M0", "US", "US", 1, 6, 40),
    ("m7", "m", "2024-01-01 23:59:59", 600.0, "M0", "US", "US", 1, 6, 10),
    ("m8", "m", "2024-01-02 00:00:00", 600.0, "M0", "US", "US", 1, 1, 0),
    # An undated row is stored but never scored.
    ("u1", "m", None, 600.0, "M0", "US", "US", None, None, None),
    # A null merchant forms its own group.
    ("n1", "n", "2024-01-01 10:00:00", 600.0, None, "US", "US", 1, 1, 0),
    ("n2", "n", "2024-01-01 10:00:01", 600.0, None, "US", "US", 2, 2, 0),
]


def _ts(text):
    if text is None:
        return None
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt)


def cleaned_rows(spark):
    rows = []
    for tid, user, ts, amount, merchant, country, home, *_ in CASES:
        t = _ts(ts)
        rows.append(
            (tid, user, t, amount, "USD", merchant, "cat", country, home, "0042", "192.0.2.1", "d", False,
             t.date() if t else None, t.hour if t else None)
        )
    return spark.createDataFrame(rows, CLEANED_SCHEMA)


def test_rule_boundaries(spark):
    scored = {r["transaction_id"]: r for r in score_transactions(cleaned_rows(spark)).collect()}
    for tid, *_, w1, w2, score in CASES:
        if w1 is None:
            assert tid not in scored
            continue
        row = scored[tid]
        assert row["txn_count_10min"] == w1, tid
        assert row["merchant_repeat_count"] == w2, tid
        assert row["fraud_score"] == score, tid
        assert row["is_flagged_fraud"] == (None if score is None else score >= 40), tid


@pytest.mark.parametrize("hour", [23, 10])
@pytest.mark.parametrize("count", [lambda d: trailing_row_count(trailing_time_count(d)), add_window_counts, score_transactions])
def test_hot_user_matches_plain_windows(spark, count, hour):
    # Made-up hot account: many rows in the same seconds, at few merchants, across midnight or a full hour.
    base = dt.datetime(2024, 1, 1, hour, 50, 0)
    rows = []
    for i in range(3000):
        t = base + dt.timedelta(seconds=(i * 7) % 1500, microseconds=i)
        rows.append((f"t{i:05d}", "hot" if i % 3 else f"u{i % 11}", t, float(i % 900), "USD", f"M{i % 3}", "c",
                     "US", "US", "0001", "ip", "d", False, t.date(), t.hour))
    d = spark.createDataFrame(rows, CLEANED_SCHEMA)
    got = count(d)
    w1 = Window.partitionBy("user_id", "date_partition").orderBy(F.unix_seconds("timestamp")).rangeBetween(-600, 0)
    w2 = Window.partitionBy("user_id", "merchant", "date_partition").orderBy("timestamp", "transaction_id").rowsBetween(-5, 0)
    want = d.select("transaction_id", F.count(F.lit(1)).over(w1).alias("a"), F.count(F.lit(1)).over(w2).alias("b"))
    joined = got.join(want, "transaction_id")
    assert joined.count() == 3000
    assert joined.where("a != txn_count_10min or b != merchant_repeat_count").count() == 0


def test_score_plan_shape(spark):
    plan = score_transactions(cleaned_rows(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The rows are shuffled once and joined with nothing.
    assert plan.count("REPARTITION_BY_COL") == 1 and "Join" not in plan
