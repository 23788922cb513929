"""Queries without reference SQL, checked against plain Python over the same tables."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter, defaultdict

import pandas as pd
import pytest

from riskledger.operators import approx
from riskledger.plans import runs


def _python_problem(line: str):
    if line.strip() == "":
        return "blank"
    try:
        value = json.loads(line, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "not_json"
    return None if isinstance(value, dict) else "not_object"


def _write_line_files(lines: pd.DataFrame) -> str:
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for path, group in lines.groupby("file_path"):
        full = os.path.join(root, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8", newline="") as fh:
            fh.writelines(f"{line}\n" for line in group.sort_values("line_no")["line"])
    return root


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def test_sketches_within_stated_error(spark, sf001):
    scored = runs.scored(spark, sf001)
    pdf = scored.select("date_partition", "user_id", "merchant", "amount").toPandas()
    for r in approx.approx_distinct_users_daily(scored).collect():
        exact = pdf[pdf.date_partition == r["date_partition"]].user_id.nunique()
        assert abs(r["approx_users"] - exact) <= max(1, 0.02 * exact)
    for r in approx.approx_amount_quantiles(scored).collect():
        group = pdf[pdf.merchant.isna()] if r["merchant"] is None else pdf[pdf.merchant == r["merchant"]]
        amounts = sorted(group.amount)
        n = len(amounts)
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            rank = sum(1 for a in amounts if a <= est)
            exact = next(v for v in amounts if sum(1 for a in amounts if a <= v) >= q * n)
            assert abs(rank - q * n) <= 0.01 * n + 1 or abs(est - exact) <= 0.02 * abs(exact)
    per_day = defaultdict(Counter)
    for d, u in zip(pdf.date_partition, pdf.user_id):
        per_day[d][u] += 1
    got = {(r["date_partition"], r["user_id"]): r["approx_rows"] for r in approx.approx_heavy_users(scored).collect()}
    for d, users in per_day.items():
        n = sum(users.values())
        for u, c in users.items():
            if c >= 0.01 * n:
                assert abs(got[(d, u)] - c) <= 0.001 * n
            elif c < 0.008 * n:
                assert (d, u) not in got


def test_fraud_model_beats_chance_on_held_out_rows(spark, sf001):
    rows = {r["split"]: r for r in runs.fraud_label_model(spark, sf001).collect()}
    assert set(rows) == {"train", "held_out"}
    held = rows["held_out"]
    assert held["rows"] > 0 and held["positives"] > 0
    assert held["auc"] > 0.7
