"""Stored tables, raw files and incremental loads, on rows the tests build."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from types import SimpleNamespace

import pyspark.sql.functions as F
import pytest

from riskledger.operators import clean as cleaning
from riskledger.operators.clean import clean_transactions
from riskledger.operators.merge import merge_scored
from riskledger.operators.rules import score_transactions
from riskledger.plans import jobs
from riskledger.schema import CLEANED_SCHEMA, LANDED_SCHEMA, RECORD_FIELDS, SCORED_SCHEMA
from riskledger.session import shared_root
from riskledger.sources import tables


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


# Records built here are made up for the tests.
def _record(tid, ts, amount="10.00", user="u1", **extra):
    rec = dict.fromkeys(RECORD_FIELDS)
    rec.update(transaction_id=tid, user_id=user, timestamp=ts, amount=amount, currency="USD", merchant="M0",
               transaction_country="US", user_home_country="US", card_last4="0007", is_fraud_label="false")
    rec.update(extra)
    return rec


def landed(spark, records, file_path, upload=dt.datetime(2024, 1, 5, 12, 0, 0)):
    rows = [tuple(r[f] for f in RECORD_FIELDS) + (file_path, upload) for r in records]
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def files_by_day(root):
    out = {}
    for d in sorted(os.listdir(root)):
        if d.startswith("date_partition="):
            out[d] = sorted((f, os.path.getmtime(os.path.join(root, d, f))) for f in os.listdir(os.path.join(root, d)) if f.endswith(".parquet"))
    return out


def test_overwrite_days_keeps_other_days_and_undated(spark):
    root = os.path.join(scratch(), "cleaned")
    first = landed(spark, [_record("a", "2024-01-01T10:00:00"), _record("b", "2024-01-02T10:00:00"), _record("c", None)], "f1")
    tables.write_table(clean_transactions(first), root)
    before = files_by_day(root)
    assert all(len(v) == 1 for v in before.values()) and len(before) == 3
    second = landed(spark, [_record("d", "2024-01-02T11:00:00")], "f2")
    tables.overwrite_days(clean_transactions(second), root)
    after = files_by_day(root)
    assert after["date_partition=2024-01-01"] == before["date_partition=2024-01-01"]
    assert after["date_partition=__HIVE_DEFAULT_PARTITION__"] == before["date_partition=__HIVE_DEFAULT_PARTITION__"]
    ids = {r["transaction_id"] for r in tables.read_table(spark, root).collect()}
    assert ids == {"a", "c", "d"}


def test_scan_days_missing_and_null(spark):
    root = os.path.join(scratch(), "never-written")
    assert tables.scan_days(spark, root, [dt.date(2024, 1, 1)]).count() == 0
    real = os.path.join(scratch(), "cleaned")
    tables.write_table(clean_transactions(landed(spark, [_record("a", "2024-01-01T10:00:00"), _record("c", None)], "f")), real)
    assert tables.scan_days(spark, real, []).count() == 0
    assert [r["transaction_id"] for r in tables.scan_days(spark, real, [None]).collect()] == ["c"]
    plan = tables.scan_days(spark, real, [dt.date(2024, 1, 1)])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date_partition" in plan


def test_incremental_loads_equal_one_batch(spark):
    base = scratch()
    recs = [_record(f"t{i}", f"2024-01-0{1 + i % 3}T10:{i % 60:02d}:00", f"{100 + i}.25", user=f"u{i % 4}") for i in range(60)]
    parts = [landed(spark, recs[k::3], f"raw/transactions/f{k}.json") for k in range(3)]
    one = os.path.join(base, "one")
    jobs.run_load(spark, parts[0].unionByName(parts[1]).unionByName(parts[2]), f"{one}/c", f"{one}/s")
    many = os.path.join(base, "many")
    for p in parts:
        jobs.run_load(spark, p, f"{many}/c", f"{many}/s")
    replay = jobs.run_load(spark, parts[1], f"{many}/c", f"{many}/s")
    assert replay.new_rows == 20 and replay.merged_rows == replay.existing_rows
    def rows(root, schema):
        return sorted(tuple(r) for r in tables.read_table(spark, root, schema).collect())
    assert rows(f"{one}/c", CLEANED_SCHEMA) == rows(f"{many}/c", CLEANED_SCHEMA)
    assert rows(f"{one}/s", SCORED_SCHEMA) == rows(f"{many}/s", SCORED_SCHEMA)


def test_clean_job_compares_only_rows_whose_id_may_come_again(spark, monkeypatch):
    compared, original = [], cleaning.dedupe_by_key

    def counted(df, *args, **kwargs):
        compared.append(df.count())
        return original(df, *args, **kwargs)

    monkeypatch.setattr(cleaning, "dedupe_by_key", counted)
    recs = [_record(f"t{i}", "2024-01-01T10:00:00", "5.00") for i in range(400)]
    root = f"{scratch()}/cleaned"
    first = jobs.clean_job(spark, landed(spark, recs[:300] + recs[:3], "raw/transactions/f1.json"), root)
    second = jobs.clean_job(spark, landed(spark, recs[298:], "raw/transactions/f2.json"), root)
    assert (first.new_rows, second.new_rows, second.existing_rows, second.merged_rows) == (300, 102, 300, 400)
    assert len(compared) == 4 and max(compared) < 20


def _write_json_file(path, recs):
    import json

    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        for r in recs:
            fh.write(json.dumps({k: v for k, v in r.items() if v is not None}) + "\n")


MOVED = [
    [_record("A", "2024-01-05T10:00:00"), _record("B", "2024-01-04T10:00:00")],
    [_record("A", "2024-01-04T10:00:00"), _record("B", "2024-01-05T10:00:00")],
]


def days_of(spark, root, schema):
    return sorted((r["transaction_id"], str(r["date_partition"])) for r in tables.read_table(spark, root, schema).collect())


def test_rows_that_move_to_another_day_leave_the_old_one(spark):
    base = scratch()
    jobs.run_load(spark, landed(spark, MOVED[0], "f1"), f"{base}/c", f"{base}/s")
    for _ in range(2):  # a replay changes nothing
        report = jobs.run_load(spark, landed(spark, MOVED[1], "f2"), f"{base}/c", f"{base}/s")
        want = [("A", "2024-01-04"), ("B", "2024-01-04")]
        assert days_of(spark, f"{base}/c", CLEANED_SCHEMA) == days_of(spark, f"{base}/s", SCORED_SCHEMA) == want
        assert report.merged_rows == report.scored_rows == 2


def test_cluster_without_shared_folder_is_an_error():
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda *_: None), sparkContext=SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(session)


def test_merge_scored_prefers_fresh_rows_of_any_day(spark):
    stored = score_transactions(clean_transactions(landed(spark, [
        _record("a", "2024-01-04T10:00:00", "1.00"), _record("b", "2024-01-04T11:00:00"), _record("c", "2024-01-05T10:00:00", "2.00"), _record("d", "2024-01-06T10:00:00"),
    ], "f1")))
    fresh = score_transactions(clean_transactions(landed(spark, [_record("a", "2024-01-04T09:00:00", "9.00"), _record("c", "2024-01-04T12:00:00", "8.00")], "f2")))
    got = sorted((r["transaction_id"], str(r["date_partition"]), r["amount"]) for r in merge_scored(stored, fresh).collect())
    assert got == [("a", "2024-01-04", 9.0), ("b", "2024-01-04", 10.0), ("c", "2024-01-04", 8.0)]
