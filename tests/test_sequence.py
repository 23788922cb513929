"""Many files loaded in one pass leave what loading them one by one leaves."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from dataclasses import replace
from functools import reduce

import pytest

from riskledger.operators.reports import daily_summary
from riskledger.plans import jobs
from riskledger.schema import CLEANED_SCHEMA, SCORED_SCHEMA
from riskledger.sources import tables
from tests.test_storage import _record, landed, scratch


def made_up_files(spark, files: int, seed: int) -> list:
    """Made-up files whose transactions come again with another day, time, amount or account, or without a time."""
    rng = random.Random(seed)
    out = []
    for i in range(files):
        days = rng.sample(range(1, 6), 2)
        times = [f"2024-01-0{rng.choice(days)}T10:{rng.randrange(30):02d}:00" for _ in range(25)]
        rows = [_record(f"t{rng.randrange(40)}", rng.choice([t] * 9 + [None]), rng.choice(["10.00", "600.00", "3500.00", "x"]), f"u{rng.randrange(2)}",
                        transaction_country=rng.choice(["US", "US", "NG", None])) for t in times]
        out.append(landed(spark, rows, f"f{i}", dt.datetime(2024, 1, 6, 12, i)).coalesce(1))
    return out


def table_rows(spark, root, schema) -> list[str]:
    return sorted(map(str, tables.read_table(spark, root, schema).collect()))


def test_files_in_one_pass_equal_single_loads(spark):
    base = scratch()
    files = made_up_files(spark, 9, 5)
    one_by_one = []
    for i, rows in enumerate(files):
        one_by_one.append(jobs.run_load(spark, rows, f"{base}/one/c", f"{base}/one/s", f"f{i}"))
        if i == 1:
            tables.write_table(tables.read_table(spark, f"{base}/one/c"), f"{base}/all/c")
            jobs.rescore_all_days(spark, tables.read_table(spark, f"{base}/one/c"), f"{base}/all/s")
    rest = reduce(lambda a, b: a.unionByName(b), files[2:])
    before = spark.sparkContext.statusTracker().getJobIdsForGroup(None)
    together = jobs.load_files_in_order(spark, rest, f"{base}/all/c", f"{base}/all/s")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) - len(before) < 7 * 7

    def key(report):
        return (report.batch, report.new_rows, report.existing_rows, report.merged_rows, report.scored_rows, sorted(map(str, report.touched_days)), report.cleaned, report.scored)

    assert [key(r) for r in together] == [key(r) for r in one_by_one[2:]]
    for part, schema in (("c", CLEANED_SCHEMA), ("s", SCORED_SCHEMA)):
        assert table_rows(spark, f"{base}/all/{part}", schema) == table_rows(spark, f"{base}/one/{part}", schema)
