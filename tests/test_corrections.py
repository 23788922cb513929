"""Triggered runs, the effect of late rows, and corrections of the stored tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

import pytest

from riskledger.functions.graphs import connected_components
from riskledger.operators.accounts import linked_accounts
from riskledger.operators.clean import clean_transactions
from riskledger.plans import corrections, jobs
from riskledger.plans import reference_sql as ref
from riskledger.plans.runs import landed as all_landed
from riskledger.plans.runs import stored_cleaned
from riskledger.schema import CLEANED_SCHEMA, SCORED_SCHEMA
from riskledger.sources import tables
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark
from tests.test_storage import _record, files_by_day, landed, scratch


def contents(spark, *roots: str) -> list:
    schemas = (CLEANED_SCHEMA, SCORED_SCHEMA)
    return [sorted(map(str, tables.read_table(spark, r, s).collect())) for r, s in zip(roots, schemas)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_repair_matches_reference_sql_and_finds_nothing_again(spark, request, which):
    root, base = request.getfixturevalue(which), scratch()
    cleaned, scored = f"{base}/cleaned", f"{base}/scored"
    tables.write_table(stored_cleaned(spark, root), cleaned)
    jobs.rescore_all_days(spark, stored_cleaned(spark, root), scored)
    before = files_by_day(cleaned)
    days = corrections.repair_cross_day_keys(spark, cleaned, scored)
    assert_same_rows(rows_of_spark(tables.read_table(spark, scored, SCORED_SCHEMA)), rows_of_duck(duck(root), ref.REPAIRED_STORE_SQL))
    after = files_by_day(cleaned)
    changed = {d for d in before if before[d] != after.get(d)}
    assert changed == {f"date_partition={d or '__HIVE_DEFAULT_PARTITION__'}" for d in days}
    assert corrections.repair_cross_day_keys(spark, cleaned, scored) == [] and files_by_day(cleaned) == after


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_withdrawing_a_file_equals_never_having_it(spark, request, which):
    root, base = request.getfixturevalue(which), scratch()
    cleaned, scored = f"{base}/cleaned", f"{base}/scored"
    rows = all_landed(spark, root)
    jobs.rebuild_from_raw(spark, rows, cleaned, scored)
    path = corrections.largest_file(rows)
    assert corrections.withdraw_files(spark, rows, ["never/landed.json"], cleaned, scored) == []
    assert corrections.withdraw_files(spark, rows, [path], cleaned, scored)
    assert_same_rows(rows_of_spark(tables.read_table(spark, scored, SCORED_SCHEMA)), rows_of_duck(duck(root), ref.WITHOUT_LARGEST_FILE_SQL))
    expected = clean_transactions(rows.where(rows.file_path != path))
    assert_same_rows(rows_of_spark(tables.read_table(spark, cleaned)), rows_of_spark(expected))
    assert corrections.withdraw_files(spark, rows, [path], cleaned, scored) == []


def notices(spark, keys: list[tuple]):
    """Made-up notices: id, minute of receipt, key, and optionally the bucket."""
    start = dt.datetime(2024, 1, 5, 12)
    rows = [(n[0], start, start + dt.timedelta(minutes=n[1]), "Object Created", n[3] if len(n) > 3 else "txn-landing-zone", (n[2], 1, "e")) for n in keys]
    return spark.createDataFrame(rows, "notice_id string, event_time timestamp, received_at timestamp, detail_type string, bucket string, object struct<key:string,size:bigint,etag:string>")


def test_components_of_chains_stars_and_loose_links(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(200, 300)]
    links = [*chain, *star, (7, 7), (None, 8), (3, 1), (2, 3), (9, 2)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    want = {i: 100 for i in range(100, 161)} | {i: 200 for i in [*range(200, 300), 500]} | dict.fromkeys((1, 2, 3, 9), 1)
    assert got == want


def test_accounts_are_linked_over_several_steps_but_not_by_blanks(spark):
    shared = [("a", "d1", "1"), ("b", "d1", "2"), ("c", None, "2"), ("d", " ", "3"), ("e", " ", ""), ("f", "", ""), ("g", "3", "4"), ("h", "d9", "5"), ("i", "d9", "5")]
    rows = [_record(f"t{i}", None, user=u, device_id=d, ip_address=a) for i, (u, d, a) in enumerate(shared)]
    got = {tuple(r) for r in linked_accounts(clean_transactions(landed(spark, rows, "f"))).collect()}
    assert got == {("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("h", "h", 2), ("i", "h", 2)}
