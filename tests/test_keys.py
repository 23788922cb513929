"""Joins that leave rows without the wanted keys where they are."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskledger.functions.keys import key_hash, rows_with_keys, split_by_hash


def test_only_rows_that_may_have_the_keys_take_part_in_the_join(spark):
    rows = spark.range(20_000).select(F.concat(F.lit("t"), "id").alias("k"), "id").unionByName(spark.createDataFrame([(None, -1)], "k string, id long"))
    keys = rows.where("id % 400 = 0 OR k IS NULL").select("k")
    likely, others = split_by_hash(rows, keys.select(key_hash("k")), ["k"])
    assert 51 <= likely.count() < 80 and likely.count() + others.count() == 20_001
    assert others.where("id % 400 = 0 OR k IS NULL").isEmpty()
    assert {r["id"] for r in rows_with_keys(rows, keys, "k").collect()} == set(range(0, 20_000, 400))


def test_without_keys_no_row_may_have_one(spark):
    rows = spark.range(10).select(F.col("id").cast("string").alias("k"))
    likely, others = split_by_hash(rows, rows.where("false").select(key_hash("k")), ["k"])
    assert likely.isEmpty() and others.count() == 10
