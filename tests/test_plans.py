"""What large tables depend on in the plans of jobs: what is looked up again, and what is moved between tasks."""

from __future__ import annotations

import datetime as dt

from riskledger.operators.accounts import history_features
from riskledger.operators.clean import coerce_types, drop_incomplete
from riskledger.schema import SCORED_SCHEMA


def test_only_results_of_an_account_move_on_to_its_addresses(spark, tmp_path):
    path = str(tmp_path / "scored")
    spark.createDataFrame([], SCORED_SCHEMA).write.parquet(path)
    joins = history_features(spark.read.schema(SCORED_SCHEMA).parquet(path))._jdf.queryExecution().optimizedPlan()
    moved = joins.children().head().children().head().output().mkString(" ")
    assert "ip_address" in moved and "own_use" in moved
    assert "started" not in moved and "merchant" not in moved.replace("new_merchant", "")
