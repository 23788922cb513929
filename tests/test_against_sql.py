"""Each job over the landed tables equals its reference SQL run in DuckDB, on regular and odd data."""

from __future__ import annotations

import pytest

from riskledger.plans import reference_sql as ref
from riskledger.plans import runs
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    ("coerce_types", ref.COERCED_TRANSACTIONS_SQL, False),
    ("add_date_partition", ref.DATED_COERCED_SQL, False),
    ("add_hour_partition", ref.HOURED_COERCED_SQL, False),
    ("drop_incomplete", ref.COMPLETE_TRANSACTIONS_SQL, False),
    ("dedupe_by_key", ref.DEDUPED_TRANSACTIONS_SQL, False),
    ("clean_transactions", ref.CLEANED_TRANSACTIONS_SQL, False),
    ("cleaning_rejects", ref.CLEANING_REJECTS_SQL, False),
    ("duplicate_keys_report", ref.DUPLICATE_KEYS_SQL, False),
    ("late_arrivals", ref.LATE_ARRIVALS_SQL, False),
    ("batch_touched_days", ref.BATCH_TOUCHED_DAYS_SQL, False),
    ("user_home_conflicts", ref.USER_HOME_CONFLICTS_SQL, False),
    ("undated_rows", ref.UNDATED_ROWS_SQL, False),
    ("score_transactions", ref.SCORED_TRANSACTIONS_SQL, False),
    ("trailing_time_count", ref.TRAILING_TIME_COUNT_SQL, False),
    ("trailing_row_count", ref.TRAILING_ROW_COUNT_SQL, False),
    ("flag_geo_anomaly", ref.FLAG_GEO_ANOMALY_SQL, False),
    ("flag_high_amount", ref.FLAG_HIGH_AMOUNT_SQL, False),
    ("flag_velocity", ref.FLAG_VELOCITY_SQL, False),
    ("flag_merchant_abuse", ref.FLAG_MERCHANT_ABUSE_SQL, False),
    ("weighted_score", ref.WEIGHTED_SCORE_SQL, False),
    ("flag_by_score", ref.FLAG_BY_SCORE_SQL, False),
    ("daily_summary", ref.DAILY_SUMMARY_SQL, True),
    ("high_value_flagged", ref.HIGH_VALUE_FLAGGED_SQL, True),
    ("top_flagged_users", ref.TOP_FLAGGED_USERS_SQL, True),
    ("merchant_summary", ref.MERCHANT_SUMMARY_SQL, True),
    ("country_summary", ref.COUNTRY_SUMMARY_SQL, True),
    ("user_summary", ref.USER_SUMMARY_SQL, False),
    ("hourly_summary", ref.HOURLY_SUMMARY_SQL, True),
    ("score_distribution", ref.SCORE_DISTRIBUTION_SQL, False),
    ("rule_coverage", ref.RULE_COVERAGE_SQL, True),
    ("user_day_activity", ref.USER_DAY_ACTIVITY_SQL, False),
    ("verdict_vs_label", ref.VERDICT_VS_LABEL_SQL, False),
    ("rule_precision", ref.RULE_PRECISION_SQL, False),
    ("threshold_sweep", ref.THRESHOLD_SWEEP_SQL, True),
    ("velocity_bursts", ref.VELOCITY_BURSTS_SQL, False),
    ("merge_cleaned", ref.MERGED_CLEANED_SQL, False),
    ("rescore_all_days", ref.RESCORED_STORE_SQL, False),
    ("rebuild_from_raw", ref.SCORED_TRANSACTIONS_SQL, False),
    ("compact_days", ref.COMPACT_DAYS_SQL, False),
    ("route_arrivals", ref.ROUTE_ARRIVALS_SQL, True),
    ("linked_accounts", ref.LINKED_ACCOUNTS_SQL, False),
    ("country_hops", ref.COUNTRY_HOPS_SQL, False),
    ("user_velocity_profile", ref.USER_VELOCITY_PROFILE_SQL, False),
    ("history_features", ref.HISTORY_FEATURES_SQL, False),
    ("score_in_dollars", ref.SCORE_IN_DOLLARS_SQL, False),
    ("rule_change_backtest", ref.RULE_CHANGE_BACKTEST_SQL, False),
    ("merchant_category_drift", ref.MERCHANT_CATEGORY_DRIFT_SQL, False),
    ("audit_landed_files", ref.AUDIT_LANDED_FILES_SQL, False),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, request, which, name, sql, ordered):
    root = request.getfixturevalue(which)
    got = rows_of_spark(getattr(runs, name)(spark, root))
    want = rows_of_duck(duck(root), sql)
    assert len(got) == len(want)
    assert_same_rows(got, want, ordered=ordered)
