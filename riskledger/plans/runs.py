"""Runnable jobs and reports over a folder of tables.

Each function takes a session and the folder holding the landed and stored
tables (``txn_landed``, ``cleaned_store``, ``txn_lines``, ``file_events``,
one Parquet file or folder each) and returns the job's result as a
DataFrame. Jobs that write keep their output in a fresh folder below the
session's shared work folder (``spark.checkpoint.dir``).

Scoring reads the cleaned rows several times (the rows themselves, the
per-second counts and the first rows per merchant), so the cleaned set is
first written as a staging table: lineage is cut, a lost executor
recomputes from files, and each read is column-pruned.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.config import DEFAULT_RULES
from riskledger.operators import accounts, approx, audit, bursts, currency, evaluation, model, quality, reports
from riskledger.operators import clean as cleaning
from riskledger.operators import merge as merging
from riskledger.operators import rules as scoring
from riskledger.operators import windows
from riskledger.plans import jobs
from riskledger.plans.routing import route_arrivals as route_notices
from riskledger.schema import CLEANED_COLUMNS, CLEANED_SCHEMA, DAY, LANDED_SCHEMA, SCORED_SCHEMA
from riskledger.session import fresh_folder, use_utc
from riskledger.sources import raw as raw_files
from riskledger.sources import tables

SCORED_VIEW = "scored_transactions"
DOLLAR_VIEW = "scored_in_dollars"
#: Tasks that write one day where all days are written at once, so a large day isn't left to one of them.
FILES_PER_DAY = 8


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives in a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def landed(spark: SparkSession, root: str) -> DataFrame:
    """Landed batch rows, read with the fixed all-text record schema."""
    use_utc(spark)
    return spark.read.schema(LANDED_SCHEMA).parquet(table_path(root, "txn_landed"))


def stored_cleaned(spark: SparkSession, root: str) -> DataFrame:
    """The stored cleaned table."""
    use_utc(spark)
    return spark.read.schema(CLEANED_SCHEMA).parquet(table_path(root, "cleaned_store"))


def coerced(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.coerce_types(landed(spark, root))


def complete(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.drop_incomplete(coerced(spark, root))


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned set of all landed rows, staged as a table in the shared work folder."""
    staged, _ = jobs.stage_table(spark, cleaning.clean_transactions(landed(spark, root)), fresh_folder(spark, "cleaned"), "cleaned")
    return staged


def dated(spark: SparkSession, root: str) -> DataFrame:
    return scoring.dated(cleaned(spark, root)).select(*CLEANED_COLUMNS)


def scored(spark: SparkSession, root: str) -> DataFrame:
    """All dated cleaned rows scored, exposed to SQL by name."""
    s = scoring.score_transactions(cleaned(spark, root), DEFAULT_RULES)
    return tables.register_table(spark, SCORED_VIEW, s)


# Cleaning stage

def coerce_types(spark: SparkSession, root: str) -> DataFrame:
    return coerced(spark, root)


def add_date_partition(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.add_date_partition(coerced(spark, root))


def add_hour_partition(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.add_hour_partition(coerced(spark, root))


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    return complete(spark, root)


def dedupe_by_key(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.dedupe_by_key(complete(spark, root))


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_transactions(landed(spark, root))


def cleaning_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected landed rows are written with their reason to a quarantine folder; the summary is read from it."""
    quarantine = fresh_folder(spark, "quarantine-rows")
    rejected = cleaning.rejected_rows(landed(spark, root))
    rejected.write.mode("overwrite").partitionBy("reason").parquet(quarantine)
    back = spark.read.parquet(quarantine)
    return back.groupBy("file_path", "reason").agg(F.count(F.lit(1)).alias("rejected_rows"))


def duplicate_keys_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_keys_report(complete(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrivals(complete(spark, root))


def batch_touched_days(spark: SparkSession, root: str) -> DataFrame:
    return quality.batch_touched_days(complete(spark, root))


def user_home_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.user_home_conflicts(clean_transactions(spark, root))


def undated_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.undated_rows(clean_transactions(spark, root))


# Scoring stage

def trailing_time_count(spark: SparkSession, root: str) -> DataFrame:
    d = dated(spark, root)
    return windows.trailing_time_count(d).select("transaction_id", "user_id", DAY, "txn_count_10min")


def trailing_row_count(spark: SparkSession, root: str) -> DataFrame:
    d = dated(spark, root)
    return windows.trailing_row_count(d).select("transaction_id", "user_id", "merchant", DAY, "merchant_repeat_count")


def flag_geo_anomaly(spark: SparkSession, root: str) -> DataFrame:
    d = scoring.flag_geo_anomaly(dated(spark, root))
    return d.select("transaction_id", "transaction_country", "user_home_country", "flag_geo_anomaly")


def flag_high_amount(spark: SparkSession, root: str) -> DataFrame:
    return scoring.flag_high_amount(dated(spark, root)).select("transaction_id", "amount", "flag_high_amount")


def flag_velocity(spark: SparkSession, root: str) -> DataFrame:
    d = scoring.flag_velocity(windows.trailing_time_count(dated(spark, root)))
    return d.select("transaction_id", "txn_count_10min", "flag_velocity")


def flag_merchant_abuse(spark: SparkSession, root: str) -> DataFrame:
    d = scoring.flag_merchant_abuse(windows.trailing_row_count(dated(spark, root)))
    return d.select("transaction_id", "merchant_repeat_count", "amount", "flag_merchant_abuse")


def weighted_score(spark: SparkSession, root: str) -> DataFrame:
    return scored(spark, root).select("transaction_id", "fraud_score")


def flag_by_score(spark: SparkSession, root: str) -> DataFrame:
    return scored(spark, root).select("transaction_id", "fraud_score", "is_flagged_fraud")


def score_transactions(spark: SparkSession, root: str) -> DataFrame:
    return scored(spark, root)


# Reports

def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """The scored rows are written as a day-partitioned table, exposed to SQL by name, and summarised from it."""
    target = fresh_folder(spark, "scored")
    tables.write_table(scoring.score_transactions(cleaned(spark, root), DEFAULT_RULES), target, FILES_PER_DAY)
    tables.register_table(spark, SCORED_VIEW, target, SCORED_SCHEMA)
    return reports.daily_summary(spark.table(SCORED_VIEW))


def high_value_flagged(spark: SparkSession, root: str) -> DataFrame:
    return reports.high_value_flagged(scored(spark, root))


def top_flagged_users(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_flagged_users(scored(spark, root))


def merchant_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.merchant_summary(scored(spark, root))


def country_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.country_summary(scored(spark, root))


def user_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.user_summary(scored(spark, root))


def hourly_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.hourly_summary(scored(spark, root))


def score_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.score_distribution(scored(spark, root))


def rule_coverage(spark: SparkSession, root: str) -> DataFrame:
    return reports.rule_coverage(scored(spark, root))


def user_day_activity(spark: SparkSession, root: str) -> DataFrame:
    return reports.user_day_activity(scored(spark, root))


def verdict_vs_label(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.verdict_vs_label(scored(spark, root))


def rule_precision(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.rule_precision(scored(spark, root))


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.threshold_sweep(scored(spark, root))


def approx_distinct_users_daily(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_users_daily(scored(spark, root))


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_amount_quantiles(scored(spark, root))


def approx_heavy_users(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_heavy_users(scored(spark, root))


def velocity_bursts(spark: SparkSession, root: str) -> DataFrame:
    return bursts.velocity_bursts(dated(spark, root))


def fraud_label_model(spark: SparkSession, root: str) -> DataFrame:
    return model.fraud_label_model(scored(spark, root), fresh_folder(spark, "fraud-model"))


# Accounts, currencies and rule changes

def linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    return accounts.linked_accounts(clean_transactions(spark, root))


def country_hops(spark: SparkSession, root: str) -> DataFrame:
    return accounts.country_hops(cleaned(spark, root))


def user_velocity_profile(spark: SparkSession, root: str) -> DataFrame:
    return accounts.user_velocity_profile(scored(spark, root))


def staged_scores(spark: SparkSession, root: str) -> DataFrame:
    """The scored rows as a table in the shared work folder, for reports that read them several times."""
    staged, _ = jobs.stage_table(spark, scored(spark, root), fresh_folder(spark, "scores"), "scored", SCORED_SCHEMA)
    return staged


def history_features(spark: SparkSession, root: str) -> DataFrame:
    return accounts.history_features(staged_scores(spark, root))


def score_in_dollars(spark: SparkSession, root: str) -> DataFrame:
    """The converted rows are written as a table and exposed to SQL by name."""
    quotes = spark.read.parquet(table_path(root, "fx_quotes"))
    target = fresh_folder(spark, "scored-in-dollars")
    currency.score_in_dollars(staged_scores(spark, root), quotes).write.parquet(target)
    return tables.register_table(spark, DOLLAR_VIEW, target)


def rule_change_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What would change if only purchases above 500 counted as repeats at a merchant."""
    changed = replace(DEFAULT_RULES, merchant_counts_above=DEFAULT_RULES.merchant_amount_above)
    return scoring.rule_change_backtest(cleaned(spark, root), changed)


def merchant_category_drift(spark: SparkSession, root: str) -> DataFrame:
    return audit.merchant_category_drift(cleaned(spark, root))


def audit_landed_files(spark: SparkSession, root: str) -> DataFrame:
    return audit.audit_landed_files(landed(spark, root), stored_cleaned(spark, root))


# Raw files, stored tables and loads

def malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Malformed JSON lines are written with their text to a quarantine folder; the listing is read from it."""
    use_utc(spark)
    lines = spark.read.parquet(table_path(root, "txn_lines"))
    quarantine = fresh_folder(spark, "quarantine-lines")
    raw_files.malformed_lines(lines).write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(quarantine).select("file_path", "line_no", "problem")


def land_raw_batch(spark: SparkSession, root: str) -> DataFrame:
    """Land every row as JSON lines in a fresh landing folder and read the files back."""
    landing = fresh_folder(spark, "landing")
    raw_files.land_raw_batch(landed(spark, root), landing)
    return raw_files.scan_raw_json(spark, landing)


def compact_days(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned set with one file per day and report the layout read back from storage."""
    target = fresh_folder(spark, "compacted")
    tables.write_table(cleaning.clean_transactions(landed(spark, root)), target)
    return tables.partition_layout(spark, target).select(DAY, F.col("rows").cast("long"), F.col("files").cast("long"))


def merge_cleaned(spark: SparkSession, root: str) -> DataFrame:
    return merging.merge_cleaned(stored_cleaned(spark, root), cleaned(spark, root))


def rescore_all_days(spark: SparkSession, root: str) -> DataFrame:
    return jobs.rescore_all_days(spark, stored_cleaned(spark, root), fresh_folder(spark, "scored"))


def merge_scored(spark: SparkSession, root: str) -> DataFrame:
    """The fresh scores are staged first, so that scoring runs once for the merge."""
    fresh, _ = jobs.stage_table(spark, scored(spark, root), fresh_folder(spark, "fresh-scores"), "scored", SCORED_SCHEMA)
    return merging.merge_scored(rescore_all_days(spark, root), fresh).select(*SCORED_SCHEMA.fieldNames())


def rebuild_from_raw(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_folder(spark, "rebuild")
    return jobs.rebuild_from_raw(spark, landed(spark, root), f"{base}/cleaned", f"{base}/scored", files_per_day=FILES_PER_DAY)


def route_arrivals(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return route_notices(spark.read.parquet(table_path(root, "file_events")))
