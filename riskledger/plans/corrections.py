"""Corrections of the stored tables after loads: transactions stored under several days, and files that should not have come.

Only days whose rows change are written and scored again; the other days keep their files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskledger.config import DEFAULT_RULES, RuleConfig
from riskledger.functions.keys import key_hash, rows_with_keys, split_by_hash
from riskledger.operators.clean import clean_transactions, coerce_types, drop_incomplete, survivor_rank
from riskledger.plans.jobs import days_in, score_job, stage_table
from riskledger.schema import CLEANED_COLUMNS, CLEANED_SCHEMA, DAY, KEY
from riskledger.session import work_folder
from riskledger.sources.tables import overwrite_days, read_table, scan_days

_ID_SCHEMA = StructType([CLEANED_SCHEMA[KEY]])
_PLACE_SCHEMA = StructType([CLEANED_SCHEMA[KEY], CLEANED_SCHEMA[DAY]])


def _replace_rows(
    spark: SparkSession,
    cleaned_root: str,
    scored_root: str,
    gone: DataFrame,
    came: DataFrame | None,
    rules: RuleConfig,
) -> list[dt.date | None]:
    """Take rows (by id and day) out of the cleaned table, add others, and score the days again that changed."""
    days = sorted({*days_in(gone), *(days_in(came) if came is not None else [])}, key=str)
    if not days:
        return []
    places = gone.select(F.col(KEY).alias("_id"), F.col(DAY).alias("_day"))
    stored = scan_days(spark, cleaned_root, days)
    likely, kept = split_by_hash(stored, gone.select(key_hash(KEY)), [KEY])
    rows = likely.join(places, (likely[KEY] == places["_id"]) & likely[DAY].eqNullSafe(places["_day"]), "left_anti").unionByName(kept)
    if came is not None:
        rows = rows.unionByName(came)
    overwrite_days(rows.select(*CLEANED_COLUMNS), cleaned_root, days=days)
    score_job(spark, cleaned_root, scored_root, days, rules)
    return days


def repair_cross_day_keys(spark: SparkSession, cleaned_root: str, scored_root: str, rules: RuleConfig = DEFAULT_RULES) -> list[dt.date | None]:
    """Keep one row of each transaction that is stored under several days, and return the days that lost one.

    A load reduces ids only within the days it touches, so an id that comes again with another day stays under both.
    The row to keep is chosen as in cleaning. Undated rows count as a day of their own. A second run finds nothing.
    """
    stored = read_table(spark, cleaned_root)
    several = stored.groupBy(KEY).agg(F.count_distinct(F.coalesce(F.col(DAY).cast("string"), F.lit(""))).alias("days")).where("days > 1")
    rank = survivor_rank(CLEANED_COLUMNS)
    surplus = stored.join(several, KEY, "left_semi").select(*CLEANED_COLUMNS).withColumn("rank", rank).where("rank > 1")
    with work_folder(spark, "cross-day-keys") as work:
        gone, _ = stage_table(spark, surplus.select(KEY, DAY), work, "surplus", _PLACE_SCHEMA)
        return _replace_rows(spark, cleaned_root, scored_root, gone, None, rules)


def largest_file(landed: DataFrame) -> str | None:
    """The landed file with the most rows, the first by name among equals."""
    row = landed.groupBy("file_path").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "file_path").first()
    return row["file_path"] if row else None


def withdraw_files(
    spark: SparkSession,
    landed: DataFrame,
    paths: Sequence[str],
    cleaned_root: str,
    scored_root: str,
    rules: RuleConfig = DEFAULT_RULES,
) -> list[dt.date | None]:
    """Take landed files back out of both tables, as if they had never come, and return the days that changed.

    ``landed`` holds the rows of all files. Only ids that the withdrawn files carry can change: each gets its best
    copy from the other files, which may lie on another day, or goes. Files that never came, or that are already
    out, change nothing.
    """
    withdrawn = F.col("file_path").isin(list(paths))
    carried = drop_incomplete(coerce_types(landed.where(withdrawn))).select(KEY).distinct()
    with work_folder(spark, "withdrawn-files") as work:
        ids, _ = stage_table(spark, carried, work, "ids", _ID_SCHEMA)
        remaining = rows_with_keys(landed.where(~withdrawn), ids, KEY)
        best, _ = stage_table(spark, clean_transactions(remaining), work, "best-copies")
        stored, _ = stage_table(spark, rows_with_keys(read_table(spark, cleaned_root), ids, KEY).select(*CLEANED_COLUMNS), work, "stored-copies")
        # Set difference counts two nulls as equal.
        gone, _ = stage_table(spark, stored.subtract(best), work, "gone")
        came, _ = stage_table(spark, best.subtract(stored), work, "came")
        return _replace_rows(spark, cleaned_root, scored_root, gone, came, rules)
