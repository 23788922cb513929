"""The clean and score jobs and the loads built from them.

A load cleans one batch, merges it into the stored cleaned table (rewriting
only the days the batch touches), then rescores those days in full and
replaces them in the scored table. Full rescoring of a touched day is needed
because one late row changes the window counts of every later row that day.

Lineage is cut at each table: the cleaned batch is staged as a table in the
shared work folder, and scoring reads the cleaned days back from storage, so
a lost executor only ever recomputes from files.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskledger.config import DEFAULT_RULES, RuleConfig
from riskledger.operators.clean import clean_transactions, dedupe_stored
from riskledger.operators.rules import score_transactions
from riskledger.plans.sequence import LoadHistory, follow_loads
from riskledger.schema import CLEANED_COLUMNS, CLEANED_SCHEMA, DAY, SCORED_SCHEMA
from riskledger.session import work_folder
from riskledger.sources.tables import COMPRESSION, overwrite_days, read_table, scan_days, write_table


@dataclass
class LoadReport:
    """What one load did: row counts, the days it touched and whether each job succeeded."""

    batch: str
    new_rows: int = 0
    existing_rows: int = 0
    merged_rows: int = 0
    touched_days: list[dt.date | None] = field(default_factory=list)
    cleaned: str = "not_run"
    scored: str = "not_run"
    scored_rows: int = 0
    error: str | None = None


def _count_rows(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _observed(obs: Observation) -> int:
    return int(obs.get.get("rows", 0) or 0)


def stage_table(spark: SparkSession, df: DataFrame, work_root: str, label: str, schema=CLEANED_SCHEMA) -> tuple[DataFrame, int]:
    """Write ``df`` as a Parquet table in a fresh work folder and read it back, with its row count.

    The staged table cuts lineage; it is read whole, so it is not partitioned
    and each writing task makes one file.
    """
    path = f"{work_root.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    counted, obs = _count_rows(df, label)
    counted.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
    return read_table(spark, path, schema), _observed(obs)


def days_in(df: DataFrame) -> list[dt.date | None]:
    """The distinct days of a (staged) table: a short list, one entry per calendar day."""
    return [r[DAY] for r in df.select(DAY).distinct().collect()]


def clean_job(
    spark: SparkSession,
    batch: DataFrame,
    cleaned_root: str,
    work_root: str | None = None,
    files_per_day: int = 1,
    report: LoadReport | None = None,
    undo_root: str | None = None,
) -> LoadReport:
    """Clean a landed batch and merge it into the stored cleaned table.

    Only the days the batch touches are read and rewritten; other days keep
    their files. Within the touched days the stored rows and the batch are
    reduced to one row per transaction id, so replaying a batch changes
    nothing. A missing stored table means no stored rows; any other read
    error fails the job. With ``undo_root`` the touched days are first copied
    there as they were.
    """
    report = report or LoadReport(batch="batch")
    if work_root is None:
        with work_folder(spark, "clean-job") as work:
            return clean_job(spark, batch, cleaned_root, work, files_per_day, report, undo_root)
    staged, report.new_rows = stage_table(spark, clean_transactions(batch, stored=True), work_root, "cleaned-batch")
    report.touched_days = days_in(staged)
    if not report.touched_days:
        report.cleaned = "succeeded"
        return report
    stored = scan_days(spark, cleaned_root, report.touched_days)
    if undo_root is not None:
        write_table(stored, undo_root)
        stored = read_table(spark, undo_root)
    report.existing_rows = stored.count()
    # ``stored`` already holds only the touched days, so the union is deduplicated directly.
    merged, merged_obs = _count_rows(dedupe_stored(stored.unionByName(staged.select(*CLEANED_COLUMNS))), "merged")
    overwrite_days(merged.select(*CLEANED_COLUMNS), cleaned_root, files_per_day, report.touched_days)
    report.merged_rows = _observed(merged_obs)
    report.cleaned = "succeeded"
    return report


def score_job(
    spark: SparkSession,
    cleaned_root: str,
    scored_root: str,
    days: list[dt.date | None],
    rules: RuleConfig = DEFAULT_RULES,
    files_per_day: int = 1,
    report: LoadReport | None = None,
) -> LoadReport:
    """Rescore every stored cleaned row of the given days and replace those days in the scored table.

    The days are read again from the cleaned table after it was written.
    Undated rows are never scored. Other days of the scored table are left as
    they were.
    """
    report = report or LoadReport(batch="batch", touched_days=list(days))
    dated = [d for d in days if d is not None]
    if dated:
        fresh, obs = _count_rows(score_transactions(scan_days(spark, cleaned_root, dated), rules), "scored")
        overwrite_days(fresh, scored_root, files_per_day, dated)
        report.scored_rows = _observed(obs)
    report.scored = "succeeded"
    return report


def run_load(
    spark: SparkSession,
    batch: DataFrame,
    cleaned_root: str,
    scored_root: str,
    name: str = "batch",
    work_root: str | None = None,
    rules: RuleConfig = DEFAULT_RULES,
    files_per_day: int = 1,
    report: LoadReport | None = None,
    undo_root: str | None = None,
) -> LoadReport:
    """One load: the clean job, then, only if it succeeded, the score job for the touched days.

    Failures are recorded in the report and raised, so a caller that retries
    (such as a restarted stream) runs the load again. A caller that passes its
    own ``report`` still has it after a failure. With ``undo_root``, a folder for
    copies of the touched days, the cleaned table is put back when scoring fails.
    """
    report = report or LoadReport(batch=name)
    try:
        clean_job(spark, batch, cleaned_root, work_root, files_per_day, report, undo_root)
    except Exception as err:
        report.cleaned, report.error = "failed", f"{type(err).__name__}: {err}"
        raise
    try:
        score_job(spark, cleaned_root, scored_root, report.touched_days, rules, files_per_day, report)
    except Exception as err:
        report.scored, report.error = "failed", f"{type(err).__name__}: {err}"
        if undo_root is not None and report.touched_days:
            overwrite_days(read_table(spark, undo_root), cleaned_root, files_per_day, report.touched_days)
        raise
    return report


def score_one_day(
    spark: SparkSession,
    cleaned_root: str,
    scored_root: str,
    day: dt.date,
    rules: RuleConfig = DEFAULT_RULES,
) -> DataFrame:
    """Score one stored day, as the scheduled daily run does, and replace it in the scored table.

    Only that day's partition is read. A day with no rows, or a cleaned table
    that does not exist yet, ends quietly without writing; the result is then
    empty.
    """
    rows = scan_days(spark, cleaned_root, [day])
    if rows.isEmpty():
        return spark.createDataFrame([], SCORED_SCHEMA)
    overwrite_days(score_transactions(rows, rules), scored_root)
    return scan_days(spark, scored_root, [day], SCORED_SCHEMA)


def rescore_all_days(
    spark: SparkSession,
    cleaned: DataFrame,
    scored_root: str,
    rules: RuleConfig = DEFAULT_RULES,
    files_per_day: int = 1,
) -> DataFrame:
    """Backfill: score every dated day of a cleaned table at once and rewrite the whole scored table."""
    write_table(score_transactions(cleaned, rules), scored_root, files_per_day)
    return read_table(spark, scored_root, SCORED_SCHEMA)


def rebuild_from_raw(
    spark: SparkSession,
    landed: DataFrame,
    cleaned_root: str,
    scored_root: str,
    rules: RuleConfig = DEFAULT_RULES,
    files_per_day: int = 1,
) -> DataFrame:
    """Rebuild the cleaned and scored tables from all landed raw rows, with no stored state."""
    write_table(clean_transactions(landed, stored=True), cleaned_root, files_per_day)
    cleaned = read_table(spark, cleaned_root, CLEANED_SCHEMA)
    return rescore_all_days(spark, cleaned, scored_root, rules, files_per_day)


def files_in_arrival_order(landed: DataFrame) -> list[str]:
    """Landed file paths in upload order, ties by path: one entry per file."""
    per_file = landed.groupBy("file_path").agg(F.min("upload_ts").alias("_up"))
    return [r["file_path"] for r in per_file.orderBy("_up", "file_path").collect()]


def load_files_in_order(
    spark: SparkSession,
    landed: DataFrame,
    cleaned_root: str,
    scored_root: str | None = None,
    work_root: str | None = None,
    rules: RuleConfig = DEFAULT_RULES,
) -> list[LoadReport]:
    """Load each landed file as its own batch, in arrival order, and report what each load did.

    Tables and reports are those of one :func:`run_load` after the other, but all files are
    merged in one pass and each touched day is written once. Without a scored table only
    the cleaned one is written.
    """
    if work_root is None:
        with work_folder(spark, "loads") as work:
            return load_files_in_order(spark, landed, cleaned_root, scored_root, work, rules)
    paths = files_in_arrival_order(landed)
    history = follow_loads(spark, landed, paths, cleaned_root, f"{work_root.rstrip('/')}/loads-{uuid.uuid4().hex}")
    reports = reports_of(history, paths)
    store_loads(spark, history, cleaned_root, scored_root, reports, rules)
    return reports


def reports_of(history: LoadHistory, paths: list[str]) -> list[LoadReport]:
    """A report for each load of a history, jobs not run yet."""
    reports = [LoadReport(batch=path) for path in paths]
    for r in history.per_day.orderBy("load", DAY).collect():
        report = reports[r["load"] - 1]
        report.touched_days.append(r[DAY])
        report.new_rows += r["new_rows"]
        report.existing_rows += r["existing_rows"]
        report.merged_rows += r["merged_rows"]
        report.scored_rows += r["merged_rows"] if r[DAY] is not None else 0
    return reports


def store_loads(
    spark: SparkSession,
    history: LoadHistory,
    cleaned_root: str,
    scored_root: str | None,
    reports: list[LoadReport],
    rules: RuleConfig = DEFAULT_RULES,
) -> None:
    """Write the touched days as the last load leaves them, then, if that succeeded, score them."""
    if history.days:
        overwrite_days(history.rows.where("gone IS NULL").select(*CLEANED_COLUMNS), cleaned_root, days=history.days)
    for report in reports:
        report.cleaned = "succeeded"
        report.scored = "not_run" if scored_root is None else "failed"
    if scored_root is not None:
        score_job(spark, cleaned_root, scored_root, history.days, rules)
        for report in reports:
            report.scored = "succeeded"


def reports_frame(spark: SparkSession, reports: list[LoadReport]) -> DataFrame:
    """Load reports as a DataFrame: file_path, new_rows, existing_rows, merged_rows."""
    return spark.createDataFrame(
        [(r.batch, r.new_rows, r.existing_rows, r.merged_rows) for r in reports],
        "file_path string, new_rows bigint, existing_rows bigint, merged_rows bigint",
    )
