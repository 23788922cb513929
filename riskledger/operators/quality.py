"""Data-quality reports over landed and cleaned rows.

Each is a grouped aggregate; where a report needs distinct counts, rows are
first reduced to distinct combinations with a plain (map-side combined)
aggregate, so repeated copies never travel through the shuffle one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.operators.clean import add_date_partition
from riskledger.schema import DAY, KEY, RECORD_FIELDS


def duplicate_keys_report(complete: DataFrame) -> DataFrame:
    """Transaction ids landing more than once among complete rows: copies, distinct versions and files.

    ``complete`` holds coerced rows that passed the completeness check. Two
    nulls count as equal when versions are compared; file and upload time are
    ignored.
    """
    version = F.struct(*[F.col(f) for f in RECORD_FIELDS])
    per_version_file = complete.groupBy(KEY, version.alias("_v"), "file_path").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_version_file.groupBy(KEY)
        .agg(
            F.sum("_n").cast("long").alias("copies"),
            F.countDistinct("_v").alias("versions"),
            F.countDistinct("file_path").alias("files"),
        )
        .where(F.col("copies") >= 2)
    )


def late_arrivals(complete: DataFrame) -> DataFrame:
    """Per landed file: dated rows, rows dated before the upload date, rows ahead of the upload, oldest event date."""
    dated = complete.where(F.col("timestamp").isNotNull())
    event_day = F.to_date("timestamp")
    upload_day = F.to_date("upload_ts")
    return dated.groupBy("file_path").agg(
        F.min(upload_day).alias("upload_date"),
        F.count(F.lit(1)).alias("dated_rows"),
        F.count(F.when(event_day < upload_day, F.lit(1))).alias("late_rows"),
        F.count(F.when(F.col("timestamp") > F.col("upload_ts"), F.lit(1))).alias("ahead_rows"),
        F.min(event_day).alias("oldest_event_date"),
    )


def batch_touched_days(complete: DataFrame) -> DataFrame:
    """Per landed file and event day (null for undated rows): complete rows and distinct ids it brings."""
    return (
        add_date_partition(complete)
        .groupBy("file_path", DAY)
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(KEY).alias("distinct_ids"))
    )


def user_home_conflicts(cleaned: DataFrame) -> DataFrame:
    """Users whose rows record two or more distinct home countries, with the most frequent one."""
    per_home = cleaned.groupBy("user_id", "user_home_country").agg(F.count(F.lit(1)).alias("_n"))
    top = F.min(
        F.when(
            F.col("user_home_country").isNotNull(),
            F.struct((-F.col("_n")).alias("neg"), F.col("user_home_country").alias("home")),
        )
    )
    return (
        per_home.groupBy("user_id")
        .agg(
            F.count("user_home_country").alias("home_values"),
            F.sum("_n").cast("long").alias("rows"),
            top["home"].alias("top_home"),
        )
        .where(F.col("home_values") >= 2)
    )


def cross_day_keys(cleaned: DataFrame) -> DataFrame:
    """Transaction ids a cleaned table holds under two or more days (null counting as a day)."""
    per_day = cleaned.select(KEY, DAY).distinct()
    return (
        per_day.groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.min(DAY).alias("first_day"),
            F.max(DAY).alias("last_day"),
        )
        .where(F.col("days") >= 2)
    )


def undated_rows(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows with no usable event time: stored, but never scored."""
    return cleaned.where(F.col("timestamp").isNull()).select(KEY, "user_id", "amount", "merchant")
