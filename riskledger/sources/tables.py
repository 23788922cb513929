"""The stored day-partitioned Parquet tables: read chosen days, replace chosen days, compact.

A day (``date_partition``) is the unit of reading, scoring and replacement.
Undated rows live in the null partition; reads match it null-safely so a
rewrite never erases them by accident.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskledger.schema import CLEANED_SCHEMA, DAY, KEY


#: Ids are hexadecimal text, which this codec stores in half the room that Spark's default takes.
COMPRESSION = "zstd"


def _missing_path(err: AnalysisException) -> bool:
    return (err.getCondition() or "") == "PATH_NOT_FOUND"


def empty_table(spark: SparkSession, schema: StructType = CLEANED_SCHEMA) -> DataFrame:
    """A DataFrame with no rows and the given schema."""
    return spark.createDataFrame([], schema)


def path_exists(spark: SparkSession, root: str) -> bool:
    """Whether anything is stored at ``root``, asked of the file system that holds it."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def read_table(spark: SparkSession, root: str, schema: StructType = CLEANED_SCHEMA) -> DataFrame:
    """The whole stored table with a fixed schema; a table not written yet reads as empty.

    Any other read failure is raised, never mistaken for "no data".
    """
    if not path_exists(spark, root):
        return empty_table(spark, schema)
    try:
        return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())
    except AnalysisException as err:
        if _missing_path(err):
            return empty_table(spark, schema)
        raise


def day_predicate(days: Iterable[dt.date | None]):
    """A partition filter selecting the given days, with null matching the undated partition."""
    days = list(days)
    dated = sorted({d for d in days if d is not None})
    cond = F.col(DAY).isin(dated) if dated else F.lit(False)
    if any(d is None for d in days):
        cond = cond | F.col(DAY).isNull()
    return cond


def scan_days(
    spark: SparkSession,
    root: str,
    days: Iterable[dt.date | None],
    schema: StructType = CLEANED_SCHEMA,
) -> DataFrame:
    """Read only the requested day partitions of a stored table.

    Days without rows contribute nothing; an empty set or a missing table
    gives an empty result. The filter is on the partition column, so only the
    requested folders are listed and read.
    """
    days = list(days)
    if not days:
        return empty_table(spark, schema)
    return read_table(spark, root, schema).where(day_predicate(days))


def compact_days(df: DataFrame, files_per_day: int = 1) -> DataFrame:
    """Lay rows out so each day is written as ``files_per_day`` files (one by default).

    With more than one file per day, rows are spread over the day's files by a
    hash of the transaction id, so a large day is written by several tasks.
    """
    if files_per_day <= 1:
        return df.repartition(F.col(DAY))
    bucket = F.pmod(F.xxhash64(F.col(KEY)), F.lit(files_per_day))
    return df.repartition(F.col(DAY), bucket)


def _by_account(df: DataFrame) -> DataFrame:
    """Lay the rows of an account side by side in each file, where their repeated texts take the least room.

    That holds for later shuffles of the rows as well as for the files.
    """
    return df.sortWithinPartitions(DAY, "user_id") if "user_id" in df.columns else df


def overwrite_days(df: DataFrame, root: str, files_per_day: int = 1, days: Iterable[dt.date | None] = ()) -> None:
    """Replace exactly the day partitions present in ``df``; every other stored day keeps its files.

    A null day in ``df`` replaces the stored undated rows. ``days`` names days that ``df`` stands for in
    full: those without a row in it are emptied, so rows that moved to another day don't stay behind.
    """
    days = list(days)
    seen = Observation(f"days_{uuid.uuid4().hex[:8]}")
    if days:
        df = df.observe(seen, *[F.count(F.when(F.col(DAY).eqNullSafe(F.lit(d).cast("date")), 1)).alias(f"d{i}") for i, d in enumerate(days)])
    (
        _by_account(compact_days(df, files_per_day))
        .write.mode("overwrite")
        .option("compression", COMPRESSION)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY)
        .parquet(root)
    )
    try:
        rows = seen.get if days else {}
    except Py4JJavaError:
        # Without any row, Spark drops the counts from the finished plan.
        rows = {}
    _empty_days(df, root, [d for i, d in enumerate(days) if not rows.get(f"d{i}")])


def _empty_days(df: DataFrame, root: str, days: list[dt.date | None]) -> None:
    """Overwrite the stored partitions of these days with no rows."""
    spark = df.sparkSession
    for day in days:
        folder = f"{root.rstrip('/')}/{DAY}={day or '__HIVE_DEFAULT_PARTITION__'}"
        if path_exists(spark, folder):
            empty_table(spark, df.drop(DAY).schema).write.mode("overwrite").parquet(folder)


def write_table(df: DataFrame, root: str, files_per_day: int = 1) -> None:
    """Write a whole day-partitioned table, replacing whatever was stored at ``root``."""
    (
        _by_account(compact_days(df, files_per_day))
        .write.mode("overwrite")
        .option("compression", COMPRESSION)
        .option("partitionOverwriteMode", "static")
        .partitionBy(DAY)
        .parquet(root)
    )


def partition_layout(spark: SparkSession, root: str, schema: StructType = CLEANED_SCHEMA) -> DataFrame:
    """Per stored day: rows and number of data files, read back from the table."""
    return (
        read_table(spark, root, schema)
        .select(DAY, F.col("_metadata.file_path").alias("_file"))
        .groupBy(DAY)
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("_file").alias("files"))
    )


def register_table(spark: SparkSession, name: str, root_or_df: str | DataFrame, schema: StructType | None = None) -> DataFrame:
    """Expose a table to SQL by name, with its day partitions discovered; returns the named table."""
    if isinstance(root_or_df, str):
        df = read_table(spark, root_or_df, schema) if schema is not None else spark.read.parquet(root_or_df)
    else:
        df = root_or_df
    df.createOrReplaceTempView(name)
    return spark.table(name)
