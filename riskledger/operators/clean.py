"""Cleaning stage: coerce raw text, drop incomplete rows, keep one row per key, add day and hour.

All steps are lazy DataFrame-to-DataFrame functions built from native
expressions. The only shuffle is the one on ``transaction_id`` that keeps a
single survivor per key; Spark runs it as a partial top-1 per map task before
the exchange, so a key repeated millions of times never lands whole on one
reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskledger.functions.coerce import parse_amount, parse_event_time, parse_label
from riskledger.functions.keys import key_hash, split_by_hash
from riskledger.schema import CLEANED_COLUMNS, DAY, HOUR, KEY, RECORD_FIELDS

REQUIRED_FIELDS: tuple[str, ...] = ("transaction_id", "user_id", "amount")

# Reasons a landed row is not kept, in the order they are tested.
REJECT_REASONS: tuple[str, ...] = (
    "missing_transaction_id",
    "missing_user_id",
    "bad_amount",
    "duplicate",
)


def coerce_types(raw: DataFrame) -> DataFrame:
    """Make ``amount`` a double, ``timestamp`` a timestamp and ``is_fraud_label`` a boolean.

    Unusable text becomes null; 'NaN' amounts become NaN. Every other column,
    including ones this engine does not know, is passed through untouched.
    """
    return raw.withColumns(
        {
            "amount": parse_amount(F.col("amount")),
            "timestamp": parse_event_time(F.col("timestamp")),
            "is_fraud_label": parse_label(F.col("is_fraud_label")),
        }
    )


def add_date_partition(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add ``date_partition``, the UTC calendar date of the event; null when the time is null."""
    return df.withColumn(DAY, F.to_date(F.col(ts)))


def add_hour_partition(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add ``hour_partition``, the UTC hour 0 to 23 of the event, as an integer column."""
    return df.withColumn(HOUR, F.hour(F.col(ts)).cast("int"))


def is_complete(required: Sequence[str] = REQUIRED_FIELDS) -> Column:
    """True for rows with every required field present and a usable (non-NaN) amount."""
    cond = F.lit(True)
    for name in required:
        cond = cond & F.col(name).isNotNull()
        if name == "amount":
            cond = cond & ~F.isnan(F.col(name))
    return cond


def drop_incomplete(df: DataFrame, required: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Keep rows whose required fields are present and whose amount is not NaN; repeats stay."""
    return df.where(is_complete(required))


def survivor_order(columns: Sequence[str], ts: str = "timestamp", key: str = KEY) -> list[Column]:
    """Sort order that picks the surviving copy of a key.

    Earliest event time first, a missing time last; remaining ties go to the
    smallest copy comparing the other columns in table order, nulls last.
    """
    rest = [c for c in columns if c not in (key, ts)]
    return [F.col(ts).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in rest]


def survivor_rank(columns: Sequence[str], key: str = KEY, each: Sequence[str] = ()) -> Column:
    """1 for the surviving copy of each key, 2 and up for the others; with ``each``, apart for each value of these columns."""
    return F.row_number().over(Window.partitionBy(key, *each).orderBy(*survivor_order(columns, key=key)))


def dedupe_by_key(df: DataFrame, key: str = KEY, each: Sequence[str] = ()) -> DataFrame:
    """Keep exactly one row per key across the whole input (or each part of it), chosen by :func:`survivor_order`."""
    return (
        df.withColumn("_survivor", survivor_rank(df.columns, key=key, each=each))
        .where(F.col("_survivor") == 1)
        .drop("_survivor")
    )


def dedupe_stored(df: DataFrame, key: str = KEY) -> DataFrame:
    """As :func:`dedupe_by_key`, for rows that are cheap to read again, such as those of a table.

    Keys are counted by their hash first. Only rows whose key may come more than once are moved and compared.
    """
    repeated = df.groupBy(key_hash(key).alias("_hash")).agg(F.count("*").alias("n")).where("n > 1").select("_hash")
    several, single = split_by_hash(df, repeated, [key])
    return single.unionByName(dedupe_by_key(several, key))


def clean_transactions(raw: DataFrame, each: Sequence[str] = (), stored: bool = False) -> DataFrame:
    """The whole cleaning stage over landed records, giving the 15 cleaned columns.

    Incomplete rows are dropped before duplicates are removed, so an invalid
    copy can never displace a valid one. Undated rows are kept with a null day.
    With ``each``, the rows of every value of these columns are cleaned apart
    and keep them. ``stored`` rows without ``each`` are read several times to move fewer of them.
    """
    # Copies that differ only outside the record give the same cleaned row, so just the record is moved.
    typed = drop_incomplete(coerce_types(raw)).select(*RECORD_FIELDS, *each)
    return (
        (dedupe_stored(typed) if stored and not each else dedupe_by_key(typed, each=each))
        .transform(add_date_partition)
        .transform(add_hour_partition)
        .select(*CLEANED_COLUMNS, *each)
    )


def reject_reason() -> Column:
    """Why a coerced row cannot be kept, or null for a complete row."""
    return (
        F.when(F.col("transaction_id").isNull(), F.lit("missing_transaction_id"))
        .when(F.col("user_id").isNull(), F.lit("missing_user_id"))
        .when(F.col("amount").isNull() | F.isnan(F.col("amount")), F.lit("bad_amount"))
        .otherwise(F.lit(None).cast("string"))
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Every landed row cleaning does not keep, with its reason.

    Complete rows that are not the survivor of their key are duplicates,
    exact copies included. Exact copies are first counted, in every map task
    before the shuffle; one copy of each key's surviving row is then taken off
    its count. So the result depends on the rows alone, not on how they are
    laid out, and a key repeated many times never sits whole in one task.
    """
    typed = coerce_types(raw)
    columns = typed.columns
    incomplete = typed.withColumn("reason", reject_reason()).where(F.col("reason").isNotNull())
    copies = typed.where(reject_reason().isNull()).groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    whole_row = F.struct(*columns).alias("_row")
    survivors = dedupe_by_key(copies.select(*columns)).select(whole_row, F.lit(1).alias("_kept"))
    left_over = copies.select("*", whole_row).join(survivors, "_row", "left").withColumn("_copies", F.col("_copies") - F.coalesce("_kept", F.lit(0)))
    duplicates = left_over.where("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return incomplete.unionByName(duplicates.select(*columns, F.lit("duplicate").alias("reason")))


def cleaning_rejects(raw: DataFrame) -> DataFrame:
    """Per file and reason, how many landed rows cleaning does not keep."""
    return (
        rejected_rows(raw)
        .groupBy("file_path", "reason")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
    )
