"""Checks of landed files against the stored table, and of how merchants' category texts change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskledger.operators.clean import coerce_types, is_complete
from riskledger.schema import DAY, KEY, RECORD_FIELDS


def audit_landed_files(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Per landed file: its transaction ids, those stored under no day, and those stored only with other values.

    Rows are equal when all record fields are, nulls included. A file without complete rows has zeros. Repeated
    rows are dropped before anything is compared.
    """
    record = F.struct(*RECORD_FIELDS)
    kept = is_complete()
    rows = coerce_types(landed).select("file_path", F.when(kept, F.col(KEY)).alias(KEY), F.when(kept, record).alias("record")).distinct()
    # An id is stored once for each of its days, so the list is short.
    versions = stored.groupBy(KEY).agg(F.collect_set(record).alias("versions"))
    matched = rows.join(versions, KEY, "left").withColumn("equal", F.array_contains("versions", F.col("record")))
    per_id = matched.groupBy("file_path", KEY).agg(F.max("equal").alias("equal"))
    return per_id.groupBy("file_path").agg(
        F.count(KEY).alias("ids"),
        F.count_if(F.col(KEY).isNotNull() & F.col("equal").isNull()).alias("missing"),
        F.count_if(~F.col("equal")).alias("differing"),
    )


def merchant_category_drift(cleaned: DataFrame) -> DataFrame:
    """Per merchant and day: distinct category texts, those added and gone since the merchant's last earlier day, and the shift.

    The shift is half the sum of the differences between the texts' shares of both days' rows, in percent: 0 for equal
    shares, 100 for no common text. On a merchant's first day all three are null. A null merchant is one of its own.

    Each text's count is sent to its own day and to the next one, where both meet by merchant, day and text; a
    merchant with very many texts is so spread over all tasks.
    """
    rows = cleaned.where(F.col(DAY).isNotNull() & F.col("merchant_category").isNotNull())
    counts = rows.groupBy("merchant", DAY, "merchant_category").agg(F.count("*").alias("n"))
    order = Window.partitionBy("merchant").orderBy(DAY)
    days = counts.groupBy("merchant", DAY).agg(F.sum("n").alias("total"))
    days = days.select(
        F.col("merchant").alias("_merchant"),
        F.col(DAY).alias("_day"),
        "total",
        F.lag("total").over(order).alias("total_before"),
        F.lead(DAY).over(order).alias("next_day"),
        F.lead("total").over(order).alias("next_total"),
    )
    dated = counts.join(days, F.col("merchant").eqNullSafe(F.col("_merchant")) & (F.col(DAY) == F.col("_day")))
    none = F.lit(0).cast("long")
    here = F.struct(F.col(DAY).alias("day"), F.col("total").alias("total"), F.col("total_before").alias("total_before"), F.col("n").alias("now"), none.alias("before"))
    there = F.struct(F.col("next_day").alias("day"), F.col("next_total").alias("total"), F.col("total").alias("total_before"), none.alias("now"), F.col("n").alias("before"))
    sent = dated.select("merchant", "merchant_category", F.explode(F.array(here, there)).alias("_")).select("merchant", "merchant_category", "_.*").where("day is not null")
    texts = sent.groupBy("merchant", "day", "merchant_category", "total", "total_before").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))

    def exact(name: str):
        return F.col(name).cast("decimal(19,0)")

    difference = F.abs(exact("now") * exact("total_before") - exact("before") * exact("total")).cast("decimal(38,0)")
    summed = texts.groupBy("merchant", "day", "total", "total_before").agg(
        F.count_if(F.expr("now > 0")).alias("categories"),
        F.count_if(F.expr("now > 0 and before = 0")).alias("added"),
        F.count_if(F.expr("now = 0")).alias("gone"),
        F.sum(difference).cast("decimal(38,0)").alias("difference"),
    )
    whole = (exact("total") * exact("total_before")).cast("decimal(38,0)")
    # Hundredths of a percent, rounded half up by integer division.
    hundredths = F.expr("(difference * 10000 + whole) div (2 * whole)")
    later = F.col("total_before").isNotNull()
    return summed.withColumn("whole", whole).select(
        "merchant",
        F.col("day").alias(DAY),
        "categories",
        F.when(later, F.col("added")).alias("added"),
        F.when(later, F.col("gone")).alias("gone"),
        (hundredths / 100.0).cast("double").alias("shift_pct"),
    )
