"""Fixed schemas of the raw, cleaned and scored transaction tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 fields of a transaction record, in record order.
RECORD_FIELDS: tuple[str, ...] = (
    "transaction_id",
    "user_id",
    "timestamp",
    "amount",
    "currency",
    "merchant",
    "merchant_category",
    "transaction_country",
    "user_home_country",
    "card_last4",
    "ip_address",
    "device_id",
    "is_fraud_label",
)

# Every record field read as text; raw files are never schema-inferred.
RAW_RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in RECORD_FIELDS])

# A landed batch as it arrives: the record text plus its file and upload time.
LANDED_SCHEMA = T.StructType(
    list(RAW_RECORD_SCHEMA.fields)
    + [
        T.StructField("file_path", T.StringType(), True),
        T.StructField("upload_ts", T.TimestampType(), True),
    ]
)

# Raw files read back from the landing folders, with the upload-date folder parts.
RAW_SCAN_SCHEMA = T.StructType(
    list(RAW_RECORD_SCHEMA.fields)
    + [
        T.StructField("file_path", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("day", T.IntegerType(), True),
    ]
)

_TYPED = {
    "timestamp": T.TimestampType(),
    "amount": T.DoubleType(),
    "is_fraud_label": T.BooleanType(),
}

# The 13 record fields after type coercion.
TYPED_RECORD_SCHEMA = T.StructType(
    [T.StructField(f, _TYPED.get(f, T.StringType()), True) for f in RECORD_FIELDS]
)

# A coerced landed batch: typed record fields plus file_path and upload_ts.
COERCED_SCHEMA = T.StructType(list(TYPED_RECORD_SCHEMA.fields) + list(LANDED_SCHEMA.fields[-2:]))

# The stored cleaned table, partitioned by date_partition.
CLEANED_SCHEMA = T.StructType(
    list(TYPED_RECORD_SCHEMA.fields)
    + [
        T.StructField("date_partition", T.DateType(), True),
        T.StructField("hour_partition", T.IntegerType(), True),
    ]
)
CLEANED_COLUMNS: tuple[str, ...] = tuple(CLEANED_SCHEMA.fieldNames())

# Columns the scoring stage adds, in output order.
SCORE_FIELDS = T.StructType(
    [
        T.StructField("flag_geo_anomaly", T.BooleanType(), True),
        T.StructField("flag_high_amount", T.BooleanType(), True),
        T.StructField("txn_count_10min", T.LongType(), True),
        T.StructField("flag_velocity", T.BooleanType(), True),
        T.StructField("merchant_repeat_count", T.LongType(), True),
        T.StructField("flag_merchant_abuse", T.BooleanType(), True),
        T.StructField("fraud_score", T.IntegerType(), True),
        T.StructField("is_flagged_fraud", T.BooleanType(), True),
    ]
)

# The stored scored table: cleaned columns plus the score columns.
SCORED_SCHEMA = T.StructType(list(CLEANED_SCHEMA.fields) + list(SCORE_FIELDS.fields))
SCORED_COLUMNS: tuple[str, ...] = tuple(SCORED_SCHEMA.fieldNames())

DAY = "date_partition"
HOUR = "hour_partition"
KEY = "transaction_id"
