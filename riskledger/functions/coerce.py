"""Turn raw record text into typed values with built-in, codegen-friendly expressions.

Bad text becomes null instead of failing the job, so ANSI mode can stay on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An ISO-8601 date-time without offset: 'T' or one space, seconds required, up to six fraction digits.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
# Label spellings read as true and as false, after trimming and lower-casing.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")

_EDGE_SPACE = r"^\s+|\s+$"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def parse_amount(c: Column) -> Column:
    """Amount text to double: trimmed decimal text, 'NaN' to NaN, anything else null."""
    t = _strip(c)
    return (
        F.when(t == "NaN", F.lit(float("nan")))
        .when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def parse_event_time(c: Column) -> Column:
    """Event time text to a timestamp read as UTC (the session must be UTC); other text null."""
    return F.when(
        c.rlike(EVENT_TIME_PATTERN),
        F.try_to_timestamp(F.regexp_replace(c, "T", " "), F.lit(EVENT_TIME_FORMAT)),
    ).otherwise(F.lit(None).cast("timestamp"))


def parse_label(c: Column) -> Column:
    """Ground-truth label text to boolean, trimmed and case-insensitive; unknown words null."""
    t = F.lower(_strip(c))
    return (
        F.when(t.isin(*TRUE_WORDS), F.lit(True))
        .when(t.isin(*FALSE_WORDS), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )
