"""Incremental merges of new rows into the stored rows of the days they touch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.operators.clean import dedupe_by_key
from riskledger.schema import CLEANED_COLUMNS, DAY, KEY
from riskledger.sources.tables import day_predicate


def touched_days(df: DataFrame) -> DataFrame:
    """The distinct days present in ``df``, null counting as one day."""
    return df.select(DAY).distinct()


def on_days_of(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored rows whose day occurs in ``incoming``, null matching null.

    The days are collected (one value per calendar day), so that the filter
    reaches the stored table's partitions. Stage ``incoming`` first if it is
    costly to compute.
    """
    return stored.where(day_predicate(r[DAY] for r in touched_days(incoming).collect()))


def merge_cleaned(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored rows of the touched days united with the incoming rows, one row per transaction id.

    The survivor is chosen as in cleaning (earliest time, then the other
    columns), so merging the result again with the same rows changes nothing.
    Stored rows of untouched days are not part of the result.
    """
    stored = on_days_of(existing.select(*CLEANED_COLUMNS), incoming)
    return dedupe_by_key(stored.unionByName(incoming.select(*CLEANED_COLUMNS))).select(*CLEANED_COLUMNS)


def merge_scored(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Fresh scored rows plus stored rows of the same days whose transaction id is not fresh.

    The fresh row always wins, even when its copy was stored under another day.
    """
    stored = on_days_of(existing, incoming)
    fresh_ids = incoming.select(F.col(KEY).alias("_id"))
    kept = stored.join(fresh_ids, stored[KEY] == fresh_ids["_id"], "left_anti")
    return kept.unionByName(incoming.select(*existing.columns))
