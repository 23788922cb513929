"""Running totals over the whole history of an account, an address or a currency, without sorting it in one task.

One key can hold a large share of all rows. Its rows are cut into slices of time, each sorted apart; a
second, small table with one row for each key and slice carries totals from slice to slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
    slice: str = "hour",
) -> DataFrame:
    """Add, for each row, sums and greatest values over all rows of the same key that come before it.

    ``order`` begins with a timestamp and orders the rows of a key fully; keys and timestamps aren't null. ``sums``
    start at 0; ``latest`` values are null before the first one, and null values are passed over. ``slice`` is the
    unit of time sorted in one task.
    """
    sums, latest = sums or {}, latest or {}
    measures = {**{n: (F.sum, c) for n, c in sums.items()}, **{n: (F.max, c) for n, c in latest.items()}}
    rows = df.withColumns({"_slice": F.date_trunc(slice, order[0]), **{f"_{n}": c for n, (_, c) in measures.items()}})
    keys = [*by, "_slice"]
    per_slice = rows.groupBy(*keys).agg(*[f(f"_{n}").alias(n) for n, (f, _) in measures.items()])
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_slice.select(*keys, *[f(n).over(before).alias(f"_carried_{n}") for n, (f, _) in measures.items()])
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    found = rows.withColumns({f"_{n}": f(f"_{n}").over(within) for n, (f, _) in measures.items()}).join(carried, keys)
    added = {n: F.coalesce(f"_{n}", F.lit(0)) + F.coalesce(f"_carried_{n}", F.lit(0)) for n in sums}
    greatest = {n: F.greatest(f"_{n}", f"_carried_{n}") for n in latest}
    return found.select(*df.columns, *[c.alias(n) for n, c in {**added, **greatest}.items()])
