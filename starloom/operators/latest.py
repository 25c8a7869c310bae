"""Deduplication to one complete row per key.

Uses an aggregate instead of a window: with map-side partial aggregation, even a heavily skewed key
shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.sql import quote, quoted


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``order`` values for each key. Nulls sort lowest."""
    return _deduplicate_by_key(F.max, rows, keys, order)


def earliest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the row with the lowest ``order`` values for each key. Nulls sort lowest."""
    return _deduplicate_by_key(F.min, rows, keys, order)


def _deduplicate_by_key(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    # Break ties on the remaining columns so the result is deterministic if a task is recomputed.
    tiebreakers = [column for column in rows.columns if column not in (*keys, *order)]
    deduplicated = rows.groupBy(*quoted(keys)).agg(
        agg_func(F.struct(*quoted([*order, *tiebreakers]))).alias("_row")
    )
    return deduplicated.select(
        *(
            quote(name) if name in keys else f"_row.{quote(name)}"
            for name in rows.columns
        )
    )
