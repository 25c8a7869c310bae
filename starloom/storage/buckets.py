"""Range-partition a keyed table by id so that a load reads and rewrites only the affected buckets.

Each bucket is a partition named after its lower bound, so the catalog stores the entire layout.
Boundaries adapt to the data: when a load makes a bucket too large, it is split at quantiles of its ids.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from math import isqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.values import ColumnOrName, or_zero
from starloom.storage.table import Table

BUCKET = "bucket"

# Within these limits, both bucket size and bucket count grow with the square root of the table size.
MIN_BUCKET_ROWS = 8_192
MAX_BUCKET_ROWS = 2_000_000
_ROWS_PER_SQUARED_BUCKETS = 1024

_MIN_ID = -(2**63)
_PERIOD_BITS = 12


class BucketLayout(NamedTuple):
    """A load's plan: the affected buckets (``touches``), their ``stored`` rows, and each row's target ``bucket``."""

    touches: list[int]
    stored: DataFrame | None
    bucket: Column
    splits: bool

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``BUCKET`` column and rebalance by it. A bucket skewed by a hot id is spread across tasks."""
        return df.withColumn(BUCKET, self.bucket).hint("rebalance", BUCKET)


@dataclass(frozen=True, eq=False)
class IdRangeBuckets:
    """Range partitioning on an integer id derived from each row's key. Null ids are treated as 0.

    Ids increase over time, so loading recent rows affects few buckets. ``bucket_rows`` sets a fixed target size.
    """

    id: ColumnOrName
    bucket_rows: int | None = None

    def layout(self, table: Table, changes_df: DataFrame) -> BucketLayout:
        """Plan a load, reading only the ids in the affected buckets and collecting one row per bucket."""
        boundaries = {_MIN_ID, *map(int, table.partitions() if table.exists() else ())}
        ids_df = changes_df.select(self._id())
        row_counts = _count_rows_per_bucket(ids_df, boundaries)
        existing_df = _read_buckets(table, row_counts) if table.exists() else None
        if existing_df is not None:
            ids_df = ids_df.union(existing_df.select(self._id()))
            row_counts = _count_rows_per_bucket(ids_df, boundaries)

        estimated_rows = _ROWS_PER_SQUARED_BUCKETS * (
            len(boundaries) - len(row_counts)
        ) ** 2 + sum(row_counts.values())
        target_rows = min(
            max(isqrt(_ROWS_PER_SQUARED_BUCKETS * estimated_rows), MIN_BUCKET_ROWS),
            MAX_BUCKET_ROWS,
        )
        splits = (
            _find_split_boundaries(
                ids_df, boundaries, row_counts, self.bucket_rows or target_rows
            )
            - boundaries
        )
        return BucketLayout(
            list(row_counts),
            existing_df,
            _find_bucket(or_zero(self.id), boundaries | splits),
            bool(splits),
        )

    def stored_with(self, table: Table, df: DataFrame) -> DataFrame:
        """Return the existing rows whose id appears in ``df``. Only the matching buckets' files are listed."""
        matching_buckets = _count_rows_per_bucket(
            df.select(self._id()), {_MIN_ID, *map(int, table.partitions())}
        )
        return self.divide(_read_buckets(table, matching_buckets), df)[0]

    def divide(
        self, existing_df: DataFrame, df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``existing_df`` into ``(matched, unmatched)`` by whether each row's id appears in ``df``."""
        ids_df = df.select(self._id()).distinct()
        return tuple(
            existing_df.join(ids_df, or_zero(self.id) == F.col("_id"), how)
            for how in ("left_semi", "left_anti")
        )

    def _id(self) -> Column:
        return or_zero(self.id).cast("bigint").alias("_id")


def make_period_id(period_columns: Sequence[str], id_column: str) -> Column:
    """Build a composite id that clusters rows by period and orders them by ``id_column`` within each period."""
    low_bits = 64 - _PERIOD_BITS
    return F.shiftleft(F.xxhash64(*period_columns), low_bits) + F.pmod(
        or_zero(id_column), F.lit(2**low_bits)
    )


def _count_rows_per_bucket(ids_df: DataFrame, boundaries: set[int]) -> dict[int, int]:
    return dict(
        ids_df.select(_find_bucket(F.col("_id"), boundaries).alias(BUCKET))
        .groupBy(BUCKET)
        .count()
        .collect()
    )


def _read_buckets(table: Table, buckets: Iterable[int]) -> DataFrame:
    return table.read().where(F.col(BUCKET).isin(list(buckets))).drop(BUCKET)


def _find_split_boundaries(
    ids_df: DataFrame,
    boundaries: set[int],
    row_counts: dict[int, int],
    target_rows: int,
) -> set[int]:
    """Return boundaries that split buckets larger than twice ``target_rows`` into buckets of about ``target_rows``."""
    oversized = {
        bucket: row_count
        for bucket, row_count in row_counts.items()
        if row_count > 2 * target_rows
    }
    if not oversized:
        return set()
    num_buckets = sum(oversized.values()) // target_rows
    percentiles = F.expr(
        f"array({', '.join(f'{i / num_buckets}D' for i in range(1, num_buckets))})"
    )
    oversized_ids_df = ids_df.where(
        _find_bucket(F.col("_id"), boundaries).isin(list(oversized))
    )
    return set(
        oversized_ids_df.agg(
            F.approx_percentile("_id", percentiles, 100 * num_buckets)
        ).first()[0]
    )


def _find_bucket(row_id: Column, boundaries: set[int]) -> Column:
    """Find the largest boundary less than or equal to ``row_id`` using binary search."""
    sorted_bounds = F.expr(
        f"array({', '.join(f'{boundary}L' for boundary in sorted(boundaries))})"
    )
    steps = F.lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])
    index = F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(sorted_bounds, acc + step) <= row_id, acc + step
        ).otherwise(acc),
    )
    return F.get(sorted_bounds, index)
