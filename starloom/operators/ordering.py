"""Row numbering and ordered window operations that avoid single-task bottlenecks.

A window function sorts all rows for a key in a single task. Here, a hot key is instead range-partitioned
into consecutive slices, and only one summary row per slice is exchanged between them. The slices are
materialized to the shared folder first, because range boundaries are sampled and would otherwise
change on every read.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starloom.functions.sql import quoted
from starloom.functions.values import or_zero
from starloom.operators.skew import hot_keys
from starloom.storage.folders import materialize

# Number of low bits in monotonically_increasing_id() that hold a row's offset within its partition.
_ROW_OFFSET_BITS = 33


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add a gapless bigint row number over all rows in ``order``, beginning at ``start``.

    ``order`` should end in a unique column, because tied rows cannot be split across tasks. Only
    the row count of each partition is collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()),
        "sorted",
    )
    partition_id = F.shiftright("_place", _ROW_OFFSET_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    row_number = F.get(F.lit(list(offsets)), partition_id) + F.col("_place") % (
        1 << _ROW_OFFSET_BITS
    )
    return sorted_df.withColumn(output_col, row_number).drop("_place")


@dataclass(frozen=True)
class OrderedGroups:
    """Builder for window columns over rows grouped by ``keys`` and sorted in ascending ``order``.

    Non-skewed groups use a plain window; hot groups are range-partitioned into slices. For example::

        OrderedGroups.of(payments, ["account"], ["paid_at"]).with_sum_before("balance", F.col("amount")).rows()
    """

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_by: DataFrame | None = None,
    ) -> Self:
        """Group ``df``. ``sized_by`` is an optional, cheaper DataFrame to count, with groups at least as large."""
        keys, order = quoted(keys), quoted(order)
        group_hash = F.xxhash64(*keys)
        group_sizes = (
            (df if sized_by is None else sized_by)
            .groupBy(group_hash.alias("_group"))
            .count()
        )
        hot_groups = hot_keys(group_sizes, F.col("count"))
        if hot_groups is None:
            return cls(keys, order, df, None)
        skewed, non_skewed = (
            df.join(hot_groups, group_hash == F.col("_group"), how)
            for how in ("left_semi", "left_anti")
        )
        range_partitioned = skewed.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
        return cls(keys, order, non_skewed, materialize(range_partitioned, "sliced"))

    def with_sum_before(self, output_col: str, value: Column) -> Self:
        """Add the running total of ``value`` over the group's preceding rows, or 0 for its first row."""
        return self._add(
            output_col, value, _sum_over, F.sum(value), operator.add, F.asc
        )

    def with_previous(self, output_col: str, value: Column) -> Self:
        """Add the last non-null ``value`` among the group's preceding rows."""
        return self._add(
            output_col,
            value,
            _last_over,
            F.max_by(value, self._place_of(value)),
            F.coalesce,
            F.asc,
        )

    def with_following(self, output_col: str, value: Column) -> Self:
        """Add the first non-null ``value`` among the group's following rows."""
        return self._add(
            output_col,
            value,
            _last_over,
            F.min_by(value, self._place_of(value)),
            F.coalesce,
            F.desc,
        )

    def where(self, condition: Column) -> Self:
        """Filter rows by ``condition``. Window columns added afterwards use only the remaining rows."""
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), sliced=sliced)

    def rows(self) -> DataFrame:
        """Return all rows, including the added window columns."""
        return (
            self.ordinary
            if self.sliced is None
            else self.ordinary.unionByName(self.sliced.drop("_slice"))
        )

    def _place_of(self, value: Column) -> Column:
        return F.when(value.isNotNull(), F.struct(*self.order))

    def _add(
        self,
        output_col: str,
        value: Column,
        window_func: Callable[[Column, WindowSpec], Column],
        slice_agg: Column,
        combine: Callable[[Column, Column], Column],
        sort_direction: Callable[[str], Column],
    ) -> Self:
        """Add a column that applies ``window_func`` to ``value`` over the preceding rows in ``sort_direction``.

        Sliced groups combine two partial results: one over the preceding rows in the same slice,
        and one over the ``slice_agg`` values of all preceding slices.
        """

        def build_preceding_window(
            partition_cols: Sequence[str], order: Sequence[str]
        ) -> WindowSpec:
            ordered_window = Window.partitionBy(*partition_cols).orderBy(
                *map(sort_direction, order)
            )
            return ordered_window.rowsBetween(Window.unboundedPreceding, -1)

        ordinary = self.ordinary.withColumn(
            output_col,
            window_func(value, build_preceding_window(self.keys, self.order)),
        )
        if self.sliced is None:
            return replace(self, ordinary=ordinary)
        slice_key = F.struct(*self.keys, "_slice")
        summaries = self.sliced.groupBy(*self.keys, "_slice").agg(
            slice_agg.alias("_summary")
        )
        preceding_slices_agg = window_func(
            F.col("_summary"), build_preceding_window(self.keys, ["_slice"])
        )
        sliced = (
            self.sliced.withColumn("_piece", slice_key)
            .join(
                summaries.select(
                    slice_key.alias("_piece"), preceding_slices_agg.alias("_carried")
                ),
                "_piece",
            )
            .withColumn(
                output_col,
                combine(
                    window_func(value, build_preceding_window(["_piece"], self.order)),
                    F.col("_carried"),
                ),
            )
            .drop("_piece", "_carried")
        )
        return replace(self, ordinary=ordinary, sliced=sliced)


def _sum_over(value: Column, window: WindowSpec) -> Column:
    return or_zero(F.sum(value).over(window))


def _last_over(value: Column, window: WindowSpec) -> Column:
    return F.last(value, ignorenulls=True).over(window)
