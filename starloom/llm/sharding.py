"""Partition rows into size-balanced shards of similar rows, using the leaves of a k-d tree over their metadata.

The tree is built level by level. Weighted medians for all nodes in a level are computed together by iterative
histogram refinement, which avoids sorting or collecting rows and sends only bounded summaries to the driver.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from starloom.functions.sql import quote
from starloom.llm.batches import lengths_to_offsets
from starloom.llm.corpus import unpack_row, pack_row
from starloom.operators.ordering import add_row_numbers
from starloom.operators.skew import prepare_for_skew_join
from starloom.storage.folders import materialize

# A group is never split if its size is at most that of the largest row, or at most this fraction of a shard.
MAX_UNSPLIT_GROUP_FRACTION = 0.02

# A row's sort key in each dimension is its quantized position followed by tie-breaker bits.
_POSITION_BITS, _TIE_BITS = 20, 42
_BINS_PER_PASS = 1 << 15
_MIN_BINS_PER_NODE = 32


class _MedianSearchState(NamedTuple):
    """The key range containing a node's median, and how many bytes in that range belong to the left child."""

    dimension: int
    low: int
    high: int
    wanted: float


def compute_num_shards(df: DataFrame, target_bytes: int, size_col: str = "size") -> int:
    """Return the minimum number of shards that keeps the average shard size within ``target_bytes``."""
    return max(
        -(-(df.agg(F.sum(_weight(size_col))).first()[0] or 0) // target_bytes), 1
    )


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    size_col: str = "size",
    id_col: str = "doc_id",
    group: str | None = None,
) -> DataFrame:
    """Add a zero-based ``shard`` and a ``slot``, the zero-based row number within the shard ordered by ``id_col``.

    Nodes are split recursively along the dimension with the widest normalized range until each is one shard.
    Children receive bytes in proportion to their leaf counts. Numbers are log-scaled, dates and timestamps are
    scaled linearly, and other values are hashed. Ties are broken by a hash of ``id_col``, so a hot value is
    spread across many shards.

    Rows with the same ``group`` take the coordinates of one member, which colocates them in one shard. Only
    oversized groups may be split. Shard sizes differ from the mean by at most one row or one unsplit group.

    Null dimension values sort lowest and a null size counts as 0. Without a group, rows are grouped only if
    their id and dimensions match. Duplicate rows each get a slot, and small inputs may leave some shards empty.
    Other columns pass through and are materialized in intermediate results, so drop text columns first.
    """
    if num_shards < 1 or not dimensions:
        raise ValueError("it takes at least one shard and one dimension")
    points = materialize(
        _build_weighted_points(df, dimensions, num_shards, size_col, id_col, group),
        "points",
    )
    assigned = points.withColumn("shard", F.lit(0))
    # Map each node id (the index of its first leaf) to its leaf count.
    nodes = {0: num_shards}
    while nodes := {
        node: num_leaves for node, num_leaves in nodes.items() if num_leaves > 1
    }:
        assigned = _split_nodes(assigned, nodes)
        nodes = {
            child: count
            for node, num_leaves in nodes.items()
            for child, count in (
                (node, num_leaves // 2),
                (node + num_leaves // 2, num_leaves - num_leaves // 2),
            )
        }

    numbered = add_row_numbers(
        assigned.drop("keys"), ["shard", F.col("row")[id_col], "id"], "number", start=0
    )
    shard_counts = dict(numbered.groupBy("shard").count().collect())
    shard_offsets = lengths_to_offsets(
        shard_counts.get(shard, 0) for shard in range(num_shards)
    )
    slot = F.col("number") - _look_up_by_node(dict(enumerate(shard_offsets)))
    return unpack_row(numbered.withColumn("slot", slot), "shard", "slot")


def _build_weighted_points(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    size_col: str,
    id_col: str,
    group: str | None,
) -> DataFrame:
    """Return each packed ``row`` with a unique ``id``, its ``weight``, and its per-dimension sort ``keys``."""
    points = materialize(
        df.select(
            pack_row(),
            F.monotonically_increasing_id().alias("id"),
            _weight(size_col).alias("weight"),
            F.array(*(_coordinate(df, name) for name in dimensions)).alias("place"),
        ),
        "located",
    )
    axes = range(len(dimensions))
    bounds = (
        F.array(*(agg_func(F.col("place")[axis]) for axis in axes))
        for agg_func in (F.min, F.max)
    )
    total_weight, max_weight, lows, highs = points.agg(
        F.sum("weight"), F.max("weight"), *bounds
    ).first()

    max_unsplit_weight = max(
        max_weight or 0, MAX_UNSPLIT_GROUP_FRACTION * (total_weight or 0) / num_shards
    )
    grouped = _colocate_groups(
        points,
        F.col("row")[id_col],
        F.col("row")[group] if group else F.lit(None),
        max_unsplit_weight,
    )

    def build_sort_key(axis: int) -> Column:
        low, high = lows[axis] or 0.0, highs[axis] or 0.0
        position = F.coalesce(
            F.try_divide(F.col("place")[axis] - low, F.lit(high - low)), F.lit(0)
        )
        quantized = (position * (2**_POSITION_BITS - 1)).cast("long")
        return F.shiftleft(quantized, _TIE_BITS) + F.shiftrightunsigned(
            "tie", 64 - _TIE_BITS
        )

    return grouped.select(
        "row", "id", "weight", F.array(*map(build_sort_key, axes)).alias("keys")
    )


def _colocate_groups(
    points: DataFrame, id_col: Column, group: Column, max_unsplit_weight: float
) -> DataFrame:
    """Give a group's rows the same coordinates, and add a ``tie`` hash that varies within oversized groups only."""
    fallback_group = F.when(group.isNull(), F.struct(id_col.alias("identity"), "place"))
    keyed = points.withColumn(
        "group", F.struct(group.alias("named"), fallback_group.alias("own"))
    )
    groups = keyed.groupBy("group").agg(
        F.min("place").alias("group_place"),
        (F.sum("weight") > max_unsplit_weight).alias("is_heavy"),
        F.equal_null(F.min(id_col), F.max(id_col)).alias("is_one_identity"),
    )
    member_hash = F.xxhash64(id_col, F.when(F.col("is_one_identity"), F.col("id")))
    # Salt only the low bits, so members stay adjacent and are split only if a median falls inside the group.
    salt = F.when(
        F.col("is_heavy"), F.shiftrightunsigned(member_hash, _TIE_BITS // 2)
    ).otherwise(0)
    tie_breaker = F.xxhash64("group").bitwiseXOR(salt)
    return keyed.join(prepare_for_skew_join(groups, "group"), "group").withColumns(
        {"place": F.col("group_place"), "tie": tie_breaker}
    )


def _split_nodes(points: DataFrame, nodes: Mapping[int, int]) -> DataFrame:
    """Split each node along its widest dimension, moving rows above the weighted median to the right child."""
    extents = (
        points.select("shard", "weight", F.posexplode("keys").alias("dimension", "key"))
        .groupBy("shard", "dimension")
        .agg(F.min("key").alias("low"), F.max("key").alias("high"), F.sum("weight"))
        .collect()
    )
    narrowest_first = sorted(
        extents, key=lambda extent: (extent.high - extent.low, extent.dimension)
    )
    searches = {
        node: _MedianSearchState(
            dimension, low, high, weight * (nodes[node] // 2) / nodes[node]
        )
        for node, dimension, low, high, weight in narrowest_first
        if node in nodes
    }
    split_key = F.get(
        "keys",
        _look_up_by_node(
            {node: search.dimension for node, search in searches.items()}
        ).cast("int"),
    )
    medians = _weighted_medians(
        points.select("shard", "weight", split_key.alias("key")), searches
    )
    right_child = _look_up_by_node(
        {node: node + nodes[node] // 2 for node in medians}
    ).cast("int")
    return points.withColumn(
        "shard",
        F.when(split_key > _look_up_by_node(medians), right_child).otherwise(
            F.col("shard")
        ),
    )


def _weighted_medians(
    points: DataFrame, searches: Mapping[int, _MedianSearchState]
) -> dict[int, int]:
    """Return the inclusive upper key bound of each node's left child. Each pass narrows a search to one histogram bin."""
    medians = {}
    while searches:
        num_bins = max(_BINS_PER_PASS // len(searches), _MIN_BINS_PER_NODE)
        low = _look_up_by_node({node: search.low for node, search in searches.items()})
        high = _look_up_by_node(
            {node: search.high for node, search in searches.items()}
        )
        bin_width = _look_up_by_node(
            {
                node: (search.high - search.low) // num_bins + 1
                for node, search in searches.items()
            }
        )
        key_offset = F.when(F.col("key").between(low, high), F.col("key") - low)
        histograms = (
            points.withColumns({"above": key_offset, "step": bin_width})
            .groupBy("shard", F.expr("coalesce(above div step, -1)").alias("bin"))
            .agg(
                F.min("key").alias("low"),
                F.max("key").alias("high"),
                F.sum("weight").alias("weight"),
            )
            .toArrow()
            .to_pandas()
        )
        pending = {}
        for node, histogram in (
            histograms[histograms["bin"] >= 0].sort_values("bin").groupby("shard")
        ):
            search, cumulative_weights = (
                searches[node],
                histogram["weight"].cumsum().to_numpy(),
            )
            median_bin = min(
                np.searchsorted(cumulative_weights, search.wanted),
                len(cumulative_weights) - 1,
            )
            bin_low, bin_high, bin_weight = (
                int(histogram[name].iloc[median_bin])
                for name in ("low", "high", "weight")
            )
            remaining_weight = search.wanted - (
                cumulative_weights[median_bin] - bin_weight
            )
            if bin_low < bin_high:
                pending[node] = search._replace(
                    low=bin_low, high=bin_high, wanted=remaining_weight
                )
            else:
                medians[node] = (
                    bin_high if 2 * remaining_weight >= bin_weight else bin_high - 1
                )
        searches = pending
    return medians


def _look_up_by_node(values: Mapping[int, int]) -> Column:
    """Look up the value for each row's node, returning null if the node has no entry."""
    literals = ", ".join(
        f"{values[node]}L" if node in values else "null"
        for node in range(max(values, default=0) + 1)
    )
    return F.get(F.expr(f"array({literals})").cast("array<bigint>"), F.col("shard"))


def _weight(size_col: str) -> Column:
    return F.greatest(F.col(quote(size_col)).cast("long"), F.lit(0))


def _coordinate(df: DataFrame, name: str) -> Column:
    value = F.col(quote(name))
    data_type = df.schema[name].dataType
    if isinstance(data_type, NumericType):
        number = value.cast("double")
        return F.when(
            F.abs(number) < float("inf"), F.signum(number) * F.log1p(F.abs(number))
        )
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        return value.cast("timestamp").cast("double")
    return F.when(value.isNotNull(), F.xxhash64(value).cast("double"))
