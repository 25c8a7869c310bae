"""Tests for balance, locality and slot assignment in k-d tree sharding."""

import random
from collections import defaultdict
from datetime import date
from itertools import combinations

import pytest

from starloom.llm.sharding import assign_shards, compute_num_shards
from tests.comparison import create_df, collect_sorted
from tests.llm.corpora import assert_columns_preserved, with_conflicting_columns

METADATA_SCHEMA = "doc_id bigint, source string, size bigint, copy_of bigint"


def group_by_shard(df) -> list[list]:
    """Return the rows grouped by shard, asserting that each shard's slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in df.collect():
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return list(shards.values())


def test_splits_hot_keys_and_large_groups_but_colocates_small_groups(spark):
    rng = random.Random(9)
    sources = [None, *"aaaabcdef"]
    ungrouped_rows = [
        (doc_id, rng.choice(sources), int(rng.lognormvariate(6, 1)), None)
        for doc_id in range(2000)
    ]
    small_group_rows = [
        (doc_id, rng.choice(sources), 200, doc_id // 3) for doc_id in range(3000, 3600)
    ]
    large_group_rows = [(doc_id, "a", 700, 0) for doc_id in range(5000, 6300)]
    rows = (
        ungrouped_rows
        + small_group_rows
        + large_group_rows
        + [(None, "b", 500, None)] * 1500
    )
    shards = group_by_shard(
        assign_shards(
            create_df(spark, rows, METADATA_SCHEMA),
            ["source", "size"],
            7,
            group="copy_of",
        )
    )

    mean_shard_size = sum(row[2] for row in rows) / 7
    max_doc_size = max(row[2] for row in rows)
    assert len(shards) == 7 and sum(map(len, shards)) == len(rows)
    assert all(
        abs(sum(row.size for row in shard_rows) - mean_shard_size) <= max_doc_size
        for shard_rows in shards
    )
    assert (
        sum(
            len({row.copy_of for row in shard_rows if row.copy_of})
            for shard_rows in shards
        )
        == 200
    )


def test_grid_splits_into_quadrants_regardless_of_partitioning(spark):
    grid = [
        (x * 20 + y, date(2020, 1, x + 1), date(2021, 3, y + 1), 5)
        for x in range(20)
        for y in range(20)
    ]
    grid_df = create_df(spark, grid, "doc_id bigint, x date, y date, size bigint")
    assert [
        compute_num_shards(grid_df, target_size) for target_size in (499, 500, 10**6)
    ] == [5, 4, 1]
    sharded_df = assign_shards(grid_df, ["x", "y"], 4)
    quadrants = [
        {(row.x.day > 10, row.y.day > 10) for row in shard_rows}
        for shard_rows in group_by_shard(sharded_df)
    ]
    assert len(quadrants) == 4 and not any(
        left & right for left, right in combinations(quadrants, 2)
    )
    assert collect_sorted(
        assign_shards(grid_df.repartition(5), ["x", "y"], 4)
    ) == collect_sorted(sharded_df)


def test_assigns_slot_to_every_edge_case_row(spark):
    rows = [
        (None, None, None, None),
        (1, "a", 0, 1),
        *[(2, "b", 9, 2)] * 3,
        (3, "", -4, None),
        (4, "c", 2**40, None),
    ]
    sharded_df = assign_shards(
        with_conflicting_columns(create_df(spark, rows, METADATA_SCHEMA)),
        ["source", "size"],
        9,
        group="copy_of",
    )
    assert (
        sum(map(len, group_by_shard(sharded_df))) == len(rows)
        and sharded_df.where("shard not between 0 and 8").isEmpty()
    )
    assert_columns_preserved(sharded_df, ["shard", "slot"])
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(sharded_df, ["size"], 0)
