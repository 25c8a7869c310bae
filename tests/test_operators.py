"""Test both code paths of the operators against brute-force results, with hot keys, nulls and duplicates."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starloom.operators import components
from starloom.operators.keys import enforce_primary_key, find_key_violations, unfit_keys
from starloom.operators.latest import earliest, latest
from starloom.operators.medians import exact_medians
from starloom.operators.merge import merge_right
from starloom.operators.moments import pairwise_moments
from starloom.operators.ordering import OrderedGroups, add_row_numbers
from starloom.operators.pairs import find_frequent_pairs
from starloom.operators.star import (
    DimensionRole,
    count_matches,
    denormalize,
    fan_out_factor,
)
from tests.comparison import create_df, sort_rows, collect_sorted


@pytest.fixture(params=["small", "as if large"])
def either_path(request, settings):
    if request.param == "as if large":
        request.getfixturevalue("tiny_tasks")
        settings(
            {
                "spark.sql.adaptive.coalescePartitions.enabled": False,
                "spark.sql.autoBroadcastJoinThreshold": -1,
            }
        )


def test_latest_and_earliest_keep_one_row_per_key_with_nulls_lowest(spark):
    df = create_df(
        spark,
        [("x", 1, None), (None, 1, 2), ("y", 1, 1), ("z", None, 1)],
        "value string, key int, time int",
    )
    assert collect_sorted(latest(df, ["key"], ["time"])) == [
        (None, 1, 2),
        ("z", None, 1),
    ]
    assert collect_sorted(earliest(df, ["key"], ["time"])) == [
        ("x", 1, None),
        ("z", None, 1),
    ]


def test_key_violations_distinguish_exact_duplicates_from_conflicts(spark):
    df = create_df(
        spark,
        [(1, "a"), (2, None), (2, None), (3, "a"), (3, "A"), (None, "a")],
        "id int, name string",
    )
    assert collect_sorted(find_key_violations(df, "id", unfit_keys(df, "id"))) == [
        (None, 1, 1, "missing"),
        (2, 2, 1, "copies"),
        (3, 2, 2, "conflict"),
    ]


@pytest.mark.parametrize(
    "keys, accepted, repeats",
    [
        (
            [7, None, 7, -2, None, 7],
            [(0, 7), (1, 8), (3, -2), (4, 9)],
            [(2, 7), (5, 7)],
        ),
        ([None, None], [(0, 1), (1, 2)], []),
        ([-5, None], [(0, -5), (1, -4)], []),
    ],
)
def test_enforce_primary_key_keeps_first_row_and_generates_missing_keys(
    spark, keys, accepted, repeats
):
    split = enforce_primary_key(
        create_df(spark, list(enumerate(keys)), "row bigint, id bigint"), "id", "row"
    )
    assert (collect_sorted(split.accepted), collect_sorted(split.repeats)) == (
        accepted,
        repeats,
    )


def test_rows_are_numbered_without_gaps(spark, either_path):
    values = random.Random(3).sample(range(10_000), 500)
    numbered_df = add_row_numbers(
        create_df(spark, [(value,) for value in values], "value int"),
        [F.desc("value")],
        "no",
        2**40,
    )
    assert collect_sorted(numbered_df.select("no", "value")) == list(
        enumerate(sorted(values, reverse=True), start=2**40)
    )


def test_ordered_group_windows_span_partition_boundaries(spark, either_path):
    rng = random.Random(4)
    rows = [
        (
            rng.choice([1, 1, 1, None, rng.randrange(40)]),
            time,
            time if rng.random() < 0.03 else None,
        )
        for time in range(600)
    ]
    expected = []
    for key, time, value in rows:
        group_values = [(t, v) for k, t, v in rows if k == key and v is not None]
        before = [v for t, v in group_values if t < time]
        after = [v for t, v in group_values if t > time]
        expected.append(
            (
                key,
                time,
                value,
                sum(before),
                before[-1] if before else None,
                after[0] if after else None,
            )
        )

    value = F.col("value")
    groups = OrderedGroups.of(
        create_df(spark, rows, "key int, time int, value int"), ["key"], ["time"]
    )
    windowed = (
        groups.with_sum_before("total", value)
        .with_previous("last", value)
        .with_following("next", value)
    )
    assert collect_sorted(windowed.rows()) == sort_rows(expected)


def test_medians_are_exact(spark, either_path):
    rng = random.Random(6)
    groups = [
        [1.0],
        [-1e300, 1e-320],
        [0.0, -0.0, 5.0],
        [2.0] * 40 + [9.0] * 40,
        [1 + i / 1e6 for i in range(100)],
    ]
    groups += [
        [round(rng.gauss(0, 3), 1) for _ in range(size)] for size in range(1, 40)
    ]
    rows = [
        (i, value)
        for i, values in enumerate(groups)
        for value in [*values, None, float("nan"), float("inf")]
    ]
    medians_df = exact_medians(
        create_df(spark, [*rows, (-1, None)], "no int, value double"), ["no"], "value"
    )
    assert collect_sorted(medians_df) == list(enumerate(map(statistics.median, groups)))


@pytest.mark.parametrize("nulls_match", [False, True])
def test_merge_right_matches_pandas(spark, either_path, nulls_match):
    left = [
        (key, i % 3)
        for key, count in {1: 60, 2: 40, 3: 1, 4: 30, None: 20}.items()
        for i in range(count)
    ]
    right = [
        (key, i % 4)
        for key, count in {1: 30, 2: 1, 3: 40, 5: 30, None: 9}.items()
        for i in range(count)
    ]
    matchable = [row for row in left if nulls_match or row[0] is not None]
    join_inputs = (
        pd.DataFrame(rows, columns=["id", "value"], dtype="Int64")
        for rows in (matchable, right)
    )
    expected = pd.merge(*join_inputs, on="id", how="right")

    merged_df = merge_right(
        *(create_df(spark, rows, "id bigint, value int") for rows in (left, right)),
        "id",
        nulls_match,
    )
    assert merged_df.columns == list(expected.columns)
    assert collect_sorted(merged_df) == sort_rows(
        map(tuple, expected.to_numpy(object, na_value=None))
    )


@pytest.mark.parametrize("large_baskets", [0, 2, 6])
def test_frequent_pairs_match_brute_force_counts(spark, either_path, large_baskets):
    rng = random.Random(5)
    baskets = [
        rng.sample(range(25), 20 if i < large_baskets else rng.randrange(1, 5))
        for i in range(150)
    ]
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (a, b, count, pytest.approx(count * len(baskets) / (support[a] * support[b])))
        for (a, b), count in sorted(pair_counts.items())
        if count >= 3
    ]
    df = create_df(
        spark,
        [(i, item) for i, basket in enumerate(baskets) for item in basket * 2],
        "no int, id int",
    )
    assert collect_sorted(find_frequent_pairs(df, "no", "id", 3)) == expected != []


def test_connected_components_handle_long_chains_and_hubs(spark, settings, monkeypatch):
    monkeypatch.setattr(components, "BATCHES_PER_MERGE", 1)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    chain = range(1000)
    hub = range(2000, 2300)
    extreme_ids = (-(2**63), 2**63 - 1)
    edges = [
        *zip(chain, chain[1:]),
        *((node, hub[7]) for node in hub),
        extreme_ids,
        extreme_ids[::-1],
        (5000, 5000),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in components.connected_components(
        create_df(spark, edges, "a bigint, b bigint")
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(extreme_ids),
        set(chain),
        set(hub),
    ]


def test_moments_are_numerically_stable_with_large_offsets(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rows = [(1e9 + i, None if i % 2 else -2.0 * i, 0.1) for i in range(101)]
    moments_df = pairwise_moments(
        create_df(spark, rows, "x double, y double, z double"), ["x", "y", "z"]
    )
    by_pair = {(row.a, row.b): row for row in moments_df.collect()}
    assert by_pair[0, 1].n == 51
    assert by_pair[0, 1].products == pytest.approx(
        -2 * sum((i - 50) ** 2 for i in range(0, 101, 2)), rel=1e-8
    )
    assert by_pair[2, 2].squares_a == 0


def test_match_counts_predict_star_join_fan_out(spark):
    facts_df = create_df(
        spark,
        [(1, 1, 2), (2, 2, 2), (3, 1, 9), (4, None, 1)],
        "id int, origin int, target int",
    )
    places_df = create_df(
        spark, [(1, "a"), (2, "b"), (2, "B"), (None, "none")], "key int, name string"
    )
    roles = [
        DimensionRole(role, F.col(role), places_df, "key", {f"{role}_name": "name"})
        for role in ("origin", "target")
    ]
    joined_df = denormalize(facts_df, roles)
    assert collect_sorted(joined_df.where("id = 1")) == [
        (1, 1, 2, "a", "B"),
        (1, 1, 2, "a", "b"),
    ]
    assert collect_sorted(joined_df.groupBy("id").count()) == [(1, 2), (2, 4)]
    assert collect_sorted(
        count_matches(facts_df, roles).select("id", fan_out_factor(roles))
    ) == [(1, 2), (2, 4), (3, 0), (4, 0)]
