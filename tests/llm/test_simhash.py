"""Tests for SimHash fingerprints, similar pairs and near-duplicate groups against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starloom.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.comparison import create_df, sort_rows, collect_sorted
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def make_near_duplicate_chain(count: int) -> list[str]:
    """Return texts that each differ from the previous by one word, so distant texts match only transitively."""
    words = generate_text("drift", 500).split()
    texts = []
    for step in range(count):
        words[step * 7 % len(words)] = f"edit{step}"
        texts.append(" ".join(words))
    return texts


def test_groups_match_brute_force_connected_components(spark):
    texts = [
        *make_near_duplicate_chain(60),
        *(generate_text(seed % 30, 80) for seed in range(50)),
        generate_text(3, 80).upper(),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if distance(fingerprints[i], fingerprints[j]) <= 2:
            merged_group = groups[i] | groups[j]
            for member in merged_group:
                groups[member] = merged_group
    component_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    assert any(
        distance(fingerprints[i], fingerprints[j]) > 2
        for i, group in enumerate(groups)
        for j in group
    )

    actual_df = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows))
    )
    expected = zip((doc_id for doc_id, _ in rows), fingerprints, component_ids)
    assert collect_sorted(
        actual_df.select("doc_id", "fingerprint", "component_id")
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "max_distance, bucket_size", [(0, 256), (2, 256), (2, 16), (3, 40), (4, 1000)]
)
def test_finds_all_similar_pairs_in_skewed_buckets(spark, max_distance, bucket_size):
    rng = random.Random(1)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), i % 4)) for i in range(200)
    ]
    neighbours = {centre ^ mask for centre in centres for mask in flip_masks}
    values = [
        to_signed_int64(bits)
        for bits in neighbours
        | {low << shift for low in range(100) for shift in (0, 57)}
    ]
    pairs_df = find_similar_pairs(
        create_df(spark, [(value,) for value in values], "fingerprint bigint"),
        max_distance,
        bucket_size,
    )
    expected = {
        frozenset(pair)
        for pair in combinations(values, 2)
        if distance(*pair) <= max_distance
    }
    assert set(map(frozenset, pairs_df.collect())) == expected


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 40) for seed in "abc")
    rows = [
        (7, text_a),
        (3, text_a.upper()),
        (None, text_a),
        (5, text_b),
        (5, text_b),
        (None, text_c),
        (None, text_c),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, [*rows, (8, None), (9, "")]))
    ).cache()
    assert collect_sorted(deduplicated_df.select("doc_id", "text")) == [
        (None, text_c),
        (3, text_a.upper()),
        (5, text_b),
        (8, None),
    ]
    assert_columns_preserved(deduplicated_df)


def test_deduplication_uses_skew_join_for_hot_key(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    doc_id = F.when(F.col("id") % 3 != 0, F.col("id"))
    text = F.coalesce(F.md5(doc_id.cast("string")), F.lit("page not found"))
    url = F.sha2(F.col("id").cast("string"), 512)
    docs_df = spark.range(0, 3000, 1, 6).select(
        doc_id.alias("doc_id"), text.alias("text"), url.alias("url")
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    rows = deduplicated_df.collect()

    assert len(rows) == len({row.doc_id for row in rows}) == 2001
    assert [row.url for row in rows if row.doc_id is None] == [
        *docs_df.where("doc_id IS NULL").agg(F.min("url")).first()
    ]
    final_plan = get_physical_plan(deduplicated_df).partition("== Initial Plan ==")[0]
    joins = [line for line in final_plan.splitlines() if "SortMergeJoin" in line]
    assert joins and all("skew=true" in join for join in joins)
