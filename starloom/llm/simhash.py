"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi, Punjani and Fleet, 2012)."""

from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starloom.llm.batches import apply_text_udf
from starloom.llm.corpus import DOCUMENT_KEY, document_key, pack_row, exclude_documents
from starloom.operators.components import connected_components
from starloom.operators.skew import prepare_for_skew_join
from starloom.storage.folders import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Hash buckets with more fingerprints than this are re-indexed instead of scanned.
BUCKET_SIZE = 256

_SEED = 42
_SHINGLES_PER_BATCH = (1 << 16) - 1


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``document_key`` and ``first_key`` for each document.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and each connected
    component is a group. ``component_id`` is the group's smallest id, and ``first_key`` is the key of the
    document with that id. Null ids sort last, so ``component_id`` is null only if every id in the group is null.

    A text shorter than one shingle is treated as a single shingle. Null texts and texts without words have
    fingerprint 0, which is matched like any other. Duplicate input rows produce duplicate output rows, and other
    columns are ignored. Fingerprints are deduplicated first, so exact duplicates add no cost to the search.
    """
    fingerprint = apply_text_udf(
        partial(_compute_simhashes, shingle_words=shingle_words), "bigint"
    )
    fingerprints = materialize(
        docs.select(
            document_key().alias(DOCUMENT_KEY), fingerprint.alias("fingerprint")
        ),
        "fingerprints",
    )
    sort_key = F.struct(
        F.col(DOCUMENT_KEY)["doc_id"].isNull().alias("lacks_id"), F.col(DOCUMENT_KEY)
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct_fingerprints",
    )

    components = connected_components(
        find_similar_pairs(distinct.select("fingerprint"), max_distance)
    )
    members = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    linked = members.where(F.col("component").isNotNull())
    representatives = prepare_for_skew_join(
        linked.groupBy("component").agg(F.min("first").alias("leader")), "component"
    )
    first_key = F.coalesce("leader", "first")[DOCUMENT_KEY].alias("first_key")
    # Make each unlinked fingerprint its own component, since a null join key would send them all to one task.
    members = members.withColumn("component", F.coalesce("component", "fingerprint"))
    groups = members.join(representatives, "component", "left").select(
        "fingerprint", first_key
    )
    return fingerprints.join(groups, "fingerprint").select(
        F.col(DOCUMENT_KEY)["doc_id"].alias("doc_id"),
        "fingerprint",
        F.col("first_key")["doc_id"].alias("component_id"),
        DOCUMENT_KEY,
        "first_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, preserving all columns.

    Ties between rows with the same id and text are broken by the JSON form of the other columns. Only those
    rows are aggregated, with map-side partial aggregation, so a row can have any number of duplicates.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    key_counts = groups.groupBy(
        DOCUMENT_KEY, (F.col(DOCUMENT_KEY) == F.col("first_key")).alias("is_first")
    ).count()
    duplicate_keys = materialize(
        key_counts.where(~F.col("is_first") | (F.col("count") > 1)).drop("count"),
        "surplus",
    )
    unique_docs = exclude_documents(docs, duplicate_keys)
    tied_keys = materialize(duplicate_keys.where("is_first"), "repeated_firsts")
    if tied_keys.isEmpty():
        return unique_docs
    tied_rows = docs.select(document_key().alias(DOCUMENT_KEY), pack_row()).join(
        tied_keys, DOCUMENT_KEY, "left_semi"
    )
    first_row = F.min_by("row", F.to_json(F.col("row").dropFields("text")))
    # Grouping directly by the join key would prevent Spark from splitting a skewed partition.
    return unique_docs.union(
        prepare_for_skew_join(tied_rows, DOCUMENT_KEY)
        .groupBy(DOCUMENT_KEY)
        .agg(first_row.alias("row"))
        .select("row.*")
    )


def find_similar_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Given distinct fingerprints, return every pair ``a``, ``b`` within ``max_distance`` bits at least once.

    Each half of the fingerprint keys a hash table. Two similar fingerprints are even closer in one half, so
    probing a small Hamming ball in each table finds all candidates, which are then filtered by full distance.
    Oversized buckets are searched recursively on the halves of their remaining bits, so no probe is compared
    with more than ``bucket_size`` entries and no pair is missed.
    """
    initial_offset = F.lit(0).alias("free_from")
    entries = fingerprints.select(F.col("fingerprint").alias("b"), initial_offset)
    probes = fingerprints.select(
        F.col("fingerprint").alias("a"),
        F.col("fingerprint").alias("target"),
        initial_offset,
    )
    bucket_cols = ["free_from", "keyed_bits"]
    candidates = []
    for width in (32, 16, 8, 4, 2, 1):
        entries = _build_index(entries, width)
        probes = _expand_probes(probes, width, max_distance)
        if not candidates:
            # Matching is symmetric, so probing in one direction is enough.
            probes = probes.where(F.col("target") <= F.col("a"))
        oversized = (
            _find_oversized_buckets(entries, bucket_cols, bucket_size)
            if 2**width > max(bucket_size, 2)
            else None
        )
        if oversized is None:
            candidates.append(probes.join(entries, bucket_cols))
            break
        candidates.append(
            probes.join(entries.join(oversized, bucket_cols, "left_anti"), bucket_cols)
        )
        entries = entries.join(oversized, bucket_cols, "left_semi")
        probes = probes.join(oversized, bucket_cols, "left_semi")
    return (
        reduce(DataFrame.unionByName, candidates)
        .where(_hamming_distance("a", "b").between(1, max_distance))
        .select("a", "b")
    )


def _find_oversized_buckets(
    entries: DataFrame, bucket_cols: list[str], bucket_size: int
) -> DataFrame | None:
    oversized = materialize(
        entries.groupBy(*bucket_cols)
        .count()
        .where(F.col("count") > bucket_size)
        .drop("count"),
        "crowded",
    )
    return None if oversized.isEmpty() else oversized


def _build_index(entries: DataFrame, width: int) -> DataFrame:
    """Index each entry by both halves of the bits that are not yet part of its bucket key."""
    return _refine_buckets(
        entries.withColumn("half", F.explode(F.lit([0, 1]))), "b", width
    )


def _expand_probes(probes: DataFrame, width: int, max_distance: int) -> DataFrame:
    """Expand each probe to cover a Hamming ball in each half of its unindexed bits.

    If d more bits may differ, then at most d / 2 differ in the lower half or at most (d - 1) / 2 in the upper.
    """
    spheres = [
        F.struct(
            F.lit(half).alias("half"),
            F.lit(2 * radius + half).alias("needs"),
            _hamming_sphere_masks(width, radius),
        )
        for half in (0, 1)
        for radius in range(min((max_distance - half) // 2, width) + 1)
    ]
    expanded = (
        probes.select("a", "target", "free_from", F.inline(F.array(*spheres)))
        .where(_hamming_distance("a", "target") + F.col("needs") <= max_distance)
        .select("a", "target", "free_from", "half", F.explode("flips").alias("flip"))
    )
    flipped = F.col("target").bitwiseXOR(
        _shift_left(F.col("flip"), F.col("free_from") + F.col("half") * width)
    )
    return _refine_buckets(
        expanded.withColumn("target", flipped).drop("flip"), "target", width
    )


def _hamming_sphere_masks(width: int, radius: int) -> Column:
    masks = [
        sum(1 << bit for bit in bits) for bits in combinations(range(width), radius)
    ]
    return F.lit(np.array(masks, np.int64)).alias("flips")


def _refine_buckets(df: DataFrame, fingerprint_col: str, width: int) -> DataFrame:
    """Extend each row's bucket key with its selected ``half``, leaving the other ``width`` bits unindexed."""
    df = df.withColumn(
        "free_from", F.col("free_from") + (1 - F.col("half")) * width
    ).drop("half")
    unindexed_mask = _shift_left(F.lit(2**width - 1).cast("long"), F.col("free_from"))
    return df.withColumn(
        "keyed_bits", F.col(fingerprint_col).bitwiseAND(F.bitwise_not(unindexed_mask))
    )


def _shift_left(value: Column, num_bits: Column) -> Column:
    return F.call_function("shiftleft", value, num_bits)


def _hamming_distance(left_col: str, right_col: str) -> Column:
    return F.bit_count(F.col(left_col).bitwiseXOR(F.col(right_col)))


def _compute_simhashes(texts: list[bytes], shingle_words: int) -> list[int]:
    return [_compute_simhash(text.lower().split(), shingle_words) for text in texts]


def _compute_simhash(words: list[bytes], shingle_words: int) -> int:
    """Return a signed 64-bit fingerprint of the bits set in more than half of the shingle hashes."""
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )
