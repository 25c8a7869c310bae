"""Detect benchmark contamination in training documents using winnowing.

Documents and benchmark items both use each window's minimum k-gram hash as its fingerprint, so identical
windows always match. Matching fingerprints are then expanded to their windows, which are compared word for word.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import group_by_parent_index, apply_text_udf, to_struct_array
from starloom.llm.corpus import DOCUMENT_KEY, document_key, exclude_documents
from starloom.llm.hashing import HashedWords, Passages
from starloom.llm.spans import merge_spans
from starloom.operators.skew import prepare_for_skew_join
from starloom.storage.folders import materialize

WINDOW_WORDS = 10
NGRAM_WORDS = 6
# Number of 64-bit blocks in the Bloom filter that prunes unmatched fingerprints, regardless of benchmark
# size. It is selective up to about 10 million fingerprints; beyond that, more false positives reach the join.
BLOOM_FILTER_BLOCKS = 1 << 20

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 0x7F or chr(code).isalnum() else 0x20 for code in range(256)
).lower()
# Offsets of the three 6-bit fingerprint fields that select its bits within a Bloom filter block.
_BLOOM_HASH_SHIFTS = (46, 52, 58)
_FINGERPRINTS_TYPE = (
    "array<struct<fingerprint: bigint, window_words: int, start: int, passage: binary>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = NGRAM_WORDS,
    sieve_cells: int = BLOOM_FILTER_BLOCKS,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``document_key``, ``n_words``, ``hit_spans`` and matched ``item_ids``.

    ``benchmark`` must have ``item_id`` and ``text``. A match is any ``window_words`` consecutive words of an item,
    or an entire shorter item, ignoring ASCII case and punctuation. There are no false negatives or false positives.

    Texts that are null or have no words never match. Items with a null ID can match but are omitted from ``item_ids``,
    which is deduplicated. Duplicate documents produce duplicate rows. Other columns are ignored.
    """
    item_fingerprints = apply_text_udf(
        partial(_item_fingerprints, window_words=window_words, gram_words=gram_words),
        _FINGERPRINTS_TYPE,
    )
    items = materialize(
        benchmark.select("item_id", item_fingerprints.alias("own")).select(
            "item_id", F.inline("own")
        ),
        "items",
    )
    lengths = sorted(
        row.window_words for row in items.select("window_words").distinct().collect()
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items, sieve_cells)
    )

    scan = apply_text_udf(
        partial(
            _document_fingerprints,
            lengths=lengths or [window_words],
            gram_words=gram_words,
            sieve=bloom_filter,
        ),
        f"struct<n_words: bigint, suspects: {_FINGERPRINTS_TYPE}>",
    )
    scanned = materialize(
        docs.select(document_key().alias(DOCUMENT_KEY), scan.alias("scan")).select(
            DOCUMENT_KEY, "scan.*"
        ),
        "scanned",
    )
    benchmark_fingerprints = prepare_for_skew_join(
        items.select("fingerprint").distinct(), "fingerprint"
    )
    candidates = scanned.select(DOCUMENT_KEY, F.inline("suspects")).join(
        benchmark_fingerprints, "fingerprint", "left_semi"
    )

    # Collect item IDs per window first, so a window shared by many items doesn't cause join fan-out.
    items_by_window = (
        _expand_to_windows(items, "item_id")
        .groupBy("window")
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    matches = (
        _expand_to_windows(candidates, DOCUMENT_KEY)
        .join(prepare_for_skew_join(items_by_window, "window"), "window")
        .groupBy(DOCUMENT_KEY)
        .agg(
            F.collect_set("span").alias("spans"),
            F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        )
    )
    return scanned.join(
        prepare_for_skew_join(matches, DOCUMENT_KEY), DOCUMENT_KEY, "left"
    ).select(
        F.col(DOCUMENT_KEY)["doc_id"].alias("doc_id"),
        DOCUMENT_KEY,
        "n_words",
        merge_spans(F.col("spans")).alias("hit_spans"),
        F.sort_array(F.coalesce("items", F.array())).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents in which ``find_contamination`` finds a match, leaving other rows unchanged."""
    contaminated = find_contamination(docs, benchmark, window_words).where(
        F.size("hit_spans") > 0
    )
    return exclude_documents(
        docs, materialize(contaminated.select(DOCUMENT_KEY).distinct(), "contaminated")
    )


def _expand_to_windows(fingerprints: DataFrame, key_col: str) -> DataFrame:
    """Explode each fingerprint's passage into one row per ``window``, with its word ``span``."""
    tokenized = fingerprints.withColumn(
        "words", F.split(F.col("passage").cast("string"), " ")
    )
    width = F.col("window_words")
    start = F.col("start") + F.col("shift")
    return tokenized.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.size("words") - width))
    ).select(
        key_col,
        F.array_join(F.slice("words", F.col("shift") + 1, width), " ").alias("window"),
        F.struct(start.alias("start"), (start + width).alias("stop")).alias("span"),
    )


def _build_bloom_filter(items: DataFrame, num_blocks: int) -> np.ndarray:
    """Build a blocked Bloom filter in which each item fingerprint sets three bits of a single block."""
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
            for shift in _BLOOM_HASH_SHIFTS
        )
    )
    blocks = (
        items.groupBy(F.pmod("fingerprint", F.lit(num_blocks)).alias("cell"))
        .agg(F.bit_or(mask).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(num_blocks, np.int64)
    bloom_filter[blocks["cell"].to_numpy()] = blocks["bits"].to_numpy()
    return bloom_filter


def _might_contain(sieve: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    masks = np.bitwise_or.reduce(
        [1 << ((fingerprints >> shift) & 63) for shift in _BLOOM_HASH_SHIFTS]
    )
    return sieve[fingerprints % len(sieve)] & masks == masks


def _item_fingerprints(
    texts: list[bytes], window_words: int, gram_words: int
) -> pa.Array:
    words = HashedWords([text.translate(_NORMALIZATION_TABLE) for text in texts])
    item_window_lengths = np.clip(words.counts, 1, window_words)
    lengths = np.unique(item_window_lengths).tolist()
    return _extract_fingerprints(
        words,
        lengths,
        gram_words,
        lambda passages, length: item_window_lengths[passages.owner] == length,
    )


def _document_fingerprints(
    texts: list[bytes], lengths: list[int], gram_words: int, sieve: Broadcast
) -> pa.Array:
    words = HashedWords([text.translate(_NORMALIZATION_TABLE) for text in texts])
    candidates = _extract_fingerprints(
        words,
        lengths,
        gram_words,
        lambda passages, _: _might_contain(sieve.value, passages.fingerprint),
    )
    return to_struct_array(n_words=words.counts, suspects=candidates)


def _extract_fingerprints(
    words: HashedWords,
    lengths: list[int],
    gram_words: int,
    predicate: Callable[[Passages, int], np.ndarray],
) -> pa.Array:
    """Return each text's fingerprints that satisfy ``predicate`` at each window length, with their passage text."""
    parent_indices, fingerprints = [], []
    for length in lengths:
        passages = words.winnow(min(gram_words, length), length)
        text_indices, fingerprint, start, stop = passages.where(
            predicate(passages, length)
        )
        passage_texts = [
            b" ".join(words.words[i][begin:end])
            for i, begin, end in zip(text_indices, start, stop)
        ]
        parent_indices.append(text_indices)
        fingerprints.append(
            to_struct_array(
                fingerprint=fingerprint,
                window_words=np.full(len(text_indices), length),
                start=start,
                passage=pa.array(passage_texts, pa.binary()),
            )
        )
    return group_by_parent_index(
        np.concatenate(parent_indices), len(words.words), pa.concat_arrays(fingerprints)
    )
