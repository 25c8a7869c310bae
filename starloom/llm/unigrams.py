"""Unigram scoring of texts, used as a baseline for language model scores."""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import apply_text_udf, text_bytes
from starloom.llm.corpus import unpack_row
from starloom.storage.folders import materialize

END_TOKEN = b"\n"
SMOOTHING = 0.5
# Broadcast the counts of up to this many of the most frequent tokens. The rest are looked up with a join.
MAX_BROADCAST_TOKENS = 250_000

_MAX_BROADCAST_TOKEN_BYTES = 32
_TOKENS_PER_FLUSH = 250_000
_LOOKUP_RESULT_TYPE = "struct<n_tokens: bigint, n_common: bigint, log_counts: double, rare: array<binary>>"


def tokens_of(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters, split on whitespace and append an end token that cannot collide with a word."""
    return [*text.lower().split(), END_TOKEN]


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return the ``count`` of each distinct ``token`` in the documents, materialized for reuse."""
    counts = docs.select(text_bytes().alias("text")).mapInArrow(
        _count_partition_tokens, "token binary, count bigint"
    )
    return materialize(
        counts.groupBy("token").agg(F.sum("count").alias("count")), "token_counts"
    )


def compute_unigram_scores(
    docs: DataFrame,
    counts: DataFrame,
    max_broadcast_tokens: int = MAX_BROADCAST_TOKENS,
    **extra_cols: Column,
) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` to every row and drop its text.

    The score is the log10 probability of the tokens under the smoothed ``counts``, with all unknown
    tokens sharing one extra vocabulary entry. A null or empty text is scored as just the end token.
    Input ids are not used, so they may be null or duplicated. Other columns pass through.

    ``extra_cols`` are added in the same projection, so that Python UDFs share one worker per task.
    """
    total_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    common = docs.sparkSession.sparkContext.broadcast(
        _most_frequent_tokens(counts, max_broadcast_tokens)
    )
    lookup_result = apply_text_udf(
        partial(_score_common_tokens, common=common), _LOOKUP_RESULT_TYPE
    )
    passthrough = (
        F.struct("*")
        .withField("train_tokens", F.lit(total_tokens).cast("long"))
        .dropFields("text")
    )
    extra_exprs = (column.alias(name) for name, column in extra_cols.items())
    looked_up = docs.select(
        passthrough.alias("row"), lookup_result.alias("found"), *extra_exprs
    )
    row_id = F.monotonically_increasing_id().alias("id")
    rows = materialize(
        looked_up.select("row", "found.*", *extra_cols, row_id), "looked_up"
    )

    log_count = F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)
    rare_stats = (
        rows.select("id", F.explode("rare").alias("token"))
        .join(counts, "token", "left")
        .groupBy("id")
        .agg(
            F.count("count").alias("n_rare_known"),
            F.sum(log_count).alias("rare_log_counts"),
        )
    )
    log_counts = F.col("log_counts") + F.coalesce("rare_log_counts", F.lit(0))
    scores = {
        "n_known": F.col("n_common") + F.coalesce("n_rare_known", F.lit(0)),
        "base_score": log_counts
        - F.col("n_tokens")
        * F.log10(F.lit(total_tokens + SMOOTHING * (vocab_size + 1))),
    }
    return unpack_row(
        rows.join(rare_stats, "id", "left").withColumns(scores),
        "n_tokens",
        *scores,
        *extra_cols,
    )


def _most_frequent_tokens(counts: DataFrame, max_tokens: int) -> dict[bytes, int]:
    """Return counts for up to ``max_tokens`` of the most frequent short tokens, in whole log-frequency buckets."""
    short_tokens = counts.where(F.length("token") <= _MAX_BROADCAST_TOKEN_BYTES)
    bucket = F.floor(F.log2("count") * 8)
    histogram = sorted(
        short_tokens.groupBy(bucket).agg(F.count("*")).collect(), reverse=True
    )
    cumulative_sizes = accumulate(size for _, size in histogram)
    top_buckets = [
        bucket_id
        for (bucket_id, _), total in zip(histogram, cumulative_sizes)
        if total <= max_tokens
    ]
    if not top_buckets:
        return {}
    common = short_tokens.where(bucket >= top_buckets[-1]).toArrow()
    return dict(zip(common["token"].to_pylist(), common["count"].to_pylist()))


def _count_partition_tokens(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(tokens_of(text.as_py()))
            if len(counts) >= _TOKENS_PER_FLUSH:
                yield pa.record_batch(
                    {"token": list(counts), "count": list(counts.values())}
                )
                counts.clear()
    if counts:
        yield pa.record_batch({"token": list(counts), "count": list(counts.values())})


def _score_common_tokens(
    texts: list[bytes], common: Broadcast
) -> list[tuple[int, int, float, list[bytes]]]:
    get_count, results = common.value.get, []
    for tokens in map(tokens_of, texts):
        counts = np.fromiter(map(get_count, tokens, repeat(0)), np.int64, len(tokens))
        rare = [tokens[index] for index in np.flatnonzero(counts == 0).tolist()]
        results.append(
            (
                len(tokens),
                len(tokens) - len(rare),
                np.log10(counts[counts > 0] + SMOOTHING).sum(),
                rare,
            )
        )
    return results
