"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword, and each codeword bit has a logistic classifier over hashed byte n-grams.
Prediction selects the language whose codeword has the lowest loss, weighting each bit by its accuracy on
that language. This is the loss-weighted decoding of Escalera, Pujol and Radeva (2010).
"""

import math
import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.array_sums import BLOCKS_DDL, to_block_batches, total_of
from starloom.llm.batches import broadcast_with_code, apply_text_udf, to_struct_array
from starloom.llm.corpus import text_or_empty
from starloom.storage.folders import materialize

UNDETERMINED_LANGUAGE = "und"
# Maximum number of labelled documents sampled per language. Training uses the full text of each one.
DOCUMENTS_PER_LANGUAGE = 500
# A prediction is ambiguous unless its probability exceeds the runner-up's by at least this margin.
MIN_CONFIDENCE_MARGIN = 0.5

_BUCKET_BITS = 17
_NGRAM_SIZES = (1, 2, 3, 4)
# Training texts are split into snippets of this size so the classifiers also handle short texts.
_SNIPPET_BYTES = 96
_SNIPPETS_PER_PARTITION = 10_000
_SNIPPETS_PER_STEP = 32
_MIN_STEPS = 200
_LEARNING_RATE = 4.0
# Pseudo-count of zero-weight n-grams included in each text's average, to keep confidence low for very short texts.
_SMOOTHING_NGRAMS = 64
_CODEBOOK_TRIALS = 32
# Translation table that maps non-letter ASCII bytes to spaces.
_LETTERS_ONLY = bytes(
    code if code > 0x7F or chr(code).isalpha() else 0x20 for code in range(256)
)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Per-language +1/-1 codewords and decoding weights (``trust``), plus classifier weights per n-gram bucket."""

    languages: list[str]
    codewords: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def margins(self, text: bytes) -> np.ndarray:
        """Return each classifier's log-odds of a +1 bit for the full text."""
        normalized = _normalize_text(text)
        total = np.zeros(self.weights.shape[1])
        count = _SMOOTHING_NGRAMS
        chunk_size = 1 << 14
        for start in range(0, len(normalized), chunk_size):
            ngram_weights = self.weights.take(
                _hash_ngrams(normalized[start : start + chunk_size]), axis=0
            )
            total = total + np.ones(len(ngram_weights), np.float32) @ ngram_weights
            count = count + len(ngram_weights)
        return total / count

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of margins to language probabilities using the weighted loss of each codeword."""
        positive_weights = self.trust * (self.codewords > 0)
        negative_weights = self.trust * (self.codewords < 0)
        loss = (
            np.logaddexp(0, -margins) @ positive_weights.T
            + np.logaddexp(0, margins) @ negative_weights.T
        )
        # Two codewords differ in about half their bits, so doubling the difference in mean loss gives the log-odds.
        odds = np.exp(2 * (loss.min(axis=1, keepdims=True) - loss))
        return odds / odds.sum(axis=1, keepdims=True)


def train_language_model(
    labelled_df: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, ignoring rows with no language or no letters.

    Sampling is based on a hash of the text, so it is independent of partitioning. Duplicates are sampled once.
    """
    snippets_df = materialize(
        _explode_snippets(_sample_per_language(labelled_df, documents_per_language)),
        "snippets",
    )
    snippet_counts = dict(snippets_df.groupBy("lang").count().collect())
    languages = sorted(snippet_counts) or [UNDETERMINED_LANGUAGE]
    codewords = make_codewords(len(languages))

    num_partitions = max(-(-sum(snippet_counts.values()) // _SNIPPETS_PER_PARTITION), 1)
    snippet_hash = F.xxhash64("snippet", "lang")
    partial_models_df = (
        snippets_df.repartitionById(
            num_partitions, F.pmod(snippet_hash, F.lit(num_partitions)).cast("int")
        )
        .sortWithinPartitions(snippet_hash)
        .mapInArrow(
            partial(_train_partition, languages=languages, codewords=codewords),
            BLOCKS_DDL,
        )
    )
    totals = total_of(
        partial_models_df,
        2 * codewords.size + (codewords.shape[1] << _BUCKET_BITS),
        np.float32,
    )
    num_correct, num_seen, weights = np.split(
        totals.reshape(-1, codewords.shape[1]), [len(languages), 2 * len(languages)]
    )
    accuracy = (num_correct + 1) / (num_seen + 2)
    return LanguageModel(
        languages,
        codewords,
        accuracy / accuracy.sum(axis=1, keepdims=True),
        weights / num_partitions,
    )


def with_language(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_CONFIDENCE_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and an ``ambiguous`` flag, using only the text.

    Null texts and texts with no letters are labelled 'und', scored 0 and flagged ambiguous, as are all texts if
    the model was trained on no languages. Ties go to the language that sorts first. Other columns pass through.
    """
    predict = partial(_predict, model=broadcast_with_code(docs.sparkSession, model))
    predictions_df = docs.withColumn(
        "lang_pred",
        apply_text_udf(predict, "struct<lang: string, score: double, lead: double>"),
    )
    prediction = F.when(
        _has_letter() & (F.col("lang_pred.lang") != UNDETERMINED_LANGUAGE),
        F.col("lang_pred"),
    )
    return predictions_df.withColumns(
        {
            "lang_pred": F.coalesce(prediction["lang"], F.lit(UNDETERMINED_LANGUAGE)),
            "score": F.coalesce(prediction["score"], F.lit(0.0)),
            "ambiguous": F.coalesce(prediction["lead"] < min_margin, F.lit(True)),
        }
    )


def make_codewords(languages: int) -> np.ndarray:
    """Build codewords of ``ceil(10 * log2(languages))`` bits, capped at the number of distinct binary splits.

    Samples several random codebooks and returns the one with the largest minimum Hamming distance.
    """
    if languages == 1:
        return np.ones((1, 1), np.int64)
    num_bits = min(2 ** (languages - 1) - 1, math.ceil(10 * math.log2(languages)))
    rng = random.Random(languages)

    def sample_codebook() -> np.ndarray:
        splits: set[int] = set()
        while len(splits) < num_bits:
            splits.add(rng.randrange(1, 2 ** (languages - 1)))
        return np.array(
            [
                [2 * (split >> row & 1) - 1 for split in sorted(splits)]
                for row in range(languages)
            ]
        )

    pairs = np.triu_indices(languages, 1)
    return min(
        (sample_codebook() for _ in range(_CODEBOOK_TRIALS)),
        key=lambda codebook: (codebook @ codebook.T)[pairs].max(),
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _sample_per_language(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Return up to ``sample_size`` distinct texts per language, taking those with the lowest hashes."""
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 1)
    valid_df = labelled_df.where(F.col("lang").isNotNull() & _has_letter()).select(
        F.col("lang").cast("string"),
        "text",
        text_hash.alias("draw"),
        F.ceil(F.log2(text_hash + 1.0)).alias("band"),
    )
    # Count hashes in bands of doubling width to find a cutoff per language, so only a few texts are shuffled.
    band_counts_df = valid_df.groupBy("lang", "band").agg(
        F.count_distinct("draw").alias("texts")
    )
    preceding_count = F.sum("texts").over(
        Window.partitionBy("lang").orderBy("band")
    ) - F.col("texts")
    cutoffs_df = (
        band_counts_df.withColumn("before", preceding_count)
        .where(F.col("before") < sample_size)
        .groupBy("lang")
        .max("band")
    )
    cutoff_by_lang = F.create_map(
        *map(F.lit, chain.from_iterable(cutoffs_df.collect()))
    ).cast("map<string, bigint>")
    candidates_df = valid_df.where(
        F.col("band") <= cutoff_by_lang[F.col("lang")]
    ).distinct()
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return candidates_df.withColumn("place", row_number).where(
        F.col("place") <= sample_size
    )


def _explode_snippets(sample_df: DataFrame) -> DataFrame:
    snippets_df = sample_df.select(
        "lang", apply_text_udf(_split_into_snippets, "array<binary>").alias("snippets")
    )
    return snippets_df.select("lang", F.explode("snippets").alias("snippet"))


def _split_into_snippets(texts: list[bytes]) -> list[list[bytes]]:
    return [
        [
            normalized[start : start + _SNIPPET_BYTES]
            for start in range(0, len(normalized), _SNIPPET_BYTES)
        ]
        for normalized in map(_normalize_text, texts)
    ]


def _normalize_text(text: bytes) -> bytes:
    """Lowercase the text, split it on non-letter ASCII characters and surround each word with single spaces."""
    return b" ".join(
        [
            b"",
            *text.decode(errors="ignore")
            .lower()
            .encode()
            .translate(_LETTERS_ONLY)
            .split(),
            b"",
        ]
    )


def _hash_ngrams(normalized: bytes) -> np.ndarray:
    """Map each n-gram to a bucket using Knuth's multiplicative hash."""
    byte_windows = np.ndarray(
        len(normalized), "<u4", normalized + b"\0\0\0", strides=(1,)
    ).copy()
    ngrams = (
        byte_windows
        & np.array([256**size - 1 for size in _NGRAM_SIZES], np.uint32)[:, None]
    )
    return (ngrams * np.uint32(2654435761) >> (32 - _BUCKET_BITS)).ravel()


def _train_partition(
    batches: Iterator[pa.RecordBatch], languages: list[str], codewords: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Train all classifiers on one partition with AdaGrad, tracking their accuracy on snippets not yet seen."""
    lang_to_index = {language: index for index, language in enumerate(languages)}
    examples = [
        (lang_to_index[row["lang"]], row["snippet"])
        for batch in batches
        for row in batch.to_pylist()
    ]
    minibatches = list(batched(examples, _SNIPPETS_PER_STEP))
    weights, squared_grad_sums = np.zeros(
        (2, 1 << _BUCKET_BITS, codewords.shape[1]), np.float32
    )
    num_correct, num_seen = np.zeros((2, *codewords.shape), np.float32)

    for step, minibatch in enumerate(
        minibatches * math.ceil(_MIN_STEPS / max(len(minibatches), 1))
    ):
        labels, snippets = map(list, zip(*minibatch))
        active_buckets, features = _extract_features(snippets)
        margins = features @ weights[active_buckets]
        if step < len(minibatches):
            np.add.at(num_correct, labels, margins * codewords[labels] > 0)
            np.add.at(num_seen, labels, 1)
        gradient = features.T @ (np.tanh(margins / 2) - codewords[labels]).astype(
            np.float32
        )
        squared_grad_sums[active_buckets] += gradient**2
        weights[active_buckets] -= (
            _LEARNING_RATE
            * gradient
            / np.sqrt(squared_grad_sums[active_buckets] + 1e-5)
        )
    yield from to_block_batches(np.concatenate([num_correct, num_seen, weights]))


def _extract_features(snippets: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the active buckets and each snippet's smoothed n-gram frequencies in those buckets."""
    buckets = [_hash_ngrams(snippet) for snippet in snippets]
    num_ngrams = np.array([len(snippet_buckets) for snippet_buckets in buckets])
    active_buckets, column_indices = np.unique(
        np.concatenate(buckets), return_inverse=True
    )
    flat_indices = (
        np.repeat(np.arange(len(snippets)) * len(active_buckets), num_ngrams)
        + column_indices
    )
    counts = np.bincount(
        flat_indices, minlength=len(snippets) * len(active_buckets)
    ).reshape(len(snippets), -1)
    return active_buckets, (counts / (num_ngrams + _SMOOTHING_NGRAMS)[:, None]).astype(
        np.float32
    )


def _predict(texts: list[bytes], model: Broadcast) -> pa.Array:
    probs = model.value.decode(np.array([model.value.margins(text) for text in texts]))
    runner_up, best = np.sort(np.pad(probs, ((0, 0), (1, 0))))[:, -2:].T
    return to_struct_array(
        lang=pa.array(model.value.languages).take(probs.argmax(axis=1)),
        score=best,
        lead=best - runner_up,
    )
