"""Document quality filters with thresholds derived per language and source.

Uses only built-in Spark functions, so no Python runs on the executors.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.values import bind_once
from starloom.llm import quantile_sketch
from starloom.llm.corpus import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    document_key,
    text_or_empty,
    pack_row,
    split_words,
)
from starloom.storage.folders import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOL_PATTERN = "[#*$%&|<>]"
# Tukey's fences for extreme outliers: this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 3.0
# Pseudo-count added to each source at its language's lower and upper quartiles. This prior pulls small
# sources toward the language-wide thresholds, while larger sources are dominated by their own data.
TYPICAL_DOCUMENTS = 15

GROUP = ("lang", "source")


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts, flagged when unusually high or, if ``two_sided``, unusually low.

    ``least_spread`` is a floor on the interquartile range. Without it, a single symbol would be
    enough to reject a document from a source where most documents have none.
    """

    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio, or null if the denominator is zero."""
        return F.try_divide(self.numerator, self.denominator)


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.6, two_sided=True),
    "symbols_per_word": QualitySignal("n_symbols", "n_words", 0.03),
    "repeated_line_share": QualitySignal("n_dup_lines", "n_lines", 0.12),
}


def evaluate_quality(
    docs: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return one row per document with the columns from ``measure``, the ``outlying`` signals and a ``kept`` flag.

    A document is kept if it passes the base rules and no signal falls outside the thresholds for its language
    and source. A null language or source forms its own group. Null and empty texts have all-zero counts
    and fail the base rules. Thresholds are inclusive, duplicate rows are each counted and get the same
    result, and other columns are ignored. Texts are read once and never shuffled.
    """
    metrics_df = materialize(measure(docs), "measures")
    return apply_thresholds(
        metrics_df,
        materialize(
            thresholds(sketch_signals(metrics_df), iqr_multiplier), "thresholds"
        ),
    )


def drop_low_quality(
    docs: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return the input rows that ``evaluate_quality`` keeps, unchanged.

    Texts are read twice. The first pass only builds the sketches, so it skips repeated-word detection. The
    second filters within each partition, so texts are shuffled only if the thresholds are too large to broadcast.
    """
    sketches_df = materialize(sketch_signals(measure(docs)), "sketches")
    evaluated_df = apply_thresholds(
        measure(docs, row=pack_row()),
        materialize(thresholds(sketches_df, iqr_multiplier), "thresholds"),
    )
    # The explode blocks predicate pushdown, which would split the text again for each filter condition.
    return (
        evaluated_df.select("row", F.explode(F.array("kept")).alias("kept"))
        .where("kept")
        .select("row.*")
    )


def measure(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Return each document's IDs, ``lang``, ``source``, any ``extra_cols``, quality metrics and ``base_failed`` flag.

    The metrics count words, code points in words, symbols, non-blank lines, non-blank lines that duplicate an
    earlier one, and words covered by a 5-gram that repeats within the text. The base rules require at
    least 10 words, with at most 20% of them in repeated 5-grams.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    passthrough_cols = ["doc_id", DOCUMENT_KEY, *GROUP, *extra_cols]
    tokenized_df = docs.withColumns(
        {DOCUMENT_KEY: document_key(), **extra_cols}
    ).select(
        *passthrough_cols,
        text.alias("text"),
        split_words(text).alias("words"),
        lines.alias("lines"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": bind_once(F.col("words"), _count_repeated_words),
    }
    metrics_df = tokenized_df.select(
        *passthrough_cols,
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def sketch_signals(metrics_df: DataFrame) -> DataFrame:
    """Build a quantile sketch of each signal per language and source. Sketches from multiple crawls can be unioned.

    Texts below ``MIN_WORDS`` are excluded; otherwise a source of mostly stubs would have its valid documents rejected.
    """
    is_long_enough = F.col("n_words") >= MIN_WORDS
    values = {
        name: F.when(is_long_enough, signal.value()) for name, signal in SIGNALS.items()
    }
    return quantile_sketch.sketch(metrics_df, GROUP, values)


def thresholds(
    sketches_df: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return the ``lowest`` and ``highest`` accepted values per ``lang`` and ``source``, one column per signal."""
    quartiles = {"lower": 0.25, "upper": 0.75}
    lang_quartiles_df = quantile_sketch.quantiles(
        quantile_sketch.merge_sketches(sketches_df, ["lang"]), ["lang"], quartiles
    )
    join_key = F.struct("lang", "signal").alias("link")
    sources_df = sketches_df.select(join_key, "source").distinct()
    prior_df = sources_df.join(lang_quartiles_df.select("*", join_key), "link").select(
        *GROUP,
        "signal",
        F.explode(
            F.array(*(quantile_sketch.bucket_index(F.col(name)) for name in quartiles))
        ).alias("bucket"),
        F.lit(TYPICAL_DOCUMENTS).alias("count"),
    )
    source_quartiles_df = quantile_sketch.quantiles(
        quantile_sketch.merge_sketches(sketches_df.unionByName(prior_df), GROUP),
        GROUP,
        quartiles,
    )
    q1, q3 = map(F.col, quartiles)

    def compute_bounds(name: str, signal: QualitySignal) -> Column:
        margin = iqr_multiplier * F.greatest(q3 - q1, F.lit(signal.least_spread))
        bounds = {
            "lowest": q1 - margin if signal.two_sided else F.lit(0.0),
            "highest": q3 + margin,
        }
        return F.struct(
            *(
                F.max(F.when(F.col("signal") == name, bound)).alias(field)
                for field, bound in bounds.items()
            )
        )

    return source_quartiles_df.groupBy(*GROUP).agg(
        *(compute_bounds(name, signal).alias(name) for name, signal in SIGNALS.items())
    )


def apply_thresholds(metrics_df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Add ``outlying`` and ``kept``. Groups without thresholds are checked against the base rules only.

    Spark broadcasts the thresholds if they are small enough, and otherwise splits partitions skewed by a large source.
    """
    join_key = F.struct(*GROUP).alias("group")
    joined_df = metrics_df.select("*", join_key).join(
        thresholds_df.select(join_key, *SIGNALS), "group", "left"
    )
    outlier_signals = [
        F.when(
            ~signal.value().between(F.col(name)["lowest"], F.col(name)["highest"]), name
        )
        for name, signal in SIGNALS.items()
    ]
    evaluated_df = joined_df.select(
        *metrics_df.columns,
        F.array_compact(F.array(*outlier_signals)).alias("outlying"),
    )
    return evaluated_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("outlying") == 0)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Finds candidates by sorting packed (hash, start) keys, then compares their words to rule out hash collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def encode_key(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    keys = F.transform(F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), encode_key)
    candidates = _find_duplicate_items(keys, lambda key: F.shiftright(key, 32))
    duplicates = _find_duplicate_items(
        F.transform(candidates, decode_key), lambda candidate: candidate["window"]
    )
    num_covered = bind_once(F.sort_array(duplicates["start"]), _count_words_in_windows)
    return F.when(F.size(words) > REPEAT_WINDOW, num_covered).otherwise(0)


def _find_duplicate_items(
    items: Column, key_func: Callable[[Column], Column]
) -> Column:
    """Return all items with a duplicate key. ``key_func`` must extract a prefix of the items' sort key."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        def get_key(index: Column) -> Column:
            return key_func(F.get(sorted_items, index))

        return F.filter(
            sorted_items,
            lambda item, index: key_func(item).isin(
                get_key(index - 1), get_key(index + 1)
            ),
        )

    return bind_once(F.sort_array(items), keep_adjacent_duplicates)


def _count_words_in_windows(starts: Column) -> Column:
    new_word_counts = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda total, count: total + count)
