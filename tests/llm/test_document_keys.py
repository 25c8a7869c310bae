"""Tests that results join back to the correct document, even with null ids and hash collisions."""

import pytest
from pyspark.sql import functions as F

from starloom.llm.decontamination import drop_contaminated
from starloom.llm.quality import drop_low_quality
from starloom.llm.simhash import drop_near_duplicates
from starloom.llm.substrings import remove_duplicate_substrings
from tests.comparison import create_df, sort_rows, collect_sorted
from tests.llm.corpora import documents, generate_text

PASSAGE = generate_text("passage", 40)


@pytest.fixture(scope="module")
def lookalikes(spark) -> tuple[str, str]:
    """Find a clean and a repetitive text whose 32-bit hashes collide, as expected among a few hundred thousand texts."""

    def make_hashed_variants(text: str, column_name: str):
        variants = spark.range(200_000).select(
            F.concat_ws(" ", "id", F.lit(text)).alias(column_name)
        )
        return variants.withColumn("hash", F.hash(column_name))

    collisions = make_hashed_variants(generate_text("clean", 90), "clean").join(
        make_hashed_variants(f"{PASSAGE} {PASSAGE}", "repetitive"), "hash"
    )
    return tuple(min(collisions.select("clean", "repetitive").collect()))


@pytest.fixture
def nameless(spark, lookalikes):
    return documents(spark, [(None, text) for text in lookalikes])


def test_quality_filter_drops_only_low_quality_document(nameless, lookalikes):
    assert collect_sorted(drop_low_quality(nameless).select("text")) == [lookalikes[:1]]


def test_decontamination_drops_only_contaminated_document(spark, nameless, lookalikes):
    benchmark = create_df(spark, [("item", PASSAGE)], "item_id string, text string")
    assert collect_sorted(drop_contaminated(nameless, benchmark).select("text")) == [
        lookalikes[:1]
    ]


def test_distinct_texts_with_colliding_hashes_are_not_deduplicated(
    nameless, lookalikes
):
    assert collect_sorted(drop_near_duplicates(nameless).select("text")) == sort_rows(
        zip(lookalikes)
    )


def test_duplicate_spans_are_removed_only_from_source_document(nameless, lookalikes):
    word_counts = remove_duplicate_substrings(nameless).select("n_words", "n_removed")
    assert collect_sorted(word_counts) == [(81, 80), (91, 0)]
