"""Tests for the unigram baseline against reference SQL, and for the context mixing model on held-out text."""

import math
import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm.bit_model import (
    HISTORY_BYTES,
    ORDERS,
    NUM_PREDICTORS,
    Mixer,
    compute_context_keys,
    extract_events,
)
from starloom.llm.context_mixing import (
    ContextMixingModel,
    _copartition_with_contexts,
    _look_up_costs,
    _build_cost_tables,
    _build_event_stream,
    train_model,
    with_model_scores,
)
from starloom.llm.queries_sql import UNIGRAM_SCORES
from starloom.llm.unigrams import count_tokens, compute_unigram_scores
from tests.comparison import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    run_duckdb_query,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

TRAINING_TEXTS = [*(generate_text(seed, 200) for seed in range(60)), *EDGE_CASE_TEXTS]


def events(text: str | None) -> np.ndarray:
    normalized = (
        b"".join(word + b" " for word in (text or "").encode().lower().split()) + b"\n"
    )
    return extract_events(np.frombuffer(b"\n" * HISTORY_BYTES + normalized, np.uint8))


def get_context_bit_pairs(event: int) -> list[tuple[tuple, int]]:
    """Return a (context, bit) pair for each predictor and each bit of the event's target byte."""
    history = (event >> 8).to_bytes(HISTORY_BYTES)
    bits = f"{event & 255:08b}"
    contexts = [
        *(history[-order:] for order in ORDERS),
        history.rpartition(b" ")[2].lstrip(b"\0"),
    ]
    return [
        ((*context, bits[:pos]), int(bits[pos]))
        for context in enumerate(contexts)
        for pos in range(8)
    ]


@cache
def training_bits() -> Counter:
    bit_counts = Counter()
    for event, count in Counter(
        event for text in TRAINING_TEXTS for event in events(text).tolist()
    ).items():
        bit_counts.update(dict.fromkeys(get_context_bit_pairs(event), count))
    return bit_counts


def compute_expected_bits(
    model: ContextMixingModel, input_events: np.ndarray
) -> np.ndarray:
    """Return each event's cost in bits, using the model's mixer on independently computed counts."""
    contexts = [
        context
        for event in input_events.tolist()
        for context, _ in get_context_bit_pairs(event)
    ]
    bit_counts = training_bits()
    counts = np.array(
        [(bit_counts[context, 0], bit_counts[context, 1]) for context in contexts],
        np.float32,
    )
    return model.mixer.cost(
        input_events, counts.reshape(-1, NUM_PREDICTORS, 8, 2).transpose(1, 2, 0, 3)
    )


@pytest.fixture(scope="module")
def model(spark) -> ContextMixingModel:
    return train_model(
        documents(spark, enumerate(TRAINING_TEXTS)), events_per_lane=8000
    )


@pytest.mark.parametrize("common_tokens", [0, 40, 10**6])
def test_unigram_scores_match_reference_sql_for_any_broadcast_size(
    spark, common_tokens
):
    docs_df = documents(spark, enumerate(TRAINING_TEXTS)).withColumn(
        "held_out", F.col("doc_id") % 3 == 0
    )
    scored_df = compute_unigram_scores(
        docs_df, count_tokens(docs_df.where("not held_out")), common_tokens
    )
    actual = collect_sorted(
        scored_df.select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")
    )
    assert np.array(actual) == pytest.approx(
        np.array(run_duckdb_query(UNIGRAM_SCORES, documents=docs_df)), rel=1e-12
    )


def test_context_counts_match_training_data(model):
    expected = Counter()
    for text_events in map(events, TRAINING_TEXTS):
        for contexts in compute_context_keys(text_events):
            expected.update(zip(contexts.tolist(), (text_events & 255).tolist()))
    actual = [
        ((context, byte), count)
        for context, next_byte_counts in model.contexts.collect()
        for byte, count in next_byte_counts
    ]
    assert sorted(actual) == sorted(expected.items())


def test_unseen_contexts_have_zero_counts(spark):
    # Synthetic data: random letters produce many distinct contexts, none of which contain digits.
    rng = random.Random(4)
    letters = "".join(rng.choices("abcdefghijklmnop", k=40_000))
    digits = "".join(map(str, range(300)))
    trained_model = train_model(documents(spark, [(1, letters)]))
    # The two texts share a prefix and suffix, so they differ only in bytes with unseen contexts.
    texts = [digits[:20] + middle + digits[:20] for middle in ("", digits)]
    scored_df = with_model_scores(documents(spark, enumerate(texts)), trained_model)
    (_, short_score), (_, long_score) = collect_sorted(
        scored_df.select("doc_id", "score")
    )

    def compute_zero_count_cost(text: str) -> float:
        return trained_model.mixer.cost(
            events(text),
            np.zeros((NUM_PREDICTORS, 8, len(events(text)), 2), np.float32),
        ).sum()

    extra_bits = compute_zero_count_cost(texts[1]) - compute_zero_count_cost(texts[0])
    assert short_score - long_score == pytest.approx(math.log10(2) * extra_bits)


def test_model_scores_match_reference_for_any_broadcast_size(
    spark, settings, model, monkeypatch
):
    settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    monkeypatch.setattr("starloom.llm.context_mixing.EVENTS_PER_LANE", 2000)
    texts = [
        TRAINING_TEXTS[0],
        generate_text("held out", 300),
        generate_text(0, 300, "ee"),
        *EDGE_CASE_TEXTS,
    ]
    expected = [
        -math.log10(2) * compute_expected_bits(model, events(text)).sum()
        for text in texts
    ]
    for common_events in (0, 500, 10**6):
        scored_df = with_model_scores(
            documents(spark, enumerate(texts)), model, common_events
        )
        assert [
            score for _, score in collect_sorted(scored_df.select("doc_id", "score"))
        ] == pytest.approx(expected, rel=1e-5)


def test_copartitioning_avoids_slow_null_list_serialization(model):
    copartitioned = _copartition_with_contexts(
        model.events, model.contexts, 2
    ).toArrow()
    assert copartitioned["context"].null_count == model.events.count()
    assert copartitioned["followers"].null_count == 0


@pytest.mark.parametrize("listed", [0, 1, 300_000])
def test_cost_lookup_matches_exactly_the_stored_events(listed):
    random_events = np.random.default_rng(3).integers(-(2**63), 2**63 - 1, 400_000)
    costs = _look_up_costs(
        random_events, _build_cost_tables(random_events[:listed], np.arange(listed))
    )
    assert costs.tolist() == [*range(listed), *[-1] * (len(random_events) - listed)]


def test_event_history_is_four_bytes_or_up_to_seven_within_a_word():
    # Synthetic data: every byte value, plus random runs of letters and whitespace.
    rng = random.Random(5)
    texts = [
        bytes(range(256)),
        b"",
        b" \n",
        *(bytes(rng.choices(b"aBcDeF\0\xff \t\n", k=k)) for k in range(400)),
    ]
    normalized_texts = [
        b"".join(word + b" " for word in text.lower().split()) + b"\n" for text in texts
    ]
    expected = []
    for text in normalized_texts:
        for pos in range(len(text)):
            history_length = min(
                max(len(text[:pos].rpartition(b" ")[2]), ORDERS[-1]), HISTORY_BYTES, pos
            )
            expected.append(int.from_bytes(text[pos - history_length : pos + 1]))
    slices, offsets = _build_event_stream(texts)
    assert np.concatenate(list(slices)).tolist() == expected
    assert np.diff(offsets).tolist() == list(map(len, normalized_texts))


def test_next_byte_probabilities_sum_to_one(model):
    for event in events("ther onan zzz")[::3]:
        candidate_events = event >> 8 << 8 | np.arange(256, dtype=np.uint64)
        assert np.exp2(
            -compute_expected_bits(model, candidate_events)
        ).sum() == pytest.approx(1)


def test_learned_weights_outperform_uniform_weights_on_held_out_text(model):
    held_out = events(generate_text("held out", 2000))
    uniform_model = ContextMixingModel(model.events, model.contexts, Mixer())
    assert (
        compute_expected_bits(model, held_out).mean()
        < 0.98 * compute_expected_bits(uniform_model, held_out).mean()
    )


def test_fluent_text_scores_above_garbled_and_foreign_text(spark, model):
    fluent = generate_text("held out", 300)
    garbled = "".join(random.Random(6).sample(fluent, len(fluent)))
    scored_df = with_model_scores(
        documents(spark, enumerate([fluent, garbled, generate_text(0, 300, "bb")])),
        model,
    )
    (_, fluent_bits), *other_rows = collect_sorted(
        scored_df.select("doc_id", "bits_per_byte")
    )
    assert fluent_bits < 2.2 and all(bits > 4 for _, bits in other_rows)


def test_model_is_independent_of_partitioning(spark, model):
    repartitioned_model = train_model(
        documents(spark, enumerate(reversed(TRAINING_TEXTS))).repartition(5),
        events_per_lane=8000,
    )
    assert sorted(repartitioned_model.contexts.collect()) == sorted(
        model.contexts.collect()
    )
    assert repartitioned_model.mixer.state() == pytest.approx(model.mixer.state())


def test_edge_case_rows_are_scored_fully_and_independently(spark, model):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    scored_df = with_model_scores(docs_df, model).cache()
    assert scored_df.count() == len(make_edge_case_rows())
    for row in scored_df.collect():
        unique_events, counts = np.unique(events(row.text), return_counts=True)
        assert row.score == pytest.approx(
            -math.log10(2) * compute_expected_bits(model, unique_events) @ counts,
            rel=1e-5,
        )
    assert_columns_preserved(
        compute_unigram_scores(scored_df, count_tokens(docs_df)), ["score"]
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored_df = with_model_scores(
        documents(spark, [(1, "any text")]), train_model(documents(spark, []))
    )
    assert scored_df.first().bits_per_byte == pytest.approx(8)
