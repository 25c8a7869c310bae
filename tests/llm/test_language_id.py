"""Tests for language identification on held-out texts in synthetic languages."""

from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from starloom.llm import language_id
from starloom.llm.language_id import make_codewords, train_language_model, with_language
from tests.comparison import collect_sorted
from tests.llm.corpora import (
    SYLLABLES,
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# Imbalanced classes: one language has most of the documents.
DOCS_PER_LANGUAGE = dict.fromkeys(SYLLABLES, 25) | {"aa": 300}
LABELLED_DOCS = [
    (seed, generate_text(seed, 60, lang), lang, "web")
    for lang, num_docs in DOCS_PER_LANGUAGE.items()
    for seed in range(num_docs)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (1, generate_text(1, 60, "bb"), None, "web"),
        (2, None, "ff", "web"),
        (None, "12 + 3", "gg", None),
    ]
    return train_language_model(
        with_conflicting_columns(documents(spark, LABELLED_DOCS + invalid_rows)),
        documents_per_language=30,
    )


def test_classifies_held_out_eight_word_texts(spark, model):
    rows = [
        (seed, generate_text(seed, 8, lang), lang, "web")
        for lang in SYLLABLES
        for seed in range(1000, 1040)
    ]
    predictions = with_language(documents(spark, rows), model).collect()
    assert model.languages == sorted(SYLLABLES)
    assert (
        np.mean(
            [row.lang == row.lang_pred and not row.ambiguous for row in predictions]
        )
        >= 0.97
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_error_correcting_code_tolerates_inverted_classifiers(model):
    corrupted_model = replace(
        model,
        weights=model.weights * np.where(np.arange(model.weights.shape[1]) < 2, -1, 1),
    )
    margins = np.array(
        [
            corrupted_model.margins(generate_text("new", 50, lang).encode())
            for lang in model.languages
        ]
    )
    assert corrupted_model.decode(margins).argmax(axis=1).tolist() == list(
        range(len(model.languages))
    )


@pytest.mark.parametrize(
    "languages, least_distance", [(2, 1), (4, 4), (12, 11), (150, 18)]
)
def test_codewords_meet_minimum_hamming_distance(languages, least_distance):
    assert (
        min(
            (left != right).sum()
            for left, right in combinations(make_codewords(languages), 2)
        )
        >= least_distance
    )


def test_sample_is_capped_per_language_and_deduplicated(spark):
    sample = language_id._sample_per_language(documents(spark, LABELLED_DOCS * 2), 30)
    assert collect_sorted(sample.groupBy("lang").count()) == [
        (lang, 30 if lang == "aa" else 25) for lang in SYLLABLES
    ]


def test_prediction_uses_full_text_and_handles_edge_cases(spark, model):
    mixed_language_doc = (
        1,
        f"{generate_text(1, 4000, 'bb')} {generate_text(1, 30_000, 'cc')}",
    )
    unknown_script_doc = (2, "字")
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                mixed_language_doc,
                unknown_script_doc,
                (3, "12 + ½"),
                *make_edge_case_rows(),
            ],
        )
    )
    predictions = with_language(docs, model)
    rows = collect_sorted(
        predictions.select("doc_id", "lang_pred", "score", "ambiguous")
    )
    by_id = {doc_id: rest for doc_id, *rest in rows}
    assert (
        len(rows) == docs.count()
        and by_id[1][0] == "cc"
        and by_id[2][0] in SYLLABLES
        and by_id[2][2]
    )
    assert [by_id[doc_id] for doc_id in (3, 1000, 1001, 1002)] == [
        ["und", 0.0, True]
    ] * 4
    assert_columns_preserved(predictions, ["lang_pred", "score"])


@pytest.mark.parametrize(
    "labelled, expected",
    [([], ("und", 0.0)), (LABELLED_DOCS[:1], ("aa", 1.0))],
    ids=["none", "one"],
)
def test_handles_fewer_than_two_languages(spark, labelled, expected):
    predictions = with_language(
        documents(spark, [(1, "words")]),
        train_language_model(documents(spark, labelled)),
    )
    assert collect_sorted(predictions.select("lang_pred", "score")) == [expected]
