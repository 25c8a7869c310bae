"""Tests for the word-caching token encoder against full-text tokenization."""

import os
import random
import tracemalloc
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from starloom.llm.fragment_cache import FragmentCache
from starloom.llm.tokens import TokenEncoder
from tests.llm.corpora import EDGE_CASE_TEXTS, SYLLABLES, generate_text

EDGE_CASE_FRAGMENTS = [
    *"  \n\n\t\r.,!'aZé×ß7\u00a0\u0085\u2003\u3000\u180e\x1c字😀",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
    "<|end",
]


def encode_to_lists(encoder: TokenEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode([text.encode() for text in texts])
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


def test_splitting_at_word_boundaries_preserves_token_ids(encoder, ids_of):
    rng = random.Random(7)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=size % 14)) for size in range(6000)
    ]
    texts += [
        *(text or "" for text in EDGE_CASE_TEXTS),
        *(generate_text(1, 300, lang) for lang in SYLLABLES),
    ]
    assert (
        encode_to_lists(encoder, texts)
        == encode_to_lists(encoder, texts)
        == list(map(ids_of, texts))
    )
    for single_text in ("", "a", "a b"):
        assert encode_to_lists(encoder, [single_text]) == [ids_of(single_text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer = Tokenizer.from_file(path)
    texts = [generate_text(1, 50), "", " ", "Two  Words"]
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 9] for text in texts
    ]
    assert encode_to_lists(TokenEncoder.from_file(path, end_id=9), texts) == expected


def test_cache_returns_correct_ids_after_eviction():
    rng = np.random.default_rng(7)
    cache = FragmentCache(list, slot_bits=9)
    for _ in range(30):
        data = rng.integers(0, 2, 1000, np.uint8)
        offsets = np.union1d(rng.integers(0, 1000, 150), [0, 1000])
        assert [actual.tolist() for actual in cache.ids_of(data, offsets)] == [
            data.tolist(),
            offsets.tolist(),
        ]


def test_cache_memory_usage_is_bounded():
    tracemalloc.start()
    try:
        cache = FragmentCache(bytes)
        for batch in np.split(np.arange(1_200_000, dtype=np.uint32), 40):
            data = batch.view(np.uint8)
            assert np.array_equal(
                cache.ids_of(data, np.arange(0, len(data) + 1, 4))[0], data
            )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 90 * 2**20
