"""Shared tokenizer fixtures for the corpus tests."""

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from starloom.llm.tokens import DEFAULT_VOCABULARY, END_ID, TokenEncoder


@pytest.fixture
def encoder() -> TokenEncoder:
    return TokenEncoder.from_file()


@pytest.fixture(scope="session")
def ids_of() -> Callable[[str | None], list[int]]:
    """Provide a function that computes a document's expected token ids directly with the tokenizer."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]
