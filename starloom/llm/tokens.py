"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import re
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
from tokenizers import Tokenizer

from starloom.llm.batches import lengths_to_offsets
from starloom.llm.fragment_cache import FragmentCache

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
END_ID = 2

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]
# Splits a UTF-8 word of Latin-1 letters into byte-level BPE pre-tokens, so it can skip the general pre-tokenizer.
_PLAIN_WORD = re.compile(
    r"(\n(?! ))?( ?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+)([.,;:!?]*)"
)
# A byte-level vocabulary maps bytes with no visible character to code points starting at U+0100.
_INVISIBLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_VISIBLE_BYTES = [
    0x100 + _INVISIBLE_BYTES.index(code) if code in _INVISIBLE_BYTES else code
    for code in range(256)
]


class TokenEncoder:
    """Produces the same ids as tokenizing the full text without special tokens, followed by ``end_id``.

    Byte-level BPE never merges across word boundaries, so for these tokenizers texts are split there and each
    distinct fragment is encoded once. Broadcast the encoder so each worker reuses its fragment cache across tasks.
    """

    def __init__(self, tokenizer_json: str, end_id: int = END_ID) -> None:
        config = json.loads(tokenizer_json)
        self.end_id = end_id
        added_ids = [token["id"] for token in config["added_tokens"]]
        self.greatest_id = max(len(config["model"]["vocab"]) - 1, end_id, *added_ids)
        self._definition = tokenizer_json
        self._cuts_at_words = _can_split_at_word_boundaries(config)

    @classmethod
    def from_file(cls, path: str | None = None, end_id: int = END_ID) -> Self:
        """Load a local vocabulary file, defaulting to the byte-level vocabulary in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        return cls(file.read_text(encoding="utf-8"), end_id)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets(map(len, texts))
        is_boundary = (
            _word_end_mask(data)
            if self._cuts_at_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        split_points = np.flatnonzero(is_boundary)

        ids, fragment_offsets = self._cache.ids_of(data, split_points)
        token_offsets = fragment_offsets[np.searchsorted(split_points, text_offsets)]
        return np.insert(
            ids, token_offsets[1:], self.end_id
        ), token_offsets + np.arange(len(token_offsets))

    @cached_property
    def _cache(self) -> FragmentCache:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenize = tokenizer.model.tokenize
        splits_at_words = self._cuts_at_words

        def encode_fragment(fragment: bytes) -> list[int]:
            if match := splits_at_words and _PLAIN_WORD.fullmatch(
                fragment.decode("latin-1")
            ):
                return [
                    token.id
                    for part in match.groups()
                    if part
                    for token in tokenize(part.translate(_VISIBLE_BYTES))
                ]
            return tokenizer.encode(
                fragment.decode(errors="replace"), add_special_tokens=False
            ).ids

        return FragmentCache(encode_fragment)


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Mark byte offsets where a space or newline follows a visible character, or a period or comma follows a letter."""
    is_end = np.zeros(len(data) + 1, bool)
    is_end[2:-1] = ((data[2:] == 0x20) | (data[2:] == 0x0A)) & (data[1:-1] > 0x20)
    non_ascii_ends = np.flatnonzero(is_end[1:] & (data > 0x7F)) + 1
    last_bytes = (
        data[non_ascii_ends - 2].astype(np.uint16) << 8 | data[non_ascii_ends - 1]
    )
    is_end[non_ascii_ends] = ~np.isin(last_bytes, _UNICODE_SPACE_SUFFIXES)
    is_end[1:-1] |= ((data[:-1] | 0x20) - ord("a") < 26) & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    return is_end


def _can_split_at_word_boundaries(config: dict) -> bool:
    """Return whether texts can be split at word boundaries without changing this tokenizer's output."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and not pre_tokenizer["add_prefix_space"]
    )
    added_tokens = config["added_tokens"]
    adds_only_tags = all(
        re.fullmatch(r"[<\[][^\s.,]+", token["content"]) and not token["rstrip"]
        for token in added_tokens
    )
    return (
        is_plain_byte_level
        and pre_tokenizer.get("use_regex", True)
        and not config["normalizer"]
        and adds_only_tags
    )
