"""Encode batches of texts with the `tokenizers` library."""

from __future__ import annotations

import re
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from curbtime.llm import arrays
from curbtime.llm.text import SPACE
from curbtime.llm.word_cache import WordCache

# No Unicode normalization form composes two of these, so each normalizes independently of context.
_LATIN_LETTERS = [letter for letter in map(chr, range(0x180)) if letter.isalpha()]


class TextEncoder:
    """Encodes each text in full with the tokenizer defined by `tokenizer_json`."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.int32()))


class WordEncoder(TextEncoder):
    """Encodes each distinct word once, for tokenizers that split on whitespace and discard it.

    The library spends most of its time tracking offsets in the normalizer and pre-tokenizer. This
    class probes both up front to learn how each Latin letter is normalized and which punctuation
    is split from letters. Words made only of those letters are then passed directly to the model.
    """

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        self._model = self._tokenizer.model
        self._cache = WordCache()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        pieces = {letter: self._pieces(f"a{letter}a") for letter in _LATIN_LETTERS}
        letters = "".join(
            letter for letter, pre_tokens in pieces.items() if len(pre_tokens) == 1
        )
        self._spellings = {ord(letter): pieces[letter][0][1:-1] for letter in letters}
        added_token_guard = "".join(
            f"(?!.*(?i:{token}))" for token in added_tokens if token.isalpha()
        )
        self._is_plain = re.compile(f"{added_token_guard}[{letters}]+").fullmatch

        self._is_mark = np.zeros(256, bool)
        self._ends_letter = np.zeros((256, 256), bool)
        for punct in set(string.punctuation).difference(*added_tokens):
            self._is_mark[ord(punct)] = len(self._pieces(f"a{punct}")) == 2
        for letter in letters:
            self._ends_letter[..., *letter.encode()] = True

    def _words(self, texts: pa.Array) -> pa.Array:
        """Split each text on whitespace and before punctuation that follows a letter."""
        data, offsets = arrays.flatten_bytes(texts)
        punct_indexes = np.flatnonzero(self._is_mark[data[2:]]) + 2
        splits = punct_indexes[
            self._ends_letter[data[punct_indexes - 2], data[punct_indexes - 1]]
        ]
        spaced = np.insert(data, splits, SPACE), offsets + splits.searchsorted(offsets)
        return pc.ascii_split_whitespace(arrays.binary_array(*spaced).view(pa.string()))

    def _pieces(self, text: str) -> list[str]:
        if self._tokenizer.normalizer is not None:
            text = self._tokenizer.normalizer.normalize_str(text)
        return [
            piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _word_ids(self, word: str) -> list[int]:
        if not self._is_plain(word):
            return self._ids(word)
        return [
            token.id for token in self._model.tokenize(word.translate(self._spellings))
        ]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids = list(map(self._word_ids, words.to_numpy(zero_copy_only=False)))
        flat_ids = np.fromiter(chain.from_iterable(ids), np.int32)
        return arrays.list_array(
            flat_ids, arrays.sizes_to_offsets(np.fromiter(map(len, ids), np.int64))
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._cache.encode(self._words(texts), self._encode_words)
