"""Pre-tokenize texts into the words that a byte-level tokenizer encodes independently."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from curbtime.llm import arrays
from curbtime.llm.batches import SLICE_BYTES, slice_bounds
from curbtime.llm.text import SPACE, character_class_table

# The pre-tokenization pattern of GPT-2-style tokenizers, and the contractions it splits off.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_LETTER, _NUMBER, _BLANK = 1, 2, 3


def _find_word_starts(
    code_points: np.ndarray, classes: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Return the start index of each `SPLIT_PATTERN` match in texts delimited by `is_text_start`."""
    is_word_start = arrays.run_start_mask(classes) | is_text_start
    is_whitespace = classes == _BLANK
    # Split off the last whitespace character before a word. If it is a space, it prefixes the word.
    before_word = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:]
    is_word_start[:-1] |= before_word
    is_word_start[1:] &= ~(before_word & (code_points[:-1] == SPACE))

    apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes[apostrophes + len(suffix) < len(code_points)]
        for i, letter in enumerate(suffix, start=1):
            matches = matches[
                (code_points[matches + i] == ord(letter)) & ~is_text_start[matches + i]
            ]
        stops = matches + len(suffix) + 1
        is_word_start[matches + 1], is_word_start[stops[stops < len(code_points)]] = (
            False,
            True,
        )
    return np.flatnonzero(is_word_start)


def make_splitter(pattern: str = SPLIT_PATTERN) -> Callable[[pa.Array], pa.Array]:
    """Build a function that returns the list of `pattern` matches for each text.

    `SPLIT_PATTERN` depends only on the classes of adjacent characters, so it is vectorized over
    whole slices instead of being evaluated one match at a time.
    """
    if pattern != SPLIT_PATTERN:
        find_all = regex.compile(pattern).findall
        return lambda texts: pa.array(
            map(find_all, texts.to_pylist()), pa.list_(pa.string())
        )

    class_masks = [character_class_table(name) for name in (r"\p{L}", r"\p{N}", r"\s")]
    class_table = np.select(class_masks, [_LETTER, _NUMBER, _BLANK]).astype(np.uint8)

    def split(texts: pa.Array) -> pa.Array:
        data, _ = arrays.flatten_bytes(texts)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        text_offsets = arrays.sizes_to_offsets(pc.utf8_length(texts).to_numpy())
        is_text_start = np.zeros(len(code_points) + 1, bool)
        is_text_start[text_offsets] = True
        starts = _find_word_starts(
            code_points, class_table.take(code_points), is_text_start[:-1]
        )
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80)[starts], len(data))
        words = arrays.binary_array(data, byte_offsets).view(pa.string())
        return arrays.list_array(words, np.searchsorted(starts, text_offsets))

    def split_in_slices(texts: pa.Array) -> pa.Array:
        slices = slice_bounds(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
        return pa.concat_arrays([split(texts[start:stop]) for start, stop in slices])

    return split_in_slices
