"""Extract words, shingles and code points from a batch of texts as flat arrays."""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from curbtime.llm import arrays

SPACE = ord(" ")


def _append_newlines(texts: pa.Array) -> pa.Array:
    """Append a newline to each text so that words cannot span adjacent texts."""
    return pc.binary_join_element_wise(texts, "", "\n")


@dataclass(frozen=True)
class Words:
    """Byte spans of the words, split on ASCII whitespace, in the texts concatenated in `data`."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, text_offsets = arrays.flatten_bytes(_append_newlines(texts))
        starts, stops = arrays.find_true_runs(
            (data != SPACE) & ((data < 0x09) | (data > 0x0D))
        )
        return cls(
            data, text_offsets, starts, stops, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return arrays.hash_spans(self.data, self.starts, self.stops)


def window_hashes(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each sliding window of `width` values within each segment. Return hashes and offsets."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    hashes = arrays.sliding_hash(values, width)[
        arrays.concat_ranges(offsets[:-1], counts)
    ]
    return hashes, arrays.sizes_to_offsets(counts)


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's lowercased word shingles, and their offsets.

    A text with fewer than `width` words yields one padded shingle. One with no words yields none.
    """
    words = Words.of(pc.utf8_lower(texts))
    pad_counts = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], pad_counts), 0)
    return window_hashes(
        padded, arrays.sizes_to_offsets(words.counts + pad_counts), width
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the texts, with a newline after each text, and their offsets."""
    data, _ = arrays.flatten_bytes(_append_newlines(texts))
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    return code_points, arrays.sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 1)


def _all_unicode_chars() -> str:
    return (
        np.arange(sys.maxunicode + 1, dtype=np.uint32)
        .tobytes()
        .decode("utf-32-le", "replace")
    )


def character_class_table(character_class: str) -> np.ndarray:
    """Build a code point membership table for a `regex` character class such as `\\p{L}`."""
    is_member = np.zeros(sys.maxunicode + 1, bool)
    for match in regex.finditer(f"[{character_class}]+", _all_unicode_chars()):
        is_member[match.start() : match.end()] = True
    return is_member


def normalization_table(allowed_class: str) -> np.ndarray:
    """Build a table that lowercases code points in `allowed_class` and maps the rest to a space."""
    lowered = pc.utf8_lower(_all_unicode_chars()).as_py().encode("utf-32-le")
    return np.where(
        character_class_table(allowed_class), np.frombuffer(lowered, np.uint32), SPACE
    )


def extract_normalized_words(
    texts: pa.Array, table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Apply a `normalization_table` to the texts and return their words and offsets."""
    code_points, text_offsets = to_code_points(texts)
    normalized = table[code_points]
    starts, _ = arrays.find_true_runs(normalized != SPACE)
    joined = pa.array([normalized.tobytes().decode("utf-32-le").lstrip(" ")])
    words = pc.ascii_split_whitespace(joined).flatten()[: len(starts)]
    return words, np.searchsorted(starts, text_offsets)
