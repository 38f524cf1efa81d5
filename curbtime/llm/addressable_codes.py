"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for a sequence of integers.

Each value is split into chunks, least significant first. Level 0 stores the first chunk of every
value, level 1 the second chunk of those that need one, and so on. A continuation bitmap per level
flags values with more chunks, and a value's rank (the number of set bits before it) is its position
on the next level. A rank directory gives constant-time lookups, so accessing a value takes a few
reads per level without decoding any others.

The layout uses little-endian 64-bit words: the number of levels, each level's count and chunk
width, then each level's packed chunks, bitmap and rank directory. The last level has only chunks.
The directory has two words per 512-bit block: its absolute rank and seven 9-bit relative ranks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from curbtime.llm import arrays

WORD_DTYPE = np.dtype("<u8")

# Reads the words at the given ascending indices from the backing storage.
WordReader = Callable[[np.ndarray], np.ndarray]

_BITS_PER_FLAG = 1.25
_VALUES_PER_BLOCK = 1 << 17


def _split_into_blocks(values: np.ndarray) -> list[np.ndarray]:
    """Split into cache-sized blocks. All but the last are word-aligned at any chunk width."""
    return np.split(values, range(_VALUES_PER_BLOCK, len(values), _VALUES_PER_BLOCK))


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize the encoded size, using dynamic programming."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    block_counts = [
        [np.count_nonzero(b >> bit) for bit in range(1, max_bits)]
        for b in _split_into_blocks(values)
    ]
    counts_by_bit = [len(values), *np.sum(block_counts, axis=0)]
    best: dict[int, tuple[float, list[int]]] = {max_bits: (0, [])}
    for low in reversed(range(max_bits)):
        costs = {
            high: counts_by_bit[low] * (high - low + _BITS_PER_FLAG * (high < max_bits))
            for high in best
        }
        best[low] = min(
            (costs[high] + size, [high - low, *rest])
            for high, (size, rest) in best.items()
        )
    return best[0][1]


def _packed_word_count(count: int, width: int) -> int:
    """Count the words for chunks packed 64 at a time, plus one of padding for two-word reads."""
    return -(-count // 64) * width + 1


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    lanes = np.pad(chunks, (0, -len(chunks) % 64)).reshape(-1, 64).T
    words = np.zeros((width + 1, lanes.shape[1]), WORD_DTYPE)
    for lane_idx, lane in enumerate(lanes):
        word_idx, shift = divmod(lane_idx * width, 64)
        lane_words = lane.astype(WORD_DTYPE)
        words[word_idx] |= lane_words << shift
        words[word_idx + 1] |= lane_words >> 1 >> (63 - shift)
    return words[:width].T.ravel()


def _build_rank_bitmap(flags: np.ndarray) -> list[np.ndarray]:
    bitmap = np.packbits(np.pad(flags, (0, -len(flags) % 512)), bitorder="little").view(
        WORD_DTYPE
    )
    ranks = arrays.sizes_to_offsets(np.bitwise_count(bitmap))[:-1].reshape(-1, 8)
    relative_ranks = ((ranks[:, 1:] - ranks[:, :1]) << 9 * np.arange(7)).sum(axis=1)
    return [
        bitmap,
        np.stack([ranks[:, 0], relative_ranks], axis=1).ravel().astype(WORD_DTYPE),
    ]


def encode(values: np.ndarray, widths: list[int] | None = None) -> np.ndarray:
    """Encode non-negative `values` as words. `widths` defaults to `optimal_chunk_widths`."""
    widths = widths or optimal_chunk_widths(values)
    if values.min(initial=0) < 0 or int(values.max(initial=0)) >> sum(widths):
        raise ValueError("The values do not fit the chunk widths")
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, start=1):
        header += [len(values), width]
        blocks, mask = _split_into_blocks(values), (1 << width) - 1
        sections += [
            *(_pack_chunks(block & mask, width) for block in blocks),
            np.zeros(1, WORD_DTYPE),
        ]
        if level < len(widths):
            sections += _build_rank_bitmap(values > mask)
        values = np.concatenate(
            [block.compress(block > mask) >> width for block in blocks]
        )
    return np.concatenate([np.array(header, WORD_DTYPE), *sections])


@dataclass(frozen=True)
class _Level:
    """A level's chunk width and the word offsets of its three sections."""

    width: int
    chunks: int
    bitmap: int
    directory: int


class AddressableCodeReader:
    """Random-access reader for encoded values at word offset `start`, read through `fetch`."""

    def __init__(self, fetch: WordReader, start: int = 0) -> None:
        self._fetch, self._levels = fetch, []
        num_levels = int(fetch(np.array([start]))[0])
        level_headers = (
            fetch(start + 1 + np.arange(2 * num_levels)).reshape(-1, 2).tolist()
        )
        self._size = level_headers[0][0]
        offset = start + 1 + 2 * num_levels
        for size, width in level_headers:
            bitmap_offset = offset + _packed_word_count(size, width)
            num_blocks = -(-size // 512)
            self._levels.append(
                _Level(width, offset, bitmap_offset, bitmap_offset + 8 * num_blocks)
            )
            offset = bitmap_offset + 10 * num_blocks

    def __len__(self) -> int:
        return self._size

    def _chunks(self, level: _Level, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * level.width
        word_idx = level.chunks + (bit_offsets >> 6)
        shifts = (bit_offsets & 63).view(WORD_DTYPE)
        bits = self._fetch(word_idx) >> shifts | self._fetch(word_idx + 1) << 1 << (
            63 - shifts
        )
        return bits & ((1 << level.width) - 1)

    def _ranks(
        self, level: _Level, positions: np.ndarray, bitmap_words: np.ndarray
    ) -> np.ndarray:
        entry_idx = level.directory + 2 * (positions >> 9)
        # A block's first word has no relative rank: shifting by 63 reads the unused top bit (0).
        relative_ranks = (
            self._fetch(entry_idx + 1)
            >> (9 * ((positions >> 6) - 1 & 7)).view(WORD_DTYPE)
            & 511
        )
        popcounts = np.bitwise_count(
            bitmap_words << 1 << (63 - (positions & 63)).view(WORD_DTYPE)
        )
        return (self._fetch(entry_idx) + relative_ranks + popcounts).view(np.int64)

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at `positions`, which must be in ascending order."""
        indices = np.asarray(positions, np.int64)
        if (np.diff(indices, prepend=0, append=self._size - 1) < 0).any() and len(
            indices
        ):
            raise IndexError(
                f"Positions must ascend from 0 to at most {self._size - 1}"
            )
        return self._values_from(0, indices, adjacent=(np.diff(indices) == 1).all())

    def _values_from(
        self, depth: int, positions: np.ndarray, adjacent: bool
    ) -> np.ndarray:
        """Decode from level `depth`. Adjacent values stay adjacent, so one rank lookup suffices."""
        level = self._levels[depth]
        values = self._chunks(level, positions)
        if depth + 1 < len(self._levels):
            words = self._fetch(level.bitmap + (positions >> 6))
            continued_idx = np.flatnonzero(
                words >> (positions & 63).view(WORD_DTYPE) & 1 == 1
            )
            if adjacent:
                ranks = self._ranks(level, positions[:1], words[:1]) + np.arange(
                    len(continued_idx)
                )
            else:
                ranks = self._ranks(
                    level, positions[continued_idx], words[continued_idx]
                )
            values[continued_idx] |= (
                self._values_from(depth + 1, ranks, adjacent) << level.width
            )
        return values
