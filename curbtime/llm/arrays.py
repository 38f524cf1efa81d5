"""Vectorized NumPy helpers for processing a batch of texts as one flat array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty ones. `offsets` must cover all of `values`."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    nonempty_idx = np.flatnonzero(np.diff(offsets))
    sums[nonempty_idx] = np.add.reduceat(
        values, offsets[nonempty_idx], dtype=sums.dtype
    )
    return sums


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key changes."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def first_places(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the index of the first occurrence of its value."""
    order = np.argsort(values)
    first_idx = np.empty(len(values), np.int64)
    is_start = run_start_mask(values[order])
    first_idx[order] = np.minimum.reduceat(order, np.flatnonzero(is_start))[
        np.cumsum(is_start) - 1
    ]
    return first_idx


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of the maximal runs of true values."""
    padded = np.concatenate([[False], mask, [False]])
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    return edges[::2], edges[1::2]


def interval_coverage(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Count the half-open intervals that cover each of `size` positions."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size])


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values bijectively with the SplitMix64 finalizer."""
    mixed = values + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def salt_hashes(hashes: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
    """Rehash each hash with a small integer salt."""
    return mix64(hashes + np.atleast_1d(salts).astype(np.uint64) * GOLDEN_GAMMA)


def _doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a window from size 1 to `width`, at most doubling it per step."""
    return [min(1 << n, width - (1 << n)) for n in range((width - 1).bit_length())]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def sliding_hash(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `width` values."""
    hashes = values.astype(np.uint64)
    # Remap zero, which the mixing steps leave unchanged, or 0 0 1 0 and 0 1 0 0 would collide.
    hashes[values == 0] = GOLDEN_GAMMA
    for step in _doubling_steps(width):
        left = hashes[:-step] * GOLDEN_GAMMA
        left ^= left >> 29
        left += hashes[step:]
        hashes = left
    return mix64(hashes)


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read a uint64 at every byte offset in `data`, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Spans must be non-empty."""
    word_counts = (stops - starts + 7) >> 3
    byte_offsets = np.repeat(starts, word_counts) + 8 * concat_ranges(0, word_counts)
    remaining_bytes = np.repeat(stops, word_counts) - byte_offsets
    excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
    word_hashes = salt_hashes(
        mix64(sliding_uint64(data)[byte_offsets] << excess_bits), remaining_bytes
    )
    return np.add.reduceat(word_hashes, sizes_to_offsets(word_counts)[:-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array that contains no nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list array, treating null lists as empty."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
