"""Vectorized deep-shallow suffix sorting (Manzini and Ferragina, 2004) over multiple buckets.

Multikey quicksort orders suffixes by their first few bytes. Groups that are still tied have long
common prefixes, on which quicksort is slow, so they are sorted with blind tries instead. Each
step processes all buckets in a slice together using array operations.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from curbtime.llm import arrays

SHALLOW_BYTES = 16

# Unsorted ranges of the suffix array, as (start indexes, sizes).
Groups = tuple[np.ndarray, np.ndarray]


def _quicksort(order: np.ndarray, keys: np.ndarray, groups: Groups) -> Groups:
    """Sort each group in place by one key using three-way quicksort. Return the tied groups."""
    starts, sizes = groups
    suffixes = order[arrays.concat_ranges(starts, sizes)]
    ties = [np.empty((2, 0), np.int64)]
    while len(sizes):
        offsets = arrays.sizes_to_offsets(sizes)
        values = keys[suffixes]
        pivot_hashes = (arrays.salt_hashes(starts.astype(np.uint64), sizes) >> 1).view(
            np.int64
        )
        pivots = np.repeat(values[offsets[:-1] + pivot_hashes % sizes], sizes)
        less, greater = values < pivots, values > pivots
        n_less = arrays.segment_sums(less, offsets)
        n_greater = arrays.segment_sums(greater, offsets)
        equal_ranges = np.stack([starts + n_less, sizes - n_less - n_greater])
        order[arrays.concat_ranges(*equal_ranges)] = suffixes.compress(less == greater)
        ties.append(equal_ranges.compress(equal_ranges[1] > 1, axis=1))
        suffixes = np.concatenate([suffixes.compress(less), suffixes.compress(greater)])
        subranges = np.concatenate(
            [starts, starts + sizes - n_greater, n_less, n_greater]
        ).reshape(2, -1)
        starts, sizes = subranges.compress(subranges[1] > 0, axis=1)
    return tuple(np.concatenate(ties, axis=1))


def _grow_blind_tries(
    order: np.ndarray,
    equals_prev: np.ndarray,
    tails: np.ndarray,
    starts: np.ndarray,
    groups: Groups,
) -> Groups:
    """Run one round of insertions into all tries. A group holds the suffixes pending at one leaf.

    A blind trie stores only the depth and byte of each branch, so a suffix reaches its leaf without
    reading the intermediate bytes. It is then compared in full with that leaf's suffix and branches
    at the first mismatch. The first suffix on a new branch becomes its leaf, and the rest stay
    pending for the next round. Branches are written to `order` in trie traversal order: smaller
    bytes by increasing depth, then the leaf, then larger bytes by decreasing depth.
    """
    group_starts, sizes = groups
    positions = arrays.concat_ranges(group_starts, sizes)
    width = tails.shape[1]
    suffixes = order[positions]
    suffix_starts = starts[suffixes]
    leaf_starts = np.repeat(starts[order[group_starts]], sizes)
    depths = (tails[suffix_starts] != tails[leaf_starts]).argmax(axis=1)
    branch_bytes = tails[suffix_starts, depths].astype(np.int64)
    signs = np.sign(branch_bytes - tails[leaf_starts, depths])
    branch_keys = (
        arrays.sizes_to_segment_ids(sizes) * (2 * width + 1) + signs * (width - depths)
    ) << 8
    branch_keys += branch_bytes
    perm = np.argsort(branch_keys, kind="stable")
    order[positions], is_leaf, branched = (
        suffixes[perm],
        arrays.run_start_mask(branch_keys[perm]),
        signs[perm] != 0,
    )
    equals_prev[positions] = ~(is_leaf | branched)
    branch_starts = np.flatnonzero(is_leaf)
    counts = np.diff(branch_starts, append=len(positions))
    is_pending = branched[branch_starts] & (counts > 1)
    return positions[branch_starts[is_pending]], counts[is_pending]


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, bucket_sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort consecutive buckets of suffixes by their first `depth` bytes, which must be in bounds.

    Returns the suffix array as indexes into `starts`, and a mask of the entries that share that
    prefix with the previous entry in the same bucket.
    """
    order = np.arange(len(starts))
    equals_prev = np.zeros(len(starts), bool)
    groups = arrays.sizes_to_offsets(bucket_sizes)[:-1], bucket_sizes
    shallow_depth = min(SHALLOW_BYTES, (depth - 1) // 8 * 8)
    sort_keys = arrays.sliding_uint64(data, ">").astype(np.uint64)
    for offset in range(0, shallow_depth, 8):
        groups = _quicksort(order, sort_keys[starts + offset], groups)
    tails = sliding_window_view(data[shallow_depth:], depth - shallow_depth)
    while len(groups[0]):
        groups = _grow_blind_tries(order, equals_prev, tails, starts, groups)
    return order, equals_prev
