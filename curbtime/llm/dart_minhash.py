"""DartMinHash (Christiani, 2020) signatures for estimating weighted Jaccard similarity.

Each element's hash seeds a set of random points ("darts") in a weight-rank plane. A dart hits a
weighted set if its weight coordinate is below the weight of its element. Each dart is hashed to
one signature bucket, which keeps the dart with the lowest rank. The plane is divided into dyadic
regions, and those into areas with one dart on average, so a set only visits the areas that can
contain its first k log k darts instead of hashing every element k times.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np

from curbtime.llm import arrays

# Poisson(1) CDF scaled to 64 bits. An area's dart count is the number of thresholds its hash exceeds.
_POISSON_THRESHOLDS = np.cumsum(
    [2.0**64 / math.e / math.factorial(n) for n in range(15)]
).astype("u8")

Darts = tuple[np.ndarray, np.ndarray, np.ndarray]


def _generate_region_darts(
    elements: np.ndarray,
    weights: np.ndarray,
    max_ranks: np.ndarray,
    region: tuple[int, int],
) -> Darts:
    """Return the element index, rank and fingerprint of each dart in `region` that hits."""
    weight_scale = 1 << region[0]
    rank_scale = 1 << region[1]
    width = weight_scale / rank_scale
    height = rank_scale / weight_scale
    n_cols = np.minimum(
        np.ceil((weights - (weight_scale - 1)) / width), rank_scale
    ).astype(np.int64)
    n_rows = np.minimum(
        np.ceil((max_ranks - (rank_scale - 1)) / height), weight_scale
    ).astype(np.int64)
    element_idx = arrays.sizes_to_segment_ids(n_cols * n_rows)
    row, column = np.divmod(
        arrays.concat_ranges(0, n_cols * n_rows), n_cols[element_idx]
    )
    area_hashes = arrays.salt_hashes(
        elements[element_idx], region[0] << 56 | region[1] << 48 | row << 24 | column
    )

    n_darts = np.searchsorted(_POISSON_THRESHOLDS, area_hashes)
    area_idx = arrays.sizes_to_segment_ids(n_darts)
    darts = arrays.salt_hashes(area_hashes[area_idx], arrays.concat_ranges(0, n_darts))
    element_idx = element_idx[area_idx]
    weight = (
        weight_scale - 1 + (column[area_idx] + (darts & 0xFFFFFFFF) / 2**32) * width
    )
    rank = rank_scale - 1 + (row[area_idx] + (darts >> 32) / 2**32) * height
    hits = np.flatnonzero(
        (weight < weights[element_idx]) & (rank < max_ranks[element_idx])
    )
    return element_idx[hits], rank[hits], arrays.mix64(darts[hits])


def _iter_dyadic_regions(limits: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each region along one axis with the indices of the limits that extend into it."""
    active = np.arange(len(limits))
    for region in count():
        active = active[limits[active] > (1 << region) - 1]
        if not len(active):
            return
        yield region, active


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, max_ranks: np.ndarray
) -> Iterator[Darts]:
    for weight_region, weight_idx in _iter_dyadic_regions(weights):
        for rank_region, rank_idx in _iter_dyadic_regions(max_ranks[weight_idx]):
            selected = weight_idx[rank_idx]
            region = (weight_region, rank_region)
            hit_idx, *darts = _generate_region_darts(
                elements[selected], weights[selected], max_ranks[selected], region
            )
            yield selected[hit_idx], *darts


def compute_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Compute a row of `n_hashes` hashes for each set of distinct element hashes between `offsets`.

    Two signatures match at a given position with probability sum(min) / sum(max) of their sets'
    weights. A set with zero total weight gets an all-zero signature.
    """
    set_sizes = np.diff(offsets)
    total_weights = arrays.segment_sums(weights, offsets)
    signatures = np.zeros(len(set_sizes) * n_hashes, np.uint64)
    min_ranks = np.full(len(set_sizes) * n_hashes, np.inf)
    pending = np.flatnonzero(total_weights > 0)
    expected_darts = n_hashes * (math.log(n_hashes) + 2)
    while len(pending):
        members = arrays.concat_ranges(offsets[pending], set_sizes[pending])
        set_ids = np.repeat(pending, set_sizes[pending])
        max_ranks = expected_darts / total_weights[set_ids]
        for hit_idx, ranks, darts in _generate_darts(
            elements[members], weights[members], max_ranks
        ):
            buckets = set_ids[hit_idx] * n_hashes + (
                (darts >> 32) * n_hashes >> 32
            ).view(np.int64)
            np.minimum.at(min_ranks, buckets, ranks)
            is_min = ranks == min_ranks[buckets]
            signatures[buckets[is_min]] = darts[is_min]
        pending = pending[
            np.isinf(min_ranks.reshape(-1, n_hashes)[pending]).any(axis=1)
        ]
        expected_darts *= 2
    return signatures.reshape(-1, n_hashes)
