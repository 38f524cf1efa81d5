"""Exact similarity search for bags (multisets) of shingles in earlier windows of the same group.

Uses prefix filtering: if a passage may differ from its source by `slack` shingles, any `slack + 1`
of its shingles include a shared one. Only windows containing one of its `slack + 1` rarest shingles
are candidates, and the passage is skipped if that many are new to the group. Passages in a window
overlap, so each pair of windows is aligned once for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from curbtime.llm import arrays
from curbtime.llm.batches import slice_bounds

_PASSAGE_BATCH_SIZE = 1 << 13
_PAIR_BATCH_SIZE = 1 << 15
_ROW_BATCH_SIZE = 1 << 10


class BagSearch:
    """Inverted index over windows of 32-bit `shingles`, delimited by `offsets`.

    Windows must be sorted by group, then from earliest to latest. A passage is `span` consecutive
    shingles in a window, identified by the index of its first shingle. `doc_ids` and `positions`
    give each window's document and its start position in that document.
    """

    def __init__(
        self,
        shingles: np.ndarray,
        offsets: np.ndarray,
        groups: np.ndarray,
        doc_ids: np.ndarray,
        positions: np.ndarray,
        span: int,
        threshold: float,
    ) -> None:
        self.shingles = shingles
        self.offsets = offsets
        self.docs = doc_ids
        self.span = span
        self.origins = offsets[:-1] - positions
        self.window_of = arrays.sizes_to_segment_ids(np.diff(offsets))
        overlaps = np.arange(span + 1)
        self.similarities = overlaps / (2 * span - overlaps)
        self.needed = max(int(np.searchsorted(self.similarities, threshold)), 1)

        sort_keys = np.sort(shingles.astype(np.int64) << 32 | np.arange(len(shingles)))
        order = sort_keys & 0xFFFFFFFF
        windows = self.window_of[order]
        is_list_start = arrays.run_start_mask(sort_keys >> 32, groups[windows])
        is_distinct = is_list_start | arrays.run_start_mask(windows)
        self.holders = windows[is_distinct]
        posting_idx = np.cumsum(is_distinct) - 1
        # Per shingle: its posting list's offset in `holders` and the count of earlier windows in it.
        self.heads, self.earlier = np.empty((2, len(shingles)), np.int32)
        list_starts = np.maximum.accumulate(is_list_start * posting_idx)
        self.heads[order], self.earlier[order] = list_starts, posting_idx - list_starts
        # Per posting: a sorted (shingle, window) key and the first occurrence in that window.
        self.holdings = list_starts[is_distinct] << 32 | self.holders
        self.first_places = order[is_distinct]

    def position(self, passages: np.ndarray) -> np.ndarray:
        return passages - self.origins[self.window_of[passages]]

    def matches(self, passages: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield at least one match for each passage that has any, in the format of `_compare`."""
        seen_counts = arrays.sizes_to_offsets(self.earlier > 0)
        passages = passages[
            seen_counts[passages + self.span] - seen_counts[passages] >= self.needed
        ]
        for start in range(0, len(passages), _PASSAGE_BATCH_SIZE):
            yield from self._search(passages[start : start + _PASSAGE_BATCH_SIZE])

    def _rarest(self, passages: np.ndarray) -> np.ndarray:
        """Return the indices of each passage's rarest shingles. Any match must contain one."""
        sort_keys = sliding_window_view(self.earlier, self.span)[passages].astype(
            np.int64
        )
        sort_keys <<= 32
        sort_keys |= np.arange(self.span)
        sort_keys.sort()
        return passages[:, None] + (
            sort_keys[:, : self.span - self.needed + 1] & 0xFFFFFFFF
        )

    def _search(self, passages: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Scan the rarest shingles' postings in doubling batches until matched or exhausted."""
        probes, num_scanned = self._rarest(passages), 0
        list_starts = self.heads[probes]
        earlier_counts = self.earlier[probes]
        while len(passages):
            counts = (earlier_counts - num_scanned).clip(0, num_scanned + 1)
            totals = counts.sum(axis=1)
            is_pending = earlier_counts[:, -1] > 2 * num_scanned + 1
            for start, stop in slice_bounds(totals, _PAIR_BATCH_SIZE):
                sizes = counts[start:stop].ravel()
                posting_idx = arrays.concat_ranges(
                    list_starts[start:stop].ravel() + num_scanned, sizes
                )
                queries = np.repeat(passages[start:stop], totals[start:stop])
                pairs = np.sort(queries << 32 | self.holders[posting_idx])
                pairs = pairs[arrays.run_start_mask(pairs)]
                matches = self._best_matches(pairs >> 32, pairs & 0xFFFFFFFF)
                is_pending[np.searchsorted(passages, matches[0])] = False
                yield matches
            passages = passages[is_pending]
            list_starts = list_starts[is_pending]
            earlier_counts = earlier_counts[is_pending]
            num_scanned += num_scanned + 1

    def _align(
        self, passages: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Look up each passage's shingles in its candidate window, once per overlapping run.

        Returns the indices of the matched shingles, the indices of their first occurrences in the
        candidate windows, and each passage's start and stop offsets into those two arrays.
        """
        is_run_start = arrays.run_start_mask(windows) | (
            np.diff(passages, prepend=0) > self.span
        )
        run_ids = np.cumsum(is_run_start) - 1
        run_starts = passages[is_run_start]
        sizes = passages[np.roll(is_run_start, -1)] + self.span - run_starts
        query_idx = arrays.concat_ranges(run_starts, sizes)
        lookup_keys = self.heads[query_idx].astype(np.int64) << 32 | np.repeat(
            windows[is_run_start], sizes
        )
        # A window is only compared with earlier ones, so its own posting keeps this in bounds.
        posting_idx = np.searchsorted(self.holdings, lookup_keys)
        is_match = self.holdings[posting_idx] == lookup_keys
        match_offsets = arrays.sizes_to_offsets(is_match)
        starts = passages + (arrays.sizes_to_offsets(sizes)[:-1] - run_starts)[run_ids]
        source_idx = self.first_places[posting_idx[is_match]]
        return (
            query_idx[is_match],
            source_idx,
            match_offsets[starts],
            match_offsets[starts + self.span],
        )

    def _best_matches(
        self, passages: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the same matches as `_compare`, using the alignment as a fast path.

        If the shared shingles occur in the same order within one passage of the window, the first
        such passage is the best. Repeated, reordered or scattered shingles fall back to `_compare`.
        """
        can_be_disjoint = self._are_apart(passages, self.offsets[windows])
        pairs = np.sort((windows << 32 | passages)[can_be_disjoint])
        passages, windows = pairs & 0xFFFFFFFF, pairs >> 32
        query_idx, source_idx, starts, stops = self._align(passages, windows)
        candidate_idx = np.flatnonzero(stops - starts >= self.needed)
        passages, windows = passages[candidate_idx], windows[candidate_idx]
        first = starts[candidate_idx]
        last = stops[candidate_idx] - 1

        order_violations = arrays.sizes_to_offsets(np.diff(source_idx) <= 0)
        sources = np.maximum(source_idx[last] - self.span + 1, self.offsets[windows])
        is_aligned = (order_violations[first] == order_violations[last]) & (
            sources <= source_idx[first]
        )
        is_aligned &= self._are_apart(passages, sources)
        bounds = query_idx[first] - passages, query_idx[last] - passages
        aligned = passages, sources, self.similarities[last - first + 1], *bounds
        matches = [[column[is_aligned] for column in aligned]]
        fallback_idx = np.flatnonzero(~is_aligned)
        for start in range(0, len(fallback_idx), _ROW_BATCH_SIZE):
            batch_idx = fallback_idx[start : start + _ROW_BATCH_SIZE]
            matches.append(self._compare(passages[batch_idx], windows[batch_idx]))

        passages, sources, similarities, *bounds = map(np.concatenate, zip(*matches))
        order = np.lexsort([sources, -similarities, passages])
        best_idx = order[arrays.run_start_mask(passages[order])]
        return tuple(
            column[best_idx] for column in (passages, sources, similarities, *bounds)
        )

    def _are_apart(self, passages: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Return whether each passage and its source are disjoint or in different documents."""
        is_other_doc = (
            self.docs[self.window_of[passages]] != self.docs[self.window_of[sources]]
        )
        return is_other_doc | (
            self.position(passages) - self.position(sources) >= self.span
        )

    def _overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the multiset intersection size for each pair of passages."""
        passages, inverse = np.unique(
            np.stack([left, right], axis=1), return_inverse=True
        )
        bags = np.sort(sliding_window_view(self.shingles, self.span)[passages]).astype(
            np.int64
        )
        is_run_start = np.diff(bags, prepend=0) != 0
        offsets = np.arange(self.span)
        occurrence_keys = bags << 32 | offsets - np.maximum.accumulate(
            is_run_start * offsets, axis=1
        )
        merged = occurrence_keys[inverse].reshape(len(left), 2 * self.span)
        merged.sort()
        return np.count_nonzero(merged[:, 1:] == merged[:, :-1], axis=1)

    def _compare(
        self, passages: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compare each passage with its candidate window at every non-overlapping offset.

        Returns, for each matched passage: its index, its best source, their similarity, and the
        offsets within the passage of the first and last shared shingles.
        """
        offsets = np.arange(self.span)
        source_idx = self.offsets[windows, None] + np.arange(2 * self.span - 1)
        query_shingles = self.shingles[passages[:, None] + offsets]
        # Put the pairs on the last axis so every comparison runs over contiguous memory.
        window_shingles = self.shingles.take(source_idx, mode="clip").T.copy()
        is_shared = np.zeros(window_shingles.shape, bool)
        for shingles in query_shingles.T.copy():
            is_shared |= window_shingles == shingles
        shared_counts = np.zeros((len(source_idx), 2 * self.span), np.int32)
        np.cumsum(is_shared.T, axis=1, dtype=np.int32, out=shared_counts[:, 1:])
        in_bounds = source_idx[:, self.span - 1 :] < self.offsets[windows + 1, None]
        is_candidate = in_bounds & (
            shared_counts[:, self.span :] - shared_counts[:, : self.span] >= self.needed
        )
        pairs, starts = np.nonzero(is_candidate)

        passages = passages[pairs]
        sources = source_idx[pairs, starts]
        is_disjoint = self._are_apart(passages, sources)
        pairs = pairs[is_disjoint]
        passages = passages[is_disjoint]
        sources = sources[is_disjoint]
        overlaps = self._overlaps(passages, sources)
        match_idx = np.flatnonzero(overlaps >= self.needed)
        match_idx = match_idx[
            np.lexsort([sources[match_idx], -overlaps[match_idx], passages[match_idx]])
        ]
        best_idx = match_idx[arrays.run_start_mask(passages[match_idx])]

        source_shingles = self.shingles[sources[best_idx, None] + offsets]
        in_source = (
            query_shingles[pairs[best_idx], None] == source_shingles[:, :, None]
        ).any(axis=1)
        bounds = in_source.argmax(axis=1), self.span - 1 - in_source[:, ::-1].argmax(
            axis=1
        )
        return (
            passages[best_idx],
            sources[best_idx],
            self.similarities[overlaps[best_idx]],
            *bounds,
        )
