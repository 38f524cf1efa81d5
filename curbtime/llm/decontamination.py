"""Benchmark contamination detection using approximate string matching and the q-gram lemma.

If a passage of n characters occurs with at most k edits, then n + 1 - q (k + 1) of its q-grams
are preserved, and they lie on k + 1 adjacent diagonals (Jokinen and Ukkonen, 1991; Rasmussen, Stoye
and Myers, 2006). Counting shared q-grams in overlapping bands of diagonals therefore has no false
negatives, and only the few bands that reach this threshold are aligned. The corpus is scanned once
per benchmark block and is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.llm import arrays
from curbtime.llm.batches import Columns, map_slices, slice_bounds, text_predicate
from curbtime.llm.documents import select_id_and_text, sanitized_text
from curbtime.llm.text import SPACE, to_code_points, normalization_table
from curbtime.storage.scratch import materialize

BLOCK_CHARS = 1_000_000

# Each hit is counted once per passage that contains it, about 70 times by default.
_HIT_BATCH_SIZE = 1 << 14
_LEAK_SCHEMA = "doc_id long, item_id long, edits int, start long, stop long"


@dataclass(frozen=True)
class MatchConfig:
    """Matching thresholds for leak detection.

    A passage is any `passage_chars` consecutive characters of an item. A shorter item is a single
    passage, and items under `min_chars` are ignored as too short to be conclusive. A passage has
    leaked if a document contains it with at most `edit_rate` edits per character. `gram_chars`
    affects performance but not the result.
    """

    passage_chars: int = 80
    min_chars: int = 30
    edit_rate: float = 0.05
    gram_chars: int = 11

    def __post_init__(self) -> None:
        sizes = np.arange(self.min_chars, self.passage_chars + 1)
        if not len(sizes) or self.shared_grams(sizes).min() < 1:
            raise ValueError(
                "A leak could share no q-gram: lower gram_chars or edit_rate"
            )

    def budget(self, sizes: np.ndarray) -> np.ndarray:
        return np.floor(sizes * self.edit_rate + 1e-9).astype(np.int64)

    def shared_grams(self, sizes: np.ndarray) -> np.ndarray:
        """Return the q-gram lemma's lower bound on shared q-grams for each passage size."""
        return sizes + 1 - self.gram_chars * (self.budget(sizes) + 1)


class _NormalizedTexts:
    """Concatenated, lowercased texts with each run of separators collapsed to a single space."""

    def __init__(self, texts: pa.Array, table: np.ndarray) -> None:
        code_points, self.original_bounds = to_code_points(texts)
        normalized = table[code_points]
        keep_mask = normalized != SPACE
        keep_mask[1:] |= normalized[:-1] != SPACE
        self.origins = np.flatnonzero(keep_mask)
        self.chars = normalized[self.origins]
        bounds = np.searchsorted(self.origins, self.original_bounds)
        self.starts = bounds[:-1]
        self.stops = np.maximum(bounds[1:] - 1, bounds[:-1])

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1

    def original_place(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        clipped = np.clip(positions, self.starts[rows], self.stops[rows] - 1)
        return self.origins[clipped] - self.original_bounds[rows]


def _find_dense_bands(
    group_ids: np.ndarray, bins: np.ndarray, min_hits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the hits in the first bin of a dense band and of those in any dense band.

    A band is two adjacent bins of diagonals within one group, so bands overlap by half. It is
    dense if it reaches its group's `min_hits`.
    """
    keys, inverse, counts = np.unique(
        group_ids << 32 | bins, return_inverse=True, return_counts=True
    )
    has_next = np.diff(keys, append=-1) == 1
    is_dense = counts + has_next * np.roll(counts, -1) >= min_hits[keys >> 32]
    return is_dense[inverse], (is_dense | np.roll(is_dense & has_next, 1))[inverse]


class _QGramIndex:
    """A q-gram hash index over the passages in one block of benchmark items."""

    def __init__(self, items: DataFrame, config: MatchConfig) -> None:
        item_table = items.toArrow()
        self.matching = config
        self.table = normalization_table(r"\p{L}\p{M}\p{N}")
        self.item_ids = item_table["item_id"].combine_chunks()
        self.items = _NormalizedTexts(item_table["text"].combine_chunks(), self.table)
        self.max_edits = int(config.budget(np.array(config.passage_chars)))

        sizes = self.items.stops - self.items.starts
        is_eligible = sizes >= config.min_chars
        passage_sizes = np.minimum(sizes, config.passage_chars)
        passage_counts = is_eligible * (sizes - passage_sizes + 1)
        self.item_needs = config.shared_grams(passage_sizes)
        self.item_of = arrays.sizes_to_segment_ids(passage_counts)
        self.sizes = passage_sizes[self.item_of]
        self.starts = arrays.concat_ranges(self.items.starts, passage_counts)

        positions = arrays.concat_ranges(
            self.items.starts, is_eligible * (sizes - config.gram_chars + 1)
        )
        grams = arrays.sliding_hash(self.items.chars, config.gram_chars)[positions]
        order = np.argsort(grams)
        self.grams = grams[order]
        self.places = positions[order]
        self.slot_bits = len(grams).bit_length() + 3
        slot_sizes = np.bincount(self._slots(self.grams), minlength=1 << self.slot_bits)
        self.slot_used = slot_sizes > 0
        self.slot_starts = arrays.sizes_to_offsets(slot_sizes).astype(np.int32)

    def _slots(self, grams: np.ndarray) -> np.ndarray:
        return (grams >> (64 - self.slot_bits)).view(np.int64)

    def _shared_grams(
        self, docs: _NormalizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the document and item positions of matching q-grams, in overlapping batches."""
        grams = arrays.sliding_hash(docs.chars, self.matching.gram_chars)
        slots = self._slots(grams)
        candidates = np.flatnonzero(self.slot_used[slots])
        entry_starts = self.slot_starts[slots[candidates]]
        counts = self.slot_starts[slots[candidates] + 1] - entry_starts
        for start, stop in slice_bounds(counts, _HIT_BATCH_SIZE):
            window = slice(start, stop + self.matching.passage_chars + self.max_edits)
            entries = arrays.concat_ranges(entry_starts[window], counts[window])
            positions = np.repeat(candidates[window], counts[window])
            is_match = grams[positions] == self.grams[entries]
            yield positions[is_match], self.places[entries[is_match]]

    def _regions(
        self, docs: _NormalizedTexts, doc_pos: np.ndarray, item_pos: np.ndarray
    ) -> np.ndarray:
        """Return the row, passage and leftmost start of each band that meets the q-gram bound.

        Hits are counted per item first, which prunes nearly all of them before the per-passage count.
        """
        width = self.max_edits + 1
        diagonal_offset = len(self.items.chars)
        bins = (doc_pos - item_pos + diagonal_offset) // width
        _, is_candidate = _find_dense_bands(
            self.items.row_at(item_pos), bins, self.item_needs
        )
        doc_pos = doc_pos[is_candidate]
        item_pos = item_pos[is_candidate]
        bins = bins[is_candidate]

        first_passage = np.searchsorted(
            self.starts + self.sizes, item_pos + self.matching.gram_chars
        )
        counts = np.maximum(
            np.searchsorted(self.starts, item_pos, "right") - first_passage, 0
        )
        passages = arrays.concat_ranges(first_passage, counts)
        hits = arrays.sizes_to_segment_ids(counts)
        is_dense, _ = _find_dense_bands(
            passages, bins[hits], self.item_needs[self.item_of]
        )
        passages = passages[is_dense]
        hits = hits[is_dense]

        rows = docs.row_at(doc_pos[hits])
        region_starts = (
            self.starts[passages]
            + bins[hits] * width
            - diagonal_offset
            - self.max_edits
        )
        regions = np.stack([rows, passages, region_starts])
        regions = regions[:, np.lexsort(regions)]
        return regions[:, arrays.run_start_mask(*regions)]

    def _align(self, docs: _NormalizedTexts, regions: np.ndarray) -> np.ndarray:
        """Run banded alignment on all regions at once and keep those within their edit budget."""
        rows, passages, region_starts = regions
        sizes = self.sizes[passages]
        starts = self.starts[passages]
        band = np.arange(3 * self.max_edits + 1, dtype=np.int32)[:, None]
        positions = region_starts + np.arange(sizes.max(initial=0) + len(band))[:, None]
        in_bounds = (positions >= docs.starts[rows]) & (positions < docs.stops[rows])
        doc_chars = docs.chars.take(positions, mode="clip") * in_bounds
        costs = np.zeros((len(band), len(rows)), np.int32)
        for step in range(sizes.max(initial=0)):
            item_chars = self.items.chars.take(starts + step, mode="clip")
            next_costs = costs + (doc_chars[step : step + len(band)] != item_chars)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            np.copyto(
                costs,
                np.minimum.accumulate(next_costs - band) + band,
                where=step < sizes,
            )
        edits = costs.min(axis=0)
        stops = region_starts + sizes + costs.argmin(axis=0)
        spans = (
            docs.original_place(rows, stops - sizes),
            docs.original_place(rows, stops - 1) + 1,
        )
        matches = np.stack([rows, self.item_of[passages], edits, *spans])
        return matches[:, edits <= self.matching.budget(sizes)]

    def matches(self, texts: pa.Array) -> np.ndarray:
        """Return the row, item, edit distance, start and stop of each passage match in `texts`."""
        docs = _NormalizedTexts(texts, self.table)
        chunks = (
            self._align(docs, self._regions(docs, *hits))
            for hits in self._shared_grams(docs)
        )
        return np.concatenate([np.empty((5, 0), np.int64), *chunks], axis=1)

    def leaks(self, batch: pa.RecordBatch) -> Columns:
        matches = self.matches(batch["text"])
        rows, items, edits, starts, stops = matches[:, np.lexsort(matches[:2])]
        group_starts = np.flatnonzero(arrays.run_start_mask(rows, items))
        return (
            batch["doc_id"].take(rows[group_starts]),
            self.item_ids.take(items[group_starts]),
            np.minimum.reduceat(edits, group_starts),
            np.minimum.reduceat(starts, group_starts),
            np.maximum.reduceat(stops, group_starts),
        )

    def is_clean(self, texts: pa.Array) -> np.ndarray:
        return np.bincount(self.matches(texts)[0], minlength=len(texts)) == 0


def _partition_benchmark(benchmark: DataFrame, block_chars: int) -> list[DataFrame]:
    """Deduplicate items and hash-partition them into blocks of about `block_chars` characters."""
    items = benchmark.select(F.col("item_id").cast("long"), sanitized_text()).distinct()
    n_blocks = math.ceil(
        (items.agg(F.sum(F.length("text") + 1)).first()[0] or 1) / block_chars
    )
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return [items.filter(block_id == i) for i in range(n_blocks)]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per document and `benchmark` item (`item_id`, `text`) that leaked into it.

    Case, punctuation and spacing are ignored. `edits` is the edit distance of the best-matching
    passage. `start` and `stop` span all matched characters in the text, to within the edit budget.
    Null and empty texts match nothing, items are deduplicated, and null ids are passed through.
    Every row of `docs` is searched, so duplicate rows are each reported. `block_chars` limits how
    much of the benchmark is collected and sent to the tasks at once.
    """
    blocks = _partition_benchmark(benchmark, block_chars)
    results = []
    for items in blocks:
        leaks = map_slices(
            select_id_and_text(docs), _QGramIndex(items, config).leaks, _LEAK_SCHEMA
        )
        results.append(leaks if items is blocks[-1] else materialize(leaks, "leaks"))
    return reduce(DataFrame.union, results)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return the rows of `docs` with no `find_leaks` match, unchanged and regardless of their ids."""
    *other_blocks, last_block = _partition_benchmark(benchmark, block_chars)
    row_key = F.xxhash64("doc_id", "text")
    keyed_docs = docs.select(row_key.alias("doc_id"), sanitized_text())
    block_leaks = [
        materialize(
            map_slices(keyed_docs, _QGramIndex(items, config).leaks, _LEAK_SCHEMA),
            "leaks",
        )
        for items in other_blocks
    ]
    if block_leaks:
        keyed_rows = docs.select(row_key.alias("doc_id"), F.struct("*").alias("row"))
        docs = keyed_rows.join(
            reduce(DataFrame.union, block_leaks), "doc_id", "left_anti"
        ).select("row.*")
    return docs.filter(
        text_predicate(sanitized_text(), _QGramIndex(last_block, config).is_clean)
    )
