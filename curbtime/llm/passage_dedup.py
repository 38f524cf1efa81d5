"""Near-duplicate passage detection using min-hash compact windows.

For a given shingle hash function, a text's Cartesian tree has the minimum hash at its root and the
ranges to its left and right as subtrees. Every range that contains a node and lies within that
node's subtree has the node's min-hash, so one *compact window* represents them all, and only
subtrees at least as wide as a passage matter (Feng and Deng, 2021; Peng, Wang and Deng, 2023).

1. Group windows by min-hash and join each one to the earliest window in its group.
2. Intersect the joined intervals. Passages become candidates where enough hashes agree on the same
   source and shift.
3. Verify candidates against the source's shingles using exact Jaccard similarity.
4. Match passages by content hash if nearly all their windows were seen before but their sources
   match only partially. This guarantees that no exact duplicate is missed.
5. Search for each remaining unverified passage in all earlier windows of each of its min-hashes,
   at every shift, so a single shared min-hash is enough to find a near duplicate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbtime.llm import arrays
from curbtime.llm.bag_search import BagSearch
from curbtime.llm.batches import (
    Columns,
    map_partitions,
    map_slices,
    align_batches_to_groups,
)
from curbtime.llm.documents import select_id_and_text, deduplicate_by_id
from curbtime.llm.joins import skew_join_totals, prefilter_by_ids
from curbtime.llm.repeated_keys import find_repeated_anchors
from curbtime.llm.text import Words, shingles
from curbtime.storage.scratch import materialize

# [`first`, `stop`) is a range of passage start positions, as word offsets within the document.
_WINDOWS = "key long, doc_id long, center int, first int, stop int"
_CANDIDATES = "doc_id long, source long, shift int, first int, stop int"
_FINDINGS = (
    "doc_id long, first_word int, stop_word int, source_doc_id long, source_word int, "
    "similarity double, content long"
)
_TILES = "tile long, doc_id long, first int, shingles binary, is_open binary"
_MATCHES = (
    "doc_id long, passage int, first_word int, stop_word int, source_doc_id long, shift int, "
    "similarity double"
)
_SLICE_BYTES = 1 << 16
# Shingles are shuffled as 32-bit hashes packed into bytes, which Spark copies without decoding.
_SHINGLE_BYTES = 4
# Each min-hash's windows are split into blocks of about this size, and all block pairs are compared.
_BLOCK_WINDOWS = 1 << 13
# Windows with shingles are larger than the texts, so search min-hashes in passes to limit disk usage.
_TURNS = 2


@dataclass(frozen=True)
class PassageConfig:
    """Settings for near-duplicate passage detection.

    A passage is `words` consecutive words, compared as a multiset of lowercased shingles of
    `shingle_words` words. It duplicates an earlier passage if their Jaccard similarity is at least
    `threshold`. A pair is compared if it shares any of `hashes` min-hashes. Sources that contain
    the first occurrence of at least `min_collisions` of those min-hashes are checked first.
    """

    words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 8
    min_collisions: int = 3

    def __post_init__(self) -> None:
        if (
            self.words <= self.shingle_words
            or not 1 <= self.min_collisions <= self.hashes
        ):
            raise ValueError(
                "A passage needs several shingles, and 1 to `hashes` collisions"
            )

    @property
    def span(self) -> int:
        """Number of shingles in a passage."""
        return self.words - self.shingle_words + 1


def cartesian_nodes(
    values: np.ndarray, ranges: np.ndarray, min_width: int
) -> np.ndarray:
    """Return each range's Cartesian tree nodes whose subtrees span at least `min_width` values.

    `values` must fit in 32 bits, and each row of `ranges` is a (start, stop) pair. Returns one
    (subtree start, node index, subtree stop) row per node. Trees are built level by level, and
    ties go to the leftmost minimum.
    """
    sort_keys = np.arange(len(values) + 1)
    sort_keys[:-1] |= values.astype(np.int64, copy=False) << 32
    subtrees = ranges
    nodes = [np.empty((0, 4), np.int64)]
    while len(
        subtrees := subtrees.compress(
            subtrees[:, 1] - subtrees[:, 0] >= min_width, axis=0
        )
    ):
        minima = np.minimum.reduceat(sort_keys[: subtrees.max() + 1], subtrees.ravel())[
            ::2
        ]
        children = subtrees.repeat(2).reshape(-1, 4)
        children[:, 1] = minima & 0xFFFFFFFF
        children[:, 2] = children[:, 1] + 1
        nodes.append(children)
        subtrees = children.reshape(-1, 2)
    return np.concatenate(nodes)[:, [0, 1, 3]]


class _ShingledTexts:
    """Shingle hashes for a slice of texts. Passages are indexed by their first shingle."""

    def __init__(self, texts: pa.Array, passages: PassageConfig) -> None:
        self.shingles, self.offsets = shingles(texts, passages.shingle_words)
        counts = np.maximum(np.diff(self.offsets) - passages.span + 1, 0)
        starts = arrays.concat_ranges(self.offsets[:-1], counts)
        self.contents = arrays.sliding_hash(self.shingles, passages.span)
        salted_hashes = arrays.salt_hashes(
            self.contents[starts], arrays.sizes_to_segment_ids(counts)
        )
        # `is_echo` marks exact duplicates within the same document, which need no search.
        self.original = np.arange(len(self.shingles))
        self.original[starts] = starts[arrays.first_places(salted_hashes)]
        self.is_echo = self.original != np.arange(len(self.shingles))
        self.is_searched = np.zeros(len(self.shingles), bool)
        self.is_searched[starts] = ~self.is_echo[starts]

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


def _build_compact_windows(batch: pa.RecordBatch, passages: PassageConfig) -> Columns:
    """Build compact windows for all hash functions at once, using one copy of the slice for each."""
    texts = _ShingledTexts(batch["text"], passages)
    tail = passages.span - 1
    seeds = np.arange(passages.hashes)[:, None]
    size = len(texts.shingles)
    hashes = arrays.salt_hashes(texts.shingles, seeds).view(np.int64).ravel()
    ranges = (
        np.transpose(arrays.find_true_runs(texts.is_searched)) + (0, tail)
    ).ravel()
    replicated_ranges = (ranges + size * seeds).reshape(-1, 2)
    lows, centers, highs = cartesian_nodes(
        hashes >> 32, replicated_ranges, passages.span
    ).T
    positions = (
        centers,
        np.maximum(lows, centers - tail),
        np.minimum(centers + 1, highs - tail),
    )
    order = np.argsort(centers % size)
    rows = texts.row_at(centers[order] % size)
    doc_starts = centers[order] // size * size + texts.offsets[rows]
    return (
        hashes[centers[order]],
        batch["doc_id"].take(rows),
        *(p[order] - doc_starts for p in positions),
    )


def _overlaps(
    groups: np.ndarray, starts: np.ndarray, stops: np.ndarray, min_depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (group, start, stop) for ranges covered by at least `min_depth` intervals of a group."""
    start_events = groups << 33 | starts << 1
    stop_events = groups << 33 | stops << 1 | 1
    events = np.sort(np.concatenate([start_events, stop_events]))
    is_covered = np.cumsum(1 - 2 * (events & 1)) >= min_depth
    begins, ends = (events[edges] >> 1 for edges in arrays.find_true_runs(is_covered))
    begins, ends = begins[ends > begins], ends[ends > begins]
    return begins >> 32, begins & 0xFFFFFFFF, ends & 0xFFFFFFFF


def _join_intervals(
    batches: Iterator[pa.RecordBatch], passages: PassageConfig
) -> Iterator[Columns]:
    """Yield candidate ranges from each document's `hits`.

    Ranges whose min-hashes were mostly seen before are also emitted, with a null source and shift.
    """
    for batch in batches:
        fields = [field.to_numpy() for field in batch["hits"].flatten().flatten()]
        hits = np.stack([batch["hits"].value_parent_indices().to_numpy(), *fields])
        rows, sources, shifts, starts, stops = hits[:, np.lexsort(hits[:3])]
        is_group_start = arrays.run_start_mask(rows, sources, shifts)
        groups, *bounds = _overlaps(
            np.cumsum(is_group_start) - 1, starts, stops, passages.min_collisions
        )
        first_hits = np.flatnonzero(is_group_start)[groups]
        yield batch["doc_id"].take(rows[first_hits]), sources[first_hits], shifts[
            first_hits
        ], *bounds

        seen_rows, *bounds = _overlaps(
            rows, starts, stops, passages.hashes - passages.min_collisions + 1
        )
        yield batch["doc_id"].take(seen_rows), pa.nulls(len(seen_rows)), pa.nulls(
            len(seen_rows)
        ), *bounds


def _find_candidates(windows: DataFrame, passages: PassageConfig) -> DataFrame:
    position = F.struct("doc_id", "center")
    earliest = windows.groupBy("key").agg(F.min(position).alias("earliest"))
    hit = F.struct(
        "earliest.doc_id", F.col("earliest.center") - F.col("center"), "first", "stop"
    )
    collisions = skew_join_totals(windows, earliest, "key").filter(
        position > F.col("earliest")
    )
    # Each task has few windows per document, so map-side aggregation would not reduce the shuffle.
    hits = (
        collisions.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(hit).alias("hits"))
    )
    return map_partitions(
        hits, partial(_join_intervals, passages=passages), _CANDIDATES
    )


def _with_source_shingles(
    candidates: DataFrame, texts: DataFrame, passages: PassageConfig
) -> DataFrame:
    """Clip each candidate to its source document's bounds and attach the source's `shingles`.

    Candidates that overlap their source are dropped, since any passage is similar to itself
    shifted by one word.
    """

    def pack_shingles(batch: pa.RecordBatch) -> Columns:
        hashes, offsets = shingles(batch["text"], passages.shingle_words)
        packed = hashes.astype(np.int32).view(np.uint8)
        return batch["doc_id"], arrays.binary_array(packed, offsets * _SHINGLE_BYTES)

    source_texts = prefilter_by_ids(texts, candidates.selectExpr("source AS doc_id"))
    sources = map_slices(source_texts, pack_shingles, "source long, shingles binary")
    first = F.col("first")
    stop = F.col("stop")
    shift = F.col("shift")
    tail = passages.span - 1
    n_shingles = F.expr(f"int(length(shingles) DIV {_SHINGLE_BYTES})")
    byte_range = (first + shift) * _SHINGLE_BYTES + 1, (
        stop - first + tail
    ) * _SHINGLE_BYTES
    return (
        candidates.filter((F.col("source") != F.col("doc_id")) | (-shift > tail))
        .join(sources, "source")
        .withColumn("first", F.greatest(first, -shift))
        .withColumn("stop", F.least(stop, n_shingles - tail - shift))
        .filter(stop > first)
        .withColumn("shingles", F.substring("shingles", *byte_range))
        .unionByName(candidates.filter("source IS NULL"), allowMissingColumns=True)
    )


def sliding_jaccard(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Compute multiset Jaccard similarity over sliding windows of two equal-length arrays.

    Each value enters and leaves the window of `width` values once, changing its count difference
    by one. Equal values at the same position cancel out.
    """
    mismatches = np.flatnonzero(left != right)
    event_positions = np.concatenate(
        [mismatches, mismatches, mismatches + width, mismatches + width]
    )
    values = np.concatenate([left[mismatches], right[mismatches]] * 2)
    order = np.argsort(values.astype(np.int64) << 32 | event_positions)
    count_diffs = np.abs(np.cumsum(np.repeat([1, -1, -1, 1], len(mismatches))[order]))
    deltas = np.bincount(
        event_positions[order], np.diff(count_diffs, prepend=0), minlength=len(left)
    )
    unmatched = np.cumsum(deltas)[width - 1 : len(left)]
    return (2 * width - unmatched) / (2 * width + unmatched)


def _unpack_shingles(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into flat shingle hashes and per-row offsets."""
    data, byte_offsets = arrays.flatten_bytes(packed)
    return data.view(np.int32), byte_offsets // _SHINGLE_BYTES


def _verify_candidates(
    batch: pa.RecordBatch, passages: PassageConfig
) -> Iterator[Columns]:
    """Yield verified spans, within-document duplicates, and `content` hashes of unresolved passages.

    Each span is trimmed to the shingles it shares with its source. A verified passage stays
    unresolved if trimming could truncate it, and has a `similarity` only if it was still reported
    in full. Rows with neither source nor content are runs of verified passage starts: those with
    `similarity` 1 cover the exact matches, and those with null `similarity` cover all matches.
    """
    texts = _ShingledTexts(batch["text"], passages)
    tail = passages.span - 1
    resolved = texts.is_echo.copy()
    mostly_seen = np.zeros(len(texts.shingles), bool)
    reported_sim, best_sim = np.zeros((2, len(texts.shingles)))
    candidates = batch["candidates"].flatten()
    rows = batch["candidates"].value_parent_indices().to_numpy()
    firsts, stops = (candidates.field(name).to_numpy() for name in ("first", "stop"))
    source_hashes, bounds = _unpack_shingles(
        candidates.field("shingles").fill_null(b"")
    )
    candidate_starts = texts.offsets[rows] + firsts
    sizes = np.diff(bounds)
    mostly_seen[
        arrays.concat_ranges(candidate_starts, (stops - firsts) * (sizes == 0))
    ] = True
    if len(source_hashes):
        # Candidates are concatenated, so no passage may start in a candidate's last `tail` shingles.
        positions = arrays.concat_ranges(candidate_starts, sizes)
        hashes = texts.shingles[positions].astype(np.int32)
        similarity = sliding_jaccard(hashes, source_hashes, passages.span)
        is_equal = hashes == source_hashes
        verified = np.append(similarity >= passages.threshold, np.zeros(tail, bool))
        verified[arrays.concat_ranges(bounds[1:] - tail, tail * (sizes > 0))] = False
        starts = np.flatnonzero(verified)
        np.maximum.at(best_sim, positions[starts], similarity[starts])
        resolved[positions[starts[is_equal[starts] & is_equal[starts + tail]]]] = True

        begins, ends = arrays.find_true_runs(verified)
        left, right = _find_overlap_bounds(hashes, source_hashes, begins, ends + tail)
        untrimmed = arrays.concat_ranges(left, np.maximum(right - tail + 1 - left, 0))
        reported_sim[positions[untrimmed]] = similarity[untrimmed]
        candidate_idx = np.searchsorted(bounds, begins, "right") - 1
        doc_starts = bounds[candidate_idx] - firsts[candidate_idx]
        spans = left - doc_starts, right - doc_starts + passages.shingle_words
        sources, shifts = (
            candidates.field(name).take(candidate_idx) for name in ("source", "shift")
        )
        span_sim = np.maximum.reduceat(
            similarity[starts], arrays.sizes_to_offsets(ends - begins)[:-1]
        )
        ids = batch["doc_id"].take(rows[candidate_idx])
        yield ids, *spans, sources, spans[0] + shifts.to_numpy(), span_sim, pa.nulls(
            len(ids)
        )

    begins, ends = arrays.find_true_runs(texts.is_echo)
    ids = batch["doc_id"].take(texts.row_at(begins))
    doc_starts = texts.offsets[texts.row_at(begins)]
    spans = begins - doc_starts, ends - doc_starts + passages.words - 1
    yield ids, *spans, ids, texts.original[begins] - doc_starts, np.ones(
        len(ids)
    ), pa.nulls(len(ids))

    for mask, score in ((best_sim >= passages.threshold, None), (best_sim == 1, 1.0)):
        begins, ends = arrays.find_true_runs(mask)
        rows = texts.row_at(begins)
        nulls = pa.nulls(len(begins))
        starts = begins - texts.offsets[rows], ends - texts.offsets[rows]
        yield batch["doc_id"].take(rows), *starts, nulls, nulls, [score] * len(
            rows
        ), nulls

    unresolved = np.flatnonzero(mostly_seen & ~resolved)
    rows = texts.row_at(unresolved)
    nulls = pa.nulls(len(unresolved))
    spans = (
        unresolved - texts.offsets[rows],
        unresolved - texts.offsets[rows] + passages.words,
    )
    scores = pa.array(reported_sim[unresolved], mask=reported_sim[unresolved] == 0)
    contents = texts.contents[unresolved]
    yield batch["doc_id"].take(rows), *spans, nulls, nulls, scores, contents.view(
        np.int64
    )


def _find_overlap_bounds(
    query: np.ndarray, source: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's first and last `query` index whose value occurs in that span of `source`."""
    positions = arrays.concat_ranges(starts, stops - starts)
    span_ids = arrays.sizes_to_segment_ids(stops - starts)
    query_keys, source_keys = (
        (span_ids << 32) + values[positions] for values in (query, source)
    )
    is_shared = query_keys == source_keys
    unaligned = query_keys[query_keys != source_keys]
    source_keys.sort()
    is_shared[~is_shared] = (
        source_keys.take(np.searchsorted(source_keys, unaligned), mode="clip")
        == unaligned
    )
    shared = np.flatnonzero(is_shared)
    bounds = np.searchsorted(shared, arrays.sizes_to_offsets(stops - starts))
    return positions[shared[bounds[:-1]]], positions[shared[bounds[1:] - 1]]


def _find_exact_repeats(unresolved_passages: DataFrame) -> DataFrame:
    """Match each unresolved passage to the earliest one with the same content hash."""
    position = F.struct("doc_id", "first_word")
    content_stats = unresolved_passages.groupBy("content").agg(
        F.min(position).alias("earliest"), F.count("*").alias("n")
    )
    return (
        skew_join_totals(unresolved_passages, content_stats.filter("n > 1"), "content")
        .filter(F.col("similarity").isNull() & (position > F.col("earliest")))
        .withColumn("source_doc_id", F.col("earliest.doc_id"))
        .withColumn("shift", F.col("earliest.first_word") - F.col("first_word"))
        .withColumns({"passage": F.col("first_word"), "similarity": F.lit(1.0)})
        .drop("content", "source_word", "earliest", "n")
    )


def _find_unresolved_windows(windows: DataFrame, verified: DataFrame) -> DataFrame:
    """Return the windows of each min-hash that an unverified passage shares with an earlier window.

    Windows whose passages all exactly match earlier ones are excluded, since the earlier passages
    already represent them.
    """
    runs = verified.withColumnRenamed("doc_id", "holder")
    is_covered = F.expr("doc_id = holder AND first_word <= first AND stop <= stop_word")
    flagged_windows = materialize(
        windows.join(runs.filter("similarity = 1"), is_covered, "left_anti")
        .join(runs.filter("similarity IS NULL"), is_covered, "left")
        .select(
            "key", "doc_id", "first", "stop", F.col("holder").isNull().alias("is_open")
        ),
        "distinct-windows",
    )
    is_unresolved = F.col("is_open")
    doc_id = F.col("doc_id")
    has_earlier_verified = F.min(F.when(~is_unresolved, doc_id)) <= F.max(
        F.when(is_unresolved, doc_id)
    )
    key_stats = flagged_windows.groupBy("key").agg(
        F.ceil(F.count("*") / _BLOCK_WINDOWS).alias("blocks"),
        ((F.count_if(is_unresolved) > 1) | has_earlier_verified).alias("wanted"),
    )
    return skew_join_totals(flagged_windows, key_stats.filter("wanted"), "key")


def _assign_windows_to_tiles(batch: pa.RecordBatch, passages: PassageConfig) -> Columns:
    """Replicate each window, with its shingles and unresolved flags, to its tiles (block pairs)."""
    hashes, offsets = shingles(batch["text"], passages.shingle_words)
    doc_starts = offsets[batch["verified"].value_parent_indices().to_numpy()]
    runs = (
        doc_starts + field.to_numpy() for field in batch["verified"].flatten().flatten()
    )
    is_unresolved = arrays.interval_coverage(*runs, len(hashes)) == 0

    fields = [field.to_numpy() for field in batch["windows"].flatten().flatten()]
    rows = batch["windows"].value_parent_indices().to_numpy()
    rows, keys, firsts, stops, n_blocks = (
        np.repeat(column, fields[-1]) for column in (rows, *fields)
    )
    ids = batch["doc_id"].to_numpy()[rows]
    blocks = arrays.salt_hashes(ids.view(np.uint64), firsts).view(np.int64) % n_blocks
    paired_blocks = arrays.concat_ranges(0, fields[-1])
    pair_ids = np.minimum(blocks, paired_blocks) * n_blocks + np.maximum(
        blocks, paired_blocks
    )

    starts = offsets[rows] + firsts
    counts = stops - firsts
    sizes = counts + passages.span - 1
    packed = hashes.astype(np.int32)[arrays.concat_ranges(starts, sizes)]
    flags = is_unresolved[arrays.concat_ranges(starts, counts)]
    return (
        arrays.salt_hashes(keys.view(np.uint64), pair_ids).view(np.int64),
        ids,
        firsts,
        arrays.binary_array(
            packed.view(np.uint8), arrays.sizes_to_offsets(sizes) * packed.itemsize
        ),
        arrays.binary_array(flags.view(np.uint8), arrays.sizes_to_offsets(counts)),
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], passages: PassageConfig
) -> Iterator[Columns]:
    for batch in align_batches_to_groups(batches, "tile"):
        tiles, ids, firsts = (
            batch[name].to_numpy() for name in ("tile", "doc_id", "first")
        )
        unpacked = _unpack_shingles(batch["shingles"])
        search = BagSearch(
            *unpacked, tiles, ids, firsts, passages.span, passages.threshold
        )
        flags, bounds = arrays.flatten_bytes(batch["is_open"])
        starts = arrays.concat_ranges(search.offsets[:-1], np.diff(bounds))
        matches = list(search.matches(starts[flags.view(bool)]))
        if matches:
            query_idx, source_idx, similarity, left, right = map(
                np.concatenate, zip(*matches)
            )
            first = search.position(query_idx)
            spans = first + left, first + right + passages.shingle_words
            source = (
                ids[search.window_of[source_idx]],
                search.position(source_idx) - first,
            )
            yield ids[search.window_of[query_idx]], first, *spans, *source, similarity


def _find_near_repeats(
    texts: DataFrame, windows: DataFrame, verified: DataFrame, passages: PassageConfig
) -> DataFrame:
    """Match passages outside the `verified` runs against windows that share a min-hash."""
    window = F.struct("key", "first", "stop", "blocks")
    pass_col = F.pmod("key", F.lit(_TURNS)).alias("turn")
    by_doc = (
        _find_unresolved_windows(windows, verified)
        .repartition("doc_id")
        .groupBy("doc_id", pass_col)
    )
    unresolved = materialize(
        by_doc.agg(F.collect_list(window).alias("windows")), "unsettled-windows"
    )
    runs = verified.groupBy("doc_id").agg(
        F.collect_list(F.struct("first_word", "stop_word")).alias("verified")
    )
    docs = texts.join(unresolved.hint("merge"), "doc_id").join(runs, "doc_id", "left")
    assign, search = (
        partial(func, passages=passages)
        for func in (_assign_windows_to_tiles, _search_tiles)
    )

    def run_pass(pass_id: int) -> DataFrame:
        assigned = map_slices(docs.filter(F.col("turn") == pass_id), assign, _TILES)
        tiles = assigned.repartition("tile").sortWithinPartitions(
            "tile", "doc_id", "first"
        )
        return materialize(map_partitions(tiles, search, _MATCHES), "near-passages")

    return reduce(DataFrame.union, map(run_pass, range(_TURNS)))


def _drop_covered_matches(matches: DataFrame, spans: DataFrame) -> DataFrame:
    """Drop matches that are fully contained in one of `spans`."""
    span_bounds = spans.select("doc_id", "first_word", "stop_word").toDF(
        "holder", "low", "high"
    )
    is_covered = F.expr("doc_id = holder AND low <= first_word AND stop_word <= high")
    return matches.join(span_bounds, is_covered, "left_anti")


def _merge_matches_into_spans(matches: DataFrame) -> DataFrame:
    """Keep each passage's best match and merge consecutive passages with the same source and shift."""
    rank_window = Window.partitionBy("doc_id", "passage").orderBy(
        F.desc("similarity"), "source_doc_id", "shift"
    )
    group_cols = ["doc_id", "source_doc_id", "shift"]
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy("passage"))
    return (
        matches.withColumn("choice", F.row_number().over(rank_window))
        .filter("choice = 1")
        .withColumn("run", F.col("passage") - row_number)
        .groupBy(*group_cols, "run")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("stop_word").alias("stop_word"),
            F.max("similarity").alias("similarity"),
        )
        .withColumn("source_word", F.col("first_word") + F.col("shift"))
        .drop("shift", "run")
    )


def find_repeated_passages(
    docs: DataFrame, passages: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return one row per span of passages that nearly duplicate earlier ones from a single source.

    An earlier passage is in a document with a smaller id, or at a lower offset in the same one.
    Returns `doc_id`, the zero-based `first_word` and exclusive `stop_word`, `source_doc_id`, the
    `source_word` aligned with the first word, and the span's highest `similarity`. Spans may
    overlap. All exact duplicates are found. A near duplicate must not overlap its source, and is
    found if the two share any min-hash; the defaults miss about two in a million pairs at the
    threshold. Words are split on ASCII whitespace.

    Null texts, texts shorter than a passage and rows without an id have no passages. Rows that
    share an id are treated as one document.
    """
    texts = select_id_and_text(
        deduplicate_by_id(docs.select("doc_id", "text"))
    ).dropna()
    make_windows = partial(_build_compact_windows, passages=passages)
    windows = materialize(
        find_repeated_anchors(texts, make_windows, _WINDOWS, _SLICE_BYTES), "windows"
    )
    candidates = materialize(_find_candidates(windows, passages), "passage-candidates")
    candidate = F.struct("source", "shift", "first", "stop", "shingles")
    by_doc = (
        materialize(
            _with_source_shingles(candidates, texts, passages), "passage-sources"
        )
        .groupBy("doc_id")
        .agg(F.collect_list(candidate).alias("candidates"))
    )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from _verify_candidates(batch, passages)

    checked = map_partitions(
        texts.join(by_doc, "doc_id", "left"), verify_partition, _FINDINGS
    )
    findings = materialize(checked, "passages")
    verified = findings.filter("content IS NULL AND source_doc_id IS NULL")
    matched_spans = findings.filter("source_doc_id IS NOT NULL").drop("content")
    near_matches = _drop_covered_matches(
        _find_near_repeats(texts, windows, verified, passages), matched_spans
    )
    matches = near_matches.unionByName(
        _find_exact_repeats(findings.filter("content IS NOT NULL"))
    )
    return matched_spans.unionByName(_merge_matches_into_spans(matches))


def remove_passages(docs: DataFrame, duplicate_spans: DataFrame) -> DataFrame:
    """Remove the spans found by `find_repeated_passages`, including each word's trailing whitespace.

    Returns one row per document with `doc_id`, the remaining `text` (empty for null input) and
    `n_removed_words`.
    """

    def remove_spans(batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"])
        doc_starts = words.offsets[batch["spans"].value_parent_indices().to_numpy()]
        starts, stops = (
            doc_starts + field.to_numpy()
            for field in batch["spans"].flatten().flatten()
        )
        removed = arrays.interval_coverage(starts, stops, len(words.starts)) > 0
        text_ends = words.text_bounds[1:] - 1
        ends = np.minimum(
            np.append(words.starts[1:], len(words.data)),
            np.repeat(text_ends, words.counts),
        )
        keep_mask = (
            arrays.interval_coverage(
                words.starts[removed], ends[removed], len(words.data)
            )
            == 0
        )
        keep_mask[text_ends] = False
        texts = arrays.binary_array(
            words.data[keep_mask], arrays.sizes_to_offsets(keep_mask)[words.text_bounds]
        )
        return batch["doc_id"], texts, arrays.segment_sums(removed, words.offsets)

    spans = duplicate_spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("first_word", "stop_word")).alias("spans")
    )
    texts = select_id_and_text(deduplicate_by_id(docs.select("doc_id", "text")))
    return map_slices(
        texts.join(spans, "doc_id", "left"),
        remove_spans,
        "doc_id long, text string, n_removed_words long",
    )
