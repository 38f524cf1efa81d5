"""Exact substring deduplication using per-bucket suffix arrays.

Suffixes that share their first `min_bytes` bytes have the same minimizer (the minimum n-gram hash
of that prefix), so bucketing by minimizer keeps duplicates together. Adjacent suffixes usually
share a minimizer and are shuffled as one text fragment. A bucket with a single fragment contains
no duplicates and is skipped. The others are sorted with deep-shallow suffix sorting, and in each
run of equal suffixes all but the first occurrence are marked as duplicates.

Oversized buckets are salted and sorted as sub-buckets. First occurrences within each sub-bucket
move on to another round, keyed by a hash of the full prefix, until no bucket needs salting.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.llm import arrays
from curbtime.llm.batches import (
    Columns,
    map_partitions,
    map_slices,
    slice_bounds,
    align_batches_to_groups,
)
from curbtime.llm.documents import doc_id, deduplicate_by_id
from curbtime.llm.repeated_keys import find_repeated_anchors
from curbtime.llm.suffix_sort import sort_suffixes
from curbtime.storage.scratch import materialize

MIN_BYTES = 100
BUCKET_SUFFIXES = 1 << 17

# A fragment represents `count` consecutive suffixes of a document, beginning at `start`.
_ANCHOR_SCHEMA = "key long, doc_id long, start int, count int"
_FRAGMENT_SCHEMA = f"{_ANCHOR_SCHEMA}, bytes binary"
_MAX_FRAGMENT_SUFFIXES = 1024
# Each byte produces several 64-bit hashes, so slices must be small to fit in the CPU cache.
_HASHED_BYTES = 1 << 15
_SUFFIX_BATCH_SIZE = 40_000


def _compute_anchors(batch: pa.RecordBatch, min_bytes: int) -> Columns:
    """Return one anchor per run of consecutive suffixes that share a minimizer."""
    data, offsets = arrays.flatten_bytes(batch["bytes"])
    ngram_size = max(min_bytes // 3 - 1, 1)
    ngram_hashes = arrays.sliding_hash(data, ngram_size)
    window_size = min_bytes - ngram_size + 1
    minimizers = arrays.sliding_min(ngram_hashes, window_size)
    stops = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])

    is_start = arrays.run_start_mask(minimizers)
    boundaries = np.concatenate([offsets, stops])
    is_start[boundaries[boundaries < len(is_start)]] = True
    # Suffixes within a run can only be equal if its minimizer recurs. Split such runs at the
    # recurrence, so that the bucket has multiple fragments and each has a bounded length.
    recurrences = np.flatnonzero(
        (ngram_hashes[window_size - 1 :] == minimizers) & ~is_start
    )
    run_ids = np.searchsorted(np.flatnonzero(is_start), recurrences)
    is_start[
        recurrences[
            arrays.run_start_mask(run_ids, recurrences // _MAX_FRAGMENT_SUFFIXES)
        ]
    ] = True

    starts = np.flatnonzero(is_start)
    counts = np.diff(starts, append=len(is_start))
    rows = np.searchsorted(offsets, starts, "right") - 1
    starts, counts, rows = np.stack([starts, counts, rows])[:, starts < stops[rows]]
    keys = minimizers[starts].view(np.int64)
    return keys, batch["doc_id"].take(rows), starts - offsets[rows], counts


def _extract_byte_spans(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    return arrays.binary_array(
        data[arrays.concat_ranges(starts, sizes)], arrays.sizes_to_offsets(sizes)
    )


def _build_fragments(batch: pa.RecordBatch, min_bytes: int) -> Columns:
    """Explode each document's `anchors` and attach the bytes needed to sort their suffixes."""
    data, offsets = arrays.flatten_bytes(batch["bytes"])
    rows = batch["anchors"].value_parent_indices().to_numpy()
    keys, starts, counts = (
        field.to_numpy() for field in batch["anchors"].flatten().flatten()
    )
    fragments = _extract_byte_spans(
        data, offsets[rows] + starts, counts + min_bytes - 1
    )
    return keys, batch["doc_id"].take(rows), starts, counts, fragments


def _sort_buckets(batch: pa.RecordBatch, min_bytes: int) -> Iterator[Columns]:
    """Sort the suffixes of complete buckets whose fragments are in corpus order.

    Yields the runs of duplicate suffixes, with null key and bytes, followed by a single-suffix
    fragment for each first occurrence in a salted sub-bucket.
    """
    data, offsets = arrays.flatten_bytes(batch["bytes"])
    counts = batch["count"].to_numpy()
    fragment_ids = arrays.sizes_to_segment_ids(counts)
    starts = arrays.concat_ranges(offsets[:-1], counts)
    bucket_starts = np.flatnonzero(arrays.run_start_mask(batch["bucket"].to_numpy()))
    bucket_sizes = np.add.reduceat(counts, bucket_starts, dtype=np.int64)
    order, equals_prev = sort_suffixes(data, starts, bucket_sizes, min_bytes)
    is_duplicate = np.ones(len(starts), bool)
    is_duplicate[np.minimum.reduceat(order, np.flatnonzero(~equals_prev))] = False

    def locate_suffixes(suffixes: np.ndarray) -> Columns:
        rows = fragment_ids[suffixes]
        positions = batch["start"].to_numpy()[rows] + starts[suffixes] - offsets[rows]
        return batch["doc_id"].take(rows), positions

    runs = np.flatnonzero(arrays.run_start_mask(fragment_ids, is_duplicate))
    runs, sizes = (
        runs[is_duplicate[runs]],
        np.diff(runs, append=len(starts))[is_duplicate[runs]],
    )
    yield pa.nulls(len(runs)), *locate_suffixes(runs), sizes, pa.nulls(len(runs))

    unresolved = np.flatnonzero(
        ~is_duplicate & batch["partial"].to_numpy(False)[fragment_ids]
    )
    span_starts = starts[unresolved]
    ones = np.ones(len(unresolved), np.int64)
    keys = arrays.hash_spans(data, span_starts, span_starts + min_bytes).view(np.int64)
    yield keys, *locate_suffixes(unresolved), ones, _extract_byte_spans(
        data, span_starts, ones * min_bytes
    )


def _sort_partition(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[Columns]:
    """Sort a partition's buckets, emitting duplicate fragments in a bucket without sorting them."""
    for batch in align_batches_to_groups(batches, "bucket"):
        content_ids = batch["bytes"].dictionary_encode().indices.to_numpy()
        bucket_ids = np.cumsum(arrays.run_start_mask(batch["bucket"].to_numpy()))
        is_duplicate = arrays.first_places(bucket_ids << 32 | content_ids) != np.arange(
            batch.num_rows
        )
        duplicates = batch.select(["doc_id", "start", "count"]).filter(is_duplicate)
        yield pa.nulls(len(duplicates)), *duplicates.columns, pa.nulls(len(duplicates))

        batch = batch.filter(~is_duplicate)
        bucket_offsets = np.flatnonzero(
            arrays.run_start_mask(batch["bucket"].to_numpy())
        )
        bucket_sizes = np.add.reduceat(batch["count"].to_numpy(), bucket_offsets)
        bucket_offsets = np.append(bucket_offsets, batch.num_rows)
        for start, stop in slice_bounds(bucket_sizes, _SUFFIX_BATCH_SIZE):
            yield from _sort_buckets(
                batch[bucket_offsets[start] : bucket_offsets[stop]], min_bytes
            )


def _find_repeated_suffixes(
    anchors: DataFrame, fragments: DataFrame, min_bytes: int, bucket_suffixes: int
) -> DataFrame:
    """Return the runs of suffixes whose first `min_bytes` bytes also occur earlier in the corpus.

    `anchors` holds the `fragments` without their bytes and is used to compute bucket sizes.
    """
    round_results = []
    while True:
        num_salts = F.ceil(F.sum("count") / bucket_suffixes).alias("parts")
        hot_keys = materialize(
            anchors.groupBy("key").agg(num_salts).filter("parts > 1"), "crowded-buckets"
        )
        salt = F.pmod(F.xxhash64("doc_id", "start"), F.col("parts"))
        buckets = (
            fragments.join(hot_keys, "key", "left")
            .withColumns(
                {"bucket": F.xxhash64("key", salt), "partial": salt.isNotNull()}
            )
            .drop("key", "parts")
            .repartition("bucket")
            .sortWithinPartitions("bucket", "doc_id", "start")
        )
        sort_fn = partial(_sort_partition, min_bytes=min_bytes)
        result = materialize(
            map_partitions(buckets, sort_fn, _FRAGMENT_SCHEMA, 4 << 20),
            "sorted-suffixes",
        )
        round_results.append(
            result.filter("key IS NULL").select("doc_id", "start", "count")
        )
        if hot_keys.isEmpty():
            return reduce(DataFrame.union, round_results)
        anchors = fragments = result.filter("key IS NOT NULL")


def _remove_repeated_spans(batch: pa.RecordBatch, min_bytes: int) -> Columns:
    """Merge each document's `repeats` into byte spans and remove those spans from the document."""
    data, offsets = arrays.flatten_bytes(batch["bytes"])
    rows = batch["repeats"].value_parent_indices().to_numpy()
    starts, counts = (
        field.to_numpy() for field in batch["repeats"].flatten().flatten()
    )
    order = np.lexsort([starts, rows])
    rows, starts, stops = (
        rows[order],
        starts[order],
        (starts + counts + min_bytes - 1)[order],
    )
    is_start = arrays.run_start_mask(rows) | (starts > np.roll(stops, 1))
    rows = rows[is_start]
    starts = starts[is_start]
    stops = stops[np.roll(is_start, -1)]

    span_offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1))
    spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    n_removed = arrays.segment_sums(stops - starts, span_offsets)
    kept_bytes = np.delete(
        data, arrays.concat_ranges(offsets[rows] + starts, stops - starts)
    )
    return (
        batch["doc_id"],
        np.diff(offsets),
        n_removed,
        arrays.list_array(spans, span_offsets),
        arrays.binary_array(kept_bytes, offsets - arrays.sizes_to_offsets(n_removed)),
    )


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_suffixes: int = BUCKET_SUFFIXES
) -> DataFrame:
    """Remove every UTF-8 byte covered by a `min_bytes`-byte substring that also occurs earlier.

    Occurrences are ordered by document id, then by byte offset. Substrings are matched against the
    original input, may overlap and never span documents. `bucket_suffixes` limits how many
    suffixes are sorted together and does not affect the result.

    Returns one row per document with `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans`
    (`start`, `stop`) and the `kept` bytes. Span boundaries may split a multi-byte character. Null
    text is treated as empty. Rows are deduplicated by id; rows with a null id are left unchanged.
    """
    if min_bytes < 1 or bucket_suffixes < 8:
        raise ValueError("min_bytes must be positive and bucket_suffixes at least 8")
    text_bytes = (
        F.coalesce(F.col("text").cast("string"), F.lit(""))
        .cast("binary")
        .alias("bytes")
    )
    texts = deduplicate_by_id(docs.select("doc_id", "text")).select(
        doc_id(), text_bytes
    )

    texts_with_id = texts.filter(F.col("doc_id").isNotNull())
    anchor_fn = partial(_compute_anchors, min_bytes=min_bytes)
    anchors = materialize(
        find_repeated_anchors(texts_with_id, anchor_fn, _ANCHOR_SCHEMA, _HASHED_BYTES),
        "anchors",
    )
    anchor_list = F.collect_list(F.struct("key", "start", "count")).alias("anchors")
    candidates = texts_with_id.join(
        anchors.groupBy("doc_id").agg(anchor_list), "doc_id"
    )
    fragments = map_slices(
        candidates, partial(_build_fragments, min_bytes=min_bytes), _FRAGMENT_SCHEMA
    )

    repeats = _find_repeated_suffixes(anchors, fragments, min_bytes, bucket_suffixes)
    repeats_by_doc = repeats.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "count")).alias("repeats")
    )
    return map_slices(
        texts.join(repeats_by_doc, "doc_id", "left"),
        partial(_remove_repeated_spans, min_bytes=min_bytes),
        "doc_id long, n_bytes long, n_removed long, "
        "spans array<struct<start: int, stop: int>>, kept binary",
    )
