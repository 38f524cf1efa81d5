"""Filter a corpus's anchors to those with duplicate keys, using a single shuffle."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.llm import arrays
from curbtime.llm.batches import (
    Columns,
    arrow_schema,
    coalesce_batches,
    map_partitions,
    align_batches_to_groups,
)

_ANCHOR_BATCH_SIZE = 1 << 17
# Keys are hashed into buckets, each holding the anchors for about this many bytes of text.
_TEXT_BYTES_PER_BUCKET = 2 << 20


def _duplicate_key_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for all occurrences of duplicate keys, and for occurrences after the first."""
    first_idx = arrays.first_places(keys)
    return np.bincount(first_idx)[first_idx] > 1, first_idx != np.arange(len(keys))


def find_repeated_anchors(
    texts: DataFrame,
    extract_anchors: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int,
) -> DataFrame:
    """Apply `extract_anchors` to ids and texts, and return rows whose `key` occurs more than once.

    Most keys are unique, so counting and joining back would shuffle nearly every row twice.
    Instead, each task counts its keys locally first. Only the first row per key must be colocated
    with those from other tasks; the rest are known duplicates and are salted so that hot keys do
    not skew a bucket. Anchors have only a few numeric fields, so those in the same bucket are
    packed into one row for the shuffle.
    """
    fields = arrow_schema(schema)
    record_dtype = np.dtype(
        [*((f.name, f.type.to_pandas_dtype()) for f in fields), ("repeats", bool)]
    )
    text_bytes = texts.agg(F.sum(F.octet_length(texts.columns[1]))).first()[0]
    n_buckets = math.ceil((text_bytes or 1) / _TEXT_BYTES_PER_BUCKET)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        extracted = (
            pa.record_batch(list(extract_anchors(batch)), names=fields.names)
            for batch in batches
        )
        for anchors in coalesce_batches(extracted, _ANCHOR_BATCH_SIZE):
            keys = anchors["key"].to_numpy().view(np.uint64)
            is_duplicate, seen_before = _duplicate_key_masks(keys)
            records = np.rec.fromarrays(
                [*anchors.columns, is_duplicate], dtype=record_dtype
            )
            buckets = (
                arrays.salt_hashes(keys, seen_before * np.arange(len(keys))) % n_buckets
            )
            order = np.argsort(buckets << 32 | np.arange(len(keys), dtype=np.uint64))
            starts = np.flatnonzero(arrays.run_start_mask(buckets[order]))
            packed = np.frombuffer(records.take(order), np.uint8)
            offsets = np.append(starts, len(keys)) * record_dtype.itemsize
            yield buckets[order[starts]].view(np.int64), arrays.binary_array(
                packed, offsets
            )

    def drop_unique_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in align_batches_to_groups(batches, "lane"):
            records = arrays.flatten_bytes(batch["records"])[0].view(record_dtype)
            duplicates = records.compress(
                records["repeats"] | _duplicate_key_masks(records["key"].copy())[0]
            )
            yield [duplicates[name].copy() for name in fields.names]

    # Sort so that bucket assignment is deterministic across task retries.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    bucketed = map_partitions(
        sorted_texts, assign_buckets, "lane long, records binary", slice_bytes
    )
    return map_partitions(
        bucketed.repartition("lane").sortWithinPartitions("lane"),
        drop_unique_keys,
        schema,
    )
