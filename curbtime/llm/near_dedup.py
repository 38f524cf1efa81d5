"""Cluster near-duplicate documents using DartMinHash LSH and exact weighted Jaccard similarity.

1. Deduplicate documents with identical shingles, so exact copies cannot skew a bucket.
2. Split signatures into bands and bucket together documents with a matching band.
3. Compare each bucket's members with one pivot member. This connects nearly all duplicates at a
   cost linear in the bucket size.
4. Resolve buckets that still contain multiple duplicate classes exactly. Prune members whose
   overlap with all other classes combined is too small, then compare the remaining members outside
   the largest class with all others, tile by tile.

Pairs exist only within a tile's matrix product. Each task emits one edge per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.llm import arrays, dart_minhash
from curbtime.llm.batches import (
    Columns,
    map_partitions,
    map_slices,
    align_batches_to_groups,
)
from curbtime.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    link_to_component_min,
)
from curbtime.llm.documents import select_id_and_text, deduplicate_by_id
from curbtime.llm.joins import skew_join_totals, prefilter_by_ids
from curbtime.llm.text import shingles
from curbtime.storage.scratch import materialize

_MAX_MATRIX_CELLS = 1 << 22
# Each document counts as at least this many shingles in a block, which bounds documents per tile.
_MIN_LOAD = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria and LSH parameters for near-duplicate detection.

    A document is represented as a bag of lower-cased shingles of `shingle_words` words, weighted
    by count. Two documents match if their weighted Jaccard similarity is at least `threshold` and
    they share one of `bands` bands of `band_size` hashes. With the defaults, the false negative
    rate for a pair exactly at the threshold is 1 in 20,000. A task compares two blocks of about
    `block_shingles` shingles at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_size: int = 5
    block_shingles: int = 1 << 18


def _sorted_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return shingle hashes sorted per text, text offsets, and each distinct hash's start index."""
    hashes, offsets = shingles(texts, width)
    for start, stop in pairwise(offsets):
        hashes[start:stop].sort()
    is_run_start = arrays.run_start_mask(
        hashes, arrays.sizes_to_segment_ids(np.diff(offsets))
    )
    return hashes, offsets, np.flatnonzero(is_run_start)


def _compute_digests_and_buckets(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Columns:
    """Compute each document's shingle bag digest (null for an empty bag) and LSH buckets."""
    hashes, offsets, run_starts = _sorted_shingles(
        batch["text"], similarity.shingle_words
    )
    digests = [
        xxhash.xxh3_128_digest(hashes[a:b]) if b > a else None
        for a, b in pairwise(offsets)
    ]
    signatures = dart_minhash.compute_signatures(
        hashes[run_starts],
        np.diff(run_starts, append=len(hashes)),
        np.searchsorted(run_starts, offsets),
        similarity.bands * similarity.band_size,
    )
    # Each dart maps to one signature coordinate, so the sum also distinguishes between bands.
    buckets = signatures.reshape(-1, similarity.band_size).sum(axis=1).view(np.int64)
    bucket_offsets = similarity.bands * np.arange(batch.num_rows + 1)
    return batch["doc_id"], digests, arrays.list_array(buckets, bucket_offsets)


def _encode_shingle_bags(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Columns:
    """Encode each shingle occurrence as a distinct token, so weighted overlap is set overlap."""
    hashes, offsets, run_starts = _sorted_shingles(
        batch["text"], similarity.shingle_words
    )
    tokens = arrays.salt_hashes(
        hashes, arrays.concat_ranges(0, np.diff(run_starts, append=len(hashes)))
    )
    return (
        batch["doc_id"],
        np.diff(offsets),
        arrays.list_array(tokens.view(np.int64), offsets),
    )


def _compute_similarities(
    tokens: np.ndarray, sizes: np.ndarray, is_probe: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity between each probe document and every document."""
    doc_indices = arrays.sizes_to_segment_ids(sizes)
    _, token_ids, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = (counts > 1) & (np.bincount(token_ids, is_probe[doc_indices]) > 0)
    doc_indices = doc_indices[is_shared[token_ids]]
    columns = (np.cumsum(is_shared) - 1)[token_ids[is_shared[token_ids]]]
    overlaps = np.zeros((is_probe.sum(), len(sizes)))
    chunk_size = _MAX_MATRIX_CELLS // len(sizes)
    for start in range(0, is_shared.sum(), chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(sizes), min(chunk_size, is_shared.sum() - start)), np.float32
        )
        incidence[doc_indices[in_chunk], columns[in_chunk] - start] = 1
        overlaps += incidence[is_probe] @ incidence.T
    return overlaps / (sizes[is_probe, None] + sizes - overlaps)


def _link_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[Columns]:
    for batch in align_batches_to_groups(batches, "tile"):
        tokens, offsets = arrays.flatten_lists(batch["tokens"])
        class_ids = batch["class_id"].to_numpy()
        is_probe = batch["probe"].to_numpy(zero_copy_only=False)
        tile_offsets = [
            *np.flatnonzero(arrays.run_start_mask(batch["tile"].to_numpy())),
            batch.num_rows,
        ]
        edges = []
        for start, stop in pairwise(tile_offsets):
            tile_class_ids = class_ids[start:stop]
            tile_is_probe = is_probe[start:stop]
            doc_offsets = offsets[start : stop + 1]
            scores = _compute_similarities(
                tokens[doc_offsets[0] : doc_offsets[-1]],
                np.diff(doc_offsets),
                tile_is_probe,
            )
            left, right = np.nonzero(scores >= threshold)
            edges.append([tile_class_ids[tile_is_probe][left], tile_class_ids[right]])
        yield link_to_component_min(*np.concatenate(edges, axis=1))


def _verify_candidate_links(
    members: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each `probe` with all members of its `group` and link the classes of matching pairs.

    Each group is hash-partitioned into blocks of bounded size, with probes in the first blocks. A
    tile pairs a block containing probes with itself or a later block.
    """
    load = F.greatest("size", F.lit(_MIN_LOAD))
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum(load) / similarity.block_shingles).alias("blocks"),
        F.ceil(F.sum(F.when(F.col("probe"), load)) / similarity.block_shingles).alias(
            "probing"
        ),
    )
    n_eligible_blocks = F.when(F.col("probe"), F.col("probing")).otherwise(
        F.col("blocks")
    )
    n_paired_blocks = F.when(F.col("probe"), F.col("blocks")).otherwise(
        F.col("probing")
    )
    tiles = (
        skew_join_totals(members, block_counts.filter("probing > 0"), "group")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), n_eligible_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .withColumn(
            "tile",
            F.expr("xxhash64(group, least(block, other), greatest(block, other))"),
        )
        .join(bags.select("doc_id", "tokens"), "doc_id")
        .select("tile", "doc_id", "class_id", "probe", "tokens")
        .repartition("tile")
        # A component's emitted edges depend on row order, so sort to keep retries deterministic.
        .sortWithinPartitions("tile", "doc_id")
    )
    return map_partitions(
        tiles, partial(_link_tiles, threshold=similarity.threshold), EDGE_SCHEMA
    )


def _find_candidate_buckets(representatives: DataFrame) -> DataFrame:
    """Return members of non-singleton buckets, with the bucket's `count` and a random `pivot`."""
    members = representatives.select("doc_id", F.explode("buckets").alias("bucket"))
    pivot = F.min_by("doc_id", F.xxhash64("doc_id", "bucket")).alias("pivot")
    bucket_stats = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("count"), pivot)
        .filter("count > 1")
    )
    return skew_join_totals(members, bucket_stats, "bucket")


def _get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the texts of `members`. Most documents share no bucket and are never shuffled."""
    ids = materialize(members.select("doc_id").distinct(), "candidates")
    return prefilter_by_ids(texts, ids).join(ids, "doc_id", "left_semi")


def _with_classes(df: DataFrame, classes: DataFrame) -> DataFrame:
    class_id = F.coalesce("class_id", "doc_id")
    return df.join(classes, "doc_id", "left").withColumn("class_id", class_id)


def _find_unresolved_members(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Return members of multi-class buckets, with `group` set to the bucket's largest class."""
    labelled_members = materialize(
        _with_classes(members.filter("count > 2"), classes), "classed-members"
    )
    largest_class = F.max_by("class_id", F.struct("count", -F.col("class_id"))).alias(
        "group"
    )
    class_counts = labelled_members.groupBy("bucket", "class_id").count()
    bucket_stats = class_counts.groupBy("bucket").agg(
        F.count("*").alias("classes"), largest_class
    )
    unresolved = skew_join_totals(
        labelled_members, bucket_stats.filter("classes > 1"), "bucket"
    )
    return unresolved.select("group", "doc_id", "class_id").distinct()


def _prune_by_overlap_bound(
    members: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Drop members that cannot reach the similarity threshold with any other class.

    The shingles a document shares with all other classes combined give an upper bound on pairwise
    overlap. This avoids comparing documents that only have boilerplate in common.
    """
    docs = members.select("doc_id", "class_id").distinct().join(bags, "doc_id")
    doc_tokens = docs.select(
        "doc_id", "class_id", "size", F.explode("tokens").alias("token")
    )
    token_stats = doc_tokens.groupBy("token").agg(
        (F.min("class_id") < F.max("class_id")).alias("crosses")
    )
    overlap_bounds = (
        skew_join_totals(
            doc_tokens, token_stats.filter("crosses"), "token", how="left_semi"
        )
        .groupBy("doc_id", "size")
        .agg(F.count("*").alias("shared"))
        .filter(F.col("shared") / F.col("size") >= threshold)
    )
    candidates = materialize(members.join(overlap_bounds, "doc_id"), "hopeful-members")
    min_sizes = candidates.groupBy("group").agg(F.min("size").alias("smallest"))
    min_union_size = F.col("size") + F.greatest(
        F.col("smallest") - F.col("shared"), F.lit(0)
    )
    return (
        skew_join_totals(candidates, min_sizes, "group")
        .filter(F.col("shared") / min_union_size >= threshold)
        .selectExpr("group", "doc_id", "class_id", "size", "class_id != group AS probe")
    )


def _assign_duplicate_classes(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    schema = "doc_id long, digest binary, buckets array<long>"
    signatures = materialize(
        map_slices(
            texts, partial(_compute_digests_and_buckets, similarity=similarity), schema
        ),
        "signatures",
    )
    is_comparable = F.col("doc_id").isNotNull() & F.col("digest").isNotNull()
    digest_groups = signatures.filter(is_comparable).groupBy("digest", "buckets")
    representatives = materialize(
        digest_groups.agg(F.min("doc_id").alias("doc_id")), "originals"
    )

    members = materialize(_find_candidate_buckets(representatives), "bucket-members")
    candidates = _get_member_texts(members, texts)
    schema = "doc_id long, size long, tokens array<long>"
    bags = materialize(
        map_slices(
            candidates, partial(_encode_shingle_bags, similarity=similarity), schema
        ),
        "bags",
    )

    pivot_members = members.selectExpr(
        "pivot AS group", "doc_id", "doc_id AS class_id", "doc_id = pivot AS probe"
    )
    pivot_groups = materialize(
        pivot_members.distinct().join(bags.drop("tokens"), "doc_id"), "pivot-groups"
    )
    classes = connected_components(
        _verify_candidate_links(pivot_groups, bags, similarity)
    )
    unresolved = materialize(
        _find_unresolved_members(members, classes), "unsettled-members"
    )
    remaining_edges = _verify_candidate_links(
        _prune_by_overlap_bound(unresolved, bags, similarity.threshold),
        bags,
        similarity,
    )
    merged_classes = connected_components(remaining_edges).toDF("class_id", "merged_id")

    digest_classes = _with_classes(representatives, classes).join(
        merged_classes, "class_id", "left"
    )
    digest_classes = digest_classes.select(
        "digest", F.coalesce("merged_id", "class_id").alias("class_id")
    )
    return (
        signatures.filter(is_comparable)
        .join(digest_classes, "digest")
        .select("doc_id", "class_id")
        .union(signatures.filter(~is_comparable).select("doc_id", "doc_id"))
    )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id` and `is_duplicate` for each document.

    A class is a connected component of matching documents, identified by its minimum id; all other
    members are duplicates. A text shorter than a shingle is treated as a single shingle. A null or
    blank text forms a singleton class. Rows are deduplicated by id; rows with a null id get a null
    class and are not flagged as duplicates.
    """
    classes = _assign_duplicate_classes(
        select_id_and_text(deduplicate_by_id(docs.select("doc_id", "text"))), similarity
    )
    return classes.withColumn(
        "is_duplicate", ~F.col("doc_id").eqNullSafe(F.col("class_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop the rows that `find_near_duplicates` flags as duplicates, preserving all columns."""
    docs = deduplicate_by_id(docs)
    classes = _assign_duplicate_classes(select_id_and_text(docs), similarity)
    duplicates = materialize(
        classes.filter("doc_id != class_id").select("doc_id"), "duplicates"
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")
