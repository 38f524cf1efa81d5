"""Distributed connected components of a document graph. Each task holds only part of the graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.llm.batches import (
    Columns,
    coalesce_batches,
    map_partitions,
    align_batches_to_groups,
)
from curbtime.llm.joins import skew_join_totals
from curbtime.storage.scratch import materialize

EDGE_SCHEMA = "doc_id long, class_id long"

_EDGE_BATCH_SIZE = 1 << 20


def link_to_component_min(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace the given edges with one from each non-root id to the minimum id in its component."""
    ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(ids))
    return ids[is_non_root], ids[roots[is_non_root]]


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Repartition edges by `doc_id` and contract components locally within each task."""

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in coalesce_batches(
            align_batches_to_groups(batches, "doc_id"), _EDGE_BATCH_SIZE
        ):
            yield link_to_component_min(
                batch["doc_id"].to_numpy(), batch["class_id"].to_numpy()
            )

    partitioned = edges.repartition("doc_id").sortWithinPartitions("doc_id")
    return materialize(
        map_partitions(partitioned, contract_partition, EDGE_SCHEMA), "links"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no document has multiple outgoing edges, or both outgoing and incoming edges."""
    endpoints = edges.selectExpr(
        "stack(2, doc_id, 1, 0, class_id, 0, 1) AS (id, leaving, arriving)"
    )
    degrees = endpoints.groupBy("id").agg(
        (F.sum("leaving") + F.max("arriving")).alias("degree")
    )
    return degrees.filter("degree > 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `doc_id` with its component's minimum id as `class_id`, omitting that id's own row.

    `edges` point from a `doc_id` to a smaller `class_id`. A document may have any number of
    incoming edges: they are only co-located in a join, where Spark splits skewed partitions. Each
    iteration halves the length of the remaining paths.
    """
    edges = _contract_edges(edges)
    while not _is_star_forest(edges):
        parents = edges.groupBy("doc_id").min("class_id").toDF("class_id", "next")
        joined = skew_join_totals(edges, parents, "class_id", how="left")
        edges = _contract_edges(
            joined.selectExpr("doc_id", "coalesce(next, class_id) AS class_id")
        )
    return edges
