"""Bucketed storage for streaming state that is too large to rewrite in every batch."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Collection
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from curbtime.schemas import TableSpec
from curbtime.storage.tables import SlicedTable, Table

# How long readers of a stream's tables can run before superseded data may be vacuumed.
RETENTION = timedelta(hours=6)

_VACUUM_INTERVAL_BATCHES = 50


def vacuum_periodically(table: Table, batch_id: int) -> None:
    if (batch_id + 1) % _VACUUM_INTERVAL_BATCHES == 0:
        table.reclaim(RETENTION)


class BucketedState:
    """Streaming state partitioned by the SQL expression `bucket`, such as a date.

    A batch reads and writes only the buckets it has rows for, and appends a part to each.
    Compaction is size-tiered: once a bucket has `fan_in` parts of similar size, the next batch
    merges them into its new part. Write amplification is therefore logarithmic, and the manifest
    does not grow with every batch. With `fan_in=1`, every batch compacts the whole bucket.
    `combine` aggregates the rows being merged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        bucket: str,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        fan_in: int = 1,
    ) -> None:
        self._table = SlicedTable(
            spark, path, spec.with_columns(part="string"), key="part"
        )
        self._bucket = f"coalesce(string({bucket}), '')"
        self._combine = combine
        self._fan_in = fan_in

    def buckets_of(self, df: DataFrame) -> set[str]:
        return {
            bucket for (bucket,) in df.selectExpr(self._bucket).distinct().collect()
        }

    def _parts(self, buckets: Collection[str]) -> dict[str, int]:
        """Return the row count of each part in `buckets`, keyed by `<bucket>/<batch id>`."""
        counts = self._table.row_counts()
        return {
            part: count
            for part, count in counts.items()
            if part.rpartition("/")[0] in buckets
        }

    def read(self, buckets: Collection[str] | None = None) -> DataFrame:
        """Read the given buckets, or all by default. `combine` is not applied across parts."""
        return self._table.read(None if buckets is None else self._parts(buckets)).drop(
            "part"
        )

    def _due_for_merging(self, part_sizes: dict[str, int]) -> list[str]:
        tiers = defaultdict(list)
        for part, row_count in part_sizes.items():
            tiers[
                part.rpartition("/")[0], int(math.log(row_count, self._fan_in + 1))
            ].append(part)
        return [
            part
            for tier in tiers.values()
            if len(tier) >= self._fan_in
            for part in tier
        ]

    def absorb(self, df: DataFrame, buckets: Collection[str], batch_id: int) -> None:
        """Merge a batch into the state. All rows must belong to `buckets`. Replays are no-ops."""
        part_sizes = self._parts(buckets)
        if not buckets or any(part.endswith(f"/{batch_id}") for part in part_sizes):
            return
        parts_to_compact = self._due_for_merging(part_sizes)
        combined_df = self._combine(
            df.unionByName(self._table.read(parts_to_compact).drop("part"))
        )
        keyed_df = combined_df.selectExpr(
            "*", f"concat({self._bucket}, '/{batch_id}') AS part"
        )
        self._table.replace(keyed_df.hint("rebalance", "part"), parts_to_compact)
        vacuum_periodically(self._table, batch_id)
