"""Incrementally maintain exact route statistics without rereading unchanged files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from curbtime.loading.transform import rebuild_derived_rows, find_stale_files
from curbtime.operators.histograms import MEDIAN_TYPE, sum_value_counts
from curbtime.operators.lateness import duration_counts, reliability_from_counts
from curbtime.schemas import ROUTE_KEYS, TableSpec
from curbtime.storage.tables import SlicedTable, SnapshotTable

_ROUTE_SPEC = TableSpec(dict.fromkeys(ROUTE_KEYS, "smallint"))
_COUNTS_SPEC = _ROUTE_SPEC.with_columns(
    duration_min="decimal(8,2)", frequency="bigint", source_file="string"
)
_RELIABILITY_SPEC = _ROUTE_SPEC.with_columns(
    trips="bigint", median_min=MEDIAN_TYPE, late_trips="bigint", late_share="double"
)


def _count_durations_by_file(trips: DataFrame) -> DataFrame:
    """Count durations per file and route, rebalancing by source file to avoid small files."""
    return duration_counts(trips, ["source_file", *ROUTE_KEYS]).hint(
        "rebalance", "source_file"
    )


class RouteState:
    """Duration counts per file and route, and the route table derived from them.

    A new median changes which historical trips count as late, so running totals are not enough.
    Counts by duration allow an exact recomputation and can be replaced one file at a time. Routes
    below the minimum trip count are kept too, since a later file may bring them above it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._counts = SlicedTable(spark, f"{path}/duration_counts", _COUNTS_SPEC)
        self._routes = SnapshotTable(spark, f"{path}/routes", _RELIABILITY_SPEC)

    def replace_files(self, trips: DataFrame, source_files: Iterable[str] = ()) -> None:
        """Replace the counts for files in `trips`, and for `source_files` even without trips."""
        self._counts.replace(_count_durations_by_file(trips), source_files)

    def catch_up(self, clean_table: SlicedTable) -> set[str]:
        """Recount files changed in `clean_table`, refresh the routes, and return those files."""
        stale_files = find_stale_files(self._counts, clean_table)
        rebuild_derived_rows(
            self._counts, clean_table, _count_durations_by_file, stale_files
        )
        self.refresh()
        return stale_files

    def refresh(self) -> None:
        """Rewrite the route table from the stored counts."""
        counts = sum_value_counts(self._counts.read(), ROUTE_KEYS, "duration_min")
        self._routes.replace(reliability_from_counts(counts))

    def read(self) -> DataFrame:
        return self._routes.read()
