"""Rebuild the tables derived from the raw table, for one or more source files."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from curbtime.operators.cleaning import clean_trips
from curbtime.operators.gates import rejected_trips
from curbtime.storage.tables import SlicedTable, get_slice_locations
from curbtime.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def find_stale_files(target: SlicedTable, source: SlicedTable) -> set[str]:
    """Return the files whose rows in `target` were not derived from the current `source` rows.

    Only metadata is read. A file that produced no rows in `target` has no lineage record there,
    so it is always considered stale.
    """
    recorded = {name: part.derived_from for name, part in target.slices().items()}
    current = get_slice_locations(source.slices())
    return {
        name
        for name in recorded.keys() | current.keys()
        if recorded.get(name) != current.get(name)
    }


def rebuild_derived_rows(
    target: SlicedTable,
    source: SlicedTable,
    transform: Callable[[DataFrame], DataFrame],
    source_files: Iterable[str] | None,
) -> dict[str, int]:
    """Overwrite `target` rows for `source_files` (all if None) with transformed `source` rows."""
    source_locations = get_slice_locations(source.slices())
    files = (
        {*source_locations, *target.slices()}
        if source_files is None
        else {*source_files}
    )
    target.create()
    if not files:
        return {}
    staged = target.stage(transform(source.read(files)), files).derived_from(
        source_locations
    )
    target.publish(staged)
    counts = staged.row_counts()
    for source_file, count in sorted(counts.items()):
        log.info("%s has %d rows in %s", source_file, count, target.path)
    return counts


def rebuild_clean(
    warehouse: Warehouse, source_files: Iterable[str] | None = None
) -> dict[str, int]:
    """Rebuild the clean rows for `source_files` (default: all) and return row counts per file.

    The new rows are checked against the table's constraints before they are published. A file
    whose raw rows all fail the data quality checks ends up with no clean rows.
    """
    return rebuild_derived_rows(
        warehouse.clean, warehouse.raw, clean_trips, source_files
    )


def rebuild_clean_file(warehouse: Warehouse, source_file: str) -> int:
    """Rebuild the clean rows for a single file and return its row count."""
    return rebuild_clean(warehouse, [source_file])[source_file]


def refresh_clean(warehouse: Warehouse) -> dict[str, int]:
    """Rebuild clean rows for files added, changed or removed in raw since their last transform."""
    return rebuild_clean(warehouse, find_stale_files(warehouse.clean, warehouse.raw))


def rebuild_quarantine(
    warehouse: Warehouse, source_files: Iterable[str] | None = None
) -> dict[str, int]:
    """Rebuild the quarantined copies of rejected rows for `source_files` (default: all)."""
    return rebuild_derived_rows(
        warehouse.quarantine, warehouse.raw, rejected_trips, source_files
    )
