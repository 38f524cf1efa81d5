"""Idempotent, crash-safe ingestion of source files into the raw and clean tables.

Requests are applied in order, with consecutive files batched into shared Spark writes. Each batch
is marked `in_progress`, staged, validated, published and only then marked `completed`. A crash at
any point leaves the batch pending, and a retry overwrites rather than appends. A file is marked
`failed` only for errors caused by that file; any other error propagates and leaves it pending.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from curbtime.errors import SPARK_ERRORS, describe_error, is_data_error
from curbtime.functions.filenames import monthly_file_name
from curbtime.loading.zones import store_zones
from curbtime.operators.cleaning import clean_trips
from curbtime.operators.constraints import ConstraintViolationError
from curbtime.schemas import COMPLETED, FAILED
from curbtime.session import run_concurrently
from curbtime.sources.trip_files import (
    DataFolder,
    Delivery,
    count_source_rows,
    union_deliveries,
)
from curbtime.storage.tables import SlicedTable, StagedWrite, get_slice_locations
from curbtime.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Request outcomes, in addition to FAILED.
LOADED = "loaded"
SKIPPED = "skipped"
NOT_TRIED = "not_tried"


class IngestRequest(NamedTuple):
    source_file: str
    force: bool = False


class Result(NamedTuple):
    """The outcome of a request and its file's row counts immediately afterwards.

    `source_rows` is the source file's row count, if the file was loaded.
    """

    source_file: str
    outcome: str
    raw_rows: int
    clean_rows: int
    problem: str | None = None
    source_rows: int | None = None


@dataclass(frozen=True)
class Options:
    """Options for an ingestion run.

    `keep_going` handles each file independently instead of stopping at the first failure.
    If `transform` is false, files are loaded into the raw table only and keep their existing clean
    rows until those are rebuilt. `batch_size` is the number of files per write, which bounds the
    work lost in a crash.
    """

    keep_going: bool = False
    transform: bool = True
    batch_size: int = 12


def ingest_months(
    warehouse: Warehouse,
    months: Sequence[str],
    data_dir: str,
    force: bool | Sequence[bool] = False,
    zones: DataFrame | str | None = None,
    options: Options = Options(),
) -> list[Result]:
    """Ingest the files for `months` (formatted yyyy-MM) using `ingest_files`.

    `force` reloads completed files; pass a single flag for all months or one flag per month.
    """
    force_flags = [force] * len(months) if isinstance(force, bool) else force
    month_flags = zip(months, force_flags, strict=True)
    requests = [
        IngestRequest(monthly_file_name(month), flag) for month, flag in month_flags
    ]
    return ingest_files(warehouse, requests, data_dir, zones, options)


def ingest_files(
    warehouse: Warehouse,
    requests: Iterable[IngestRequest],
    data_dir: str,
    zones: DataFrame | str | None = None,
    options: Options = Options(),
) -> list[Result]:
    """Run requests in order, after creating missing tables and storing `zones` if none are stored.

    A completed file is skipped unless forced, though its clean rows are still rebuilt. A file that
    is missing, lacks a column or cannot be written fails and keeps its existing rows. By default,
    later requests are then not attempted, and earlier ones remain committed.
    """
    return _IngestRun(warehouse, data_dir, zones, options).execute(requests)


def ingest_pending(
    warehouse: Warehouse,
    data_dir: str,
    zones: DataFrame | str | None = None,
    options: Options = Options(keep_going=True),
    files: Iterable[str] | None = None,
    reload_changed: bool = False,
) -> list[Result]:
    """Ingest the `files` (default: all in the folder) that are not completed, in name order.

    `reload_changed` also reloads completed files that have changed, e.g. by a late-arriving part.
    These files were not explicitly requested, so failures are always recorded in the registry.
    """
    run = _IngestRun(warehouse, data_dir, zones, options)
    files = run.folder.files() if files is None else sorted(files)
    changed = run.changed_since_loaded(files) if reload_changed else set()
    pending = [name for name in files if name in changed or not run.is_completed(name)]
    results = run.execute([IngestRequest(name, force=True) for name in pending])
    failed_files = (
        result.source_file for result in results if result.outcome == FAILED
    )
    if unregistered := [name for name in failed_files if name not in run.statuses]:
        warehouse.registry.mark_started(unregistered)
        warehouse.registry.mark_failed(unregistered)
    return results


def _batch_requests(
    requests: Iterable[IngestRequest], batch_size: int
) -> Iterator[list[IngestRequest]]:
    """Batch requests, starting a new batch when a file repeats so it sees the earlier result."""
    batch: dict[str, IngestRequest] = {}
    for request in requests:
        if len(batch) >= batch_size or request.source_file in batch:
            yield list(batch.values())
            batch = {}
        batch[request.source_file] = request
    if batch:
        yield list(batch.values())


class _IngestRun:
    """A single ingestion run. The driver handles only file names; rows stay on the executors."""

    def __init__(
        self,
        warehouse: Warehouse,
        data_dir: str,
        zones: DataFrame | str | None,
        options: Options,
    ) -> None:
        warehouse.create()
        if zones is not None:
            store_zones(warehouse, zones)
        self.warehouse = warehouse
        self.options = options
        self.folder = DataFolder(warehouse.spark, data_dir)
        self.statuses = warehouse.registry.statuses()
        self._stopped = False
        self._outcomes: dict[str, tuple[str, str | None]] = {}
        self._source_rows: dict[str, int] = {}

    def is_completed(self, source_file: str) -> bool:
        return self.statuses.get(source_file) == COMPLETED

    def changed_since_loaded(self, files: Iterable[str]) -> set[str]:
        """Return the files whose current signature differs from the stored one, if any.

        Adopted rows have no source signature, so their files are not treated as changed.
        """
        signatures = {
            name: part.derived_from
            for name, part in self.warehouse.raw.slices().items()
        }
        return {
            name
            for name in files
            if signatures.get(name) not in ("", self.folder.signature(name))
        }

    def execute(self, requests: Iterable[IngestRequest]) -> list[Result]:
        results = []
        for batch in _batch_requests(requests, self.options.batch_size):
            self._outcomes = {
                request.source_file: (NOT_TRIED, None) for request in batch
            }
            self._source_rows = {}
            if not self._stopped:
                self._process(batch)
            raw_counts = self.warehouse.raw.row_counts()
            clean_counts = self.warehouse.clean.row_counts()
            for name, (outcome, reason) in self._outcomes.items():
                counts = raw_counts.get(name, 0), clean_counts.get(name, 0)
                results.append(
                    Result(name, outcome, *counts, reason, self._source_rows.get(name))
                )
                log.info(
                    "%s: %s, with %d raw and %d clean rows", name, outcome, *counts
                )
        return results

    def _process(self, batch: Sequence[IngestRequest]) -> None:
        valid, invalid = [], []
        for delivery in self._validate(batch):
            (invalid if delivery.problem else valid).append(delivery)
            if invalid and not self.options.keep_going:
                break
        if valid:
            self._store(valid)
        for delivery in invalid:
            if not self._stopped:
                self._fail(delivery.source_file, delivery.problem)

    def _validate(self, batch: Sequence[IngestRequest]) -> list[Delivery]:
        """Return one `Delivery` per request. Skipped files have neither `rows` nor `problem`."""
        available = set(self.folder.files("*"))
        pending = (
            name for name, force in batch if force or not self.is_completed(name)
        )
        to_load = self.folder.inspect(name for name in pending if name in available)
        return [
            to_load.get(
                name,
                Delivery(name, problem=None if name in available else "is not there"),
            )
            for name, _ in batch
        ]

    def _store(self, deliveries: Sequence[Delivery]) -> None:
        registry = self.warehouse.registry
        to_load = [
            delivery.source_file for delivery in deliveries if delivery.rows is not None
        ]
        rollback_token = registry.mark_started(to_load) if to_load else None
        try:
            staged = self._stage(deliveries)
        except (*SPARK_ERRORS, ConstraintViolationError) as error:
            if not isinstance(error, ConstraintViolationError) and not is_data_error(
                error
            ):
                raise
            if rollback_token:
                registry.withdraw(rollback_token)
            self._isolate_failure(deliveries, error)
            return
        for table, staged_write in staged.items():
            table.publish(staged_write)
        if to_load:
            registry.mark_completed(staged[self.warehouse.raw].row_counts())
            self.statuses.update(dict.fromkeys(to_load, COMPLETED))
        for name in (delivery.source_file for delivery in deliveries):
            self._outcomes[name] = (LOADED if name in to_load else SKIPPED, None)

    def _stage(self, deliveries: Sequence[Delivery]) -> dict[SlicedTable, StagedWrite]:
        raw = self.warehouse.raw
        clean = self.warehouse.clean
        to_load = [delivery for delivery in deliveries if delivery.rows is not None]
        raw_df = raw.read(
            delivery.source_file for delivery in deliveries if delivery.rows is None
        )
        staged, raw_slices = {}, raw.slices()
        if to_load:
            staged[raw] = self._stage_raw(to_load)
            raw_df = raw_df.union(staged[raw].rows)
            raw_slices.update(staged[raw].slices)
        if self.options.transform:
            names = [delivery.source_file for delivery in deliveries]
            staged[clean] = clean.stage(clean_trips(raw_df), names).derived_from(
                get_slice_locations(raw_slices)
            )
        return staged

    def _stage_raw(self, deliveries: Sequence[Delivery]) -> StagedWrite:
        """Stage the raw rows and reconcile their counts against the source files."""
        spark = self.warehouse.spark
        signatures = {
            delivery.source_file: delivery.signature for delivery in deliveries
        }
        tasks = [
            lambda: self.warehouse.raw.stage(
                union_deliveries(spark, deliveries), signatures
            ),
            lambda: count_source_rows(spark, deliveries),
        ]
        staged, source_counts = run_concurrently(spark, lambda task: task(), tasks)
        if staged.row_counts() != source_counts:
            raise ConstraintViolationError(
                f"{staged.row_counts()} rows were written instead of {source_counts}"
            )
        self._source_rows.update(source_counts)
        return staged.derived_from(signatures)

    def _isolate_failure(
        self, deliveries: Sequence[Delivery], error: Exception
    ) -> None:
        """Retry a failed batch one file at a time so that only bad files are marked failed."""
        if len(deliveries) == 1:
            self._fail(
                deliveries[0].source_file, f"cannot be stored: {describe_error(error)}"
            )
            return
        for delivery in deliveries:
            if not self._stopped:
                self._store([delivery])

    def _fail(self, source_file: str, reason: str) -> None:
        log.error("%s failed: it %s", source_file, reason)
        if source_file in self.statuses:
            self.warehouse.registry.mark_failed([source_file])
            self.statuses[source_file] = FAILED
        self._outcomes[source_file] = (FAILED, reason)
        self._stopped = not self.options.keep_going
