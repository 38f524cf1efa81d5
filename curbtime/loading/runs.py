"""On-demand ingestion runs, each returning a DataFrame of per-file outcomes."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import DataFrame

from curbtime.loading.ingest import (
    Options,
    IngestRequest,
    Result,
    ingest_files,
    ingest_months,
)
from curbtime.schemas import LOAD_REQUESTS
from curbtime.session import create_local_df
from curbtime.sources.trip_files import DataFolder
from curbtime.storage.warehouse import Warehouse

UNTOUCHED = "untouched"

_REQUEST_RESULT_SCHEMA = """request_id bigint, run_id bigint, source_file string, outcome string,
                      raw_rows bigint, clean_rows bigint"""


def _outcomes(warehouse: Warehouse, results: Iterable[Result]) -> DataFrame:
    rows = [(result.source_file, result.outcome) for result in results]
    return create_local_df(warehouse.spark, rows, "source_file string, outcome string")


def run_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    data_dir: str,
    zones: DataFrame | str | None = None,
) -> DataFrame:
    """Process a queue of monthly load requests ordered by `run_id`, then `request_id`.

    Each run stops at its first failure, and the next run starts from the resulting stored state.
    Returns each request's outcome and its file's row counts immediately afterwards.
    """
    queue = (
        requests.select(*LOAD_REQUESTS.names).orderBy("run_id", "request_id").collect()
    )
    rows = []
    for run_id, request_group in groupby(queue, key=lambda request: request.run_id):
        request_ids, _, months, force_flags = zip(*request_group)
        results = ingest_months(warehouse, months, data_dir, force_flags, zones)
        for request_id, (source_file, outcome, raw_count, clean_count, *_) in zip(
            request_ids, results
        ):
            rows.append(
                (request_id, run_id, source_file, outcome, raw_count, clean_count)
            )
    return create_local_df(warehouse.spark, rows, _REQUEST_RESULT_SCHEMA)


def load_and_reconcile(
    warehouse: Warehouse, data_dir: str, files: Iterable[str]
) -> DataFrame:
    """Ingest `files` and return each file's outcome with a recount of its stored rows."""
    results = ingest_files(warehouse, map(IngestRequest, files), data_dir)
    return _outcomes(warehouse, results).join(warehouse.inventory(), "source_file")


def force_reload(
    warehouse: Warehouse, data_dir: str, files: Iterable[str] | None = None
) -> DataFrame:
    """Reload `files` (default: all in the folder) regardless of status, continuing on failure.

    Returns every known file's outcome, raw and clean row counts before and after, and total
    minutes. These come from the manifests, so no other file's rows are read.
    """
    totals_before = warehouse.file_totals().selectExpr(
        "source_file", "raw_rows AS raw_before", "clean_rows AS clean_before"
    )
    file_names = (
        DataFolder(warehouse.spark, data_dir).files() if files is None else files
    )
    requests = [IngestRequest(name, force=True) for name in dict.fromkeys(file_names)]
    results = ingest_files(
        warehouse, requests, data_dir, options=Options(keep_going=True)
    )
    totals_after = warehouse.file_totals().selectExpr(
        "source_file",
        "raw_rows AS raw_after",
        "clean_rows AS clean_after",
        "clean_minutes AS minutes_after",
    )
    return (
        _outcomes(warehouse, results)
        .join(warehouse.registry.read().select("source_file"), "source_file", "full")
        .join(totals_before, "source_file", "full")
        .join(totals_after, "source_file", "full")
        .fillna({"outcome": UNTOUCHED})
        .fillna(0)
    )
