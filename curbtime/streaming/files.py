"""Streaming ingestion of monthly files as they arrive in the data folder."""

from __future__ import annotations

from collections.abc import Iterable

from curbtime.loading.ingest import ingest_pending
from curbtime.operators.duplicates import list_source_files
from curbtime.sources.trip_files import ALL_TRIP_FILES, DataFolder
from curbtime.storage.folders import Folder, literal_path
from curbtime.storage.warehouse import Warehouse
from curbtime.streaming.job import StreamJob

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length bigint, content binary"
)


def file_ingest_job(
    warehouse: Warehouse,
    data_dir: str,
    files_per_batch: int = 1000,
    pattern: str = ALL_TRIP_FILES,
) -> StreamJob:
    """Build a job that ingests each new file in a folder once. Its result is the registry.

    The stream contains only paths, since each file has its own schema. Each batch passes the file
    names to the loader, which skips completed files and overwrites the rows of the others, so
    replays are idempotent. An invalid file is marked as failed and does not stop the stream. A
    shutdown or outage does not count as a file failure: it ends the stream with the batch
    uncommitted.

    Spark emits each path only once, so the job also rechecks the registered files on startup and
    after every batch. It retries incomplete files and reloads those that have changed since they
    were loaded, for example because of a correction or a late part file.
    """
    spark = warehouse.spark
    root = Folder(spark, data_dir).qualified_path()
    new_files_df = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_LISTING_SCHEMA)
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge="36500d",
        )
        .load(literal_path(root))
        .selectExpr(
            f"substring_index(substr(path, {len(root) + 2}), '/', 1) AS source_file"
        )
    )
    folder = DataFolder(spark, data_dir)
    attempted_signatures = {}

    def ingest(new_files: Iterable[str] = ()) -> None:
        known_files = warehouse.registry.statuses().keys() | set(new_files)
        signatures = {
            name: folder.signature(name)
            for name in folder.files(pattern)
            if name in known_files
        }
        if pending_files := [
            name
            for name, sig in signatures.items()
            if attempted_signatures.get(name) != sig
        ]:
            ingest_pending(
                warehouse, data_dir, files=pending_files, reload_changed=True
            )
        attempted_signatures.update(signatures)

    writer = new_files_df.writeStream.foreachBatch(
        lambda batch, _: ingest(list_source_files(batch))
    )
    path = f"{warehouse.root}/raw/arrivals"
    return StreamJob(spark, path, writer, warehouse.registry.read, prepare=ingest)
