"""Run streaming jobs, either once over the available data or continuously."""

from __future__ import annotations

import json
import logging
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from curbtime.session import default_settings, is_local, create_local_df
from curbtime.storage.folders import Folder, literal_path, unique_name

log = logging.getLogger(__name__)

_BATCH_METRICS_SCHEMA = (
    "batch_id bigint, started_at string, millis bigint, counts map<string, bigint>"
)
_RECORDING_TIMEOUT_SECONDS = 60
_MIN_CLUSTER_PARTITIONS = 200


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the number of state partitions, which cannot change after a stream's first batch.

    Uses the core count, with a minimum on clusters since executors may still be starting.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local(spark) else max(cores, _MIN_CLUSTER_PARTITIONS)


class _BatchProgressListener(StreamingQueryListener):
    """Logs each completed batch of one query and writes its metrics to a JSON file."""

    def __init__(self, spark: SparkSession, folder: Folder) -> None:
        self.query_name = f"curbtime-{unique_name()}"
        self.finished = threading.Event()
        self._streams = spark.streams
        self._folder = folder
        self._run = None

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self.query_name:
            self._run = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.name != self.query_name or "addBatch" not in progress.durationMs:
            return
        counts = {
            k: n
            for row in progress.observedMetrics.values()
            for k, n in row.asDict().items()
        }
        log.info(
            "Batch %d took %d ms %s",
            progress.batchId,
            progress.batchDuration,
            counts or "",
        )
        metrics = {
            "batch_id": progress.batchId,
            "started_at": progress.timestamp,
            "millis": progress.batchDuration,
            "counts": counts,
        }
        with suppress(FileExistsError):
            self._folder.add_text(f"{progress.batchId:010d}.json", json.dumps(metrics))

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self._run:
            self._streams.removeListener(self)
            self.finished.set()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job whose checkpoint and tables are stored under `path`.

    A job restarted on the same path resumes from its checkpoint. Every sink either commits a batch
    exactly once or is idempotent on replay. `read` returns the stored result as of the last
    completed batch, and `prepare` runs before every start.
    """

    spark: SparkSession
    path: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    prepare: Callable[[], None] = lambda: None

    def _records(self) -> Folder:
        return Folder(self.spark, f"{self.path}/batches")

    def _start(self, **trigger: Any) -> tuple[StreamingQuery, _BatchProgressListener]:
        self.prepare()
        listener = _BatchProgressListener(self.spark, self._records())
        self.spark.streams.addListener(listener)
        settings = {
            "spark.sql.shuffle.partitions": str(get_state_partition_count(self.spark))
        }
        with default_settings(self.spark, settings):
            writer = self.writer.option("checkpointLocation", f"{self.path}/checkpoint")
            return (
                writer.queryName(listener.query_name).trigger(**trigger).start(),
                listener,
            )

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start in the background with a trigger such as `processingTime="1 minute"`."""
        return self._start(**trigger)[0]

    def catch_up(self) -> DataFrame:
        """Process all available data, then stop and return the result."""
        query, listener = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
            listener.finished.wait(_RECORDING_TIMEOUT_SECONDS)
        return self.read()

    def batches(self) -> DataFrame:
        """Return each completed batch's ID, start, duration and observed `counts`, across runs."""
        if not self._records().names():
            return create_local_df(self.spark, [], _BATCH_METRICS_SCHEMA)
        return self.spark.read.schema(_BATCH_METRICS_SCHEMA).json(
            literal_path(self._records().path)
        )


@contextmanager
def computed_once(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch that a sink reads several times, so that its state is updated only once."""
    try:
        batch.persist().count()
        yield batch
    finally:
        batch.unpersist()


def parquet_append_job(df: DataFrame, path: str) -> StreamJob:
    """Build a job that appends a stream to Parquet exactly once, using the file sink's log."""
    spark = df.sparkSession
    table_path = f"{path}/table"
    writer = df.writeStream.format("parquet").option("path", table_path)
    return StreamJob(
        spark,
        path,
        writer,
        lambda: spark.read.schema(df.schema).parquet(literal_path(table_path)),
    )
