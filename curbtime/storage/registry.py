"""The load registry: one row per source file with the status of its latest load."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from curbtime.operators.loads import apply_events, get_invalid_events
from curbtime.schemas import (
    COMPLETED,
    FAILED,
    IN_PROGRESS,
    LOAD_EVENTS,
    REGISTRY,
    STATUSES,
)
from curbtime.storage.folders import Folder, literal_path, unique_name
from curbtime.storage.tables import SnapshotTable, write_new_table

log = logging.getLogger(__name__)

_MESSAGE_SUFFIX = ".json"
_TOMBSTONE_SUFFIX = ".withdrawn"

# Every read opens all message files, so compact them once about this many have accumulated.
MAX_MESSAGES = 64


class Registry:
    """A Parquet snapshot plus a log of the load status messages written since that snapshot.

    Appending a message writes one small file and runs no Spark job. Messages are merged on read.
    They are compacted into a new snapshot by `merge`, or once about `max_messages` accumulate.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_messages: int = MAX_MESSAGES
    ) -> None:
        self.spark = spark
        self._max_messages = max_messages
        self._snapshot = SnapshotTable(spark, path, REGISTRY)

    def create(self) -> None:
        self._snapshot.create()

    def read(self) -> DataFrame:
        message_dir = self._inbox()
        names = set(message_dir.names())
        message_paths = [
            literal_path(message_dir.child(name))
            for name in sorted(names)
            if name.endswith(_MESSAGE_SUFFIX) and name + _TOMBSTONE_SUFFIX not in names
        ]
        if not message_paths:
            return self._snapshot.read()
        events_df = self.spark.read.schema(LOAD_EVENTS.ddl).json(
            message_paths, mode="FAILFAST"
        )
        return apply_events(self._snapshot.read(), events_df)

    def statuses(self) -> dict[str, str]:
        """Return the load status of each registered file, with one entry per monthly file."""
        return dict(self.read().select("source_file", "status").collect())

    def replace(self, df: DataFrame) -> None:
        """Replace the entire registry with `df`, e.g. when migrating from another system.

        Invalid statuses are logged and preserved. Their files are treated as not completed.
        """
        self._snapshot.replace(df)
        for source_file, status in sorted(self.statuses().items()):
            if status not in STATUSES:
                log.warning(
                    "%s has the status %r, which is not allowed", source_file, status
                )

    def merge(self, events_df: DataFrame) -> DataFrame:
        """Upsert status events into the registry. Rejected events are stored and returned."""
        rejected_path = f"{self._snapshot.path}/refused/{unique_name()}"
        rejected_df = write_new_table(get_invalid_events(events_df), rejected_path)
        self.replace(apply_events(self.read(), events_df))
        if count := rejected_df.count():
            log.warning("Refused %d status messages whose status is not allowed", count)
        return rejected_df

    def mark_started(self, files: Iterable[str]) -> str:
        """Mark files `in_progress` and return the message file name to pass to `withdraw`."""
        return self._post(IN_PROGRESS, dict.fromkeys(files))

    def mark_completed(self, row_counts: Mapping[str, int]) -> None:
        """Mark files `completed`. Earlier `mark_started` calls can no longer be rolled back."""
        self._post(COMPLETED, row_counts)
        if len(self._inbox().names()) >= self._max_messages:
            self.replace(self.read())

    def mark_failed(self, files: Iterable[str]) -> None:
        self._post(FAILED, dict.fromkeys(files))

    def withdraw(self, message_name: str) -> None:
        """Roll back `mark_started` for an uncommitted load, restoring the files' previous rows."""
        self._inbox().add_text(message_name + _TOMBSTONE_SUFFIX, "")

    def _inbox(self) -> Folder:
        version = max(self._snapshot.version(), 1)
        return Folder(self.spark, f"{self._snapshot.path}/messages/{version:010d}")

    def _post(self, status: str, row_counts: Mapping[str, int | None]) -> str:
        self.create()
        message_dir = self._inbox()
        event = {
            "event_id": len(message_dir.names()) + 1,
            "status": status,
            "event_at": datetime.now(UTC).isoformat(),
        }
        lines = (
            json.dumps({**event, "source_file": source_file, "row_count": count}) + "\n"
            for source_file, count in row_counts.items()
        )
        message_name = f"{event['event_id']:010d}{_MESSAGE_SUFFIX}"
        message_dir.add_text(message_name, "".join(lines))
        return message_name
