"""Backfill a streaming job from a stored table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from curbtime.schemas import TableSpec
from curbtime.storage.folders import Folder, literal_path, unique_name

MAX_BATCH_BYTES = 64 << 30

# Maximum rows per output file when a table has to be split into batches.
_ROWS_PER_FILE = 250_000

_SPLIT_MARKER = "split.txt"


def _ensure_split_copy(df: DataFrame, workspace: Folder, num_batches: int) -> str:
    """Return the path to a copy of `df` with enough files for `num_batches`, reused on restart."""
    if not workspace.has(_SPLIT_MARKER):
        rows_per_batch = max(1, math.ceil(df.count() / num_batches))
        rows_per_file = math.ceil(
            rows_per_batch / math.ceil(rows_per_batch / _ROWS_PER_FILE)
        )
        name = f"split-{unique_name()}"
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            workspace.child(name)
        )
        workspace.add_text(_SPLIT_MARKER, name)
    return workspace.child(workspace.read_text(_SPLIT_MARKER))


def replay_as_stream(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    columns: Sequence[str],
    workspace: str,
    num_batches: int = 3,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream `columns` of a Parquet table in roughly `num_batches` or more micro-batches.

    No batch exceeds `max_batch_bytes` unless a single file does. The file source cannot split a
    file across batches, so a table with fewer than `num_batches` files is first rewritten as
    smaller files in the job's `workspace`. Other tables are read in place.
    """
    schema = TableSpec({name: spec.columns[name] for name in columns}).ddl
    source_df = spark.read.schema(schema).parquet(literal_path(path))
    if len(source_df.inputFiles()) < num_batches:
        path = _ensure_split_copy(source_df, Folder(spark, workspace), num_batches)
    files_df = spark.read.format("binaryFile").load(literal_path(path))
    num_files, max_file_bytes = files_df.selectExpr(
        "count(*)", "coalesce(max(length), 1)"
    ).first()
    files_per_batch = max(
        min(math.ceil(num_files / num_batches), max_batch_bytes // max_file_bytes), 1
    )
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(literal_path(path))
