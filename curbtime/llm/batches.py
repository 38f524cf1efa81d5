"""Helpers for running Arrow functions in Spark tasks on size-limited slices to bound memory use."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbtime.llm.arrays import run_start_mask, sizes_to_offsets

Columns = Sequence[pa.Array | np.ndarray | list]

# NumPy's intermediate arrays are many times larger than the text, and fastest when they fit in cache.
SLICE_BYTES = 1 << 18


def _row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(batch.num_rows, 8 * batch.num_columns)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            lengths = column.value_lengths().fill_null(0).to_numpy().astype(np.int64)
            sizes += lengths * column.nbytes // max(lengths.sum(), 1)
        elif pa.types.is_string(column.type) or pa.types.is_binary(column.type):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return sizes


def slice_bounds(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split consecutive items into ranges that exceed `target_size` by less than their last item."""
    starts = np.flatnonzero(run_start_mask(sizes_to_offsets(sizes)[:-1] // target_size))
    return pairwise([*starts.tolist(), len(sizes)])


def _enable_memory_reuse() -> None:
    """Make the allocator reuse memory between slices to avoid repeated page faults.

    glibc retains freed memory up to twice the size of the largest block freed so far, counting
    only blocks under 32 MB. The block allocated here is never touched, so it costs nothing.
    """
    np.empty(31 << 20, np.uint8)


def _release_freed_memory() -> None:
    """Return unused memory held by Arrow and the C allocator to the operating system.

    Spark keeps Python workers alive between tasks. Any memory a worker retains counts against
    the executor in all later stages, even those that run no Python.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(ctypes.c_size_t(0))


def slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about `slice_bytes`."""
    _enable_memory_reuse()
    for batch in batches:
        for start, stop in slice_bounds(_row_bytes(batch), slice_bytes):
            yield batch.slice(start, stop - start)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Combine batches so that each one, except the last, has at least `min_rows` rows."""
    pending, row_count = [], 0
    for batch in batches:
        pending.append(batch)
        row_count += batch.num_rows
        if row_count >= min_rows:
            yield pa.concat_batches(pending)
            pending, row_count = [], 0
    if row_count:
        yield pa.concat_batches(pending)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that no group is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if pending and pending[-1][key][-1] != batch[key][-1]:
            group_end = np.searchsorted(
                batch[key].to_numpy(), pending[-1][key][-1].as_py(), "right"
            )
            yield pa.concat_batches([*pending, batch.slice(0, group_end)])
            pending, batch = [], batch.slice(group_end)
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each partition's slices. It must yield columns in `schema` order."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(slices(batches, slice_bytes)):
            if len(columns[0]):
                yield pa.record_batch(list(columns), schema=output_schema)

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like `map_partitions`, but apply a stateless function to one slice at a time."""
    return map_partitions(df, lambda batches: map(func, batches), schema, slice_bytes)


def map_column(
    column: Column,
    func: Callable[[Iterator[pa.Array]], Iterable[pa.Array]],
    data_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to each partition's slices of `column`. It must produce one value per row.

    Chained calls run in a single Python worker, whereas each `map_partitions` call needs its own
    worker. Working memory is released at the end of the partition.
    """

    def process_partition(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"value": chunk}) for chunk in chunks)
        yield from func(batch["value"] for batch in slices(batches, slice_bytes))
        _release_freed_memory()

    return F.arrow_udf(process_partition, data_type)(column)


def text_predicate(
    text: Column,
    predicate: Callable[[pa.Array], np.ndarray],
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Wrap a vectorized text predicate as a boolean column, to filter rows without a shuffle."""
    return map_column(
        text,
        lambda chunks: map(pa.array, map(predicate, chunks)),
        "boolean",
        slice_bytes,
    )
