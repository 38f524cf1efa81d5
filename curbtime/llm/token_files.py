"""Store a corpus as a single stream of token ids in binary shards that support random access.

A folder contains `*.dac` shards and a Parquet table, `manifest`, that lists them in order. A shard
consists of little-endian 64-bit words: the magic number `CURBDAC1`, the document count, document
ids, document offsets (including the end offset), and the token ids as directly addressable codes.

Tasks write shards through Arrow file systems using names unique to each attempt, and the manifest
is committed last. At worst, a failed task leaves an orphan file that is not in the manifest.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain, pairwise
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbtime.llm import addressable_codes, arrays
from curbtime.llm.addressable_codes import WORD_DTYPE, AddressableCodeReader
from curbtime.llm.batches import Columns, map_partitions, slice_bounds
from curbtime.llm.documents import select_id_and_text, deduplicate_by_id
from curbtime.llm.tokenizing import TextEncoder, WordEncoder
from curbtime.storage.folders import Folder, literal_path

SHARD_TOKENS = 1 << 22
TASK_TEXT_BYTES = 192 << 20

_MAGIC = b"CURBDAC1"
_MANIFEST = "manifest"
_SHARD_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
)
_MAX_GAP_WORDS = 512
_TOKENS_PER_READ = 1 << 15
_SLICE_BYTES = 2 << 20


def _resolve_path(folder: str, name: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a file under a Hadoop-qualified folder URI."""
    return FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", f"{folder}/{name}"), safe=":/@")
    )


class ShardReader:
    """Reader for the `tokens` and document index of an open shard."""

    def __init__(self, file: pa.NativeFile) -> None:
        if file.read_at(len(_MAGIC), 0) != _MAGIC:
            raise ValueError("The file is not a token shard")
        self._file = file
        self._doc_count = int(self._read(1, 1)[0])
        self.tokens = AddressableCodeReader(self._fetch, 3 + 2 * self._doc_count)

    def _read(self, start: int, count: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(8 * count, 8 * start), WORD_DTYPE, count
        )

    def _fetch(self, indexes: np.ndarray) -> np.ndarray:
        """Read the 64-bit words at `indexes`, coalescing nearby indexes into range reads."""
        if len(indexes) and indexes[-1] - indexes[0] < len(indexes):
            return self._read(indexes[0], indexes[-1] - indexes[0] + 1).take(
                indexes - indexes[0]
            )
        runs = np.split(indexes, np.flatnonzero(np.diff(indexes) > _MAX_GAP_WORDS) + 1)
        chunks = [
            self._read(run[0], run[-1] - run[0] + 1)[run - run[0]]
            for run in runs
            if len(run)
        ]
        return np.concatenate([np.empty(0, WORD_DTYPE), *chunks])

    def documents(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the document ids and their offsets into `tokens`."""
        index = self._read(2, 2 * self._doc_count + 1).view(np.int64)
        return index[: self._doc_count], index[self._doc_count :]


@contextmanager
def open_shard(folder: str, name: str) -> Iterator[ShardReader]:
    """Open a shard without Spark, e.g. from a training loop. `folder` must be a URI."""
    fs, path = _resolve_path(folder, name)
    with fs.open_input_file(path) as file:
        yield ShardReader(file)


def _write_shard(
    folder: str, doc_id_chunks: list[pa.Array], token_chunks: list[pa.Array]
) -> Columns:
    doc_ids = pa.concat_arrays(doc_id_chunks).to_numpy()
    tokens, offsets = arrays.flatten_lists(pa.concat_arrays(token_chunks))
    name = f"tokens-{doc_ids[0]:019d}-{uuid.uuid4().hex}.dac"
    fs, path = _resolve_path(folder, name)
    fs.create_dir(path.rpartition("/")[0])
    with fs.open_output_stream(path) as file:
        file.write(_MAGIC)
        file.write(
            np.concatenate([[len(doc_ids)], doc_ids, offsets]).astype("<i8").tobytes()
        )
        file.write(addressable_codes.encode(tokens).tobytes())
    return [name], doc_ids[:1], doc_ids[-1:], [len(doc_ids)], [len(tokens)]


def _append_end_token(token_lists: pa.Array, end_id: int) -> pa.Array:
    ids, offsets = arrays.flatten_lists(token_lists)
    return arrays.list_array(
        np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
    )


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each text in full, append `end_id`, and write the ids in ascending `doc_id` order.

    `tokenizer_path` points to a `tokenizers` JSON file, which is only needed on the driver. Set
    `by_word` if the tokenizer splits on whitespace and discards it: each distinct word is then
    tokenized once per task, which is several times faster.

    Null or empty text produces only `end_id`. Rows are deduplicated by id. Rows with a null id
    cannot be ordered and are dropped. Fails if the folder already contains a manifest.
    """
    spark = docs.sparkSession
    output_uri = Folder(spark, folder).qualified_path()
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder, doc_ids, token_ids = (
            (WordEncoder if by_word else TextEncoder)(tokenizer_json),
            [],
            [],
        )
        for batch in batches:
            doc_ids.append(pa.array(batch["doc_id"].to_numpy().copy()))
            token_ids.append(_append_end_token(encoder.encode(batch["text"]), end_id))
            if sum(len(chunk.values) for chunk in token_ids) >= shard_tokens:
                yield _write_shard(output_uri, doc_ids, token_ids)
                doc_ids, token_ids = [], []
        if token_ids:
            yield _write_shard(output_uri, doc_ids, token_ids)

    texts = select_id_and_text(
        deduplicate_by_id(docs.select("doc_id", "text"))
    ).dropna()
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    min_partitions = min(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / _SLICE_BYTES)
    )
    num_partitions = max(math.ceil(total_bytes / TASK_TEXT_BYTES), min_partitions)
    sorted_texts = texts.repartitionByRange(
        num_partitions, "doc_id"
    ).sortWithinPartitions("doc_id")
    shards = map_partitions(
        sorted_texts, write_partition, _SHARD_SCHEMA, min(_SLICE_BYTES, shard_tokens)
    )
    # The unpartitioned window is small: one row per shard, each millions of tokens by default.
    start = F.sum("n_tokens").over(Window.orderBy("first_doc_id")) - F.col("n_tokens")
    shards.withColumn("start", start).write.parquet(f"{output_uri}/{_MANIFEST}")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each shard's `file`, doc id range, `n_docs`, `n_tokens` and stream offset `start`."""
    return spark.read.parquet(literal_path(Folder(spark, folder).child(_MANIFEST)))


def read_documents(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's `doc_id`, stream offset `start`, `n_tokens` and token `ids`.

    The ids include the end token. With `as_bytes`, they are packed as little-endian unsigned
    32-bit integers instead of being returned as an array.
    """
    input_uri = Folder(spark, folder).qualified_path()

    def read_shard(name: str, shard_start: int) -> Iterator[Columns]:
        with open_shard(input_uri, name) as shard:
            doc_ids, offsets = shard.documents()
            for start, stop in slice_bounds(np.diff(offsets), _TOKENS_PER_READ):
                bounds = offsets[start : stop + 1]
                ids = shard.tokens.take(np.arange(bounds[0], bounds[-1])).astype("<i4")
                if as_bytes:
                    ids_by_doc = arrays.binary_array(
                        ids.view(np.uint8), 4 * (bounds - bounds[0])
                    )
                else:
                    ids_by_doc = arrays.list_array(ids, bounds - bounds[0])
                yield doc_ids[start:stop], shard_start + bounds[:-1], np.diff(
                    bounds
                ), ids_by_doc

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from read_shard(shard["file"], shard["start"])

    manifest = read_manifest(spark, folder).select("file", "start")
    shards = manifest.repartition(
        max(manifest.count() // 4, spark.sparkContext.defaultParallelism)
    )
    ids_type = "binary" if as_bytes else "array<int>"
    return map_partitions(
        shards,
        read_partition,
        f"doc_id long, start long, n_tokens long, ids {ids_type}",
    )


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Look up the `token_id` at each stream `position`, dropping null or out-of-range positions."""
    spark = positions.sparkSession
    input_uri = Folder(spark, folder).qualified_path()
    position = F.col("position")

    def lookup_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            requested = batch["position"].to_numpy()
            shard_starts = batch["start"].to_numpy()
            for start, stop in pairwise(
                [
                    *np.flatnonzero(arrays.run_start_mask(shard_starts)),
                    len(shard_starts),
                ]
            ):
                with open_shard(input_uri, batch["file"][start].as_py()) as shard:
                    yield requested[start:stop], shard.tokens.take(
                        requested[start:stop] - shard_starts[start]
                    )

    bins_expr = (
        f"sequence(start DIV {SHARD_TOKENS}, (start + n_tokens) DIV {SHARD_TOKENS})"
    )
    shards = read_manifest(spark, folder).withColumn(
        "stretch", F.explode(F.expr(bins_expr))
    )
    positions_with_shard = (
        positions.select(position.cast("long"))
        .join(shards, F.expr(f"position DIV {SHARD_TOKENS} = stretch"))
        .filter("position >= start AND position < start + n_tokens")
        .select("position", "file", "start")
        .sortWithinPartitions("position")
    )
    return map_partitions(
        positions_with_shard, lookup_partition, "position long, token_id int"
    )
