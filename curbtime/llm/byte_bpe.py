"""Byte-level BPE in SQL: each Spark partition runs recursive queries in an in-process DuckDB.

A word starts as one row per byte. Each iteration joins the rows to the merge table and merges the
leftmost lowest-rank pair in every word, until no mergeable pairs remain. Decoding joins token ids
to the vocabulary and aggregates the bytes in order. The ids match those produced by tiktoken.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass
from itertools import accumulate
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.llm import arrays
from curbtime.llm.batches import map_column, slice_bounds
from curbtime.llm.documents import doc_id, sanitized_text
from curbtime.llm.word_cache import WordCache
from curbtime.llm.word_split import SPLIT_PATTERN, make_splitter

# Each row stores the next token, so finding pairs needs no window function. A merge drops the pair's
# left row, replaces its right row with the new token, and updates `next_token` on the preceding row.
_BPE_MERGE_SQL = """
WITH RECURSIVE state AS (
    SELECT word, start, start + 1 AS stop, token, next_token, false AS done FROM byte_rows
    UNION ALL (
        WITH least_pairs AS (
            SELECT word, min((rank::BIGINT << 32) + (start << 16) + stop) AS pair
            FROM state JOIN merges USING (token, next_token)
            WHERE NOT done
            GROUP BY word
        ), contractions AS (
            SELECT word, (pair >> 32)::INT AS rank,
                   (pair >> 16 & 65535)::INT AS pair_start, (pair & 65535)::INT AS seam
            FROM least_pairs
        )
        SELECT word, if(start = seam, pair_start, start), stop, if(start = seam, rank, token),
               if(stop = pair_start, rank, next_token), rank IS NULL
        FROM state LEFT JOIN contractions USING (word)
        WHERE NOT done AND start IS DISTINCT FROM pair_start
    )
)
SELECT word, token FROM state WHERE done ORDER BY word, start
"""

_DECODE_SQL = """
SELECT text, list(bytes ORDER BY position) AS parts
FROM token_rows JOIN vocabulary USING (token)
GROUP BY text
ORDER BY text
"""

_WINDOW_BYTES = 192
_OVERLAP_BYTES = 48
_ROWS_PER_QUERY = 1 << 18
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: the (`token`, `bytes`) table, the merge table and the split pattern."""

    tokens: pa.Table
    merges: pa.Table
    byte_tokens: np.ndarray
    pattern: str

    @classmethod
    def of(cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Build a vocabulary from a mapping of token bytes to ranks.

        Two tokens can merge if their concatenation is a token. Its id is the rank of the merge.
        """
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        columns = np.array(merges, np.int32).reshape(-1, 3).T
        return cls(
            pa.table(
                {"token": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
            ),
            pa.table(list(columns), names=["token", "next_token", "rank"]),
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            pattern,
        )

    @classmethod
    def read(cls, rank_file: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a `.tiktoken` file. It only needs to exist on the driver."""
        lines = (
            line.split() for line in Path(rank_file).read_bytes().splitlines() if line
        )
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


class _BpeCodec:
    """A per-task encoder and decoder that keeps the vocabulary and merge table in DuckDB."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._database = duckdb.connect(config={"threads": 1})
        self._database.from_arrow(vocabulary.tokens).create("vocabulary")
        self._database.from_arrow(vocabulary.merges).create("merges")
        ids = vocabulary.tokens["token"].to_numpy()
        self._token_sizes = np.zeros(ids.max() + 1, np.int64)
        self._token_sizes[ids] = pc.binary_length(vocabulary.tokens["bytes"]).to_numpy()

    def close(self) -> None:
        self._database.close()

    def _merge(self, words: pa.Array) -> pa.Array:
        """Apply BPE merges to non-empty byte strings and return the token ids of each."""
        sizes = pc.binary_length(words).to_numpy()
        chunks = [pa.array([], pa.list_(pa.int32()))]
        for start, stop in slice_bounds(sizes, _ROWS_PER_QUERY):
            data, offsets = arrays.flatten_bytes(words[start:stop])
            tokens = self._vocabulary.byte_tokens[data]
            next_tokens = np.roll(tokens, -1)
            next_tokens[offsets[1:] - 1] = -1
            columns = {
                "word": arrays.sizes_to_segment_ids(sizes[start:stop]).astype(np.int32),
                "start": arrays.concat_ranges(0, sizes[start:stop]).astype(np.int32),
                "token": tokens,
                "next_token": next_tokens,
            }
            self._database.register("byte_rows", pa.table(columns))
            merged = self._database.sql(_BPE_MERGE_SQL).fetchnumpy()
            token_offsets = arrays.sizes_to_offsets(np.bincount(merged["word"]))
            chunks.append(arrays.list_array(merged["token"], token_offsets))
        return pa.concat_arrays(chunks)

    def _merge_in_windows(self, words: list[bytes]) -> pa.Array:
        """Encode long words in overlapping windows to avoid one iteration per byte of the word."""
        stride = _WINDOW_BYTES - _OVERLAP_BYTES
        windows = list(
            {w[i : i + _WINDOW_BYTES] for w in words for i in range(0, len(w), stride)}
        )
        cache = dict(
            zip(windows, self._merge(pa.array(windows, pa.binary())).to_pylist())
        )
        return pa.array(
            [self._stitch(word, cache) for word in words], pa.list_(pa.int32())
        )

    def _stitch(self, word: bytes, cache: dict[bytes, list[int]]) -> list[int]:
        """Splice the encodings of overlapping windows at a token they share at the same offset.

        A token sequence is the encoding of its bytes if and only if every adjacent pair is, so
        the result is exact. A window with no shared token is re-encoded from an earlier token
        boundary.
        """
        stitched: list[tuple[int, int]] = []
        for offset in range(
            0, len(word) - _OVERLAP_BYTES, _WINDOW_BYTES - _OVERLAP_BYTES
        ):
            start, lookback = offset, 2
            while True:
                window = word[start : offset + _WINDOW_BYTES]
                if window not in cache:
                    cache[window] = self._merge(pa.array([window]))[0].as_py()
                ids = cache[window]
                new_tokens = list(
                    zip(accumulate(self._token_sizes[ids].tolist(), initial=start), ids)
                )
                tail = max(len(stitched) - len(window), 0)
                index_by_token = {
                    token: index for index, token in enumerate(stitched[tail:], tail)
                }
                shared_index = next(
                    (
                        i
                        for i, token in enumerate(new_tokens)
                        if token in index_by_token
                    ),
                    None,
                )
                if start == 0:
                    stitched = new_tokens
                    break
                if shared_index is not None:
                    stitched[index_by_token[new_tokens[shared_index]] :] = new_tokens[
                        shared_index:
                    ]
                    break
                start = stitched[max(len(stitched) - lookback, 0)][0]
                lookback = 2 * lookback
        return [token for _, token in stitched]

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word. A word in the vocabulary is encoded as one token."""
        words = words.cast(pa.binary())
        tokens = self._vocabulary.tokens
        vocab_indices = pc.index_in(words, tokens["bytes"]).fill_null(-1).to_numpy()
        is_long = pc.binary_length(words).to_numpy() > _WINDOW_BYTES
        masks = (
            vocab_indices >= 0,
            (vocab_indices < 0) & ~is_long,
            (vocab_indices < 0) & is_long,
        )
        in_vocab, short, long = map(np.flatnonzero, masks)
        ids = [
            arrays.list_array(
                tokens["token"].to_numpy()[vocab_indices[in_vocab]],
                np.arange(len(in_vocab) + 1),
            ),
            self._merge(words.take(short)),
            self._merge_in_windows(words.take(long).to_pylist()),
        ]
        return pa.concat_arrays(ids).take(
            np.argsort(np.concatenate([in_vocab, short, long]))
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, or to null if any id is null or out of vocabulary."""
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        columns = {
            "text": arrays.sizes_to_segment_ids(sizes).astype(np.int32),
            "position": np.arange(sizes.sum(), dtype=np.int32),
            "token": ids.flatten(),
        }
        self._database.register("token_rows", pa.table(columns))
        joined = self._database.sql(_DECODE_SQL).to_arrow_table()
        parts = joined["parts"].combine_chunks()
        match_counts = np.zeros(len(ids), np.int64)
        match_counts[joined["text"].to_numpy()] = parts.value_lengths().to_numpy()
        data, offsets = arrays.flatten_bytes(parts.flatten())
        decoded = arrays.binary_array(
            data, offsets[arrays.sizes_to_offsets(match_counts)]
        )
        return pc.if_else(match_counts == sizes, decoded, None)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full text of each row and return `doc_id` and the token `ids`.

    Each match of the split pattern is encoded independently. No special tokens are added or
    recognised. Null or empty text produces no tokens. Null and duplicate `doc_id` values are
    passed through.
    """
    split = make_splitter(vocabulary.pattern)

    def encode_partition(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(_BpeCodec(vocabulary)) as codec:
            cache = WordCache()
            for texts in chunks:
                yield cache.encode(split(texts), codec.encode_words)

    ids = map_column(sanitized_text(), encode_partition, "array<int>", _SLICE_BYTES)
    return docs.select(doc_id(), ids.alias("ids"))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the token ids of each row and return `doc_id`, `ids` and the `decoded` bytes.

    A null or empty list decodes to empty bytes. A list with a null or unknown id decodes to null.
    """

    def decode_partition(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(_BpeCodec(vocabulary)) as codec:
            for ids in chunks:
                yield pa.StructArray.from_arrays(
                    [ids, codec.decode(ids)], ["ids", "decoded"]
                )

    # The UDF returns the ids with the bytes so that `ids` is referenced only once, which lets
    # encoding run in the same Python worker.
    ids = F.col("ids").cast("array<int>")
    result = map_column(
        ids, decode_partition, "struct<ids: array<int>, decoded: binary>", 1 << 20
    )
    return encoded.select(doc_id(), result.alias("both")).select("doc_id", "both.*")
