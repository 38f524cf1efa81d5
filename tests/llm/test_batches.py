from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbtime.llm import arrays
from curbtime.llm.batches import slices, text_predicate, align_batches_to_groups
from curbtime.llm.documents import deduplicate_by_id
from curbtime.llm.joins import skew_join_totals
from curbtime.llm.text import Words
from curbtime.llm.word_cache import WordCache
from curbtime.session import default_settings
from tests.llm.corpus import documents, row_counts, words_of


@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 12))
@settings(deadline=None)
def test_sliding_min_and_hash_match_brute_force(values, width):
    windows = [tuple(values[n : n + width]) for n in range(len(values) - width + 1)]
    array = np.array(values, np.uint64)
    assert arrays.sliding_min(array, width).tolist() == [
        min(window) for window in windows
    ]
    first_indices = arrays.first_places(arrays.sliding_hash(array, width))
    assert first_indices.tolist() == [windows.index(window) for window in windows]


@given(st.lists(st.text("ab\x00é \n\x0b\x1c", max_size=30), min_size=1, max_size=6))
@settings(deadline=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(pa.array(texts))
    expected = [w for text in texts for w in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert arrays.first_places(words.hashes()).tolist() == [
        expected.index(w) for w in expected
    ]


@given(st.lists(st.integers(0, 9), max_size=60), st.integers(1, 100))
@settings(deadline=None)
def test_groups_are_not_split_across_batches(keys, slice_bytes):
    batch = pa.record_batch({"key": pa.array(sorted(keys), pa.int64())})
    keys_per_batch = [
        chunk["key"].to_pylist()
        for chunk in align_batches_to_groups(slices([batch], slice_bytes), "key")
    ]
    assert sum(keys_per_batch, []) == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in keys_per_batch) == len(set(keys))


def test_worker_releases_memory_after_filter(spark, tmp_path):
    def get_rss_bytes(pid):
        return int(Path(f"/proc/{pid}/statm").read_text().split()[1]) * os.sysconf(
            "SC_PAGESIZE"
        )

    def predicate(texts):
        blocks = [np.ones(1 << 20, np.uint8) for _ in range(48)]
        (tmp_path / str(os.getpid())).write_text(str(get_rss_bytes(os.getpid())))
        return np.full(len(texts), all(block.all() for block in blocks))

    docs_df = spark.range(1, numPartitions=1).selectExpr("string(id) AS text")
    assert (
        len(docs_df.filter(text_predicate(docs_df["text"], predicate)).collect()) == 1
    )
    (busy_rss_file,) = tmp_path.iterdir()
    assert int(busy_rss_file.read_text()) - get_rss_bytes(busy_rss_file.name) > 32 << 20


def test_chained_predicates_with_different_slice_sizes_stay_row_aligned(spark):
    def divisible_by(divisor):
        return lambda texts: texts.cast(pa.int64()).to_numpy() % divisor == 0

    docs_df = spark.range(25_000, numPartitions=2).selectExpr(
        "id", "string(id) AS text"
    )
    even_df = docs_df.filter(
        text_predicate(docs_df["text"], divisible_by(2), slice_bytes=1_000)
    )
    filtered_df = even_df.filter(text_predicate(docs_df["text"], divisible_by(3)))
    assert [row.id for row in filtered_df.collect()] == list(range(0, 25_000, 6))


def test_deduplicate_by_id_removes_duplicates_and_preserves_null_ids(spark):
    docs_df = documents(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (None, "c"), (None, "c")]
    )
    deduped_df = deduplicate_by_id(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert row_counts(deduped_df, "doc_id", "text") == {
        (1, "b"): 1,
        (2, None): 1,
        (None, "c"): 2,
    }


def test_skew_join_splits_hot_key_across_partitions(spark):
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "hash(id)"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with default_settings(spark, skew_join_conf):
        joined_df = skew_join_totals(skewed_df, skewed_df.groupBy("key").count(), "key")
        partition_sizes = Counter(
            row[0]
            for row in joined_df.selectExpr("spark_partition_id()", "*").collect()
        )
    assert (
        partition_sizes.total() == 30_000
        and max(partition_sizes.values()) <= 30_000 / 8
    )


@pytest.mark.parametrize("max_bytes", [0, 10_000])
def test_word_is_encoded_once_unless_cache_is_full(max_bytes):
    cache, cache_misses = WordCache(max_bytes), []

    def encode_words(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    for texts in ([[]], [["ab", "", "é"], [], ["ab"]], [["c", "é", "ab", ""]]):
        token_ids = cache.encode(
            pa.array(texts, pa.list_(pa.string())), encode_words
        ).to_pylist()
        assert token_ids == [list("".join(words).encode()) for words in texts]
    assert len(cache_misses) == (4 if max_bytes else 7)
