from __future__ import annotations

import hashlib
import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbtime.llm import jobs
from curbtime.llm.suffix_dedup import remove_repeated_bytes
from curbtime.llm.suffix_sort import sort_suffixes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    random_text,
    row_counts,
)


def reference_suffix_dedup(
    texts: dict[int, str | None], min_bytes: int
) -> dict[int, dict]:
    seen, results = set(), {}
    for doc_id, text in texts.items():
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                removal_mask[start : start + min_bytes] = b"x" * min_bytes
            seen.add(data[start : start + min_bytes])
        results[doc_id] = {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "n_removed": removal_mask.count(b"x"),
            "spans": [
                {"start": m.start(), "stop": m.end()}
                for m in re.finditer(b"x+", removal_mask)
            ],
            "kept": bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        }
    return results


@given(
    st.lists(st.sampled_from([b"a", b"\xff", b"\0" * 9, b"ab" * 12]), max_size=25),
    st.integers(1, 60),
)
@settings(deadline=None)
def test_sorts_suffixes_and_flags_equal_prefixes(fragments, depth):
    data = b"".join(fragments) + b"a" * depth
    starts = np.arange(len(data) - depth + 1)
    suffix_array, equals_previous = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, np.array([len(starts)]), depth
    )
    prefixes = [data[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(starts) and prefixes == sorted(prefixes)
    assert equals_previous.tolist() == [
        False,
        *(left == right for left, right in pairwise(prefixes)),
    ]


def test_dedup_matches_reference_for_duplicates_overlaps_and_boundaries(spark, rng):
    base_text = random_text(rng, 120)
    block = random_text(rng, 30)
    texts = [
        replace_random_words(rng, base_text, rng.randint(0, 4)) for _ in range(40)
    ] + EDGE_CASE_TEXTS
    texts += [f"{n}{block[:size]}{n}" for n, size in enumerate((99, 99, 100, 100, 101))]
    texts += ["a" * 100, "b" * 101, "é" * 51, "xyz" * 5_000, block[:60], block[60:]]
    texts += [(random_text(rng, size) + " ") * 6 for size in range(2, 25)] + [
        random_text(rng, 60_000) + base_text
    ]
    texts_by_id = dict(
        zip(sorted(rng.sample(range(-(2**40), 2**40), len(texts))), texts)
    )
    assert collect_by_doc_id(
        remove_repeated_bytes(documents(spark, texts_by_id.items()))
    ) == reference_suffix_dedup(texts_by_id, 100)


@pytest.mark.parametrize("size", [7, 24])
def test_dedup_matches_reference_when_oversized_buckets_need_multiple_rounds(
    spark, rng, size
):
    fragments = ["a", "b", "abc" * 3, "the same header ", "\n"]
    texts_by_id = {
        n: "".join(rng.choices(fragments, k=rng.randint(0, 25))) for n in range(150)
    }
    result_df = remove_repeated_bytes(
        documents(spark, texts_by_id.items()), size, bucket_suffixes=32
    )
    assert collect_by_doc_id(result_df) == reference_suffix_dedup(texts_by_id, size)


def test_deduplicates_identical_rows_and_leaves_null_id_rows_unchanged(spark, rng):
    text = random_text(rng, 50)
    result_df = remove_repeated_bytes(
        documents(spark, [(1, text), (1, text), (None, text), (2, text)])
    )
    assert row_counts(result_df, "doc_id", "n_removed") == {
        (1, 0): 1,
        (None, 0): 1,
        (2, len(text)): 1,
    }


def test_repeated_bytes_job_matches_reference_on_sample(
    spark, small_tables, sample_texts
):
    actual = collect_by_doc_id(jobs.repeated_bytes(spark, small_tables))
    for doc_id, row in reference_suffix_dedup(sample_texts, 100).items():
        digest = hashlib.sha256(row["kept"]).hexdigest()
        assert list(actual[doc_id].values()) == [
            doc_id,
            row["n_bytes"],
            row["n_removed"],
            len(row["spans"]),
            digest,
        ]
