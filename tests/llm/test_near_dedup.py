from __future__ import annotations

from itertools import combinations, pairwise

import numpy as np
import pytest

from curbtime.llm import arrays, dart_minhash
from curbtime.llm.components import EDGE_SCHEMA, connected_components
from curbtime.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from curbtime.session import create_local_df
from tests.builders import setting
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    jaccard,
    random_text,
    row_counts,
    count_shingles,
    words_of,
)


def reference_duplicate_classes(texts: list[str | None]) -> dict[int, int]:
    shingles, class_ids = [count_shingles(words_of(text)) for text in texts], list(
        range(len(texts))
    )
    for left, right in combinations(range(len(texts)), 2):
        if (
            shingles[left].keys() & shingles[right].keys()
            and jaccard(shingles[left], shingles[right]) >= 0.8
        ):
            min_id, max_id = sorted((class_ids[left], class_ids[right]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return dict(enumerate(class_ids))


@pytest.mark.parametrize(
    ("elements", "scale"), [(2, 0.01), (3, 500), (40, 1), (3000, 3)]
)
def test_signatures_estimate_weighted_jaccard_similarity(elements, scale):
    weights = np.random.default_rng(1).exponential(scale, (2, elements))
    hashes = np.tile(arrays.mix64(np.arange(elements, dtype=np.uint64)), 2)
    left, right = dart_minhash.compute_signatures(
        hashes, weights.ravel(), elements * np.arange(3), 4096
    )
    expected = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (left == right).mean() == pytest.approx(expected, abs=0.03)


def test_signature_is_independent_of_other_sets_in_batch():
    hashes = arrays.mix64(np.arange(50, dtype=np.uint64))
    weights = np.arange(1, 51)
    batched = dart_minhash.compute_signatures(
        hashes, weights, np.array([0, 0, 10, 50]), 64
    )
    unbatched = dart_minhash.compute_signatures(
        hashes[10:], weights[10:], np.array([0, 40]), 64
    )
    assert not batched[0].any() and (batched[2] == unbatched[0]).all()


def test_connected_components_labels_chains_and_stars_with_min_id(spark, rng):
    chain = rng.sample(range(500), 500)
    edges = [(max(pair), min(pair)) for pair in pairwise(chain)] + [
        (n, 600) for n in range(601, 900)
    ]
    actual = dict(
        connected_components(create_local_df(spark, edges, EDGE_SCHEMA)).collect()
    )
    assert actual == dict.fromkeys(range(1, 500), 0) | dict.fromkeys(
        range(601, 900), 600
    )


def test_duplicate_classes_match_all_pairs_comparison(spark, rng):
    base, template, mutated_text, long_text = (
        random_text(rng, num_words) for num_words in (150, 120, 100, 60_000)
    )
    texts = [replace_random_words(rng, base, rng.randint(0, 6)) for _ in range(90)]
    texts += [f"{template} {random_text(rng, rng.randint(5, 40))}" for _ in range(50)]
    texts += [
        mutated_text := replace_random_words(rng, mutated_text, 2) for _ in range(20)
    ]
    texts += [random_text(rng, 60) for _ in range(20)] + EDGE_CASE_TEXTS * 2
    texts += [
        long_text,
        replace_random_words(rng, long_text, 300),
        base.upper(),
        "la " * 100,
        "la " * 90,
        "la " * 40,
    ]
    rng.shuffle(texts)
    small_block_config = SimilarityConfig(block_shingles=8_000)
    actual = collect_by_doc_id(
        find_near_duplicates(documents(spark, enumerate(texts)), small_block_config)
    )
    assert {
        doc_id: row["class_id"] for doc_id, row in actual.items()
    } == reference_duplicate_classes(texts)
    assert all(
        row["is_duplicate"] == (row["class_id"] != doc_id)
        for doc_id, row in actual.items()
    )


def get_shuffle_write_bytes(spark) -> int:
    """Return the session's cumulative shuffle write size in bytes."""
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_texts_without_bucket_collisions_are_not_shuffled(spark, rng, tmp_path):
    texts = [random_text(rng, 5_000) for _ in range(100)]
    texts.append(replace_random_words(rng, texts[0], 5))
    documents(spark, enumerate(texts)).write.parquet(
        path := str(tmp_path / "documents")
    )
    baseline_bytes = get_shuffle_write_bytes(spark)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        duplicates_df = find_near_duplicates(spark.read.parquet(path)).filter(
            "is_duplicate"
        )
        assert row_counts(duplicates_df, "doc_id", "class_id") == {(100, 0): 1}
    assert (
        0 < get_shuffle_write_bytes(spark) - baseline_bytes < sum(map(len, texts)) / 4
    )


def test_keeps_one_document_per_class_and_preserves_null_ids(spark, rng):
    text = random_text(rng, 80)
    docs_df = documents(
        spark,
        [
            (5, text),
            (5, text),
            (9, replace_random_words(rng, text, 1)),
            (None, text),
            (3, None),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert row_counts(deduped_df, "doc_id") == {(5,): 1, (None,): 1, (3,): 1}
