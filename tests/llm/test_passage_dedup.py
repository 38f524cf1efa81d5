from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbtime.llm import arrays, passage_dedup
from curbtime.llm.bag_search import BagSearch
from curbtime.llm.passage_dedup import (
    cartesian_nodes,
    find_repeated_passages,
    remove_passages,
    sliding_jaccard,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    jaccard,
    random_text,
    random_words,
    row_counts,
    count_shingles,
    words_of,
)


def iter_passages(texts):
    for doc_id, words in enumerate(map(words_of, texts)):
        for start in range(len(words) - 49):
            yield doc_id, start, tuple(words[start : start + 50])


def reference_duplicate_words(texts) -> set[tuple[int, int]]:
    seen, duplicate_positions = set(), set()
    for doc_id, start, passage in iter_passages(texts):
        if passage in seen:
            duplicate_positions.update((doc_id, start + offset) for offset in range(50))
        seen.add(passage)
    return duplicate_positions


def detect_duplicate_words(spark, texts) -> set[tuple[int, int]]:
    rows = find_repeated_passages(documents(spark, enumerate(texts))).collect()
    return {
        (row.doc_id, position)
        for row in rows
        for position in range(row.first_word, row.stop_word)
    }


@given(st.lists(st.integers(0, 6), max_size=40), st.integers(2, 8))
@settings(deadline=None)
def test_each_wide_range_maps_to_one_cartesian_node_at_its_leftmost_minimum(
    values, width
):
    nodes = cartesian_nodes(
        np.array(values), np.array([[0, len(values)]]), width
    ).tolist()
    for start in range(len(values)):
        for stop in range(start + width, len(values) + 1):
            centers = [
                center
                for low, center, high in nodes
                if low <= start <= center < stop <= high
            ]
            assert centers == [values.index(min(values[start:stop]), start)]


@given(
    st.lists(st.tuples(st.integers(-3, 3), st.integers(-3, 3)), min_size=4, max_size=30)
)
@settings(deadline=None)
def test_sliding_jaccard_matches_brute_force(pairs):
    left, right = np.array(pairs, np.int32).T
    expected = [
        jaccard(Counter(left[n : n + 4]), Counter(right[n : n + 4]))
        for n in range(len(left) - 3)
    ]
    assert sliding_jaccard(left, right, 4) == pytest.approx(expected)


def make_bag_search(
    windows, doc_ids, positions, span, threshold
) -> tuple[BagSearch, np.ndarray]:
    """Return a BagSearch over one group of windows and the start offsets of all its passages."""
    offsets = arrays.sizes_to_offsets([len(window) for window in windows])
    window_metadata = np.zeros(len(windows)), np.array(doc_ids), np.array(positions)
    search = BagSearch(
        np.concatenate(windows).astype(np.int32),
        offsets,
        *window_metadata,
        span,
        threshold,
    )
    return search, arrays.concat_ranges(offsets[:-1], np.diff(offsets) - span + 1)


def collect_matches(search, passages) -> list[tuple]:
    return sorted(row for batch in search.matches(passages) for row in zip(*batch))


@given(
    st.lists(
        st.lists(st.integers(-4, 4), min_size=5, max_size=9), min_size=2, max_size=12
    ),
    st.integers(1, 4),
    st.sampled_from([0.2, 0.4, 0.6, 1.0]),
)
@settings(deadline=None, max_examples=300)
def test_window_alignment_matches_brute_force(windows, windows_per_doc, threshold):
    window_indices = np.arange(len(windows))
    search, passages = make_bag_search(
        windows, window_indices // windows_per_doc, 3 * window_indices, 5, threshold
    )
    aligned_matches = collect_matches(search, passages)
    search._best_matches = search._compare
    assert aligned_matches == collect_matches(search, passages)


def test_edited_copies_and_overlapping_windows_skip_brute_force_comparison(monkeypatch):
    source = np.arange(80)
    windows = [source, source + 1, np.where(source // 5 == 8, -source, source)]
    search, passages = make_bag_search(windows, [1, 1, 2], [0, 1, 0], 46, 0.8)
    monkeypatch.setattr(
        search, "_compare", lambda *args: pytest.fail("Every shift was tried")
    )
    matches = collect_matches(search, passages)
    assert [row[:3] for row in matches] == [
        (160 + start, start, 41 / 51) for start in range(35)
    ]


def test_detected_words_match_all_pairs_passage_comparison(spark, rng):
    sources = [random_text(rng, 75) for _ in range(4)]
    edited_copies = [
        replace_random_words(rng, rng.choice(sources), rng.randint(0, 3))
        for _ in range(10)
    ]
    texts = (
        sources
        + EDGE_CASE_TEXTS
        + [
            f"{random_text(rng, 9)} {edited_copy} {random_text(rng, 9)}"
            for edited_copy in edited_copies
        ]
    )
    seen_shingles = []
    expected = set()
    interior_positions = set()
    for doc_id, start, passage in iter_passages(texts):
        shingles = count_shingles(passage)
        non_overlapping = seen_shingles[: len(seen_shingles) - min(start, 45)]
        if any(
            len(shingles.keys() & previous.keys()) > 40
            and jaccard(shingles, previous) >= 0.8
            for previous in non_overlapping
        ):
            expected.update((doc_id, start + offset) for offset in range(50))
            interior_positions.update(
                (doc_id, start + offset) for offset in range(5, 45)
            )
        seen_shingles.append(shingles)
    actual = detect_duplicate_words(spark, texts)
    assert reference_duplicate_words(texts) <= actual <= expected
    assert len(interior_positions - actual) <= 0.01 * len(interior_positions)


def test_detects_exact_duplicate_when_earlier_texts_contain_all_fragments(spark, rng):
    words = random_words(rng, 60)
    fragments = [" ".join(words[start : start + 30]) for start in range(31)] * 3
    texts = [
        f"{random_text(rng, 60)} {part} {random_text(rng, 60)}"
        for part in fragments + [" ".join(words)] * 2
    ]
    assert detect_duplicate_words(spark, texts) == {
        (94, position) for position in range(60, 120)
    }


@pytest.mark.parametrize("small_blocks", [False, True])
def test_detects_near_duplicates_when_earlier_texts_contain_all_fragments(
    spark, rng, monkeypatch, small_blocks
):
    if small_blocks:
        monkeypatch.setattr(passage_dedup, "_BLOCK_WINDOWS", 8)
    texts, expected = [], set()
    for replacement in (["changed"], [], None):
        words = random_words(rng, 60)
        fragments = [words[start : start + 30] for start in range(31)] * 3
        middle = ["inserted", words[30]] if replacement is None else replacement
        edited_copy = words[:30] + middle + words[31:]
        texts += [
            f"{random_text(rng, 60)} {' '.join(part)} {random_text(rng, 60)}"
            for part in fragments
        ]
        texts += [
            f"{random_text(rng, 60)} {' '.join(part)} {random_text(rng, 60)}"
            for part in (words, edited_copy)
        ]
        expected |= {
            (len(texts) - 1, 60 + offset) for offset in range(len(edited_copy))
        }
    assert detect_duplicate_words(spark, texts) == expected


def test_detects_frequent_periodic_and_distant_duplicates(spark, rng):
    passage = random_text(rng, 55)
    cycle = random_text(rng, 7) + " "
    texts = [
        f"{random_text(rng, 20)} {passage} {random_text(rng, 20)}" for _ in range(300)
    ]
    texts += [
        "la " * 3_000,
        cycle * 40,
        cycle * 8,
        f"{random_text(rng, 100_000)} {passage}",
    ]
    assert detect_duplicate_words(spark, texts) == reference_duplicate_words(texts)


def test_removes_passages_at_word_boundaries_and_preserves_null_ids(spark, rng):
    passage = random_text(rng, 50)
    rows = [
        (1, passage),
        (1, passage),
        (2, f"Früh\n{passage.upper()}  spät"),
        (3, passage),
    ]
    docs_df = documents(spark, [*rows, (None, passage), (4, None)])
    duplicates_df = find_repeated_passages(docs_df)
    assert sorted(map(tuple, duplicates_df.collect())) == [
        (2, 1, 51, 1, 0, 1.0),
        (3, 0, 50, 1, 0, 1.0),
    ]
    expected = [
        (1, passage, 0),
        (2, "Früh\nspät", 50),
        (3, "", 50),
        (None, passage, 0),
        (4, "", 0),
    ]
    assert row_counts(remove_passages(docs_df, duplicates_df), "*") == Counter(expected)
