from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex

from curbtime.llm import jobs
from curbtime.llm.decontamination import MatchConfig, drop_contaminated, find_leaks
from curbtime.session import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, row_counts


def make_benchmark_df(spark, rows):
    return create_local_df(spark, rows, "item_id bigint, text string")


def folded(text: str | None) -> str:
    return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance to any substring of `text` (semi-global alignment)."""
    chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        costs = np.minimum(
            costs + 1, np.append(len(passage), costs[:-1] + (chars != char))
        )
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return costs.min()


def reference_leaks(texts, items):
    leaks = {}
    for item_id, item in enumerate(map(folded, items)):
        window_size = min(len(item), 80)
        starts = range(len(item) - window_size + 1)
        for doc_id, text in enumerate(map(folded, texts)):
            edits = min(
                substring_edit_distance(item[start : start + window_size], text)
                for start in starts
            )
            if window_size >= 30 and edits <= window_size // 20:
                leaks[doc_id, item_id, edits] = 1
    return leaks


def with_typos(rng, text: str, num_typos: int) -> str:
    """Inject synthetic typos: random character deletions, substitutions and insertions."""
    for _ in range(num_typos):
        index = rng.randrange(len(text))
        text = (
            text[:index] + rng.choice(["", "q", "q" + text[index]]) + text[index + 1 :]
        )
    return text


@pytest.mark.parametrize("block_chars", [250, 10_000])
def test_decontamination_matches_full_alignment(spark, rng, block_chars):
    items = [random_text(rng, num_words) for num_words in (3, 6, 9, 13, 22)] + [
        "la " * 30,
        None,
        "",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 90,
        items[3][:45],
        items[3][45:],
        items[4][20:115],
    ]
    for _ in range(90):
        leak = with_typos(rng, rng.choice(items[:5]), rng.randint(0, 7))
        texts.append(
            f"{random_text(rng, rng.randint(0, 4))} {leak} {random_text(rng, rng.randint(0, 4))}"
        )
    docs_df = documents(spark, enumerate(texts))
    leaks_df = find_leaks(
        docs_df, make_benchmark_df(spark, enumerate(items)), block_chars=block_chars
    )
    expected = reference_leaks(texts, items)
    assert row_counts(leaks_df, "doc_id", "item_id", "edits") == expected
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, enumerate(items)), block_chars=block_chars
    )
    assert clean_df.columns == docs_df.columns
    assert {row.doc_id for row in clean_df.collect()} == {*range(len(texts))} - {
        e[0] for e in expected
    }


def test_detects_passage_at_max_edit_distance_from_any_item_offset(spark, rng):
    item = random_text(rng, 60).replace(" ", "")[:120]
    # Synthetic excerpts with deliberate typos, at the edit limit and one over it.
    texts = [
        "".join(
            "0" if n in typo_positions else char
            for n, char in enumerate(item[start : start + 80])
        )
        for typo_positions in ({10, 30, 50, 70}, {10, 30, 40, 50, 70})
        for start in range(41)
    ]
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)), make_benchmark_df(spark, [(1, item)])
    )
    assert row_counts(leaks_df, "doc_id", "edits") == {
        (start, 4): 1 for start in range(41)
    }


def test_locates_leak_at_end_of_long_text_ignoring_case_and_punctuation(spark, rng):
    item = random_text(rng, 30)
    prefix = "Größe, " + random_text(rng, 200_000) + " -- "
    leak = item.upper().replace(" ", ",  ")
    leaks_df = find_leaks(
        documents(spark, [(1, prefix + leak + "!")]),
        make_benchmark_df(spark, [(4, item)] * 2),
    )
    assert [tuple(row) for row in leaks_df.collect()] == [
        (1, 4, 0, len(prefix), len(prefix + leak))
    ]


def test_rows_with_null_or_duplicate_ids_are_checked_independently(spark, rng):
    item = random_text(rng, 30)
    docs_df = documents(
        spark, [(None, item), (None, "fine"), (1, item), (1, item), (1, "fine")]
    )
    benchmark_df = make_benchmark_df(spark, [(None, item)])
    assert row_counts(find_leaks(docs_df, benchmark_df), "doc_id", "item_id") == {
        (None, None): 1,
        (1, None): 2,
    }
    assert row_counts(drop_contaminated(docs_df, benchmark_df), "text") == {
        ("fine",): 2
    }
    assert drop_contaminated(docs_df, make_benchmark_df(spark, [])).count() == 5


def test_rejects_config_without_qgram_lemma_guarantee():
    with pytest.raises(ValueError, match="q-gram"):
        MatchConfig(edit_rate=0.2)


def test_job_detects_verbatim_benchmark_items_in_sample(
    spark, small_tables, sample_texts
):
    items = pq.read_table(f"{small_tables}/benchmark.parquet").to_pylist()
    exact_matches = {
        (doc_id, item["item_id"])
        for doc_id, text in sample_texts.items()
        for item in items
        if item["text"] in text
    }
    actual = row_counts(jobs.benchmark_leaks(spark, small_tables), "doc_id", "item_id")
    assert exact_matches <= actual.keys() and len(actual) <= 1.1 * len(exact_matches)
