from __future__ import annotations

import pytest

from curbtime.llm.line_dedup import drop_repeated_lines, find_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    row_counts,
    words_of,
)


def reference_line_dedup(
    texts: list[str | None], min_lines: int
) -> dict[int, str | None]:
    seen, results = set(), {}
    for doc_id, text in enumerate(texts):
        lines, removed = (text or "").split("\n"), set()
        nonblank_indices = [index for index, line in enumerate(lines) if words_of(line)]
        for indices in (
            nonblank_indices[n : n + min_lines]
            for n in range(len(nonblank_indices) - min_lines + 1)
        ):
            if (window := tuple(lines[index] for index in indices)) in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        results[doc_id] = text and "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
    return results


@pytest.mark.parametrize(("min_lines", "gram_lines"), [(1, 1), (3, 2), (5, 2)])
def test_winnowing_matches_brute_force(spark, rng, min_lines, gram_lines):
    lines = ["alpha", "beta", "gamma ", "gamma", "é", "", " \r"]
    texts = [
        "\n".join(rng.choices(lines, k=rng.randint(0, 30))) for _ in range(80)
    ] + EDGE_CASE_TEXTS * 2
    actual = collect_by_doc_id(
        find_repeated_lines(documents(spark, enumerate(texts)), min_lines, gram_lines)
    )
    assert {
        doc_id: row["text"] for doc_id, row in actual.items()
    } == reference_line_dedup(texts, min_lines)


def test_scales_to_documents_with_many_lines(spark):
    lines = [f"line {index}" for index in range(150_000)]
    docs_df = documents(spark, [(1, "\n".join(lines[:100_000])), (2, "\n".join(lines))])
    row = collect_by_doc_id(find_repeated_lines(docs_df))[2]
    assert (row["n_removed_lines"], row["source_doc_ids"]) == (100_000, [1])
    assert (
        collect_by_doc_id(drop_repeated_lines(docs_df))[2]["text"]
        == row["text"]
        == "\n".join(lines[100_000:])
    )


def test_drops_fully_duplicated_documents_and_preserves_columns(spark):
    repeated_lines = "a\nb\nc"
    rows = [
        (1, repeated_lines),
        (1, repeated_lines),
        (2, repeated_lines + "\n"),
        (3, f"x\n{repeated_lines}"),
        (None, repeated_lines),
        (4, None),
        (5, ""),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [
        (1, repeated_lines),
        (3, "x"),
        (None, repeated_lines),
        (4, None),
        (5, ""),
    ]
    assert row_counts(deduped_df, "doc_id", "text") == dict.fromkeys(expected, 1)


def test_removes_one_and_two_line_duplicates_unless_coincidental(spark, rng):
    paragraph = random_text(rng, 60)
    line_pair = "first half\n\nsecond half"
    cases = [
        (f"a\n{paragraph}\nb", f"a\n{paragraph}\nb"),
        (f"c\n{paragraph}\nd", "c\nd"),
        ("Hi.", "Hi."),
        ("Hi.", ""),
        (line_pair, line_pair),
        (f"e\n{line_pair}\nf", "e\nf"),
        ("Menu\ng\nYes.", "Menu\ng\nYes."),
        ("Menu\nh\nYes.", "h\nYes."),
        ("i\nMenu", "i"),
    ]
    texts, expected = zip(*cases)
    docs_df = documents(spark, enumerate(texts))
    actual = collect_by_doc_id(find_repeated_lines(docs_df))
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == dict(
        enumerate(expected)
    )
    assert (actual[1]["removed_lines"], actual[1]["source_doc_ids"]) == ([1], [0])
    assert collect_by_doc_id(drop_repeated_lines(docs_df)).keys() == actual.keys() - {3}
