from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from curbtime.llm import jobs
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    random_text,
    row_counts,
)

JOBS = [
    jobs.near_duplicate_classes,
    jobs.byte_bpe_round_trip,
    jobs.benchmark_leaks,
    jobs.url_verdicts,
    jobs.quality_verdicts,
    jobs.repeated_passages,
    jobs.repeated_bytes,
    jobs.repeated_lines,
    jobs.token_stream,
    jobs.language_predictions,
    corpus_pipeline.run,
]


def test_each_stage_removes_only_targeted_documents(spark, rng, tmp_path):
    clean_text = random_text(rng, 200)
    benchmark_text = random_text(rng, 30)
    footer = "\n".join(random_text(rng, 5) for _ in range(3))
    other_text = random_text(rng, 50)
    texts = [
        f"{clean_text}\n{footer}",
        f"{other_text}\n{footer}",
        None,
        "1234 5678",
        footer,
    ]
    texts += [
        replace_random_words(rng, clean_text, 1),
        f"{random_text(rng, 40)} {benchmark_text}",
    ]
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "xx" if doc_id else None,
            "n_chars": len(text or ""),
        }
        | dict.fromkeys(CONFLICTING_COLUMNS, "extra")
        for doc_id, text in [*enumerate(texts), (1, texts[1]), (None, other_text)]
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    docs_df, ids_per_stage = jobs.read_table(spark, str(tmp_path), "documents"), []
    *filters, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filters:
        result_df = stage(spark, docs_df, str(tmp_path))
        assert result_df.dtypes == docs_df.dtypes
        result_df.write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        ids_per_stage.append({row.doc_id for row in docs_df.collect()})
    assert ids_per_stage == [
        {None, 0, 1, 4, 5, 6},
        {None, 0, 1, 5, 6},
        {None, 0, 1, 6},
        {None, 0, 1},
    ]
    assert all(row.n_chars == len(row.text) for row in docs_df.collect())
    encoded = collect_by_doc_id(encode(spark, docs_df, str(tmp_path)))
    assert {doc_id: row["text"] for doc_id, row in encoded.items()} == {
        0: texts[0],
        1: other_text,
        None: other_text,
    }


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [1, 1, 4, None]),
        ("line_dedup", [1, 2, 3, 4, None]),
        ("near_dedup", [1, 2, 3, 4, None]),
        ("decontamination", [1, 1, 2, 3, 4, None]),
        ("byte_bpe", [1, 1, 2, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, rng, small_tables, name, expected):
    short_text = random_text(rng, 60)
    texts = {
        1: short_text,
        2: None,
        3: "",
        4: random_text(rng, 60_000),
        None: short_text,
    }
    docs_df = documents(spark, [*texts.items(), (1, short_text)]).selectExpr(
        "*", "if(doc_id = 1, 'xx', NULL) AS lang", "bigint(NULL) AS n_chars"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, small_tables)
    actual = Counter((row.doc_id, row.text or "") for row in result_df.collect())
    assert actual == Counter((doc_id, texts[doc_id] or "") for doc_id in expected)


def test_language_filter_drops_unknown_languages_and_gibberish_but_keeps_clean_docs(
    spark, rng, small_tables
):
    # Synthetic test data: Finnish, Polish and Indonesian sentences, plus gibberish.
    unknown_texts = [
        "Huomenna menemme yhdessä torille ostamaan tuoreita mansikoita ja uusia perunoita.",
        "Jutro pójdziemy razem na targ, żeby kupić świeże truskawki i młode ziemniaki.",
        "Besok kami akan pergi bersama ke pasar untuk membeli buah segar dan kentang.",
        random_text(rng, 80),
    ]
    docs_df = jobs.read_table(spark, small_tables, "documents")
    unknown_df = documents(spark, enumerate(unknown_texts, -len(unknown_texts))).select(
        "doc_id", "text"
    )
    combined_df = docs_df.unionByName(unknown_df, allowMissingColumns=True)
    retained_docs = collect_by_doc_id(
        corpus_pipeline.keep_known_languages(spark, combined_df, small_tables).select(
            "doc_id"
        )
    )
    clean_labels = collect_by_doc_id(
        jobs.read_table(spark, small_tables, "labels").filter("quality = 1")
    )
    assert min(retained_docs) >= 0 and clean_labels.keys() <= retained_docs.keys()


def test_language_filter_keeps_all_rows_of_unlabelled_corpus(spark, rng, small_tables):
    rows = [(1, random_text(rng, 30)), (2, None)]
    docs_df = documents(spark, rows).selectExpr("*", "string(NULL) AS lang")
    result_df = corpus_pipeline.keep_known_languages(spark, docs_df, small_tables)
    assert row_counts(result_df, "doc_id", "text") == Counter(rows)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_returns_no_rows_for_empty_tables(spark, small_tables, tmp_path, job):
    for name in ("documents", "labels", "benchmark", "pages"):
        schema = pq.read_schema(f"{small_tables}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert job(spark, str(tmp_path)).collect() == []
