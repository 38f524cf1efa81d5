from __future__ import annotations

import math

import pyarrow as pa
import pytest

from curbtime.llm import jobs
from curbtime.llm.language import (
    LanguageModel,
    identify_languages,
    filter_by_language,
    fit_language_frequencies,
)
from curbtime.session import create_local_df
from tests.llm.corpus import documents, row_counts

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    # Training data for two synthetic languages.
    rows = [
        (1, "Kala kala, kalama so", "ka"),
        (2, "rörö röröt so so kalakala", "ro"),
        (3, "unlabelled", None),
        (4, None, "none"),
    ]
    return LanguageModel.of(
        fit_language_frequencies(create_local_df(spark, rows, LABELLED_SCHEMA))
    )


def test_known_word_is_scored_by_word_frequency_not_char_ngrams(model):
    languages, scores = model.predict(pa.array(["so", "kalakala", "SO so"]))
    assert languages.to_pylist() == ["ro", "ro", "ro"]
    assert scores == pytest.approx(
        [0.4 / 0.65, 1, 0.4**2 / (0.4**2 + 0.25**2)], abs=1e-5
    )


def test_unseen_word_backs_off_to_longest_known_ngrams(model):
    languages, scores = model.predict(pa.array(["kalamax", "xröröx", "sox"]))
    assert languages.to_pylist() == ["ka", "ro", "ro"]
    # The only known trigram of "sox" is " so", with frequency 1/16 in "ka" and 2/21 in "ro".
    assert scores[2] == pytest.approx(
        1 / (1 + math.exp(math.log(1 / 16) - math.log(2 / 21)))
    )


def test_identify_and_filter_handle_edge_case_rows(spark, model):
    long_text = "rörö " * 10 + "kala " * 300_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 🙂"),
        (4, "東京"),
        (5, long_text),
        (6, "rörö"),
        (6, "rörö"),
    ]
    docs_df = documents(spark, [*rows, (None, "kala")])
    predictions_df = identify_languages(docs_df, model).selectExpr(
        "doc_id", "lang_pred", "round(score, 3)"
    )
    assert row_counts(predictions_df, "*") == {
        **{(doc_id, "und", 0): 1 for doc_id in (1, 2, 3)},
        (4, "ka", 0): 1,
        (5, "ka", 1): 1,
        (6, "ro", 1): 2,
        (None, "ka", 1): 1,
    }
    filtered_df = filter_by_language(docs_df, model, languages=["ka"])
    assert filtered_df.columns == docs_df.columns and row_counts(
        filtered_df, "doc_id"
    ) == {(5,): 1, (None,): 1}


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = create_local_df(spark, [(1, "some text", None)], LABELLED_SCHEMA)
    predictions_df = identify_languages(
        docs_df, LanguageModel.of(fit_language_frequencies(docs_df))
    )
    assert tuple(predictions_df.first()) == (1, "und", 0)


def test_job_is_accurate_on_holdout_set(spark, small_tables):
    docs_df = jobs.read_table(spark, small_tables, "documents")
    predictions_df = jobs.language_predictions(spark, small_tables).join(
        docs_df, "doc_id"
    )
    metrics_df = predictions_df.selectExpr(
        "avg(int(held_out))", "avg(IF(held_out, int(lang = lang_pred), NULL))"
    )
    holdout_fraction, accuracy = metrics_df.first()
    assert 0.2 < holdout_fraction < 0.3 and accuracy >= 0.99
