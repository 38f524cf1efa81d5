"""Word-based language identification with backoff to shorter character n-grams.

Scoring follows HeLI (Jauhiainen, Lindén and Jauhiainen, 2016). A word in any language's vocabulary
is scored by its log frequency in each language. An out-of-vocabulary (OOV) word is scored by the
mean log frequency of its longest known n-grams. The language with the highest total is predicted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbtime.llm import arrays
from curbtime.llm.batches import Columns, map_slices, text_predicate
from curbtime.llm.documents import select_id_and_text, sanitized_text
from curbtime.llm.text import (
    to_code_points,
    extract_normalized_words,
    normalization_table,
)
from curbtime.storage.scratch import materialize

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 5_000
MAX_FEATURES = 1_000_000
MAX_NGRAM_SIZE = 5
MIN_SCORE = 0.5
MIN_FAMILIARITY = 0.5

_WORD_CHARACTERS = r"\p{L}\p{M}"
_WHOLE_WORD = 0
_UNSEEN_LOG_FREQUENCY = -16.0
# Each distinct word is scored once per slice, so larger slices reduce total work.
_SLICE_BYTES = 2 << 20


def _character_ngrams(words: pa.Array, size: int) -> tuple[pa.Array, np.ndarray]:
    """Return the n-grams of each space-padded word and the source word index of each n-gram."""
    code_points, word_offsets = to_code_points(
        pc.binary_join_element_wise("", words, "", " ")
    )
    counts = np.maximum(np.diff(word_offsets) - size, 0)
    ngrams = code_points[
        arrays.concat_ranges(word_offsets[:-1], counts)[:, None] + np.arange(size)
    ]
    data = np.frombuffer(ngrams.tobytes().decode("utf-32-le").encode(), np.uint8)
    offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80)[::size], len(data))
    return arrays.binary_array(data, offsets).view(
        pa.string()
    ), arrays.sizes_to_segment_ids(counts)


def _sum_feature_counts(
    languages: pa.Array, features: pa.Array, counts: np.ndarray
) -> Columns:
    rows = pa.table({"lang": languages, "feature": features, "n": counts})
    sums = rows.group_by(["lang", "feature"], use_threads=False).aggregate(
        [("n", "sum")]
    )
    return [sums[name].combine_chunks() for name in ("lang", "feature", "n_sum")]


def fit_language_frequencies(
    docs: DataFrame,
    docs_per_language: int = DOCS_PER_LANGUAGE,
    max_features: int = MAX_FEATURES,
    max_ngram_size: int = MAX_NGRAM_SIZE,
) -> DataFrame:
    """Fit the classifier and return `lang`, `size` (0 for a word), `feature` and `log_frequency`.

    Trains on `text` and `lang` from a sample of about `docs_per_language` rows per language, or all
    rows if there are fewer. Rows with a null in either column are skipped. `max_features` is split
    evenly across (language, size) pairs, keeping the most frequent features of each. The result
    can be persisted as a regular table.
    """
    norm_table = normalization_table(_WORD_CHARACTERS)

    def count_words(batch: pa.RecordBatch) -> Columns:
        words, offsets = extract_normalized_words(batch["text"], norm_table)
        languages = batch["lang"].take(arrays.sizes_to_segment_ids(np.diff(offsets)))
        return _sum_feature_counts(languages, words, np.ones(len(words), np.int64))

    def count_ngrams(batch: pa.RecordBatch) -> Columns:
        by_size = [
            _character_ngrams(batch["feature"], n + 1) for n in range(max_ngram_size)
        ]
        ngrams = pa.concat_arrays([ngrams for ngrams, _ in by_size])
        word_ids = np.concatenate([word_ids for _, word_ids in by_size])
        return _sum_feature_counts(
            batch["lang"].take(word_ids), ngrams, batch["n"].to_numpy()[word_ids]
        )

    def sum_counts(partial_counts: DataFrame) -> DataFrame:
        return partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n"))

    labelled = docs.select("doc_id", "text", F.col("lang").cast("string")).dropna(
        subset=["text", "lang"]
    )
    doc_counts = labelled.groupBy("lang").count().limit(max_features).collect()
    if len(doc_counts) * (max_ngram_size + 1) > max_features:
        raise ValueError("There are too many languages for max_features")
    fractions = F.map_from_arrays(
        F.lit([row.lang for row in doc_counts]).cast("array<string>"),
        F.lit([docs_per_language / row["count"] for row in doc_counts]).cast(
            "array<double>"
        ),
    )
    sample_key = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) / (1 << 40)
    sample = labelled.filter(sample_key < fractions[F.col("lang")]).select(
        "lang", sanitized_text()
    )

    schema = "lang string, feature string, n long"
    words = materialize(
        sum_counts(map_slices(sample, count_words, schema, _SLICE_BYTES)), "word-counts"
    )
    ngrams = sum_counts(map_slices(words, count_ngrams, schema, _SLICE_BYTES // 2))
    features = words.withColumn("size", F.lit(_WHOLE_WORD)).unionByName(
        ngrams.filter("feature != ' '").withColumn("size", F.length("feature"))
    )
    window = Window.partitionBy("lang", "size")
    return (
        features.withColumn(
            "log_frequency", F.log(F.col("n") / F.sum("n").over(window))
        )
        .withColumn(
            "place", F.row_number().over(window.orderBy(F.desc("n"), "feature"))
        )
        .filter(
            F.col("place")
            <= max_features // (max(len(doc_counts), 1) * (max_ngram_size + 1))
        )
        .select("lang", "size", "feature", "log_frequency")
    )


def _is_in(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(values, value_set).to_numpy(zero_copy_only=False)


def _group_means(
    values: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.bincount(group_ids, values, n_groups) / np.maximum(
        np.bincount(group_ids, minlength=n_groups), 1
    )


def _expected_ngram_coverage(words: pa.Array, size: int) -> float:
    """Return the mean fraction of a word's n-grams that recur among the distinct `words`."""
    if not size:
        return 0.0
    ngrams, word_ids = _character_ngrams(words, size)
    ngram_ids = ngrams.dictionary_encode().indices.to_numpy()
    return _group_means(
        np.bincount(ngram_ids)[ngram_ids] > 1, word_ids, len(words)
    ).mean()


@dataclass(frozen=True)
class LanguageModel:
    """A combined vocabulary and per-language log frequencies for each feature size."""

    languages: pa.Array
    levels: dict[int, tuple[pa.Array, np.ndarray]]
    folding: np.ndarray
    usual_shares: np.ndarray

    @classmethod
    def of(cls, frequencies: DataFrame) -> LanguageModel:
        """Load a model from `fit_language_frequencies` output (at most `max_features` rows)."""
        rows = frequencies.toArrow()
        languages = pc.unique(rows["lang"]).sort()
        levels = {}
        for size in sorted(
            pc.unique(rows["size"]).to_pylist(), key=lambda n: (n > 0, -n)
        ):
            level = rows.filter(pc.field("size") == size)
            encoded = level["feature"].combine_chunks().dictionary_encode()
            weights = np.full(
                (len(languages), len(encoded.dictionary)), _UNSEEN_LOG_FREQUENCY, "f4"
            )
            lang_ids = pc.index_in(level["lang"], languages).to_numpy()
            weights[lang_ids, encoded.indices.to_numpy()] = level[
                "log_frequency"
            ].to_numpy()
            levels[size] = encoded.dictionary, weights
        words = rows.filter(pc.field("size") == _WHOLE_WORD)
        vocabs = (
            words.filter(pc.field("lang") == lang)["feature"] for lang in languages
        )
        expected_coverage = [
            _expected_ngram_coverage(vocab.combine_chunks(), max(levels))
            for vocab in vocabs
        ]
        return cls(
            languages,
            levels,
            normalization_table(_WORD_CHARACTERS),
            np.array(expected_coverage),
        )

    def _score_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-language word scores and a mask of the words with any known feature."""
        scores = np.zeros((len(self.languages), len(words)), np.float32)
        is_scored = np.zeros(len(words), bool)
        for size, (vocab, weights) in self.levels.items():
            unscored_ids = np.flatnonzero(~is_scored)
            if not len(unscored_ids):
                break
            features = words.take(unscored_ids)
            word_ids = np.arange(len(unscored_ids))
            if size != _WHOLE_WORD:
                features, word_ids = _character_ngrams(features, size)
            vocab_ids = pc.index_in(features, vocab).fill_null(-1).to_numpy()
            word_ids = unscored_ids[word_ids[vocab_ids >= 0]]
            vocab_ids = vocab_ids[vocab_ids >= 0]
            starts = np.flatnonzero(arrays.run_start_mask(word_ids))
            counts = np.diff(starts, append=len(word_ids))
            for row, lang_weights in zip(scores, weights):
                row[word_ids[starts]] = (
                    np.add.reduceat(lang_weights[vocab_ids], starts) / counts
                )
            is_scored[word_ids] = True
        return scores, is_scored

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the predicted language and score for each text."""
        return self._predict(texts, *self._words(texts))

    def judge(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the predicted language, score and familiarity for each text.

        Familiarity is vocabulary coverage, normalized so that 1 is typical of the language's OOV
        words. A known word has full coverage; an OOV word's coverage is the fraction of its longest
        n-grams that are known. If no such n-gram recurs in the language's own vocabulary,
        familiarity defaults to 1.
        """
        encoded_words, offsets = self._words(texts)
        predictions, score = self._predict(texts, encoded_words, offsets)
        if not len(self.languages):
            return predictions, score, np.ones(len(texts))
        words = encoded_words.dictionary
        size = max(self.levels)
        coverage = _is_in(words, self.levels[_WHOLE_WORD][0]).astype(float)
        oov_ids = np.flatnonzero(coverage == 0)
        if size and len(oov_ids):
            ngrams, word_ids = _character_ngrams(words.take(oov_ids), size)
            coverage[oov_ids] = _group_means(
                _is_in(ngrams, self.levels[size][0]), word_ids, len(oov_ids)
            )
        observed = arrays.segment_sums(
            coverage[encoded_words.indices.to_numpy()], offsets
        )
        lang_ids = pc.index_in(predictions, self.languages).fill_null(0).to_numpy()
        expected = self.usual_shares[lang_ids] * np.diff(offsets)
        return (
            predictions,
            score,
            np.divide(observed, expected, out=np.ones(len(texts)), where=expected > 0),
        )

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        words, offsets = extract_normalized_words(texts, self.folding)
        return words.dictionary_encode(), offsets

    def _predict(
        self, texts: pa.Array, encoded_words: pa.DictionaryArray, offsets: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        if not len(self.languages):
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        word_ids = encoded_words.indices.to_numpy()
        scores, is_scored = self._score_words(encoded_words.dictionary)
        totals = np.array(
            [arrays.segment_sums(row[word_ids], offsets) for row in scores]
        )
        probability = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
        scored_fraction = arrays.segment_sums(
            is_scored[word_ids], offsets
        ) / np.maximum(np.diff(offsets), 1)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predictions = pc.if_else(
            has_letter, self.languages.take(totals.argmax(axis=0)), UNDETERMINED
        )
        return predictions, probability * scored_fraction * has_letter.to_numpy(
            zero_copy_only=False
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and a 0-1 `score` for each row, based only on its full text.

    The score is the probability of the predicted language among the trained languages, times the
    fraction of words with any known feature, so an unknown script scores 0. Ties go to the
    language that sorts first. Null texts and texts without letters get `und` with score 0, as do
    all texts if the model is empty. Null and duplicate ids are passed through.
    """
    return map_slices(
        select_id_and_text(docs),
        lambda batch: (batch["doc_id"], *model.predict(batch["text"])),
        "doc_id long, lang_pred string, score double",
        _SLICE_BYTES,
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: list[str] | None = None,
    min_familiarity: float = MIN_FAMILIARITY,
) -> DataFrame:
    """Filter to rows predicted as one of `languages` (default: any) with at least `min_score`.

    The score only ranks the trained languages against each other. To reject gibberish and
    unsupported languages in the same script, a text must also reach `min_familiarity`.
    """
    allowed_languages = (
        model.languages if languages is None else pa.array(languages, pa.string())
    )

    def passes_filter(texts: pa.Array) -> np.ndarray:
        predictions, score, familiarity = model.judge(texts)
        return (
            _is_in(predictions, allowed_languages)
            & (score >= min_score)
            & (familiarity >= min_familiarity)
        )

    return docs.filter(text_predicate(sanitized_text(), passes_filter, _SLICE_BYTES))
