"""Heuristic quality filters, run as a cascade in which each rule skips already rejected texts.

A rule's cost and rejection rate depend on the corpus, so both are measured on a sample and the
rules are ordered by rejections per second. The order affects runtime, never which texts pass.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.llm import arrays
from curbtime.llm.batches import Columns, map_slices
from curbtime.llm.documents import select_id_and_text, sanitized_text
from curbtime.llm.text import (
    Words,
    character_class_table,
    to_code_points,
    extract_normalized_words,
    normalization_table,
    window_hashes,
)
from curbtime.storage.scratch import materialize

# A rule maps a slice of texts to a boolean mask, where True means rejected.
Rule = Callable[[pa.Array], np.ndarray]

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW_WORDS = 5
SYMBOLS = b"#*$%&|<>"
SAMPLE_ROWS = 2_000
MAX_LABELLED_ROWS = 5_000

_LETTERS = r"\p{L}\p{M}"
_MIN_LIFT = 40
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def _count_bytes(words: Words, target_bytes: bytes) -> np.ndarray:
    is_match = np.logical_or.reduce([words.data == byte for byte in target_bytes])
    return np.diff(np.searchsorted(np.flatnonzero(is_match), words.text_bounds))


def _count_word_chars(texts: pa.Array, words: Words) -> np.ndarray:
    """Count the code points in each text's words.

    Whitespace is ASCII, so every UTF-8 continuation byte belongs to a word.
    """
    continuation_bytes = (
        pc.binary_length(texts).to_numpy() - pc.utf8_length(texts).to_numpy()
    )
    return (
        arrays.segment_sums(words.stops - words.starts, words.offsets)
        - continuation_bytes
    )


def _count_duplicate_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines that duplicate an earlier line, and the words in them."""
    starts, stops = arrays.find_true_runs(words.data != ord("\n"))
    offsets = np.searchsorted(starts, words.text_bounds)
    hashes = arrays.hash_spans(words.data, starts, stops)
    first_idx = arrays.first_places(
        arrays.salt_hashes(hashes, arrays.sizes_to_segment_ids(np.diff(offsets)))
    )
    is_duplicate = first_idx != np.arange(len(first_idx))
    n_dup_words = is_duplicate * (
        np.searchsorted(words.starts, stops) - np.searchsorted(words.starts, starts)
    )
    return arrays.segment_sums(n_dup_words > 0, offsets), arrays.segment_sums(
        n_dup_words, offsets
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    hashes, offsets = window_hashes(words.hashes(), words.offsets, REPEAT_WINDOW_WORDS)
    ngrams = arrays.salt_hashes(hashes, arrays.sizes_to_segment_ids(np.diff(offsets)))
    _, ngram_ids, counts = np.unique(ngrams, return_inverse=True, return_counts=True)
    starts = arrays.concat_ranges(words.offsets[:-1], np.diff(offsets))[
        counts[ngram_ids] > 1
    ]
    is_covered = (
        arrays.interval_coverage(
            starts, starts + REPEAT_WINDOW_WORDS, len(words.starts)
        )
        > 0
    )
    return arrays.segment_sums(is_covered, words.offsets)


def _compute_base_metrics(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the `_METRIC_COLUMNS` values and a mask of texts that are too short or repetitive."""
    words = Words.of(texts)
    n_repeat_words = _count_repeated_words(words)
    failed = (words.counts < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * words.counts
    )
    n_symbols, (n_dup_lines, _) = _count_bytes(words, SYMBOLS), _count_duplicate_lines(
        words
    )
    return [
        words.counts,
        _count_word_chars(texts, words),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
    ], failed


def symbol_ratio_rule(symbols: bytes, most: float) -> Rule:
    """Build a rule that rejects texts with more than `most` of the ASCII `symbols` per word."""

    def should_reject(texts: pa.Array) -> np.ndarray:
        words = Words.of(texts)
        return _count_bytes(words, symbols) > most * words.counts

    return should_reject


def mean_word_length_rule(least: float, most: float) -> Rule:
    """Build a rule that rejects texts whose mean word length is outside [`least`, `most`]."""

    def should_reject(texts: pa.Array) -> np.ndarray:
        words = Words.of(texts)
        n_chars = _count_word_chars(texts, words)
        return (n_chars < least * words.counts) | (n_chars > most * words.counts)

    return should_reject


def character_ratio_rule(
    character_class: str, least: float = 0.0, most: float = 1.0
) -> Rule:
    """Build a rule that rejects texts whose ratio of a class such as `\\p{Lu}` is out of bounds."""
    class_table = character_class_table(character_class)

    def should_reject(texts: pa.Array) -> np.ndarray:
        code_points, bounds = to_code_points(texts)
        n_matches = arrays.segment_sums(class_table[code_points], bounds)
        n_chars = np.diff(bounds) - 1
        return (n_matches < least * n_chars) | (n_matches > most * n_chars)

    return should_reject


def duplicate_line_ratio_rule(most: float) -> Rule:
    """Build a rule that rejects texts whose fraction of words in duplicate lines exceeds `most`."""

    def should_reject(texts: pa.Array) -> np.ndarray:
        words = Words.of(texts)
        return _count_duplicate_lines(words)[1] > most * words.counts

    return should_reject


def blocked_words_rule(
    blocked_words: Collection[str], least: int = 2, min_ratio: float = 0.003
) -> Rule:
    """Build a rule that rejects texts with too many words from a lowercase blocklist.

    A text is rejected if at least `least` words, and at least `min_ratio` of all its words, match.
    """
    table = normalization_table(_LETTERS)
    blocklist = pa.array(sorted(blocked_words), pa.string())

    def should_reject(texts: pa.Array) -> np.ndarray:
        words, offsets = extract_normalized_words(texts, table)
        hits = pc.is_in(words, blocklist).to_numpy(zero_copy_only=False)
        return arrays.segment_sums(hits, offsets) >= np.maximum(
            least, min_ratio * np.diff(offsets)
        )

    return should_reject


def default_rules() -> dict[str, Rule]:
    """Return the default rules for prose in languages with space-delimited words."""
    return {
        "symbols": symbol_ratio_rule(SYMBOLS, most=0.1),
        "exclamations": symbol_ratio_rule(b"!", most=0.25),
        "word_length": mean_word_length_rule(least=2, most=15),
        "capitals": character_ratio_rule(r"\p{Lu}", most=0.4),
        "few_letters": character_ratio_rule(_LETTERS, least=0.4),
        "duplicate_lines": duplicate_line_ratio_rule(most=0.2),
    }


def learn_blocked_words(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED_ROWS
) -> list[str]:
    """Return words that occur in at least 1% of toxic texts (minimum five) and rarely in clean ones.

    `labels` has `doc_id` and `toxic` (0 or 1; null means unlabelled). At most `max_rows` labelled
    documents are sampled by a hash of their id. Duplicate texts count once.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    sample = valid_labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(max_rows)
    table = normalization_table(_LETTERS)

    def extract_distinct_words(batch: pa.RecordBatch) -> Columns:
        words, offsets = extract_normalized_words(batch["text"], table)
        doc_words = pa.table(
            {"row": arrays.sizes_to_segment_ids(np.diff(offsets)), "word": words}
        )
        doc_words = doc_words.group_by(["row", "word"], use_threads=False).aggregate([])
        return doc_words["word"].combine_chunks(), batch["toxic"].take(
            doc_words["row"].to_numpy()
        )

    labelled = (
        select_id_and_text(docs)
        .join(F.broadcast(sample), "doc_id")
        .drop("doc_id")
        .distinct()
    )
    labelled = materialize(labelled, "labelled-texts")
    count_exprs = F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias(
        "clean"
    )
    totals = labelled.agg(*count_exprs).first()
    # Add-one smoothing excludes words when there are too few clean texts to estimate lift.
    has_high_lift = (
        F.col("toxic") * totals.clean >= _MIN_LIFT * (F.col("clean") + 1) * totals.toxic
    )
    word_counts = (
        map_slices(labelled, extract_distinct_words, "word string, toxic boolean")
        .groupBy("word")
        .agg(*count_exprs)
        .filter(has_high_lift & (F.col("toxic") >= max(5, totals.toxic / 100)))
    )
    return sorted(row.word for row in word_counts.collect())


@dataclass(frozen=True)
class CascadeStep:
    """A rule in the cascade, with its cost per text and its rejection rate at that step."""

    rule: str
    seconds: float
    rejected_share: float


def plan_cascade(
    docs: DataFrame, rules: Mapping[str, Rule], sample_rows: int = SAMPLE_ROWS
) -> list[CascadeStep]:
    """Order the rules by profiling them on a sample of about `sample_rows` documents.

    Each step greedily picks the rule with the most rejections per second among the sampled texts
    that passed the base check and all previous steps, so no rejection is counted twice.
    """
    if not rules:
        return []

    def profile_rules(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].filter(~_compute_base_metrics(batch["text"])[1])
        reject_masks, costs = [], []
        for rule in rules.values() if len(texts) else ():
            start_time = time.thread_time()
            reject_masks.append(rule(texts))
            costs.append((time.thread_time() - start_time) / len(texts))
        return np.transpose(reject_masks).tolist(), [costs] * len(texts)

    sample = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0).select(
        sanitized_text()
    )
    results = map_slices(
        sample, profile_rules, "rejects array<boolean>, costs array<double>"
    ).collect()
    rejects = np.array([row.rejects for row in results], bool).reshape(-1, len(rules))
    costs = np.mean([row.costs for row in results] or np.zeros((1, len(rules))), axis=0)
    remaining, steps = dict(enumerate(rules)), []
    while remaining:
        reject_rates = rejects.sum(axis=0) / max(len(rejects), 1)
        best = max(
            remaining, key=lambda i: (reject_rates[i] / max(costs[i], 1e-12), -costs[i])
        )
        steps.append(
            CascadeStep(
                remaining.pop(best), float(costs[best]), float(reject_rates[best])
            )
        )
        rejects = rejects[~rejects[:, best]]
    return steps


def evaluate_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] | None = None,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Compute quality metrics and a pass/fail flag per text. Words are split on ASCII whitespace.

    Each output row has `doc_id`, `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank
    lines that duplicate an earlier line), `n_repeat_words` (words in 5-grams that occur more than
    once), `base_failed` (under 10 words, or over 20% repeated words), `kept` and `rejected_by`.
    `rejected_by` is `base` or the first rule to reject the text; if several rules would reject it,
    the value depends on their measured timings.

    A null text has no words and fails the base check. Rows are evaluated independently, regardless
    of id.
    """
    rules = default_rules() if rules is None else rules
    rule_order = [step.rule for step in plan_cascade(docs, rules, sample_rows)]

    def apply_rules(batch: pa.RecordBatch) -> Columns:
        metrics, base_failed = _compute_base_metrics(batch["text"])
        keep_mask = ~base_failed
        reasons = np.where(base_failed, "base", None)
        for name in rule_order:
            remaining = np.flatnonzero(keep_mask)
            if len(remaining):
                rejected = remaining[rules[name](batch["text"].take(remaining))]
                keep_mask[rejected], reasons[rejected] = False, name
        return batch["doc_id"], *metrics, base_failed, keep_mask, reasons

    long_fields = ", ".join(f"{name} long" for name in ("doc_id", *_METRIC_COLUMNS))
    schema = f"{long_fields}, base_failed boolean, kept boolean, rejected_by string"
    return map_slices(select_id_and_text(docs), apply_rules, schema)
