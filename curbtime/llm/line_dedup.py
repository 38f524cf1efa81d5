"""Deduplicate runs of consecutive lines by winnowing, using only built-in DataFrame functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes each n-gram of lines and keeps the minimum
hash in each sliding window. Identical runs that span a window select the same fingerprint, so
joining on fingerprints finds every duplicate while shuffling only their positions. Runs shorter
than a window are fingerprinted directly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbtime.llm.documents import doc_id, deduplicate_by_id
from curbtime.llm.joins import skew_join_totals
from curbtime.storage.scratch import materialize

WINDOW_LINES = 3
GRAM_LINES = 2
# A repeat shorter than a window is significant if it has this many characters or occurrences.
SIGNIFICANT_REPEAT_CHARS = 20
SIGNIFICANT_REPEAT_COUNT = 3


def _map_sliding_windows(
    array_col: str, width: int, func: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of `func(window, index)` for each sliding window of `width` elements."""
    starts = F.slice(array_col, 1, F.greatest(F.size(array_col) - width + 1, F.lit(0)))
    return F.transform(
        starts, lambda _, index: func(F.slice(array_col, index + 1, width), index)
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return each document's non-blank `lines` as structs of line number, hash and length."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        entry = F.struct(
            line_number.alias("number"),
            F.xxhash64(line).alias("hash"),
            F.length(line).alias("chars"),
        )
        return F.when(line.rlike(r"\S"), entry)

    lines = F.array_compact(F.transform(F.split("text", "\n"), to_line_struct))
    return docs.filter(F.col("doc_id").isNotNull()).select(
        doc_id(), lines.alias("lines")
    )


def _winnow_fingerprints(
    line_hashes: DataFrame, min_lines: int, gram_lines: int
) -> DataFrame:
    """Return one row per window minimum, with the context lines needed to extend a match."""
    context_lines = min_lines - gram_lines

    def leftmost_min_index(window: Column, index: Column) -> Column:
        return index + F.array_position(window, F.array_min(window)).cast("int") - 1

    def with_context(position: Column) -> Column:
        start = F.greatest(position - context_lines, F.lit(0))
        context = F.slice("lines", start + 1, position + min_lines - start)
        return F.struct(
            F.get("grams", position).alias("fingerprint"), context.alias("context")
        )

    ngram_hashes = _map_sliding_windows(
        "lines", gram_lines, lambda ngram, _: F.xxhash64(ngram["hash"])
    )
    min_positions = F.array_distinct(
        _map_sliding_windows("grams", context_lines + 1, leftmost_min_index)
    )
    return line_hashes.withColumn("grams", ngram_hashes).select(
        "doc_id", F.inline(F.transform(min_positions, with_context))
    )


def _find_candidate_runs(fingerprints: DataFrame, min_lines: int) -> DataFrame:
    """Return candidate duplicate runs of `min_lines` lines. Longer repeats are unions of these.

    Each repeated fingerprint is extended left and right into every run that contains it.
    """

    def to_run_struct(run: Column, _: Column) -> Column:
        return F.struct(
            run["hash"].alias("run"),
            F.array_min(run["number"]).alias("first_line"),
            F.array_max(run["number"]).alias("last_line"),
        )

    repeat_counts = fingerprints.groupBy("fingerprint").count().filter("count > 1")
    return skew_join_totals(
        fingerprints, repeat_counts, "fingerprint", how="left_semi"
    ).select(
        "doc_id",
        F.inline(_map_sliding_windows("context", min_lines, to_run_struct)),
        F.lit(True).alias("telling"),
    )


def _find_short_repeats(line_hashes: DataFrame) -> DataFrame:
    """Return repeated runs shorter than a window, with `telling` flagging the significant ones."""

    def to_run_struct(run: Column, _: Column) -> Column:
        char_count = F.aggregate(run["chars"], F.lit(0), lambda acc, x: acc + x)
        return F.struct(
            F.xxhash64(run["hash"]).alias("fingerprint"),
            F.array_min(run["number"]).alias("first_line"),
            F.array_max(run["number"]).alias("last_line"),
            (
                (char_count >= SIGNIFICANT_REPEAT_CHARS)
                | (F.size(run) == F.size("lines"))
            ).alias("telling"),
        )

    runs_by_width = (
        _map_sliding_windows("lines", width, to_run_struct)
        for width in range(1, WINDOW_LINES)
    )
    runs = line_hashes.select("doc_id", F.inline(F.concat(*runs_by_width)))
    repeat_counts = runs.groupBy("fingerprint").count().filter("count > 1")
    return skew_join_totals(runs, repeat_counts, "fingerprint").select(
        "doc_id",
        F.array("fingerprint").alias("run"),
        "first_line",
        "last_line",
        (F.col("telling") | (F.col("count") >= SIGNIFICANT_REPEAT_COUNT)).alias(
            "telling"
        ),
    )


def _find_duplicate_runs(
    docs: DataFrame, min_lines: int | None, gram_lines: int
) -> DataFrame:
    """Return the runs to remove, joining each only to its first occurrence, not to every copy."""
    window_lines = WINDOW_LINES if min_lines is None else min_lines
    if not 1 <= gram_lines <= window_lines:
        raise ValueError("gram_lines must be between 1 and min_lines")
    line_hashes = materialize(_hash_lines(docs), "line-hashes")
    fingerprints = materialize(
        _winnow_fingerprints(line_hashes, window_lines, gram_lines), "line-fingerprints"
    )
    runs = _find_candidate_runs(fingerprints, window_lines)
    if min_lines is None:
        runs = runs.unionByName(_find_short_repeats(line_hashes))
    runs = materialize(runs, "line-runs")
    position = F.struct("doc_id", "first_line")
    first_occurrences = runs.groupBy("run").agg(F.min(position).alias("earliest"))
    return skew_join_totals(runs.filter("telling"), first_occurrences, "run").filter(
        position > F.col("earliest")
    )


def _deduplicate_lines(
    docs: DataFrame, min_lines: int | None, gram_lines: int
) -> DataFrame:
    """Return each document as `row`, with its `kept` text, `removed_lines` and `source_doc_ids`."""
    docs = deduplicate_by_id(docs)
    line_numbers = F.flatten(F.collect_list(F.sequence("first_line", "last_line")))
    removals = (
        _find_duplicate_runs(docs, min_lines, gram_lines)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.array_distinct(line_numbers)).alias("removed_lines"),
            F.sort_array(F.collect_set("earliest.doc_id")).alias("source_doc_ids"),
        )
    )
    retained_lines = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    deduped_text = F.array_join(
        F.transform(retained_lines, lambda i: F.get("lines", i)), "\n"
    )
    has_removals = F.col("removed_lines").isNotNull()
    return (
        docs.select(doc_id(), F.struct("*").alias("row"))
        .join(removals, "doc_id", "left")
        .withColumn("lines", F.when(has_removals, F.split("row.text", "\n")))
        .withColumn(
            "kept", F.when(has_removals, deduped_text).otherwise(F.col("row.text"))
        )
    )


def find_repeated_lines(
    docs: DataFrame, min_lines: int | None = None, gram_lines: int = GRAM_LINES
) -> DataFrame:
    """Remove every run of one or more lines that also starts earlier in the corpus.

    Coincidental repeats are kept: runs of one or two lines that have fewer than
    `SIGNIFICANT_REPEAT_CHARS` characters, occur fewer than `SIGNIFICANT_REPEAT_COUNT` times and are
    not the whole document. If `min_lines` is set, a repeat is instead removed if and only if it has
    at least that many lines.

    Occurrences are ordered by document id, then line number. Runs are matched against the original
    input and may overlap. Lines are split on `\\n` and compared exactly. Blank lines neither count
    towards a run nor break it, and are removed with an enclosing run. `gram_lines`, the number of
    lines per fingerprint, affects performance but not the result.

    Returns one row per document with `doc_id`, the remaining `text`, `n_removed_lines`, the
    zero-based line numbers in `removed_lines`, and the `source_doc_ids` of their first occurrences.
    Null texts stay null. Rows are deduplicated by id; rows with a null id are returned unchanged.
    """
    removed_lines = F.coalesce("removed_lines", F.array())
    return _deduplicate_lines(
        docs.select("doc_id", "text"), min_lines, gram_lines
    ).select(
        "doc_id",
        F.col("kept").alias("text"),
        F.size(removed_lines).cast("long").alias("n_removed_lines"),
        removed_lines.alias("removed_lines"),
        F.coalesce("source_doc_ids", F.array()).alias("source_doc_ids"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_lines: int | None = None, gram_lines: int = GRAM_LINES
) -> DataFrame:
    """Remove repeated lines as in `find_repeated_lines` and drop documents that become empty.

    All columns are preserved. Documents that were already null or blank are kept.
    """
    return (
        _deduplicate_lines(docs, min_lines, gram_lines)
        .select(
            F.col("row").withField("text", F.col("kept")).alias("row"), "removed_lines"
        )
        .select(F.inline(F.when(_has_content(), F.array("row"))))
    )


def _has_content() -> Column:
    # Used in a generator: a filter would be pushed below `lines` and split the text once per line.
    return F.col("removed_lines").isNull() | F.col("row.text").rlike(r"\S")
