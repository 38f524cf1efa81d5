"""Helpers for joins with skewed keys or mostly unmatched rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.operators.sieve import mark_possible_matches

# Caps the broadcast size. With four million ids, the false positive rate is about 1 in 30.
_ID_FILTER_WORDS = 1 << 19


def skew_join_totals(
    df: DataFrame, totals: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate on `keys` so that Spark's skew join optimization can apply.

    Adaptive query execution only splits a skewed join if both sides come directly from a shuffle,
    but an aggregate is already partitioned by its keys. Wrapping the join keys in no-op
    expressions forces another shuffle of the small side.
    """
    key_exprs = {key: F.greatest(key, key) for key in keys}
    return df.join(totals.withColumns(key_exprs), list(keys), how)


def prefilter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep rows whose `doc_id` is in `ids`, plus a few false positives, without shuffling `df`."""
    marked = mark_possible_matches(df, ids, "xxhash64(doc_id)", _ID_FILTER_WORDS)
    return marked.filter("may_match").drop("may_match")
