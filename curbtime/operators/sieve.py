"""A Bloom filter implemented as a broadcast table, to drop non-matching rows before a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum filter size in 64-bit words, regardless of key count. The false positive rate is 1% at
# 10 million keys and rises with more keys, but there are never false negatives.
MAX_WORDS = 1 << 21


def _word_index_sql(hash_expr: str, num_words: int) -> str:
    return f"pmod(shiftright({hash_expr}, 24), {num_words})"


def _bitmask_sql(hash_expr: str) -> str:
    shifts = (
        f"int(shiftright({hash_expr}, {offset}) & 63)" for offset in (0, 6, 12, 18)
    )
    return " | ".join(f"shiftleft(1L, {shift})" for shift in shifts)


def mark_possible_matches(
    df: DataFrame, keys: DataFrame, hash_expr: str, num_words: int = MAX_WORDS
) -> DataFrame:
    """Add `may_match`, which is true for every row whose 64-bit `hash_expr` occurs in `keys`."""
    word_index = f"{_word_index_sql(hash_expr, num_words)} AS sieve_word"
    bloom_filter = keys.groupBy(F.expr(word_index)).agg(
        F.expr(f"bit_or({_bitmask_sql(hash_expr)}) AS sieve_bits")
    )
    return (
        df.selectExpr("*", word_index)
        .join(F.broadcast(bloom_filter), "sieve_word", "left")
        .selectExpr(
            "*", f"(({_bitmask_sql(hash_expr)}) & ~sieve_bits) <=> 0 AS may_match"
        )
        .drop("sieve_word", "sieve_bits")
    )


def filter_possible_matches(
    df: DataFrame, keys: DataFrame, hash_expr: str
) -> DataFrame:
    """Return the rows that pass a Bloom filter built from `keys`, including false positives."""
    return (
        mark_possible_matches(df, keys, hash_expr).filter("may_match").drop("may_match")
    )
