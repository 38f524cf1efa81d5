"""Exact medians and percentiles from histograms.

Clean durations and speeds have two decimal places and validated ranges, so a group has at most
23,901 distinct durations or 9,001 distinct speeds regardless of its trip count. Counting by value
first allows map-side aggregation and distributes skewed groups across all reducers. The counts are
additive, so they can be stored per file or kept as streaming state.

Each group's counts are then collected into one row with its size, `trips`, and its `histogram`, an
array of under 200 kB. Each entry is a 64-bit integer that packs the value, in hundredths, into the
high bits and its frequency into the low bits, so sorting the entries sorts by value. The statistics
are SQL expressions over these rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEDIAN_TYPE = "decimal(9,3)"

# Supports values up to 5,242.87 and frequencies up to 17 trillion per value and group.
FREQUENCY_BITS = 44

_FREQUENCY_SQL = f"(entry & {(1 << FREQUENCY_BITS) - 1})"


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and value, with its `frequency`."""
    return df.groupBy(*keys, value_col).agg(F.expr("count(*) AS frequency"))


def sum_value_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Sum frequencies by `keys` and `value_col`, dropping all other columns."""
    return counts.groupBy(*keys, value_col).agg(F.expr("sum(frequency) AS frequency"))


def build_histograms(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    min_trips: int = 1,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Return `trips`, `histogram` and the sums of `totals` per group of at least `min_trips`."""
    packed_entry = f"shiftleft(bigint(rint(double({value_col}) * 100)), {FREQUENCY_BITS}) + frequency"
    # This aggregation sorts by group. A leading hash lets comparisons resolve on the first key.
    sort_prefix = F.hash(F.lit(0), *keys).alias("sort_aid")
    return (
        counts.groupBy(sort_prefix, *keys)
        .agg(
            F.expr("sum(frequency) AS trips"),
            F.expr(f"sort_array(collect_list({packed_entry})) AS histogram"),
            *(F.sum(column).alias(column) for column in totals),
        )
        .filter(f"trips >= {min_trips}")
        .drop("sort_aid")
    )


def merge_histograms(histograms: str) -> str:
    """Return SQL that merges an array of histograms. The result may repeat a value."""
    return f"sort_array(flatten({histograms}))"


def _value_at_position(position: str) -> str:
    """Return SQL for the value, in hundredths, at a zero-based position in the sorted group.

    The accumulator starts at `-position` and adds each frequency. Once an entry would make it
    positive, it stores that entry and ignores the rest.
    """
    merge_expr = (
        f"IF(at > 0, at, IF(at + {_FREQUENCY_SQL} > 0, entry, at + {_FREQUENCY_SQL}))"
    )
    matched_entry = (
        f"aggregate(histogram, -bigint({position}), (at, entry) -> {merge_expr})"
    )
    return f"shiftright({matched_entry}, {FREQUENCY_BITS})"


def median() -> str:
    """Return SQL for the exact decimal median, averaging the two middle values for even counts."""
    middle_sum = f"{_value_at_position('(trips - 1) DIV 2')} + {_value_at_position('trips DIV 2')}"
    return f"CAST(({middle_sum}) * 0.005 AS {MEDIAN_TYPE})"


def percentile(fraction: Decimal) -> str:
    """Return SQL for the linearly interpolated percentile, as a double."""
    position = f"({fraction} * (trips - 1))"
    lower = _value_at_position(f"floor({position})")
    upper = _value_at_position(f"ceil({position})")
    return f"double((1 - {position} % 1) * {lower} + {position} % 1 * {upper}) / 100"


def count_above(threshold: str, histogram: str = "histogram") -> str:
    """Return SQL that counts values strictly above `threshold`, which is evaluated once per row."""
    count_expr = f"""aggregate({histogram}, 0L, (total, entry) ->
                    total + IF(shiftright(entry, {FREQUENCY_BITS}) > cut, {_FREQUENCY_SQL}, 0))"""
    return (
        f"transform(array(bigint(floor(100 * ({threshold})))), cut -> {count_expr})[0]"
    )
