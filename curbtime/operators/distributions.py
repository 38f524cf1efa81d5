"""Iterative statistics on per-route duration distributions.

Spark aggregates trips into one histogram per route, with at most 23,901 entries. The iterative
algorithms then run on those arrays within each task, with no further shuffle.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.operators.histograms import FREQUENCY_BITS
from curbtime.operators.lateness import (
    LATE_FACTOR,
    MIN_ROUTE_TRIPS,
    duration_histograms,
)
from curbtime.operators.reports import TOP_N_ROUTES
from curbtime.schemas import ROUTE_KEYS

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROUTE_SCHEMA = "pu_location_id smallint, do_location_id smallint, trips bigint"


def _iter_route_histograms(
    batch: pd.DataFrame,
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Yield each route's ids and trip count, sorted durations (in 1/100 min) and frequencies."""
    for *route, histogram in batch.itertuples(index=False):
        yield route, *np.divmod(histogram, 1 << FREQUENCY_BITS)


def sigma_clip(
    values: np.ndarray, frequencies: np.ndarray, num_stddevs: int
) -> tuple[int, float, float, int]:
    """Remove outliers until convergence and return the count, mean, stddev and clipping rounds.

    Only rounds that remove values are counted. The retained values are always a contiguous range of
    the sorted input, so each round needs just two binary searches and prefix sums. The sums are
    arbitrary-precision integers, which makes the threshold comparison exact.
    """
    exact_values = values.astype(object)
    weights = frequencies.astype(object)
    prefix_sums = [
        np.append(0, np.cumsum(weights * exact_values**power)) for power in range(3)
    ]
    start, stop, rounds = 0, len(values), 0
    while True:
        count, total, sum_squares = (sums[stop] - sums[start] for sums in prefix_sums)
        scaled_variance = count * sum_squares - total * total
        margin = math.isqrt(num_stddevs**2 * scaled_variance)
        lower_bound = -((margin - total) // count)
        upper_bound = (total + margin) // count
        inlier_range = (
            max(start, np.searchsorted(values, lower_bound, "left")),
            min(stop, np.searchsorted(values, upper_bound, "right")),
        )
        if inlier_range == (start, stop):
            return count, total / count, math.sqrt(scaled_variance) / count, rounds
        (start, stop), rounds = inlier_range, rounds + 1


def clipped_route_baseline(
    trips: DataFrame, num_stddevs: int = 3, min_trips: int = MIN_ROUTE_TRIPS
) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation of each route's duration.

    The quality gates use global thresholds; this catches route-level outliers, such as an hour-long
    trip on a five-minute route.
    """

    def clip_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                (*route, *sigma_clip(durations, frequencies, num_stddevs))
                for route, durations, frequencies in _iter_route_histograms(batch)
            )

    schema = f"{_ROUTE_SCHEMA}, kept_trips bigint, mean_min double, stddev_min double, rounds int"
    minute_columns = {
        name: F.expr(f"{name} / 100") for name in ("mean_min", "stddev_min")
    }
    route_histograms = duration_histograms(trips, ROUTE_KEYS, min_trips)
    return route_histograms.mapInPandas(clip_batches, schema).withColumns(
        minute_columns
    )


def bootstrap_late_counts(
    values: np.ndarray,
    frequencies: np.ndarray,
    factor: Fraction,
    num_resamples: int,
    rng: np.random.Generator,
) -> tuple[int, np.ndarray]:
    """Return the observed late count and the late count of each same-size bootstrap resample.

    Resamples are never materialized. Each is equivalent to n uniform draws mapped through the
    inverse CDF. The two middle order statistics are beta-distributed, and the draws above them are
    uniform on the remaining interval, so the count above the late threshold is binomial. This is
    exact, and its cost does not grow with n.
    """
    cumulative_counts = np.cumsum(frequencies)
    size = int(cumulative_counts[-1])
    lower_rank = (size + 1) // 2
    upper_rank = size // 2 + 1

    def value_at(rank: np.ndarray | int) -> np.ndarray:
        return values[np.searchsorted(cumulative_counts, np.minimum(rank, size))]

    def count_on_time(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        threshold = (lower + upper) * factor.numerator // (2 * factor.denominator)
        return cumulative_counts[np.searchsorted(values, threshold, "right") - 1]

    lower = upper = rng.beta(lower_rank, size - lower_rank + 1, num_resamples) * size
    if upper_rank > lower_rank:
        upper = lower + (size - lower) * rng.beta(1, size - lower_rank, num_resamples)
    cutoff = count_on_time(value_at(lower), value_at(upper))
    p_late = np.where(cutoff > upper, size - cutoff, 0) / np.where(
        cutoff > upper, size - upper, 1
    )
    late_counts = np.where(
        cutoff >= upper, rng.binomial(size - upper_rank, p_late), size - lower_rank
    )
    return (
        size - int(count_on_time(value_at(lower_rank), value_at(upper_rank))),
        late_counts,
    )


def route_rank_stability(
    trips: DataFrame,
    top: int = TOP_N_ROUTES,
    num_resamples: int = 400,
    seed: int = 0,
    min_trips: int = MIN_ROUTE_TRIPS,
    factor: Decimal = LATE_FACTOR,
) -> DataFrame:
    """Bootstrap the probability that each route ranks among the `top` least reliable.

    Each route is resampled independently and its median recomputed, then Spark ranks the routes
    within each resample. With 400 resamples the standard error of `top_probability` is at most
    0.025.
    """
    ratio = Fraction(str(factor))

    def bootstrap_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for route, durations, frequencies in _iter_route_histograms(batch):
                rng = np.random.default_rng([seed, *route])
                counts = bootstrap_late_counts(
                    durations, frequencies, ratio, num_resamples, rng
                )
                rows.append((*route, *counts))
            yield pd.DataFrame(rows)

    rank_expr = "rank() OVER (PARTITION BY resample ORDER BY late / trips DESC)"
    return (
        duration_histograms(trips, ROUTE_KEYS, min_trips)
        .mapInPandas(
            bootstrap_batches,
            f"{_ROUTE_SCHEMA}, late_trips bigint, resampled array<bigint>",
        )
        .selectExpr(
            *ROUTE_KEYS,
            "trips",
            "late_trips",
            "posexplode(resampled) AS (resample, late)",
        )
        .selectExpr("*", f"{rank_expr} <= {top} AS on_top")
        .groupBy(*ROUTE_KEYS, "trips", F.expr("late_trips / trips AS late_share"))
        .agg(F.expr(f"count_if(on_top) / {num_resamples} AS top_probability"))
    )
