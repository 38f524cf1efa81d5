"""Fixed-size random samples of trips, stratified by route."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.operators.lateness import MIN_ROUTE_TRIPS
from curbtime.schemas import ROUTE_KEYS

# The probability that the pre-filter leaves a route with too few candidates is below exp(-margin).
_OVERSAMPLING_MARGIN = 70


def route_trip_sample(
    trips: DataFrame,
    sample_size: int = 50,
    seed: int = 0,
    min_trips: int = MIN_ROUTE_TRIPS,
) -> DataFrame:
    """Sample `sample_size` trips uniformly without replacement from each route with enough trips.

    Each trip gets a random sort key derived from `seed`, its values and its index among its
    duplicates, and the lowest keys per route are selected. The sample is therefore deterministic
    and independent of storage layout. Duplicates are counted first and only their lowest
    `sample_size` keys are generated, in ascending order, so heavily duplicated rows stay cheap.
    Keys too high to be selected are filtered out before the sort
    (Meng, "Scalable Simple Random Sampling and Stratified Sampling", 2013).
    """
    expected_candidates = (
        sample_size
        + _OVERSAMPLING_MARGIN
        + math.sqrt(_OVERSAMPLING_MARGIN**2 + 2 * _OVERSAMPLING_MARGIN * sample_size)
    )
    route_counts = (
        trips.groupBy(*ROUTE_KEYS)
        .agg(F.expr("count(*) AS route_trips"))
        .filter(f"route_trips >= {min_trips}")
    )
    output_columns = ["pickup_ts", "duration_min", "source_file"]
    columns_sql = ", ".join([*ROUTE_KEYS, *output_columns])
    uniform = f"(shiftrightunsigned(xxhash64({seed}L, {columns_sql}, n), 11) + 1) / {2.0**53}D"
    # The gaps between exponential order statistics are themselves exponentially distributed.
    order_statistic = f"aggregate(sequence(0L, copy), 0D, (sum, n) -> sum - ln({uniform}) / (count - n))"
    row_number = f"row_number() OVER (PARTITION BY {', '.join(ROUTE_KEYS)} ORDER BY draw, {columns_sql})"
    return (
        trips.join(F.broadcast(route_counts), ROUTE_KEYS)
        .groupBy(*ROUTE_KEYS, "route_trips", *output_columns)
        .count()
        .selectExpr(
            "*", f"explode(sequence(0L, least(count, {sample_size}) - 1)) AS copy"
        )
        .selectExpr("*", f"-expm1(-{order_statistic}) AS draw")
        .filter(f"draw * route_trips <= {expected_candidates}D")
        .selectExpr("*", f"{row_number} AS place")
        .filter(f"place <= {sample_size}")
        .select(*ROUTE_KEYS, "route_trips", *output_columns)
    )
