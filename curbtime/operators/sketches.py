"""Approximate aggregates from fixed-size sketches, for fast analysis of a very long history."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.operators.gates import null_nans
from curbtime.operators.lateness import LATE_FACTOR, MIN_ROUTE_TRIPS
from curbtime.operators.reports import MIN_ZONE_HOUR_TRIPS
from curbtime.schemas import LAST_LOCATION_ID, TRIP_COLUMNS

# KLL sketches of these sizes stay under 30 kB and 12 kB, with rank errors of up to 0.3% and 0.7%.
_DURATION_SKETCH_SIZE = 1000
_SPEED_SKETCH_SIZE = 400

# Number of equal quantile intervals used to estimate a route's late share.
_QUANTILE_STEPS = 400

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14

_ZONE_HOUR_KEYS = ["pu_location_id", "pickup_hour"]


def approx_route_reliability(
    trips: DataFrame, min_trips: int = MIN_ROUTE_TRIPS, factor: Decimal = LATE_FACTOR
) -> DataFrame:
    """Estimate each route's median and late share to about 1%, in one scan and one sketch shuffle.

    The late share is the fraction of the route's quantiles that exceed the lateness threshold.
    """
    steps = _QUANTILE_STEPS
    radix = LAST_LOCATION_ID + 1
    probabilities = ", ".join(f"{step / steps}D" for step in range(1, steps))
    scaled_duration = "bigint(rint(double(duration_min) * 100))"
    median = f"element_at(quantiles, {steps // 2})"
    late_quantile_count = (
        f"size(filter(quantiles, duration -> duration > {factor} * {median}))"
    )
    # Aggregating many sketches sorts by group, and radix sort requires a single numeric key.
    return (
        trips.groupBy(F.expr(f"pu_location_id * {radix} + do_location_id AS route"))
        .agg(
            F.expr("count(*) AS trips"),
            F.expr(
                f"kll_sketch_agg_bigint({scaled_duration}, {_DURATION_SKETCH_SIZE}) AS sketch"
            ),
        )
        .filter(f"trips >= {min_trips}")
        .selectExpr(
            "*",
            f"kll_sketch_get_quantile_bigint(sketch, array({probabilities})) AS quantiles",
        )
        .selectExpr(
            f"smallint(route DIV {radix}) AS pu_location_id",
            f"smallint(route % {radix}) AS do_location_id",
            "trips",
            f"{median} / 100 AS median_min",
            f"{late_quantile_count} / {steps} AS late_share",
        )
    )


def build_speed_sketches(trips: DataFrame) -> DataFrame:
    """Build a mergeable KLL sketch of speeds per pickup location, hour and source file."""
    pickup_hour = F.expr("hour(pickup_ts) AS pickup_hour")
    return trips.groupBy("pu_location_id", pickup_hour, "source_file").agg(
        F.expr("count(*) AS trips"),
        F.expr(
            f"kll_sketch_agg_double(double(avg_speed_mph), {_SPEED_SKETCH_SIZE}) AS sketch"
        ),
    )


def speed_percentiles(
    speed_sketches: DataFrame, min_trips: int = MIN_ZONE_HOUR_TRIPS
) -> DataFrame:
    """Estimate p10, p50 and p90 speeds per location and hour from `build_speed_sketches` output."""
    estimates = (
        f"kll_sketch_get_quantile_double(sketch, {percent / 100}D) AS p{percent}_mph"
        for percent in (10, 50, 90)
    )
    return (
        speed_sketches.groupBy(*_ZONE_HOUR_KEYS)
        .agg(
            F.expr("sum(trips) AS trips"),
            F.expr(f"kll_merge_agg_double(sketch, {_SPEED_SKETCH_SIZE}) AS sketch"),
        )
        .filter(f"trips >= {min_trips}")
        .selectExpr(*_ZONE_HOUR_KEYS, "trips", *estimates)
    )


def approx_distinct_trips(raw_trips: DataFrame) -> DataFrame:
    """Estimated distinct rows and location pairs per file, and overall under a null `source_file`.

    Far fewer distinct rows than rows points to a double load, fewer pairs to shrinking coverage.
    """
    # xxhash64 skips nulls, so include a bitmask of the null columns in the hash.
    null_mask = " | ".join(
        f"IF({name} IS NULL, {1 << i}, 0)" for i, name in enumerate(TRIP_COLUMNS)
    )
    has_pair = "pu_location_id IS NOT NULL AND do_location_id IS NOT NULL"
    hash_exprs = {
        "distinct_trips": f"xxhash64({', '.join(TRIP_COLUMNS)}, {null_mask})",
        "distinct_pairs": f"IF({has_pair}, xxhash64(pu_location_id, do_location_id), NULL)",
    }
    sketches = (
        f"hll_sketch_agg({name}, {_HLL_LOG_REGISTERS}) AS {name}" for name in hash_exprs
    )
    file_sketches = (
        null_nans(raw_trips)
        .selectExpr(
            "source_file", *(f"{expr} AS {name}" for name, expr in hash_exprs.items())
        )
        .groupBy("source_file")
        .agg(F.expr("count(*) AS raw_rows"), *map(F.expr, sketches))
    )
    # Each file also contributes to the grand total. This row ensures a total even for empty input.
    empty_total = raw_trips.sparkSession.sql(
        "SELECT string(NULL) AS source_file, 0L AS raw_rows"
    )
    estimates = (
        f"hll_sketch_estimate(hll_union_agg({name})) AS {name}" for name in hash_exprs
    )
    return (
        file_sketches.withColumn(
            "source_file", F.expr("explode(array(source_file, NULL))")
        )
        .unionByName(empty_total, allowMissingColumns=True)
        .groupBy("source_file")
        .agg(F.expr("sum(raw_rows) AS raw_rows"), *map(F.expr, estimates))
    )
