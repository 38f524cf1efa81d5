"""Dry runs that preview the impact of reloading files or changing quality gate thresholds."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from decimal import Decimal
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.functions.numbers import exact_ratio
from curbtime.functions.times import MICROS_PER_MINUTE
from curbtime.operators import gates, histograms
from curbtime.operators.lateness import (
    LATE_FACTOR,
    MIN_ROUTE_TRIPS,
    duration_counts,
    with_reliability,
)
from curbtime.schemas import ROUTE_KEYS

# Tunable thresholds, as (comparison a row must satisfy, current value).
GATE_LIMITS = {
    "min_minutes": ("minutes >=", gates.MIN_MINUTES),
    "max_minutes": ("minutes <=", gates.MAX_MINUTES),
    "miles": ("trip_distance <", gates.MILES_LIMIT),
    "mph": ("implied_mph <", gates.MPH_LIMIT),
}
GATES_WITH_LIMITS = (4, 6, 10)
LIMIT_SCALES = (0.5, 0.75, 1.5, 2.0)


def reload_impact(
    trips: DataFrame,
    replacements: DataFrame,
    source_files: Collection[str],
    min_trips: int = MIN_ROUTE_TRIPS,
    factor: Decimal = LATE_FACTOR,
) -> DataFrame:
    """Compare route metrics before and after reloading `source_files` with `replacements`.

    The `before` or `after` metrics are null if the route has fewer than `min_trips` trips on that
    side. Existing trips are scanned once: counts from unaffected files are reused for both sides.
    """
    tagged = trips.withColumn("goes", F.col("source_file").isin(list(source_files)))
    side_expr = "explode(IF(goes, array('before'), array('before', 'after'))) AS side"
    stored = (
        duration_counts(tagged, [*ROUTE_KEYS, "goes"])
        .selectExpr("*", side_expr)
        .drop("goes")
    )
    incoming = duration_counts(replacements).selectExpr("*", "'after' AS side")
    keys = [*ROUTE_KEYS, "side"]
    counts = histograms.sum_value_counts(
        stored.unionByName(incoming), keys, "duration_min"
    )
    sort_key = exact_ratio("late_trips", "trips")
    metrics = ["trips", "median_min", "late_share", "rank"]
    return (
        with_reliability(
            histograms.build_histograms(counts, keys, "duration_min", min_trips), factor
        )
        .selectExpr(
            "*",
            f"dense_rank() OVER (PARTITION BY side ORDER BY {sort_key} DESC) AS rank",
        )
        .groupBy(*ROUTE_KEYS)
        .agg(
            *(
                F.expr(
                    f"max({metric}) FILTER (WHERE side = '{side}') AS {metric}_{side}"
                )
                for metric, side in product(metrics, ("before", "after"))
            )
        )
    )


def gate_limit_sweep(
    raw: DataFrame, scales: Sequence[float] = LIMIT_SCALES
) -> DataFrame:
    """Compute accepted row counts and mean duration, scaling one threshold at a time by `scales`.

    If a small change adds or removes many rows, the threshold is rejecting valid trips rather than
    errors. Rows are grouped by a bitmask of the thresholds they pass, so one scan covers every
    scenario.
    """
    scales = sorted({1.0, *scales})
    bits = {scenario: 1 << i for i, scenario in enumerate(product(GATE_LIMITS, scales))}
    if len(bits) > 63:
        raise ValueError(
            f"At most {63 // len(GATE_LIMITS)} scales can be tried at once, 1 included"
        )
    bit_exprs, scenarios = [], []
    for (name, scale), bit in bits.items():
        comparison, threshold = GATE_LIMITS[name]
        required_mask = bit + sum(
            bits[other, 1.0] for other in GATE_LIMITS if other != name
        )
        bit_exprs.append(f"IF({comparison} {threshold * scale}D, {bit}L, 0L)")
        scenarios.append(
            f"struct('{name}', {scale}D, {threshold * scale}D, {required_mask}L)"
        )
    base_mask = sum(bits[name, 1.0] for name in GATE_LIMITS)
    fixed_checks = (
        gate.condition
        for gate in gates.QUALITY_GATES
        if gate.number not in GATES_WITH_LIMITS
    )
    scenario_expr = f"inline(array({', '.join(scenarios)})) AS (limit_name, scale, limit_value, needed)"
    return (
        gates.with_trip_metrics(raw)
        .filter(" AND ".join(fixed_checks))
        .selectExpr("*", f"elapsed_micros / {MICROS_PER_MINUTE} AS minutes")
        .groupBy(F.expr(" | ".join(bit_exprs)).alias("kept"))
        .agg(F.expr("count(*) AS rows"), F.expr("sum(minutes) AS minutes"))
        .selectExpr("*", scenario_expr)
        .selectExpr(
            "*",
            "kept & needed = needed AS would",
            f"kept & {base_mask} = {base_mask} AS does",
        )
        .groupBy("limit_name", "scale", "limit_value")
        .agg(
            F.expr("sum(int(would) * rows) AS accepted_rows"),
            F.expr("sum((int(would) - int(does)) * rows) AS rows_gained"),
            F.expr(
                "sum(IF(would, minutes, 0)) / sum(IF(would, rows, NULL)) AS avg_duration_min"
            ),
        )
    )
