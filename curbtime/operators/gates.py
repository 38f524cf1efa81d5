"""The ten data quality gates that raw rows must pass to enter the clean table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.functions.numbers import nan_to_null
from curbtime.functions.times import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    micros_between,
)
from curbtime.schemas import FIRST_LOCATION_ID, LAST_LOCATION_ID, RAW_TRIPS

# Thresholds for a valid trip. Duration bounds are inclusive; distance and speed are exclusive.
MIN_MINUTES = 1
MAX_MINUTES = 240
MILES_LIMIT = 100
MPH_LIMIT = 90


class QualityGate(NamedTuple):
    """A SQL predicate on unrounded raw values. A row fails if it evaluates to false or null."""

    number: int
    name: str
    condition: str


_DURATION_RANGE_SQL = (
    f"{MIN_MINUTES * MICROS_PER_MINUTE} AND {MAX_MINUTES * MICROS_PER_MINUTE}"
)
_LOCATION_RANGE_SQL = f"{FIRST_LOCATION_ID} AND {LAST_LOCATION_ID}"

# Spark orders NaN above every number, so only lower bounds need a NaN check. Comparing the column
# directly lets predicate pushdown skip row groups.
QUALITY_GATES = (
    QualityGate(1, "has pickup time", "tpep_pickup_datetime IS NOT NULL"),
    QualityGate(2, "has dropoff time", "tpep_dropoff_datetime IS NOT NULL"),
    QualityGate(
        3, "ends after it starts", "tpep_dropoff_datetime > tpep_pickup_datetime"
    ),
    QualityGate(
        4, "believable duration", f"elapsed_micros BETWEEN {_DURATION_RANGE_SQL}"
    ),
    QualityGate(
        5, "covers some distance", "trip_distance > 0 AND NOT isnan(trip_distance)"
    ),
    QualityGate(6, "believable distance", f"trip_distance < {MILES_LIMIT}"),
    QualityGate(
        7, "valid pickup location", f"pu_location_id BETWEEN {_LOCATION_RANGE_SQL}"
    ),
    QualityGate(
        8, "valid dropoff location", f"do_location_id BETWEEN {_LOCATION_RANGE_SQL}"
    ),
    QualityGate(9, "not a refund", "total_amount >= 0 AND NOT isnan(total_amount)"),
    QualityGate(10, "believable speed", f"implied_mph < {MPH_LIMIT}"),
)

# Raw columns read by the gates. They are also enough to derive a trip's route, duration and speed.
GATE_INPUT_COLUMNS = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "pu_location_id",
    "do_location_id",
    "total_amount",
)

_PASSES_ALL_GATES = " AND ".join(gate.condition for gate in QUALITY_GATES)

# Bit n is set when gate n fails.
_FAILURE_BITMASK = " | ".join(
    f"IF({gate.condition}, 0, {1 << gate.number})" for gate in QUALITY_GATES
)
_GATE_NUMBERS = f"array{tuple(gate.number for gate in QUALITY_GATES)}"


def with_trip_metrics(raw: DataFrame) -> DataFrame:
    """Add unrounded `elapsed_micros` and `implied_mph` (null when the elapsed time is zero).

    Timestamp subtraction is the most expensive step in the gates, and the optimizer would inline a
    plain column into every predicate that uses it. A single-row `explode` evaluates it only once,
    which halves the scan cost. Predicates on stored columns are still pushed down.
    """
    elapsed = micros_between("tpep_pickup_datetime", "tpep_dropoff_datetime")
    hours = f"elapsed_micros / {MICROS_PER_SECOND} / 3600"
    return raw.selectExpr(
        "*", f"explode(array({elapsed})) AS elapsed_micros"
    ).selectExpr("*", f"try_divide(trip_distance, {hours}) AS implied_mph")


def accepted_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that pass every gate, with trip metrics added."""
    return with_trip_metrics(raw).filter(_PASSES_ALL_GATES)


def with_accepted_flag(raw: DataFrame) -> DataFrame:
    """Add trip metrics and a non-null `accepted` flag to every raw row."""
    return with_trip_metrics(raw).selectExpr(
        "*", f"coalesce({_PASSES_ALL_GATES}, false) AS accepted"
    )


def null_nans(raw: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column, since both mean a missing meter value."""
    return raw.selectExpr(
        *(
            f"{nan_to_null(name)} AS {name}" if sql_type == "double" else name
            for name, sql_type in raw.dtypes
        )
    )


def rejected_trips(raw: DataFrame) -> DataFrame:
    """Return raw rows that fail any gate, with `first_gate` and ascending `failed_gates`."""
    failed_gates = f"filter({_GATE_NUMBERS}, gate -> getbit(failures, gate) = 1)"
    return (
        with_trip_metrics(raw)
        .selectExpr("*", f"{_FAILURE_BITMASK} AS failures")
        .filter("failures != 0")
        .selectExpr("*", f"{failed_gates} AS failed_gates")
        .selectExpr(
            *RAW_TRIPS.names, "array_min(failed_gates) AS first_gate", "failed_gates"
        )
        .transform(null_nans)
    )


def gate_funnel(raw: DataFrame) -> DataFrame:
    """Per file and gate, count rows that fail it, fail it first, fail only it and remain after it.

    Rows are pre-aggregated by failure bitmask (at most 1,024 distinct values), so only those counts
    are exploded across the gates.
    """
    counts_by_mask = (
        with_trip_metrics(raw)
        .groupBy("source_file", F.expr(_FAILURE_BITMASK).alias("failures"))
        .count()
    )
    conditions = {
        "failed_rows": "(failures & gate_bit) != 0",
        "first_failed_rows": "failures % (2 * gate_bit) = gate_bit",
        "only_failed_rows": "failures = gate_bit",
        "remaining_rows": "failures % (2 * gate_bit) = 0",
    }
    return (
        counts_by_mask.selectExpr("*", f"explode({_GATE_NUMBERS}) AS gate_no")
        .selectExpr("*", "shiftleft(1, gate_no) AS gate_bit")
        .groupBy("source_file", "gate_no")
        .agg(
            *(
                F.expr(f"sum(IF({cond}, count, 0)) AS {name}")
                for name, cond in conditions.items()
            )
        )
    )
