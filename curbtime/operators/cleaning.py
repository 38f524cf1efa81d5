"""Convert raw rows to typed clean trips in one shuffle-free pass, for batch and streaming."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.functions.numbers import from_hundredths, nan_to_null, two_places
from curbtime.functions.times import micros_to_minute_hundredths
from curbtime.operators.gates import (
    GATE_INPUT_COLUMNS,
    accepted_rows,
    with_accepted_flag,
)
from curbtime.schemas import CLEAN_TRIPS, RAW_TRIPS


def _try_cast(value: str, sql_type: str) -> str:
    return f"try_cast({value} AS {sql_type})"


class _ColumnMapping(NamedTuple):
    """A clean column's source expression and optional cast, which yields null on failure."""

    source: str
    fit: Callable[[str, str], str] | None = None


_COLUMN_MAPPINGS = {
    "vendor_id": _ColumnMapping("vendor_id", _try_cast),
    "pickup_ts": _ColumnMapping("tpep_pickup_datetime"),
    "dropoff_ts": _ColumnMapping("tpep_dropoff_datetime"),
    "duration_min": _ColumnMapping(
        micros_to_minute_hundredths("elapsed_micros"), from_hundredths
    ),
    "passenger_count": _ColumnMapping(
        nan_to_null("rint(nullif(passenger_count, 0))"), _try_cast
    ),
    "trip_distance_mi": _ColumnMapping(nan_to_null("trip_distance"), two_places),
    "pu_location_id": _ColumnMapping("pu_location_id", _try_cast),
    "do_location_id": _ColumnMapping("do_location_id", _try_cast),
    "payment_type": _ColumnMapping("payment_type", _try_cast),
    "fare_amount": _ColumnMapping(nan_to_null("fare_amount"), two_places),
    "tip_amount": _ColumnMapping(nan_to_null("tip_amount"), two_places),
    "total_amount": _ColumnMapping(nan_to_null("total_amount"), two_places),
    "avg_speed_mph": _ColumnMapping(
        nan_to_null("IF(elapsed_micros > 0, implied_mph, NULL)"), two_places
    ),
    "source_file": _ColumnMapping("source_file"),
}

CLEAN_COLUMNS = tuple(_COLUMN_MAPPINGS)

# Raw columns required for cleaning; all others are dropped.
SOURCE_COLUMNS = tuple(
    name for name in RAW_TRIPS.names if name in GATE_INPUT_COLUMNS + CLEAN_COLUMNS
)

# Clean columns derived only from gate-validated raw columns, so their casts cannot overflow.
JOURNEY_COLUMNS = (
    "pickup_ts",
    "dropoff_ts",
    "duration_min",
    "trip_distance_mi",
    "pu_location_id",
    "do_location_id",
    "avg_speed_mph",
)


def _select_source_columns(
    df: DataFrame, columns: Iterable[str], *extra_columns: str
) -> DataFrame:
    source_exprs = (f"{_COLUMN_MAPPINGS[name].source} AS {name}" for name in columns)
    return df.selectExpr(*source_exprs, *extra_columns)


def _cast_to_clean_type(name: str) -> str:
    cast_fn = _COLUMN_MAPPINGS[name].fit
    return cast_fn(name, CLEAN_TRIPS.columns[name]) if cast_fn else name


def _cast_or_raise(name: str) -> str:
    if name in JOURNEY_COLUMNS or not _COLUMN_MAPPINGS[name].fit:
        return _cast_to_clean_type(name)
    message = (
        f"concat('{name} does not fit {CLEAN_TRIPS.columns[name]}: ', string({name}))"
    )
    return f"coalesce({_cast_to_clean_type(name)}, IF({name} IS NULL, NULL, raise_error({message})))"


def to_clean_columns(
    df: DataFrame, columns: Iterable[str] = CLEAN_COLUMNS, keep: Iterable[str] = ()
) -> DataFrame:
    """Derive clean `columns` from accepted rows with trip metrics, passing `keep` through."""
    cast_exprs = (f"{_cast_or_raise(name)} AS {name}" for name in columns)
    return _select_source_columns(df, columns, *keep).selectExpr(*cast_exprs, *keep)


def clean_trips(raw: DataFrame, columns: Iterable[str] = CLEAN_COLUMNS) -> DataFrame:
    """Return rows that pass the quality gates, cast to clean types, with duration and speed.

    Duplicates and out-of-range dates are kept. A passenger count of zero means unknown and becomes
    null. An accepted value that overflows its type fails the job rather than corrupting the data.
    `trip_id` is assigned when the trips are written to the table.
    """
    return to_clean_columns(accepted_rows(raw), columns)


def audit_constraints(raw: DataFrame) -> DataFrame:
    """Count violations of each clean table constraint, before and after the quality gates.

    Any `accepted_violations` would make the transform fail; this job only reports them.
    """
    checks = [("not_null", name, f"{name} IS NULL") for name in CLEAN_TRIPS.not_null]
    checks.append(("positive", "duration_min", "duration_min <= 0"))
    checks += [
        (
            "fits_type",
            name,
            f"{name} IS NOT NULL AND {_cast_to_clean_type(name)} IS NULL",
        )
        for name, mapping in _COLUMN_MAPPINGS.items()
        if mapping.fit
    ]
    bitmask = " | ".join(
        f"IF({cond}, {1 << bit}, 0)" for bit, (_, _, cond) in enumerate(checks)
    )
    counts_by_mask = (
        _select_source_columns(with_accepted_flag(raw), CLEAN_COLUMNS, "accepted")
        .groupBy("accepted", F.expr(bitmask).alias("breaches"))
        .count()
    )
    findings = ", ".join(
        f"""struct(
            '{rule}' AS rule,
            '{name}' AS column_name,
            coalesce(sum(getbit(breaches, {bit}) * count), 0) AS raw_violations,
            coalesce(sum(getbit(breaches, {bit}) * count) FILTER (WHERE accepted), 0)
                AS accepted_violations)""" for bit, (rule, name, _) in enumerate(checks)
    )
    return counts_by_mask.selectExpr(f"array({findings}) AS findings").selectExpr(
        "inline(findings)"
    )
