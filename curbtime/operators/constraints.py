"""Enforce not-null, check and primary key constraints, which Parquet does not enforce itself."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbtime.schemas import TableSpec

_INTEGER_TYPES = ("smallint", "int", "bigint")


class ConstraintViolationError(ValueError):
    """Raised when rows violate the constraints of their target table."""


def _row_violation_conditions(spec: TableSpec) -> dict[str, str]:
    """Map each row-level constraint to a SQL predicate that matches violating rows."""
    not_null_columns = (*spec.not_null, *filter(None, [spec.primary_key]))
    null_checks = {
        f"{name} is not null": f"{name} IS NULL" for name in not_null_columns
    }
    return null_checks | {
        rule: f"NOT ({condition})" for rule, condition in spec.checks.items()
    }


def violation_counts(spec: TableSpec) -> dict[str, Column]:
    """Map each row-level constraint to an aggregate expression that counts its violations."""
    return {
        rule: F.expr(f"count_if({cond})")
        for rule, cond in _row_violation_conditions(spec).items()
    }


def raise_on_violations(counts: Mapping[str, int]) -> None:
    """Raise `ConstraintViolationError` listing the constraints with nonzero counts, if any."""
    if violations := [
        f"'{rule}' ({count} rows)" for rule, count in counts.items() if count
    ]:
        raise ConstraintViolationError(f"Rows break the rules {', '.join(violations)}")


def count_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count violations in a single scan, returning one row with a column per constraint in `spec`.

    Integer keys are checked for uniqueness with 64-bit bitmaps. This is exact, and for dense ids
    such as `trip_id` it shuffles only one row per 64 keys.
    """
    row_checks = violation_counts(spec)
    counts = [count.alias(rule) for rule, count in row_checks.items()]
    key = spec.primary_key
    if key is None:
        return df.agg(*counts)
    if spec.columns[key] in _INTEGER_TYPES:
        bucket = f"shiftright({key}, 6)"
        distinct_count = f"bit_count(bit_or(shiftleft(1L, int({key} & 63))))"
    else:
        bucket = key
        distinct_count = f"least(count({key}), 1)"
    unique_rule = f"{key} is unique"
    return (
        df.groupBy(F.expr(bucket))
        .agg(*counts, F.expr(f"count({key}) - {distinct_count}").alias(unique_rule))
        .agg(
            *(
                F.expr(f"coalesce(sum(`{rule}`), 0)").alias(rule)
                for rule in [*row_checks, unique_rule]
            )
        )
    )


def enforce_constraints(df: DataFrame, spec: TableSpec) -> None:
    """Validate `df` against `spec`, raising `ConstraintViolationError` with all failed checks."""
    any_violation = " OR ".join(_row_violation_conditions(spec).values())
    # With no primary key, file statistics can usually rule out violations without reading any rows.
    if not any_violation or (
        spec.primary_key is None and not df.filter(any_violation).count()
    ):
        return
    raise_on_violations(count_violations(df, spec).collect()[0].asDict())
