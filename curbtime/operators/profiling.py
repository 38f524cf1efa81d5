"""Per-file data profiles that detect value drift, which column name checks cannot catch."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.functions.filenames import parse_file_month
from curbtime.functions.numbers import exact_ratio, nan_to_null
from curbtime.functions.times import month_index, month_start
from curbtime.operators.gates import with_accepted_flag
from curbtime.operators.lateness import duration_counts
from curbtime.schemas import TRIP_COLUMNS
from curbtime.storage.scratch import checkpoint_reliably

NUMERIC_COLUMNS = [
    name for name, sql_type in TRIP_COLUMNS.items() if sql_type in ("bigint", "double")
]


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """Compute null, zero, negative and exact distinct counts and range per file and numeric column.

    All metrics are derived from value counts. Trip columns have low cardinality, so map-side
    aggregation reduces sixteen rows per trip to a few thousand per task.
    """
    value_exprs = ", ".join(nan_to_null(f"double({name})") for name in NUMERIC_COLUMNS)
    # Group by the low 11 bits too, to distinguish large integers that cast to the same double.
    low_bits_cases = " ".join(
        f"WHEN {position} THEN {name} & 2047"
        for position, name in enumerate(NUMERIC_COLUMNS)
        if TRIP_COLUMNS[name] == "bigint"
    )
    return (
        raw.selectExpr("*", f"posexplode(array({value_exprs})) AS (position, value)")
        .groupBy(
            "source_file",
            "position",
            "value",
            F.expr(f"CASE position {low_bits_cases} ELSE 0 END"),
        )
        .count()
        .groupBy(
            "source_file",
            F.expr(f"array{tuple(NUMERIC_COLUMNS)}[position] AS column_name"),
        )
        .agg(
            F.expr("sum(count) AS raw_rows"),
            F.expr("sum(IF(value IS NULL, count, 0)) AS null_rows"),
            F.expr("sum(IF(value = 0, count, 0)) AS zero_rows"),
            F.expr("sum(IF(value < 0, count, 0)) AS negative_rows"),
            F.expr("count(value) AS distinct_values"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
        )
    )


def vendor_quality(raw: DataFrame) -> DataFrame:
    """Count rejected, unknown-passenger-count and store-and-forward rows per file and meter vendor.

    `quality_rank` ranks the vendors within each file by share of rejected rows, lowest first.
    """
    is_passenger_count_unknown = "coalesce(nanvl(passenger_count, 0), 0) = 0"
    rejected_share = exact_ratio("rejected_rows", "raw_rows")
    return (
        with_accepted_flag(raw)
        .groupBy("source_file", "vendor_id")
        .agg(
            F.expr("count(*) AS raw_rows"),
            F.expr("count_if(NOT accepted) AS rejected_rows"),
            F.expr(f"count_if({is_passenger_count_unknown}) AS unknown_passenger_rows"),
            F.expr("count_if(trim(store_and_fwd_flag) IN ('Y', 'y')) AS held_rows"),
        )
        .selectExpr(
            "source_file",
            "vendor_id",
            "raw_rows",
            "rejected_rows",
            "rejected_rows / raw_rows AS rejected_share",
            "unknown_passenger_rows",
            "held_rows",
            f"rank() OVER (PARTITION BY source_file ORDER BY {rejected_share}) AS quality_rank",
        )
    )


def out_of_month_trips(trips: DataFrame) -> DataFrame:
    """Summarize each file's trips by reporting lag, in months from pickup to the file's month.

    `months_late` is negative for pickups after the file's month, and null if the file name has no
    month.
    """
    return (
        trips.groupBy("source_file", F.expr(f"{month_start('pickup_ts')} AS month"))
        .agg(
            F.expr("count(*) AS trips"),
            F.expr("min(pickup_ts) AS first_pickup"),
            F.expr("max(pickup_ts) AS last_pickup"),
        )
        .selectExpr("*", f"{parse_file_month('source_file')} AS file_month")
        .groupBy(
            "source_file",
            F.expr(
                f"{month_index('file_month')} - {month_index('month')} AS months_late"
            ),
        )
        .agg(
            F.expr("sum(trips) AS trips"),
            F.expr(
                "sum(trips) / sum(sum(trips)) OVER (PARTITION BY source_file) AS file_share"
            ),
            F.expr("min(first_pickup) AS first_pickup"),
            F.expr("max(last_pickup) AS last_pickup"),
        )
    )


def duration_shift_between_files(trips: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between the durations of consecutive files.

    `shift` is the maximum absolute difference between the two cumulative distributions, and
    `at_duration_min` is the smallest duration at which it occurs. Differences are compared as
    integers over a common denominator.
    """
    counts = checkpoint_reliably(duration_counts(trips, ["source_file"]))
    file_pairs = (
        counts.groupBy("source_file")
        .agg(F.expr("sum(frequency) AS trips"))
        .selectExpr(
            "source_file",
            "lag(source_file) OVER (ORDER BY source_file) AS previous_file",
            "trips",
            "lag(trips) OVER (ORDER BY source_file) AS previous_trips",
        )
    )
    # Weight each file's counts by the other file's trip count, with opposite signs, so that the
    # running sum gives the scaled CDF difference.
    file_weights = file_pairs.selectExpr(
        "*",
        "stack(2, source_file, previous_trips, previous_file, -trips) AS (side, weight)",
    )
    scaled_cdf_diff = """abs(sum(CAST(frequency AS decimal(18,0)) * CAST(weight AS decimal(18,0)))
                 OVER (PARTITION BY source_file ORDER BY duration_min))"""
    return (
        file_weights.join(counts.withColumnRenamed("source_file", "side"), "side")
        .selectExpr("*", f"{scaled_cdf_diff} AS gap")
        .groupBy(*file_pairs.columns)
        .agg(F.expr("max(struct(gap, -duration_min AS earliness)) AS widest"))
        .selectExpr(
            "source_file",
            "previous_file",
            "trips",
            "double(widest.gap) / (double(trips) * previous_trips) AS shift",
            "IF(previous_file IS NULL, NULL, -widest.earliness) AS at_duration_min",
        )
    )


def file_coverage_gaps(
    raw: DataFrame, min_volume_ratio: Decimal = Decimal("0.25")
) -> DataFrame:
    """Find runs of consecutive empty or low-volume days within each file's month.

    A truncated file passes every schema and row-level check but still biases the trend. A day is
    low-volume if its row count is below `min_volume_ratio` times `usual_rows`, the median daily
    count. The median is weighted by row count so that many low-volume days do not skew it. A file
    with no rows in its month is reported as one gap. Files with no month in their name are excluded.
    """
    in_month_counts = (
        "collect_list(struct(day, count)) FILTER (WHERE trunc(day, 'month') = month)"
    )
    daily_counts_by_file = (
        raw.groupBy("source_file", F.expr("date(tpep_pickup_datetime) AS day"))
        .count()
        .selectExpr("*", f"{parse_file_month('source_file')} AS month")
        .groupBy("source_file", "month")
        .agg(F.expr(f"map_from_entries({in_month_counts}) AS counts"))
    )
    row_number = "row_number() OVER (PARTITION BY source_file ORDER BY day)"
    weighted_median = "percentile(rows, 0.5, coalesce(rows, 0))"
    return (
        daily_counts_by_file.selectExpr(
            "*", "explode(sequence(0, day(last_day(month)) - 1)) AS passed"
        )
        .selectExpr(
            "source_file", "month + passed AS day", "counts[month + passed] AS rows"
        )
        .selectExpr(
            "*", f"{weighted_median} OVER (PARTITION BY source_file) AS usual_rows"
        )
        .filter(f"rows IS NULL OR rows < {min_volume_ratio} * usual_rows")
        .selectExpr("*", f"day - {row_number} AS stretch")
        .groupBy("source_file", "usual_rows", "stretch")
        .agg(
            F.expr("min(day) AS first_date"),
            F.expr("max(day) AS last_date"),
            F.expr("int(count(*)) AS days"),
            F.expr("coalesce(sum(rows), 0) AS raw_rows"),
        )
        .select(
            "source_file", "first_date", "last_date", "days", "raw_rows", "usual_rows"
        )
    )
