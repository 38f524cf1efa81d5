"""DuckDB CTEs for clean trips, routes and lateness, shared by the jobs' reference queries."""

from __future__ import annotations

from collections.abc import Mapping

from curbtime.schemas import CLEAN_TRIPS, RAW_TRIPS, TRIP_COLUMNS
from curbtime.sources.tables import DELIVERED_COLUMN_NAMES

TRIP_COLUMNS_SQL = ", ".join(TRIP_COLUMNS)
CLEAN_COLUMNS_SQL = ", ".join(name for name in CLEAN_TRIPS.names if name != "trip_id")
ROUTE_SQL = "pu_location_id, do_location_id"


def _select_raw_rows_sql(table: str, column_mapping: Mapping[str, str]) -> str:
    def column_sql(name: str) -> str:
        source_column = column_mapping.get(name, name)
        if RAW_TRIPS.columns[name] != "double":
            return source_column
        # DuckDB evaluates isnan() from Parquet statistics, which omit NaN, so compare as text.
        return f"IF({source_column}::TEXT LIKE '%nan', NULL, {source_column})::DOUBLE"

    select_list = ", ".join(f"{column_sql(name)} AS {name}" for name in RAW_TRIPS.names)
    return f"SELECT {select_list} FROM {table}"


STORED_ROWS_SQL = _select_raw_rows_sql("raw_trips", {})
DELIVERED_ROWS_SQL = _select_raw_rows_sql("delivered_trips", DELIVERED_COLUMN_NAMES)

GATE_CONDITIONS_SQL = (
    "tpep_pickup_datetime IS NOT NULL",
    "tpep_dropoff_datetime IS NOT NULL",
    "micros > 0",
    "micros / 1e6 BETWEEN 60 AND 14400",
    "trip_distance > 0",
    "trip_distance < 100",
    "pu_location_id BETWEEN 1 AND 265",
    "do_location_id BETWEEN 1 AND 265",
    "total_amount >= 0",
    "mph < 90",
)


def replaced_rows_sql(files: str) -> str:
    """Build SQL that replaces stored rows of `files` (a list or subquery) with delivered rows."""
    return f"""{STORED_ROWS_SQL} WHERE source_file NOT IN ({files})
               UNION ALL {DELIVERED_ROWS_SQL} WHERE source_file IN ({files})"""


def round_two_places_sql(expr: str) -> str:
    """Build SQL to round a double to 15 significant digits, then two places; null beyond 10^16."""
    return f"round(TRY_CAST(printf('%.14e', {expr}) AS DECIMAL(38,22)), 2)"


def rounded_ratio_sql(numerator: str, denominator: str) -> str:
    """Build SQL for integer division, rounding half away from zero."""
    return f"(sign({numerator}) * ((2 * abs({numerator}) + {denominator}) // (2 * {denominator})))::BIGINT"


def trips_sql(raw_rows_sql: str = STORED_ROWS_SQL) -> str:
    """Build the `measured` (all raw rows, with `failed_gates`) and `trips` (valid rows) CTEs.

    In addition to the clean columns, `trips` has `raw_row` and `duration` and `speed` scaled by 100.
    """
    failed_checks = ", ".join(
        f"IF({condition}, NULL, {check_id})"
        for check_id, condition in enumerate(GATE_CONDITIONS_SQL, start=1)
    )
    return f"""
    measured AS (
        SELECT *, list_filter([{failed_checks}], lambda gate: gate IS NOT NULL) AS failed_gates
        FROM (
            SELECT *,
                   epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS micros,
                   trip_distance / (nullif(micros, 0) / 1e6 / 3600) AS mph
            FROM ({raw_rows_sql})
        )
    ),
    trips AS (
        SELECT *, (avg_speed_mph * 100)::BIGINT AS speed, hour(pickup_ts)::INT AS pickup_hour,
               date_trunc('month', pickup_ts)::DATE AS month
        FROM (
            SELECT m.vendor_id::SMALLINT AS vendor_id,
                   tpep_pickup_datetime AS pickup_ts,
                   tpep_dropoff_datetime AS dropoff_ts,
                   {rounded_ratio_sql("micros", "600000")} AS duration,
                   (duration * 0.01)::DECIMAL(8,2) AS duration_min,
                   round_even(nullif(m.passenger_count, 0), 0)::SMALLINT AS passenger_count,
                   {round_two_places_sql("trip_distance")}::DECIMAL(8,2) AS trip_distance_mi,
                   TRY_CAST(m.pu_location_id AS SMALLINT) AS pu_location_id,
                   TRY_CAST(m.do_location_id AS SMALLINT) AS do_location_id,
                   m.payment_type::SMALLINT AS payment_type,
                   {round_two_places_sql("m.fare_amount")}::DECIMAL(10,2) AS fare_amount,
                   {round_two_places_sql("m.tip_amount")}::DECIMAL(10,2) AS tip_amount,
                   {round_two_places_sql("m.total_amount")}::DECIMAL(10,2) AS total_amount,
                   {round_two_places_sql("mph")}::DECIMAL(6,2) AS avg_speed_mph,
                   source_file,
                   struct_pack({", ".join(f"m.{name}" for name in TRIP_COLUMNS)}) AS raw_row
            FROM measured m
            WHERE len(failed_gates) = 0
        )
    )"""


def routes_sql(raw_rows_sql: str = STORED_ROWS_SQL) -> str:
    """Extend `trips_sql` with the route-level CTEs.

    These are `routes` (medians), `judged` (trips with `is_late`) and `reliability` (late shares).
    """
    return f"""{trips_sql(raw_rows_sql)},
    routes AS (
        SELECT {ROUTE_SQL}, {median_sql("duration")} AS median_min
        FROM trips GROUP BY ALL HAVING count(*) >= 200
    ),
    judged AS (
        SELECT *, duration_min > 1.25 * median_min AS is_late
        FROM trips JOIN routes USING ({ROUTE_SQL})
    ),
    reliability AS (SELECT {ROUTE_SQL}, median_min, {LATENESS_SQL} FROM judged GROUP BY ALL)"""


def median_sql(scaled_column: str) -> str:
    return f"(quantile_cont({scaled_column}, 0.5)::DECIMAL(9,1) * 0.01)::DECIMAL(9,3)"


LATENESS_SQL = """count(*) AS trips, count(*) FILTER (is_late) AS late_trips,
                  count(*) FILTER (is_late) / count(*) AS late_share"""

IN_OWN_FILE_SQL = (
    "source_file = 'yellow_tripdata_' || strftime(pickup_ts, '%Y-%m') || '.parquet'"
)

TRIPS_SQL = trips_sql()
ROUTES_SQL = routes_sql()
