"""Read-only data quality checks for delivered files, loads and raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbtime.operators import (
    cleaning,
    dry_runs,
    duplicates,
    fares,
    gates,
    loads,
    profiling,
    zones,
)
from curbtime.plans.definitions import (
    DELIVERED_ROWS_SQL,
    ROUTE_SQL,
    ROUTES_SQL,
    STORED_ROWS_SQL,
    TRIPS_SQL,
    replaced_rows_sql,
    rounded_ratio_sql,
    routes_sql,
    round_two_places_sql,
)
from curbtime.schemas import COLUMN_ALIASES, CLEAN_TRIPS
from curbtime.sources.history import open_history
from curbtime.sources.tables import Tables


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the missing and unexpected columns in each delivered file."""
    return loads.detect_schema_drift(Tables(spark, folder).read("file_columns"))


SCHEMA_DRIFT_REPORT_SQL = f"""
WITH files AS (
    SELECT source_file, list(DISTINCT field_name) AS names,
           {[aliases[0] for aliases in COLUMN_ALIASES.values()]} AS required
    FROM file_columns GROUP BY source_file
),
drift AS (
    SELECT source_file,
           [name FOR name IN required
                 IF name NOT IN names AND NOT (name = 'Airport_fee' AND 'airport_fee' IN names)]
               AS lacking,
           [name FOR name IN names
                 IF name NOT IN required AND name NOT IN ('airport_fee', 'cbd_congestion_fee')]
               AS added
    FROM files
)
SELECT source_file, len(lacking) = 0 AS is_valid, list_sort(lacking) AS missing_columns,
       list_sort(added) AS unexpected_columns
FROM drift
"""

VALID_FILES_SQL = f"SELECT source_file FROM ({SCHEMA_DRIFT_REPORT_SQL}) WHERE is_valid"


def load_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run each load request, returning its action and delete and insert row counts."""
    tables = Tables(spark, folder)
    return loads.load_plan(
        tables.read("load_requests"),
        tables.read("load_registry"),
        tables.read("file_columns"),
        tables.raw(),
        tables.delivered(),
    )


LOAD_PLAN_SQL = """
WITH facts AS (
    SELECT request_id, force_reload, name,
           (SELECT status FROM load_registry WHERE source_file = name) AS status,
           (SELECT count(*) FROM raw_trips WHERE source_file = name) AS stored,
           (SELECT count(*) FROM delivered_trips WHERE source_file = name) AS delivered,
           name IN (SELECT source_file FROM file_columns) AS present
    FROM (SELECT *, 'yellow_tripdata_' || load_month || '.parquet' AS name FROM load_requests)
)
SELECT request_id, name AS source_file, status,
       CASE WHEN NOT present THEN 'missing'
            WHEN status = 'completed' AND NOT force_reload THEN 'skip'
            WHEN stored > 0 THEN 'reload' ELSE 'load' END AS action,
       IF(action LIKE '%load', stored, 0) AS rows_to_delete,
       IF(action LIKE '%load', delivered, 0) AS rows_to_insert
FROM facts
"""


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the registry, delivered, raw and clean row counts for each file."""
    tables = Tables(spark, folder)
    return loads.load_reconciliation(
        tables.read("load_registry"), tables.raw(), tables.delivered()
    )


LOAD_RECONCILIATION_SQL = f"""
WITH {TRIPS_SQL},
files AS (
    SELECT source_file AS name FROM load_registry
    UNION SELECT source_file FROM raw_trips UNION SELECT source_file FROM delivered_trips
),
counts AS (
    SELECT name AS source_file, status, row_count AS registry_rows,
           (SELECT count(*) FROM delivered_trips d WHERE d.source_file = name) AS delivered_rows,
           (SELECT count(*) FROM raw_trips r WHERE r.source_file = name) AS raw_rows,
           (SELECT count(*) FROM trips t WHERE t.source_file = name) AS clean_rows
    FROM files LEFT JOIN load_registry ON load_registry.source_file = name
)
SELECT *, raw_rows - clean_rows AS rejected_rows,
       coalesce(registry_rows = raw_rows, false) AS counts_agree
FROM counts
"""


def redelivery_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each redelivered file with its stored rows."""
    tables = Tables(spark, folder)
    return duplicates.redelivery_diff(tables.raw(), tables.delivered())


REDELIVERY_DIFF_SQL = f"""
WITH kept AS ({STORED_ROWS_SQL} INTERSECT ALL {DELIVERED_ROWS_SQL})
SELECT source_file, stored_rows, delivered_rows, coalesce(same, 0) AS unchanged_rows,
       stored_rows - unchanged_rows AS removed_rows, delivered_rows - unchanged_rows AS added_rows,
       removed_rows + added_rows > 0 AS differs
FROM (SELECT source_file, count(*) AS stored_rows FROM raw_trips GROUP BY ALL)
NATURAL JOIN (SELECT source_file, count(*) AS delivered_rows FROM delivered_trips GROUP BY ALL)
NATURAL LEFT JOIN (SELECT source_file, count(*) AS same FROM kept GROUP BY ALL)
"""


def gate_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows rejected by each of the ten quality gates, per file."""
    return gates.gate_funnel(open_history(spark, folder).raw())


GATE_FUNNEL_SQL = f"""
WITH {TRIPS_SQL}
SELECT source_file, gate_no,
       count(*) FILTER (gate_no IN failed_gates) AS failed_rows,
       count(*) FILTER (failed_gates[1] = gate_no) AS first_failed_rows,
       count(*) FILTER (failed_gates = [gate_no]) AS only_failed_rows,
       count(*) FILTER (coalesce(failed_gates[1] > gate_no, true)) AS remaining_rows
FROM (SELECT source_file, failed_gates, unnest(range(1, 11))::INT AS gate_no FROM measured)
GROUP BY ALL
"""


def constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of each clean table constraint before and after the quality gates."""
    return cleaning.audit_constraints(open_history(spark, folder).raw())


_SMALL_INTEGERS = [
    name for name, dtype in CLEAN_TRIPS.columns.items() if dtype == "smallint"
]
_ROUNDED_LIMITS = {
    "trip_distance_mi": 10**6,
    "avg_speed_mph": 10**4,
} | dict.fromkeys(("fare_amount", "tip_amount", "total_amount"), 10**8)
_BREACHES = [
    *(("not_null", name, f"{name} IS NULL") for name in CLEAN_TRIPS.not_null),
    ("positive", "duration_min", "duration_min <= 0"),
    ("fits_type", "duration_min", "abs(duration_min) >= 1000000"),
    *(
        ("fits_type", name, f"{name} NOT BETWEEN -32768 AND 32767")
        for name in _SMALL_INTEGERS
    ),
    *(
        (
            "fits_type",
            name,
            f"abs({name}) >= {limit} OR abs({round_two_places_sql(name)}) >= {limit}",
        )
        for name, limit in _ROUNDED_LIMITS.items()
    ),
]
CONSTRAINT_AUDIT_SQL = f"""
WITH {TRIPS_SQL},
derived AS (
    SELECT * REPLACE (round_even(nullif(passenger_count, 0), 0) AS passenger_count),
           tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
           {rounded_ratio_sql("micros", "600000")} * 0.01 AS duration_min,
           trip_distance AS trip_distance_mi, IF(micros > 0, mph, NULL) AS avg_speed_mph
    FROM measured
)
""" + " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule, '{name}' AS column_name, count(*) AS raw_violations,
               count(*) FILTER (len(failed_gates) = 0) AS accepted_violations
        FROM derived WHERE {violation_predicate}"""
    for rule, name, violation_predicate in _BREACHES
)


def unmatched_zone_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find location IDs with no lookup row or zone name, which reports drop or leave unnamed."""
    tables = open_history(spark, folder)
    return zones.unmatched_zone_ids(tables.trips(), tables.zones())


UNMATCHED_ZONE_IDS_SQL = f"""
WITH {TRIPS_SQL},
ends AS (
    SELECT 'pickup' AS side, pu_location_id AS id FROM trips
    UNION ALL SELECT 'dropoff', do_location_id FROM trips
)
SELECT side, id AS location_id, IF(zones.location_id IS NULL, 'no_row', 'no_name') AS problem,
       count(*) AS trips, count(*) / (SELECT count(*) FROM trips) AS trip_share
FROM ends LEFT JOIN zones ON zones.location_id = id
WHERE zone IS NULL GROUP BY side, id, problem
"""


def out_of_month_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Count each file's trips by the offset between the file month and the pickup month."""
    return profiling.out_of_month_trips(
        open_history(spark, folder).trips("source_file")
    )


OUT_OF_MONTH_TRIPS_SQL = f"""
WITH {TRIPS_SQL},
dated AS (
    SELECT *, count(*) OVER (PARTITION BY source_file) AS file_trips,
           IF(source_file SIMILAR TO 'yellow_tripdata_[0-9]{{4}}-(0[1-9]|1[0-2])[.]parquet',
              12 * (source_file[17:20]::INT - year(month)) + source_file[22:23]::INT - month(month),
              NULL)::INT AS months_late
    FROM trips
)
SELECT source_file, months_late, count(*) AS trips, count(*) / max(file_trips) AS file_share,
       min(pickup_ts) AS first_pickup, max(pickup_ts) AS last_pickup
FROM dated GROUP BY ALL
"""


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile numeric columns per file: null, zero, negative and distinct counts, min and max."""
    return profiling.raw_column_profile(open_history(spark, folder).raw())


RAW_COLUMN_PROFILE_SQL = f"WITH stored AS ({STORED_ROWS_SQL}) " + " UNION ALL ".join(
    f"""SELECT source_file, '{name}' AS column_name, count(*) AS raw_rows,
               count(*) - count({name}) AS null_rows, count(*) FILTER ({name} = 0) AS zero_rows,
               count(*) FILTER ({name} < 0) AS negative_rows,
               count(DISTINCT {name}) AS distinct_values,
               min({name})::DOUBLE AS min_value, max({name})::DOUBLE AS max_value
        FROM stored GROUP BY source_file""" for name in profiling.NUMERIC_COLUMNS
)


def vendor_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count rejected, incomplete and store-and-forward rows by file and meter vendor."""
    return profiling.vendor_quality(open_history(spark, folder).raw())


VENDOR_QUALITY_SQL = f"""
WITH {TRIPS_SQL}
SELECT source_file, vendor_id, count(*) AS raw_rows,
       count(*) FILTER (len(failed_gates) > 0) AS rejected_rows,
       rejected_rows / raw_rows AS rejected_share,
       count(*) FILTER (coalesce(passenger_count, 0) = 0) AS unknown_passenger_rows,
       count(*) FILTER (store_and_fwd_flag SIMILAR TO ' *[Yy] *') AS held_rows,
       rank() OVER (PARTITION BY source_file ORDER BY rejected_share)::INT AS quality_rank
FROM measured GROUP BY source_file, vendor_id
"""


def fare_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile total amounts with the sum of itemized charges, by vendor and payment type."""
    return fares.fare_reconciliation(open_history(spark, folder).raw())


_GAP_SQL = " - ".join(
    f"IF(abs({name}) < 1e8, {round_two_places_sql(name)}, 0)"
    for name in ("total_amount", *fares.CHARGE_COLUMNS)
)
FARE_RECONCILIATION_SQL = f"""
SELECT vendor_id, payment_type, count(*) AS checked_rows, count(*) FILTER (gap > 0) AS over_rows,
       count(*) FILTER (gap < 0) AS under_rows, sum(gap)::DECIMAL(20,2) AS net_gap,
       max(abs(gap))::DECIMAL(12,2) AS largest_gap
FROM (SELECT *, {_GAP_SQL} AS gap FROM ({STORED_ROWS_SQL}) WHERE abs(total_amount) < 1e8)
GROUP BY ALL
"""


def reversed_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly revenue, gross and net of trips reversed by a negative-amount row."""
    return fares.reversed_fares(open_history(spark, folder).raw())


REVERSED_FARES_SQL = f"""
WITH {TRIPS_SQL},
charges AS (
    SELECT month, total_amount, count(*) AS charged,
           (raw_row.vendor_id, pickup_ts, dropoff_ts, raw_row.pu_location_id,
            raw_row.do_location_id, raw_row.total_amount)::TEXT AS ride
    FROM trips GROUP BY ALL
),
reversals AS (
    SELECT count(*) AS reversed,
           (vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id,
            do_location_id, -total_amount)::TEXT AS ride
    FROM measured WHERE total_amount < 0 GROUP BY ALL
)
SELECT month, sum(charged)::BIGINT AS trips, sum(cancelled)::BIGINT AS cancelled_trips,
       sum(charged * total_amount)::DECIMAL(20,2) AS billed,
       sum((charged - cancelled) * total_amount)::DECIMAL(20,2) AS net_billed
FROM (SELECT *, least(charged, coalesce(reversed, 0)) AS cancelled
      FROM charges LEFT JOIN reversals USING (ride))
GROUP BY ALL
"""


def duration_shift_between_files(spark: SparkSession, folder: str) -> DataFrame:
    """Measure duration drift between consecutive files with the Kolmogorov-Smirnov statistic."""
    return profiling.duration_shift_between_files(
        open_history(spark, folder).trips("source_file")
    )


DURATION_SHIFT_BETWEEN_FILES_SQL = f"""
WITH {TRIPS_SQL},
files AS (
    SELECT source_file AS name, count(*) AS n, lag(source_file) OVER w AS previous_file,
           lag(count(*)) OVER w AS previous_n
    FROM trips GROUP BY source_file WINDOW w AS (ORDER BY source_file)
),
gaps AS (
    SELECT name, duration_min,
           abs(count(*) FILTER (source_file = name) OVER w * previous_n
               - count(*) FILTER (source_file = previous_file) OVER w * n) AS gap
    FROM files JOIN trips ON source_file IN (name, previous_file)
    WHERE previous_file IS NOT NULL WINDOW w AS (PARTITION BY name ORDER BY duration_min)
),
widest AS (SELECT DISTINCT ON (name) * FROM gaps ORDER BY name, gap DESC, duration_min)
SELECT name AS source_file, previous_file, n AS trips, gap / (n * previous_n) AS shift,
       duration_min AS at_duration_min
FROM files LEFT JOIN widest USING (name)
"""


def file_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find date ranges in each file's month with few or no rows, e.g. from a truncated delivery."""
    return profiling.file_coverage_gaps(open_history(spark, folder).raw())


FILE_COVERAGE_GAPS_SQL = """
WITH files AS (
    SELECT DISTINCT source_file, TRY_CAST(source_file[17:23] || '-01' AS DATE) AS month
    FROM raw_trips
    WHERE source_file SIMILAR TO 'yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet'
),
counted AS (
    FROM (SELECT source_file,
                 unnest(generate_series(month, last_day(month), INTERVAL 1 DAY))::DATE AS day
          FROM files)
    NATURAL LEFT JOIN (SELECT source_file, tpep_pickup_datetime::DATE AS day, count(*) AS n
                       FROM raw_trips GROUP BY ALL)
),
days AS (
    FROM counted
    NATURAL LEFT JOIN (SELECT source_file, median(n) AS usual_rows
                       FROM (SELECT source_file, n, unnest(range(n)) FROM counted) GROUP BY ALL)
),
marked AS (
    SELECT *, coalesce(4 * n >= usual_rows, false) AS covered,
           count(*) FILTER (covered) OVER (PARTITION BY source_file ORDER BY day) AS stretch
    FROM days
)
SELECT source_file, min(day) AS first_date, max(day) AS last_date, count(*)::INT AS days,
       coalesce(sum(n), 0)::BIGINT AS raw_rows, usual_rows
FROM marked WHERE NOT covered GROUP BY source_file, usual_rows, stretch
"""


def gate_limit_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how the accepted row count changes as each quality gate threshold is varied."""
    return dry_runs.gate_limit_sweep(open_history(spark, folder).raw())


GATE_LIMIT_SWEEP_SQL = f"""
WITH {TRIPS_SQL},
scaled AS (
    SELECT *, unnest([0.5, 0.75, 1, 1.5, 2])::DOUBLE AS scale, micros / 6e7 AS minutes
    FROM measured WHERE list_has_all([4, 6, 10], failed_gates)
),
limited AS (
    SELECT *, unnest(['min_minutes', 'max_minutes', 'miles', 'mph']) AS limit_name,
           unnest([1, 240, 100, 90]) * scale AS limit_value
    FROM scaled
),
tried AS (
    SELECT *, minutes >= IF(limit_name = 'min_minutes', limit_value, 1)
              AND minutes <= IF(limit_name = 'max_minutes', limit_value, 240)
              AND trip_distance < IF(limit_name = 'miles', limit_value, 100)
              AND mph < IF(limit_name = 'mph', limit_value, 90) AS accepted
    FROM limited
)
SELECT limit_name, scale, limit_value, count(*) FILTER (accepted) AS accepted_rows,
       accepted_rows - count(*) FILTER (len(failed_gates) = 0) AS rows_gained,
       avg(minutes) FILTER (accepted) AS avg_duration_min
FROM tried GROUP BY limit_name, scale, limit_value
"""


def reload_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run a reload of all valid files, comparing route metrics and ranks before and after."""
    tables = Tables(spark, folder)
    valid_files = tables.valid_files()
    delivered = tables.delivered()
    valid_file_rows = delivered.filter(delivered.source_file.isin(valid_files))
    replacement_trips = cleaning.clean_trips(valid_file_rows, cleaning.JOURNEY_COLUMNS)
    return dry_runs.reload_impact(
        tables.trips("source_file"), replacement_trips, valid_files
    )


_RANKED_SQL = (
    "SELECT *, dense_rank() OVER (ORDER BY late_share DESC) AS place FROM reliability"
)

RELOAD_IMPACT_SQL = f"""
SELECT {ROUTE_SQL}, b.trips AS trips_before, a.trips AS trips_after,
       b.median_min AS median_min_before, a.median_min AS median_min_after,
       b.late_share AS late_share_before, a.late_share AS late_share_after,
       b.place::INT AS rank_before, a.place::INT AS rank_after
FROM (WITH {ROUTES_SQL} {_RANKED_SQL}) b
FULL JOIN (
    WITH {routes_sql(replaced_rows_sql(VALID_FILES_SQL))} {_RANKED_SQL}
) a USING ({ROUTE_SQL})
"""
