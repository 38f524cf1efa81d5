"""Network-wide speed and reliability metrics by location and time."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.functions.times import MICROS_PER_MINUTE, from_micros, to_micros
from curbtime.operators import histograms
from curbtime.operators.lateness import LATE_FACTOR, aggregate_lateness
from curbtime.operators.zones import join_zone_lookup, with_name_ids
from curbtime.schemas import ROUTE_KEYS

AIRPORT_SERVICE_ZONE = "Airports"

_PICKUP_HOUR = "hour(pickup_ts) AS pickup_hour"


def weekday_hour_lateness(flagged_trips: DataFrame) -> DataFrame:
    """Aggregate lateness by weekday (Monday is 1) and hour, with `lift` over the overall share."""
    overall_late_share = "sum(late_trips) OVER () / sum(trips) OVER ()"
    return aggregate_lateness(
        flagged_trips, "weekday(date(pickup_ts)) + 1 AS weekday", _PICKUP_HOUR
    ).selectExpr("*", f"try_divide(late_share, {overall_late_share}) AS lift")


def borough_flow_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip count, mean duration and exact median speed per borough pair, with totals.

    `level` is `pair`, `pickup`, `dropoff` or `all`, and distinguishes subtotal nulls from null
    borough names. Totals are cubed from the per-pair speed counts rather than from the trips.
    """
    boroughs = with_name_ids(zones, "borough")
    flows = join_zone_lookup(trips, boroughs, "pu_location_id", "name_id AS origin")
    flows = join_zone_lookup(
        flows, boroughs, "do_location_id", "name_id AS destination"
    )
    borough_keys = ["origin", "destination"]
    speed_counts = (
        flows.groupBy(*borough_keys, "avg_speed_mph")
        .agg(F.expr("count(*) AS frequency"), F.expr("sum(duration_min) AS total_min"))
        .selectExpr("*", "explode(array('pair', 'pickup', 'dropoff', 'all')) AS level")
        .groupBy(
            "level",
            F.expr("IF(level IN ('pair', 'pickup'), origin, NULL) AS origin"),
            F.expr(
                "IF(level IN ('pair', 'dropoff'), destination, NULL) AS destination"
            ),
            "avg_speed_mph",
        )
        .agg(
            F.expr("sum(frequency) AS frequency"), F.expr("sum(total_min) AS total_min")
        )
    )
    rollup = histograms.build_histograms(
        speed_counts, ["level", *borough_keys], "avg_speed_mph", totals=["total_min"]
    )
    rollup = join_zone_lookup(
        rollup, zones, "origin", "borough AS pickup_borough", how="left"
    )
    rollup = join_zone_lookup(
        rollup, zones, "destination", "borough AS dropoff_borough", how="left"
    )
    return rollup.selectExpr(
        "level",
        "pickup_borough",
        "dropoff_borough",
        "trips",
        "double(total_min) / trips AS avg_duration_min",
        f"CAST({histograms.median()} AS decimal(7,3)) AS median_speed_mph",
    )


def airport_reliability(flagged_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the late share and mean delay of late trips by airport trip type and pickup hour."""
    is_airport = f"service_zone = '{AIRPORT_SERVICE_ZONE}'"
    enriched_trips = join_zone_lookup(
        flagged_trips, zones, "pu_location_id", f"{is_airport} AS starts", how="left"
    )
    enriched_trips = join_zone_lookup(
        enriched_trips, zones, "do_location_id", f"{is_airport} AS ends", how="left"
    )
    trip_kind = """CASE WHEN starts AND ends THEN 'between_airports'
                        WHEN starts THEN 'from_airport'
                        WHEN ends THEN 'to_airport'
                        ELSE 'other' END"""
    return enriched_trips.groupBy(
        F.expr(f"{trip_kind} AS trip_kind"), F.expr(_PICKUP_HOUR)
    ).agg(
        F.expr("count(*) AS trips"),
        F.expr("count_if(is_late) / count(*) AS late_share"),
        F.expr(
            "avg(double(duration_min - median_min)) FILTER (WHERE is_late) AS avg_minutes_over"
        ),
    )


def persistent_slow_zones(slow_zones: DataFrame) -> DataFrame:
    """Count each zone's hours in the slowest-zones report and find its longest consecutive run.

    Runs do not wrap around midnight, and ties are broken by the earliest start hour.
    """
    run_key = "pickup_hour - row_number() OVER (PARTITION BY borough, zone ORDER BY pickup_hour)"
    return (
        slow_zones.selectExpr("*", f"{run_key} AS stretch")
        .groupBy("borough", "zone", "stretch")
        .agg(
            F.expr("count(*) AS hours"),
            F.expr("min(slowness_rank) AS best_rank"),
            F.expr("min(pickup_hour) AS start_hour"),
        )
        .groupBy("borough", "zone")
        .agg(
            F.expr("int(sum(hours)) AS hours_listed"),
            F.expr("min(best_rank) AS best_rank"),
            F.expr("int(max(hours)) AS longest_run"),
            F.expr("min(struct(-hours, start_hour)).start_hour AS run_start_hour"),
        )
    )


def disruption_days(
    flagged_trips: DataFrame,
    zones: DataFrame,
    baseline_days: int = 28,
    min_trips: int = 20,
    spike_factor: Decimal = Decimal("1.5"),
) -> DataFrame:
    """Compare each pickup borough's daily late share with the preceding `baseline_days` days.

    A day is `disrupted` if it has at least `min_trips` trips and its late share exceeds
    `spike_factor` times the baseline.
    """
    baseline_window = f"""OVER (PARTITION BY name_id ORDER BY unix_date(pickup_date)
                       RANGE BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING)"""
    is_spike = f"""CAST(late_trips AS decimal(15,0)) * CAST(trips_before AS decimal(15,0))
                 > {spike_factor} * CAST(late_before AS decimal(15,0)) * CAST(trips AS decimal(15,0))"""
    borough_trips = join_zone_lookup(
        flagged_trips, with_name_ids(zones, "borough"), "pu_location_id", "name_id"
    )
    daily_lateness = aggregate_lateness(
        borough_trips, "name_id", "date(pickup_ts) AS pickup_date"
    ).selectExpr(
        "*",
        f"sum(trips) {baseline_window} AS trips_before",
        f"sum(late_trips) {baseline_window} AS late_before",
    )
    return join_zone_lookup(daily_lateness, zones, "name_id", "borough").selectExpr(
        "borough",
        "pickup_date",
        "trips",
        "late_share",
        "late_before / trips_before AS baseline_share",
        f"coalesce(trips >= {min_trips} AND {is_spike}, false) AS disrupted",
    )


def trips_in_progress(
    trips: DataFrame,
    medians: DataFrame,
    step_minutes: int = 15,
    factor: Decimal = LATE_FACTOR,
) -> DataFrame:
    """Count in-progress and overdue trips at snapshots taken every `step_minutes` minutes.

    Each trip is exploded into the snapshots it spans to avoid a range join. Duration validation
    keeps the fan-out small. Trips on routes missing from `medians` count as in progress but are
    never overdue.
    """
    step_micros = step_minutes * MICROS_PER_MINUTE
    thresholds = medians.selectExpr(
        *ROUTE_KEYS,
        f"bigint(floor({factor} * median_min * {MICROS_PER_MINUTE})) AS allowance",
    )
    first_snapshot = f"pickup + pmod(-pickup, {step_micros})"
    snapshot_times = f"IF({first_snapshot} < dropoff, sequence({first_snapshot}, dropoff - 1, {step_micros}), NULL)"
    return (
        trips.join(F.broadcast(thresholds), ROUTE_KEYS, "left")
        .selectExpr(
            f"{to_micros('pickup_ts')} AS pickup",
            f"{to_micros('dropoff_ts')} AS dropoff",
            "avg_speed_mph",
            "allowance",
        )
        .selectExpr("*", f"explode({snapshot_times}) AS mark")
        .groupBy("mark")
        .agg(
            F.expr("count(*) AS in_progress"),
            F.expr("double(sum(avg_speed_mph)) / count(*) AS avg_speed_mph"),
            F.expr("count_if(mark - pickup > allowance) AS overdue"),
        )
        .selectExpr(
            f"{from_micros('mark')} AS mark_ts",
            "in_progress",
            "avg_speed_mph",
            "overdue",
        )
    )
