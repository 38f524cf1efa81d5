"""Test the physical plan properties that determine how jobs scale to large inputs."""

from __future__ import annotations

import re

import pytest

from curbtime.operators.cleaning import clean_trips
from curbtime.operators.gates import GATE_INPUT_COLUMNS
from curbtime.plans import network, quality, reports, routes, trends
from curbtime.sources.tables import Tables
from tests.builders import setting

# The JVM interprets methods above this bytecode size (in bytes) instead of JIT-compiling them.
JIT_LIMIT = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "job",
    [
        reports.hourly_profile,
        reports.slowest_zones,
        reports.unreliable_routes,
        reports.monthly_trend,
        routes.route_buffer_times,
        routes.route_hour_reliability,
        routes.route_direction_gap,
        routes.late_threshold_sweep,
        trends.trailing_baseline_lateness,
        network.borough_flow_rollup,
    ],
)
def test_trips_are_scanned_once_with_column_pruning_and_predicate_pushdown(
    spark, small_tables, explain, job
):
    plan = explain(job(spark, small_tables))
    (scan,) = re.findall(
        r"raw_trips.parquet\]\nPushedFilters: (.*)\nReadSchema: (.*)", plan
    )
    assert "LessThan(trip_distance,100.0)" in scan[0]
    assert re.findall(r"(\w+):", scan[1]) == list(GATE_INPUT_COLUMNS)
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SortMergeJoin", plan)


@pytest.mark.parametrize(
    "job", [reports.trips_with_zones, reports.late_trips, network.trips_in_progress]
)
def test_trip_joins_use_only_broadcast_hash_join(spark, small_tables, explain, job):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = explain(job(spark, small_tables))
    assert set(re.findall(r"\w+Join", plan)) == {"BroadcastHashJoin"}


def test_congestion_shuffles_and_sorts_trips_once(spark, small_tables, explain):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = explain(network.congestion_at_pickup(spark, small_tables), "simple")
    assert (
        len(re.findall(r"Exchange hashpartitioning\(.*(?:block|instant)#", plan)) == 1
    )
    assert plan.count("Sort [") == 1 and "SortMergeJoin" not in plan


def test_cleaning_avoids_shuffle_and_computes_duration_once(
    spark, small_tables, explain
):
    plan = explain(clean_trips(Tables(spark, small_tables).raw()))
    assert "Exchange" not in plan
    assert len(re.findall(r"tpep_dropoff_datetime#\d+ - tpep_pickup", plan)) == 1


def test_wide_row_codegen_stays_under_jit_limit(spark, small_tables, explain):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        for df in (
            clean_trips(Tables(spark, small_tables).raw()),
            clean_trips(Tables(spark, small_tables).delivered()),
            quality.constraint_audit(spark, small_tables),
            quality.fare_reconciliation(spark, small_tables),
        ):
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", explain(df, "codegen")
            )
            assert max(map(int, method_sizes)) < JIT_LIMIT


def test_redelivery_diff_pushes_down_filter_on_redelivered_files(
    spark, small_tables, explain
):
    diff_df = quality.redelivery_diff(spark, small_tables)
    file_filters = re.findall(
        r"PushedFilters: \[In\(source_file, \[(.*)\]\)\]", explain(diff_df)
    )
    assert (
        file_filters
        == [",".join(sorted(row.source_file for row in diff_df.collect()))] * 2
    )


def test_reversed_fares_pushes_down_negative_total_filter_to_second_scan(
    spark, small_tables, explain
):
    plan = explain(quality.reversed_fares(spark, small_tables))
    filters = re.findall(r"PushedFilters: (.*)", plan)
    assert plan.count("ReadSchema") == 2 and "LessThan(total_amount,0.0)" in filters[-1]
