"""Check that every job with a SQL equivalent matches DuckDB on edge-case and empty tables."""

from __future__ import annotations

from inspect import getmodule

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from curbtime.plans import (
    estimates,
    models,
    network,
    quality,
    reports,
    routes,
    streams,
    warehouse,
)
from curbtime.plans.catalog import discover_jobs
from tests.comparison import assert_matches_sql

# Jobs whose reference SQL does not follow the <JOB_NAME>_SQL naming convention.
SHARED_SQL = {
    warehouse.clean_trips: warehouse.CLEAN_TRIP_VALUES_SQL,
    streams.stream_clean_trips: warehouse.CLEAN_TRIP_VALUES_SQL,
    streams.stream_deduplicate_trips: streams.DISTINCT_RAW_ROWS_SQL,
    streams.stream_hourly_profile: reports.HOURLY_PROFILE_SQL,
    streams.stream_monthly_trend: reports.MONTHLY_TREND_SQL,
    streams.stream_unreliable_routes: reports.UNRELIABLE_ROUTES_SQL,
    streams.stream_late_alerts: streams.LATE_ALERTS_SQL,
    streams.stream_zone_speed_windows: streams.ZONE_SPEED_WINDOWS_SQL,
    streams.stream_delay_episodes: streams.DELAY_EPISODES_SQL,
}
SQL_BY_JOB = {
    job: SHARED_SQL.get(job) or getattr(getmodule(job), f"{name.upper()}_SQL", None)
    for name, job in discover_jobs().items()
}
WITH_SQL = [job for job in SQL_BY_JOB if SQL_BY_JOB[job]]
WITHOUT_SQL = [job for job in SQL_BY_JOB if not SQL_BY_JOB[job]]


@pytest.mark.parametrize("tables", ["awkward_tables", "empty_tables"])
@pytest.mark.parametrize("job", WITH_SQL)
def test_job_matches_reference_sql(spark, request, job, tables):
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        job(spark, input_dir).drop("trip_id"), SQL_BY_JOB[job], input_dir
    )


@pytest.mark.parametrize("job", WITHOUT_SQL)
def test_jobs_without_sql_handle_empty_tables(spark, empty_tables, job):
    expected = [(None, 0, 0, 0)] if job is estimates.approx_distinct_trips else []
    assert job(spark, empty_tables).collect() == expected


@pytest.mark.parametrize("job", WITHOUT_SQL)
def test_jobs_without_sql_return_finite_values_on_edge_case_tables(
    spark, awkward_tables, job
):
    result = job(spark, awkward_tables).toArrow()
    assert result.num_rows > 0
    for column in result.columns:
        if pa.types.is_floating(column.type):
            assert pc.all(pc.is_finite(column)).as_py()


@pytest.fixture(scope="module")
def awkward_warehouse(spark, awkward_tables, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    reports.report_suite(spark, awkward_tables, warehouse_dir)
    return warehouse_dir


@pytest.mark.parametrize(
    "job",
    [
        reports.late_trips,
        routes.late_trip_cost,
        network.borough_flow_rollup,
        quality.gate_funnel,
    ],
)
def test_job_matches_reference_sql_on_warehouse_tables(
    spark, awkward_warehouse, awkward_tables, job
):
    assert_matches_sql(job(spark, awkward_warehouse), SQL_BY_JOB[job], awkward_tables)


@pytest.mark.parametrize("job", [estimates.route_trip_sample, models.duration_model])
def test_job_reuses_warehouse_tables_without_reading_raw_trips(
    spark, awkward_warehouse, job
):
    result_df = job(spark, awkward_warehouse)
    assert not result_df.isEmpty()
    assert not any("raw_trips" in path for path in result_df.inputFiles())
