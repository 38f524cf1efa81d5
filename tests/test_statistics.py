"""Test regression, sigma clipping, bootstrap, sampling and sketches against brute-force results."""

from __future__ import annotations

import math
import shutil
from collections import Counter
from datetime import timedelta
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbtime.operators import distributions, hour_effects, sampling, sketches
from curbtime.plans import estimates, warehouse
from curbtime.plans.definitions import (
    ROUTE_SQL,
    ROUTES_SQL,
    STORED_ROWS_SQL,
    TRIP_COLUMNS_SQL,
)
from tests.builders import MORNING, make_raw_df, make_trip, make_trips_df, values
from tests.comparison import run_sql


def run_sql_query(query, data_dir):
    table = run_sql(f"WITH {ROUTES_SQL} {query}", data_dir)
    return [tuple(row.values()) for row in table.to_pylist()]


def test_hour_effects_match_least_squares_per_connected_component(spark):
    rng = np.random.default_rng(5)
    hours_by_route = {1: [0, 1], 2: [1, 2], 3: [2, 3, 0], 4: [10, 11], 5: [23]}
    observations = [
        (route, hour, int(rng.integers(5, 60)))
        for route, hours in hours_by_route.items()
        for hour in hours
        for _ in range(rng.integers(1, 9))
    ]
    route, hour, minutes = np.array(observations).T
    design_matrix = np.hstack([np.eye(24)[hour], np.eye(6)[route]])
    effects = np.linalg.lstsq(design_matrix, np.log(minutes))[0][:24]
    for component in ([0, 1, 2, 3], [10, 11], [23]):
        effects[component] -= effects[hour[np.isin(hour, component)]].mean()

    rows = [
        make_trip(m, route=(r, r), pickup=MORNING.replace(hour=h))
        for r, h, m in observations
    ]
    actual = hour_effects.route_hour_effects(
        make_trips_df(spark, [*rows, make_trip(0)])
    ).collect()
    assert {row.pickup_hour: row.trips for row in actual} == Counter(hour)
    for row in actual:
        unadjusted = (
            np.log(minutes[hour == row.pickup_hour]).mean() - np.log(minutes).mean()
        )
        assert row[2:] == pytest.approx(
            np.exp([effects[row.pickup_hour], unadjusted]), rel=1e-9
        )


def reference_sigma_clip(sample):
    for iteration in range(len(sample)):
        mean = Fraction(sum(sample), len(sample))
        variance = sum((value - mean) ** 2 for value in sample) / len(sample)
        inliers = [value for value in sample if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(sample):
            return len(sample), float(mean), math.sqrt(variance), iteration
        sample = inliers


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(100, 110), min_size=1),
    st.lists(st.integers(100, 24_000), max_size=4),
)
def test_sigma_clip_matches_iterative_reference(inliers, outliers):
    durations = inliers * 3 + outliers
    actual = distributions.sigma_clip(*np.unique(durations, return_counts=True), 3)
    assert actual == pytest.approx(reference_sigma_clip(durations))


def test_sigma_clip_keeps_values_at_exactly_three_sigma_with_large_counts():
    durations = np.array([1000, 24_000])
    frequencies = np.array([90, 10]) * 10**9
    assert distributions.sigma_clip(durations, frequencies, 3)[0] == frequencies.sum()
    frequencies[0] += 1
    assert distributions.sigma_clip(durations, frequencies, 3) == (
        frequencies[0],
        1000,
        0,
        1,
    )


def late_counts_by_redrawing(durations, num_resamples, rng):
    resamples = rng.choice(durations, (num_resamples, len(durations)))
    return (resamples > 1.25 * np.median(resamples, axis=1, keepdims=True)).sum(axis=1)


@pytest.mark.parametrize(
    "durations",
    [
        [100],
        [100] * 10 + [900] * 10,
        [100] * 5 + [125] * 3 + [126] * 3,
        list(range(100, 400, 7)),
    ],
    ids=["single", "two far apart", "on the limit", "spread"],
)
def test_bootstrap_late_counts_match_naive_bootstrap_distribution(durations):
    rng = np.random.default_rng(11)
    num_resamples = 40_000
    late_count, bootstrap_counts = distributions.bootstrap_late_counts(
        *np.unique(durations, return_counts=True), Fraction(5, 4), num_resamples, rng
    )
    assert late_count == sum(value > 1.25 * np.median(durations) for value in durations)
    cdfs = [
        np.bincount(counts, minlength=len(durations) + 1).cumsum() / num_resamples
        for counts in (
            bootstrap_counts,
            late_counts_by_redrawing(durations, num_resamples, rng),
        )
    ]
    assert np.abs(cdfs[0] - cdfs[1]).max() < 0.02


def test_rank_stability_approximates_naive_bootstrap(spark):
    rng = np.random.default_rng(2)
    routes = {
        n: np.rint(rng.lognormal(3, 0.15 + 0.02 * n, 200 + n)) for n in range(1, 9)
    }
    routes[9] = np.full(200, 10.0)
    shares = np.array(
        [late_counts_by_redrawing(m, 2000, rng) / len(m) for m in routes.values()]
    )
    top_probabilities = ((shares[None] > shares[:, None]).sum(axis=1) < 3).mean(axis=1)

    rows = [
        make_trip(value, route=(zone, 1))
        for zone, minutes in routes.items()
        for value in minutes
    ]
    trips_df = make_trips_df(
        spark, [*rows, make_trip(route=(20, 20)), make_trip(route=(None, 1))]
    )
    result_df = distributions.route_rank_stability(trips_df, top=3).orderBy(
        "pu_location_id"
    )
    assert values(result_df, "top_probability") == pytest.approx(
        top_probabilities, abs=0.1
    )
    late_shares = [
        (minutes > 1.25 * np.median(minutes)).mean() for minutes in routes.values()
    ]
    assert values(result_df, "late_share") == late_shares


def test_sample_draws_duplicates_independently_and_ignores_partitioning(spark):
    rows = [make_trip(20, pickup=MORNING + timedelta(seconds=n)) for n in range(2000)]
    rows += [make_trip(10)] * 2000 + [make_trip(route=(3, 3))] * 199
    trips_df = make_trips_df(spark, rows)
    sample = sorted(sampling.route_trip_sample(trips_df).collect())
    assert {row[:3] for row in sample} == {(1, 2, 4000)} and len(sample) == 50
    assert 12 <= sum(row.duration_min == 10 for row in sample) <= 38
    assert (
        sorted(sampling.route_trip_sample(trips_df.repartition(5)).collect()) == sample
    )
    assert sorted(sampling.route_trip_sample(trips_df, seed=1).collect()) != sample


def test_sample_is_stable_after_file_rename_and_rebuild(spark, small_tables, tmp_path):
    (tmp_path / "raw_trips.parquet").mkdir()
    shutil.copyfile(
        f"{small_tables}/raw_trips.parquet", tmp_path / "raw_trips.parquet/new.parquet"
    )
    warehouse.clean_trips(spark, small_tables, str(tmp_path / "stored"))
    data_dirs = (small_tables, tmp_path, tmp_path / "stored")
    first, *others = (
        sorted(estimates.route_trip_sample(spark, d).collect()) for d in data_dirs
    )
    assert first and others == [first, first]


def test_route_sample_is_unbiased_subset_of_input(spark, awkward_tables):
    sample = (
        estimates.route_trip_sample(spark, awkward_tables).drop("route_trips").collect()
    )
    query = f"SELECT {ROUTE_SQL}, pickup_ts, duration_min, source_file FROM judged"
    population = run_sql_query(query, awkward_tables)
    assert not Counter(map(tuple, sample)) - Counter(population)
    query = f"""SELECT {ROUTE_SQL}, median_min, avg((duration_min > median_min)::INT)
                FROM judged GROUP BY ALL"""
    route_stats = {row[:2]: row[2:] for row in run_sql_query(query, awkward_tables)}
    assert Counter(row[:2] for row in sample) == dict.fromkeys(route_stats, 50)
    share_above_median = np.mean(
        [row.duration_min > route_stats[row[:2]][0] for row in sample]
    )
    expected = np.mean([share for _, share in route_stats.values()])
    assert share_above_median == pytest.approx(
        expected, abs=2.5 / math.sqrt(len(sample))
    )


def is_within_rank_tolerance(estimate, sorted_values, quantile, tolerance):
    min_rank = math.floor((quantile - tolerance) * len(sorted_values))
    max_rank = math.ceil((quantile + tolerance) * len(sorted_values)) + 1
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_medians_and_late_shares_are_within_error_bounds(spark, awkward_tables):
    query = (
        f"SELECT {ROUTE_SQL}, list(duration ORDER BY duration) FROM judged GROUP BY ALL"
    )
    routes = {row[:2]: np.array(row[2]) for row in run_sql_query(query, awkward_tables)}
    actual = estimates.approx_route_reliability(spark, awkward_tables).collect()
    assert {row[:2]: row.trips for row in actual} == {
        route: len(d) for route, d in routes.items()
    }
    for row in actual:
        durations = routes[row[:2]]
        median = round(row.median_min * 100, 6)
        assert is_within_rank_tolerance(median, durations, 0.5, 0.01)
        assert row.late_share == pytest.approx(
            (durations > 1.25 * median).mean(), abs=0.02
        )


def test_merged_speed_sketches_are_within_error_bounds(spark, awkward_tables):
    query = """SELECT pu_location_id, pickup_hour, list(speed / 100 ORDER BY speed)
               FROM trips GROUP BY ALL HAVING count(*) >= 100"""
    groups = {row[:2]: row[2] for row in run_sql_query(query, awkward_tables)}
    actual = estimates.approx_zone_speed_summaries(spark, awkward_tables).collect()
    assert {row[:2]: row.trips for row in actual} == {
        key: len(mph) for key, mph in groups.items()
    }
    for row in actual:
        assert row.p10_mph <= row.p50_mph <= row.p90_mph
        for estimate, quantile in zip(row[3:], (0.1, 0.5, 0.9)):
            assert is_within_rank_tolerance(estimate, groups[row[:2]], quantile, 0.03)


def test_approx_distinct_counts_are_within_five_percent(spark, awkward_tables):
    query = f"""SELECT source_file, count(*), count(DISTINCT ({TRIP_COLUMNS_SQL})),
                    count(DISTINCT ({ROUTE_SQL})) FILTER (pu_location_id + do_location_id NOTNULL)
                FROM ({STORED_ROWS_SQL}) GROUP BY ROLLUP (source_file)"""
    exact = {row[0]: row[1:] for row in run_sql_query(query, awkward_tables)}
    actual = estimates.approx_distinct_trips(spark, awkward_tables).collect()
    assert {row.source_file: row.raw_rows for row in actual} == {
        k: v[0] for k, v in exact.items()
    }
    for row in actual:
        assert row[2:] == pytest.approx(exact[row.source_file][1:], rel=0.05, abs=2)


def test_rows_with_nulls_in_different_columns_are_distinct(spark):
    rows = [
        make_trip(**{name: None})
        for name in ("extra", "mta_tax", "tip_amount", "tolls_amount")
    ]
    result_df = sketches.approx_distinct_trips(
        make_raw_df(spark, [*rows, make_trip(extra=math.nan)])
    )
    assert (
        values(result_df, "raw_rows", "distinct_trips", "distinct_pairs")
        == [(5, 4, 1)] * 2
    )
