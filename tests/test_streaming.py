"""Test that streaming jobs match batch results across restarts, batch replays and late data."""

from __future__ import annotations

import logging
import time
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from curbtime.operators import lateness, reports
from curbtime.operators.cleaning import clean_trips
from curbtime.plans import streams
from curbtime.schemas import RAW_TRIPS, TableSpec
from curbtime.sources.replay import replay_as_stream
from curbtime.storage.warehouse import Warehouse
from curbtime.streaming.files import file_ingest_job
from curbtime.streaming.job import StreamJob, get_state_partition_count
from curbtime.streaming.reports import (
    hourly_profile_job,
    monthly_trend_job,
    unreliable_routes_job,
)
from curbtime.streaming.state import BucketedState
from curbtime.streaming.trips import clean_trips_job, deduplicate_job, late_alerts_job
from curbtime.streaming.windows import delay_episodes_job, zone_speed_windows_job
from tests.builders import (
    FEBRUARY,
    JANUARY,
    MARCH,
    MORNING,
    to_delivered_schema,
    write_trip_file,
    make_raw_arrow_table,
    make_raw_df,
    make_trip,
    make_trips_df,
    values,
    make_zones_df,
)
from tests.comparison import assert_same_table

NULL_PICKUP_TRIP = make_trip(tpep_pickup_datetime=None)
EARLY_TRIPS = [make_trip(20)] * 100 + [
    make_trip(30, pickup=datetime(2037, 6, 1)),
    make_trip(0),
    NULL_PICKUP_TRIP,
]
LATE_ARRIVING_TRIPS = [make_trip(10)] * 150 + [
    make_trip(20, source_file=MARCH),
    make_trip(15, pickup=datetime(2001, 1, 1)),
]
LATE_ARRIVING_TRIPS += [NULL_PICKUP_TRIP]


def remove_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(checkpoint_dir.glob("commits/[0-9]"))
    for path in last_commit.parent.glob(f"*{last_commit.name}*"):
        path.unlink()


@pytest.fixture
def run_in_waves(spark, tmp_path):
    """Return a runner that restarts a job for each input batch, then replays the last batch."""

    def run(make_job, *batches):
        input_dir = tmp_path / "inbox"
        path = tmp_path / "job"
        input_dir.mkdir()

        def restart():
            stream_df = spark.readStream.schema(RAW_TRIPS.ddl).parquet(str(input_dir))
            return make_job(stream_df, str(path)).catch_up()

        for batch_id, batch in enumerate(batches):
            pq.write_table(
                make_raw_arrow_table(batch), input_dir / f"{batch_id}.parquet"
            )
            restart()
        remove_last_commit(path / "checkpoint")
        return restart()

    return run


@pytest.fixture
def history(spark):
    return lateness.route_medians(make_trips_df(spark, [make_trip(10)] * 200))


def test_cleaning_keeps_duplicates_and_logs_batch_metrics(spark, run_in_waves, caplog):
    caplog.set_level(logging.INFO, "curbtime")
    result_df = run_in_waves(clean_trips_job, EARLY_TRIPS, LATE_ARRIVING_TRIPS)
    assert_same_table(
        result_df.toArrow(),
        make_trips_df(spark, EARLY_TRIPS + LATE_ARRIVING_TRIPS).toArrow(),
    )
    assert "{'accepted': 101, 'rejected': 2}" in caplog.text


def test_deduplicates_across_restarts(spark, run_in_waves):
    expected_df = (
        make_raw_df(spark, EARLY_TRIPS + LATE_ARRIVING_TRIPS)
        .drop("source_file")
        .distinct()
    )
    assert_same_table(
        run_in_waves(deduplicate_job, EARLY_TRIPS, LATE_ARRIVING_TRIPS).toArrow(),
        expected_df.toArrow(),
    )


def test_deduplication_keeps_near_duplicates(spark, run_in_waves):
    near_duplicates = [
        make_trip(20, tip_amount=1.0),
        make_trip(30, pickup=datetime(2037, 6, 1), extra=None),
    ]
    # Nulls do not contribute to the row hash, so these two rows collide.
    first = make_trip(extra=None, mta_tax=0.5)
    second = make_trip(extra=0.5, mta_tax=None)
    batches = [*EARLY_TRIPS, first], [
        *LATE_ARRIVING_TRIPS,
        *near_duplicates,
        second,
        make_trip(20, tip_amount=-0.0),
    ]
    expected_df = (
        make_raw_df(spark, batches[0] + batches[1]).drop("source_file").distinct()
    )
    assert_same_table(
        run_in_waves(deduplicate_job, *batches).toArrow(), expected_df.toArrow()
    )


@pytest.mark.parametrize(
    "kind", ["distinct rows", "speed windows", "episodes", "route counts"]
)
def test_single_trip_batch_reads_and_writes_only_its_bucket(
    spark, tmp_path, history, kind
):
    input_dir = tmp_path / "inbox"
    path = str(tmp_path / "job")
    zones_df = make_zones_df(spark, {1: "A"})
    input_dir.mkdir()
    raw_df = spark.readStream.schema(RAW_TRIPS.ddl).parquet(str(input_dir))
    job = {
        "distinct rows": lambda: deduplicate_job(raw_df, path),
        "speed windows": lambda: zone_speed_windows_job(clean_trips(raw_df), path),
        "episodes": lambda: delay_episodes_job(clean_trips(raw_df), history, path),
        "route counts": lambda: unreliable_routes_job(
            clean_trips(raw_df), zones_df, path
        ),
    }[kind]()

    def ingest_and_list_state_files(name, rows):
        pq.write_table(make_raw_arrow_table(rows), input_dir / f"{name}.parquet")
        job.catch_up()
        return set(Path(path).glob("*/data/*/slice=*/*.parquet"))

    target_bucket_files = ingest_and_list_state_files("first", [make_trip(20)])
    routes = (
        [(zone, 3) for zone in range(1, 9)] if kind == "route counts" else [(1, 2)] * 8
    )
    other_bucket_trips = [
        make_trip(20, 1.0, route, MORNING + timedelta(day + 1))
        for day, route in enumerate(routes)
    ]
    existing_files = ingest_and_list_state_files("history", other_bucket_trips)
    assert len(existing_files - target_bucket_files) >= 7
    for file in existing_files - target_bucket_files:
        file.write_text(
            "deliberately corrupted for the test: reading this file fails the batch"
        )
    (new_file,) = ingest_and_list_state_files("late", [make_trip(21)]) - existing_files
    assert pq.read_metadata(new_file).num_rows <= 2


def test_compaction_merges_small_files_and_skips_large_files(spark, tmp_path):
    state = BucketedState(
        spark, tmp_path, TableSpec({"id": "bigint"}), "'all'", fan_in=2
    )
    state.absorb(spark.range(100, 1100), ["all"], 0)
    large_files = set(state.read().inputFiles())
    for batch_id in [1, 2, 3, 3, 4, 5, 6]:
        state.absorb(spark.range(batch_id, batch_id + 1), ["all"], batch_id)
    assert sorted(values(state.read(), "id")) == [*range(1, 7), *range(100, 1100)]
    assert len(set(state.read().inputFiles()) ^ large_files) == 2


def test_bucket_listing_tasks_do_not_exceed_default_parallelism(spark, tmp_path):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    input_df = spark.range(sc.defaultParallelism + 40)
    state = BucketedState(spark, tmp_path, TableSpec({"id": "bigint"}), "id")
    state.absorb(input_df, state.buckets_of(input_df), 0)
    previous_job_ids = set(tracker.getJobIdsForGroup())
    state_df = state.read()
    assert state_df.count() == input_df.count()
    listing_job = tracker.getJobInfo(
        min(set(tracker.getJobIdsForGroup()) - previous_job_ids)
    )
    assert (
        tracker.getStageInfo(listing_job.stageIds[0]).numTasks <= sc.defaultParallelism
    )


@pytest.mark.parametrize(
    "job, report",
    [
        (hourly_profile_job, reports.hourly_profile),
        (monthly_trend_job, reports.monthly_trend),
    ],
)
def test_streaming_aggregates_match_batch_report(spark, run_in_waves, job, report):
    result_df = run_in_waves(
        lambda raw_df, path: job(clean_trips(raw_df), path),
        EARLY_TRIPS,
        LATE_ARRIVING_TRIPS,
    )
    assert (
        result_df.collect()
        == report(make_trips_df(spark, EARLY_TRIPS + LATE_ARRIVING_TRIPS)).collect()
    )


def test_median_change_reclassifies_earlier_trips(spark, run_in_waves):
    zones_df = make_zones_df(spark, {1: "Dock", 2: "Hill"})
    result_df = run_in_waves(
        lambda raw_df, path: unreliable_routes_job(clean_trips(raw_df), zones_df, path),
        EARLY_TRIPS,
        LATE_ARRIVING_TRIPS,
    )
    assert values(result_df, *result_df.columns) == [
        ("Dock", "Hill", 253, "10.0", "40.7", 1)
    ]


def test_alerts_reuse_initial_medians_after_restart(run_in_waves, history):
    medians = iter([history, history.limit(0), history.limit(0)])
    result_df = run_in_waves(
        lambda raw_df, path: late_alerts_job(clean_trips(raw_df), next(medians), path),
        [make_trip(12.5), make_trip(13), make_trip(50, route=(9, 9))],
        [make_trip(13), make_trip(14)],
    )
    assert sorted(values(result_df, "minutes_over")) == ["3.000", "3.000", "4.000"]


def test_late_data_updates_only_affected_windows(run_in_waves):
    def make_trip_at(minute, mph):
        return make_trip(60, mph, pickup=datetime(2024, 3, 10, 2, minute))

    result_df = run_in_waves(
        lambda raw_df, path: zone_speed_windows_job(clean_trips(raw_df), path),
        [make_trip_at(29, 10.0), make_trip(60, 7.0, pickup=datetime(2037, 6, 1))],
        [make_trip_at(30, 20.0)],
    )
    assert values(result_df.orderBy("window_start"), *result_df.columns[1:]) == [
        ("2024-03-10 01:30:00", 1, 10.0, "10.00"),
        ("2024-03-10 02:00:00", 2, 15.0, "10.00"),
        ("2024-03-10 02:30:00", 1, 20.0, "20.00"),
        ("2037-05-31 23:30:00", 1, 7.0, "7.00"),
        ("2037-06-01 00:00:00", 1, 7.0, "7.00"),
    ]


def test_late_data_merges_adjacent_episodes(run_in_waves, history):
    def make_late_trip(offset_minutes):
        return make_trip(20, pickup=MORNING + timedelta(minutes=offset_minutes))

    result_df = run_in_waves(
        lambda raw_df, path: delay_episodes_job(clean_trips(raw_df), history, path),
        [make_late_trip(0), make_late_trip(60), make_late_trip(90.001)],
        [make_late_trip(30), make_trip(10, pickup=MORNING + timedelta(minutes=75))],
    )
    assert values(
        result_df.orderBy("first_pickup"), "last_pickup", "late_trips", "minutes_lost"
    ) == [
        ("2024-01-15 09:00:00", 3, "30.000"),
        ("2024-01-15 09:30:00.060000", 1, "10.000"),
    ]


def test_episode_can_span_multiple_days(run_in_waves, history):
    def make_late_trips(*half_hour_offsets):
        return [
            make_trip(20, pickup=datetime(2024, 3, 9, 23) + n * timedelta(minutes=30))
            for n in half_hour_offsets
        ]

    result_df = run_in_waves(
        lambda raw_df, path: delay_episodes_job(clean_trips(raw_df), history, path),
        make_late_trips(-10, *range(0, 53, 2), 97, 99),
        make_late_trips(*range(1, 53, 2)),
    )
    assert values(result_df.orderBy("first_pickup"), "first_pickup", "late_trips") == [
        ("2024-03-09 18:00:00", 1),
        ("2024-03-09 23:00:00", 53),
        ("2024-03-11 23:30:00", 1),
        ("2024-03-12 00:30:00", 1),
    ]


def get_file_states(warehouse):
    return sorted(
        values(warehouse.inventory(), "source_file", "status", "raw_rows", "clean_rows")
    )


def inject_raw_write_fault(warehouse, fault_fn):
    """Patch raw table writes so that tasks call `fault_fn` after yielding each Arrow batch."""
    original_stage = warehouse.raw.stage

    def inject_fault(batches):
        for batch in batches:
            yield batch
            fault_fn()

    warehouse.raw.stage = lambda df, keys: original_stage(
        df.mapInArrow(inject_fault, df.schema), keys
    )


def test_stop_during_raw_write_does_not_lose_data(spark, tmp_path):
    data_dir = tmp_path / "data"
    root = tmp_path / "warehouse"
    write_marker = tmp_path / "writing"
    write_trip_file(data_dir, JANUARY, [make_trip()] * 500)
    warehouse = Warehouse(spark, root)
    inject_raw_write_fault(warehouse, lambda: (write_marker.touch(), time.sleep(20)))
    query = file_ingest_job(warehouse, data_dir).start(processingTime="1 second")
    while query.isActive and not write_marker.exists():
        time.sleep(0.05)
    query.stop()
    assert get_file_states(warehouse) == [(JANUARY, "in_progress", 0, 0)]
    file_ingest_job(Warehouse(spark, root), data_dir).catch_up()
    assert get_file_states(warehouse) == [(JANUARY, "completed", 500, 500)]


def test_storage_outage_fails_stream_without_marking_file_failed(spark, tmp_path):
    def simulate_outage():
        raise OSError("the storage is unreachable")

    data_dir = tmp_path / "data"
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    write_trip_file(data_dir, JANUARY, [make_trip(), make_trip(0)])
    inject_raw_write_fault(warehouse, simulate_outage)
    with pytest.raises(StreamingQueryException, match="unreachable"):
        file_ingest_job(warehouse, data_dir).catch_up()
    file_ingest_job(Warehouse(spark, warehouse.root), data_dir).catch_up()
    assert get_file_states(warehouse) == [(JANUARY, "completed", 2, 1)]


def test_ingest_loads_corrected_files_and_late_parts_but_skips_unchanged_files(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    write_trip_file(
        data_dir, JANUARY, to_delivered_schema([make_trip()]).drop_columns("extra")
    )
    write_trip_file(data_dir, FEBRUARY, [make_trip()])
    write_trip_file(data_dir / MARCH, "part-0.parquet", [make_trip()])
    file_ingest_job(warehouse, data_dir).catch_up()
    february_slice = warehouse.raw.slices()[FEBRUARY]
    write_trip_file(data_dir, JANUARY, [make_trip()] * 2)
    write_trip_file(data_dir / MARCH, "part-1.parquet", [make_trip()] * 5)
    file_ingest_job(warehouse, data_dir).catch_up()
    assert [state[1:3] for state in get_file_states(warehouse)] == [
        ("completed", n) for n in (2, 1, 6)
    ]
    assert warehouse.raw.slices()[FEBRUARY] == february_slice


def test_progress_is_recorded_for_over_100_byte_limited_batches(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    for i in range(103):
        pq.write_table(
            make_raw_arrow_table([make_trip(vendor_id=i)]),
            tmp_path / f"raw/{i}.parquet",
        )
    stream_df = replay_as_stream(
        spark,
        str(tmp_path / "raw"),
        RAW_TRIPS,
        ["vendor_id"],
        tmp_path,
        max_batch_bytes=1,
    )
    observed_df = stream_df.observe("vendors", F.sum("vendor_id").alias("vendor"))
    job = StreamJob(
        spark,
        str(tmp_path / "job"),
        observed_df.writeStream.format("noop"),
        lambda: None,
    )
    job.catch_up()
    assert sorted(row.counts["vendor"] for row in job.batches().collect()) == list(
        range(103)
    )


def test_files_are_ingested_exactly_once_and_invalid_files_do_not_stop_stream(
    spark, tmp_path
):
    data_dir = tmp_path / "new files"
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    write_trip_file(
        data_dir, JANUARY, to_delivered_schema([make_trip()]).drop_columns("extra")
    )
    write_trip_file(data_dir, FEBRUARY, [make_trip(), make_trip(), make_trip(0)])
    file_ingest_job(warehouse, data_dir, files_per_batch=1).catch_up()
    for part in ("part-0.parquet", "part-1.parquet"):
        write_trip_file(data_dir / MARCH, part, [make_trip()])
    job = file_ingest_job(warehouse, data_dir, files_per_batch=1)
    job.catch_up()
    remove_last_commit(Path(job.path) / "checkpoint")
    job.catch_up()
    inventory_df = warehouse.inventory().orderBy("source_file")
    assert values(inventory_df, "source_file", "status", "raw_rows", "clean_rows") == [
        (JANUARY, "failed", 0, 0),
        (FEBRUARY, "completed", 3, 2),
        (MARCH, "completed", 2, 2),
    ]


@pytest.mark.parametrize("files", [1, 6])
def test_backfill_runs_in_multiple_batches_and_resumes_from_checkpoint(
    spark, tmp_path, files
):
    raw_df = make_raw_df(spark, [make_trip(vendor_id=i) for i in range(12)])
    raw_df.repartition(files).write.parquet(str(tmp_path / "raw_trips.parquet"))
    workspace = tmp_path / "job"
    streams.stream_clean_trips(spark, tmp_path, str(workspace))
    remove_last_commit(workspace / "checkpoint")
    result_df = streams.stream_clean_trips(spark, tmp_path, str(workspace))
    assert sorted(values(result_df, "vendor_id")) == list(range(12))
    assert len(list(workspace.glob("checkpoint/commits/[0-9]"))) == 3


@pytest.mark.parametrize(
    "master, cores, parts", [("local[4]", 4, 4), ("yarn", 2, 200), ("yarn", 4000, 4000)]
)
def test_state_partition_count_is_not_undersized_during_cluster_startup(
    master, cores, parts
):
    sc = SimpleNamespace(master=master, defaultParallelism=cores)
    assert get_state_partition_count(SimpleNamespace(sparkContext=sc)) == parts
