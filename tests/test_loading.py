from __future__ import annotations

from pathlib import Path

import pytest

from curbtime import cli
from curbtime.loading import runs
from curbtime.loading.ingest import Options, ingest_months, ingest_pending
from curbtime.loading.publishing import run_monthly_pipeline
from curbtime.loading.route_state import RouteState
from curbtime.loading.transform import (
    rebuild_clean_file,
    rebuild_quarantine,
    refresh_clean,
)
from curbtime.schemas import LOAD_REQUESTS
from curbtime.session import create_local_df
from curbtime.storage.registry import Registry
from curbtime.storage.tables import SlicedTable
from curbtime.storage.warehouse import Warehouse
from tests.builders import (
    FEBRUARY,
    JANUARY,
    MARCH,
    to_delivered_schema,
    write_trip_file,
    make_raw_df,
    make_trip,
    make_trips_df,
    values,
    make_zones_df,
)

QUARTER_MONTHS = ["2024-01", "2024-02", "2024-03"]


@pytest.fixture
def data_dir(tmp_path):
    folder = tmp_path / "data"
    write_trip_file(folder, JANUARY, [make_trip(), make_trip(), make_trip(0)])
    write_trip_file(folder, FEBRUARY, [make_trip(20)])
    write_trip_file(folder, MARCH, [make_trip(30)])
    return folder


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


def summary(results):
    return [result[1:4] for result in results]


def inventory(warehouse):
    columns = ["source_file", "status", "row_count", "raw_rows", "clean_rows"]
    return sorted(values(warehouse.inventory(), *columns))


def list_paths_recursively(folder):
    return set(Path(folder).rglob("*"))


def test_rerun_skips_raw_write_and_rebuilds_same_clean_rows(warehouse, data_dir):
    results = ingest_months(warehouse, QUARTER_MONTHS[:2], data_dir)
    assert summary(results) == [("loaded", 3, 2), ("loaded", 1, 1)]
    raw_paths = list_paths_recursively(f"{warehouse.root}/raw")
    clean_df = warehouse.clean.read()
    write_trip_file(data_dir, JANUARY, [make_trip(99)])

    assert summary(ingest_months(warehouse, QUARTER_MONTHS[:1], data_dir)) == [
        ("skipped", 3, 2)
    ]
    assert list_paths_recursively(f"{warehouse.root}/raw") == raw_paths
    rebuilt_df = warehouse.clean.read()
    assert rebuilt_df.inputFiles() != clean_df.inputFiles()
    assert sorted(rebuilt_df.drop("trip_id").collect()) == sorted(
        clean_df.drop("trip_id").collect()
    )
    assert len(set(values(rebuilt_df, "trip_id"))) == 3


def test_force_overwrites_one_file_even_with_no_clean_rows(warehouse, data_dir):
    ingest_months(warehouse, QUARTER_MONTHS[:2], data_dir)
    write_trip_file(data_dir, JANUARY, [make_trip(0)])
    results = ingest_months(
        warehouse, ["2024-01"] * 3, data_dir, force=[False, True, False]
    )
    assert summary(results) == [("skipped", 3, 2), ("loaded", 1, 0), ("skipped", 1, 0)]
    assert inventory(warehouse) == [
        (JANUARY, "completed", 1, 1, 0),
        (FEBRUARY, "completed", 1, 1, 1),
    ]


def test_empty_file_is_marked_completed(warehouse, data_dir):
    write_trip_file(data_dir, JANUARY, [])
    ingest_months(warehouse, QUARTER_MONTHS[:1], data_dir)
    assert inventory(warehouse) == [(JANUARY, "completed", 0, 0, 0)]


def lacks_a_column(folder):
    write_trip_file(
        folder, FEBRUARY, to_delivered_schema([make_trip()]).drop_columns("extra")
    )


def is_not_parquet(folder):
    (folder / FEBRUARY).write_text("a download that broke off, made up for the test")


def overflows_the_clean_table(folder):
    write_trip_file(folder, FEBRUARY, [make_trip(), make_trip(fare_amount=1e12)])


def has_damaged_pages(folder):
    # Deliberately corrupt the data pages while leaving the Parquet footer intact.
    with (folder / FEBRUARY).open("r+b") as file:
        file.seek(4)
        file.write(b"\xff" * 300)


def holds_words_for_numbers(folder):
    write_trip_file(
        folder,
        FEBRUARY,
        to_delivered_schema([make_trip()])
        .drop_columns("extra")
        .append_column("extra", [["x"]]),
    )


@pytest.mark.parametrize(
    "spoil",
    [
        lacks_a_column,
        is_not_parquet,
        overflows_the_clean_table,
        has_damaged_pages,
        holds_words_for_numbers,
    ],
)
def test_ingest_fails_fast_and_preserves_earlier_months(warehouse, data_dir, spoil):
    spoil(data_dir)
    results = ingest_months(warehouse, QUARTER_MONTHS, data_dir)
    assert summary(results) == [("loaded", 3, 2), ("failed", 0, 0), ("not_tried", 0, 0)]
    assert inventory(warehouse) == [(JANUARY, "completed", 3, 3, 2)]


def test_failed_reload_updates_only_status_and_is_retried(warehouse, data_dir):
    ingest_months(warehouse, ["2024-02"], data_dir)
    entry_before = warehouse.registry.read().first().asDict()
    overflows_the_clean_table(data_dir)
    options = Options(keep_going=True)
    results = ingest_months(
        warehouse, QUARTER_MONTHS[1:], data_dir, force=True, options=options
    )
    assert summary(results) == [("failed", 1, 1), ("loaded", 1, 1)]
    assert "fare_amount does not fit" in results[0].problem
    entry_after = (
        warehouse.registry.read().filter(f"source_file = '{FEBRUARY}'").first().asDict()
    )
    assert entry_after == entry_before | {"status": "failed"}

    write_trip_file(data_dir, FEBRUARY, [make_trip(), make_trip()])
    assert summary(ingest_months(warehouse, ["2024-02"], data_dir)) == [
        ("loaded", 2, 2)
    ]


def test_malformed_month_fails_without_registry_entry(warehouse, data_dir):
    results = ingest_months(warehouse, ["2024-1", "2024-01"], data_dir)
    assert summary(results) == [("failed", 0, 0), ("not_tried", 0, 0)]
    assert inventory(warehouse) == []


@pytest.mark.parametrize(
    "owner, step, calls_that_succeed, visible",
    [
        (SlicedTable, "publish", 0, (1, 1)),
        (SlicedTable, "publish", 1, (2, 1)),
        (Registry, "mark_completed", 0, (2, 2)),
    ],
    ids=["before the raw commit", "before the clean commit", "before completion"],
)
def test_crash_at_any_step_exposes_no_partial_writes_and_is_recoverable(
    warehouse, data_dir, monkeypatch, owner, step, calls_that_succeed, visible
):
    ingest_months(warehouse, ["2024-02"], data_dir)
    write_trip_file(data_dir, FEBRUARY, [make_trip(), make_trip()])
    remaining_calls = [getattr(owner, step)] * calls_that_succeed

    def call_or_crash(*args):
        if not remaining_calls:
            raise KeyboardInterrupt
        remaining_calls.pop()(*args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(owner, step, call_or_crash)
        ingest_months(warehouse, ["2024-02"], data_dir, force=True)
    assert inventory(warehouse) == [(FEBRUARY, "in_progress", 1, *visible)]
    assert summary(ingest_pending(warehouse, data_dir, files=[FEBRUARY])) == [
        ("loaded", 2, 2)
    ]
    assert inventory(warehouse) == [(FEBRUARY, "completed", 2, 2, 2)]


def test_ingests_file_with_column_names_differing_only_by_case(warehouse, data_dir):
    mixed_case_table = to_delivered_schema([make_trip(airport_fee=2.0)]).append_column(
        "airport_fee", [[9.0]]
    )
    write_trip_file(data_dir, MARCH, mixed_case_table)
    ingest_months(warehouse, QUARTER_MONTHS[1:], data_dir)
    assert sorted(values(warehouse.raw_trips(), "airport_fee")) == [0.0, 2.0]


def test_monthly_pipeline_continues_after_invalid_file_and_reports_on_full_history(
    spark, warehouse, data_dir
):
    ingest_months(
        warehouse, QUARTER_MONTHS[:1], data_dir, options=Options(transform=False)
    )
    lacks_a_column(data_dir)
    results, reports = run_monthly_pipeline(
        warehouse, data_dir, make_zones_df(spark, {1: "A", 2: "B"})
    )
    assert summary(results) == [("failed", 0, 0), ("loaded", 1, 1)]
    assert warehouse.registry.statuses()[FEBRUARY] == "failed"
    assert values(reports["hourly_profile"], "trips") == [3]
    assert values(reports["monthly_trend"], "trips") == [3]
    assert reports["slowest_zones"].collect() == []
    assert reports["slowest_zones"].columns[-1] == "slowness_rank"


def test_monthly_pipeline_refreshes_stale_clean_rows_after_raw_reload(
    warehouse, data_dir
):
    ingest_months(warehouse, QUARTER_MONTHS, data_dir)
    march_files = warehouse.clean.read([MARCH]).inputFiles()
    write_trip_file(data_dir, JANUARY, [make_trip(50)])
    write_trip_file(data_dir, FEBRUARY, [])
    ingest_months(
        warehouse,
        QUARTER_MONTHS[:2],
        data_dir,
        force=True,
        options=Options(transform=False),
    )
    _, reports = run_monthly_pipeline(warehouse, data_dir)
    assert values(reports["hourly_profile"], "trips", "avg_duration_min") == [
        (2, "40.00")
    ]
    assert warehouse.clean.read([MARCH]).inputFiles() == march_files
    assert refresh_clean(warehouse) == {}


def test_queued_runs_execute_in_order_and_fail_fast_independently(
    spark, warehouse, data_dir
):
    queue = [
        (1, 2, "2024-01", False),
        (2, 2, "2024-02", False),
        (5, 1, "2024-02", True),
    ]
    queue += [(3, 1, "2024-01", False), (4, 1, "2024-13", False)]
    results_df = runs.run_requests(
        warehouse, create_local_df(spark, queue, LOAD_REQUESTS.ddl), data_dir
    )
    assert values(results_df, "request_id", "outcome", "clean_rows") == [
        (3, "loaded", 2),
        (4, "failed", 0),
        (5, "not_tried", 0),
        (1, "skipped", 2),
        (2, "loaded", 1),
    ]


def test_force_reload_reports_before_and_after_counts_for_every_file(
    warehouse, data_dir
):
    reconciliation_df = runs.load_and_reconcile(
        warehouse, data_dir, [JANUARY, FEBRUARY, MARCH]
    )
    assert set(values(reconciliation_df, "outcome", "status")) == {
        ("loaded", "completed")
    }
    write_trip_file(data_dir, JANUARY, [make_trip(7)])
    lacks_a_column(data_dir)
    changes_df = runs.force_reload(warehouse, data_dir, [FEBRUARY, JANUARY])
    assert sorted(values(changes_df, *changes_df.columns)) == [
        (JANUARY, "loaded", 3, 2, 1, 1, "7.00"),
        (FEBRUARY, "failed", 1, 1, 1, 1, "20.00"),
        (MARCH, "untouched", 1, 1, 1, 1, "30.00"),
    ]


def test_rebuilds_overwrite_one_file_and_are_idempotent(spark, warehouse, data_dir):
    ingest_months(warehouse, QUARTER_MONTHS[:2], data_dir)
    assert rebuild_quarantine(warehouse) == {JANUARY: 1, FEBRUARY: 0}
    february_rows = warehouse.clean.read([FEBRUARY]).collect()
    warehouse.raw.replace(make_raw_df(spark, [make_trip(5)]))
    assert [rebuild_clean_file(warehouse, JANUARY) for _ in range(2)] == [1, 1]
    assert warehouse.clean.read([FEBRUARY]).collect() == february_rows
    assert rebuild_quarantine(warehouse, [JANUARY]) == {JANUARY: 0}
    assert warehouse.quarantine.read().collect() == []


def test_route_state_refresh_reevaluates_lateness_and_min_trip_threshold(
    spark, tmp_path
):
    def replace_and_refresh(rows, source_file):
        state.replace_files(make_trips_df(spark, rows), [source_file])
        state.refresh()
        return values(state.read(), "trips", "median_min", "late_trips")

    state = RouteState(spark, tmp_path)
    fast_trips = [make_trip(10, source_file=FEBRUARY)] * 150
    assert replace_and_refresh([make_trip(20)] * 100, JANUARY) == []
    assert (
        replace_and_refresh(fast_trips, FEBRUARY)
        == replace_and_refresh(fast_trips, FEBRUARY)
        == [(250, "10.000", 100)]
    )
    assert replace_and_refresh([], JANUARY) == []


def test_route_state_reprocesses_only_changed_files(
    spark, tmp_path, warehouse, data_dir
):
    write_trip_file(data_dir, MARCH, [make_trip()] * 200)
    ingest_months(warehouse, QUARTER_MONTHS, data_dir)
    state = RouteState(spark, tmp_path / "routes")
    assert state.catch_up(warehouse.clean) == {JANUARY, FEBRUARY, MARCH}
    write_trip_file(data_dir, JANUARY, [])
    write_trip_file(data_dir, FEBRUARY, [make_trip(20)] * 5)
    ingest_months(warehouse, QUARTER_MONTHS[:2], data_dir, force=True)
    assert state.catch_up(warehouse.clean) == {JANUARY, FEBRUARY}
    assert state.catch_up(warehouse.clean) == set()
    assert values(state.read(), "trips", "late_trips") == [(205, 5)]


def test_cli_ingests_prints_reports_and_exits_nonzero_on_failure(
    spark, tmp_path, data_dir, capsys
):
    (tmp_path / "zones.csv").write_text("id,borough,zone\n1,Town,Dock\n2,Town,Hill\n")
    write_trip_file(data_dir, MARCH, [make_trip()] * 200)
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    ingest_args = [
        "ingest",
        *warehouse_args,
        "--data-dir",
        str(data_dir),
        "--zones",
        str(tmp_path / "zones.csv"),
    ]
    assert cli.main([*ingest_args, "--months", "2024-01", "2024-04"]) == 1
    assert cli.main(ingest_args) == 0
    for command in (
        ["transform", "--files", JANUARY],
        ["quarantine"],
        ["reports"],
        ["status"],
    ):
        assert cli.main([*command, *warehouse_args]) == 0
    stdout = capsys.readouterr().out
    for expected in (
        f"{MARCH}: loaded (200 raw",
        f"{JANUARY}: 1 rejected",
        "|Dock ",
        "|completed",
    ):
        assert expected in stdout

    assert cli.main(["transform", "--outdated", *warehouse_args]) == 0
    assert capsys.readouterr().out == ""
    for command in (["routes"], ["run", "unreliable_routes"]):
        assert cli.main([*command, *warehouse_args]) == 0
        assert "|Dock       |Hill        |203 " in capsys.readouterr().out


def test_cli_reports_schema_drift_and_runs_jobs(spark, tmp_path, data_dir, capsys):
    lacks_a_column(data_dir)
    assert cli.main(["drift", "--data-dir", str(data_dir)]) == 0
    assert f"|{FEBRUARY}|false   |[extra]" in capsys.readouterr().out

    make_raw_df(spark, [make_trip(), make_trip(0)]).write.parquet(
        str(tmp_path / "raw_trips.parquet")
    )
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            [
                "run",
                "hourly_profile",
                "--tables",
                str(tmp_path),
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(output_path), "pickup_hour", "trips") == [(8, 1)]

    workspace_args = ["--tables", str(tmp_path), "--workspace", str(tmp_path / "kept")]
    assert cli.main(["run", "clean_trips", *workspace_args]) == 0
    assert Warehouse(spark, tmp_path / "kept").clean.row_counts() == {JANUARY: 1}
    with pytest.raises(SystemExit):
        cli.main(["run", "hourly_profile", *workspace_args])


def test_cli_reload_continues_after_invalid_file_and_exits_nonzero(
    warehouse, data_dir, capsys
):
    lacks_a_column(data_dir)
    assert (
        cli.main(["reload", "--warehouse", warehouse.root, "--data-dir", str(data_dir)])
        == 1
    )
    assert f"|{MARCH}|loaded " in capsys.readouterr().out
