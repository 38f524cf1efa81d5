"""Tests for warehouse partition pruning, SQL queries, status reports and storage reclamation."""

from __future__ import annotations

import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from curbtime import cli
from curbtime.loading import runs, upkeep
from curbtime.loading.ingest import ingest_pending
from curbtime.loading.zones import store_zones
from curbtime.operators.lateness import route_reliability
from curbtime.plans import quality
from curbtime.schemas import CLEAN_TRIPS, REGISTRY
from curbtime.session import create_local_df
from curbtime.sources.tables import DELIVERED_COLUMN_NAMES, TABLE_SPECS
from curbtime.sources.trip_files import DataFolder
from curbtime.storage.warehouse import Warehouse
from tests.builders import (
    FEBRUARY,
    JANUARY,
    MARCH,
    MORNING,
    to_delivered_schema,
    write_trip_file,
    make_raw_df,
    make_trip,
    make_trips_df,
    values,
)


def make_trip_on_date(month, day=5):
    return make_trip(pickup=datetime(2024, month, day))


@pytest.fixture
def data_dir(tmp_path):
    write_trip_file(
        tmp_path / "data",
        JANUARY,
        [make_trip_on_date(1), make_trip_on_date(2, 1), make_trip(0)],
    )
    write_trip_file(
        tmp_path / "data",
        FEBRUARY,
        [make_trip_on_date(1), make_trip_on_date(2), make_trip_on_date(3, 1)],
    )
    return tmp_path / "data"


@pytest.fixture
def empty(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def warehouse(empty, data_dir):
    ingest_pending(empty, data_dir)
    return empty


def corrupt_files(paths):
    """Overwrite data files with invalid content so that any job that reads them fails."""
    for path in paths:
        Path(path.removeprefix("file:")).write_text("unreadable")


def test_date_range_query_prunes_partitions_and_excludes_end(warehouse):
    corrupt_files(
        path
        for path in warehouse.clean.read().inputFiles()
        if "month=2024-02" not in path
    )
    february_df = warehouse.trips_between(datetime(2024, 2, 1), datetime(2024, 3, 1))
    assert february_df.columns == CLEAN_TRIPS.names
    assert sorted(values(february_df, "source_file")) == [JANUARY, FEBRUARY]
    assert (
        warehouse.sql(
            "FROM clean_trips_by_month SELECT * WHERE month = '2024-02-01'"
        ).count()
        == 2
    )


def test_reload_replaces_one_file_across_partitions_without_reading_others(
    warehouse, data_dir
):
    january_paths = warehouse.clean.read([JANUARY]).inputFiles()
    corrupt_files([*january_paths, *warehouse.raw.read().inputFiles()])
    write_trip_file(data_dir, FEBRUARY, [make_trip_on_date(4)])
    changes_df = runs.force_reload(warehouse, data_dir, [FEBRUARY])
    assert sorted(values(changes_df, *changes_df.columns)) == [
        (JANUARY, "untouched", 3, 2, 3, 2, "20.00"),
        (FEBRUARY, "loaded", 3, 3, 1, 1, "10.00"),
    ]
    (new_path,) = set(warehouse.clean.read().inputFiles()) ^ set(january_paths)
    assert "month=2024-04-01" in new_path


def test_out_of_month_trips_are_written_to_one_file_per_partition(spark, empty):
    rows = [make_trip_on_date(month) for _ in range(20) for month in (1, 2, 3)]
    assert empty.clean.replace(make_trips_df(spark, rows)) == {JANUARY: 60}
    assert (
        sum("month=2024-01" not in path for path in empty.clean.read().inputFiles())
        == 2
    )
    assert len(set(values(empty.clean.read(), "trip_id"))) == 60


def test_sql_tables_start_empty_and_expose_only_committed_rows(spark, empty, data_dir):
    table_names = (
        "raw_load_registry",
        "raw_yellow_trips",
        "clean_trips",
        "clean_zones",
    )
    count_query = "SELECT " + ", ".join(
        f"(SELECT count(*) FROM {name})" for name in table_names
    )
    assert empty.sql(count_query).first() == (0, 0, 0, 0)
    assert spark.table("clean_trips").columns == CLEAN_TRIPS.names
    ingest_pending(empty, data_dir)
    write_trip_file(data_dir, FEBRUARY, [make_trip()])
    runs.force_reload(empty, data_dir, [FEBRUARY])
    empty.raw.stage(make_raw_df(spark, [make_trip()] * 9))
    assert empty.sql(count_query).first() == (2, 4, 3, 0)


def test_store_zones_keeps_all_storable_ids_and_logs_overflowing_ids(
    spark, empty, caplog
):
    rows = [(location_id, "Town", "Dock", "Core") for location_id in (0, 266, 40_000)]
    store_zones(empty, create_local_df(spark, rows, TABLE_SPECS["zones"].ddl))
    assert sorted(values(empty.zones.read(), "location_id")) == [0, 266]
    assert "[40000]" in caplog.text


def test_status_report_reconciles_registry_source_and_table_counts(
    spark, empty, data_dir, caplog
):
    legacy_rows = [("lost.parquet", "Done", 4, MORNING, None)]
    empty.registry.replace(create_local_df(spark, legacy_rows, REGISTRY.ddl))
    assert "lost.parquet has the status 'Done'" in caplog.text
    assert [result.source_rows for result in ingest_pending(empty, data_dir)] == [3, 3]
    write_trip_file(data_dir, FEBRUARY, [make_trip()])
    write_trip_file(
        data_dir, MARCH, to_delivered_schema([make_trip()]).drop_columns("extra")
    )
    assert sorted(upkeep.build_status_report(empty, data_dir).collect()) == [
        ("lost.parquet", "Done", True, 4, None, 0, 0, False, None),
        (JANUARY, "completed", False, 3, 3, 3, 2, True, True),
        (FEBRUARY, "completed", False, 3, 1, 3, 3, True, False),
        (MARCH, None, False, None, None, 0, 0, None, None),
    ]


def test_reclaim_deletes_only_expired_unused_rows_from_current_run(
    spark, warehouse, data_dir
):
    def run_reclaim(retention):
        return sorted(upkeep.reclaim_storage(warehouse, retention).collect())

    raw_dir = Path(warehouse.raw.data.path)
    shutil.copytree(
        raw_dir / warehouse.raw.slices()[JANUARY].location,
        raw_dir / "write=an-earlier-run",
    )
    reload_started_at = datetime.now()
    runs.force_reload(warehouse, data_dir, [FEBRUARY])
    warehouse.raw.stage(make_raw_df(spark, [make_trip(source_file=MARCH)]))
    inventory_before = sorted(warehouse.inventory().collect())

    assert warehouse.raw.reclaim(datetime.now() - reload_started_at) == []
    assert run_reclaim(timedelta(0)) == [
        (JANUARY, 0, 3),
        (FEBRUARY, 6, 0),
        (MARCH, 1, 0),
    ]
    assert run_reclaim(timedelta(0)) == [(JANUARY, 0, 3)]
    assert warehouse.raw.unused_folders() == ["write=an-earlier-run"]
    assert sorted(warehouse.inventory().collect()) == inventory_before
    with pytest.raises(PermissionError):
        warehouse.raw.data.remove_own("write=an-earlier-run")


def test_predicted_reload_impact_matches_actual_reload(spark, empty, tmp_path):
    stored_trips = [
        make_trip(10 * n, source_file=name)
        for n, name in enumerate([JANUARY, FEBRUARY, MARCH], 1)
    ]
    valid_trips = [make_trip(50)] * 120
    invalid_trips = [make_trip(7, source_file=FEBRUARY)] * 500
    write_trip_file(tmp_path / "data", JANUARY, valid_trips)
    write_trip_file(
        tmp_path / "data",
        FEBRUARY,
        to_delivered_schema(invalid_trips).drop_columns("extra"),
    )
    write_trip_file(tmp_path / "data", MARCH, [])
    delivered_df = make_raw_df(spark, valid_trips + invalid_trips).withColumnsRenamed(
        DELIVERED_COLUMN_NAMES
    )
    column_types = TABLE_SPECS["delivered_trips"].columns
    exports = {
        "raw_trips": make_raw_df(spark, stored_trips * 150),
        "delivered_trips": delivered_df.select(
            *(delivered_df[name].cast(column_types[name]) for name in column_types)
        ),
        "file_columns": DataFolder(spark, tmp_path / "data").columns(),
    }
    for name, df in exports.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    predicted_df = quality.reload_impact(spark, tmp_path)

    empty.raw.replace(exports["raw_trips"])
    empty.clean.replace(make_trips_df(spark, stored_trips * 150))
    runs.force_reload(empty, tmp_path / "data")
    actual = values(
        route_reliability(empty.clean.read()), "trips", "median_min", "late_share"
    )
    assert (
        values(predicted_df, "trips_after", "median_min_after", "late_share_after")
        == actual
    )
    assert actual == [(270, "20.000", 120 / 270)]


def test_cli_prints_query_results_and_untruncated_file_list(
    spark, warehouse, data_dir, capsys
):
    def run_cli(*args):
        assert cli.main([*args, "--warehouse", warehouse.root]) == 0
        return capsys.readouterr().out

    assert "|5 " in run_cli("sql", "SELECT count(*) FROM clean_trips")
    assert run_cli("period", "2024-02-01", "2024-02-02T12:00").count(".parquet") == 1
    runs.force_reload(warehouse, data_dir)
    assert (run_cli("unused"), len(run_cli("unused", "--days", "0").splitlines())) == (
        "",
        2,
    )
    rows = [(f"file {number}", "failed", None, MORNING, None) for number in range(501)]
    warehouse.registry.replace(create_local_df(spark, rows, REGISTRY.ddl))
    assert run_cli("status").count("|failed") == 501
    assert run_cli("status", "--data-dir", str(data_dir)).count("|failed") == 501
