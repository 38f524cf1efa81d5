from __future__ import annotations

import math

import pyarrow as pa
import pytest

from curbtime.loading.zones import store_first_valid_lookup, store_zones
from curbtime.schemas import RAW_TRIPS
from curbtime.sources.trip_files import DataFolder, UnreadableFileError, read_trip_files
from curbtime.sources.zone_csv import MISSING_VALUE_TOKENS, read_zone_csv
from curbtime.storage.warehouse import Warehouse
from tests.builders import (
    FEBRUARY,
    JANUARY,
    MARCH,
    MORNING,
    to_delivered_schema,
    write_trip_file,
    make_trip,
    values,
    make_zones_df,
)


def cast_columns(table: pa.Table, **types: pa.DataType) -> pa.Table:
    return table.cast(
        pa.schema((f.name, types.get(f.name, f.type)) for f in table.schema)
    )


def test_normalizes_column_case_order_and_types_across_files(spark, tmp_path, caplog):
    base_table = to_delivered_schema([make_trip(airport_fee=1.75, extra=math.nan)])
    cast_table = cast_columns(
        base_table,
        VendorID=pa.int32(),
        passenger_count=pa.int64(),
        payment_type=pa.float64(),
    )
    write_trip_file(
        tmp_path, JANUARY, base_table.rename_columns({"Airport_fee": "airport_fee"})
    )
    write_trip_file(
        tmp_path, FEBRUARY, cast_table.select(cast_table.column_names[::-1])
    )
    write_trip_file(
        tmp_path, MARCH, base_table.append_column("cbd_congestion_fee", [[0.75]])
    )
    (tmp_path / "notes.txt").write_text("not a delivery")
    raw_df = read_trip_files(spark, tmp_path)
    assert raw_df.dtypes == list(RAW_TRIPS.columns.items())
    assert [row.asDict() for row in raw_df.orderBy("source_file").collect()] == [
        make_trip(airport_fee=1.75, extra=None, source_file=name)
        for name in (JANUARY, FEBRUARY, MARCH)
    ]
    assert not caplog.records


def test_nan_stored_as_string_becomes_null(spark, tmp_path):
    table = to_delivered_schema(
        [make_trip(total_amount=math.nan), make_trip(total_amount=2.5)]
    )
    write_trip_file(tmp_path, JANUARY, cast_columns(table, total_amount=pa.string()))
    assert values(read_trip_files(spark, tmp_path), "total_amount") == [None, 2.5]


def test_truncated_file_raises_unreadable_file_error(spark, tmp_path):
    write_trip_file(tmp_path, JANUARY, [make_trip()])
    (tmp_path / FEBRUARY).write_bytes((tmp_path / JANUARY).read_bytes()[:-100])
    with pytest.raises(UnreadableFileError, match=FEBRUARY):
        read_trip_files(spark, tmp_path)


def test_unknown_columns_are_dropped_with_a_warning(spark, tmp_path, caplog):
    extended_table = to_delivered_schema([make_trip()]).append_column(
        "meter.model", [["m1"]]
    )
    extended_table = extended_table.append_column("Ä", [[1]])
    write_trip_file(tmp_path, JANUARY, extended_table)
    assert read_trip_files(spark, tmp_path).count() == 1
    assert "['meter.model', 'Ä']" in caplog.text


def test_rejects_file_and_reports_all_missing_columns(spark, tmp_path):
    drifted_table = to_delivered_schema([make_trip()]).rename_columns(
        {"VendorID": "vendorid", "extra": "extra "}
    )
    write_trip_file(tmp_path, JANUARY, drifted_table.drop_columns("Airport_fee"))
    delivery = DataFolder(spark, tmp_path).inspect([JANUARY])[JANUARY]
    assert "['Airport_fee', 'VendorID', 'extra']" in delivery.problem
    assert read_trip_files(spark, tmp_path).collect() == []


def test_uses_preferred_column_when_names_differ_only_by_case(spark, tmp_path):
    write_trip_file(tmp_path, JANUARY, [make_trip(airport_fee=1.0)])
    mixed_case_table = to_delivered_schema([make_trip(airport_fee=2.0)]).add_column(
        0, "airport_fee", [[9.0]]
    )
    write_trip_file(tmp_path, FEBRUARY, mixed_case_table)
    assert sorted(values(read_trip_files(spark, tmp_path), "airport_fee")) == [1.0, 2.0]
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_null_typed_column_is_read_as_null(spark, tmp_path):
    null_typed_table = (
        to_delivered_schema([make_trip()])
        .drop_columns("extra")
        .append_column("extra", pa.nulls(1))
    )
    write_trip_file(tmp_path, JANUARY, null_typed_table)
    assert values(read_trip_files(spark, tmp_path), "extra") == [None]


@pytest.mark.parametrize(
    "stored",
    [pa.timestamp("us", "UTC"), pa.timestamp("ms"), pa.timestamp("ns"), pa.string()],
)
def test_timestamps_preserve_wall_clock_time_across_storage_types(
    spark, tmp_path, stored
):
    write_trip_file(
        tmp_path,
        JANUARY,
        cast_columns(to_delivered_schema([make_trip()]), tpep_pickup_datetime=stored),
    )
    assert read_trip_files(spark, tmp_path).first().tpep_pickup_datetime == MORNING


def write_csv(folder, name, *lines):
    (folder / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(folder / name)


def test_zone_csv_maps_columns_by_position_and_preserves_text(spark, tmp_path):
    # The zone lookup rows in these tests are synthetic.
    path = write_csv(
        tmp_path,
        "zones.csv",
        "  ",
        'Any,header,at,all,"even this',
        '"1","Quay, Lower","The ""Old"" Town",Core',
        "",
        "2, N/A,Évrune ,none",
        "   ",
        "-3,Short",
    )
    assert read_zone_csv(spark, path).collect() == [
        (1, "Quay, Lower", 'The "Old" Town', "Core"),
        (2, " N/A", "Évrune ", "none"),
        (-3, "Short", None, None),
    ]


def test_quoted_and_unquoted_missing_value_tokens_become_null(spark, tmp_path):
    lines = (
        f'{location_id},{token},"{token}",Core'
        for location_id, token in enumerate(MISSING_VALUE_TOKENS)
    )
    zones_df = read_zone_csv(spark, write_csv(tmp_path, "zones.csv", "header", *lines))
    assert values(zones_df, "borough", "zone") == [(None, None)] * len(
        MISSING_VALUE_TOKENS
    )


def test_rejects_invalid_lookup_files_and_stores_first_valid_nonempty_file(
    spark, tmp_path
):
    invalid_id_lines = [
        "1,a,b,c",
        ",a,b,c",
        "#N/A,a,b,c",
        "32768,a,b,c",
        "2.0,a",
        " 2,a",
    ]
    malformed_lines = ["2,a,b,c,", '2,"a,b,c', '2,"a""']
    invalid_paths = [
        write_csv(tmp_path, f"{index}.csv", "head", "1,a,b,c", line)
        for index, line in enumerate(invalid_id_lines + malformed_lines)
    ]
    header_only_path = write_csv(tmp_path, "empty.csv", "head")
    first_valid_path, second_valid_path = (
        write_csv(tmp_path, f"{name}.csv", "head", f"7,a,{name},c") for name in "xy"
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    assert (
        list(
            store_first_valid_lookup(
                warehouse,
                [*invalid_paths, header_only_path, first_valid_path, second_valid_path],
            )
        )
        == invalid_paths
    )
    assert warehouse.zones.read().collect() == [(7, "a", "x", "c")]
    assert not store_zones(warehouse, make_zones_df(spark, {1: "New"}))
