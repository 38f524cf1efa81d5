"""Test datasets: edge-case and empty copies of the sample tables, and a synthetic city."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from curbtime.functions.filenames import monthly_file_name
from curbtime.sources.tables import DELIVERED_COLUMN_NAMES, TABLE_SPECS
from tests.builders import FEBRUARY, MARCH, MORNING, make_raw_arrow_table, make_trip


def _make_edge_case_trips() -> list[dict]:
    """Build synthetic trips that each target a specific edge case."""
    nan, inf = math.nan, math.inf
    dst_gap = datetime(2024, 3, 10, 2, 30)
    dst_overlap = datetime(2023, 11, 5, 1, 30)
    invalid_file_names = [
        "",
        "a/b=c%20 [1]*.parquet",
        "Ünï",
        "x" * 300,
        "yellow_tripdata_2023-13.parquet",
    ]
    half_hourly_pickups = [MORNING + timedelta(minutes=30 * step) for step in (0, 1, 2)]
    return [
        *(
            make_trip(source_file=name)
            for name in [*invalid_file_names, f"{FEBRUARY}\n", FEBRUARY.upper()]
        ),
        *[make_trip(12.5, route=(243, 7), source_file=FEBRUARY)] * 20_000,
        *(
            make_trip(45, pickup=pickup, source_file=MARCH)
            for pickup in (dst_gap, dst_overlap)
        ),
        make_trip(40, pickup=datetime(1969, 12, 31, 23, 40, 0, 1)),
        make_trip(240, route=(265, 265)),
        make_trip(0),
        make_trip(-5, -1.0),
        make_trip(0.001, 99.0),
        make_trip(2_000_000),
        *(make_trip(0, vendor_id=2**62 + step) for step in range(3)),
        *(make_trip(miles=miles) for miles in (nan, inf, -inf, -0.0, 0.004, 1.005)),
        *(
            make_trip(total_amount=total)
            for total in (nan, -inf, -0.0, 0.0, 2.675, -2.675)
        ),
        make_trip(
            fare_amount=nan,
            tip_amount=-1.005,
            passenger_count=nan,
            extra=inf,
            mta_tax=1e8,
        ),
        make_trip(
            fare_amount=None,
            tip_amount=-1.005,
            passenger_count=None,
            extra=inf,
            mta_tax=1e8,
        ),
        make_trip(
            0,
            vendor_id=2**40,
            passenger_count=32767.5,
            fare_amount=99999999.995,
            tip_amount=inf,
        ),
        *(
            make_trip(11, vendor_id=None, total_amount=total)
            for total in (7.0, 7.0, 7.0, -7.0, -7.0)
        ),
        *(make_trip(12, total_amount=total) for total in (8.0, -8.0, -8.0)),
        *[make_trip(10, route=(250, 251))] * 200,
        *(
            make_trip(20, route=(250, 251), pickup=pickup)
            for pickup in half_hourly_pickups
        ),
        make_trip(
            20,
            route=(250, 251),
            pickup=half_hourly_pickups[-1] + timedelta(minutes=30, microseconds=1),
        ),
    ]


def _with_nulls_and_duplicates(table: pa.Table) -> pa.Table:
    rng = np.random.default_rng(7)
    for index, field in enumerate(table.schema):
        if field.name != "source_file":
            null_mask = rng.random(table.num_rows) < 0.005
            table = table.set_column(
                index, field, pc.if_else(null_mask, None, table[field.name])
            )
    return pa.concat_tables([table, table.filter(rng.random(table.num_rows) < 0.03)])


def write_edge_case_copy(source_dir: str, output_dir: Path) -> str:
    """Copy the tables in `source_dir`, injecting nulls, duplicates, skew and edge-case rows."""
    tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet") for name in TABLE_SPECS
    }
    edge_case_trips = make_raw_arrow_table(_make_edge_case_trips())
    tables["raw_trips"] = pa.concat_tables(
        [_with_nulls_and_duplicates(tables["raw_trips"]), edge_case_trips],
        promote_options="permissive",
    )
    redelivered_trips = edge_case_trips.slice(0, 500).rename_columns(
        DELIVERED_COLUMN_NAMES
    )
    redelivered_trips = redelivered_trips.drop_columns(
        ["passenger_count", "ratecodeid"]
    )
    tables["delivered_trips"] = pa.concat_tables(
        [_with_nulls_and_duplicates(tables["delivered_trips"]), redelivered_trips],
        promote_options="permissive",
    )
    invalid_zones = pa.table(
        {"location_id": [0, 266, 65537], "zone": ["Nil", "Beyond", "Wrapped"]}
    )
    tables["zones"] = pa.concat_tables(
        [tables["zones"], invalid_zones], promote_options="permissive"
    )
    registry = tables["load_registry"]
    statuses = pc.if_else(
        pc.equal(registry["source_file"], FEBRUARY), "Done", registry["status"]
    )
    tables["load_registry"] = registry.set_column(1, "status", statuses)
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=10_000)
    return str(output_dir)


def write_empty_copy(source_dir: str, output_dir: Path) -> str:
    for name in TABLE_SPECS:
        schema = pq.read_schema(f"{source_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)


def write_synthetic_city(output_dir: Path) -> str:
    """Write eight months of trips between twenty zones on a line, plus a few edge-case rows.

    Rush hours vary by zone, and trip volume is heavily skewed toward low zone IDs.
    """
    rng, rows = np.random.default_rng(9), []
    zone_weights = 1 / np.arange(1, 21) ** 1.3
    for month in range(1, 9):
        file_name = monthly_file_name(f"2024-0{month}")
        routes = 1 + rng.choice(20, (2000, 2), p=zone_weights / zone_weights.sum())
        for origin, destination in routes:
            pickup = datetime(2024, month, 1) + timedelta(days=rng.uniform(0, 28))
            miles = (1 + abs(origin - destination)) * rng.uniform(0.9, 1.1)
            mph = 12 if pickup.hour // 4 in (4, origin % 4) else 20
            minutes = 60 * miles / mph * rng.lognormal(0, 0.15)
            rows.append(
                make_trip(
                    minutes, miles, (origin, destination), pickup, source_file=file_name
                )
            )
        rows += [
            rows[-1],
            make_trip(0, source_file=file_name),
            make_trip(miles=math.nan, source_file=file_name),
            make_trip(route=(None, 1), source_file=file_name),
            make_trip(
                240,
                0.004,
                (200 + month, 1),
                datetime(2037, 12, 1),
                source_file=file_name,
            ),
        ]
    pq.write_table(make_raw_arrow_table(rows), output_dir / "raw_trips.parquet")
    return str(output_dir)
