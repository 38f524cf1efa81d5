"""Builders for small synthetic trips, zones and monthly files used in tests."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from curbtime.functions.filenames import monthly_file_name
from curbtime.operators.cleaning import clean_trips
from curbtime.schemas import COLUMN_ALIASES, RAW_TRIPS, ZONES
from curbtime.session import create_local_df

MORNING = datetime(2024, 1, 15, 8)
JANUARY, FEBRUARY, MARCH = (monthly_file_name(f"2024-0{month}") for month in (1, 2, 3))

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
RAW_SCHEMA = pa.schema(
    (name, _ARROW_TYPES[dtype]) for name, dtype in RAW_TRIPS.columns.items()
)


def make_trip(
    minutes: float = 10,
    miles: float | None = 1.0,
    route: tuple[int | None, int | None] = (1, 2),
    pickup: datetime = MORNING,
    **columns: object,
) -> dict:
    """Build a raw trip record whose defaults pass all data quality checks."""
    return dict.fromkeys(RAW_TRIPS.names, 0) | {
        "vendor_id": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": miles,
        "store_and_fwd_flag": "N",
        "pu_location_id": route[0],
        "do_location_id": route[1],
        "payment_type": 1,
        "fare_amount": 10.0,
        "total_amount": 13.5,
        "source_file": JANUARY,
        **columns,
    }


def make_raw_arrow_table(rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), RAW_SCHEMA)


def make_raw_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_raw_arrow_table(rows), RAW_TRIPS.ddl)


def make_trips_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return clean_trips(make_raw_df(spark, rows))


def make_zones_df(spark: SparkSession, zone_names: dict[int, str | None]) -> DataFrame:
    rows = [
        (location_id, "Town", name, "Core") for location_id, name in zone_names.items()
    ]
    return create_local_df(spark, rows, ZONES.ddl)


def to_delivered_schema(rows: Iterable[dict]) -> pa.Table:
    """Convert raw rows to an Arrow table with the schema of a monthly source file."""
    source_columns = [aliases[0] for aliases in COLUMN_ALIASES.values()]
    return (
        make_raw_arrow_table(rows)
        .drop_columns("source_file")
        .rename_columns(source_columns)
    )


def write_trip_file(
    output_dir: Path, file_name: str, rows: Iterable[dict] | pa.Table
) -> None:
    output_dir.mkdir(exist_ok=True)
    pq.write_table(
        rows if isinstance(rows, pa.Table) else to_delivered_schema(rows),
        output_dir / file_name,
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values or several as tuples, with decimals and dates as strings."""

    def normalize(value: object) -> object:
        return (
            value
            if isinstance(value, (int, float, str, list, type(None)))
            else str(value)
        )

    rows = [tuple(normalize(row[column]) for column in columns) for row in df.collect()]
    return [row[0] for row in rows] if len(columns) == 1 else rows


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)
