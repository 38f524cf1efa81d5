"""Readers for exported tables, each a Parquet file or directory named `<name>.parquet`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from curbtime.operators.cleaning import JOURNEY_COLUMNS, clean_trips
from curbtime.operators.duplicates import list_source_files
from curbtime.operators.gates import null_nans
from curbtime.operators.loads import detect_schema_drift
from curbtime.schemas import (
    COLUMN_ALIASES,
    FILE_COLUMNS,
    LOAD_EVENTS,
    LOAD_REQUESTS,
    RAW_TRIPS,
    REGISTRY,
    ZONES,
    TableSpec,
)
from curbtime.sources.replay import replay_as_stream
from curbtime.storage.folders import literal_path

# Delivered rows use the source files' column names, lowercased.
DELIVERED_COLUMN_NAMES = {
    name: aliases[0].lower() for name, aliases in COLUMN_ALIASES.items()
}
DELIVERED_COLUMN_NAMES["source_file"] = "source_file"

TABLE_SPECS = {
    "raw_trips": RAW_TRIPS,
    "delivered_trips": TableSpec(
        {
            DELIVERED_COLUMN_NAMES[name]: sql_type
            for name, sql_type in RAW_TRIPS.columns.items()
        }
    ).with_columns(passenger_count="bigint", ratecodeid="bigint"),
    "file_columns": FILE_COLUMNS,
    "load_registry": REGISTRY,
    "load_requests": LOAD_REQUESTS,
    "load_events": LOAD_EVENTS,
    "zones": ZONES.with_columns(location_id="bigint"),
}


def _cast_to_raw_schema(delivered_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    cast_exprs = (
        f"CAST({DELIVERED_COLUMN_NAMES[name]} AS {RAW_TRIPS.columns[name]})"
        for name in columns
    )
    return null_nans(delivered_df.selectExpr(*cast_exprs).toDF(*columns))


class Tables:
    """Lazy readers for a directory of tables. Explicit schemas avoid schema inference jobs."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SPECS[name].ddl).parquet(
            literal_path(self.path(name))
        )

    def raw(self) -> DataFrame:
        return self.read("raw_trips")

    def delivered(self) -> DataFrame:
        """Return the rows of files pending ingestion, cast to the raw schema."""
        return _cast_to_raw_schema(self.read("delivered_trips"), RAW_TRIPS.names)

    def delivered_files(self) -> list[str]:
        """List the monthly files that have rows in `delivered`."""
        return list_source_files(self.delivered())

    def valid_files(self) -> list[str]:
        """List the pending files that pass schema validation, including empty files."""
        return list_source_files(
            detect_schema_drift(self.read("file_columns")).filter("is_valid")
        )

    def raw_stream(self, columns: Sequence[str], workspace: str) -> DataFrame:
        """Replay `columns` of `raw` as a stream, using the streaming job's `workspace`."""
        return replay_as_stream(
            self.spark, self.path("raw_trips"), RAW_TRIPS, columns, workspace
        )

    def delivered_stream(self, columns: Sequence[str], workspace: str) -> DataFrame:
        """Replay `columns` of `delivered` as a stream, using the streaming job's `workspace`."""
        name = "delivered_trips"
        source_columns = [DELIVERED_COLUMN_NAMES[column] for column in columns]
        return _cast_to_raw_schema(
            replay_as_stream(
                self.spark,
                self.path(name),
                TABLE_SPECS[name],
                source_columns,
                workspace,
            ),
            columns,
        )

    def trips(self, *extra_columns: str) -> DataFrame:
        """Clean trips on read; return times, route, duration, distance, speed, `extra_columns`."""
        return clean_trips(self.raw(), JOURNEY_COLUMNS + extra_columns)

    def zones(self) -> DataFrame:
        return self.read("zones")
