"""Schemas and constraints for the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class TableSpec:
    """A table's schema (column name to SQL type) and constraints."""

    columns: Mapping[str, str]
    not_null: tuple[str, ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    primary_key: str | None = None

    @property
    def names(self) -> list[str]:
        return list(self.columns)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    def with_columns(self, **columns: str) -> TableSpec:
        return replace(self, columns={**self.columns, **columns})


# Valid range of pickup and dropoff location IDs. It bounds the size of every table keyed by
# zone (265 rows) or by route (70,225 rows), regardless of trip volume.
FIRST_LOCATION_ID = 1
LAST_LOCATION_ID = 265

# A route is a directed pair of locations.
ROUTE_KEYS = ["pu_location_id", "do_location_id"]

# Load statuses.
IN_PROGRESS = "in_progress"
COMPLETED = "completed"
FAILED = "failed"
STATUSES = (IN_PROGRESS, COMPLETED, FAILED)

# Fields reported by the taxi meter for each trip.
TRIP_COLUMNS = {
    "vendor_id": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "ratecode_id": "double",
    "store_and_fwd_flag": "string",
    "pu_location_id": "bigint",
    "do_location_id": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
}

# Aliases for trip columns that are named differently in the monthly files, in priority order.
_FILE_COLUMN_ALIASES = {
    "vendor_id": ("VendorID",),
    "ratecode_id": ("RatecodeID",),
    "pu_location_id": ("PULocationID",),
    "do_location_id": ("DOLocationID",),
    "airport_fee": ("Airport_fee", "airport_fee"),
}
COLUMN_ALIASES = {
    name: _FILE_COLUMN_ALIASES.get(name, (name,)) for name in TRIP_COLUMNS
}

# Columns in newer files that are dropped without a warning.
IGNORED_FILE_COLUMNS = ("cbd_congestion_fee",)

KNOWN_FILE_COLUMNS = frozenset(IGNORED_FILE_COLUMNS).union(*COLUMN_ALIASES.values())

RAW_TRIPS = TableSpec(
    {**TRIP_COLUMNS, "source_file": "string"}, not_null=("source_file",)
)

CLEAN_TRIPS = TableSpec(
    {
        "trip_id": "bigint",
        "vendor_id": "smallint",
        "pickup_ts": "timestamp_ntz",
        "dropoff_ts": "timestamp_ntz",
        "duration_min": "decimal(8,2)",
        "passenger_count": "smallint",
        "trip_distance_mi": "decimal(8,2)",
        "pu_location_id": "smallint",
        "do_location_id": "smallint",
        "payment_type": "smallint",
        "fare_amount": "decimal(10,2)",
        "tip_amount": "decimal(10,2)",
        "total_amount": "decimal(10,2)",
        "avg_speed_mph": "decimal(6,2)",
        "source_file": "string",
    },
    not_null=(
        "pickup_ts",
        "dropoff_ts",
        "duration_min",
        "trip_distance_mi",
        "pu_location_id",
        "do_location_id",
        "source_file",
    ),
    checks={"duration is positive": "duration_min > 0"},
    primary_key="trip_id",
)

QUARANTINE = RAW_TRIPS.with_columns(first_gate="int", failed_gates="array<int>")

ZONES = TableSpec(
    {
        "location_id": "smallint",
        "borough": "string",
        "zone": "string",
        "service_zone": "string",
    },
    primary_key="location_id",
)

# Statuses are validated when events are ingested. An invalid status on a row imported from
# another system is preserved and treated as not completed.
REGISTRY = TableSpec(
    {
        "source_file": "string",
        "status": "string",
        "row_count": "bigint",
        "started_at": "timestamp_ltz",
        "completed_at": "timestamp_ltz",
    },
    not_null=("status", "started_at"),
    primary_key="source_file",
)

LOAD_EVENTS = TableSpec(
    {
        "event_id": "bigint",
        "source_file": "string",
        "status": "string",
        "row_count": "bigint",
        "event_at": "timestamp_ltz",
    },
    not_null=("event_id", "source_file", "event_at"),
)

LOAD_REQUESTS = TableSpec(
    {
        "request_id": "bigint",
        "run_id": "bigint",
        "load_month": "string",
        "force_reload": "boolean",
    }
)

FILE_COLUMNS = TableSpec(
    {
        "source_file": "string",
        "column_no": "int",
        "field_name": "string",
        "field_type": "string",
    }
)
