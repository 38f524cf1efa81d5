"""Warehouse tables, written by loads and read by reports."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtime.functions.filenames import file_name_for_month
from curbtime.functions.times import month_start, year_month
from curbtime.operators.gates import null_nans
from curbtime.schemas import CLEAN_TRIPS, QUARANTINE, RAW_TRIPS, ZONES
from curbtime.session import create_local_df
from curbtime.storage.registry import Registry
from curbtime.storage.tables import PartitionLayout, Slice, SlicedTable, SnapshotTable

_FILE_TOTALS_SCHEMA = "source_file string, raw_rows bigint, clean_rows bigint, clean_minutes decimal(18,2)"


def _partition_by_pickup_month(trips: DataFrame) -> DataFrame:
    """Add the `month` partition column, shuffling only trips outside their source file's month.

    Those few trips are rebalanced so that each task does not write a small file to every month.
    """
    with_month_df = trips.selectExpr("*", f"{month_start('pickup_ts')} AS month")
    in_file_month = f"source_file <=> {file_name_for_month(year_month('month'))}"
    out_of_month_df = with_month_df.filter(f"NOT ({in_file_month})").hint(
        "rebalance", "source_file", "month"
    )
    return with_month_df.filter(in_file_month).union(out_of_month_df)


class Warehouse:
    """The raw and clean layers under one root path. A missing table reads as empty.

    A file can contain trips from other months, so the clean table is partitioned by source file
    and pickup month. Replacing a file replaces its rows in every month, and each month can be read
    independently.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root = str(root).rstrip("/")
        self.registry = Registry(spark, f"{root}/raw/registry")
        self.raw = SlicedTable(spark, f"{root}/raw/trips", RAW_TRIPS)
        self.quarantine = SlicedTable(spark, f"{root}/raw/quarantine", QUARANTINE)
        self.clean = SlicedTable(
            spark,
            f"{root}/clean/trips",
            CLEAN_TRIPS,
            identity="trip_id",
            summed="duration_min",
            layout=PartitionLayout("month", "date", _partition_by_pickup_month),
        )
        self.zones = SnapshotTable(spark, f"{root}/clean/zones", ZONES)

    def exists(self) -> bool:
        return self.raw.version() > 0

    def create(self) -> None:
        """Create the registry, raw, clean and zones tables if they do not exist."""
        for table in (self.registry, self.raw, self.clean, self.zones):
            table.create()

    def raw_trips(self) -> DataFrame:
        """Read the raw table, converting NaN to null so adopted rows match loaded rows."""
        return null_nans(self.raw.read())

    def trips_between(self, start: datetime, end: datetime) -> DataFrame:
        """Return clean trips picked up in `[start, end)`, given as naive wall-clock times.

        Only the month partitions in that range are scanned, across all source files.
        """
        if start.tzinfo or end.tzinfo:
            raise ValueError(
                "Pickup times are wall-clock times, which have no time zone"
            )
        start_ts, end_ts = (
            f"TIMESTAMP_NTZ '{bound.isoformat(' ')}'" for bound in (start, end)
        )
        inclusive_end_ts = f"{end_ts} - INTERVAL 1 MICROSECOND"
        return (
            self.clean.read(with_layout=True)
            .filter(
                f"month BETWEEN {month_start(start_ts)} AND {month_start(inclusive_end_ts)}"
            )
            .filter(f"pickup_ts >= {start_ts} AND pickup_ts < {end_ts}")
            .drop("month")
        )

    def register_views(self) -> None:
        """Register the current table snapshots as temporary views for `spark.sql`.

        The views are `raw_load_registry`, `raw_yellow_trips`, `clean_trips`, `clean_zones` and
        `clean_trips_by_month`, which adds the `month` column for partition pruning.
        """
        views = {
            "raw_load_registry": self.registry.read(),
            "raw_yellow_trips": self.raw_trips(),
            "clean_trips": self.clean.read(),
            "clean_trips_by_month": self.clean.read(with_layout=True),
            "clean_zones": self.zones.read(),
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)

    def sql(self, statement: str) -> DataFrame:
        """Run SQL against the views from `register_views`, including every completed load."""
        self.register_views()
        return self.spark.sql(statement)

    def file_totals(self) -> DataFrame:
        """Return per-file row counts and total minutes from the manifests, without a data scan."""
        raw_counts = self.raw.row_counts()
        clean_slices = self.clean.slices()
        empty_slice = Slice("", 0)
        slices = {
            name: clean_slices.get(name, empty_slice)
            for name in raw_counts.keys() | clean_slices.keys()
        }
        rows = [
            (name, raw_counts.get(name, 0), s.rows, Decimal(s.total))
            for name, s in slices.items()
        ]
        return create_local_df(self.spark, rows, _FILE_TOTALS_SCHEMA)

    def inventory(self) -> DataFrame:
        """Return each file's registry `status` and `row_count` with totals from a table scan."""
        raw_counts_df = (
            self.raw.read().groupBy("source_file").agg(F.expr("count(*) AS raw_rows"))
        )
        clean_totals_df = (
            self.clean.read()
            .groupBy("source_file")
            .agg(
                F.expr("count(*) AS clean_rows"),
                F.expr("sum(duration_min) AS clean_minutes"),
            )
        )
        return (
            self.registry.read()
            .select("source_file", "status", "row_count")
            .join(raw_counts_df, "source_file", "full")
            .join(clean_totals_df, "source_file", "full")
            .fillna(0, ["raw_rows", "clean_rows", "clean_minutes"])
        )
