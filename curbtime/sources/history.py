"""Readers for historical trips and zones from a warehouse or exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbtime.operators.cleaning import JOURNEY_COLUMNS
from curbtime.sources.tables import Tables
from curbtime.storage.warehouse import Warehouse


class StoredHistory:
    """A `Tables`-style warehouse reader. Trips come from the clean table without revalidation."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse

    def raw(self) -> DataFrame:
        return self._warehouse.raw.read()

    def trips(self, *extra_columns: str) -> DataFrame:
        return self._warehouse.clean.read().select(*JOURNEY_COLUMNS, *extra_columns)

    def zones(self) -> DataFrame:
        return self._warehouse.zones.read()


def open_history(spark: SparkSession, path: str) -> StoredHistory | Tables:
    """Return a reader for `path`, either a warehouse root or a directory of exported tables."""
    warehouse = Warehouse(spark, path)
    return StoredHistory(warehouse) if warehouse.exists() else Tables(spark, path)
