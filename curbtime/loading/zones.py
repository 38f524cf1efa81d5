"""Load the zone lookup table. It is written once so that zone names in reports stay stable."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbtime.operators.constraints import ConstraintViolationError
from curbtime.sources.zone_csv import MalformedCsvError, read_zone_csv
from curbtime.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def _try_cast_location_id() -> Column:
    return F.col("location_id").try_cast("smallint")


def _drop_out_of_range_ids(zones: DataFrame) -> DataFrame:
    is_out_of_range = (
        F.col("location_id").isNotNull() & _try_cast_location_id().isNull()
    )
    if invalid_ids := sorted(
        row.location_id for row in zones.filter(is_out_of_range).collect()
    ):
        log.warning(
            "These zone ids do not fit 16 bits and are not stored: %s", invalid_ids
        )
    return zones.filter(~is_out_of_range)


def store_zones(warehouse: Warehouse, zones: DataFrame | str) -> bool:
    """Store the zone lookup from a DataFrame or CSV path if the zone table is empty.

    Returns whether it was stored. DataFrame rows with out-of-range ids are logged and dropped.
    A malformed file or a missing or duplicate id raises an error, and nothing is stored.
    """
    if not warehouse.zones.read().isEmpty():
        return False
    if isinstance(zones, DataFrame):
        zones_df = _drop_out_of_range_ids(zones)
    else:
        zones_df = read_zone_csv(warehouse.spark, zones)
    warehouse.zones.replace(zones_df.withColumn("location_id", _try_cast_location_id()))
    log.info("Stored the zone lookup")
    return True


def store_first_valid_lookup(
    warehouse: Warehouse, csv_paths: Iterable[str]
) -> dict[str, str]:
    """Try CSV files in order until the zone table has rows. Return errors by rejected path."""
    errors_by_path = {}
    for path in csv_paths:
        try:
            if not store_zones(warehouse, path):
                break
        except (MalformedCsvError, ConstraintViolationError) as error:
            log.warning("Refused the zone lookup %s: %s", path, error)
            errors_by_path[path] = str(error)
    return errors_by_path
