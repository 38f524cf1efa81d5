"""Read monthly trip files, handling schema drift in column names, order and types.

A delivery is a single Parquet file, or a directory of part files sharing a schema, in the data
directory. It is identified by its base name, not its content.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from fnmatch import fnmatchcase
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtime.errors import SPARK_ERRORS, describe_error, is_data_error
from curbtime.functions.filenames import FILE_SUFFIX
from curbtime.functions.numbers import nan_to_null
from curbtime.functions.times import from_micros
from curbtime.schemas import (
    COLUMN_ALIASES,
    FILE_COLUMNS,
    KNOWN_FILE_COLUMNS,
    RAW_TRIPS,
    TRIP_COLUMNS,
)
from curbtime.session import create_local_df, run_concurrently
from curbtime.storage.folders import Folder, literal_path
from curbtime.storage.tables import empty_table

log = logging.getLogger(__name__)

ALL_TRIP_FILES = f"*{FILE_SUFFIX}"

# Required to read nanosecond timestamps and column names that differ only in case.
_NANOS_AS_LONG = "spark.sql.legacy.parquet.nanosAsLong"
_LENIENT_SETTINGS = {"spark.sql.caseSensitive": "true", _NANOS_AS_LONG: "true"}


class UnreadableFileError(OSError):
    """Raised when a source file is corrupt or not in Parquet format."""


@dataclass(frozen=True)
class Delivery:
    """A source file's validation result: its rows in the raw schema, or the rejection reason.

    `signature` is a fingerprint of the file's metadata, taken just before it was opened.
    """

    source_file: str
    rows: DataFrame | None = None
    problem: str | None = None
    readable: bool = True
    signature: str = ""


def _create_lenient_session(spark: SparkSession) -> SparkSession:
    lenient_session = spark.newSession()
    for key, value in (spark.conf.getAll | _LENIENT_SETTINGS).items():
        if spark.conf.isModifiable(key):
            lenient_session.conf.set(key, value)
    return lenient_session


def _read_parquet_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file with its own schema, retrying in a lenient session on data errors."""
    try:
        return spark.read.parquet(literal_path(path))
    except SPARK_ERRORS as error:
        if not is_data_error(error):
            raise
        return _create_lenient_session(spark).read.parquet(literal_path(path))


def _cast_field_sql(
    field: str, source_type: str, target_type: str, nanos_as_long: bool
) -> str:
    expr = f"`{field}`"
    if source_type == "timestamp":
        # Timestamps written as instants still represent wall-clock time, encoded as if in UTC.
        expr = from_micros(f"unix_micros({expr})")
    elif nanos_as_long and (source_type, target_type) == ("bigint", "timestamp_ntz"):
        expr = from_micros(f"{expr} DIV 1000")
    elif source_type in ("float", "double"):
        expr = nan_to_null(f"rint({expr})" if target_type == "bigint" else expr)
    elif source_type == "string" and target_type != "string":
        expr = f"IF(isnan(try_cast({expr} AS double)), NULL, {expr})"
    return f"CAST({expr} AS {target_type})"


def conform_to_raw_schema(df: DataFrame, source_file: str) -> Delivery:
    """Validate, rename and cast a file's columns, drop extra columns and add `source_file`."""
    source_types = dict(df.dtypes)
    column_map = {
        name: next((alias for alias in aliases if alias in source_types), None)
        for name, aliases in COLUMN_ALIASES.items()
    }
    if missing := sorted(
        COLUMN_ALIASES[name][0] for name in column_map if column_map[name] is None
    ):
        return Delivery(source_file, problem=f"lacks the required columns {missing}")
    if unknown := sorted(source_types.keys() - KNOWN_FILE_COLUMNS):
        log.warning(
            "%s has unknown columns, which are dropped: %s", source_file, unknown
        )
    nanos_as_long = df.sparkSession.conf.get(_NANOS_AS_LONG) == "true"
    cast_exprs = (
        f"{_cast_field_sql(field, source_types[field], TRIP_COLUMNS[name], nanos_as_long)} AS {name}"
        for name, field in column_map.items()
    )
    return Delivery(
        source_file,
        df.selectExpr(*cast_exprs).withColumn("source_file", F.lit(source_file)),
    )


class DataFolder:
    """The landing directory for monthly files on shared storage."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)

    def files(self, pattern: str = ALL_TRIP_FILES) -> list[str]:
        return [name for name in self._folder.names() if fnmatchcase(name, pattern)]

    def signature(self, source_file: str) -> str:
        return self._folder.signature(source_file)

    def columns(self, pattern: str = ALL_TRIP_FILES) -> DataFrame:
        """Return one row per file and column from the Parquet footers, for schema drift reports."""

        def read_column_metadata(name: str) -> list[tuple[str, int, str, str]]:
            fields = _read_parquet_file(self.spark, self._folder.child(name)).dtypes
            return [
                (name, position, *field)
                for position, field in enumerate(fields, start=1)
            ]

        column_metadata = run_concurrently(
            self.spark, read_column_metadata, self.files(pattern)
        )
        return create_local_df(
            self.spark, chain.from_iterable(column_metadata), FILE_COLUMNS.ddl
        )

    def inspect(self, source_files: Iterable[str]) -> dict[str, Delivery]:
        """Validate files from their Parquet footers, without reading any rows."""

        def inspect_file(name: str) -> Delivery:
            signature = self.signature(name)
            try:
                delivery = conform_to_raw_schema(
                    _read_parquet_file(self.spark, self._folder.child(name)), name
                )
            except SPARK_ERRORS as error:
                if not is_data_error(error):
                    raise
                error_message = f"cannot be read: {describe_error(error)}"
                delivery = Delivery(name, problem=error_message, readable=False)
            return replace(delivery, signature=signature)

        deliveries = run_concurrently(self.spark, inspect_file, source_files)
        return {delivery.source_file: delivery for delivery in deliveries}


def union_deliveries(spark: SparkSession, deliveries: Sequence[Delivery]) -> DataFrame:
    """Union valid deliveries into one DataFrame, with one scan per file and no shuffle."""
    # A union runs in its first DataFrame's session, so any lenient session must come first.
    dfs = sorted(
        (delivery.rows for delivery in deliveries),
        key=lambda df: df.sparkSession is spark,
    )
    return reduce(DataFrame.union, dfs) if dfs else empty_table(spark, RAW_TRIPS)


def count_source_rows(
    spark: SparkSession, deliveries: Sequence[Delivery]
) -> dict[str, int]:
    """Count the rows in each valid delivery without reading any column data."""
    counts = (
        union_deliveries(spark, deliveries).groupBy("source_file").count().collect()
    )
    return {delivery.source_file: 0 for delivery in deliveries} | dict(counts)


def read_trip_files(
    spark: SparkSession, data_dir: str, pattern: str = ALL_TRIP_FILES
) -> DataFrame:
    """Read all valid files in a directory into one DataFrame with the raw schema.

    Files with missing columns are logged and skipped. Unreadable files raise `UnreadableFileError`.
    """
    folder = DataFolder(spark, data_dir)
    deliveries = folder.inspect(folder.files(pattern)).values()
    for delivery in deliveries:
        if not delivery.readable:
            raise UnreadableFileError(f"{delivery.source_file} {delivery.problem}")
        if delivery.problem:
            log.warning("%s is left out: it %s", delivery.source_file, delivery.problem)
    return union_deliveries(
        spark, [delivery for delivery in deliveries if not delivery.problem]
    )
