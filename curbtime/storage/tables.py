"""Tables that are overwritten in full or one slice at a time. Each assumes a single writer."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime, timedelta
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from curbtime.operators import constraints
from curbtime.schemas import TableSpec
from curbtime.session import default_settings, run_concurrently
from curbtime.storage.folders import Folder, literal_path

_WRITE_SETTINGS = {
    # A task usually writes only one or two slices, so concurrent writers let it skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "20",
    # Write cost grows with the number of partition folders, so parallelize even small writes.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    columns = (
        f"CAST(NULL AS {sql_type}) AS {name}" for name, sql_type in spec.columns.items()
    )
    return spark.range(1).selectExpr(*columns).limit(0)


def infer_table_spec(df: DataFrame) -> TableSpec:
    """Build a table spec with no constraints from a batch or streaming DataFrame's schema."""
    return TableSpec(dict(df.dtypes))


def _create_writer(df: DataFrame) -> DataFrameWriter:
    # The delta encodings of Parquet version 2 make trip tables about a third smaller.
    return df.write.mode("errorifexists").option("parquet.writer.version", "v2")


def write_new_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a path that must not exist yet, and return the stored copy."""
    _create_writer(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


def write_new_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write named tables concurrently with `write_new_table`, each to its own subfolder."""

    def write_table(name: str) -> DataFrame:
        return write_new_table(tables[name], f"{folder}/{name}")

    return dict(zip(tables, run_concurrently(spark, write_table, tables)))


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _get_latest_version(manifests: Folder) -> int:
    return max(
        (int(name.removesuffix(".json")) for name in manifests.names()), default=0
    )


class Table:
    """A `data` folder with versioned manifests. The latest manifest defines the current state."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.spec = spec
        self.data = Folder(spark, f"{self.path}/data")
        self._manifests = Folder(spark, f"{self.path}/manifests")
        self._known_version = 0

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.version():
            self._commit(1, {}, [])

    def version(self) -> int:
        """Return the latest manifest version, or 0 if the table does not exist."""
        if not self._known_version:
            self._known_version = _get_latest_version(self._manifests)
        while self._manifests.has(_manifest_name(self._known_version + 1)):
            self._known_version += 1
        return self._known_version

    def _manifest(self, version: int) -> dict[str, Any]:
        return json.loads(self._manifests.read_text(_manifest_name(version)))

    def _current(self) -> tuple[int, dict[str, Any]]:
        if not (version := self.version()):
            return 0, {}
        manifest = self._manifest(version)
        if manifest["columns"] != self.spec.ddl:
            raise ValueError(
                f"{self.path} holds a table with other columns: {manifest['columns']}"
            )
        return version, manifest["contents"]

    def _commit(
        self, version: int, contents: Mapping[str, Any], folders: list[str]
    ) -> None:
        """Commit a version. Raises `FileExistsError` if another writer already committed it."""
        manifest = {"columns": self.spec.ddl, "contents": contents, "folders": folders}
        self._manifests.add_text(
            _manifest_name(version), json.dumps(manifest, indent=1)
        )

    def _scan(
        self, paths: Iterable[str], spec: TableSpec | None = None, **options: str
    ) -> DataFrame:
        spec = spec or self.spec
        reader = self.spark.read.schema(spec.ddl).options(**options)
        # By default Spark starts one task per folder, which costs far more than the listing itself.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with default_settings(self.spark, {_LISTING_PARALLELISM_SETTING: parallelism}):
            return reader.parquet(*map(literal_path, paths)).selectExpr(*spec.names)

    def unused_folders(self, retention: timedelta = timedelta(0)) -> list[str]:
        """List folders holding superseded rows or uncommitted writes, relative to `data`.

        Folders written or referenced by the table within the `retention` period are excluded.
        """
        cutoff = datetime.now(UTC) - retention
        referenced = set()
        for version in range(self.version(), 0, -1):
            referenced.update(self._manifest(version)["folders"])
            if self._manifests.modified_at(_manifest_name(version)) <= cutoff:
                break
        referenced_roots, unused = {
            folder.partition("/")[0] for folder in referenced
        }, []
        for root in self.data.names():
            if root in referenced or self.data.modified_at(root) > cutoff:
                continue
            names = Folder(self.spark, self.data.child(root)).names()
            unused += (
                [f"{root}/{name}" for name in names]
                if root in referenced_roots
                else [root]
            )
        return [folder for folder in unused if folder not in referenced]

    def reclaim(self, retention: timedelta) -> list[str]:
        """Delete the `unused_folders` written by this run and return their paths."""
        owned = [
            folder
            for folder in self.unused_folders(retention)
            if self.data.is_own(folder)
        ]
        for folder in owned:
            self.data.remove_own(folder)
        return owned


class SnapshotTable(Table):
    """A table that is overwritten in full, such as a lookup table or a report."""

    def read(self) -> DataFrame:
        """Read the current snapshot. Later overwrites do not affect the returned DataFrame."""
        if folder := self._current()[1].get("folder"):
            return self._scan([self.data.child(folder)])
        return empty_table(self.spark, self.spec)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`. Nothing is committed if a constraint is violated."""
        version = self.version()
        folder = self.data.new_child("write=")
        stored_df = write_new_table(
            df.selectExpr(*self.spec.names), self.data.child(folder)
        )
        constraints.enforce_constraints(stored_df, self.spec)
        self._commit(version + 1, {"folder": folder}, [folder])


@dataclass(frozen=True)
class Slice:
    """Manifest entry for one key's rows, stored in a dedicated folder or in an adopted table.

    `derived_from` records lineage: the location of an upstream table's slice, or the signature of
    a source file. `total` is the sum of the table's `summed` column, as a string.
    """

    location: str
    rows: int
    adopted: bool = False
    last_id: int = 0
    derived_from: str = ""
    total: str = "0"


@dataclass(frozen=True)
class StagedWrite:
    """Rows that have been written and validated but are not yet visible to readers."""

    rows: DataFrame
    slices: Mapping[str, Slice]
    replaces: frozenset[str]
    based_on: int

    def row_counts(self) -> dict[str, int]:
        return {
            key: self.slices[key].rows if key in self.slices else 0
            for key in self.replaces
        }

    def derived_from(self, lineage: Mapping[str, str]) -> StagedWrite:
        """Return a copy with each slice's source set from `lineage`."""
        slices = {
            key: replace(entry, derived_from=lineage[key])
            for key, entry in self.slices.items()
        }
        return replace(self, slices=slices)


@dataclass(frozen=True)
class PartitionLayout:
    """Subpartitioning of each slice by `column`. `arrange` adds the column and repartitions."""

    column: str
    sql_type: str
    arrange: Callable[[DataFrame], DataFrame]


def get_slice_locations(slices: Mapping[str, Slice]) -> dict[str, str]:
    return {key: entry.location for key, entry in slices.items()}


class SlicedTable(Table):
    """A table in which all rows for a key, usually a source file, are replaced atomically.

    Multiple tasks can write a slice, so a large slice parallelizes as well as many small ones. The
    manifest has one entry per key, so it is smaller than the file listing a scan already holds.
    `identity` names a column that the table populates with IDs unique across all slices.
    `summed` names a column whose per-slice total is stored in the manifest.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        key: str = "source_file",
        identity: str | None = None,
        summed: str | None = None,
        layout: PartitionLayout | None = None,
    ) -> None:
        super().__init__(spark, path, spec)
        self.key = key
        self._identity = identity
        self._summed = summed
        self._layout = layout
        self._subfolders = {layout.column: layout.sql_type} if layout else {}

    def _slices(self) -> tuple[int, dict[str, Slice]]:
        version, contents = self._current()
        return version, {key: Slice(**entry) for key, entry in contents.items()}

    def slices(self) -> dict[str, Slice]:
        """Return the committed slice for each key that has rows."""
        return self._slices()[1]

    def row_counts(self) -> dict[str, int]:
        """Return the row count for each key that has rows."""
        return {key: entry.rows for key, entry in self.slices().items()}

    def read(
        self, keys: Iterable[str] | None = None, with_layout: bool = False
    ) -> DataFrame:
        """Read a snapshot of the currently committed rows, optionally limited to `keys`.

        `with_layout` includes the layout's partition column so filters can prune partitions.
        """
        slices = self.slices()
        if keys is not None:
            slices = {key: slices[key] for key in keys if key in slices}
        spec = self.spec.with_columns(**self._subfolders) if with_layout else self.spec
        paths = [
            self.data.child(entry.location)
            for entry in slices.values()
            if not entry.adopted
        ]
        dfs = [self._scan(paths, spec, basePath=self.data.path)] if paths else []
        for location in sorted(
            {entry.location for entry in slices.values() if entry.adopted}
        ):
            keys = [key for key, entry in slices.items() if entry.location == location]
            dfs.append(self._scan([location]).filter(F.expr(self.key).isin(keys)))
        return reduce(DataFrame.union, dfs) if dfs else empty_table(self.spark, spec)

    def read_unused(self) -> DataFrame:
        """Read the superseded and uncommitted rows that remain in storage."""
        paths = [self.data.child(folder) for folder in self.unused_folders()]
        if not paths:
            return empty_table(self.spark, self.spec)
        return self._scan(paths, recursiveFileLookup="true")

    def stage(self, df: DataFrame, keys: Iterable[str] = ()) -> StagedWrite:
        """Write and validate a replacement for the keys in `df`, plus any `keys` absent from it."""
        version, current_slices = self._slices()
        if self._layout:
            df = self._layout.arrange(df)
        if self._identity:
            first_id = 1 + max(
                (entry.last_id for entry in current_slices.values()), default=0
            )
            df = df.withColumn(
                self._identity, F.monotonically_increasing_id() + first_id
            )
        folder = self.data.new_child("write=")
        # Partition by a hash of the key, since not every string is a valid folder name.
        hashed_df = df.selectExpr(
            *self.spec.names, f"xxhash64({self.key}) AS slice", *self._subfolders
        )
        with default_settings(df.sparkSession, _WRITE_SETTINGS):
            _create_writer(hashed_df).partitionBy("slice", *self._subfolders).parquet(
                self.data.child(folder)
            )
        stored_df = self._scan([self.data.child(folder)])
        slices = self._check_and_count(
            stored_df, lambda key_hash: f"{folder}/slice={key_hash}"
        )
        return StagedWrite(stored_df, slices, frozenset(keys).union(slices), version)

    def _check_and_count(
        self,
        stored_df: DataFrame,
        get_location: Callable[[int], str],
        adopted: bool = False,
    ) -> dict[str, Slice]:
        """Enforce constraints on stored rows and collect per-slice statistics in one pass.

        An extra pass is needed only to validate a primary key that the table did not generate.
        """
        violation_exprs = constraints.violation_counts(self.spec)
        slice_stats = (
            stored_df.groupBy(self.key)
            .agg(
                F.expr(f"string({self.key}) AS slice_key"),
                F.expr(f"xxhash64({self.key}) AS key_hash"),
                F.expr("count(*) AS rows"),
                F.expr(f"max({self._identity or 0}) AS last_id"),
                F.expr(f"string(coalesce(sum({self._summed or 0}), 0)) AS total"),
                F.array(*violation_exprs.values()).alias("breaches"),
            )
            .collect()
        )
        violation_totals = map(sum, zip(*(row.breaches for row in slice_stats)))
        constraints.raise_on_violations(dict(zip(violation_exprs, violation_totals)))
        if self.spec.primary_key and (
            adopted or self.spec.primary_key != self._identity
        ):
            constraints.enforce_constraints(stored_df, self.spec)
        return {
            row.slice_key: Slice(
                get_location(row.key_hash),
                row.rows,
                adopted,
                row.last_id,
                total=row.total,
            )
            for row in slice_stats
        }

    def publish(self, staged: StagedWrite) -> None:
        """Commit a staged write, atomically replacing the existing rows for its keys."""
        retained = {
            key: entry
            for key, entry in self.slices().items()
            if key not in staged.replaces
        }
        slices = sorted({**retained, **staged.slices}.items())
        folders = [entry.location for _, entry in slices if not entry.adopted]
        self._commit(
            staged.based_on + 1, {key: asdict(entry) for key, entry in slices}, folders
        )

    def replace(self, df: DataFrame, keys: Iterable[str] = ()) -> dict[str, int]:
        """Stage and publish `df`, and return the new row count for each replaced key."""
        staged = self.stage(df, keys)
        self.publish(staged)
        return staged.row_counts()

    def adopt(self, location: str) -> None:
        """Register the rows of an existing Parquet table in place, without copying them."""
        if self._layout:
            raise ValueError("Rows cannot be adopted into a table that has a layout")
        location = Folder(self.spark, location).qualified_path()
        version = self.version()
        stored_df = self._scan([location])
        slices = self._check_and_count(stored_df, lambda _: location, adopted=True)
        self.publish(StagedWrite(stored_df, slices, frozenset(slices), version))
