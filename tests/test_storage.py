from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from curbtime.operators.constraints import ConstraintViolationError, count_violations
from curbtime.schemas import LOAD_EVENTS, REGISTRY, TableSpec
from curbtime.session import default_settings, create_local_df
from curbtime.storage import scratch
from curbtime.storage.registry import Registry
from curbtime.storage.tables import SlicedTable, SnapshotTable, infer_table_spec
from tests.builders import MORNING, values

NOTES_SPEC = TableSpec(
    {"id": "bigint", "source_file": "string", "amount": "int"},
    not_null=("source_file",),
    checks={"amount is positive": "amount > 0"},
    primary_key="id",
)


@pytest.fixture
def table(spark, tmp_path):
    return SlicedTable(spark, tmp_path / "notes [1]", NOTES_SPEC, identity="id")


@pytest.fixture
def notes(spark):
    return lambda *rows: create_local_df(spark, rows, "source_file string, amount int")


def contents(df):
    return sorted(values(df, "source_file", "amount"))


def test_missing_table_reads_as_empty_with_schema(table):
    assert table.read().dtypes == list(NOTES_SPEC.columns.items())
    assert table.read().collect() == []


def test_replace_preserves_other_slices_and_their_ids(table, notes):
    assert table.replace(notes(("a", 1), ("a", 1), ("b", 2))) == {"a": 2, "b": 1}
    original_rows = table.read(["b"]).collect()
    table.replace(notes(("a", 5), ("c", 6)))
    assert contents(table.read()) == [("a", 5), ("b", 2), ("c", 6)]
    assert table.read(["b"]).collect() == original_rows
    assert len(set(values(table.read(), "id"))) == 3


def test_replace_with_empty_input_deletes_existing_rows(table, notes):
    table.replace(notes(("a", 1), ("b", 2)))
    assert table.replace(notes(), ["a"]) == {"a": 0}
    assert contents(table.read()) == [("b", 2)]


def test_reads_are_isolated_from_staged_rows_and_later_commits(table, notes):
    table.replace(notes(("a", 1)))
    staged = table.stage(notes(("a", 2)))
    snapshot_df = table.read()
    table.publish(staged)
    assert contents(snapshot_df) == [("a", 1)]
    assert contents(table.read()) == [("a", 2)]


@pytest.mark.parametrize(
    "row, rule",
    [(("a", 0), "amount is positive"), ((None, 1), "source_file is not null")],
)
def test_constraint_violation_prevents_publish(table, notes, row, rule):
    table.replace(notes(("a", 1), ("a", None)))
    with pytest.raises(ConstraintViolationError, match=rule):
        table.replace(notes(("a", 9), row))
    assert table.row_counts() == {"a": 2}


def test_concurrent_write_is_rejected(table, notes):
    stale_write = table.stage(notes(("a", 1)))
    table.replace(notes(("b", 2)))
    with pytest.raises(FileExistsError):
        table.publish(stale_write)
    assert contents(table.read()) == [("b", 2)]


def test_read_raises_on_schema_mismatch(spark, table):
    table.create()
    with pytest.raises(ValueError, match="other columns"):
        SlicedTable(spark, table.path, NOTES_SPEC.with_columns(amount="double")).read()


def test_task_retries_do_not_lose_or_duplicate_rows(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")

    df = spark.range(1, 4001, numPartitions=4)
    df = df.selectExpr("string(id % 3) AS source_file", "int(id) AS amount")
    table.replace(df.mapInArrow(fail_first_attempt, df.schema))
    assert sorted(values(table.read(), "amount")) == list(range(1, 4001))


def test_replace_does_not_modify_adopted_files(spark, tmp_path, notes):
    notes(("a", 1), ("b", 2)).write.parquet(str(tmp_path / "old"))
    original_files = {path: path.read_bytes() for path in (tmp_path / "old").iterdir()}
    table = SlicedTable(spark, tmp_path / "new", infer_table_spec(notes()))
    table.adopt(str(tmp_path / "old"))
    table.replace(notes(("a", 7)))
    assert contents(table.read()) == [("a", 7), ("b", 2)]
    assert {
        path: path.read_bytes() for path in (tmp_path / "old").iterdir()
    } == original_files


def test_unused_folders_lists_replaced_and_uncommitted_slices(table, notes):
    table.replace(notes(("a", 1), ("b", 2)))
    table.replace(notes(("a", 3)))
    table.stage(notes(("c", 4)))
    unused_dirs = [table.data.child(folder) for folder in table.unused_folders()]
    assert len(unused_dirs) == 2
    assert all(Path(folder).is_dir() for folder in unused_dirs)
    active_dirs = {
        "/".join(path.split("/")[-3:-1]) for path in table.read().inputFiles()
    }
    assert not any(folder.endswith(tuple(active_dirs)) for folder in unused_dirs)


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_duplicate_and_null_keys_are_counted_exactly(spark, kind):
    keys = [0, 63, 64, -1, -64, 2**62, 63, -1, -1, None, None]
    df = create_local_df(spark, [(key,) for key in keys], "id bigint").selectExpr(
        f"{kind}(id) AS id"
    )
    violations = (
        count_violations(df, TableSpec({"id": kind}, primary_key="id")).first().asDict()
    )
    assert violations == {"id is not null": 2, "id is unique": 3}


def test_snapshot_table_is_unchanged_after_rejected_replace(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path, REGISTRY)
    table.replace(
        create_local_df(spark, [("a", "failed", None, MORNING, None)], REGISTRY.ddl)
    )
    with pytest.raises(
        ConstraintViolationError, match="status is not null.*source_file is unique"
    ):
        table.replace(
            create_local_df(spark, [("b", None, None, MORNING, None)] * 2, REGISTRY.ddl)
        )
    assert values(table.read(), "source_file") == ["a"]
    assert len(table.unused_folders()) == 1


def test_registry_tracks_file_through_load_reload_and_failure(spark, tmp_path):
    registry = Registry(spark, tmp_path)
    registry.mark_failed(["unknown"])
    registry.mark_started(["a"])
    registry.mark_completed({"a": 12})
    (completed_row,) = registry.read().collect()
    assert (completed_row.status, completed_row.row_count) == ("completed", 12)
    assert completed_row.started_at < completed_row.completed_at

    receipt = registry.mark_started(["a", "b"])
    reload_df = registry.read().filter("source_file = 'a'")
    assert values(reload_df, "status", "row_count", "completed_at") == [
        ("in_progress", 12, None)
    ]

    registry.withdraw(receipt)
    registry.mark_failed(["a"])
    assert [row.asDict() for row in registry.read().collect()] == [
        completed_row.asDict() | {"status": "failed"}
    ]


def test_message_compaction_preserves_registry_state(spark, tmp_path):
    registry = Registry(spark, tmp_path, max_messages=4)
    registry.withdraw(registry.mark_started(["withdrawn"]))
    registry.mark_started(["a", "b"])
    registry.mark_completed({"a": 7})
    assert not any(path.endswith(".json") for path in registry.read().inputFiles())
    registry.mark_failed(["b"])
    assert sorted(values(registry.read(), "source_file", "status", "row_count")) == [
        ("a", "completed", 7),
        ("b", "failed", None),
    ]


def test_merge_preserves_earlier_messages_and_returns_rejected_events(spark, tmp_path):
    registry = Registry(spark, tmp_path)
    registry.mark_started(["a"])
    events = [
        (2, "a", "completed", 5),
        (1, "b", None, None),
        (3, "a", "FAILED", None),
    ] * 2
    rejected_df = registry.merge(
        create_local_df(spark, [(*e, MORNING) for e in events], LOAD_EVENTS.ddl)
    )
    assert values(rejected_df, "event_id") == [3]
    assert registry.statuses() == {"a": "completed", "b": "in_progress"}


def test_workspaces_get_unique_paths_under_checkpoint_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    first, second = (scratch.new_workspace(spark, "job") for _ in range(2))
    assert first.startswith(f"{root}/job-") and first != second


def test_missing_checkpoint_dir_raises_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(cluster_session)


def test_default_settings_preserve_explicit_config_and_reset_on_exit(spark):
    set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {set_key: "3", unset_key: "5"}):
        assert (spark.conf.get(set_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None
