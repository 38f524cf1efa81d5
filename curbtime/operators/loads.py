"""Load state transformations: merging status events, load planning and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.functions.filenames import file_name_for_month
from curbtime.operators.gates import with_accepted_flag
from curbtime.schemas import (
    COLUMN_ALIASES,
    COMPLETED,
    IN_PROGRESS,
    KNOWN_FILE_COLUMNS,
    STATUSES,
)

_IS_VALID_STATUS = f"status IS NULL OR status IN {STATUSES}"


def get_invalid_events(events: DataFrame) -> DataFrame:
    """Return the distinct events that `apply_events` ignores because their status is invalid."""
    return events.filter(f"NOT ({_IS_VALID_STATUS})").distinct()


def apply_events(registry: DataFrame, events: DataFrame) -> DataFrame:
    """Merge status events into the registry in `event_id` order.

    `in_progress`, the default status, upserts the file's row to start or restart its load and
    preserves any existing row count. `completed` also sets the row count and completion time,
    while `failed` updates only the status. Neither inserts a row.

    The result depends only on each file's first and last start, last completion and last event.
    These are plain aggregates, so a skewed file's events need not be sorted or sent to one task.
    """
    is_start = f"status = '{IN_PROGRESS}'"
    event_summary = (
        events.filter(_IS_VALID_STATUS)
        .fillna({"status": IN_PROGRESS})
        .groupBy("source_file")
        .agg(
            F.expr(f"min(event_id) FILTER (WHERE {is_start}) AS first_start_id"),
            F.expr(
                f"max(struct(event_id, event_at)) FILTER (WHERE {is_start}) AS began"
            ),
            F.expr(
                f"max(struct(event_id, event_at, row_count)) FILTER (WHERE status = '{COMPLETED}')"
            ).alias("finished"),
            F.expr("max_by(status, event_id) AS last_status"),
        )
    )
    is_registered = "status IS NOT NULL"
    has_valid_completion = f"finished IS NOT NULL AND ({is_registered} OR finished.event_id > first_start_id)"
    return (
        registry.join(event_summary, "source_file", "full")
        .filter(f"{is_registered} OR began IS NOT NULL")
        .selectExpr(
            "source_file",
            "coalesce(last_status, status) AS status",
            f"IF({has_valid_completion}, finished.row_count, row_count) AS row_count",
            "coalesce(began.event_at, started_at) AS started_at",
            """CASE WHEN began IS NULL THEN coalesce(finished.event_at, completed_at)
                    WHEN finished.event_id > began.event_id THEN finished.event_at
               END AS completed_at""",
        )
    )


def detect_schema_drift(file_columns: DataFrame) -> DataFrame:
    """Report each file's missing and unexpected columns from (`source_file`, `field_name`) rows.

    Column names must match exactly. A file is valid if it has every required column; unexpected
    columns are only a warning.
    """
    required_aliases = F.array(
        *(F.lit(list(aliases)) for aliases in COLUMN_ALIASES.values())
    )
    unmatched_aliases = F.filter(
        required_aliases, lambda aliases: ~F.arrays_overlap(aliases, "names")
    )
    missing = F.sort_array(F.transform(unmatched_aliases, lambda aliases: aliases[0]))
    unexpected = F.sort_array(
        F.array_except("names", F.lit(sorted(KNOWN_FILE_COLUMNS)))
    )
    return (
        file_columns.groupBy("source_file")
        .agg(F.collect_set("field_name").alias("names"))
        .withColumns({"missing_columns": missing, "unexpected_columns": unexpected})
        .selectExpr(
            "source_file",
            "size(missing_columns) = 0 AS is_valid",
            "missing_columns",
            "unexpected_columns",
        )
    )


def _count_rows_per_file(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy("source_file").agg(F.expr("count(*)").alias(count_col))


def load_plan(
    requests: DataFrame,
    registry: DataFrame,
    files: DataFrame,
    raw: DataFrame,
    source_rows: DataFrame,
) -> DataFrame:
    """Plan each request independently as `missing`, `skip`, `load` or `reload`, with row counts.

    `files` lists the files in the data directory, and `source_rows` contains their rows.
    """
    action = f"""CASE WHEN present IS NULL THEN 'missing'
                      WHEN status = '{COMPLETED}' AND NOT force_reload THEN 'skip'
                      WHEN raw_rows > 0 THEN 'reload'
                      ELSE 'load' END"""
    should_load = "action IN ('load', 'reload')"
    return (
        requests.selectExpr("*", f"{file_name_for_month('load_month')} AS source_file")
        .join(registry.select("source_file", "status"), "source_file", "left")
        .join(
            files.selectExpr("source_file", "true AS present").distinct(),
            "source_file",
            "left",
        )
        .join(_count_rows_per_file(raw, "raw_rows"), "source_file", "left")
        .join(
            _count_rows_per_file(source_rows, "delivered_rows"), "source_file", "left"
        )
        .fillna(0, ["raw_rows", "delivered_rows"])
        .selectExpr("*", f"{action} AS action")
        .selectExpr(
            "request_id",
            "source_file",
            "status",
            "action",
            f"IF({should_load}, raw_rows, 0) AS rows_to_delete",
            f"IF({should_load}, delivered_rows, 0) AS rows_to_insert",
        )
    )


def load_reconciliation(
    registry: DataFrame, raw: DataFrame, source_rows: DataFrame
) -> DataFrame:
    """Reconcile registry, source, raw and clean counts per file to detect lost or partial loads."""
    loaded_counts = (
        with_accepted_flag(raw)
        .groupBy("source_file")
        .agg(F.expr("count(*) AS raw_rows"), F.expr("count_if(accepted) AS clean_rows"))
    )
    return (
        registry.join(loaded_counts, "source_file", "full")
        .join(
            _count_rows_per_file(source_rows, "delivered_rows"), "source_file", "full"
        )
        .fillna(0, ["delivered_rows", "raw_rows", "clean_rows"])
        .selectExpr(
            "source_file",
            "status",
            "row_count AS registry_rows",
            "delivered_rows",
            "raw_rows",
            "clean_rows",
            "raw_rows - clean_rows AS rejected_rows",
            "row_count <=> raw_rows AS counts_agree",
        )
    )
