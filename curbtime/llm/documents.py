"""Handling of null text and null or duplicate ids, shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitized_text() -> Column:
    """Return the `text` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(doc_id(), sanitized_text())


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, for operators that compare documents with each other.

    For each `doc_id`, the row whose text sorts last is kept. All rows with a null id are kept.
    Ids are counted first to avoid shuffling the text when they are already unique.
    """
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return docs
    keyed_rows = docs_with_id.select("doc_id", F.struct("*").alias("row"))
    max_row = F.max_by("row", F.struct("row.text", F.to_json("row"))).alias("row")
    deduplicated = keyed_rows.groupBy("doc_id").agg(max_row).select("row.*")
    return deduplicated.union(docs.filter(F.col("doc_id").isNull()))
