"""Corpus pipeline that filters, deduplicates, decontaminates and tokenizes raw documents.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and
processes the full output of the previous stage. All but the last preserve the `documents` schema,
including any extra columns. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtime.llm import byte_bpe, decontamination, language, line_dedup, near_dedup
from curbtime.llm.jobs import BYTE_BPE_FILE, read_table, resolve_tokenizer_path
from curbtime.storage.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written in one of the languages learned from the `lang` labels.

    Rows are classified by text alone and dropped if it is null or contains no letters. If no
    language can be learned from the labels, the input is returned unchanged.
    """
    model = language.LanguageModel.of(language.fit_language_frequencies(docs))
    return language.filter_by_language(docs, model) if len(model.languages) else docs


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line sequences, drop documents left empty, and recompute `n_chars`.

    Rows with null or blank input text or a null id are kept. Rows that share an id collapse to one.
    """
    deduped_df = line_dedup.drop_repeated_lines(docs)
    length_fields = [field for field in docs.schema if field.name == "n_chars"]
    return deduped_df.withColumns(
        {field.name: F.length("text").cast(field.dataType) for field in length_fields}
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Rows with null or blank text or a null id are kept. Rows that share an id collapse to one.
    """
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table.

    Rows are matched on text alone. Null and empty texts are kept.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token `ids`, token count and decoded `text` for each row.

    A null or empty text produces no tokens and decodes to an empty string.
    """
    vocabulary = byte_bpe.Vocabulary.read(resolve_tokenizer_path(BYTE_BPE_FILE))
    return byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        F.col("decoded").cast("string").alias("text"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
