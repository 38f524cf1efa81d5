"""Predefined jobs over a folder of Parquet tables. Each takes `(spark, folder)`.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, toxic), `benchmark` (item_id,
text) and `pages` (page_id, url, html). Where a result can be expressed in SQL, the reference query
is defined next to the job.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtime.llm import (
    byte_bpe,
    decontamination,
    language,
    line_dedup,
    near_dedup,
    passage_dedup,
    quality,
    suffix_dedup,
    token_files,
    url_filter,
)
from curbtime.llm.url_filter import ALLOW, BLOCK, UrlRule
from curbtime.storage.folders import literal_path
from curbtime.storage.scratch import new_workspace

BYTE_BPE_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"
END_ID = 2

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

# Matches titles, scripts, styles, comments, tags and character references. An unclosed title,
# script, style or comment matches to the end of the input.
_MARKUP_PATTERN = r"(?is)<(title|script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w{1,32};"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{str(folder).rstrip('/')}/{name}.parquet"))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir` (default: the TOKENIZER_DIR environment variable)."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, at 80% similarity of five-word shingles."""
    return near_dedup.find_near_duplicates(read_table(spark, folder, "documents"))


def byte_bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    vocabulary = byte_bpe.Vocabulary.read(
        resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    )
    encoded = byte_bpe.encode(read_table(spark, folder, "documents"), vocabulary)
    return byte_bpe.decode(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents that contain a benchmark passage, with the matching item and span."""
    return decontamination.find_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


URL_RULE_FITS_SQL = """
WITH urls AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), rules (domain, prefix) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'),
           ('net', '/es/'), ('net', '/fr/')
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM urls LEFT JOIN rules
  ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
GROUP BY ALL
"""


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to its path template.

    A page is labelled bad if its visible text fails the quality rules, and is unlabelled if it has
    no HTML. A template is therefore blocked when most of its fetched pages are low quality.
    """
    pages = read_table(spark, folder, "pages")
    visible_text = pages.filter(F.col("html").isNotNull()).select(
        F.col("page_id").alias("doc_id"),
        F.regexp_replace("html", _MARKUP_PATTERN, " ").alias("text"),
    )
    labels = (
        quality.evaluate_quality(visible_text)
        .groupBy(F.col("doc_id").alias("page_id"))
        .agg(F.bool_and(~F.col("kept")).alias("bad"))
    )
    labelled = pages.select("page_id", "url").join(labels, "page_id", "left")
    return url_filter.filter_urls(labelled, URL_RULES)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate document quality with the default rules and a blocklist learned from toxic documents."""
    docs = read_table(spark, folder, "documents")
    blocked_words = quality.learn_blocked_words(
        docs, read_table(spark, folder, "labels")
    )
    rules = quality.default_rules() | {
        "blocked_words": quality.blocked_words_rule(blocked_words)
    }
    return quality.evaluate_quality(docs, rules).drop("rejected_by")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Find spans of 50-word passages that are near-duplicates of earlier ones, with their source."""
    return passage_dedup.find_repeated_passages(read_table(spark, folder, "documents"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate 100-byte substrings. Return per-document counts and a digest of the rest."""
    return suffix_dedup.remove_repeated_bytes(
        read_table(spark, folder, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines and runs of lines from each document that appeared earlier in the corpus."""
    return line_dedup.find_repeated_lines(read_table(spark, folder, "documents"))


def token_stream(
    spark: SparkSession,
    folder: str,
    tokenizer_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write all documents to token files and read back each one's offset, token count and checksum.

    The files are kept in `output`. If it is omitted, they only last until the application exits.
    """
    output = output or new_workspace(spark, "tokens")
    docs = read_table(spark, folder, "documents")
    tokenizer_path = resolve_tokenizer_path(WORD_BPE_FILE, tokenizer_dir)
    token_files.write_tokens(docs, output, tokenizer_path, END_ID, by_word=True)
    return token_files.read_documents(spark, output, as_bytes=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% `held_out` split."""
    docs = read_table(spark, folder, "documents")
    model = language.LanguageModel.of(
        language.fit_language_frequencies(docs.filter(~_is_held_out()))
    )
    return language.identify_languages(docs, model).select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )
