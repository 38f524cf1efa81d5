"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtime.session import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\n ",
    "x",
    "12 34 -- 56",
    "Größe  naïve İstanbul ΟΔΟΣ 東京タワー 🙂🙂 e\u0301",
    "it's we'll I'M\x0b\x0c\x1c\x85\xa0\u2028 end\x00 \n\n  tail  ",
]

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "count",
    "lines",
    "kept",
    "class_id",
    "bucket",
    "ids",
    "score",
    "a.b",
]


def tokenizer_path(file_name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / file_name)


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def replace_random_words(rng: random.Random, text: str, num_words: int) -> str:
    """Return `text` with `num_words` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_words):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def count_shingles(words: Sequence[str]) -> Counter:
    lowercased = [word.lower() for word in words]
    return Counter(
        tuple(lowercased[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
    )


def jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / max((left | right).total(), 1)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame with `CONFLICTING_COLUMNS` appended."""
    docs_df = create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)
    return docs_df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}


def row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))
