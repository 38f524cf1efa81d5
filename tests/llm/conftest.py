from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture(scope="session")
def sample_texts(small_tables: str) -> dict[int, str]:
    rows = pq.read_table(f"{small_tables}/documents.parquet").to_pylist()
    return dict(sorted((row["doc_id"], row["text"]) for row in rows))
