from __future__ import annotations

import base64
import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken

from curbtime.llm import jobs
from curbtime.llm.byte_bpe import Vocabulary, decode, encode
from curbtime.llm.word_split import SPLIT_PATTERN, make_splitter
from curbtime.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    row_counts,
    tokenizer_path,
)


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    lines = Path(tokenizer_path(jobs.BYTE_BPE_FILE)).read_text().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}


def assert_round_trip(spark, texts, ranks):
    vocabulary = Vocabulary.of(ranks)
    reference = make_tiktoken_encoding(ranks)
    actual = collect_by_doc_id(
        decode(encode(documents(spark, enumerate(texts)), vocabulary), vocabulary)
    )
    for doc_id, text in enumerate(texts):
        assert actual[doc_id]["ids"] == reference.encode_ordinary(text or "")
        assert actual[doc_id]["decoded"] == (text or "").encode()


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\S+|\s"])
def test_splitter_matches_regex_findall(rng, pattern):
    fragments = [*"'' stmdSé7½.\n\t\x1c\xa0🙂 ", "re", "ve", "ll", "l"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(50_000)
    ]
    assert make_splitter(pattern)(pa.array(texts)).to_pylist() == [
        regex.findall(pattern, t) for t in texts
    ]


def test_encoding_matches_tiktoken_on_edge_cases_and_long_words(spark, rng, ranks):
    unicode_text = " a".join(
        map(chr, [*range(0x800), *range(0x2000, 0x2070), 0x3000, 0xFEFF])
    )
    long_words = [
        "a" * 50_001,
        "x" + "ab" * 3_000,
        "=" * 999,
        " " * 700 + "z",
        "東京" * 900,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        unicode_text,
        *long_words,
        random_text(rng, 2_000).replace(" ", ""),
    ]
    assert_round_trip(spark, [*texts, "<|endoftext|>", random_text(rng, 40_000)], ranks)


def test_encoding_respects_arbitrary_merge_ranks(spark, rng):
    tokens = {
        "".join(rng.choices("ab", k=rng.randint(2, 7))).encode() for _ in range(90)
    }
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
        sorted(tokens), len(tokens)
    )
    texts = [
        "".join(rng.choices("ab", k=rng.choice([2, 5, 7, 30, 700]))) for _ in range(200)
    ]
    assert_round_trip(spark, texts, {token: rank for rank, token in enumerate(tokens)})


def test_unknown_tokens_decode_to_null_and_null_or_duplicate_doc_ids_pass_through(
    spark,
):
    vocabulary = Vocabulary.of({bytes([byte]): byte for byte in range(256)})
    rows = [(1, [97, 999]), (2, [97, None]), (3, None), (4, [104, 105])]
    decoded = collect_by_doc_id(
        decode(
            create_local_df(spark, rows, "doc_id bigint, ids array<int>"), vocabulary
        )
    )
    assert [decoded[doc_id]["decoded"] for doc_id in (1, 2, 3, 4)] == [
        None,
        None,
        b"",
        b"hi",
    ]
    encoded_df = encode(documents(spark, [(None, "a"), (1, "a"), (1, "a")]), vocabulary)
    assert row_counts(encoded_df, "doc_id") == {(None,): 1, (1,): 2}


def test_round_trip_uses_one_python_worker_per_task(spark):
    vocabulary = Vocabulary.of({bytes([byte]): byte for byte in range(256)})
    decoded_df = decode(encode(documents(spark, [(1, "hi")]), vocabulary), vocabulary)
    result_df = decoded_df.selectExpr("doc_id", "size(ids)", "ids", "decoded")
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert len(regex.findall("MapInArrow|EvalPython", plan)) == 1
    assert result_df.collect() == [(1, 2, [104, 105], b"hi")]


def test_job_digests_match_tiktoken(spark, small_tables, sample_texts, ranks):
    actual = collect_by_doc_id(jobs.byte_bpe_round_trip(spark, small_tables))
    reference = make_tiktoken_encoding(ranks)
    for doc_id, text in sample_texts.items():
        token_ids = reference.encode_ordinary(text)
        digests = (
            hashlib.sha256(s.encode()).hexdigest()
            for s in (",".join(map(str, token_ids)), text)
        )
        assert list(actual[doc_id].values()) == [doc_id, len(token_ids), *digests]
