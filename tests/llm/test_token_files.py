from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from curbtime.llm import jobs
from curbtime.llm.addressable_codes import AddressableCodeReader, encode
from curbtime.llm.token_files import (
    read_documents,
    read_manifest,
    lookup_tokens,
    write_tokens,
)
from curbtime.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    tokenizer_path,
)


def reference_token_stream(
    texts: dict[int, str | None], tokenizer_name: str
) -> dict[int, dict]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    offset = 0
    rows = {}
    for doc_id in sorted(texts):
        token_ids = [
            *tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids,
            2,
        ]
        rows[doc_id] = {
            "doc_id": doc_id,
            "start": offset,
            "n_tokens": len(token_ids),
            "ids": token_ids,
        }
        offset += len(token_ids)
    return rows


@given(st.integers(0, 3_000), st.lists(st.integers(1, 9), min_size=1, max_size=4))
@settings(deadline=None)
def test_encoding_round_trips_for_any_positions_and_chunk_widths(size, widths):
    rng = np.random.default_rng(size)
    values = rng.integers(0, 1 << rng.integers(0, sum(widths) + 1, size))
    for encoded in (encode(values, widths), encode(values)):
        for positions in (np.arange(size), np.flatnonzero(rng.random(size) < 0.05)):
            assert (
                AddressableCodeReader(encoded.take).take(positions) == values[positions]
            ).all()


def test_skewed_ids_encode_compactly_and_point_lookup_needs_few_reads():
    values = np.random.default_rng(0).zipf(1.3, 100_000) % 50_000
    reads = []
    encoded = encode(values)
    reader = AddressableCodeReader(
        lambda indexes: reads.extend(indexes) or encoded[indexes]
    )
    reads.clear()
    assert reader.take([values.argmax()])[0] == values.max()
    assert len(reads) <= 40
    assert len(encoded) < min(
        len(encode(values, [width] * (16 // width))) for width in (2, 4, 8, 16)
    )
    with pytest.raises(IndexError):
        reader.take([len(values)])


@pytest.mark.parametrize(
    ("name", "by_word"), [(jobs.WORD_BPE_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_token_files_match_reference_tokenizer_in_doc_id_order(
    spark, rng, tmp_path, name, by_word
):
    unicode_text = " ".join(
        f"A{chr(n)}. {chr(n)}Σ {chr(n)}"
        for n in [*range(0x400), *range(0x2000, 0x2070)]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        unicode_text,
        "a<|endoftext|>b",
        random_text(rng, 30_000),
    ]
    texts += [random_text(rng, 80) for _ in range(60)]
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    output_dir = str(tmp_path / "a b")
    docs_df = documents(
        spark,
        [*texts_by_id.items(), *list(texts_by_id.items())[:9], (None, "left out")],
    )
    write_tokens(
        docs_df, output_dir, tokenizer_path(name), 2, by_word, shard_tokens=2_000
    )
    expected = reference_token_stream(texts_by_id, name)
    assert collect_by_doc_id(read_documents(spark, output_dir)) == expected
    assert read_manifest(spark, output_dir).count() > 5

    stream = [token for row in expected.values() for token in row["ids"]]
    valid_positions = [0, len(stream) - 1, *rng.sample(range(len(stream)), 200)]
    positions_df = create_local_df(
        spark,
        [(n,) for n in [*valid_positions, -1, len(stream), None]],
        "position bigint",
    )
    assert sorted(
        map(tuple, lookup_tokens(positions_df, output_dir).collect())
    ) == sorted((n, stream[n]) for n in valid_positions)
    with pytest.raises(AnalysisException):
        write_tokens(docs_df, output_dir, tokenizer_path(name), 2)


def test_token_stream_job_checksums_match_reference_tokenizer(
    spark, small_tables, sample_texts
):
    expected = reference_token_stream(sample_texts, jobs.WORD_BPE_FILE)
    for row in expected.values():
        row["ids_crc32"] = zlib.crc32(np.array(row.pop("ids"), "<u4").tobytes())
    assert collect_by_doc_id(jobs.token_stream(spark, small_tables)) == expected
