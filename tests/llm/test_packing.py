"""Test that document chunks preserve the tokenizer's ids and require no padding."""

import os
import struct
import zlib
from collections import Counter
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from freightlake.llm import queries
from freightlake.llm.packing import bucket_sequences, decompose_documents
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    edge_case_documents,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)


def tokenizer_file(name=queries.TOKENIZER_NAME):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def expected_pieces(rows, tokenizer_path, max_length=2048):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        start = 0
        while start < len(token_ids):
            length = min(max_length, 2 ** ((len(token_ids) - start).bit_length() - 1))
            chunk_bytes = struct.pack(f"<{length}I", *token_ids[start : start + length])
            yield doc_id, start, length, len(token_ids), chunk_bytes
            start += length


def test_packs_documents_without_padding(spark, supplied_data):
    rows = read_stored_rows(supplied_data(0.01), "documents", "doc_id", "text")
    packed_df = queries.packed_sequences(spark, supplied_data(0.01))
    assert to_multiset(
        packed_df, "doc_id", "start", "length", "doc_tokens", "ids_crc32", "offset"
    ) == Counter(
        (*metadata, zlib.crc32(chunk_bytes), 0)
        for *metadata, chunk_bytes in expected_pieces(rows, tokenizer_file())
    )
    sequence_ids, lengths = zip(
        *sorted(to_multiset(packed_df, "sequence_id", "length").elements())
    )
    assert sequence_ids == tuple(range(len(sequence_ids)))
    assert list(lengths) == sorted(lengths, reverse=True)


@pytest.mark.parametrize("name", [queries.TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_preserves_token_ids_of_edge_case_documents(spark, name):
    rows = edge_case_documents()
    tokenizer_path = tokenizer_file(name)
    chunks_df = decompose_documents(
        with_clashing_columns(make_documents_df(spark, rows)),
        tokenizer_path,
        1,
        max_length=64,
    )
    assert to_multiset(chunks_df) == Counter(expected_pieces(rows, tokenizer_path, 64))


def test_sequence_ids_do_not_depend_on_partitioning(spark):
    docs_df = make_documents_df(
        spark,
        [(n, generate_text(n % 3, words=20)) for n in range(50)] + [(None, None)] * 2,
    )
    baseline_df, repartitioned_df, many_parts_df = (
        bucket_sequences(
            queries.split_documents(docs_df.repartition(input_partitions)), parts
        )
        for input_partitions, parts in [(1, 4), (5, 4), (5, 1000)]
    )
    assert (
        to_multiset(baseline_df)
        == to_multiset(repartitioned_df)
        == to_multiset(many_parts_df)
    )
    assert set(to_multiset(baseline_df, "sequence_id").values()) == {1}


def test_bucket_order_is_uncorrelated_with_document_order(spark):
    chunks_df = spark.range(1000).selectExpr(
        "id doc_id", "0L start", "8L length", "8L doc_tokens"
    )
    assert abs(bucket_sequences(chunks_df, parts=1).corr("doc_id", "sequence_id")) < 0.1


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        decompose_documents(
            make_documents_df(spark, []), tokenizer_file(), 1, max_length=1000
        )
