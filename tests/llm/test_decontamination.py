"""Test Wu-Manber contamination detection against a brute-force search."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freightlake.llm import queries
from freightlake.llm.decontamination import SHARD_BYTES, find_contamination
from freightlake.llm.wu_manber import PatternSet
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    edge_case_documents,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)


def split_words(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def expected_findings(rows, benchmark_items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[words[start : start + 10]] |= (
                set() if item_id is None else {str(item_id)}
            )
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if (ngram := words[start : start + length]) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), sorted(hit_positions), tuple(sorted(matched_item_ids))


def positions_to_spans(positions):
    runs = [
        list(run)
        for _, run in groupby(enumerate(positions), lambda pair: pair[1] - pair[0])
    ]
    return tuple((run[0][1], run[-1][1] + 1) for run in runs)


@settings(deadline=None, database=None)
@given(st.integers(0, 2**32), st.integers(1, 6), st.integers(2, 9), st.integers(0, 900))
def test_search_finds_all_pattern_occurrences(
    seed, pattern_length, alphabet_size, text_length
):
    rng = np.random.default_rng(seed)
    text = rng.integers(alphabet_size, size=text_length)
    patterns = rng.integers(alphabet_size, size=(12, pattern_length))
    expected = [
        (start, pattern_index)
        for start in range(text_length)
        for pattern_index, pattern in enumerate(patterns.tolist())
        if text[start : start + pattern_length].tolist() == pattern
    ]
    assert sorted(zip(*PatternSet.of(patterns).search(text))) == expected


def test_benchmark_overlap_matches_brute_force(spark, supplied_data):
    data_dir = supplied_data(0.01)
    rows = read_stored_rows(data_dir, "documents", "doc_id", "text")
    benchmark_items = read_stored_rows(data_dir, "benchmark", "item_id", "text")
    expected = Counter()
    for doc_id, word_count, hit_positions, item_ids in expected_findings(
        rows, benchmark_items
    ):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected[
            doc_id,
            word_count,
            len(hit_positions),
            len(item_ids),
            digest,
            bool(hit_positions),
        ] += 1
    assert any(row[-1] for row in expected)
    assert to_multiset(queries.benchmark_overlap(spark, data_dir)) == expected


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 400])
def test_handles_edge_case_documents_and_benchmark_items(spark, shard_bytes):
    benchmark_items = [
        (10, generate_text(1, 30)),
        (9, generate_text(1, 30)),
        (9, generate_text(1, 30)),
        (9, generate_text(2, 10)),
    ]
    benchmark_items += [
        (None, "WORD!"),
        (3, "two, words"),
        (4, None),
        (5, "?!"),
        (6, "echo " * 12),
    ]
    benchmark_items += [(7, "word two"), (8, "école")]
    rows = edge_case_documents()
    result_df = find_contamination(
        with_clashing_columns(make_documents_df(spark, rows).coalesce(1)),
        make_documents_df(spark, benchmark_items).withColumnRenamed(
            "doc_id", "item_id"
        ),
        shard_bytes=shard_bytes,
    )
    assert to_multiset(
        result_df, "doc_id", "n_words", "n_hit", "hit_spans", "item_ids"
    ) == Counter(
        (
            doc_id,
            word_count,
            len(hit_positions),
            positions_to_spans(hit_positions),
            item_ids,
        )
        for doc_id, word_count, hit_positions, item_ids in expected_findings(
            rows, benchmark_items
        )
    )


def test_empty_benchmark_produces_no_matches(spark):
    benchmark_df = make_documents_df(spark, []).withColumnRenamed("doc_id", "item_id")
    result_df = find_contamination(
        make_documents_df(spark, [(1, "some words")]), benchmark_df
    )
    assert to_multiset(result_df, "n_words", "n_hit", "item_ids") == {(2, 0, ()): 1}
