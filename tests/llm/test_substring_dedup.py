"""Test rolling-hash substring deduplication against a direct comparison of word windows."""

import random
from collections import Counter

import numpy as np
import pytest

from freightlake.llm import queries
from freightlake.llm.substring_dedup import remove_repeated_passages
from freightlake.llm.words import window_hashes
from freightlake.sql_definitions import get_query_sql
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    edge_case_documents,
    with_clashing_columns,
)


def expected_dedup_rows(rows, window):
    tokenized_rows = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    min_doc_id_by_window = {}
    for doc_id, words in sorted(row for row in tokenized_rows if row[0] is not None):
        for start in range(len(words) - window + 1):
            min_doc_id_by_window.setdefault(words[start : start + window], doc_id)
    for doc_id, words in tokenized_rows:
        removed_positions = set()
        for start in range(0 if doc_id is None else len(words) - window + 1):
            if min_doc_id_by_window[words[start : start + window]] < doc_id:
                removed_positions.update(range(start, start + window))
        kept_text = b" ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), kept_text.decode()


def run_substring_dedup(docs_df, window):
    result_df = remove_repeated_passages(docs_df, window)
    return to_multiset(result_df, "doc_id", "n_words", "n_removed", "kept_text")


def test_rolling_hash_matches_polynomial_hash_of_each_window():
    hashes = np.random.default_rng(0).integers(2**64, size=50, dtype=np.uint64)
    windows = [hashes[start : start + 13].tolist() for start in range(38)]
    expected = [
        sum(h * 31**i for i, h in enumerate(window)) % 2**64 for window in windows
    ]
    assert window_hashes(hashes, 13, base=31).tolist() == expected


def test_repeated_passages_match_reference_sql(spark, supplied_data):
    expected = run_sql(get_query_sql(queries.repeated_passages), supplied_data(0.01))
    assert any(expected["n_removed"].to_pylist())
    assert_same_rows(queries.repeated_passages(spark, supplied_data(0.01)), expected)


def test_handles_edge_case_documents(spark):
    rows = edge_case_documents()
    actual = run_substring_dedup(
        with_clashing_columns(make_documents_df(spark, rows)), 13
    )
    assert actual == Counter(expected_dedup_rows(rows, 13))


@pytest.mark.parametrize("partitions", [1, 7])
def test_deduplicates_unordered_documents_with_small_vocabulary(spark, partitions):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcde", k=rng.randrange(40))) for _ in range(80)]
    rows = [(rng.randrange(-30, 30), text) for text in texts]
    actual = run_substring_dedup(
        make_documents_df(spark, rows).repartition(partitions), 5
    )
    assert actual == Counter(expected_dedup_rows(rows, 5))


def test_merges_overlapping_and_adjacent_windows(spark):
    rows = [(1, "a b c d"), (2, "x y z"), (3, "a b c d x y z - b c d")]
    spans = to_multiset(
        remove_repeated_passages(make_documents_df(spark, rows), 3),
        "doc_id",
        "removed_spans",
    )
    assert set(spans) == {(1, ()), (2, ()), (3, ((0, 7), (8, 11)))}
