"""Test SimHash grouping with sharded BK-trees against an all-pairs fingerprint comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from freightlake.llm import queries
from freightlake.llm.bk_tree import BKTree
from freightlake.llm.groups import NODE_TYPE, with_connected_components
from freightlake.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    group_by_simhash,
)
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    component_representatives,
    edge_case_documents,
    generate_text,
    read_stored_rows,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def expected_groups(fingerprints, max_distance=2):
    pairs = combinations(enumerate(bits for _, bits in fingerprints), 2)
    edges = [
        (i, j)
        for (i, left), (j, right) in pairs
        if (left ^ right).bit_count() <= max_distance
    ]
    representatives = component_representatives(
        [(doc_id is None, doc_id or 0) for doc_id, _ in fingerprints], edges
    )
    return [
        (*row, fingerprints[representative][0])
        for row, representative in zip(fingerprints, representatives, strict=True)
    ]


def collect_groups(groups_df):
    rows = to_multiset(groups_df, "doc_id", "fingerprint", "component_id").elements()
    return Counter(
        (doc_id, bits % 2**64, component_id) for doc_id, bits, component_id in rows
    )


def chained_fingerprints(count):
    """Generate fingerprints by flipping a few bits of earlier ones.

    The resulting groups form chains, with some pairs just beyond the distance threshold.
    """
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        bits_to_flip = rng.sample(range(64), rng.randrange(5))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    return rng.sample(fingerprints, count)


@pytest.mark.parametrize("radius", [0, 2, 7])
def test_bk_tree_radius_search_matches_brute_force(radius):
    fingerprints = chained_fingerprints(600)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64)
    actual_pairs = [
        pair
        for batch in BKTree.of(signed_fingerprints).search(signed_fingerprints, radius)
        for pair in zip(*batch)
    ]
    assert sorted(actual_pairs) == [
        (query_index, node_index)
        for query_index, query_bits in enumerate(fingerprints)
        for node_index, node_bits in enumerate(fingerprints)
        if (query_bits ^ node_bits).bit_count() <= radius
    ]


def test_simhash_duplicates_match_brute_force(spark, supplied_data):
    rows = read_stored_rows(supplied_data(0.01), "documents", "doc_id", "text")
    expected = expected_groups([(doc_id, fingerprint(text)) for doc_id, text in rows])
    assert to_multiset(
        queries.simhash_duplicates(spark, supplied_data(0.01))
    ) == Counter(
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in expected
    )


def test_handles_edge_case_documents(spark):
    rows = edge_case_documents()
    expected = expected_groups([(doc_id, fingerprint(text)) for doc_id, text in rows])
    assert collect_groups(group_by_simhash(make_documents_df(spark, rows))) == Counter(
        expected
    )


@pytest.mark.parametrize("distance", [0, 3])
def test_oversized_shards_preserve_all_edges_without_broadcast(
    spark, tiny_slices, distance
):
    fingerprints = list(enumerate(chained_fingerprints(500)))
    signed_rows = [(doc_id, bits - (bits >> 63 << 64)) for doc_id, bits in fingerprints]
    fingerprints_df = spark.createDataFrame(
        signed_rows, "doc_id long, fingerprint long"
    )
    groups_df = group_fingerprints(fingerprints_df, distance, tree_size=8)
    assert collect_groups(groups_df) == Counter(expected_groups(fingerprints, distance))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a = generate_text(1)
    text_b = generate_text(2)
    text_c = generate_text(3)
    rows = [
        (3, text_a),
        (2, text_a),
        (2, text_a),
        (2, text_b),
        (None, text_b),
        (None, text_c),
        (None, text_c),
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, rows + [(9, text_a.upper())])
    )
    assert to_multiset(deduplicated_df) == Counter(
        [(2, text_a), (2, text_b), (None, text_c)]
    )


def test_connected_components_merge_long_chains_across_tasks(spark):
    ids = [*range(60), *random.Random(0).sample(range(100, 160), 60)]
    edges = [((a, 0), (b, 0)) for a, b in zip(ids, ids[1:]) if a != 59]
    nodes_df = spark.createDataFrame(
        [((n, 0),) for n in [*ids, 200]], f"node {NODE_TYPE}"
    )
    edges_df = spark.createDataFrame(edges, f"a {NODE_TYPE}, b {NODE_TYPE}")
    components_df = with_connected_components(nodes_df, edges_df, links_per_task=25)
    assert to_multiset(components_df, "node.id", "first.id") == Counter(
        (n, n // 100 * 100) for n in [*ids, 200]
    )
