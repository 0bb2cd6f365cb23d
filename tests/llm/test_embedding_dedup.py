"""Test cell-partitioned, tiled similarity search against an all-pairs vector comparison."""

import math
from collections import Counter

import numpy as np
from pyspark.sql.functions import col

from freightlake.llm import queries
from freightlake.llm.embedding_dedup import group_by_embedding, estimate_link_recall
from tests.llm.corpus import (
    to_multiset,
    component_representatives,
    read_stored_rows,
    with_clashing_columns,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def expected_groups(rows):
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_linked = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    representative_ids = ids[
        component_representatives(list(ids), np.argwhere(is_linked))
    ]
    return Counter(
        zip(
            ids,
            is_linked.sum(axis=1) - 1,
            representative_ids,
            ids == representative_ids,
            strict=True,
        )
    )


def clustered_vectors(count):
    """Generate clusters with pairwise similarities near the threshold.

    One cluster holds a third of all rows and includes exact duplicates.
    """
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(count // 5, 32))
    cluster_ids = np.where(
        np.arange(count) % 3 == 0, 0, rng.integers(len(centroids), size=count)
    )
    noise = (
        rng.normal(scale=0.14, size=(count, 32)) * (np.arange(count) % 9 > 0)[:, None]
    )
    vectors = (centroids[cluster_ids] + noise).tolist()
    return list(
        zip(range(count), vectors, rng.integers(2, size=count).tolist(), strict=True)
    )


def test_embedding_duplicates_match_brute_force(spark, supplied_data):
    rows = read_stored_rows(
        supplied_data(0.01), "embeddings", "vec_id", "embedding", "label"
    )
    assert to_multiset(
        queries.embedding_duplicates(spark, supplied_data(0.01))
    ) == expected_groups(rows)


def test_single_cell_with_multiple_tiles_is_exact(spark, tiny_slices):
    rows = clustered_vectors(300)
    groups_df = group_by_embedding(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), cells=1, block_rows=30
    )
    assert to_multiset(groups_df) == expected_groups(rows)


def test_multiple_cells_achieve_high_recall_without_double_counting(spark):
    rows = clustered_vectors(1500)
    embeddings_df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    groups_df = group_by_embedding(embeddings_df, block_rows=60)
    actual_counts = dict(to_multiset(groups_df, "vec_id", "n_links").keys())
    expected_counts = {
        vec_id: link_count for vec_id, link_count, _, _ in expected_groups(rows)
    }
    assert all(
        actual_counts[vec_id] <= link_count
        for vec_id, link_count in expected_counts.items()
    )
    ids_outside_large_cluster = [vec_id for vec_id in expected_counts if vec_id % 3]
    for ids in (expected_counts, ids_outside_large_cluster):
        assert sum(map(actual_counts.get, ids)) >= 0.99 * sum(
            map(expected_counts.get, ids)
        )

    halved_links_df = groups_df.withColumn("n_links", col("n_links") / 2)
    sampled_ids = range(0, len(rows), 50)
    recall = sum(map(actual_counts.get, sampled_ids)) / sum(
        map(expected_counts.get, sampled_ids)
    )
    assert math.isclose(
        estimate_link_recall(embeddings_df, halved_links_df), recall / 2
    )


def test_link_counts_are_exact_for_core_and_border_points(spark):
    rng = np.random.default_rng(0)
    vectors = 1 + rng.normal(size=(400, 32)) * rng.uniform(0, 0.2, size=(400, 1))
    rows = [(n, vectors[n % 400].tolist(), 1) for n in range(450)]
    groups_df = group_by_embedding(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), cells=1, block_rows=100
    )
    assert to_multiset(groups_df) == expected_groups(rows)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 2)]
    rows += [(23, [1.0, 1.0, 0.0], 1), (None, [-1.0, -1.0], 1)]
    expected = Counter((vec_id, 0, vec_id, True) for vec_id, _, _ in rows)
    rows += [(31, [1e300, 1e300], 1), (30, [1e-300, 1e-300], 1), (None, [1.0, 1.0], 1)]
    rows += [(32, [2.0, 2.0], 1)] * 2
    expected += Counter(
        (vec_id, 4, 30, vec_id == 30) for vec_id in (30, 31, 32, 32, None)
    )
    embeddings_df = with_clashing_columns(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    )
    assert to_multiset(group_by_embedding(embeddings_df)) == expected
