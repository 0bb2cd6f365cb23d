"""Spherical k-means clustering, which partitions the unit sphere into cells around centroids.

See Dhillon and Modha, "Concept decompositions for large sparse text data using clustering", 2001.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MAX_PRODUCTS_PER_BLOCK = 2**21
_TOLERANCE = 1e-3


def normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize finite, non-zero vectors of equal dimension in double precision."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def fit_centroids(points: np.ndarray, max_cells: int, max_cosine: float) -> np.ndarray:
    """Fit up to ``max_cells`` unit centroids, iterating until mean cosine similarity converges.

    Centroids with a similarity of at least ``max_cosine`` are merged, so a large group of near
    duplicates gets a single cell.
    """
    seed_indices = np.random.default_rng(0).permutation(len(points))[:max_cells]
    centroids, prev_similarity = points[seed_indices], -np.inf
    while True:
        first_matches = [
            (block >= max_cosine).argmax(axis=1)
            for block in _iter_cosine_blocks(centroids, centroids)
        ]
        centroids = centroids[
            np.concatenate(first_matches) == np.arange(len(centroids))
        ]
        assignments = np.concatenate(
            [block.argmax(axis=1) for block in _iter_cosine_blocks(points, centroids)]
        )
        cell_sums = np.zeros_like(centroids)
        np.add.at(cell_sums, assignments, points)
        norms = np.linalg.norm(cell_sums, axis=1, keepdims=True)
        np.divide(cell_sums, norms, out=centroids, where=norms > 0)
        mean_similarity = norms.sum() / len(points)
        if mean_similarity - prev_similarity < _TOLERANCE:
            return centroids
        prev_similarity = mean_similarity


def find_nearby_cells(
    points: np.ndarray, centroids: np.ndarray, margin: float
) -> list[np.ndarray]:
    """Return each point's nearest cell, then those within ``margin`` of its cosine similarity."""
    nearby = []
    for block in _iter_cosine_blocks(points, centroids):
        rows, cells = np.nonzero(block >= block.max(axis=1, keepdims=True) - margin)
        nearest_first = cells[np.lexsort((-block[rows, cells], rows))].astype(np.int32)
        nearby += np.split(nearest_first, np.flatnonzero(np.diff(rows)) + 1)
    return nearby


def _iter_cosine_blocks(
    points: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the point-by-centroid cosine similarity matrix in row blocks of bounded size."""
    block_size = max(1, _MAX_PRODUCTS_PER_BLOCK // len(centroids))
    return (
        points[i : i + block_size] @ centroids.T
        for i in range(0, len(points), block_size)
    )
