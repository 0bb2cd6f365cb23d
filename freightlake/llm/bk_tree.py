"""A BK-tree over 64-bit fingerprints, with construction and search vectorized per level.

See Burkhard and Keller, "Some approaches to best-match file searching", CACM 1973.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_NUM_DISTANCES = 65
_QUERY_BATCH_SIZE = 512


@dataclass(frozen=True)
class BKTree:
    """A BK-tree rooted at node 0, with edges labelled by parent-child Hamming distance."""

    fingerprints: np.ndarray
    parents: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> "BKTree":
        """Build the tree as if inserting the fingerprints in order. Requires at least one."""
        parents = np.zeros(len(fingerprints), np.int32)
        pending = np.arange(1, len(fingerprints))
        while len(pending):
            parent_ids = parents[pending]
            edge_keys = parent_ids * _NUM_DISTANCES + hamming_distance(
                fingerprints[pending], fingerprints[parent_ids]
            )
            _, first_indices, inverse = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            children = pending[first_indices[inverse]]
            is_occupied = children != pending
            pending = pending[is_occupied]
            parents[pending] = children[is_occupied]
        return cls(fingerprints, parents)

    def search(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query and node indices for pairs within Hamming distance ``radius``.

        By the triangle inequality, only edges within ``radius`` of the query's distance to a node
        can lead to a match, so all other edges are pruned.
        """
        edge_distances = hamming_distance(
            self.fingerprints, self.fingerprints[self.parents]
        )
        children = np.zeros(
            (len(edge_distances), _NUM_DISTANCES + 2 * radius), np.int32
        )
        children[self.parents[1:], edge_distances[1:] + radius] = np.arange(
            1, len(edge_distances)
        )
        within_radius = np.lib.stride_tricks.sliding_window_view(
            children, 2 * radius + 1, axis=1
        )

        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_ids = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(queries)))
            node_ids = np.zeros(len(query_ids), np.int32)
            while len(query_ids):
                distances = hamming_distance(
                    queries[query_ids], self.fingerprints[node_ids]
                )
                yield query_ids[distances <= radius], node_ids[distances <= radius]
                candidates = within_radius[node_ids, distances]
                rows, columns = np.nonzero(candidates)
                query_ids = query_ids[rows]
                node_ids = candidates[rows, columns]


def hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits between 64-bit integers."""
    return np.bitwise_count((a ^ b).view(np.uint64))
