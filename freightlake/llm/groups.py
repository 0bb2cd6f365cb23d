"""Group linked near duplicates into connected components, each identified by its smallest node.

A *node* represents all rows with the same content. It is a struct of their smallest ``id`` and a
content ``key``, so nodes sort by id and remain distinct even when ids are duplicated.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, when

from freightlake.llm.frames import materialize_to_scratch
from freightlake.operators.skew import skew_join

NODE_TYPE = "struct<id: long, key: long>"
_NULL_ID_SENTINEL = 2**63 - 1


def sortable_id(id_col: str) -> Column:
    """Cast an id column to long, replacing nulls with a sentinel that sorts last."""
    return coalesce(col(id_col).cast("long"), lit(_NULL_ID_SENTINEL))


def group_id(id_col: str) -> Column:
    """Return the ``first`` node's id, falling back to ``id_col``. Null if no row in the group has an id."""
    return when(col("first.id") < _NULL_ID_SENTINEL, col("first.id")).otherwise(
        col(id_col)
    )


class UnionFind:
    """Vectorized union-find over ``range(size)`` that merges an array of edges at a time."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Union each pair's sets. Afterwards ``roots`` maps every element to the minimum of its set."""
        while (disjoint := self.roots[a] != self.roots[b]).any():
            a = self.roots[a[disjoint]]
            b = self.roots[b[disjoint]]
            np.minimum.at(self.roots, np.maximum(a, b), np.minimum(a, b))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def with_connected_components(
    nodes: DataFrame, edges: DataFrame, links_per_task: int = 250_000
) -> DataFrame:
    """Add ``first``, the smallest node in each ``node``'s connected component, given edges ``(a, b)``.

    In each iteration, every task merges a bounded subset of the edges into local components. Those
    that share a node are linked in the next iteration, and their number shrinks geometrically.
    """
    label_history = []
    edges = materialize_to_scratch(
        edges.select("a", "b", least("a", "b").alias("first"))
    )
    while True:
        num_tasks = max(1, math.ceil(edges.count() / links_per_task))
        merge = partial(_merge_local_components, seed=len(label_history))
        merged = edges.repartition(num_tasks).mapInArrow(
            merge, f"node {NODE_TYPE}, a {NODE_TYPE}, first {NODE_TYPE}"
        )
        merged = materialize_to_scratch(merged)
        if num_tasks == 1:
            break
        labels = merged.groupBy("node").agg(
            F.min("a").alias("b"), F.min("first").alias("own")
        )
        label_history.append(materialize_to_scratch(labels))
        conflicts = skew_join(merged, label_history[-1], ["node"]).where(
            "a != b OR first != own"
        )
        edges = materialize_to_scratch(
            conflicts.groupBy("a", "b").agg(F.min("own").alias("first"))
        )

    components = merged.select("node", "first")
    for labels in reversed(label_history):
        resolved = skew_join(labels, components.toDF("b", "first"), ["b"], "left")
        components = materialize_to_scratch(
            resolved.select("node", coalesce("first", "own").alias("first"))
        )
    return nodes.join(components, "node", "left").withColumn(
        "first", coalesce("first", "node")
    )


def _merge_local_components(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield each node in a partition's edges with its local component's root and smallest ``first``."""
    if not (batches := list(batches)):
        return
    columns = [batch[name] for name in ("a", "b", "first") for batch in batches]
    node_refs = np.vstack([np.column_stack(column.flatten()) for column in columns])
    nodes, node_indices = np.unique(node_refs, axis=0, return_inverse=True)
    a, b, edge_min_nodes = node_indices.reshape(3, -1)

    # Choose roots in random order: ordering by id would shrink a long chain by only one node per iteration.
    permutation = np.random.default_rng(seed).permutation(len(nodes))
    union_find = UnionFind(len(nodes))
    union_find.link(permutation[a], permutation[b])
    roots = np.argsort(permutation)[union_find.roots[permutation]]
    min_nodes = np.arange(len(nodes))
    np.minimum.at(min_nodes, roots[a], edge_min_nodes)

    linked = np.union1d(a, b)
    output_indices = (linked, roots[linked], min_nodes[roots[linked]])
    structs = [
        pa.StructArray.from_arrays(list(nodes[indices].T), ["id", "key"])
        for indices in output_indices
    ]
    yield pa.record_batch(structs, ["node", "a", "first"])
