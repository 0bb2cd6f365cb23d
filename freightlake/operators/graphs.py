"""Graph algorithms implemented as iterative joins.

Each iteration is checkpointed to the shared scratch folder, which truncates lineage and limits
recomputation after executor loss to one iteration. All loops run to convergence, with no limit on
iteration count or graph size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from freightlake.operators.skew import skew_join
from freightlake.runtime.scratch import IterationCheckpointer, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its connected ``component``.

    Each iteration relabels every node with the minimum, in hash order, of itself and its
    neighbours, then contracts nodes with the same label. The graph shrinks geometrically, so even
    long chains converge quickly and the total cost is a small multiple of the first iteration. See
    Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
    """
    label_history = []
    checkpointer = IterationCheckpointer()
    edges = checkpointer.advance(_to_undirected(edges))
    while not label_history or not edges.isEmpty():
        labels = materialize(_find_min_neighbours(edges))
        label_history.append(labels)
        relabelled = edges
        for endpoint in ("a", "b"):
            relabelled = skew_join(
                relabelled,
                labels.withColumnRenamed("node", endpoint),
                [endpoint],
                measure=edges,
            )
            relabelled = relabelled.drop(endpoint).withColumnRenamed(
                "component", endpoint
            )
        edges = checkpointer.advance(
            _to_undirected(relabelled.where(col("a") != col("b")))
        )

    components = label_history.pop()
    for labels in reversed(label_history):
        joined = skew_join(
            labels, components.toDF("component", "final"), ["component"], "left"
        )
        components = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def find_roots(forest: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root`` and ``depth``. A root has a null ``parent``.

    Uses pointer jumping, so a chain of a million nodes takes twenty iterations.
    """
    is_root = col("parent").isNull()
    ancestors = forest.select(
        "node",
        coalesce("parent", "node").alias("ancestor"),
        when(is_root, 0).otherwise(1).cast("long").alias("depth"),
        is_root.alias("arrived"),
    )
    checkpointer = IterationCheckpointer()
    while True:
        ancestors = checkpointer.advance(ancestors)
        unresolved = ancestors.where(~col("arrived"))
        if unresolved.isEmpty():
            return ancestors.select("node", col("ancestor").alias("root"), "depth")
        next_ancestors = ancestors.toDF(
            "ancestor", "next_ancestor", "next_depth", "next_arrived"
        )
        updated = skew_join(unresolved, next_ancestors, ["ancestor"]).select(
            "node", "next_ancestor", col("depth") + col("next_depth"), "next_arrived"
        )
        ancestors = ancestors.where("arrived").union(updated)


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths over directed edges ``(source, target, cost)``.

    Costs must be positive. Returns ``source``, ``target``, ``cost`` and ``hops``, the fewest edges
    among paths of that cost. Each iteration extends only the paths improved by the previous one.
    The edges are read on every iteration, so they should be materialized.
    """
    edges = edges.select("source", "target", "cost")
    next_edges = edges.toDF("target", "next_target", "next_cost")
    paths = edges.withColumn("hops", lit(1))
    hops, checkpointer = 1, IterationCheckpointer()
    while not (frontier := paths.where(col("hops") == hops)).isEmpty():
        extended = (
            frontier.join(next_edges, "target")
            .where(col("source") != col("next_target"))
            .select(
                "source", "next_target", col("cost") + col("next_cost"), lit(hops + 1)
            )
        )
        hops += 1
        paths = checkpointer.advance(
            paths.union(extended)
            .groupBy("source", "target")
            .agg(F.min(struct("cost", "hops")).alias("best"))
            .select("source", "target", "best.*")
        )
    return paths


def _to_undirected(edges: DataFrame) -> DataFrame:
    return edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        return struct(xxhash64(endpoint).alias("hash"), col(endpoint).alias("node"))

    min_endpoint = least(sort_key("a"), sort_key("b")).alias("first_end")
    endpoints = edges.select(explode(array("a", "b")).alias("node"), min_endpoint)
    return endpoints.groupBy("node").agg(F.min("first_end")["node"].alias("component"))
