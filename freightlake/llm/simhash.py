"""Near-duplicate document detection using SimHash fingerprints and BK-tree search.

Fingerprints within Hamming distance r match in at least one of r + 1 bands. Each distinct
fingerprint is therefore assigned to one shard per band, and searching only those shards misses no
pairs. Large shards are split into several trees so that each fits in a task. A shard that would
need too many trees, such as a huge cluster of near duplicates, is resharded by bands of the
remaining bits.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from freightlake.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from freightlake.llm.batches import apply_text_udf
from freightlake.llm.bk_tree import BKTree
from freightlake.llm.frames import (
    temp_column_name,
    repartition_if_small,
    materialize_to_scratch,
    text_or_empty,
)
from freightlake.llm.groups import (
    NODE_TYPE,
    UnionFind,
    group_id,
    sortable_id,
    with_connected_components,
)
from freightlake.llm.words import Words
from freightlake.operators.keyed import union_all
from freightlake.operators.skew import fits_broadcast, skew_join

_SEED = 42
_BITS = 64
# A shard's trees are compared pairwise, so above this count it is cheaper to split the shard.
_MAX_TREES = 8
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def group_by_simhash(
    documents: DataFrame, shingle: int = 3, max_distance: int = 2, tree_size: int = 2048
) -> DataFrame:
    """Cluster ``documents`` (``doc_id``, ``text``) into groups of near duplicates.

    Text is split on ASCII whitespace, with A to Z lowercased. A fingerprint has the bits that are
    set in over half the XXH64 hashes of the text's shingles of ``shingle`` consecutive words. A
    shorter text is a single shingle, and an empty or null text has fingerprint 0. Documents are
    connected if the Hamming distance between their fingerprints is at most ``max_distance``.

    Returns one row per input row, including duplicates, with ``doc_id``, ``text_hash``,
    ``fingerprint``, ``component_id`` (the smallest id in the connected component) and ``is_first``
    (whether the row has that id and its fingerprint). Null ids sort last. ``tree_size`` does not
    affect the result.
    """
    if shingle < 1 or not 0 <= max_distance < _BITS:
        raise ValueError(
            f"a shingle needs a word, and the distance must be below {_BITS}"
        )
    fingerprint = apply_text_udf(
        partial(_compute_fingerprints, shingle=shingle), "bits long"
    )["bits"]
    fingerprints = materialize_to_scratch(
        repartition_if_small(documents).select(
            "doc_id", _text_hash(), fingerprint.alias("fingerprint")
        )
    )
    return group_fingerprints(fingerprints, max_distance, tree_size)


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, tree_size: int
) -> DataFrame:
    """Add ``component_id`` and ``is_first`` to materialized (``doc_id``, ``fingerprint``) rows."""
    node = struct(
        F.min(sortable_id("doc_id")).alias("id"), col("fingerprint").alias("key")
    )
    nodes = materialize_to_scratch(
        fingerprints.groupBy("fingerprint").agg(node.alias("node")).select("node")
    )
    edges = _search_trees(
        _build_trees(nodes, max_distance + 1, tree_size), max_distance
    )
    components = with_connected_components(nodes, edges)
    components = materialize_to_scratch(
        components.select(col("node.key").alias("fingerprint"), "first")
    )
    row_node = struct(
        sortable_id("doc_id").alias("id"), col("fingerprint").alias("key")
    )
    return skew_join(fingerprints, components, ["fingerprint"]).select(
        *fingerprints.columns,
        group_id("doc_id").alias("component_id"),
        (row_node == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one unchanged row, with the smallest id, per :func:`group_by_simhash` group."""
    keys = [temp_column_name(), temp_column_name()]
    representatives = (
        group_by_simhash(documents, shingle, max_distance)
        .where("is_first")
        .groupBy(sortable_id("doc_id").alias(keys[0]), "fingerprint")
        .agg(F.min("text_hash").alias(keys[1]))
    )
    tiebreak_col = temp_column_name()
    rank_col = temp_column_name()
    other_columns = to_json(struct("*").dropFields("text"))
    keyed = documents.withColumns(
        {
            keys[0]: sortable_id("doc_id"),
            keys[1]: _text_hash(),
            tiebreak_col: xxhash64(other_columns),
        }
    )
    return (
        keyed.withColumn(
            rank_col, row_number().over(Window.partitionBy(*keys).orderBy(tiebreak_col))
        )
        .where(col(rank_col) == 1)
        .join(representatives, keys, "left_semi")
        .drop(*keys, tiebreak_col, rank_col)
    )


def _text_hash() -> Column:
    return xxhash64(text_or_empty()).alias("text_hash")


def _compute_fingerprints(texts: pa.Array, shingle: int) -> list[np.ndarray]:
    words = Words.of(texts, lower=True)
    content, offsets = words.spaced()
    counts = np.maximum(words.counts - shingle + 1, np.minimum(words.counts, 1))
    starts = concat_ranges(words.bounds[:-1], counts)
    doc_indices = parent_indices(sizes_to_offsets(counts))
    ends = offsets[np.minimum(starts + shingle, words.bounds[1:][doc_indices])] - 1
    spans = zip(offsets[starts].tolist(), ends.tolist())
    hashes = np.array(
        [xxh64_intdigest(content[start:end], _SEED) for start, end in spans], "<u8"
    )

    # Counting byte values takes an eighth of the work of counting individual bits.
    bit_counts = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        byte_counts = np.bincount(doc_indices * 256 + byte, minlength=len(texts) * 256)
        bit_counts.append(byte_counts.reshape(-1, 256) @ _BYTE_TO_BITS)
    is_set = 2 * np.hstack(bit_counts) > counts[:, None]
    return [np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()]


def _build_trees(nodes: DataFrame, n_bands: int, tree_size: int) -> DataFrame:
    """Materialize one row per BK-tree: ``shard``, ``number`` within it, nodes and parents."""
    members = union_all(_assign_shards(nodes, n_bands, tree_size))
    tree_index = pmod(xxhash64("node.key"), "trees").alias("number")
    # Spark would otherwise reuse the join's partitioning and build all of a shard's trees in one task.
    partitioned = members.select("shard", tree_index, "node").repartition(
        "shard", "number"
    )
    schema = f"shard long, number long, nodes array<{NODE_TYPE}>, parents array<int>"
    return materialize_to_scratch(
        partitioned.groupBy("shard", "number").applyInArrow(_build_tree, schema)
    )


def _assign_shards(
    nodes: DataFrame, n_bands: int, tree_size: int
) -> Iterator[DataFrame]:
    """Yield each sharding level's rows of ``node``, ``shard`` and its tree count (``trees``)."""
    pending = nodes.withColumns({"route": lit(0), "rest": col("node.key")})
    width, shard_offset = _BITS, 0
    while True:
        n_shards = max(1, math.ceil(2 * n_bands * pending.count() / tree_size))
        routes = array(
            *(_route_by_band(band, n_bands, width) for band in range(n_bands))
        )
        assigned = pending.select("node", inline(routes))
        assigned = assigned.withColumn(
            "shard", pmod("route", lit(n_shards)) + shard_offset
        )
        tree_counts = assigned.groupBy("shard").agg(
            ceil(count("*") / tree_size).alias("trees")
        )
        tree_counts = materialize_to_scratch(tree_counts.where(col("trees") > 1))
        assigned = skew_join(assigned, tree_counts, ["shard"], "left").fillna(
            1, "trees"
        )

        width, shard_offset = width - width // n_bands, shard_offset + n_shards
        is_oversized = col("trees") > _MAX_TREES
        if width < n_bands or tree_counts.where(is_oversized).isEmpty():
            yield assigned
            return
        yield assigned.where(~is_oversized)
        pending = materialize_to_scratch(assigned.where(is_oversized))


def _route_by_band(band: int, n_bands: int, width: int) -> Column:
    """Remove one band from the low ``width`` bits of ``rest`` and hash it into ``route``."""
    low = band * width // n_bands
    high = (band + 1) * width // n_bands

    def extract_bits(start: int, end: int) -> Column:
        if start == end:
            return lit(0).cast("long")
        return shiftrightunsigned(shiftleft("rest", _BITS - end), _BITS - end + start)

    remaining_bits = shiftleft(extract_bits(high, width), low).bitwiseOR(
        extract_bits(0, low)
    )
    route = xxhash64("route", lit(band), extract_bits(low, high))
    return struct(route.alias("route"), remaining_bits.alias("rest"))


def _build_tree(members: pa.Table) -> pa.Table:
    nodes = members["node"].combine_chunks()
    nodes = nodes.take(np.unique(nodes.field("key"), return_index=True)[1]).sort()
    tree = BKTree.of(nodes.field("key").to_numpy())
    offsets = np.array([0, len(nodes)])
    group_key = members.select(["shard", "number"]).slice(0, 1)
    with_nodes = group_key.append_column("nodes", to_list_array(nodes, offsets))
    return with_nodes.append_column("parents", to_list_array(tree.parents, offsets))


def _search_trees(trees: DataFrame, radius: int) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``radius``.

    The trees are broadcast if they fit within Spark's broadcast threshold. Otherwise, a shuffle
    join pairs each tree with the query blocks from its shard.
    """
    queries = trees.select(
        "shard",
        explode(sequence(lit(0), "number")).alias("number"),
        col("nodes").alias("queries"),
    )
    joined = queries.join(
        broadcast(trees) if fits_broadcast(trees) else trees, ["shard", "number"]
    )
    return joined.mapInArrow(
        partial(_search_tree_batches, radius=radius), f"a {NODE_TYPE}, b {NODE_TYPE}"
    )


def _search_tree_batches(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(batch["nodes"], batch["parents"], batch["queries"]):
            nodes, parents, queries = (cell.values for cell in row)
            tree = BKTree(nodes.field("key").to_numpy(), parents.to_numpy())
            all_nodes = pa.concat_arrays([nodes, queries])
            keys = all_nodes.field("key").to_numpy()
            _, first_indices, inverse = np.unique(
                keys, return_index=True, return_inverse=True
            )
            union_find = UnionFind(len(first_indices))
            for query_indices, match_indices in tree.search(keys[len(nodes) :], radius):
                union_find.link(
                    inverse[len(nodes) + query_indices], inverse[match_indices]
                )
            non_roots = np.flatnonzero(
                union_find.roots != np.arange(len(first_indices))
            )
            edges = {
                "a": first_indices[non_roots],
                "b": first_indices[union_find.roots[non_roots]],
            }
            yield pa.record_batch(
                {name: all_nodes.take(idx) for name, idx in edges.items()}
            )
