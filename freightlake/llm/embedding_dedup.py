"""Group near-duplicate embeddings by comparing them within spherical k-means cells.

Each vector is assigned to its nearest (*home*) cell and to any cell that is almost as close, so that
pairs across a cell boundary are also found. A cell's home vectors are compared with all its members,
one bounded tile of the cross product at a time. Tiles emit counts and a spanning forest, never all pairs.
Home vectors within half the threshold angle of the centroid form the cell's *core*. A core is a clique,
so its internal links are counted without any comparisons. See also Abbas et al., "SemDeDup", 2023.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_union,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from freightlake.llm.frames import materialize_to_scratch, with_struct_fields
from freightlake.llm.groups import (
    NODE_TYPE,
    UnionFind,
    group_id,
    sortable_id,
    with_connected_components,
)
from freightlake.llm.sampling import uniform
from freightlake.llm.spherical_kmeans import (
    fit_centroids,
    find_nearby_cells,
    normalize_vectors,
)
from freightlake.operators.skew import skew_join

THRESHOLD = 0.98
BLOCK_ROWS = 2048

_CONTENT_KEYS = ["key", "second_key"]
_CELL_KEYS = ["label", "dimension", "cell"]
_SIDES = ("left", "right")
_SAMPLES_PER_CELL = 32
_MIN_POINTS_PER_CELL = 4
_ROUNDING_TOLERANCE = 1e-9
# Along any given direction, linked vectors differ by about distance / sqrt(dimension).
# A vector is also assigned to the cells within this many such deviations.
_MARGIN_DEVIATIONS = 2.5


def group_by_embedding(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    cells: int | None = None,
    max_sample_values: int = 2**24,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster ``embeddings`` (``vec_id``, ``embedding``, ``label``) into near-duplicate groups.

    Vectors with the same label and dimension are linked if they are compared in a cell and their
    double-precision cosine similarity is at least ``threshold``. ``cells`` centroids (default: the
    square root of the vector count) are fitted on a sample capped at about ``max_sample_values`` elements.
    Every vector is assigned a cell. A single cell gives full recall; see :func:`estimate_link_recall`.

    Returns each row's ``vec_id``, ``n_links`` (links to other rows), ``component_id`` (the smallest
    id in its connected component) and ``kept`` (whether it has that id). Identical vectors and duplicate
    rows link to each other, and null ids sort last. A row has no links if its label is null, or if
    its vector is null, empty, zero or contains a null or non-finite element.
    """
    keyed = _add_content_keys(embeddings)
    vectors = _deduplicate_vectors(keyed)
    assigned = _assign_cells(
        vectors,
        _fit_cell_centroids(vectors, cells, max_sample_values, threshold),
        threshold,
    )
    tile_edges = _build_cell_tiles(assigned, block_rows).applyInArrow(
        lambda tile: _compare_tile(tile, threshold),
        f"a {NODE_TYPE}, b {NODE_TYPE}, links long",
    )
    edges = materialize_to_scratch(tile_edges.union(_build_core_edges(assigned)))

    link_counts = edges.groupBy(col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    nodes = vectors.select("node", "copies", *_CONTENT_KEYS).join(
        link_counts, "node", "left"
    )
    nodes = with_connected_components(nodes, edges.where(col("a") != col("b")))
    n_links = zeroifnull("links") + col("copies") - 1
    nodes = materialize_to_scratch(
        nodes.select(*_CONTENT_KEYS, "first", n_links.alias("n_links"))
    )

    valid_rows = keyed.where(col("key").isNotNull()).select("vec_id", *_CONTENT_KEYS)
    invalid_rows = keyed.where(col("key").isNull()).select("vec_id")
    return (
        skew_join(valid_rows, nodes, _CONTENT_KEYS)
        .unionByName(invalid_rows, allowMissingColumns=True)
        .select(
            "vec_id",
            zeroifnull("n_links").alias("n_links"),
            group_id("vec_id").alias("component_id"),
            group_id("vec_id").eqNullSafe(col("vec_id")).alias("kept"),
        )
    )


def estimate_link_recall(
    embeddings: DataFrame,
    groups: DataFrame,
    threshold: float = THRESHOLD,
    sample_interval: int = 50,
) -> float:
    """Estimate the fraction of true links counted in ``groups``, or return 1 if there are none.

    Rows whose id is divisible by ``sample_interval`` are compared, in tiles, with all rows of their label.
    """
    is_query = coalesce(col("vec_id") % sample_interval == 0, lit(False))
    members = _add_content_keys(embeddings).where(col("key").isNotNull())
    side_cols = {"node": col("vec_id"), "is_left": is_query, "is_right": lit(True)}
    members = members.withColumns(side_cols)
    group_keys = ["label", "dimension"]
    tiles = _build_tiles(
        skew_join(members, _count_blocks(members, group_keys, BLOCK_ROWS), group_keys),
        group_keys,
    )
    matches = tiles.applyInArrow(
        lambda tile: _count_edges(tile, threshold), "links long"
    )
    true_links = (matches.agg(F.sum("links")).first()[0] or 0) - members.where(
        is_query
    ).count()
    found_links = groups.where(is_query).agg(F.sum("n_links")).first()[0]
    return found_links / true_links if true_links > 0 else 1.0


def _add_content_keys(embeddings: DataFrame) -> DataFrame:
    """Add a 128-bit content hash, which is null for rows that cannot be compared."""
    # Spark orders NaN above infinity and sorts null elements first.
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_null = get(sort_array("embedding"), 0).isNotNull()
    is_comparable = (
        col("label").isNotNull() & has_no_null & (max_abs > 0) & (max_abs < math.inf)
    )
    keys = [
        when(is_comparable, xxhash64(lit(name), "label", "embedding")).alias(name)
        for name in _CONTENT_KEYS
    ]
    dimension = size("embedding").alias("dimension")
    return embeddings.select(
        col("vec_id").cast("long"), "label", "embedding", dimension, *keys
    )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    node = struct(F.min(sortable_id("vec_id")).alias("id"), "key").alias("node")
    by_content = df.where(col("key").isNotNull()).groupBy(*df.drop("vec_id").columns)
    return materialize_to_scratch(by_content.agg(node, count("*").alias("copies")))


def _fit_cell_centroids(
    vectors: DataFrame, cells: int | None, max_values: int, threshold: float
) -> dict[int, np.ndarray]:
    """Fit centroids on a sample, separately for each embedding dimension in it."""
    num_vectors, num_values = vectors.agg(count("*"), F.sum("dimension")).first()
    if not num_vectors:
        return {}
    cells = cells or math.isqrt(num_vectors)
    fraction = min(cells * _SAMPLES_PER_CELL / num_vectors, max_values / num_values)
    sample = (
        vectors.where(uniform("key") < fraction).select("key", "embedding").toArrow()
    )
    sample = sample.sort_by("key")["embedding"].combine_chunks()
    return {
        dim: fit_centroids(
            points, min(cells, 1 + len(points) // _MIN_POINTS_PER_CELL), threshold
        )
        for dim, _, points in _group_by_dimension(sample)
    }


def _group_by_dimension(
    vectors: pa.ListArray,
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Return (dimension, row indices, unit vectors) for each distinct dimension."""
    dimensions = vectors.value_lengths().to_numpy()
    indices_by_dim = {
        int(dim): np.flatnonzero(dimensions == dim) for dim in np.unique(dimensions)
    }
    return [
        (dim, indices, normalize_vectors(vectors.take(indices)))
        for dim, indices in indices_by_dim.items()
    ]


def _assign_cells(
    vectors: DataFrame, centroids: dict[int, np.ndarray], threshold: float
) -> DataFrame:
    """Add each vector's assigned ``cells``, its ``home`` cell (the first) and an ``in_core`` flag."""
    max_distance = math.sqrt(max(2 - 2 * threshold, 0))
    core_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE

    def assign_batch(batch: pa.Array) -> pa.Array:
        cells_by_row = {}
        in_core = np.zeros(len(batch), bool)
        for dimension, indices, points in _group_by_dimension(batch):
            if dimension in centroids:
                margin = max_distance * min(
                    _MARGIN_DEVIATIONS / math.sqrt(dimension), 1
                )
                nearby_cells = find_nearby_cells(points, centroids[dimension], margin)
                cells_by_row.update(zip(indices.tolist(), nearby_cells))
                home_centroids = centroids[dimension][
                    [cells[0] for cells in nearby_cells]
                ]
                in_core[indices] = (points * home_centroids).sum(axis=1) >= core_cosine
        cells = pa.array(
            [cells_by_row.get(row, [0]) for row in range(len(batch))],
            pa.list_(pa.int32()),
        )
        return pa.StructArray.from_arrays([cells, in_core], ["cells", "in_core"])

    assignment = arrow_udf(assign_batch, "cells array<int>, in_core boolean")(
        "embedding"
    )
    assigned = with_struct_fields(vectors, assignment)
    return materialize_to_scratch(
        assigned.withColumn("home", get("cells", 0)).drop(*_CONTENT_KEYS)
    )


def _build_core_edges(assigned: DataFrame) -> DataFrame:
    """Link each core vector to its core's smallest node, with the row count of the other core vectors."""
    cores = (
        assigned.where("in_core")
        .withColumnRenamed("home", "cell")
        .drop("embedding", "cells")
    )
    totals = cores.groupBy(*_CELL_KEYS).agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    return skew_join(cores, materialize_to_scratch(totals), _CELL_KEYS).select(
        "node", "root", expr("rows - copies")
    )


def _build_cell_tiles(assigned: DataFrame, block_rows: int) -> GroupedData:
    """Tile two cross products per cell: core x non-core members, and non-core home vectors x all members."""
    is_home = col("cell") == col("home")
    group_keys = [*_CELL_KEYS, "for_core"]
    members = assigned.withColumn("cell", explode("cells"))
    members = members.withColumn("cells", when(is_home, col("cells")))
    side_cols = {
        "is_left": is_home & (col("in_core") == col("for_core")),
        "is_right": ~(is_home & col("in_core") & col("for_core")),
    }
    exploded = members.withColumn("for_core", explode(lit([False, True])))
    block_counts = _count_blocks(
        exploded.withColumns(side_cols), group_keys, block_rows
    )
    return _build_tiles(
        skew_join(members, block_counts, _CELL_KEYS).withColumns(side_cols), group_keys
    )


def _count_blocks(
    members: DataFrame, group_keys: list[str], block_rows: int
) -> DataFrame:
    """Count each group's blocks per side (``lefts``, ``rights``), dropping groups with an empty side."""
    block_counts = (
        ceil(count_if(f"is_{side}") / block_rows).alias(f"{side}s") for side in _SIDES
    )
    return materialize_to_scratch(
        members.groupBy(*group_keys)
        .agg(*block_counts)
        .where("lefts > 0 AND rights > 0")
    )


def _build_tiles(members: DataFrame, group_keys: list[str]) -> GroupedData:
    """Pair every block of ``is_left`` rows with every block of ``is_right`` rows in the same group."""
    left_block, right_block = (pmod(xxhash64("node"), f"{side}s") for side in _SIDES)
    left_blocks, right_blocks = (
        sequence(lit(0), col(f"{side}s") - 1) for side in _SIDES
    )
    left_tiles = when(
        col("is_left"), transform(right_blocks, lambda block: array(left_block, block))
    )
    right_tiles = when(
        col("is_right"), transform(left_blocks, lambda block: array(block, right_block))
    )
    row_tiles = array_union(
        left_tiles.otherwise(array()), right_tiles.otherwise(array())
    )
    return (
        members.withColumn("tile", explode(row_tiles))
        .withColumn("is_left", col("is_left") & (col("tile")[0] == left_block))
        .withColumn("is_right", col("is_right") & (col("tile")[1] == right_block))
        # Spark would otherwise reuse the join's partitioning and run a whole cross product in one task.
        .repartition(*group_keys, "tile")
        .groupBy(*group_keys, "tile")
    )


def _find_tile_matches(
    tile: pa.Table, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices and a mask of the pairs that meet the threshold."""
    points = normalize_vectors(tile["embedding"].combine_chunks())
    left, right = (np.flatnonzero(tile[f"is_{side}"].to_numpy()) for side in _SIDES)
    return left, right, points[left] @ points[right].T >= threshold


def _count_edges(tile: pa.Table, threshold: float) -> pa.Table:
    return pa.table({"links": [_find_tile_matches(tile, threshold)[2].sum()]})


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked vector ``a`` in a tile, its union-find root ``b`` and its linked row count."""
    left, right, is_linked = _find_tile_matches(tile, threshold)
    nodes = tile["node"].combine_chunks()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    union_find = UnionFind(len(tile))
    is_linked &= _is_canonical_cell(tile, nodes, left, right)
    link_counts[left] += is_linked @ copies[right]
    link_counts[right] += copies[left] @ is_linked
    for row in np.flatnonzero(is_linked.any(axis=1)):
        neighbors = right[is_linked[row]]
        union_find.link(np.full_like(neighbors, left[row]), neighbors)
    linked = np.flatnonzero(link_counts)
    endpoints = {"a": nodes.take(linked), "b": nodes.take(union_find.roots[linked])}
    return pa.table(endpoints | {"links": link_counts[linked]})


def _is_canonical_cell(
    tile: pa.Table, nodes: pa.StructArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Mask duplicate pairs: if each vector is in the other's home cell, keep only ``left < right``."""
    ranks = np.argsort(np.lexsort([field.to_numpy() for field in nodes.flatten()]))
    home_cells, home_indices = np.unique(
        tile["home"].to_numpy()[right], return_inverse=True
    )
    left_cells = tile["cells"].combine_chunks().take(left)
    cells = left_cells.flatten().to_numpy()
    row_indices = np.repeat(np.arange(len(left)), left_cells.value_lengths().to_numpy())
    is_home = np.isin(cells, home_cells)
    is_member = np.zeros((len(left), len(home_cells)), bool)
    is_member[row_indices[is_home], np.searchsorted(home_cells, cells[is_home])] = True
    return ~is_member[:, home_indices] | (ranks[left][:, None] < ranks[right])
