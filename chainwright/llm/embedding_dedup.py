"""Exact clustering of near-duplicate embeddings using dual-tree traversal of cover trees.

The upper tree levels are stored as DataFrames. Spark splits each oversized *cell* around a greedy
net of centres and propagates candidate cell pairs from level to level. Once a cell is small enough,
its cover tree is serialized into a single row. These rows are hashed into *blocks*, and each task
traverses the remaining candidate tree pairs for one pair of blocks (a *tile*).
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    equal_null,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from chainwright.llm.arrays import to_list_array, mix64, label_components
from chainwright.llm.classes import group_by_digest, with_node_id, with_component_id
from chainwright.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    build_levels,
    cosine_to_distance,
    build_greedy_net,
    traverse_dual_tree,
)
from chainwright.llm.documents import left_join_lookup, let
from chainwright.llm.scratch import Materializer, prepare_for_skew_join, working_tables
from chainwright.operators.components import find_connected_components
from chainwright.operators.ranking import top_per_group
from chainwright.sources.workspace import materialize

DIGEST_COLUMNS = ["vector_hash", "vector_check"]

# Maximum number of points sampled per cell as candidate centres. All points are then assigned.
MAX_CENTRES = 64

# Approximate size of a block, measured in full cells.
CELLS_PER_BLOCK = 8

ASSIGNMENT_SCHEMA = (
    "node long, copies long, vector array<double>, above long, place long, distance double, "
    "centre array<double>"
)
TREE_SCHEMA = "cell long, tree struct<nodes binary, points binary, weights binary, centres binary>"


def cluster_embeddings(
    vectors: DataFrame, min_cosine: float = 0.93, cell_points: int = 1024
) -> DataFrame:
    """Add ``n_links``, ``component_id`` (the smallest reachable ``vec_id``) and ``kept``.

    Two rows are linked if they share a non-null ``label`` and their ``embedding`` values have the
    same dimension and a double-precision cosine similarity of at least ``min_cosine``. Vectors that
    are null, empty or zero, or contain a null or non-finite element, are never linked. Each row
    counts as a separate vector, so duplicate rows link to each other. Rows with null IDs can be
    linked, but ``component_id`` is null only if the component has no non-null ID. Existing columns
    with the output names are overwritten.

    ``cell_points`` limits per-task memory and does not affect the result. Tight clusters take
    linear time regardless of size. If vectors are spread uniformly over many dimensions, nothing
    can be pruned and the cost of the matrix products is quadratic in the number of rows per label.
    """
    key_cols = [col("label"), col("embedding").cast("array<double>")]
    is_finite = forall(key_cols[1], lambda value: F.abs(value) < float("inf"))
    is_valid = col("label").isNotNull() & is_finite & (_max_abs(key_cols[1]) > 0)
    digest = {
        name: when(is_valid, xxhash64(lit(name), *key_cols)) for name in DIGEST_COLUMNS
    }
    valid_vectors = vectors.filter(is_valid).select(
        "vec_id",
        *(value.alias(name) for name, value in digest.items()),
        xxhash64("label", size("embedding")).alias("cell"),
        _l2_normalize(key_cols[1]).alias("vector"),
    )
    with working_tables(vectors.sparkSession) as store:
        rows = store(with_node_id(valid_vectors))
        distinct_vectors = store(group_by_digest(rows, DIGEST_COLUMNS, "vec_id"))
        points = rows.join(distinct_vectors, "node").select(
            "node", "cell", "vector", "copies"
        )
        links = store(_find_links(store(points), min_cosine, cell_points, store))

        edge_cols = greatest("node", "other").alias("node"), least(
            "node", "other"
        ).alias("parent")
        components = find_connected_components(
            links.filter("node != other").select(*edge_cols)
        )
        link_counts = links.groupBy("node").agg(
            (F.sum("partners") - 1).alias("n_links")
        )
        clusters = with_component_id(distinct_vectors, components).join(
            link_counts, "node", "left"
        )
        clusters = materialize(
            clusters.select(*DIGEST_COLUMNS, "n_links", "component_id")
        )

    singleton_defaults = {"n_links": lit(0), "component_id": col("vec_id")}
    return (
        left_join_lookup(vectors, clusters, digest)
        .withColumns(
            {name: coalesce(name, value) for name, value in singleton_defaults.items()}
        )
        .withColumn("kept", equal_null("vec_id", "component_id"))
    )


def _l2_normalize(vector: Column) -> Column:
    """Normalize to unit length, first scaling by the largest magnitude so squares cannot overflow."""

    def divide(values: Column, scalar: Column) -> Column:
        return let(
            scalar, lambda divisor: transform(values, lambda value: value / divisor)
        )

    return let(divide(vector, _max_abs(vector)), lambda v: divide(v, sqrt(_dot(v, v))))


def _max_abs(vector: Column) -> Column:
    return greatest(array_max(vector), -array_min(vector))


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def _find_links(
    points: DataFrame, min_cosine: float, cell_points: int, store: Materializer
) -> DataFrame:
    """Return edges from ``node`` to ``other``, with partial neighbour counts in ``partners``.

    A node's total count includes the node itself. ``pairs`` contains each cell pair in both
    directions. A small cell is carried through later levels as its own only child, without
    rereading its points.
    """
    root_bounds = {"distance": lit(2.0), "centre": lit(None).cast("array<double>")}
    points = points.withColumns({"above": col("cell")} | root_bounds)
    cells = store(_compute_cell_stats(points))
    forest = struct(
        "cell", ceil(col("size") / (CELLS_PER_BLOCK * cell_points)).alias("shelves")
    )
    pairs = cells.select("cell", col("cell").alias("facing"), forest.alias("forest"))
    assignments, link_dfs = points, []
    while not (large_cells := cells.filter(col("size") > cell_points)).isEmpty():
        points = store(_split_cells(points, large_cells, min_cosine, cell_points))
        assignments = assignments.unionByName(points)
        small_cells = cells.filter(col("size") <= cell_points).withColumn(
            "above", col("cell")
        )
        cells = store(_compute_cell_stats(points).unionByName(small_cells))
        child_pairs = store(
            _find_candidate_child_pairs(
                pairs, cells, float(cosine_to_distance(min_cosine))
            )
        )
        link_dfs.append(
            _link_fully_connected_cells(assignments, child_pairs.filter("is_whole"))
        )
        pairs = child_pairs.filter("NOT is_whole").select("cell", "facing", "forest")

    leaves = assignments.join(pairs, "cell", "left_semi").select(
        "cell", "node", "copies", "vector"
    )
    trees = store(leaves.groupBy("cell").applyInArrow(_build_cell_tree, TREE_SCHEMA))
    return reduce(
        DataFrame.unionByName, link_dfs, _traverse_pairs(pairs, trees, min_cosine)
    )


def _traverse_pairs(pairs: DataFrame, trees: DataFrame, min_cosine: float) -> DataFrame:
    """Find links between pairs of leaf cells. Each tree is shuffled once per block it is paired with."""
    block_ids = (pmod(xxhash64(side), "forest.shelves") for side in ("cell", "facing"))
    tile_id = xxhash64("forest", sort_array(F.array(*block_ids))).alias("tile")
    paired_cells = collect_list(when(col("cell") <= col("facing"), col("facing")))
    tiled_trees = (
        pairs.groupBy(tile_id, "cell")
        .agg(paired_cells.alias("facing"))
        .join(trees, "cell")
    )

    def traverse(tile: pa.Table) -> pa.Table:
        return _traverse_tile(min_cosine, tile)

    return tiled_trees.groupBy("tile").applyInArrow(
        traverse, "node long, partners long, other long"
    )


def _compute_cell_stats(points: DataFrame) -> DataFrame:
    return points.groupBy("cell", "above").agg(
        count("*").alias("size"),
        F.sum("copies").alias("weight"),
        F.min("node").alias("first_node"),
        F.max("distance").alias("radius"),
        first("centre", ignorenulls=True).alias("centre"),
    )


def _split_cells(
    points: DataFrame, cells: DataFrame, min_cosine: float, cell_points: int
) -> DataFrame:
    """Assign the points in ``cells`` to child cells, one hash partition of a cell at a time."""
    members = points.select("node", "copies", "vector", "cell").join(
        cells.select("cell", "size", "radius"), "cell"
    )
    n_partitions = ceil(col("size") / cell_points)
    sampled = top_per_group(
        members, ["cell"], [xxhash64("cell", "node")], MAX_CENTRES, "draw"
    )
    candidates = sampled.filter(col("draw") <= 2 * n_partitions).withColumn(
        "part", explode(sequence(lit(0), n_partitions - 1))
    )
    partitioned = members.withColumns(
        {"draw": lit(0), "part": pmod(xxhash64("node"), n_partitions)}
    )

    def assign_partition(partition: pa.Table) -> pa.Table:
        return _place(cosine_to_distance(min_cosine), partition)

    groups = partitioned.unionByName(candidates).groupBy("cell", "part")
    assignments = groups.applyInArrow(assign_partition, ASSIGNMENT_SCHEMA)
    return assignments.withColumn("cell", xxhash64("above", "place")).drop("place")


def _find_candidate_child_pairs(
    pairs: DataFrame, cells: DataFrame, max_distance: float
) -> DataFrame:
    """Return child cell pairs that may contain a link. ``is_whole`` marks fully connected pairs."""
    children = cells.select("above", struct("*"))
    child_pairs = pairs.join(children.toDF("cell", "a"), "cell").join(
        children.toDF("facing", "b"), "facing"
    )
    centre_distance = sqrt(
        greatest(2 - 2 * _dot(col("a.centre"), col("b.centre")), lit(0.0))
    )
    radius_sum = col("a.radius") + col("b.radius") + DISTANCE_TOLERANCE
    return child_pairs.filter(centre_distance - radius_sum <= max_distance).select(
        "forest",
        "a.cell",
        "a.first_node",
        col("b.cell").alias("facing"),
        col("b.weight").alias("partners"),
        col("b.first_node").alias("other"),
        (centre_distance + radius_sum <= max_distance).alias("is_whole"),
    )


def _link_fully_connected_cells(assignments: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return links for fully connected cell pairs: one row per point and one per cell pair."""
    cell_totals = pairs.groupBy("cell").agg(
        F.sum("partners").alias("partners"), F.min("first_node").alias("other")
    )
    cell_edges = pairs.select("first_node", lit(0), "other")
    members = assignments.join(prepare_for_skew_join(cell_totals), "cell")
    return members.select("node", "partners", "other").union(cell_edges)


def _to_vector_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _place(max_distance: float, partition: pa.Table) -> pa.Table:
    """Assign each point to the inner or outer child cell of its nearest centre.

    Points within the inner radius go to the inner child. That radius is half the cell's radius,
    capped at half the distance threshold, so a tight cluster ends up in a fully connected cell.
    Ties between centres are broken pseudorandomly.
    """
    is_point = partition["draw"].to_numpy() == 0
    points = partition.filter(is_point)
    candidates = _to_vector_matrix(partition.filter(~is_point).sort_by("draw"))
    inner_radius = (
        min(partition["radius"][0].as_py(), max_distance) / 2 - 100 * DISTANCE_TOLERANCE
    )
    centres = candidates[np.unique(build_greedy_net(candidates, inner_radius))]
    cosines = _to_vector_matrix(partition)[is_point] @ centres.T
    seeds = mix64(
        (points["node"].to_numpy() ^ points["cell"].to_numpy()).view(np.uint64)
    )
    noise = mix64(seeds[:, None] + np.arange(len(centres), dtype=np.uint64)) * 2.0**-104
    nearest = np.argmax(cosines + noise, axis=1)
    distances = cosine_to_distance(cosines[np.arange(len(points)), nearest])
    child_indices = 2 * nearest + (distances >= inner_radius)

    stores_centre = np.zeros(len(points), bool)
    stores_centre[np.unique(child_indices, return_index=True)[1]] = True
    centre_rows = to_list_array(
        centres.ravel(), np.arange(len(centres) + 1) * centres.shape[1]
    )
    columns = {name: points[name] for name in ("node", "copies", "vector")}
    columns |= {"above": points["cell"], "place": child_indices, "distance": distances}
    return pa.table(
        columns | {"centre": centre_rows.take(pa.array(nearest, mask=~stores_centre))}
    )


def _build_cell_tree(cell: pa.Table) -> pa.Table:
    points = _to_vector_matrix(cell)
    arrays = {
        "nodes": cell["node"].to_numpy(),
        "points": points,
        "weights": cell["copies"].to_numpy(),
        "centres": build_levels(points),
    }
    tree = {name: array.tobytes() for name, array in arrays.items()}
    tree_type = pa.struct(dict.fromkeys(tree, pa.binary()))
    return pa.table({"cell": cell["cell"][:1], "tree": pa.array([tree], tree_type)})


def _deserialize_tree(packed: pa.StructScalar) -> tuple[np.ndarray, CoverTree]:
    dtypes = np.int64, np.float64, np.int64, np.int32
    nodes, points, weights, centres = map(
        np.frombuffer, packed.as_py().values(), dtypes
    )
    return nodes, CoverTree(
        points.reshape(len(nodes), -1), weights, centres.reshape(-1, len(nodes))
    )


def _traverse_tile(min_cosine: float, tile: pa.Table) -> pa.Table:
    """Traverse each tree pair in the tile and return one row per point that has a neighbour."""
    cells = tile["cell"].to_pylist()
    members, trees = zip(*map(_deserialize_tree, tile["tree"]))
    nodes = np.concatenate(members)
    sizes = [len(cell_nodes) for cell_nodes in members]
    neighbour_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    trees_by_cell = dict(zip(cells, zip(trees, np.split(roots, np.cumsum(sizes)))))
    for cell, paired_cells in zip(cells, tile["facing"].to_pylist()):
        for other_cell in paired_cells:
            (left, left_indices), (right, right_indices) = (
                trees_by_cell[cell],
                trees_by_cell[other_cell],
            )
            counts, local_roots = traverse_dual_tree(left, right, min_cosine)
            neighbour_counts[left_indices] += counts[: len(left_indices)]
            neighbour_counts[right_indices] += counts[len(left_indices) :] * (
                other_cell != cell
            )
            if counts.any():
                pair_roots = roots[np.append(left_indices, right_indices)]
                roots = label_components(
                    len(nodes), pair_roots, pair_roots[local_roots]
                )[roots]
    links = pa.table(
        {"node": nodes, "partners": neighbour_counts, "other": nodes[roots]}
    )
    return links.filter(neighbour_counts > 0)
