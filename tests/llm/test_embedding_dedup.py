"""Test cover tree invariants and that traversal finds exactly the pairs meeting the threshold."""

import numpy as np
import pytest

from chainwright.llm.arrays import label_components
from chainwright.llm.cover_tree import (
    CoverTree,
    build_levels,
    cosine_to_distance,
    traverse_dual_tree,
)
from chainwright.llm.embedding_dedup import cluster_embeddings
from tests.helpers import create_df
from tests.llm.corpus import (
    to_multiset,
    run_reference_sql,
    add_colliding_columns,
    check_and_drop_colliding_columns,
)


def make_clustered_vectors(seed: int, count: int, dimensions: int) -> np.ndarray:
    """Generate unit vectors in clusters with widely different variances."""
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(dimensions).normal(size=(6, dimensions))
    cluster_ids = rng.integers(6, size=count)
    cluster_std = np.array([0, 0.001, 0.1, 0.27, 0.3, 5])[cluster_ids, None]
    points = centroids[cluster_ids] + cluster_std * rng.normal(size=(count, dimensions))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_levels_are_nested_with_halving_radii():
    points = make_clustered_vectors(0, 400, 5)
    levels = build_levels(points)
    for depth, (upper, lower) in enumerate(zip(levels, levels[1:])):
        assert set(upper) <= set(lower) and (upper[lower] == upper).all()
        assert cosine_to_distance((points * points[lower]).sum(1)).max() < 2**-depth
    assert (levels[-1] == np.arange(400)).all()


@pytest.mark.parametrize("dimensions", [2, 3, 8, 64])
@pytest.mark.parametrize("min_cosine", [-0.5, 0.93, 0.9999])
def test_traversal_matches_brute_force(dimensions, min_cosine):
    a = make_clustered_vectors(1, 300, dimensions)
    b = make_clustered_vectors(2, 200, dimensions)
    left, right = (
        CoverTree(p, np.arange(len(p)) % 3 + 1, build_levels(p)) for p in (a, b)
    )
    neighbor_counts, roots = traverse_dual_tree(left, right, min_cosine)
    adjacency = a @ b.T >= min_cosine
    rows, columns = np.nonzero(adjacency)
    assert neighbor_counts.tolist() == [
        *(adjacency @ right.weights),
        *(left.weights @ adjacency),
    ]
    assert roots.tolist() == label_components(500, rows, columns + 300).tolist()


def test_clusters_match_reference_sql_with_multiple_cell_levels(spark):
    rows = [
        (n, vector.tolist(), n % 2)
        for n, vector in enumerate(make_clustered_vectors(3, 700, 6))
    ]
    rows += [(1000 + n, [n * 0.1, n * 0.3, n * 0.7], 0) for n in range(1, 60)]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows += [(2000 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (3000, [1.0, 2.0], None),
        (3001, [1.0, 2.0], None),
        (3002, [1e-30, 2e-30], 7),
    ]
    rows += [(None, [1.0, 2.0], 7), (3003, [3e37, 6e37], 7), (None, [1.0, 2.0], 8)]
    rows += [(3004, [-1.0, 0.0], 7)] * 3
    vectors = create_df(spark, rows, "vec_id bigint, embedding array<float>, label int")

    clusters = cluster_embeddings(
        add_colliding_columns(vectors, "n_links"), 0.93, cell_points=24
    )
    expected = run_reference_sql("embedding_near_dedup", embeddings=vectors)
    columns = expected.column_names
    assert to_multiset(
        check_and_drop_colliding_columns(clusters), *columns
    ) == to_multiset(expected, *columns)
