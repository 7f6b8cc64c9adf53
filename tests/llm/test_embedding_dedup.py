from collections import Counter
from itertools import product

import numpy as np
import pytest

from credlens.llm.cover_tree import CoverTree, safe_arccos, find_similar_node_pairs
from credlens.llm.embedding_dedup import embedding_classes
from tests.llm.support import compute_component_min_ids, table
from tests.support.comparison import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_embeddings(dim, n_points=400):
    """Generate unit vectors in loose and tight clusters; a third of them are identical."""
    rng = np.random.default_rng(dim)
    points = rng.normal(size=(40, dim))[rng.integers(40, size=n_points)]
    points += rng.normal(size=points.shape) * rng.choice(
        [0.001, 0.1, 0.35], (n_points, 1)
    )
    points[::3] = points[0]
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def members(tree, node):
    return tree.ids[tree.begin[node] : tree.begin[node] + tree.size[node]].tolist()


def test_cover_tree_satisfies_nesting_and_radius_invariants():
    points = make_clustered_embeddings(3)
    tree = CoverTree.from_bytes(CoverTree.build(np.arange(400), points).to_bytes())
    queue = [(0, np.pi)]
    for node, max_radius in queue:
        ids = members(tree, node)
        assert (
            safe_arccos(points[ids] @ points[ids[0]]).max()
            <= tree.radius[node] + 1e-7
            <= max_radius + 2e-7
        )
        if len(ids) > 1:
            assert (
                sum((members(tree, child) for child in tree.children(node)), []) == ids
            )
            queue += [(child, max_radius / 2) for child in tree.children(node)]


@pytest.mark.parametrize(
    ("length", "min_cosine"), [(2, 0.999), (3, 0.9), (8, -0.2), (64, 0.9)]
)
def test_traversal_yields_each_similar_pair_once(length, min_cosine):
    points = make_clustered_embeddings(length)
    left, right = (
        CoverTree.build(ids, points[ids]) for ids in np.split(np.arange(400), 2)
    )
    node_pairs = [
        pair
        for batch in find_similar_node_pairs(left, right, min_cosine)
        for pair in zip(*batch)
    ]
    actual = [
        pair
        for a, b in node_pairs
        for pair in product(members(left, a), members(right, b))
    ]
    expected = np.argwhere(points[:200] @ points[200:].T >= min_cosine)
    assert sorted(actual) == [(a, b + 200) for a, b in expected]
    assert len(node_pairs) < len(actual) - 60 * 60


@pytest.mark.parametrize(("length", "min_cosine"), [(3, 0.99), (64, 0.9)])
def test_clusters_match_brute_force_across_cells_and_partitions(
    spark, without_broadcasts, length, min_cosine
):
    points = make_clustered_embeddings(length)
    edges = np.argwhere(points @ points.T >= min_cosine).tolist()
    degrees = Counter(a for a, _ in edges)
    min_ids = compute_component_min_ids(range(400), edges)
    rows = [(n, (point * (n + 1)).tolist()) for n, point in enumerate(points)]
    result = embedding_classes(
        table(spark, rows, SCHEMA), min_cosine, part_numbers=40 * length
    )
    assert_same_rows(
        result, [(n, degrees[n] - 1, min_ids[n], min_ids[n] == n) for n in range(400)]
    )


@pytest.mark.parametrize(("margin", "n_links"), [(-1e-12, 1), (1e-12, 0)])
def test_single_precision_vectors_are_compared_in_double_precision(
    spark, margin, n_links
):
    left, right = np.float32([[0.1, 0.7, 0.3], [0.3, 0.6, 0.2]]).astype(float)
    cosine = left @ right / np.linalg.norm(left) / np.linalg.norm(right)
    df = table(
        spark,
        [(1, left.tolist()), (2, right.tolist())],
        SCHEMA.replace("double", "float"),
    )
    result = embedding_classes(df, cosine + margin, part_numbers=3)
    assert_same_rows(result.select("n_links"), [(n_links,)] * 2)


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
    ] * 2
    rows = list(enumerate(invalid_vectors, 10))
    rows += [
        (1, [1e300, 1e300]),
        (2, [1e-320, 1e-320]),
        (2, [1e-320, 1e-320]),
        (None, [1.0, 1.0]),
    ]
    rows += [(3, [1.0, 1.0, 0.0]), (None, [-1.0, -1.0])]
    expected = [(n, 0, n, True) for n in (3, *range(10, 22))] + [(None, 0, None, False)]
    expected += [(n, 3, 1, n == 1) for n in (1, 2, 2, None)]
    assert_same_rows(embedding_classes(table(spark, rows, SCHEMA)), expected)


def test_empty_input_returns_no_clusters(spark):
    assert embedding_classes(table(spark, [], SCHEMA)).isEmpty()
