"""Exact near-duplicate clustering of embeddings using dual-tree traversal of cover trees.

Each vector is assigned to the cell of its nearest landmark. Traversing the landmark tree, with
bounds widened by the measured cell radii, finds the cell pairs that may contain a link. Cells are
split into parts of bounded size, each with its own tree, and adjacent parts are grouped into
bundles. Each task traverses the unpruned tree pairs of two bundles, so a tree is shuffled once per
candidate bundle. Tree nodes entirely within the threshold are counted and connected in bulk, so a
group of duplicates is never expanded into pairs. Landmarks and bundles affect only performance.

Pruning effectiveness depends on the vectors' intrinsic dimension. If they are spread uniformly in a
high-dimensional space, nearly all cell pairs are candidates and the cost is quadratic in row count.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import combinations_with_replacement
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from credlens.execution.frames import create_literal_df, union_by_name
from credlens.execution.scratch import materialize, staged
from credlens.execution.tasks import Batches, map_batches, map_groups
from credlens.graphs.components import connected_components, union_components
from credlens.llm.columns import sizes_to_offsets
from credlens.llm.cover_tree import CoverTree, safe_arccos, find_similar_node_pairs
from credlens.llm.linking import with_component_id

MIN_COSINE = 0.9
ELEMENTS_PER_PART = 2**19
MAX_LANDMARKS = 1024
PARTS_PER_BUNDLE = 8

_CELL_FILL_FACTOR = 0.8
_LINK_SUMMARY_SCHEMA = "node long, n_links long, linked long"


def embedding_classes(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    part_numbers: int = ELEMENTS_PER_PART,
    max_landmarks: int = MAX_LANDMARKS,
) -> DataFrame:
    """Cluster rows by linking pairs with ``embedding`` cosine similarity of at least ``min_cosine``.

    Returns each row's ``vec_id``, ``n_links`` (number of other rows linked directly),
    ``component_id`` (smallest id in its connected component) and ``kept`` (whether it has that id).

    Similarity is computed in double precision. Vectors that are null, empty or zero, or contain a
    null or non-finite element, are never linked, nor are vectors of different dimensions. Duplicate
    rows are linked to each other. A row with a null id can be linked but is never kept.

    Each tree holds at most about ``part_numbers`` vector elements, and each task at most
    ``2 * PARTS_PER_BUNDLE`` trees.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    nodes = embeddings.select(
        col("vec_id").cast("long"),
        "embedding",
        when(_is_finite_nonzero(col("embedding")), size("embedding")).alias("length"),
        monotonically_increasing_id().alias("node"),
    )
    with staged(nodes, "vectors") as vectors:
        link_summaries = [
            create_literal_df(embeddings.sparkSession, [], _LINK_SUMMARY_SCHEMA)
        ]
        for dim, count in (
            vectors.dropna(subset="length").groupBy("length").count().collect()
        ):
            rows_per_part = max(1, part_numbers // dim)
            n_landmarks = min(
                ceil(count / (_CELL_FILL_FACTOR * rows_per_part)), max_landmarks
            )
            same_dim_vectors = vectors.filter(col("length") == dim).select(
                "node", "embedding"
            )
            link_summaries.append(
                _find_links(same_dim_vectors, min_cosine, n_landmarks, rows_per_part)
            )
        links = union_by_name(link_summaries)

        labels = connected_components(
            links.select("node", "linked").toDF("one", "other")
        )
        degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        components = with_component_id(
            vectors.select("vec_id", "node"), labels, "vec_id"
        )
        clusters = components.join(degrees, "node", "left").select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            "component_id",
            coalesce(col("vec_id") == col("component_id"), lit(False)).alias("kept"),
        )
        return materialize(clusters, "embedding-classes")


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return is_finite & exists(vector, lambda x: x != 0)


def _find_links(
    vectors: DataFrame, min_cosine: float, n_landmarks: int, rows_per_part: int
) -> DataFrame:
    """Return a link count and a component representative per linked vector and bundle pair."""
    spark = vectors.sparkSession
    sample = vectors.orderBy(xxhash64("node")).limit(n_landmarks).toArrow()
    landmarks = _l2_normalize(_to_matrix(sample["embedding"]))
    schema = f"{vectors.schema.toNullable().toDDL()}, cell long, angle double"
    with staged(
        map_batches(vectors, partial(_assign_to_cells, landmarks), schema), "cells"
    ) as members:
        n_parts = F.ceil(F.count("*") / rows_per_part).alias("n_parts")
        cells = (
            members.groupBy("cell")
            .agg(n_parts, F.max("angle").alias("radius"))
            .toArrow()
        )
        cells, candidate_mask = _order_cells_by_proximity(
            cells.sort_by("cell"), landmarks, min_cosine
        )
        # Both broadcast tables are small: at most one row per landmark or landmark pair.
        parts = members.join(broadcast(spark.createDataFrame(cells)), "cell").select(
            "node",
            "embedding",
            "place",
            (col("first_part") + pmod(F.hash("node"), "n_parts")).alias("part"),
        )
        trees = map_groups(
            parts, ["part"], _build_tree, "place long, part long, tree binary"
        )

        # Use smaller bundles when there would otherwise be too few pairs to keep all cores busy.
        n_bundles = isqrt(2 * spark.sparkContext.defaultParallelism)
        parts_per_bundle = min(
            ceil(pc.sum(cells["n_parts"]).as_py() / n_bundles), PARTS_PER_BUNDLE
        )
        bundle_ranges = spark.createDataFrame(
            _find_candidate_bundles(cells, candidate_mask, parts_per_bundle)
        )
        replicated_trees = (
            trees.join(broadcast(bundle_ranges), "place")
            .withColumn(
                "bundle", call_function("div", col("part"), lit(parts_per_bundle))
            )
            .withColumn("met", explode(sequence("first", "last")))
            .withColumns(
                {"low": least("bundle", "met"), "high": greatest("bundle", "met")}
            )
        )
        summarize_links = partial(_summarize_bundle_links, min_cosine, candidate_mask)
        return materialize(
            map_groups(
                replicated_trees, ["low", "high"], summarize_links, _LINK_SUMMARY_SCHEMA
            ),
            "vector-links",
        )


def _order_cells_by_proximity(
    cells: pa.Table, landmarks: np.ndarray, min_cosine: float
) -> tuple[pa.Table, np.ndarray]:
    """Return the cells ordered by proximity and a mask of the cell pairs that may contain a link.

    Adds ``place`` (the cell's index in the order and mask) and ``first_part`` (its first part id).
    """
    tree = CoverTree.build(np.arange(len(cells)), landmarks[cells["cell"].to_numpy()])
    cells = cells.take(tree.ids)
    # Radii are subject to rounding error, so even a cell of duplicates needs a nonzero radius.
    tree = tree.widened(cells["radius"].to_numpy() + np.finfo(float).eps)
    candidate_mask = np.zeros((len(cells), len(cells)), bool)
    for left, right in find_similar_node_pairs(tree, tree, min_cosine, wholes=False):
        candidate_mask[tree.begin[left], tree.begin[right]] = True
    part_offsets = sizes_to_offsets(cells["n_parts"].to_numpy())[:-1]
    indexed_cells = cells.append_column("place", pa.array(np.arange(len(cells))))
    return (
        indexed_cells.append_column("first_part", pa.array(part_offsets)),
        candidate_mask | candidate_mask.T,
    )


def _find_candidate_bundles(
    cells: pa.Table, meets: np.ndarray, parts_per_bundle: int
) -> pa.Table:
    """Return non-overlapping ranges of bundles covering the candidate cells of each ``place``."""
    offsets = sizes_to_offsets(cells["n_parts"].to_numpy())
    last = np.where(meets, (offsets[1:] - 1) // parts_per_bundle, -1)
    next_uncovered = np.pad(
        np.maximum.accumulate(last, axis=1)[:, :-1] + 1, ((0, 0), (1, 0))
    )
    first = np.maximum(offsets[:-1] // parts_per_bundle, next_uncovered)
    nonempty_idx = np.nonzero(first <= last)
    return pa.table(
        {
            "place": nonempty_idx[0],
            "first": first[nonempty_idx],
            "last": last[nonempty_idx],
        }
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as matrix rows, preserving float32 and casting other types to float64."""
    values = pc.list_flatten(embeddings).to_numpy(zero_copy_only=False)
    dtype = np.float32 if values.dtype == np.float32 else np.float64
    return values.astype(dtype).reshape(len(embeddings), -1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    points = vectors.astype(np.float64)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    points = np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _assign_to_cells(
    landmarks: np.ndarray, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cosines = _l2_normalize(_to_matrix(batch["embedding"])) @ landmarks.T
        assigned = batch.append_column("cell", pa.array(cosines.argmax(axis=1)))
        yield assigned.append_column(
            "angle", pa.array(safe_arccos(cosines.max(axis=1)))
        )


def _build_tree(part: pa.Table) -> pa.Table:
    """Build and serialize the cover tree for one part.

    Stores the raw vectors, which may be half the size of the normalized float64 ones.
    """
    raw_vectors = _to_matrix(part["embedding"])
    tree = CoverTree.build(np.arange(len(part)), _l2_normalize(raw_vectors))
    stored_tree = replace(
        tree, ids=part["node"].to_numpy()[tree.ids], points=raw_vectors[tree.ids]
    )
    return part.select(["place", "part"])[:1].append_column(
        "tree", pa.array([stored_tree.to_bytes()])
    )


def _load_tree(serialized: bytes) -> CoverTree:
    tree = CoverTree.from_bytes(serialized)
    return replace(tree, points=_l2_normalize(tree.points))


def _summarize_bundle_links(
    min_cosine: float, meets: np.ndarray, visits: pa.Table
) -> pa.Table:
    """Aggregate the links between two bundles, or within one, into one row per linked vector."""
    trees = [_load_tree(serialized.as_py()) for serialized in visits["tree"]]
    cell_idx, bundle, paired_bundle = (
        visits[name].to_numpy() for name in ("place", "bundle", "met")
    )
    ids = np.concatenate([tree.ids for tree in trees])
    offsets = sizes_to_offsets([len(tree.ids) for tree in trees])
    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for i, j in combinations_with_replacement(range(len(trees)), 2):
        if paired_bundle[i] == bundle[j] and meets[cell_idx[i], cell_idx[j]]:
            point_idx = np.concatenate(
                [np.arange(*offsets[n : n + 2]) for n in sorted({i, j})]
            )
            counts, local_roots = _find_tree_links(trees[i], trees[j], min_cosine)
            n_links[point_idx] += counts
            roots = union_components(roots, point_idx, point_idx[local_roots])
    return pa.table({"node": ids, "n_links": n_links, "linked": ids[roots]}).filter(
        n_links > 0
    )


def _find_tree_links(
    left_tree: CoverTree, right_tree: CoverTree, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's link count and the lowest index in its component, left tree first."""
    trees = [left_tree] if left_tree is right_tree else [left_tree, right_tree]
    right_offset = 0 if left_tree is right_tree else len(left_tree.ids)
    link_counts = [np.zeros(len(tree.size), np.int64) for tree in trees]
    roots = np.arange(right_offset + len(right_tree.ids))
    for left, right in find_similar_node_pairs(left_tree, right_tree, min_cosine):
        is_self_pair = (left == right) & (left_tree is right_tree)
        np.add.at(link_counts[0], left, right_tree.size[right] - is_self_pair)
        np.add.at(link_counts[-1], right, left_tree.size[left] * ~is_self_pair)
        roots = union_components(
            roots, left_tree.begin[left], right_offset + right_tree.begin[right]
        )

    # When a whole tree node matches, union all of its points with its centre.
    for tree, counts, offset in zip(trees, link_counts, (0, right_offset)):
        centres = offset + tree.begin[counts > 0]
        sizes = tree.size[counts > 0]
        point_idx = np.arange(sizes.sum()) + np.repeat(
            centres - sizes_to_offsets(sizes)[:-1], sizes
        )
        roots = union_components(roots, np.repeat(centres, sizes), point_idx)

    return (
        np.concatenate(
            [tree.spread(counts) for tree, counts in zip(trees, link_counts)]
        ),
        roots,
    )
