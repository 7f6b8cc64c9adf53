"""Connected components by randomized contraction.

Each pass maps every node to a representative, the node with the lowest random priority that it is
known to be connected to, and rewrites the edges between those representatives. Each pass removes a
constant fraction of the nodes regardless of graph diameter (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020). Tasks speed this up by first finding local components within
bounded chunks of edges, like a map-side combiner. The last pass is the one in which all remaining
edges fit in a single chunk.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, min_by

from credlens.execution.frames import create_literal_df
from credlens.execution.joins import remap_keys
from credlens.execution.scratch import materialize
from credlens.execution.tasks import Batches, iter_chunks, map_batches

CHUNK_BYTES = 32 * 2**20

# Maximum size of an edge in Arrow: two longs, plus two validity bytes in a single-row batch.
_EDGE_BYTES = 18


def connected_components(edges: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Label the nodes of ``edges`` (long columns ``one`` and ``other``) by their component.

    Returns ``node`` and ``label`` for every node with an edge to another node. The label is an
    arbitrary member of the component.
    """
    spark = edges.sparkSession
    mappings = []
    edges = _normalize_edges(edges)
    while n_chunks := math.ceil(edges.count() * _EDGE_BYTES / chunk_bytes):
        find_components = partial(
            _find_local_components, len(mappings) + 1, chunk_bytes
        )
        mapping = map_batches(
            edges.coalesce(n_chunks),
            find_components,
            "node long, label long, priority long",
        )
        if n_chunks > 1:
            mapping = mapping.groupBy("node").agg(
                min_by("label", "priority").alias("label")
            )
        mappings.append(materialize(mapping.select("node", "label"), "component-moves"))
        if n_chunks == 1:
            break
        edges = _normalize_edges(remap_keys(edges, ["one", "other"], mappings[-1]))

    labels = (
        mappings.pop()
        if mappings
        else create_literal_df(spark, [], "node long, label long")
    )
    # Compose the mappings in reverse (smallest first) to process each pass's nodes only once.
    for mapping in reversed(mappings):
        labels = materialize(remap_keys(mapping, ["label"], labels), "component-labels")
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter(col("one") != col("other")).select(
        least("one", "other").alias("one"), greatest("one", "other").alias("other")
    )
    return materialize(canonical_edges.distinct(), "component-edges")


def _hash_node_priorities(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Hash node ids bijectively, so priorities are consistent across tasks and never tie."""
    hashes = nodes.astype(np.uint64) + np.uint64(seed)
    # The multipliers of the SplitMix64 generator.
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(multiplier)
    return hashes.view(np.int64)


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union edges into ``roots``, which maps each 0-based node to the lowest in its component."""
    while not np.array_equal(src_roots := roots[src], dst_roots := roots[dst]):
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots


def _find_local_components(
    seed: int, chunk_bytes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, chunk_bytes):
        endpoints = np.concatenate([chunk["one"].to_numpy(), chunk["other"].to_numpy()])
        priorities, first_indices, node_indices = np.unique(
            _hash_node_priorities(endpoints, seed),
            return_index=True,
            return_inverse=True,
        )
        nodes = endpoints[first_indices]
        roots = union_components(np.arange(len(nodes)), *np.split(node_indices, 2))
        yield pa.record_batch(
            {"node": nodes, "label": nodes[roots], "priority": priorities[roots]}
        )
