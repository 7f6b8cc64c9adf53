"""Service community detection using the Louvain method with weighted modularity.

Modularity is a sum over communities, so each pass partitions whole communities into blocks, and
each task optimizes its block independently with local moves and merges (Blondel et al., 2008).
Any number of nodes can move in a pass, and modularity never decreases. Blocks are reassigned on
every pass, always co-locating the two communities that would gain the most from merging.
"""

import logging
from contextlib import ExitStack
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from credlens.execution.frames import union_by_name
from credlens.execution.joins import skew_aware_join
from credlens.execution.scratch import materialize, staged
from credlens.execution.tasks import map_groups
from credlens.graphs.cooccurrence import count_shared_devices
from credlens.graphs.service_links import CommonServices, SupportThreshold

logger = logging.getLogger(__name__)

NODE_SUPPORT = SupportThreshold(at_least=5, one_in=200)
EDGES_PER_BLOCK = 2**20

# Stop after _MAX_STALLED_PASSES consecutive passes that each gain less than _MIN_GAIN modularity.
_MAX_STALLED_PASSES = 2
_MIN_GAIN = 1e-5


def service_domain_communities(
    services: DataFrame, support: SupportThreshold = NODE_SUPPORT
) -> DataFrame:
    """Assign each frequent service domain to a ``community``, labeled by its smallest member."""
    common_services = CommonServices.of(services, support)
    memberships, _ = find_communities(
        count_shared_devices(common_services).toDF("one", "other", "weight")
    )
    labeled_domains = common_services.domains.join(
        memberships.toDF("base_domain", "community"), "base_domain", "left"
    )
    return labeled_domains.withColumn("community", coalesce("community", "base_domain"))


def find_communities(
    edges: DataFrame, block_arcs: int = EDGES_PER_BLOCK
) -> tuple[DataFrame, int]:
    """Return the ``community`` of each ``node``, and the number of passes run.

    ``edges`` has columns ``one``, ``other`` and ``weight`` and lists each edge once. The block
    count is chosen so that each block holds about ``block_arcs`` inter-community arcs (directed
    edges), with a minimum of two blocks.
    """
    arcs = edges.union(edges.select("other", "one", "weight"))
    with ExitStack() as exit_stack:
        arcs = exit_stack.enter_context(staged(arcs, "community-arcs"))
        n_arcs, total_weight = arcs.agg(
            count("*"), F.sum(col("weight").cast("double"))
        ).first()
        n_blocks = max(2, ceil(sqrt(n_arcs / block_arcs)))
        nodes = arcs.groupBy(col("one").alias("node")).agg(
            F.sum("weight").alias("strength")
        )
        nodes = exit_stack.enter_context(
            staged(nodes.withColumn("community", col("node")), "nodes")
        )
        schema = nodes.withColumn("gain", lit(0.0)).schema.toNullable().toDDL()
        n_passes = stalled_passes = 0
        while n_arcs and stalled_passes < _MAX_STALLED_PASSES:
            n_passes += 1
            with staged(
                _assign_node_blocks(arcs, nodes, total_weight, n_blocks, n_passes),
                "blocks",
            ) as node_blocks:
                arc_blocks = _join_endpoint_values(
                    arcs, node_blocks.select("node", "block"), "block", "other_block"
                )
                block_rows = union_by_name(
                    [node_blocks, arc_blocks.filter("block = other_block")]
                )
                updated_nodes = map_groups(
                    block_rows,
                    ["block"],
                    partial(_optimize_block_modularity, total_weight),
                    schema,
                )
                nodes = exit_stack.enter_context(staged(updated_nodes, "nodes"))
            gain = nodes.agg(F.sum("gain")).first()[0]
            stalled_passes = stalled_passes + 1 if gain < _MIN_GAIN else 0
            logger.debug("pass %d raised the modularity by %g", n_passes, gain)
        return materialize(nodes.select("node", "community"), "communities"), n_passes


def _join_endpoint_values(
    arcs: DataFrame, node_values: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    arcs = skew_aware_join(arcs, node_values.toDF("one", src_col), "one")
    return skew_aware_join(arcs, node_values.toDF("other", dst_col), "other")


def _assign_node_blocks(
    arcs: DataFrame, nodes: DataFrame, total: float, n_blocks: int, seed: int
) -> DataFrame:
    """Assign each node a ``block``, co-locating communities that are each other's best merge."""
    community_arcs = (
        _join_endpoint_values(
            arcs, nodes.select("node", "community"), "community", "partner"
        )
        .groupBy(col("community").alias("one"), col("partner").alias("other"))
        .agg(F.sum("weight").alias("weight"))
    )
    community_strengths = nodes.groupBy("community").agg(
        F.sum("strength").cast("double")
    )
    gain = col("weight") - col("sum") * col("other_sum") / total
    pair_hash = xxhash64(least("one", "other"), greatest("one", "other"))
    best_pairs = (
        _join_endpoint_values(community_arcs, community_strengths, "sum", "other_sum")
        .filter((col("one") != col("other")) & (gain > 0))
        .groupBy(col("one").alias("community"))
        .agg(F.max(struct(gain, pair_hash.alias("pair")))["pair"].alias("pair"))
    )
    partition_hash = xxhash64(coalesce("pair", xxhash64("community")), lit(seed))
    return skew_aware_join(nodes, best_pairs, "community", "left").select(
        "node",
        "strength",
        "community",
        pmod(partition_hash, lit(n_blocks)).alias("block"),
    )


def _optimize_block_modularity(total: float, block: pa.Table) -> pa.Table:
    """Return the block's nodes with updated communities and equal shares of the modularity gain."""
    nodes = block.select(["node", "strength", "community"]).drop_null().sort_by("node")
    node_ids = nodes["node"].combine_chunks()
    strengths = nodes["strength"].to_numpy() / total
    arcs = block.select(["one", "other", "weight"]).drop_null()
    src, dst, old_labels = (
        pc.index_in(column, node_ids).to_numpy().astype(np.int64)
        for column in (arcs["one"], arcs["other"], nodes["community"])
    )
    weights = arcs["weight"].to_numpy() / total

    def modularity(labels: np.ndarray) -> float:
        internal_weight = weights[labels[src] == labels[dst]].sum()
        return internal_weight - (np.bincount(labels, strengths) ** 2).sum()

    # Also restart from singletons, so communities formed from a limited subgraph can be split.
    initializations = (old_labels, np.arange(len(node_ids)))
    new_labels = max(
        (_louvain(src, dst, weights, strengths, init) for init in initializations),
        key=modularity,
    )
    _, first_indices, community = np.unique(
        new_labels, return_index=True, return_inverse=True
    )
    gain = np.full(
        len(node_ids), (modularity(new_labels) - modularity(old_labels)) / len(node_ids)
    )
    return pa.table(
        [node_ids, nodes["strength"], node_ids.take(first_indices[community]), gain],
        ["node", "strength", "community", "gain"],
    )


def _louvain(
    src: np.ndarray,
    dst: np.ndarray,
    weights: np.ndarray,
    strengths: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Alternate node moves and community merges until neither improves modularity."""
    singleton_labels = np.arange(len(labels))
    while True:
        labels = _move_nodes(src, dst, weights, strengths, labels)
        community_strengths = np.bincount(labels, strengths, len(labels))
        merged_labels = _move_nodes(
            labels[src], labels[dst], weights, community_strengths, singleton_labels
        )
        if np.array_equal(merged_labels, singleton_labels):
            return labels
        labels = merged_labels[labels]


def _move_nodes(
    src: np.ndarray,
    dst: np.ndarray,
    weights: np.ndarray,
    strengths: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Move each node to the adjacent community with the highest gain, until convergence."""
    order = np.flatnonzero(src != dst)
    order = order[np.lexsort((dst[order], src[order]))]
    src_nodes, offsets = np.unique(src[order], return_index=True)
    labels, community_strengths = labels.copy(), np.bincount(
        labels, strengths, len(labels)
    )
    moved = True
    while moved:
        moved = False
        for node, out_arcs in zip(src_nodes, np.split(order, offsets[1:])):
            community_strengths[labels[node]] -= strengths[node]
            candidates = np.append(labels[node], labels[dst[out_arcs]])
            gains = np.bincount(candidates[1:], weights[out_arcs], len(labels))[
                candidates
            ]
            gains -= strengths[node] * community_strengths[candidates]
            if gains.max() > gains[0] + 1e-12:
                labels[node], moved = candidates[gains.argmax()], True
            community_strengths[labels[node]] += strengths[node]
    return labels
