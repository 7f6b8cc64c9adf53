"""PageRank of services in the bipartite graph of devices and the services they expose."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from credlens.execution.scratch import materialize
from credlens.graphs.link_blocks import BLOCK_LINKS, Block, link_blocks
from credlens.graphs.service_links import service_links

ITERATIONS = 20
DAMPING = 0.85

# Devices with more links than this are split across blocks. Splitting does not affect the scores.
_BASKET_LINKS = BLOCK_LINKS // 16

_SCORES_SCHEMA = "base_domain string, distinct_records long, score double"


def service_domain_centrality(
    services: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute the PageRank of each linked service domain over domain-device-domain transitions.

    Propagating through devices keeps each iteration linear in the number of links and avoids
    building the much larger domain-to-domain graph. A device's links are co-located, so an
    iteration shuffles only partial sums per domain and block. The scores sum to 1.
    """
    with link_blocks(service_links(services), _BASKET_LINKS) as blocks:
        even_share = 1 / max(blocks.n_domains, 1)
        blocks.advance(
            lambda block, _: _stack_degrees_and_scores(block, even_share * block.owned)
        )
        for _ in range(iterations):
            split_devices = blocks.sum_over_parts(_sum_basket_contributions)
            blocks.advance(
                partial(_propagate_scores, damping, even_share, split_devices)
            )
        return materialize(
            blocks.table(_build_score_columns, _SCORES_SCHEMA), "centrality-scores"
        )


def _stack_degrees_and_scores(block: Block, scores: np.ndarray) -> np.ndarray:
    return np.array([np.bincount(block.domains), scores])


def _sum_basket_contributions(block: Block, values: np.ndarray) -> np.ndarray:
    """Return each basket's link count and the sum of its domains' rank contributions."""
    degrees, scores = values
    offsets = np.cumsum(block.sizes) - block.sizes
    return np.array(
        [block.sizes, np.add.reduceat((scores / degrees)[block.domains], offsets)]
    )


def _propagate_scores(
    damping: float,
    even_share: float,
    split_devices: dict,
    block: Block,
    values: np.ndarray,
) -> np.ndarray:
    """Return this block's contribution to each domain's degree and updated score."""
    basket_totals = _sum_basket_contributions(block, values)
    for basket in np.flatnonzero(block.is_part):
        basket_totals[:, basket] = split_devices[block.record_ids[basket]]
    degrees, contributions = basket_totals
    propagated = np.bincount(
        block.domains, np.repeat(contributions / degrees, block.sizes)
    )
    return _stack_degrees_and_scores(
        block, (1 - damping) * even_share * block.owned + damping * propagated
    )


def _build_score_columns(block: Block, values: np.ndarray) -> list:
    degrees, scores = values[:, block.owned]
    return [block.names.filter(block.owned), degrees.astype(np.int64), scores]
