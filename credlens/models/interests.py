"""Topic model of interests, learned from the services that devices have in common.

Each device is a mixture of topics (themes), and each topic is a distribution over domains. The model
is fitted by expectation maximization over all device-domain edges, regardless of data size. Edges
are partitioned into blocks that hold weights only for their own domains, so the vocabulary is
unbounded and never has to fit on one machine. In each pass, every block infers its devices' topic
mixtures and accumulates the expected topic-domain counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    get,
    lit,
    log,
    pmod,
    posexplode,
    xxhash64,
)

from credlens.execution.ranking import top_n_per_group
from credlens.execution.scratch import materialize, staged
from credlens.graphs.link_blocks import Block, link_blocks
from credlens.graphs.service_links import distinct_links

NUM_TOPICS = 8
NUM_PASSES = 12

# Approximate limit on the edges a task processes per batch. A device with over a sixteenth of this
# is split into random baskets, whose expected counts are summed to get its topic mixture.
EDGES_PER_TASK = 2**18

_E_STEP_ITERATIONS = 8

# Pseudocounts that keep every weight positive.
_DOMAIN_PRIOR = 0.2
_TOPIC_PRIOR = 0.1

_SERVICES_PER_LABEL = 5


@dataclass(frozen=True)
class InterestModel:
    """Fitted topics and per-device topic mixtures.

    ``themes`` has the ``probability`` of every ``base_domain`` within every ``theme``.
    ``profiles`` has a row per ``record_id`` and ``theme``, with the topic's most salient domains
    in ``theme_services`` and a ``weight``. Each device's weights sum to 1.
    """

    themes: DataFrame
    profiles: DataFrame


def fit_interest_model(
    services: DataFrame,
    themes: int = NUM_TOPICS,
    passes: int = NUM_PASSES,
    seed: int = 1,
    task_links: int = EDGES_PER_TASK,
) -> InterestModel:
    """Fit topics on all service domains and profile every device that has a service."""
    topic_cols = [f"theme_{topic}" for topic in range(themes)]
    topic_schema = ", ".join(f"{name} double" for name in topic_cols)
    edges_per_basket = task_links / 16
    with (
        staged(distinct_links(services), "service-links") as edges,
        link_blocks(
            edges, edges_per_basket, _random_topic_weights(topic_cols, seed)
        ) as blocks,
    ):
        prior_total = _DOMAIN_PRIOR * blocks.n_domains
        totals = blocks.advance(_init_random_counts) + prior_total
        for _ in range(passes):
            totals = (
                blocks.advance(
                    partial(_expected_domain_counts, totals, edges_per_basket)
                )
                + prior_total
            )
        counts = blocks.table(
            _select_owned_counts, f"base_domain string, {topic_schema}"
        )
        counts = materialize(counts, "theme-counts")
        basket_counts = blocks.table(
            partial(_expected_basket_counts, totals, edges_per_basket),
            f"record_id {dict(edges.dtypes)['record_id']}, is_part boolean, {topic_schema}",
        )
        device_counts = _merge_split_baskets(
            materialize(basket_counts, "device-themes"), topic_cols
        )

    topic_domains = _compute_domain_salience(counts)
    smoothed = [col(name) + _TOPIC_PRIOR for name in topic_cols]
    mixture = array(*(count / sum(smoothed) for count in smoothed))
    label = get(lit(_build_topic_labels(topic_domains, themes)), "theme").alias(
        "theme_services"
    )
    profiles = device_counts.select(
        "record_id", posexplode(mixture).alias("theme", "weight")
    )
    return InterestModel(
        topic_domains.drop("salience"),
        profiles.select("record_id", "theme", label, "weight"),
    )


def _random_topic_weights(topic_cols: list[str], seed: int) -> list[Column]:
    hashes = (xxhash64("base_domain", lit(name), lit(seed)) for name in topic_cols)
    return [pmod(value, 1000).cast("short") for value in hashes]


def _init_random_counts(block: Block, _: None) -> np.ndarray:
    """Distribute each domain's edge count randomly across topics to break symmetry."""
    return np.bincount(block.domains) * block.traits / (500 * len(block.traits))


def _compute_topic_totals(counts: DataFrame) -> list[float]:
    totals = counts.agg(
        *(F.sum(col(name) + _DOMAIN_PRIOR) for name in counts.columns[1:])
    )
    return [total or _DOMAIN_PRIOR for total in totals.first()]


def _infer_basket_topics(
    totals: np.ndarray, batch_links: float, block: Block, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield basket offsets, edge domains and topic posteriors for each batch of whole baskets."""
    domain_probs = (counts + _DOMAIN_PRIOR) / totals[:, None]
    bounds = np.r_[0, np.cumsum(block.sizes)]
    batch_starts = np.flatnonzero(np.diff(bounds[:-1] // batch_links, prepend=-1))
    for start, end in pairwise([*batch_starts, len(block.sizes)]):
        domains = block.domains[bounds[start] : bounds[end]]
        offsets = bounds[start:end] - bounds[start]
        sizes = block.sizes[start:end]
        likelihoods = domain_probs.take(domains, axis=1)
        posteriors = likelihoods / likelihoods.sum(axis=0)
        for _ in range(_E_STEP_ITERATIONS):
            # Update each edge from the rest of its basket, excluding its own contribution.
            basket_counts = np.add.reduceat(posteriors, offsets, axis=1).repeat(
                sizes, axis=1
            )
            np.subtract(basket_counts, posteriors, out=posteriors)
            posteriors += _TOPIC_PRIOR
            posteriors *= likelihoods
            posteriors /= posteriors.sum(axis=0)
        yield offsets, domains, posteriors


def _expected_domain_counts(
    totals: np.ndarray, batch_links: float, block: Block, counts: np.ndarray
) -> np.ndarray:
    """Compute the block's expected edge count for each topic and domain."""
    expected = np.zeros(counts.shape)
    for _, domains, posteriors in _infer_basket_topics(
        totals, batch_links, block, counts
    ):
        for topic_counts, posterior in zip(expected, posteriors, strict=True):
            np.add.at(topic_counts, domains, posterior)
    return expected


def _expected_basket_counts(
    totals: np.ndarray, batch_links: float, block: Block, counts: np.ndarray
) -> list:
    """Compute the expected edge count for each basket and topic."""
    batches = _infer_basket_topics(totals, batch_links, block, counts)
    expected = [
        np.add.reduceat(posteriors, offsets, axis=1)
        for offsets, _, posteriors in batches
    ]
    return [block.record_ids, block.is_part, *np.hstack(expected)]


def _select_owned_counts(block: Block, counts: np.ndarray) -> list:
    return [block.names.filter(block.owned), *counts[:, block.owned]]


def _merge_split_baskets(basket_counts: DataFrame, topic_cols: list[str]) -> DataFrame:
    split_baskets = basket_counts.filter("is_part").groupBy("record_id")
    merged = split_baskets.agg(*(F.sum(name).alias(name) for name in topic_cols))
    return basket_counts.filter("NOT is_part").drop("is_part").unionByName(merged)


def _compute_domain_salience(counts: DataFrame) -> DataFrame:
    """Compute each domain's ``probability`` and ``salience`` per topic. Salience measures how well
    a domain distinguishes the topic, so it is low for domains that are popular in all topics.
    """
    totals = _compute_topic_totals(counts)
    smoothed = [col(name) + _DOMAIN_PRIOR for name in counts.columns[1:]]
    probs_by_topic = array(
        *(count / total for count, total in zip(smoothed, totals, strict=True))
    )
    probability = col("probability")
    marginal = sum(smoothed) / sum(totals)
    salience = (probability * log(probability / marginal)).alias("salience")
    exploded = counts.select(
        "*", posexplode(probs_by_topic).alias("theme", "probability")
    )
    return exploded.select("theme", "base_domain", probability, salience)


def _build_topic_labels(topic_domains: DataFrame, themes: int) -> list[str]:
    order = [desc("salience"), asc("base_domain")]
    top_domains = top_n_per_group(
        topic_domains, "theme", order, _SERVICES_PER_LABEL, unique="base_domain"
    )
    rows = sorted(top_domains.collect(), key=lambda row: row.position)
    return [
        "/".join(row.base_domain for row in rows if row.theme == topic)
        for topic in range(themes)
    ]
