"""Test connected components, co-occurrence and community detection against reference results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from math import log2

import pytest

from credlens.execution.frames import create_literal_df
from credlens.graphs import communities, components, cooccurrence, linked_records
from credlens.graphs.service_links import CommonServices, SupportThreshold
from credlens.sources.table_folder import TableFolder
from tests.support import samples
from tests.support.brute_force import ReferenceModel
from tests.support.comparison import assert_same_rows


def group_nodes_by_label(labels):
    nodes_by_label = defaultdict(set)
    for node, label in labels:
        nodes_by_label[label].add(node)
    return {frozenset(group) for group in nodes_by_label.values()}


def make_services_df(spark, baskets):
    pairs = [
        (record_id, f"https://{domain}/")
        for record_id, basket in enumerate(baskets)
        for domain in basket
    ]
    return samples.make_child_df(spark, "services", pairs)


def count_pairs(baskets, nodes):
    return Counter(
        pair for basket in baskets for pair in combinations(sorted(basket & nodes), 2)
    )


def modularity(weights, groups):
    total_weight = sum(weights.values())
    group_by_node = {node: group for group in groups for node in group}
    internal_weight = sum(
        weight
        for (a, b), weight in weights.items()
        if group_by_node[a] == group_by_node[b]
    )
    strength = Counter()
    for pair, weight in weights.items():
        for node in pair:
            strength[group_by_node[node]] += weight
    return internal_weight / total_weight - sum(
        (value / 2 / total_weight) ** 2 for value in strength.values()
    )


def find_greedy_communities(weights, nodes):
    total_weight = sum(weights.values())
    labels = {node: node for node in nodes}
    while True:
        cut_weights, strength = Counter(), Counter()
        for (a, b), weight in weights.items():
            strength[labels[a]] += weight
            strength[labels[b]] += weight
            if labels[a] != labels[b]:
                cut_weights[
                    min(labels[a], labels[b]), max(labels[a], labels[b])
                ] += weight
        gains = {
            (a, b): 2 * total_weight * w - strength[a] * strength[b]
            for (a, b), w in cut_weights.items()
        }
        if max(gains.values(), default=0) <= 0:
            return group_nodes_by_label(labels.items())
        target_label, source_label = max(gains, key=gains.get)
        labels = {
            node: target_label if label == source_label else label
            for node, label in labels.items()
        }


@pytest.fixture
def small_batches(spark):
    """Shrink Arrow batches so each holds only a small part of the graph, as it would at scale."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_connected_components_converges_on_long_chains_and_stars(
    spark, small_batches, without_broadcasts
):
    rng = random.Random(5)
    nodes = [-(2**63), 2**63 - 1, *rng.sample(range(-(10**12), 10**12), 2998)]
    chain = nodes[:1000]
    star = nodes[1000:2500]
    remaining_nodes = nodes[2500:]
    sorted_chain = list(range(10**13, 10**13 + 500))
    isolated_edges = list(zip(remaining_nodes[::2], remaining_nodes[1::2], strict=True))
    star_edges = [(node, star[0]) for node in star]
    edges = [
        *pairwise(chain),
        *pairwise(sorted_chain),
        *star_edges,
        *isolated_edges,
        *isolated_edges,
    ]

    edges_df = create_literal_df(spark, edges, "one long, other long")
    labels = components.connected_components(edges_df, chunk_bytes=1).collect()

    assert len(labels) == 3500
    assert group_nodes_by_label(labels) == set(
        map(frozenset, [chain, sorted_chain, star, *isolated_edges])
    )


def test_shared_email_links_existing_records_only_within_max_holders(spark):
    # The email addresses are synthetic.
    records_df = samples.make_df(
        spark,
        "records",
        [(record_id, None, None, None, None) for record_id in range(8)],
    )
    emails = [(record_id, "three@x.test") for record_id in (0, 1, 1, 2, 99, None)]
    emails += [(record_id, "four@x.test") for record_id in (3, 4, 5, 6)] + [
        (2, " B@x.test"),
        (7, "b@x.test"),
    ]
    groups_df = linked_records.linked_record_groups(
        records_df,
        samples.make_child_df(spark, "email_addresses", emails),
        max_holders=3,
    )
    expected_linked = [(record_id, 0, 4) for record_id in (0, 1, 2, 7)]
    assert_same_rows(
        groups_df,
        expected_linked + [(record_id, record_id, 1) for record_id in (3, 4, 5, 6)],
    )


def test_chunked_cooccurrence_matches_reference_pair_counts(
    spark, small_batches, monkeypatch
):
    monkeypatch.setattr(cooccurrence, "_CHUNK_BYTES", 1)
    rng = random.Random(2)
    domains = [f"s{index}.test" for index in range(150)]
    baskets = [set(rng.sample(domains, rng.randrange(1, 9))) for _ in range(300)] + [
        set(domains)
    ]
    common_services = CommonServices.of(
        make_services_df(spark, baskets), SupportThreshold(at_least=1, one_in=10**6)
    )
    expected = [
        (*pair, count) for pair, count in count_pairs(baskets, set(domains)).items()
    ]
    assert_same_rows(cooccurrence.count_shared_devices(common_services), expected)


def test_support_threshold_is_inclusive_and_counts_devices_with_only_rare_services(
    spark,
):
    baskets = [{"a.test", "b.test", "c.test"}] * 3 + [{"a.test", "b.test"}]
    baskets += [{f"rare{index}.test"} for index in range(27)]
    itemsets_df = cooccurrence.frequent_service_sets(
        make_services_df(spark, baskets), SupportThreshold(2, one_in=10)
    )
    assert_same_rows(itemsets_df, [("a.test/b.test", 2, 4, 4 / 31)])


@pytest.mark.parametrize("tables", ["tiny", "realistic", "odd", "awkward"])
def test_community_modularity_is_comparable_to_greedy_baseline(spark, folders, tables):
    baskets = list(ReferenceModel.of_folder(folders[tables]).baskets().values())
    record_counts = Counter(domain for basket in baskets for domain in basket)
    nodes = {
        domain
        for domain, count in record_counts.items()
        if count >= max(5, len(baskets) / 200)
    }
    weights = count_pairs(baskets, nodes)

    services_df = TableFolder(spark, folders[tables])["services"]
    rows = communities.service_domain_communities(services_df).collect()

    assert_same_rows(
        [row[:2] for row in rows], [(domain, record_counts[domain]) for domain in nodes]
    )
    groups = group_nodes_by_label((row.base_domain, row.community) for row in rows)
    assert {row.community for row in rows} == set(map(min, groups))
    assert modularity(weights, groups) >= 0.95 * modularity(
        weights, find_greedy_communities(weights, nodes)
    )


def test_community_detection_converges_quickly_on_graph_with_hubs(spark):
    rng = random.Random(3)
    weights = Counter({(a, b): 20 for a, b in combinations(range(5), 2)})
    for leaf in range(5, 305):
        weights[leaf % 5, leaf] += 5
        weights[rng.randrange(leaf), leaf] += 1
    edges = [(*pair, weight) for pair, weight in weights.items()]

    edges_df = create_literal_df(spark, edges, "one long, other long, weight long")
    membership_df, num_passes = communities.find_communities(edges_df, block_arcs=100)

    greedy_modularity = modularity(
        weights, find_greedy_communities(weights, range(305))
    )
    assert (
        modularity(weights, group_nodes_by_label(membership_df.collect()))
        >= 0.95 * greedy_modularity
    )
    assert num_passes <= 2 * log2(305)


def test_cliques_and_isolated_nodes_form_separate_communities(spark):
    cliques = [{"a.test", "b.test", "c.test"}, {"x.test", "y.test"}, {"alone.test"}]
    services_df = make_services_df(spark, cliques * 6 + [{"c.test", "x.test"}])
    result_df = communities.service_domain_communities(services_df)
    assert group_nodes_by_label(result_df.drop("distinct_records").collect()) == set(
        map(frozenset, cliques)
    )


def test_empty_input_returns_no_communities(spark):
    assert (
        communities.service_domain_communities(make_services_df(spark, [])).count() == 0
    )
