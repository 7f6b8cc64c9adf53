"""Tests for random-walk centrality on the device-service graph: scores and shuffle size."""

import numpy as np

from credlens.graphs import centrality
from tests.support import samples, workload
from tests.support.comparison import assert_same_rows


def test_iterations_do_not_shuffle_a_row_per_edge(spark, without_broadcasts):
    services_df = workload.generate_services(spark, 100_000)
    shuffle_bytes = workload.measure_shuffle_bytes(
        spark, lambda: centrality.service_domain_centrality(services_df)
    )
    assert 0 < shuffle_bytes < 70 * 100_000


def test_scores_match_numpy_reference_when_devices_span_blocks(spark, monkeypatch):
    monkeypatch.setattr(centrality, "_BASKET_LINKS", 6)
    adjacency = np.random.default_rng(1).random((60, 40)) < 0.1
    adjacency[0] = adjacency[:, 0] = True
    domain_degrees = adjacency.sum(axis=0)
    scores = np.full(40, 1 / 40)
    for _ in range(9):
        device_contributions = (
            adjacency @ (scores / domain_degrees) / adjacency.sum(axis=1)
        )
        scores = 0.15 / 40 + 0.85 * device_contributions @ adjacency

    names = [f"s{index}.test" for index in range(40)]
    edges = [
        (device, names[domain]) for device, domain in np.argwhere(adjacency).tolist()
    ]
    services_df = samples.make_child_df(spark, "services", edges * 2)
    assert_same_rows(
        centrality.service_domain_centrality(services_df, iterations=9),
        zip(names, domain_degrees.tolist(), scores.tolist(), strict=True),
    )
