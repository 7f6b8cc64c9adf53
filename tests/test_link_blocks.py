"""Test block-partitioned links and aggregation across blocks."""

from collections import Counter

import numpy as np

from credlens.graphs import link_blocks
from credlens.graphs.service_links import service_links
from tests.support import samples
from tests.support.comparison import assert_same_rows


def test_sums_across_small_blocks_are_correct_after_cache_eviction(spark, monkeypatch):
    monkeypatch.setattr(link_blocks, "BLOCK_LINKS", 100)
    pairs = [
        (record_id, f"s{record_id % modulus}.test")
        for record_id in range(1, 300)
        for modulus in (2, 50, 1000)
    ]
    pairs = {*pairs, *((0, f"s{index}.test") for index in range(700))}
    links_df = service_links(samples.make_child_df(spark, "services", sorted(pairs)))

    def get_owned_domain_sums(block, values):
        return [block.names.filter(block.owned), values[0, block.owned]]

    with link_blocks.link_blocks(links_df, basket_links=10) as blocks:
        total = blocks.advance(
            lambda block, _: np.array([np.bincount(block.domains)], float)
        )
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        record_counts = blocks.table(
            get_owned_domain_sums, "base_domain string, reach double"
        ).collect()
        block_sizes = blocks.table(
            lambda block, _: [[len(block.domains)]], "size long"
        ).collect()

    assert (blocks.n_domains, total.tolist()) == (700, [len(pairs)])
    assert_same_rows(record_counts, Counter(domain for _, domain in pairs).items())
    assert max(row.size for row in block_sizes) < 250
