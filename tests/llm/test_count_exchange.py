from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from credlens.llm.count_exchange import CountExchange
from credlens.llm.hashing import mix64
from credlens.llm.packets import unpack_records

HOT_KEY = mix64(np.array([0]))


def make_key_counts(block):
    """Return a block's keys and counts: the hot key shared by all blocks, plus a few random keys."""
    rng = np.random.default_rng(block)
    keys = np.union1d(HOT_KEY, mix64(rng.integers(300, size=block % 20)))
    return keys, rng.integers(2**33, size=len(keys))


@pytest.mark.parametrize(("n_shards", "n_lanes"), [(7, 1), (23, 4), (2, 5)])
def test_each_block_receives_global_totals_for_its_keys(spark, n_shards, n_lanes):
    blocks = {block << 33: make_key_counts(block) for block in range(40)}
    expected = Counter()
    for keys, counts in blocks.values():
        expected.update(dict(zip(keys.tolist(), counts.tolist())))

    exchange = CountExchange(1, n_shards, n_lanes)
    requests = pa.Table.from_batches(
        [exchange.ask(block, *key_counts) for block, key_counts in blocks.items()]
    )
    with exchange.answered(
        spark.createDataFrame(requests),
        lambda keys, totals: [len(keys), int(totals.sum())],
    ) as (responses, summary):
        responses = responses.toArrow()
    assert summary == [len(expected), expected.total()]
    for block, (keys, _) in blocks.items():
        (totals,) = exchange.totals(
            responses.filter(responses["block"].to_numpy() == block)
        )
        assert totals.tolist() == [expected[key] for key in keys.tolist()]


def test_hot_key_fan_in_is_bounded_per_task():
    exchange = CountExchange.between(n_blocks=10_000, n_shards=10_000, n_counts=1)
    request_batches = [
        exchange.ask(block, HOT_KEY, np.ones(1, int)) for block in range(10_000)
    ]
    requests = pa.Table.from_batches(request_batches)
    requests_per_combiner = Counter(requests["shard"].to_pylist())
    assert (
        len(requests_per_combiner) == 100 and max(requests_per_combiner.values()) < 150
    )
    assert unpack_records(requests["packet"], 3)[2].sum() == 10_000
