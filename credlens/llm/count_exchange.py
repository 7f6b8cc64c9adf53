"""Aggregate per-key counts across the corpus and return the totals to each document block.

Each block sends its distinct keys and their counts to the owning shards, which respond with the
totals. With many blocks, a hot key present in all of them would overload its shard. In that case
blocks are hashed into lanes, and one combiner per lane and key range pre-aggregates their counts,
queries the shards on their behalf and forwards the totals. This reduces a task's fan-in per key to
about the square root of the number of blocks. Both paths produce the same totals.

Responders are range-partitioned by key, with ranges ascending by responder ID. Responses can
therefore omit the keys: sorted by sender, they align with the sorted keys of the request.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from credlens.execution.frames import union_by_name
from credlens.execution.scratch import staged
from credlens.execution.tasks import map_groups
from credlens.llm.hashing import mix64, hash_to_shard
from credlens.llm.packets import (
    PACKET_SCHEMA,
    exceeds_fan_out,
    pack_records,
    unpack_records,
)

SummaryFunction = Callable[[np.ndarray, np.ndarray], list[int]]


@dataclass(frozen=True)
class CountExchange:
    """Aggregates ``n_counts`` counts per unsigned 64-bit key. A single lane skips the combiners."""

    n_counts: int
    n_shards: int
    n_lanes: int

    @classmethod
    def between(cls, n_blocks: int, n_shards: int, n_counts: int) -> "CountExchange":
        fan_out = max(n_blocks, n_shards)
        return cls(
            n_counts, n_shards, ceil(sqrt(fan_out)) if exceeds_fan_out(fan_out) else 1
        )

    def ask(
        self, block_id: int, keys: np.ndarray, *counts: np.ndarray
    ) -> pa.RecordBatch:
        """Pack a block's counts into ``PACKET_SCHEMA`` request rows.

        Runs inside a task. ``keys`` must be distinct and sorted in ascending order.
        """
        lane = hash_to_shard(mix64(np.array([block_id])), self.n_lanes)
        shard_ids = (
            hash_to_shard(keys, ceil(self.n_shards / self.n_lanes)) * self.n_lanes
            + lane
        )
        return pack_records(shard_ids, np.full(len(keys), block_id), keys, *counts)

    @contextmanager
    def answered(
        self, requests: DataFrame, summary_fn: SummaryFunction
    ) -> Iterator[tuple[DataFrame, list[int]]]:
        """Yield ``(block, packet)`` response rows, valid only within the context, and a summary.

        Each shard applies ``summary_fn`` to its keys and totals, and the results are summed.
        """
        if self.n_lanes == 1:
            with self._shard_answers(requests, summary_fn) as (responses, sums):
                yield responses.toDF("block", "packet"), sums
            return
        combined = map_groups(
            requests, ["shard"], self._combine, f"{PACKET_SCHEMA}, askers binary"
        )
        with (
            staged(combined, "combined-counts") as staged_df,
            self._shard_answers(staged_df.drop("askers").dropna(), summary_fn) as (
                responses,
                sums,
            ),
        ):
            pending = union_by_name([staged_df.drop("packet").dropna(), responses])
            forwarded = map_groups(pending, ["shard"], self._hand_on, PACKET_SCHEMA)
            yield forwarded.toDF("block", "packet"), sums

    def totals(self, responses: pa.Table) -> np.ndarray:
        """Return one row of totals per count, in requested key order. Runs inside a task."""
        records = unpack_records(responses["packet"], 1 + self.n_counts).view(np.int64)
        return records[1:, np.argsort(records[0], kind="stable")]

    @contextmanager
    def _shard_answers(
        self, requests: DataFrame, summary_fn: SummaryFunction
    ) -> Iterator[tuple[DataFrame, list[int]]]:
        respond = partial(self._answer, summary_fn)
        schema = f"{PACKET_SCHEMA}, summary array<long>"
        with staged(
            map_groups(requests, ["shard"], respond, schema), "count-totals"
        ) as staged_df:
            sums = (
                staged_df.select(posexplode("summary"))
                .groupBy("pos")
                .sum("col")
                .collect()
            )
            yield staged_df.drop("summary"), [total for _, total in sorted(sums)]

    def _answer(self, summary_fn: SummaryFunction, requests: pa.Table) -> pa.Table:
        senders, key_indices, keys, sums = self._summed(requests)
        rows = pack_records(
            senders, _repeat_shard_id(requests, len(senders)), *sums[:, key_indices]
        )
        summary = pa.array(
            [summary_fn(keys, sums)] + [None] * (len(rows) - 1), pa.list_(pa.int64())
        )
        return pa.table(rows.append_column("summary", summary))

    def _combine(self, requests: pa.Table) -> pa.Table:
        """Build pre-aggregated shard requests and routing records of each sender's keys."""
        senders, key_indices, keys, sums = self._summed(requests)
        shard_ids = hash_to_shard(keys, self.n_shards)
        rows = pack_records(
            shard_ids, _repeat_shard_id(requests, len(keys)), keys, *sums
        )
        routing = pack_records(
            _repeat_shard_id(requests, len(senders)), senders, key_indices
        )
        tables = [pa.table(rows), pa.table(routing).rename_columns(["shard", "askers"])]
        return pa.concat_tables(tables, promote_options="default")

    def _hand_on(self, pending: pa.Table) -> pa.Table:
        senders, key_indices = unpack_records(pending["askers"], 2)
        totals = self.totals(pending)[:, key_indices]
        return pa.table(
            pack_records(senders, _repeat_shard_id(pending, len(senders)), *totals)
        )

    def _summed(self, requests: pa.Table) -> tuple[np.ndarray, ...]:
        """Return each record's sender and key index, then the distinct keys and their sums."""
        senders, requested_keys, *counts = unpack_records(
            requests["packet"], 2 + self.n_counts
        )
        keys, key_indices = np.unique(requested_keys, return_inverse=True)
        sums = np.array([np.bincount(key_indices, count) for count in counts], np.int64)
        return senders, key_indices, keys, sums


def _repeat_shard_id(shard_rows: pa.Table, length: int) -> np.ndarray:
    return np.full(length, shard_rows["shard"][0].as_py())
