"""Many small integer records as one compressed value, so that they are shuffled as one row.

A corpus has about one n-gram per word. As rows of their own they would take several times the
space of the text; packed column by column they take about as much as the text does.
"""

from dataclasses import dataclass
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from credlens.execution.tasks import map_groups
from credlens.llm.columns import find_run_starts
from credlens.llm.hashing import mix64, hash_to_shard

PACKET_SCHEMA = "shard long, packet binary"
MAX_FAN_OUT = 8192


@dataclass(frozen=True)
class Route:
    """How records of ``n_columns`` 64-bit integers reach their shards.

    A sender holds a bounded number of records, so its packets shrink as the shards grow in number.
    Beyond ``MAX_FAN_OUT`` shards it sends to ``n_districts`` districts of shards instead, where
    relays repack the records. That costs a second shuffle and keeps the packets large.
    """

    n_columns: int
    n_shards: int
    n_districts: int

    @classmethod
    def to(cls, n_shards: int, n_columns: int) -> "Route":
        return cls(
            n_columns, n_shards, isqrt(n_shards) if exceeds_fan_out(n_shards) else 0
        )

    def send(self, shards: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """In a task: rows of ``PACKETS``. The records for one shard stay together and in order."""
        if not self.n_districts:
            return pack_records(shards, *columns)
        lane = TaskContext.get().partitionId() % self.n_districts
        relays = (
            hash_to_shard(mix64(shards), self.n_districts) * self.n_districts + lane
        )
        return pack_records(relays, shards, *columns)

    def deliver(self, sent: DataFrame) -> DataFrame:
        """The packets that were sent, each now addressed to its shard."""
        return (
            map_groups(sent, ["shard"], self._relay, PACKET_SCHEMA)
            if self.n_districts
            else sent
        )

    def receive(self, shard: pa.Table) -> np.ndarray:
        """In a task: the unsigned columns of the records in a shard's packets."""
        return unpack_records(shard["packet"], self.n_columns)

    def _relay(self, packets: pa.Table) -> pa.Table:
        return pa.table(
            pack_records(*unpack_records(packets["packet"], self.n_columns + 1))
        )


def exceeds_fan_out(n_receivers: int) -> bool:
    """True if one sender's packets for so many receivers would be too small to pay."""
    return n_receivers > MAX_FAN_OUT


def pack_records(shards: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Compress each shard's records, with bytes of equal significance side by side."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    records = np.empty((len(columns), len(order)), "<u8")
    for row, column in zip(records, columns):
        row[:] = column[order]
    planes = records.view(np.uint8).reshape(*records.shape, 8).transpose(0, 2, 1)
    starts = find_run_starts(shards[order])
    packets = [
        zstandard.compress(planes[:, :, begin:end].copy(), 1)
        for begin, end in pairwise([*starts.tolist(), len(order)])
    ]
    addresses = shards[order[starts]].astype(np.int64)
    return pa.record_batch(
        {"shard": addresses, "packet": pa.array(packets, pa.binary())}
    )


def unpack_records(packets: pa.ChunkedArray, n_columns: int) -> np.ndarray:
    """The unsigned columns of the records in the packets that are not null."""
    contents = map(zstandard.decompress, packets.drop_null().to_pylist())
    parts = (np.frombuffer(content, np.uint8) for content in contents)
    digits = [
        part.reshape(n_columns, 8, -1).transpose(0, 2, 1).copy() for part in parts
    ]
    return np.concatenate(digits, axis=1).view("<u8")[:, :, 0]
