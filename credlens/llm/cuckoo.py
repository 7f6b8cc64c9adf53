"""A cuckoo filter over 16-byte keys, sharded across the rows of a table.

Each key is stored as a 16-bit fingerprint (tag) in one of two four-slot buckets (Fan et al.,
"Cuckoo filter: practically better than Bloom", 2014). The filter has no false negatives, has a
false positive rate of about 1 in 10,000, and supports deletion.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    explode,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from credlens.execution.frames import union_by_name
from credlens.execution.scratch import materialize
from credlens.execution.sizing import get_broadcast_threshold, get_shuffle_partitions
from credlens.execution.tasks import Batches, map_batches, map_groups
from credlens.llm.columns import find_run_starts
from credlens.llm.hashing import mix64

SHARD_BUCKETS = 2**16

_TAG_DTYPE = np.dtype("<u2")
_TAGS_PER_BUCKET = 4
_MAX_KICKS = 500
_MAX_LOAD_FACTOR = 0.9

# Disjoint byte ranges of a key determine its shard, tag and primary bucket.
_KEY_DTYPE = np.dtype([("shard", ">u4"), ("tag", "<u4"), ("bucket", "<u8")])


class CuckooFilter:
    """A single filter shard. ``n_buckets`` must be a power of two. Tag 0 marks an empty slot."""

    def __init__(self, n_buckets: int, serialized: bytes | None = None) -> None:
        self.tags = np.zeros((n_buckets, _TAGS_PER_BUCKET), _TAG_DTYPE)
        if serialized:
            self.tags.flat = np.frombuffer(serialized, _TAG_DTYPE)

    def contains(self, keys: list[bytes]) -> np.ndarray:
        """Return a mask of the keys that may be in the filter."""
        tags, buckets = self._locate(keys)
        candidate_tags = np.hstack(
            [self.tags[buckets], self.tags[self._other(tags, buckets)]]
        )
        return (candidate_tags == tags[:, None]).any(axis=1)

    def insert(self, keys: list[bytes]) -> bool:
        """Insert keys. Return False on overflow, after which the filter must be rebuilt larger."""
        tags, buckets = self._locate(keys)
        if np.count_nonzero(self.tags) + len(tags) > _MAX_LOAD_FACTOR * self.tags.size:
            return False
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(tags):
                return True
            # Insert one pending tag per bucket, evicting a random tag if no slot is empty.
            target_buckets, tag_indices = np.unique(buckets, return_index=True)
            empty = self.tags[target_buckets] == 0
            evict_slots = rng.integers(_TAGS_PER_BUCKET, size=len(target_buckets))
            slots = target_buckets, np.where(
                empty.any(axis=1), empty.argmax(axis=1), evict_slots
            )
            tags[tag_indices], self.tags[slots] = self.tags[slots], tags[tag_indices]
            tags, buckets = tags[tags != 0], buckets[tags != 0]
            buckets = self._other(tags, buckets)
        return not len(tags)

    def delete(self, keys: list[bytes]) -> None:
        """Delete keys. Each key must have been inserted previously."""
        tags, buckets = self._locate(keys)
        for tag, *bucket_pair in zip(tags, buckets, self._other(tags, buckets)):
            pair_index, slot = np.argwhere(self.tags[bucket_pair] == tag)[0]
            self.tags[bucket_pair[pair_index], slot] = 0

    def _locate(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        parts = np.frombuffer(b"".join(keys), _KEY_DTYPE)
        tags = parts["tag"] % np.iinfo(_TAG_DTYPE).max + 1
        return tags.astype(_TAG_DTYPE), (parts["bucket"] % len(self.tags)).astype(
            np.int64
        )

    def _other(self, tags: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (mix64(tags) % len(self.tags)).astype(np.int64)


@dataclass(frozen=True)
class ShardedFilter:
    """``n_shards`` cuckoo filters of ``n_buckets`` each, stored as ``(shard, tags)`` rows."""

    shards: DataFrame
    n_shards: int
    n_buckets: int

    @classmethod
    def build(
        cls, keys: DataFrame, shard_buckets: int = SHARD_BUCKETS
    ) -> "ShardedFilter":
        """Build a filter, at most half full, from a ``key`` column of distinct values."""
        if shard_buckets.bit_count() != 1:
            raise ValueError("shard_buckets must be a power of two")
        n_buckets = 2 ** (2 * keys.count() // _TAGS_PER_BUCKET).bit_length()
        empty_df = keys.sparkSession.range(0).select(
            col("id").alias("shard"), lit(b"").alias("tags")
        )
        while True:
            empty = cls(
                empty_df, -(-n_buckets // shard_buckets), min(n_buckets, shard_buckets)
            )
            if populated := empty.changed(
                keys.select("key", lit(True).alias("present"))
            ):
                return populated
            n_buckets *= 2

    def changed(self, changes: DataFrame) -> "ShardedFilter | None":
        """Return a new filter with ``changes`` applied, or None on overflow.

        Each ``key`` is inserted if ``present`` is true and deleted if it is false.
        """
        rows = union_by_name(
            [self.shards, changes.select(self._shard(), "key", "present")]
        )
        updated = map_groups(
            rows,
            ["shard"],
            partial(_update_shard, self.n_buckets),
            "shard long, tags binary",
        )
        shards = materialize(updated, "cuckoo-shards")
        if shards.filter(col("tags").isNull()).isEmpty():
            return ShardedFilter(shards, self.n_shards, self.n_buckets)
        return None

    def capacity(self) -> int:
        """Return the key count above which the filter is guaranteed to overflow."""
        return int(_MAX_LOAD_FACTOR * self.n_shards * self.n_buckets * _TAGS_PER_BUCKET)

    def probe(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose ``key`` may be in the filter.

        The filter is broadcast if it fits within the broadcast threshold. Otherwise rows are
        shuffled to replicas of their shard, salted with a hash of the whole row to spread hot keys.
        """
        spark = rows.sparkSession
        if (
            self.n_shards * self.n_buckets * _TAGS_PER_BUCKET * _TAG_DTYPE.itemsize
            <= get_broadcast_threshold(spark)
        ):
            broadcast_shards = spark.sparkContext.broadcast(dict(self.shards.collect()))
            probe = partial(_probe_all_shards, self.n_buckets, broadcast_shards)
            sharded = rows.select("*", self._shard())
            return map_batches(sharded, probe, sharded.schema).drop("shard")

        n_replicas = min(get_shuffle_partitions(spark), 64)
        salt = pmod(xxhash64(*rows.columns), lit(n_replicas)).alias("copy")
        all_salts = explode(sequence(lit(0), lit(n_replicas - 1))).alias("copy")
        sharded = rows.select("*", self._shard(), salt)
        shuffled = union_by_name(
            [sharded, self.shards.select("*", all_salts)]
        ).repartition("shard", "copy")
        filters_first = shuffled.sortWithinPartitions("shard", col("tags").isNull())
        probe = partial(_probe_in_shard_order, self.n_buckets)
        return map_batches(filters_first, probe, shuffled.schema).select(*rows.columns)

    def _shard(self) -> Column:
        key_prefix = conv(
            F.hex(substring("key", 1, _KEY_DTYPE["shard"].itemsize)), 16, 10
        )
        return (key_prefix.cast("long") % self.n_shards).alias("shard")


def _update_shard(n_buckets: int, rows: pa.Table) -> pa.Table:
    shard = CuckooFilter(n_buckets, *rows["tags"].drop_null().to_pylist())
    changes = list(zip(rows["key"].to_pylist(), rows["present"].to_pylist()))
    shard.delete([key for key, present in changes if present is False])
    inserted = shard.insert(sorted(key for key, present in changes if present))
    tags = pa.array([shard.tags.tobytes() if inserted else None], pa.binary())
    return pa.table({"shard": rows["shard"][:1], "tags": tags})


def _split_by_shard(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    shards = batch["shard"].to_numpy()
    for begin, end in pairwise([*find_run_starts(shards), len(shards)]):
        yield int(shards[begin]), batch.slice(begin, end - begin)


def _probe_all_shards(n_buckets: int, shared: Broadcast, batches: Batches) -> Batches:
    filters = {
        shard: CuckooFilter(n_buckets, tags) for shard, tags in shared.value.items()
    }
    for batch in batches:
        for shard, rows in _split_by_shard(batch.sort_by("shard")):
            if shard in filters:
                yield rows.filter(filters[shard].contains(rows["key"].to_pylist()))


def _probe_in_shard_order(n_buckets: int, batches: Batches) -> Batches:
    loaded_shard, shard_filter = None, None
    for batch in batches:
        for shard, rows in _split_by_shard(batch):
            if rows["tags"][0].is_valid:
                loaded_shard = shard
                shard_filter = CuckooFilter(n_buckets, rows["tags"][0].as_py())
            if shard == loaded_shard:
                rows = rows.filter(rows["tags"].is_null())
                yield rows.filter(shard_filter.contains(rows["key"].to_pylist()))
