"""Cached, partitioned links for iterative jobs that update a few values per domain.

Links are partitioned into blocks by device and cached. In each iteration, every block computes
partial values for its domains. Only the partial values of domains shared by several blocks are
shuffled, to a shard that sums them and returns the totals. No task ever holds all links or all
domains.

Blocks are stored in pair RDDs, which preserve their partitioning through Python code, whereas a
DataFrame would reshuffle every block's values on each iteration.
"""

import pickle
from collections import ChainMap
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from math import ceil
from operator import add, itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from credlens.execution.joins import skew_aware_join
from credlens.execution.scratch import passing_folder, staged
from credlens.execution.tasks import Batches, map_batches

BLOCK_LINKS = 2**22

# Iterations between checkpoints. Bounds both lineage depth and recomputation after a failure.
_CHECKPOINT_INTERVAL = 8

_BATCH_ROWS = 10_000
_WHOLE = -1


@dataclass(frozen=True)
class Block:
    """A partition of links, grouped into baskets. A basket is a device or part of a split device.

    Per basket: ``record_ids``, ``is_part`` and ``sizes``.
    Per link, in basket order: the index of its domain, in ``domains``.
    Per domain: ``names``, a column of ``traits``, its shard in ``shards``, and ``owned``, which is
    true in exactly one of the blocks containing the domain.
    ``routes`` maps each shard to the shared domains' local indices and their slots in that shard.
    """

    record_ids: np.ndarray
    is_part: np.ndarray
    sizes: np.ndarray
    domains: np.ndarray
    names: pa.Array
    traits: np.ndarray
    shards: np.ndarray
    owned: np.ndarray | None = None
    routes: dict = field(default_factory=dict)


class LinkBlocks:
    """Cached blocks and the current values of their domains.

    Callbacks receive a block and its values: an array with one row per measure and one column
    per domain in the block, or None before the first iteration.
    """

    def __init__(self, packed: DataFrame, n_blocks: int, exit_stack: ExitStack) -> None:
        self._spark = packed.sparkSession
        self._n_blocks = n_blocks
        self._scratch = exit_stack
        unpacked = packed.rdd.mapValues(lambda payload: Block(*pickle.loads(payload)))
        blocks = unpacked.partitionBy(n_blocks)
        routes = self._by_way_of_shards(
            blocks.flatMap(_emit_domain_names), _assign_slots
        )
        self._blocks = self._cached(
            blocks.cogroup(routes, n_blocks).mapValues(_attach_routes)
        )
        self._pieces = self._blocks
        self._parts = None
        self._rounds = 0
        self.n_domains = int(
            self._each(lambda block, _: block.owned.sum()).values().sum()
        )
        self._has_parts = (
            self._each(lambda block, _: block.is_part.any()).values().sum() > 0
        )

    def advance(
        self, update_fn: Callable[[Block, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Set domain values to the sum of ``update_fn`` over blocks; return totals per measure."""
        partials = self._each(
            lambda block, values: {
                "values": update_fn(block, values),
                "routes": block.routes,
            }
        )
        self._rounds += 1
        if self._rounds % _CHECKPOINT_INTERVAL == 0:
            checkpoint_dir = self._scratch.enter_context(
                passing_folder(self._spark, "domain-values")
            )
            partials.saveAsPickleFile(checkpoint_dir.uri, batchSize=1)
            partials = self._spark.sparkContext.pickleFile(
                checkpoint_dir.uri
            ).partitionBy(self._n_blocks)
        totals = (
            self._cached(partials)
            .values()
            .map(lambda partial: partial["values"].sum(axis=1))
            .sum()
        )
        if self._parts is not None:
            self._parts.unpersist()
        shard_sums = self._by_way_of_shards(
            partials.flatMap(_emit_shared_values), _sum_shard_values
        )
        self._pieces, self._parts = (
            self._blocks.union(partials).union(shard_sums),
            partials,
        )
        return totals

    def sum_over_parts(
        self, measure_fn: Callable[[Block, np.ndarray], np.ndarray]
    ) -> dict:
        """Sum measures (one column per basket) by ``record_id`` for the few split devices."""

        def measure_split_baskets(block: Block, values: np.ndarray) -> Iterable[tuple]:
            record_ids = block.record_ids[block.is_part].tolist()
            return zip(
                record_ids, measure_fn(block, values).T[block.is_part], strict=True
            )

        if not self._has_parts:
            return {}
        partials = self._each(measure_split_baskets).flatMap(itemgetter(1))
        return partials.reduceByKey(add, self._n_blocks).collectAsMap()

    def table(
        self, columns: Callable[[Block, np.ndarray], list], schema: str
    ) -> DataFrame:
        """Build a DataFrame from each block's columns. Materialize it before blocks are freed."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def serialize_block(block: Block, values: np.ndarray) -> Iterator[tuple[bytes]]:
            arrow_table = pa.table(columns(block, values), schema=arrow_schema)
            return (
                (batch.serialize().to_pybytes(),)
                for batch in arrow_table.to_batches(_BATCH_ROWS)
            )

        def deserialize_batches(batches: Batches) -> Batches:
            for batch in batches:
                for payload in batch["rows"].to_pylist():
                    yield pa.ipc.read_record_batch(pa.py_buffer(payload), arrow_schema)

        serialized = self._each(serialize_block).flatMap(itemgetter(1))
        return map_batches(
            self._spark.createDataFrame(serialized, "rows binary"),
            deserialize_batches,
            schema,
        )

    def _each(self, block_fn: Callable) -> RDD:
        by_block = self._pieces.groupByKey(self._n_blocks)
        return by_block.mapValues(
            lambda fragments: block_fn(*_assemble_block(fragments))
        )

    def _by_way_of_shards(self, messages: RDD, shard_fn: Callable) -> RDD:
        by_shard = messages.groupByKey(self._n_blocks)
        sorted_messages = by_shard.mapValues(
            lambda received: sorted(received, key=itemgetter(0))
        )
        return sorted_messages.flatMap(lambda shard: shard_fn(*shard)).partitionBy(
            self._n_blocks
        )

    def _cached(self, rdd: RDD) -> RDD:
        self._scratch.callback(rdd.unpersist)
        return rdd.persist(StorageLevel.MEMORY_AND_DISK)


@contextmanager
def link_blocks(
    links: DataFrame, basket_links: float, traits: Sequence[Column] = ()
) -> Iterator[LinkBlocks]:
    """Partition materialized, distinct links into cached blocks of at most about ``BLOCK_LINKS``.

    A device with more than ``basket_links`` links is split by hash into parts of about that size.
    ``traits`` are numeric attributes derived from ``base_domain`` and stored per domain.
    """
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    n_blocks = parallelism * max(ceil(links.count() / BLOCK_LINKS / parallelism), 1)
    n_parts = F.ceil(count("*") / basket_links).alias("n_parts")
    large_devices = links.groupBy("record_id").agg(n_parts).where("n_parts > 1")
    part_id = coalesce(pmod(xxhash64("base_domain"), "n_parts"), lit(_WHOLE))
    block_id = pmod(xxhash64("record_id", "part"), lit(n_blocks)).cast("int")
    shard = pmod(xxhash64("base_domain"), lit(n_blocks)).cast("int")
    trait_columns = {f"trait_{index}": trait for index, trait in enumerate(traits)}
    with ExitStack() as exit_stack:
        large_devices = exit_stack.enter_context(staged(large_devices, "large-devices"))
        partitioned_links = (
            skew_aware_join(links, large_devices, "record_id", "left")
            .select("record_id", "base_domain", part_id.cast("int").alias("part"))
            .repartitionById(n_blocks, block_id)
            .withColumns({"block": block_id, "shard": shard, **trait_columns})
        )
        yield LinkBlocks(
            map_batches(partitioned_links, _pack_block, "block int, arrays binary"),
            n_blocks,
            exit_stack,
        )


def _pack_block(batches: Batches) -> Batches:
    """Serialize a task's links as block arrays, sorted so that retries produce the same indices."""
    batches = list(batches)
    if not batches:
        return
    links = pa.Table.from_batches(batches)
    names = links["base_domain"].unique().sort()
    domain_indices = pc.index_in(links["base_domain"], names).to_numpy()
    row_by_domain = np.empty(len(names), np.intp)
    row_by_domain[domain_indices] = np.arange(len(domain_indices))
    traits = [name for name in links.column_names if name.startswith("trait_")]
    shards, *traits = (
        links[name].to_numpy()[row_by_domain] for name in ("shard", *traits)
    )

    record_ids = links["record_id"].to_numpy()
    part_ids = links["part"].to_numpy()
    order = np.lexsort((domain_indices, part_ids, record_ids))
    record_ids = record_ids[order]
    part_ids = part_ids[order]
    is_boundary = (record_ids[1:] != record_ids[:-1]) | (part_ids[1:] != part_ids[:-1])
    offsets = np.flatnonzero(np.r_[True, is_boundary])
    baskets = (
        record_ids[offsets],
        part_ids[offsets] != _WHOLE,
        np.diff(offsets, append=len(order)),
    )
    arrays = (*baskets, domain_indices[order], names, np.array(traits), shards)
    yield pa.record_batch(
        {"block": batches[0]["block"][:1], "arrays": [pickle.dumps(arrays)]}
    )


def _emit_domain_names(numbered: tuple[int, Block]) -> Iterator[tuple]:
    block_id, block = numbered
    order = np.argsort(block.shards, kind="stable").astype(np.int32)
    shards, offsets = np.unique(block.shards[order], return_index=True)
    for shard, indices in zip(
        shards.tolist(), np.split(order, offsets[1:]), strict=True
    ):
        yield shard, (block_id, indices, block.names.take(indices))


def _assign_slots(shard: int, received: list[tuple]) -> Iterator[tuple]:
    """Yield each block's owned domain indices, and the indices and slots of its shared domains."""
    block_ids, indices_by_block, names = zip(*received, strict=True)
    all_slots = pa.concat_arrays(names).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(all_slots) > 1
    is_unowned = np.ones(len(is_shared), bool)
    slots_by_block = np.split(
        all_slots, np.cumsum([len(indices) for indices in indices_by_block])[:-1]
    )
    for block_id, indices, slots in zip(
        block_ids, indices_by_block, slots_by_block, strict=True
    ):
        shared_mask = is_shared[slots]
        yield block_id, (
            shard,
            indices[is_unowned[slots]],
            indices[shared_mask],
            slots[shared_mask],
        )
        is_unowned[slots] = False


def _attach_routes(grouped: tuple) -> dict:
    (block,), assignments = grouped
    owned = np.zeros(len(block.names), bool)
    routes = {}
    for shard, owned_indices, shared_indices, slots in assignments:
        owned[owned_indices] = True
        if len(shared_indices):
            routes[shard] = shared_indices, slots
    return {"block": replace(block, owned=owned, routes=routes)}


def _emit_shared_values(numbered: tuple[int, dict]) -> Iterator[tuple]:
    block_id, partial = numbered
    for shard, (indices, slots) in partial["routes"].items():
        yield shard, (block_id, slots, partial["values"][:, indices])


def _sum_shard_values(shard: int, received: list[tuple]) -> Iterator[tuple]:
    block_ids, slots_by_block, partials = zip(*received, strict=True)
    all_slots = np.concatenate(slots_by_block)
    sums = np.array(
        [np.bincount(all_slots, measure) for measure in np.hstack(partials)]
    )
    for block_id, block_slots in zip(block_ids, slots_by_block, strict=True):
        yield block_id, {shard: sums[:, block_slots]}


def _assemble_block(fragments: Iterable[dict]) -> tuple[Block, np.ndarray | None]:
    """Return a block and its values, replacing shared domains' partial values with shard totals."""
    state = ChainMap(*fragments)
    values = state.get("values")
    for shard, (indices, _) in state.get("routes", {}).items():
        values[:, indices] = state[shard]
    return state["block"], values
