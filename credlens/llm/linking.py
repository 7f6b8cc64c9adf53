"""Cluster candidate groups into connected components of similar rows without listing all pairs.

Each search indexes one tile, a bounded set of rows, and finds the matches of any row in it. A task
emits only enough links to connect each component. Rows in the largest component found so far are
not queried, since every link to them is found from its other endpoint. A large group of duplicates
or near-duplicates therefore takes linear time, and no link between two components is missed.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from credlens.execution.frames import union_by_name
from credlens.execution.joins import skew_aware_join
from credlens.execution.scratch import materialize
from credlens.execution.tasks import Batches, map_batches
from credlens.graphs.components import connected_components

Tile = list[dict]
Links = Iterator[tuple[int, int]]

# In a split group, about 1 in N rows of each block is replicated to another block to link the two.
_BRIDGE_SAMPLE_MODULUS = 16


class TileIndex(Protocol):
    """A search index over the rows of a tile, addressed by position."""

    def matches(self, query: int, is_candidate: Callable[[int], bool]) -> Iterator[int]:
        """Lazily yield each row that matches row ``query`` and still satisfies ``is_candidate``."""


def with_node_id(rows: DataFrame, id_column: str, content: str) -> DataFrame:
    """Select the id and content columns and add ``node``, a long identifying each distinct pair.

    ``node`` is the id itself, or a hash of the id and content if the id is null or duplicated.
    """
    rows = rows.select(col(id_column).cast("long"), content)
    duplicate_ids = materialize(
        rows.groupBy(id_column).count().filter("count > 1"), "repeated-ids"
    )
    is_ambiguous = col(id_column).isNull()
    if not duplicate_ids.isEmpty():
        rows = rows.join(duplicate_ids, id_column, "left")
        is_ambiguous |= col("count").isNotNull()
    node = when(is_ambiguous, xxhash64(id_column, content)).otherwise(col(id_column))
    return rows.select(id_column, content, node.alias("node"))


def with_component_id(rows: DataFrame, labels: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``, the minimum id among the rows whose ``node`` has the same label.

    An unlabeled row is a singleton component. ``component_id`` is null if all of its ids are null.
    """
    labeled = rows.select("node", id_column).join(labels, "node")
    component_ids = labeled.groupBy("label").agg(F.min(id_column).alias("component_id"))
    node_components = skew_aware_join(
        labels, materialize(component_ids, "component-ids"), "label"
    ).drop("label")
    return rows.join(node_components, "node", "left").withColumn(
        "component_id", coalesce("component_id", id_column)
    )


def label_components(
    members: DataFrame,
    contents: DataFrame,
    search: Callable[[Tile], TileIndex],
    block_cost: int,
    order: Sequence[str] = (),
) -> DataFrame:
    """Return ``node`` and ``label`` for the connected components of all within-group links.

    ``members`` has ``group``, ``node`` and ``cost``. Its other columns and those of ``contents``
    (one row per node) are passed to ``search``, with rows sorted by ``order``. A group whose cost
    exceeds ``block_cost`` is searched in blocks. Its members are then deduplicated by component and
    contents, and those outside the group's largest component are compared against every block. Only
    that step is superlinear in group size: it grows with the number of distinct contents outside
    the largest component.
    """
    members = materialize(members, "group-members")
    split_groups = materialize(
        _count_blocks_per_group(members, block_cost).filter("n_blocks > 1"),
        "split-groups",
    )
    link_tiles = partial(
        _link_tiles, contents, partial(_find_tile_spanning_links, search), order
    )
    if split_groups.isEmpty():
        return connected_components(
            link_tiles(members.withColumn("label", col("node")), ["group"])
        )

    blocked = skew_aware_join(members, split_groups, "group", "left").fillna(
        {"n_blocks": 1}
    )
    block_id = _node_bucket("n_blocks")
    is_bridge = (block_id > 0) & (
        pmod(F.hash("node"), lit(_BRIDGE_SAMPLE_MODULUS)) == 0
    )
    target_blocks = when(is_bridge, array(block_id, shiftright(block_id, 1))).otherwise(
        array(block_id)
    )
    assignments = blocked.withColumn("block", explode(target_blocks)).withColumn(
        "label", col("node")
    )
    labels = connected_components(link_tiles(assignments, ["group", "block"]))

    labeled = (
        blocked.filter("n_blocks > 1").drop("n_blocks").join(labels, "node", "left")
    )
    labeled = labeled.withColumn("label", coalesce("label", "node"))
    labeled = materialize(_deduplicate_members(labeled, contents), "labelled")
    component_sizes = labeled.groupBy("group", "label").count()
    largest_components = component_sizes.groupBy("group").agg(
        max_by("label", "count").alias("largest")
    )
    unmerged = skew_aware_join(
        labeled, materialize(largest_components, "largest-classes"), "group"
    )
    unmerged = materialize(
        unmerged.filter("label != largest").drop("largest"), "strays"
    )
    if unmerged.isEmpty():
        return labels

    block_counts = _count_blocks_per_group(unmerged, block_cost).toDF(
        "group", "n_parts"
    )
    block_counts = materialize(
        block_counts.join(_count_blocks_per_group(labeled, block_cost), "group"),
        "stray-parts",
    )
    candidates = skew_aware_join(labeled, block_counts, "group")
    probes = skew_aware_join(unmerged, block_counts, "group")
    cross_block_assignments = union_by_name(
        [
            candidates.withColumn("block", block_id).withColumn(
                "part", _explode_buckets("n_parts")
            ),
            probes.withColumn("block", _explode_buckets("n_blocks")).withColumn(
                "part", _node_bucket("n_parts")
            ),
        ]
    )
    cross_block_links = link_tiles(cross_block_assignments, ["group", "block", "part"])
    return connected_components(
        union_by_name([cross_block_links, labels.toDF("one", "other")])
    )


def find_all_links(
    members: DataFrame,
    contents: DataFrame,
    search: Callable[[Tile], TileIndex],
    block_cost: int,
    order: Sequence[str] = (),
) -> DataFrame:
    """Return every pair of nodes (``one``, ``other``) that is linked within any group.

    Takes the same arguments as ``label_components``, but compares all pairs of blocks in a group.
    """
    members = materialize(members, "group-members")
    blocked = skew_aware_join(
        members,
        materialize(_count_blocks_per_group(members, block_cost), "groups"),
        "group",
    )
    assignments = blocked.withColumn("block", _node_bucket("n_blocks")).withColumn(
        "met", _explode_buckets("n_blocks")
    )
    tiles = assignments.withColumns(
        {"low": least("block", "met"), "high": greatest("block", "met")}
    )
    links = _link_tiles(
        contents,
        partial(_find_tile_pairs, search),
        order,
        tiles,
        ["group", "low", "high"],
    )
    return materialize(links.distinct(), "links")


def find_spanning_links(labels: Sequence[int], search: TileIndex) -> Links:
    """Yield label pairs that connect all linked rows. Rows sharing a label start out connected."""
    components = {}
    for row, label in enumerate(labels):
        components.setdefault(label, []).append(row)
    component_by_row = [components[label] for label in labels]
    largest = max(components.values(), key=len)
    unsearched = set(range(len(labels)))

    def is_candidate(query: int, row: int) -> bool:
        return (
            row in unsearched and component_by_row[row] is not component_by_row[query]
        )

    while queries := [
        row for row in sorted(unsearched) if component_by_row[row] is not largest
    ]:
        for query in queries:
            if component_by_row[query] is largest:
                continue
            for match in search.matches(query, partial(is_candidate, query)):
                yield labels[query], labels[match]
                smaller, merged = sorted(
                    (component_by_row[query], component_by_row[match]), key=len
                )
                merged += smaller
                for row in smaller:
                    component_by_row[row] = merged
                if len(merged) >= len(largest):
                    largest = merged
                    break
            else:
                unsearched.remove(query)


def _count_blocks_per_group(members: DataFrame, block_cost: int) -> DataFrame:
    n_blocks = least(ceil(F.sum("cost") / block_cost), F.count("*"))
    return members.groupBy("group").agg(n_blocks.alias("n_blocks"))


def _deduplicate_members(labeled: DataFrame, contents: DataFrame) -> DataFrame:
    """Deduplicate members by group, label and contents, since duplicates have identical links."""
    digests = contents.select(
        "node", xxhash64(*contents.drop("node").columns).alias("digest")
    )
    deduplicated = labeled.join(digests, "node").dropDuplicates(
        ["group", "label", "digest"]
    )
    return deduplicated.drop("digest")


def _node_bucket(count: str) -> Column:
    return pmod(xxhash64("node"), col(count))


def _explode_buckets(count: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(count) - 1))


def _link_tiles(
    contents: DataFrame,
    find_links: Callable[[Tile], Links],
    order: Sequence[str],
    visits: DataFrame,
    tile: Sequence[str],
) -> DataFrame:
    rows = visits.withColumn("tile", xxhash64(*tile)).join(contents, "node")
    tiles = rows.repartition("tile").sortWithinPartitions("tile", *order, "node")
    return map_batches(
        tiles, partial(_search_tiles, find_links), "one long, other long"
    )


def _find_tile_spanning_links(search: Callable[[Tile], TileIndex], rows: Tile) -> Links:
    return find_spanning_links([row["label"] for row in rows], search(rows))


def _find_tile_pairs(search: Callable[[Tile], TileIndex], rows: Tile) -> Links:
    def is_candidate(query: int, row: int) -> bool:
        return (
            rows[row]["node"] > rows[query]["node"]
            and rows[row]["block"] == rows[query]["met"]
        )

    index = search(rows)
    for query, row in enumerate(rows):
        for match in index.matches(query, partial(is_candidate, query)):
            yield row["node"], rows[match]["node"]


def _search_tiles(find_links: Callable[[Tile], Links], batches: Batches) -> Batches:
    links = []
    all_rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for _, tile in groupby(all_rows, itemgetter("tile")):
        if len(rows := list(tile)) > 1:
            links += find_links(rows)
        if len(links) >= 2**14:
            yield pa.record_batch(list(zip(*links)), ["one", "other"])
            links = []
    if links:
        yield pa.record_batch(list(zip(*links)), ["one", "other"])
