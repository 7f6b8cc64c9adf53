"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Build a sharded inverted index of shingles. Drop single-document posting lists and merge
   identical lists, such as those from a shared passage, into one weighted list.
2. Build each document's signature from its posting lists, shortest first. The overlap of two
   documents is the total weight of their common lists. Most documents share too few shingles to
   reach the threshold and are pruned here.
3. Apply prefix filtering: the first common list of a similar pair is in both signature prefixes.
   Each prefix list uses one of its documents as a group key, and each document is assigned to the
   groups of its prefix lists. Every similar pair therefore shares a group, while near duplicates,
   whose lists mostly have the same key, are assigned to few groups.
4. Within each group, run documents as T-occurrence queries on its posting lists using DivideSkip.

Shingles and posting lists are compared by 64-bit hashes. Nothing else is approximate or capped.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from fractions import Fraction
from functools import partial
from math import ceil, floor, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    inline,
    lit,
    min_by,
    octet_length,
    sha2,
    struct,
    xxhash64,
)

from credlens.execution.frames import union_by_name
from credlens.execution.joins import skew_aware_join
from credlens.execution.scratch import materialize, staged
from credlens.execution.tasks import Batches, map_batches, map_groups
from credlens.llm.columns import sizes_to_offsets, find_run_starts, iter_text_chunks
from credlens.llm.divide_skip import divide_skip
from credlens.llm.hashing import extend_ngram_hashes, mix64, hash_to_shard, hash_words
from credlens.llm.linking import (
    find_all_links,
    label_components,
    with_component_id,
    with_node_id,
)
from credlens.llm.packets import PACKET_SCHEMA, Route

SHINGLE_WORDS = 5
THRESHOLD = 0.75
POSTINGS_PER_SHARD = 2**20
POSTINGS_PER_BLOCK = 2**19

_CHUNK_BYTES = 4 * 2**20
_SAMPLES_PER_SHARD = 256
_ROW_COST = 32
_HOT_LIST_LENGTH = 2**62

_PREFIX_TYPE = pa.list_(pa.struct({"list": pa.int64(), "reach": pa.int64()}))
_SIGNATURE_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "size": pa.int64(),
        "signature": pa.binary(),
        "prefix": _PREFIX_TYPE,
    }
)


def cluster_by_jaccard(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    shard_postings: int = POSTINGS_PER_SHARD,
    block_postings: int = POSTINGS_PER_BLOCK,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its cluster's smallest id).

    Two documents are linked if their shingle sets have a similarity of at least ``threshold``.
    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than
    ``shingle_words`` words is a single shingle, and one that is null or has no words is never
    linked. Rows with a null or duplicate id are still matched on their text; a cluster with only
    null ids has a null ``component_id``.
    ``shard_postings`` and ``block_postings`` bound per-task memory and do not affect the result.
    """
    nodes = with_node_id(documents, "doc_id", "text")
    shingle_counts, labels = _run_similarity_join(
        nodes, threshold, shingle_words, shard_postings, block_postings
    )
    return with_component_id(shingle_counts, labels, "doc_id").select(
        "doc_id", "n_shingles", "component_id"
    )


def find_jaccard_pairs(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    block_postings: int = POSTINGS_PER_BLOCK,
) -> DataFrame:
    """Return each ``cluster_by_jaccard`` link once, as ``doc_id``, ``other_id`` and ``same_set``.

    Documents with identical shingle sets share one representative. It is the ``doc_id`` of a
    ``same_set`` row for each of the others, and only its links to different sets are listed. Rows
    with the same id and text are deduplicated. Unlike the clustering output, the result grows
    quadratically with the size of a near-duplicate group.
    """
    nodes = with_node_id(documents, "doc_id", "text")
    exact_threshold = Fraction(str(threshold))
    with _build_inverted_index(
        nodes, exact_threshold, shingle_words, POSTINGS_PER_SHARD
    ) as (shingle_counts, signatures):
        all_shingles_shared = col("prefix")[0]["reach"] == col("size")
        set_hashes = signatures.filter(all_shingles_shared).select(
            "node", sha2("signature", 256).alias("set")
        )
        representatives = set_hashes.groupBy("set").agg(F.min("node").alias("one"))
        duplicates = (
            skew_aware_join(set_hashes, representatives, "set")
            .filter("node != one")
            .select("one", "node")
        )
        duplicates = materialize(duplicates, "equal-sets")
        deduplicated = signatures.join(duplicates, "node", "anti")
        members = _assign_candidate_groups(deduplicated, exact_threshold)
        search_factory = partial(OverlapSearch, exact_threshold)
        links = find_all_links(
            members,
            deduplicated.drop("prefix"),
            search_factory,
            block_postings,
            order=["size"],
        )
    pairs = union_by_name(
        [links, duplicates.toDF("one", "other").withColumn("same_set", lit(True))]
    )
    id_lookup = shingle_counts.select("node", "doc_id").distinct()
    pairs = skew_aware_join(pairs, id_lookup.toDF("one", "doc_id"), "one")
    pairs = skew_aware_join(pairs, id_lookup.toDF("other", "other_id"), "other")
    return pairs.fillna({"same_set": False}).select("doc_id", "other_id", "same_set")


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each ``cluster_by_jaccard`` cluster.

    Null ids sort last, and duplicate rows are reduced to one. Rows without words are never linked,
    so all of them are kept.
    """
    nodes = with_node_id(documents, "doc_id", "text")
    shingle_counts, labels = _run_similarity_join(
        nodes, threshold, shingle_words, POSTINGS_PER_SHARD, POSTINGS_PER_BLOCK
    )
    sort_key = struct(col("doc_id").isNull(), "doc_id", "digest")
    representatives = (
        shingle_counts.groupBy("node", "doc_id", "digest", "n_shingles")
        .count()
        .withColumn("repeated", (col("count") > 1) & (col("n_shingles") > 0))
        .join(labels, "node", "left")
        .groupBy(coalesce("label", "node"))
        .agg(
            min_by(struct("doc_id", "digest"), sort_key).alias("identity"),
            min_by("repeated", sort_key).alias("repeated"),
        )
    )
    representatives = materialize(
        representatives.select("identity", "repeated"), "class-winners"
    )
    join_key = struct(col("doc_id").cast("long").alias("doc_id"), _text_digest())
    keyed_rows = documents.select(
        join_key.alias("identity"), struct("*").alias("original")
    )
    deduplicated = keyed_rows.join(
        representatives.filter("NOT repeated"), "identity", "semi"
    )
    if not (duplicate_keys := representatives.filter("repeated")).isEmpty():
        deduplicated = union_by_name(
            [
                deduplicated,
                keyed_rows.join(duplicate_keys, "identity", "semi").dropDuplicates(
                    ["identity"]
                ),
            ]
        )
    return deduplicated.select("original.*")


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the size of each set."""
    word_hashes, n_words = hash_words(texts)
    # Pad each short text to a single shingle that cannot occur in a longer text.
    padding = np.where(n_words > 0, shingle_words - n_words, 0).clip(0)
    word_hashes = np.insert(word_hashes, np.repeat(np.cumsum(n_words), padding), 0)
    shingles = word_hashes
    for width in range(1, shingle_words):
        shingles = extend_ngram_hashes(shingles[:-1], word_hashes[width:])
    offsets = sizes_to_offsets(n_words + padding).tolist()
    sets = []
    for start, end in zip(offsets, offsets[1:]):
        doc_shingles = np.sort(shingles[start : max(start, end - shingle_words + 1)])
        sets.append(doc_shingles[find_run_starts(doc_shingles)])
    return np.concatenate(sets), np.fromiter(map(len, sets), np.int64, len(sets))


class OverlapSearch:
    """Inverted index of the documents in a tile, which must be sorted by ascending ``size``."""

    def __init__(self, threshold: Fraction, rows: list[dict]) -> None:
        self._rows, self._threshold = rows, threshold
        self._sizes = [row["size"] for row in rows]
        self._lists = defaultdict(list)
        for row_idx in range(len(rows)):
            for list_id in self._signature(row_idx)[0].tolist():
                self._lists[list_id].append(row_idx)

    def matches(self, query: int, is_eligible: Callable[[int], bool]) -> Iterator[int]:
        """Yield indices of eligible documents whose similarity to the query meets the threshold."""
        size = self._sizes[query]
        overlap_ratio = self._threshold / (1 + self._threshold)
        numerator, denominator = overlap_ratio.as_integer_ratio()

        def get_min_overlap(candidate: int) -> int:
            return -(-numerator * (size + self._sizes[candidate]) // denominator)

        candidate_range = range(
            bisect_left(self._sizes, ceil(self._threshold * size)),
            bisect_right(
                self._sizes, floor(self._rows[query]["reach"] / overlap_ratio) - size
            ),
        )
        if candidate_range:
            list_ids, weights = self._signature(query).tolist()
            yield from divide_skip(
                zip(map(self._lists.get, list_ids), weights),
                get_min_overlap(candidate_range.start),
                candidate_range,
                lambda candidate: (
                    get_min_overlap(candidate) if is_eligible(candidate) else inf
                ),
            )

    def _signature(self, row_idx: int) -> np.ndarray:
        return np.frombuffer(self._rows[row_idx]["signature"], "<i8").reshape(2, -1)


def _text_digest() -> Column:
    return xxhash64("text").alias("digest")


def _run_similarity_join(
    nodes: DataFrame,
    threshold: float,
    shingle_words: int,
    shard_postings: int,
    block_postings: int,
) -> tuple[DataFrame, DataFrame]:
    """Return ``n_shingles`` for every row and the component ``label`` of every linked node."""
    exact_threshold = Fraction(str(threshold))
    with _build_inverted_index(
        nodes, exact_threshold, shingle_words, shard_postings
    ) as (shingle_counts, signatures):
        members = _assign_candidate_groups(signatures, exact_threshold)
        search_factory = partial(OverlapSearch, exact_threshold)
        payloads = signatures.drop("prefix")
        return shingle_counts, label_components(
            members, payloads, search_factory, block_postings, order=["size"]
        )


@contextmanager
def _build_inverted_index(
    nodes: DataFrame, threshold: Fraction, shingle_words: int, shard_postings: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield per-row ``n_shingles`` and the signatures, which stay staged until the context exits."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words positive"
        )
    probe_one_in = max(1, shard_postings // _SAMPLES_PER_SHARD)
    shingle_counts = map_batches(
        nodes.select("*", _text_digest()),
        partial(_count_and_sample_shingles, shingle_words, probe_one_in),
        "doc_id long, node long, digest long, n_shingles long, probes array<long>",
    )
    shingle_counts = materialize(shingle_counts, "shingle-counts")
    n_postings = shingle_counts.agg(F.sum("n_shingles")).first()[0] or 0
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    n_shards = max(ceil(n_postings / shard_postings), parallelism)

    # To limit skew, spread any posting list that would fill a quarter of a shard across all shards.
    # There are at most about four such hot keys per shard. Their selection never affects the result.
    sample_counts = (
        shingle_counts.select(explode("probes").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    hot = sample_counts.filter(
        col("count") * probe_one_in * 4 >= shard_postings
    ).toArrow()["shingle"]
    hot = hot.to_numpy().astype(np.uint64)

    posting_route = Route.to(n_shards, n_columns=2)
    entry_route = Route.to(n_shards, n_columns=4)
    postings = map_batches(
        nodes, partial(_emit_postings, shingle_words, hot, posting_route), PACKET_SCHEMA
    )
    emit_entries = partial(_emit_weighted_lists, hot, posting_route, entry_route)
    entries = map_groups(
        posting_route.deliver(postings), ["shard"], emit_entries, PACKET_SCHEMA
    )
    headers = map_batches(
        shingle_counts.select("node", "n_shingles"),
        partial(_emit_size_headers, entry_route),
        PACKET_SCHEMA,
    )
    signatures = map_groups(
        entry_route.deliver(union_by_name([entries, headers])),
        ["shard"],
        partial(_build_signatures, threshold, entry_route),
        "node long, size long, signature binary, prefix array<struct<list: long, reach: long>>",
    )
    with staged(signatures, "signatures") as staged_signatures:
        yield shingle_counts.drop("probes"), staged_signatures


def _assign_candidate_groups(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each document's groups with ``reach``, an upper bound on its overlap in that group."""
    cost = octet_length("signature") / 16 + _ROW_COST
    prefix_entries = signatures.select(
        "node", "size", cost.alias("cost"), inline("prefix")
    )
    # The overlap of a similar pair covers at least this fraction of the smaller document.
    numerator, denominator = (2 * threshold / (1 + threshold)).as_integer_ratio()
    max_overlap, size = (col(name).cast("decimal(19, 0)") for name in ("reach", "size"))
    index_prefix_entries = prefix_entries.filter(
        max_overlap * denominator >= size * numerator
    )
    groups = materialize(
        index_prefix_entries.groupBy("list").agg(F.min("node").alias("group")),
        "list-groups",
    )
    return (
        skew_aware_join(prefix_entries, groups, "list")
        .groupBy("group", "node", "cost")
        .agg(F.max("reach").alias("reach"))
    )


def _count_and_sample_shingles(
    shingle_words: int, probe_one_in: int, batches: Batches
) -> Batches:
    for chunk in iter_text_chunks(batches):
        shingles, sizes = shingle_sets(chunk["text"], shingle_words)
        sampling_hashes = shingles ^ np.repeat(mix64(np.arange(len(chunk))), sizes)
        sample_idx = np.flatnonzero(
            sampling_hashes <= np.iinfo(np.uint64).max // probe_one_in
        )
        samples = pa.ListArray.from_arrays(
            np.searchsorted(sample_idx, sizes_to_offsets(sizes)),
            shingles[sample_idx].view(np.int64),
        )
        id_columns = chunk.select(["doc_id", "node", "digest"])
        yield id_columns.append_column("n_shingles", pa.array(sizes)).append_column(
            "probes", samples
        )


def _emit_postings(
    shingle_words: int, hot: np.ndarray, post: Route, batches: Batches
) -> Batches:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        shingles, sizes = shingle_sets(chunk["text"], shingle_words)
        nodes = np.repeat(chunk["node"].to_numpy(), sizes)
        shards = hash_to_shard(shingles, post.n_shards)
        is_hot = np.isin(shingles, hot)
        shards[is_hot] = hash_to_shard(mix64(nodes[is_hot]), post.n_shards)
        yield post.send(shards, shingles, nodes)


def _emit_weighted_lists(
    hot: np.ndarray, post: Route, enter: Route, shard: pa.Table
) -> pa.Table:
    """Emit a (node, list length, list id, weight) entry per document and distinct posting list."""
    shingles, nodes = post.receive(shard)
    order = np.argsort(shingles)
    shingles, nodes, _ = _filter_shared_postings(shingles[order], nodes[order], hot)
    order = np.lexsort((nodes, shingles))
    order = order[find_run_starts(shingles[order], nodes[order])]
    shingles, nodes, lengths = _filter_shared_postings(
        shingles[order], nodes[order], hot
    )

    # A list's id is a hash of its documents. Hot lists span shards, so they use the shingle hash.
    starts = sizes_to_offsets(lengths)[:-1]
    is_hot = np.isin(shingles[starts], hot)
    list_ids = np.where(is_hot, shingles[starts], np.add.reduceat(mix64(nodes), starts))
    _, first_idx, counts = np.unique(list_ids, return_index=True, return_counts=True)
    weights = np.zeros(len(list_ids), np.int64)
    weights[first_idx] = counts

    emit_mask = np.repeat(weights > 0, lengths)
    nodes = nodes[emit_mask]
    list_indices = np.repeat(np.arange(len(list_ids)), lengths)[emit_mask]
    entries = (
        column[list_indices]
        for column in (np.where(is_hot, _HOT_LIST_LENGTH, lengths), list_ids, weights)
    )
    return pa.table(
        enter.send(hash_to_shard(mix64(nodes), enter.n_shards), nodes, *entries)
    )


def _filter_shared_postings(
    shingles: np.ndarray, nodes: np.ndarray, hot: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the postings of shared or hot shingles and the lengths of their posting lists.

    The input must be sorted by shingle.
    """
    starts = find_run_starts(shingles)
    lengths = np.diff(starts, append=len(shingles))
    is_shared = (lengths > 1) | np.isin(shingles[starts], hot)
    posting_mask = np.repeat(is_shared, lengths)
    return shingles[posting_mask], nodes[posting_mask], lengths[is_shared]


def _emit_size_headers(enter: Route, batches: Batches) -> Batches:
    """Emit each document's size in the list id field of a zero-weight entry that sorts first."""
    for batch in batches:
        nodes = batch["node"].to_numpy()
        sizes = batch["n_shingles"].to_numpy()
        zeros = np.zeros_like(sizes)
        yield enter.send(
            hash_to_shard(mix64(nodes), enter.n_shards), nodes, zeros, sizes, zeros
        )


def _build_signatures(threshold: Fraction, enter: Route, shard: pa.Table) -> pa.Table:
    """Build the signature and ``prefix`` of each document with enough shared shingles to match."""
    entries = enter.receive(shard).view(np.int64)
    entries = entries[:, np.lexsort(entries[2::-1])]
    starts = find_run_starts(*entries[:3])
    nodes, _, list_ids, _ = entries[:, starts]
    weights = np.add.reduceat(entries[3], starts)

    header_indices = find_run_starts(nodes)
    documents = zip(
        header_indices.tolist(),
        [*header_indices[1:].tolist(), len(nodes)],
        list_ids[header_indices].tolist(),
        np.add.reduceat(weights, header_indices).tolist(),
    )
    rows = []
    for header_idx, end, size, n_shared in documents:
        min_overlap = -(-threshold.numerator * size // threshold.denominator)
        if n_shared >= min_overlap > 0:
            signature = np.array(
                [list_ids[header_idx + 1 : end], weights[header_idx + 1 : end]], "<i8"
            )
            max_overlap = n_shared - sizes_to_offsets(signature[1])[:-1]
            prefix = list(
                zip(
                    signature[0].tolist(),
                    max_overlap[max_overlap >= min_overlap].tolist(),
                )
            )
            rows.append((nodes[header_idx], size, signature.tobytes(), prefix))
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(_SIGNATURE_SCHEMA)))
