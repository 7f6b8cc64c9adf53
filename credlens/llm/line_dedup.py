"""Incremental, reversible deduplication of lines that occur in many documents.

Each line is normalized by trimming ASCII whitespace and lowercasing A-Z, then hashed to a 128-bit
key. An exact count table tracks the document frequency of each key, and a sharded cuckoo filter
holds the keys whose count has reached the threshold. Inserting or deleting documents updates the
counts, and only keys that cross the threshold are added to or removed from the filter.

When stripping lines, the filter rules out nearly all of them up front. The remaining candidates are
verified against the exact counts, so a false positive never causes a line to be dropped.
"""

import os
from collections import defaultdict
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    inline,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from credlens.execution.frames import create_literal_df, union_by_name
from credlens.execution.joins import filter_by_keys
from credlens.execution.scratch import materialize, staged
from credlens.llm.columns import make_text_udf
from credlens.llm.cuckoo import SHARD_BUCKETS, ShardedFilter

MIN_DOCUMENTS = 10
MIN_CHARS = 1

_SETTINGS_SCHEMA = "n_shards long, n_buckets long, min_documents long, min_chars long, shard_buckets long"


@dataclass(frozen=True)
class LineIndex:
    """Immutable index of frequent line keys. Updates return a new index and leave this one valid.

    ``references`` holds the distinct ``keys`` of every inserted row with their line numbers, and
    ``counts`` holds ``n_documents`` per ``key``. A line repeated within a document counts once, but
    duplicate rows are counted separately. Normalized lines shorter than ``min_chars`` code points
    are never counted or dropped.
    """

    references: DataFrame
    counts: DataFrame
    frequent: ShardedFilter
    min_documents: int
    min_chars: int
    shard_buckets: int

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        min_documents: int = MIN_DOCUMENTS,
        min_chars: int = MIN_CHARS,
        shard_buckets: int = SHARD_BUCKETS,
    ) -> "LineIndex":
        """Build an index from an initial, possibly empty, set of documents."""
        if min_documents < 1:
            raise ValueError("min_documents must be positive")
        references = materialize(
            _extract_line_references(documents, min_chars), "line-references"
        )
        counts = (
            _build_count_deltas(references, 1)
            .groupBy("key")
            .agg(F.sum("change").alias("n_documents"))
        )
        counts = materialize(counts, "line-counts")
        cuckoo_filter = ShardedFilter.build(
            _filter_by_min_documents(counts, min_documents), shard_buckets
        )
        return cls(
            references, counts, cuckoo_filter, min_documents, min_chars, shard_buckets
        )

    def insert(self, documents: DataFrame) -> "LineIndex":
        """Add documents to the index without rereading previously inserted texts."""
        new_references = materialize(
            _extract_line_references(documents, self.min_chars), "line-references"
        )
        return self._recounted(
            self.references.unionByName(new_references),
            _build_count_deltas(new_references, 1),
        )

    def delete(self, doc_ids: DataFrame) -> "LineIndex":
        """Remove all rows with the given ``doc_id`` values from the index; no text is required.

        A null id matches rows with a null id. Unknown and duplicate ids are ignored.
        """
        deleted_ids = materialize(
            doc_ids.select(col("doc_id").alias("gone")).distinct(), "deleted-ids"
        )
        join_condition = col("identity.doc_id").eqNullSafe(col("gone"))
        removed, remaining = (
            self.references.join(deleted_ids, join_condition, how)
            for how in ("semi", "anti")
        )
        return self._recounted(
            materialize(remaining, "line-references"), _build_count_deltas(removed, -1)
        )

    def strip(self, documents: DataFrame) -> DataFrame:
        """Drop lines with a frequent key from ``text`` and add ``n_lines`` and ``n_dropped``.

        Text is split on line feeds, and the remaining lines are rejoined unchanged. Null or empty
        text counts as one empty line and is left as is. If all lines are dropped, the text becomes
        empty. Every row is returned with its other columns, whether or not it has been indexed.
        """
        with staged(
            _extract_line_references(documents, self.min_chars), "line-references"
        ) as references:
            return _strip_lines(self, documents, references)

    def save(self, path: str | os.PathLike) -> None:
        """Write the index to a new directory. Settings are written last as a completion marker."""
        self.references.write.parquet(f"{path}/references")
        self.counts.write.parquet(f"{path}/counts")
        self.frequent.shards.write.parquet(f"{path}/filter")
        filter_shape = self.frequent.n_shards, self.frequent.n_buckets
        settings = [
            (*filter_shape, self.min_documents, self.min_chars, self.shard_buckets)
        ]
        spark = self.counts.sparkSession
        create_literal_df(spark, settings, _SETTINGS_SCHEMA).write.parquet(
            f"{path}/settings"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str | os.PathLike) -> "LineIndex":
        """Load a saved index for further inserts, deletes and line stripping."""
        settings, references, counts, shards = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("settings", "references", "counts", "filter")
        )
        n_shards, n_buckets, *options = settings.first()
        return cls(
            references, counts, ShardedFilter(shards, n_shards, n_buckets), *options
        )

    def _recounted(self, references: DataFrame, deltas: DataFrame) -> "LineIndex":
        previous_count, delta = (
            coalesce(F.sum(name), lit(0)) for name in ("n_documents", "change")
        )
        merged = union_by_name([self.counts, deltas]).groupBy("key")
        merged = merged.agg(
            previous_count.alias("before"),
            (previous_count + delta).alias("n_documents"),
        )
        merged = materialize(merged, "line-counts")
        counts = _filter_by_min_documents(merged, 1).select("key", "n_documents")
        frequent_keys = _filter_by_min_documents(counts, self.min_documents)

        is_frequent = col("n_documents") >= self.min_documents
        changed_keys = merged.filter(
            is_frequent != (col("before") >= self.min_documents)
        )
        cuckoo_filter = None
        if frequent_keys.count() <= self.frequent.capacity():
            cuckoo_filter = self.frequent.changed(
                changed_keys.select("key", is_frequent.alias("present"))
            )
        cuckoo_filter = cuckoo_filter or ShardedFilter.build(
            frequent_keys, self.shard_buckets
        )
        return replace(
            self, references=references, counts=counts, frequent=cuckoo_filter
        )


def drop_frequent_lines(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Index the documents and drop their frequent lines in one call; see ``LineIndex.strip``."""
    index = LineIndex.build(documents, min_documents, min_chars)
    return _strip_lines(index, documents, index.references)


def _strip_lines(
    index: LineIndex, documents: DataFrame, references: DataFrame
) -> DataFrame:
    keys = references.select("identity", inline("keys"))
    with staged(index.frequent.probe(keys), "suspect-lines") as candidates:
        frequent_keys = _filter_by_min_documents(index.counts, index.min_documents)
        confirmed = filter_by_keys(candidates, frequent_keys, "key").groupBy("identity")
        lines_to_drop = confirmed.agg(flatten(collect_set("lines")).alias("dropped"))
        lines_to_drop = materialize(lines_to_drop, "dropped-lines")

    keyed_documents = documents.drop("n_lines", "n_dropped").select(
        _document_key().alias("identity"), struct("*").alias("original")
    )
    text = col("original.text")
    n_lines = size("lines")
    retained_indices = array_except(sequence(lit(0), n_lines - 1), "dropped")
    stripped_text = array_join(
        transform(retained_indices, lambda i: col("lines")[i]), "\n"
    )
    return (
        keyed_documents.join(lines_to_drop, "identity", "left")
        .withColumn("lines", split(coalesce(text, lit("")), "\n"))
        .select(
            col("original")
            .withField("text", coalesce(stripped_text, text))
            .alias("stripped"),
            n_lines.cast("long").alias("n_lines"),
            coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
        )
        .select("stripped.*", "n_lines", "n_dropped")
    )


def _document_key() -> Column:
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("digest")
    )


def _filter_by_min_documents(counts: DataFrame, threshold: int) -> DataFrame:
    return counts.filter(col("n_documents") >= threshold)


def _build_count_deltas(references: DataFrame, delta: int) -> DataFrame:
    return references.select(
        explode("keys.key").alias("key"), lit(delta).alias("change")
    )


def _extract_line_references(documents: DataFrame, min_chars: int) -> DataFrame:
    line_keys_udf = make_text_udf(
        partial(_compute_line_keys, min_chars),
        "array<struct<key binary, lines array<int>>>",
    )
    return documents.select(
        _document_key().alias("identity"), line_keys_udf("text").alias("keys")
    )


def _compute_line_keys(min_chars: int, texts: pa.Array) -> pa.Array:
    keys_per_text = []
    for text in texts.cast(pa.large_binary()).to_pylist():
        lines_by_key = defaultdict(list)
        for line_number, line in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
            if len(line.decode()) >= min_chars:
                lines_by_key[xxhash.xxh3_128_digest(line)].append(line_number)
        keys_per_text.append(list(lines_by_key.items()))
    return pa.array(
        keys_per_text,
        pa.list_(pa.struct({"key": pa.binary(), "lines": pa.list_(pa.int32())})),
    )
