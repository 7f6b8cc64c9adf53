"""Data selection by cross-entropy difference (Moore and Lewis, 2010).

The target and background n-gram models share their order, interpolation weights and vocabulary:
all words in both corpora, an end-of-text token and an unknown-word token. Every n-gram of every
document is counted, with no pruning. Scoring is leave-one-out: a document's own counts are
subtracted from both models, so that neither rewards memorization.

The models stay distributed. Documents are stored in blocks of bounded size, and each block uses a
``CountExchange`` to send its distinct n-gram counts and receive the corpus-wide totals. A block
emits each n-gram once regardless of frequency, and no task aggregates it from very many blocks.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from credlens.execution.frames import union_by_name
from credlens.execution.scratch import materialize, staged
from credlens.execution.tasks import Batches, map_batches, map_groups
from credlens.llm.columns import sizes_to_offsets, iter_text_chunks
from credlens.llm.count_exchange import CountExchange
from credlens.llm.hashing import extend_ngram_hashes, hash_words
from credlens.llm.packets import PACKET_SCHEMA

# Interpolation weight of each n-gram order against the lower orders, starting with unigrams.
INTERPOLATION = (0.95, 0.5)
BLOCK_BYTES = 3 * 2**20

_BLOCKS_PER_SHARD = 3
_BOUNDARY_TOKEN = np.uint64(0)
_WORD_FLAG = np.uint64(1)
_CORPORA = ("target", "background")


def cross_entropy_difference(
    documents: DataFrame,
    in_target: Column,
    in_background: Column | None = None,
    interpolation: Sequence[float] = INTERPOLATION,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` per row.

    Losses are in bits per token. The score is target loss minus background loss, so lower means
    closer to the target. ``in_target`` and ``in_background`` select each model's training rows;
    null is treated as false, and the background defaults to all rows. Rows in neither corpus are
    still scored. The model order is the number of ``interpolation`` weights.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended,
    so null or empty text has one token. Duplicate rows are counted separately and affect each
    other's scores. A model with no other training document is uniform over the vocabulary.
    """
    if not interpolation or not all(0 <= weight < 1 for weight in interpolation):
        raise ValueError("each order needs an interpolation weight from 0 to below 1")
    conditions = (in_target, lit(True) if in_background is None else in_background)
    rows = documents.select(
        col("doc_id").cast("long"),
        "text",
        *(
            coalesce(cond, lit(False)).alias(name)
            for cond, name in zip(conditions, _CORPORA)
        ),
    )
    packed = map_batches(
        rows, partial(_serialize_blocks, block_bytes), "rows binary, n_bytes long"
    )
    with staged(
        packed.withColumn("block", monotonically_increasing_id()), "lm-blocks"
    ) as blocks:
        losses = _compute_block_losses(blocks, tuple(interpolation), block_bytes)
    return losses.withColumn("score", col("target_loss") - col("background_loss"))


def _compute_block_losses(
    blocks: DataFrame, interpolation: Sequence[float], block_bytes: int
) -> DataFrame:
    order = len(interpolation)
    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    n_blocks, n_bytes = blocks.agg(count("*"), zeroifnull(F.sum("n_bytes"))).first()
    n_shards = max(
        ceil(order * n_bytes / (block_bytes * _BLOCKS_PER_SHARD)), parallelism
    )
    exchange = CountExchange.between(n_blocks, n_shards, len(_CORPORA))

    requests = map_batches(
        blocks, partial(_count_block_ngrams, order, exchange), PACKET_SCHEMA
    )
    with exchange.answered(requests, _corpus_sizes) as (responses, sizes):
        losses = map_groups(
            union_by_name([blocks.select("block", "rows"), responses]),
            ["block"],
            partial(_score_block, interpolation, sizes, exchange),
            "doc_id long, n_tokens long, target_loss double, background_loss double",
        )
        return materialize(losses, "lm-scores")


class _BlockNGrams:
    """The n-grams of every order that end at each token of a block.

    Each text is treated as a circular sequence of its words plus enough boundary tokens to fill a
    context. An n-gram's context count then equals its occurrence count, so one count serves both.
    """

    def __init__(self, serialized: bytes, order: int) -> None:
        self.rows = pa.ipc.open_stream(serialized).read_next_batch()
        words, self.n_words = hash_words(self.rows["text"])
        n_boundaries = max(order - 1, 1)
        tokens = np.insert(
            words, np.repeat(np.cumsum(self.n_words), n_boundaries), _BOUNDARY_TOKEN
        )
        self.edges = sizes_to_offsets(self.n_words + n_boundaries)
        self.owners = np.repeat(np.arange(len(self.rows)), np.diff(self.edges))
        self.previous = np.arange(-1, len(tokens) - 1)
        self.previous[self.edges[:-1]] = self.edges[1:] - 1

        hashes = [tokens | _WORD_FLAG]
        for _ in range(1, order):
            hashes.append(
                extend_ngram_hashes(hashes[-1][self.previous], tokens) & ~_WORD_FLAG
            )
        self.keys, key_indices = np.unique(np.concatenate(hashes), return_inverse=True)
        self.places = key_indices.reshape(order, -1)

    def members(self, corpus: str) -> np.ndarray:
        """Return a mask of the tokens whose document belongs to ``corpus``."""
        return self.rows[corpus].to_numpy(zero_copy_only=False)[self.owners]

    def own_counts(self, key_indices: np.ndarray) -> np.ndarray:
        """Return the within-document count of each token's n-gram."""
        doc_ngram_keys = self.owners * len(self.keys) + key_indices
        _, inverse, counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        return counts[inverse]


def _serialize_blocks(block_bytes: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for chunk in iter_text_chunks(batches, block_bytes):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
            writer.write_batch(chunk)
        yield pa.record_batch(
            {"rows": [sink.getvalue().to_pybytes()], "n_bytes": [chunk.nbytes]}
        )


def _count_block_ngrams(
    order: int, exchange: CountExchange, batches: Batches
) -> Batches:
    for batch in batches:
        for block, serialized in zip(batch["block"].to_pylist(), batch["rows"]):
            ngrams = _BlockNGrams(serialized.as_py(), order)
            counts = (
                np.bincount(
                    ngrams.places[:, ngrams.members(corpus)].ravel(),
                    None,
                    len(ngrams.keys),
                )
                for corpus in _CORPORA
            )
            yield exchange.ask(block, ngrams.keys, *counts)


def _corpus_sizes(keys: np.ndarray, totals: np.ndarray) -> list[int]:
    """Return the number of distinct unigrams, followed by their token count in each corpus."""
    unigram_totals = totals[:, (keys & _WORD_FLAG) > 0]
    return [unigram_totals.shape[1], *unigram_totals.sum(axis=1).tolist()]


def _score_block(
    interpolation: Sequence[float],
    sizes: list[int],
    exchange: CountExchange,
    block: pa.Table,
) -> pa.Table:
    ngrams = _BlockNGrams(block["rows"].drop_null()[0].as_py(), len(interpolation))
    vocab_size, *corpus_tokens = sizes
    doc_counts = [ngrams.own_counts(key_indices) for key_indices in ngrams.places]
    doc_lengths = np.diff(ngrams.edges)[ngrams.owners]
    n_tokens = ngrams.n_words + 1
    is_scored = (
        np.arange(len(ngrams.owners)) < (ngrams.edges[:-1] + n_tokens)[ngrams.owners]
    )

    result = {"doc_id": ngrams.rows["doc_id"], "n_tokens": n_tokens}
    for corpus, ngram_totals, total_tokens in zip(
        _CORPORA, exchange.totals(block), corpus_tokens
    ):
        in_corpus = ngrams.members(corpus)
        prob = np.full(len(in_corpus), 1 / (vocab_size + 1))
        context_counts = total_tokens - in_corpus * doc_lengths
        for weight, key_indices, held_out in zip(
            interpolation, ngrams.places, doc_counts
        ):
            counts = ngram_totals[key_indices] - in_corpus * held_out
            prob += (
                weight * (context_counts > 0) * (counts / context_counts.clip(1) - prob)
            )
            context_counts = counts[ngrams.previous]
        result[f"{corpus}_loss"] = (
            np.bincount(ngrams.owners, -np.log2(prob) * is_scored) / n_tokens
        )
    return pa.table(result)
