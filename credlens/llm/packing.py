"""Best-fit packing of documents into training sequences, planned from a length histogram.

Best-fit decreasing treats pieces of equal length as interchangeable, so it can run on their counts
(Krell et al., "Efficient sequence packing without cross-contamination", 2021). The histogram and
the plan scale with sequence length, not corpus size. Each piece is then assigned the planned slot
that matches its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from credlens.execution.frames import create_literal_df
from credlens.execution.scratch import materialize
from credlens.execution.tasks import Batches, map_batches
from credlens.llm.columns import iter_text_chunks
from credlens.llm.running_totals import with_exclusive_running_totals
from credlens.llm.tokenizing import ENCODE_BYTES, TextEncoder

SEQUENCE_TOKENS = 1024

_PIECE_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "piece", "start", "length"], pa.int64())
    | {"piece": pa.int32(), "ids": pa.binary()}
)


class SlotRun(NamedTuple):
    """Slots for equal-length pieces in consecutive sequences, ``per_sequence`` slots in each."""

    length: int
    first_rank: int
    n_slots: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_split(
    documents: DataFrame, encoder: TextEncoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize the documents and split them into pieces of ``capacity`` tokens.

    Only a document's first piece may be shorter. Returns ``doc_id``, ``piece`` (0-based), ``start``
    (token offset in the document), ``length`` and ``ids`` (little-endian uint32). Null or empty
    text yields one piece containing only the end token. Rows with a null or duplicate ``doc_id``
    are split like any other.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    return map_batches(
        documents.select(col("doc_id").cast("long"), "text"),
        partial(_tokenize_and_split_batches, encoder, capacity),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    order: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Pack pieces into sequences, adding ``sequence_id`` and ``offset`` to each row.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Pieces of equal length
    are assigned slots by ``order``; ties and duplicate rows each get their own slot. Raises
    ``ValueError`` if any ``length`` is null or outside the range 1 to ``capacity``.
    """
    sort_keys = [f"key_{i}" for i in range(len(order))]
    materialized = materialize(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("payload"),
            col("length").cast("long"),
            *(col(column).alias(key) for column, key in zip(order, sort_keys)),
            monotonically_increasing_id().alias("row"),
        ),
        "pieces",
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    schema = ", ".join(f"{field} long" for field in SlotRun._fields)
    plan = create_literal_df(
        pieces.sparkSession, plan_slots(histogram, capacity), schema
    )

    ranked = with_exclusive_running_totals(
        materialized, ["length"], [*sort_keys, "row"], {"rank": lit(1)}
    )
    slot = col("rank") - col("first_rank")
    assigned = ranked.join(broadcast(plan), "length").filter(
        (slot >= 0) & (slot < col("n_slots"))
    )
    per_sequence = col("per_sequence")
    return assigned.select(
        "payload.*",
        (col("first_sequence") + call_function("div", slot, per_sequence)).alias(
            "sequence_id"
        ),
        (col("first_offset") + slot % per_sequence * col("length")).alias("offset"),
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Run best-fit decreasing bin packing on a histogram of piece lengths.

    Sequences with the same layout are tracked as one range of ids. Each length adds at most three
    ranges, and each full run more than halves a range's free space, so the plan has
    ``O(capacity * log2(capacity))`` runs.
    """
    runs, ranges, n_sequences = [], [], 0
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            best_fit_index = bisect_left(ranges, (length,))
            if best_fit_index < len(ranges):
                free_space, first_sequence, range_size = ranges.pop(best_fit_index)
            else:
                free_space = capacity
                first_sequence = n_sequences
                range_size = -(-remaining // (capacity // length))
                n_sequences += range_size
            per_sequence = min(free_space // length, remaining)
            n_used = min(range_size, remaining // per_sequence)
            n_slots = n_used * per_sequence
            runs.append(
                SlotRun(
                    length,
                    rank,
                    n_slots,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_slots
            insort(ranges, (free_space - per_sequence * length, first_sequence, n_used))
            if n_used < range_size:
                insort(
                    ranges, (free_space, first_sequence + n_used, range_size - n_used)
                )
    return runs


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces, returning ``sequence_id``, ``ids`` and piece start ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.offset").alias("offsets"),
        )
    )


def _tokenize_and_split_batches(
    encoder: TextEncoder, capacity: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, ENCODE_BYTES):
        pieces = []
        all_token_ids, token_counts = encoder.encode(chunk["text"])
        for doc_id, token_ids in zip(
            chunk["doc_id"].to_pylist(),
            np.split(all_token_ids, np.cumsum(token_counts)),
        ):
            for piece_index, end in enumerate(
                reversed(range(len(token_ids), 0, -capacity))
            ):
                start = max(end - capacity, 0)
                pieces.append(
                    (
                        doc_id,
                        piece_index,
                        start,
                        end - start,
                        token_ids[start:end].tobytes(),
                    )
                )
        yield pa.record_batch(list(zip(*pieces)), schema=_PIECE_SCHEMA)
