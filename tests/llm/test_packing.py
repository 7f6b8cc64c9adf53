from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from credlens.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack,
    plan_slots,
)
from tests.llm.support import make_edge_case_documents, generate_text, table
from tests.support.comparison import assert_same_rows


def best_fit_decreasing(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in loads if load + length <= capacity]
        if candidate_loads:
            loads.remove(max(candidate_loads))
        loads.append(max(candidate_loads, default=0) + length)
    return sorted(loads)


def validate_and_get_bin_loads(placements):
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert sorted(loads) == list(range(len(loads)))
    return sorted(loads.values())


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_plan_matches_best_fit_decreasing(histogram):
    placements = [
        (
            run.first_sequence + n // run.per_sequence,
            run.first_offset + n % run.per_sequence * run.length,
            run.length,
        )
        for run in plan_slots(histogram, 30)
        for n in range(run.n_slots)
    ]
    assert Counter(length for *_, length in placements) == histogram
    assert validate_and_get_bin_loads(placements) == best_fit_decreasing(
        Counter(histogram).elements(), 30
    )


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(plan_slots({n: 10**13 // n + n for n in range(1, 1025)}, 1024)) < 8 * 1024
    )


def test_splits_and_packs_edge_case_documents_without_token_loss(
    spark, encoder, tokenizer, without_broadcasts
):
    rows = (
        make_edge_case_documents()
        + [(n, generate_text(n, n % 70)) for n in range(20, 200)]
        + [(500, "same")] * 150
    )
    packed = pack(tokenize_and_split(table(spark, rows), encoder, 128), 128)
    pieces = packed.collect()
    expected = []
    for doc_id, text in rows:
        ids = np.array(tokenizer.encode(text or "").ids + [2], "<u4")
        starts = [0, *range((len(ids) - 1) % 128 + 1, len(ids), 128)]
        for piece_index, tokens in enumerate(np.split(ids, starts[1:])):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    starts[piece_index],
                    len(tokens),
                    tokens.tobytes(),
                )
            )
    assert_same_rows([piece[:5] for piece in pieces], expected)
    placements = [(piece.sequence_id, piece.offset, piece.length) for piece in pieces]
    assert validate_and_get_bin_loads(placements) == best_fit_decreasing(
        [piece.length for piece in pieces], 128
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert all(sequences[p.sequence_id].startswith(p.ids, 4 * p.offset) for p in pieces)


def test_pack_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    schema = "doc_id long, piece int, length int"
    (row,) = pack(table(spark, [(None, None, 5)], schema)).collect()
    assert (row.sequence_id, row.offset, row.rank, row.payload) == (
        0,
        0,
        "extra",
        "extra",
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack(table(spark, [(1, 0, None), (2, 0, 0), (3, 0, 1025)], schema))


def test_empty_input_returns_no_sequences(spark, encoder):
    assert pack(tokenize_and_split(table(spark, []), encoder)).isEmpty()
