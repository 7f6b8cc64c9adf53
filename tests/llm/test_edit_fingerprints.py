from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from credlens.llm import edit_fingerprints as edits
from credlens.llm.hashing import mix64
from tests.llm.support import (
    make_edge_case_documents,
    generate_text,
    compute_component_min_ids,
    table,
)
from tests.support.comparison import assert_same_rows


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for n, right_char in enumerate(right):
            row.append(
                min(
                    row[n] + 1,
                    prev_row[n + 1] + 1,
                    prev_row[n] + (left_char != right_char),
                )
            )
    return row[-1]


def compute_reference_fingerprint(text):
    samples = np.zeros((edits.NUM_WALKS, edits.SAMPLES_PER_WALK), np.uint8)
    for walk in range(edits.NUM_WALKS):
        draws = edits.generate_random_draws(0)
        position = 0
        step = 0
        while position < len(text):
            slot = step % edits.SAMPLES_PER_WALK
            code_point = ord(text[position])
            if slot == 0:
                advance_bits, sample_mask = next(draws)
            if sample_mask[slot]:
                samples[walk, slot] = (
                    mix64(np.array([code_point + (step << 21)]))[0] % 255 + 1
                )
            position += int(
                advance_bits[
                    slot, walk, (code_point ^ code_point >> 8 ^ code_point >> 16) & 255
                ]
            )
            step += 1
    return samples.tobytes()


def test_fingerprints_match_sequential_reference(spark):
    rows = make_edge_case_documents()
    result = table(spark, rows).select("doc_id", edits.fingerprint("text"))
    assert_same_rows(
        result,
        [(doc_id, compute_reference_fingerprint(text or "")) for doc_id, text in rows],
    )


def test_similarity_decreases_with_more_edits(spark):
    text = generate_text(1, 900)
    variants = [
        text,
        text[:300] + "an insertion" + text[300:],
        text[:2600] + generate_text(2, 450),
        generate_text(3, 900),
        "",
    ]
    pairs = table(
        spark,
        [(text, variant) for variant in variants] + [(None, "")],
        "text string, other string",
    )
    fingerprints = pairs.select(
        *(edits.fingerprint(name).alias(name) for name in ("text", "other"))
    )
    identical, shifted, half_shared, unrelated, one_empty, both_empty = (
        row[0]
        for row in fingerprints.select(
            edits.fingerprint_similarity(col("text"), col("other"))
        ).collect()
    )
    assert (identical, one_empty, both_empty) == (1, 0, 1)
    assert shifted > 0.7 > half_shared > 0.4 and unrelated < 0.25


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("ab🙂", max_size=12), st.text("ab🙂", max_size=12), st.integers(0, 8))
def test_is_within_edit_distance_matches_exact_distance(left, right, max_edits):
    assert edits.is_within_edit_distance(left, right, max_edits) == (
        edit_distance(left, right) <= max_edits
    )


def test_clusters_only_near_duplicates_within_max_edits(spark):
    texts = [generate_text(3, 200)] * 30
    for seed in range(20, 32):
        text = generate_text(seed, 250)
        texts += [
            text,
            text[:400] + text[401:],
            text[:900] + "é" + text[900:],
            text[:-40] + "#" * 40,
        ]
    rows = list(enumerate(texts, 100)) + make_edge_case_documents()
    ids, texts = [row[0] for row in rows], [row[1] or "" for row in rows]
    edges = [
        pair
        for pair in combinations(range(len(rows)), 2)
        if edits.is_within_edit_distance(texts[pair[0]], texts[pair[1]], 2)
    ]
    result = edits.cluster_by_edit_distance(
        table(spark, rows), max_edits=2, block_bytes=20_000
    )
    assert_same_rows(result, zip(ids, compute_component_min_ids(ids, edges)))


def test_empty_input_returns_no_clusters(spark):
    assert edits.cluster_by_edit_distance(table(spark, [])).isEmpty()
