"""Document fingerprints from a randomized embedding of edit distance into Hamming distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a text. Each
step emits the current character, then advances or stays according to a random bit indexed by step
and character. All texts use the same bits, so after an edit two walks diverge only until they
realign on matching characters. A small edit distance therefore gives a small Hamming distance.

A fingerprint stores one byte for each of 64 sampled steps in each of four walks over the full text.
Steps are reservoir-sampled with the same draws for all texts, so texts of any length are
comparable. LSH banding generates near-duplicate candidates, and exact edit distance verifies them.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    shiftright,
    size,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from credlens.execution.joins import skew_aware_join
from credlens.execution.scratch import materialize, staged
from credlens.llm.columns import sizes_to_offsets, make_text_udf
from credlens.llm.hashing import mix64
from credlens.llm.linking import label_components, with_component_id, with_node_id

NUM_WALKS = 4
SAMPLES_PER_WALK = 64
SAMPLES_PER_BAND = 8
MAX_EDITS = 16

_CHUNK_BYTES = 6 * 2**20
_ALPHABET_SIZE = 256
_SCALAR_WALK_THRESHOLD = 24
_PADDING_BYTE = b"\0"


def fingerprint(text: Column | str, seed: int = 0) -> Column:
    """Compute a deterministic 256-byte fingerprint, which is all zeros for null or empty text."""
    return make_text_udf(partial(_compute_fingerprints, seed), "binary", _CHUNK_BYTES)(
        text
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of sampled steps at which two fingerprints match, from 0 to 1.

    Steps past the end of both texts are ignored, and two empty texts have similarity 1.
    Unrelated texts match by chance, at about the same rate as their individual characters.
    """

    def count_matches(acc: Column, position: Column) -> Column:
        left_byte, right_byte = (
            substring(value, position, 1) for value in (left, right)
        )
        match_increment = when(left_byte == lit(_PADDING_BYTE), 0).otherwise(2**16 + 1)
        return acc + when(left_byte == right_byte, match_increment).otherwise(1)

    def to_ratio(acc: Column) -> Column:
        return coalesce(try_divide(shiftright(acc, 16), acc % 2**16), lit(1.0))

    return aggregate(
        sequence(lit(1), lit(NUM_WALKS * SAMPLES_PER_WALK)),
        lit(0),
        count_matches,
        to_ratio,
    )


def band_keys(fingerprint_col: Column) -> Column:
    """Return LSH keys for each walk's first band and every other band that lies within the text."""

    def hash_band(offset: Column) -> Column:
        band = substring(fingerprint_col, offset + 1, SAMPLES_PER_BAND)
        is_within_text = substring(band, SAMPLES_PER_BAND, 1) != lit(_PADDING_BYTE)
        return when(
            is_within_text | (offset % SAMPLES_PER_WALK == 0), xxhash64(offset, band)
        )

    band_offsets = sequence(
        lit(0), lit(NUM_WALKS * SAMPLES_PER_WALK - 1), lit(SAMPLES_PER_BAND)
    )
    return array_compact(transform(band_offsets, hash_band))


def cluster_by_edit_distance(
    documents: DataFrame,
    max_edits: int = MAX_EDITS,
    seed: int = 0,
    block_bytes: int = 2**24,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``component_id``, the smallest id in its cluster.

    Two texts are linked if they share an LSH band and their edit distance in code points is at most
    ``max_edits``. There are no false positives, and identical texts, including null or empty ones,
    are always linked. Banding can miss a pair, most likely when many edits are spread over a short
    text. Rows with a null or duplicate id are still matched on their text. Each task holds about
    ``block_bytes`` of text at a time.
    """
    nodes = with_node_id(documents, "doc_id", "text").fillna({"text": ""})
    distinct_nodes = nodes.select("node", "text").dropDuplicates(["node"])
    fingerprinted = distinct_nodes.withColumn("bands", fingerprint("text", seed))
    with staged(
        fingerprinted.withColumn("bands", band_keys(col("bands"))), "banded"
    ) as texts:
        cost = (octet_length("text") + 64 * size("bands")).alias("cost")
        bands = texts.select("node", cost, explode("bands").alias("band"))
        buckets = bands.groupBy("band").agg(
            F.min("node").alias("group"), F.count("*").alias("n")
        )
        shared_bands = materialize(buckets.filter("n > 1").drop("n"), "shared-bands")
        members = (
            skew_aware_join(bands, shared_bands, "band")
            .select("group", "node", "cost")
            .distinct()
        )
        labels = label_components(
            members, texts, partial(BandSearch, max_edits), block_bytes
        )
    return with_component_id(nodes.drop("text"), labels, "doc_id").select(
        "doc_id", "component_id"
    )


class BandSearch:
    """LSH index of the texts in a tile, keyed by band."""

    def __init__(self, max_edits: int, rows: list[dict]) -> None:
        self._rows, self._max_edits = rows, max_edits
        self._buckets = defaultdict(list)
        for row_idx, row in enumerate(rows):
            for band in row["bands"]:
                self._buckets[band].append(row_idx)

    def matches(self, query: int, is_eligible: Callable[[int], bool]) -> Iterator[int]:
        """Yield indices of eligible texts that share a band with the query and pass verification."""
        text, seen = self._rows[query]["text"], set()
        for band in self._rows[query]["bands"]:
            for candidate in self._buckets[band]:
                if candidate not in seen and is_eligible(candidate):
                    seen.add(candidate)
                    if is_within_edit_distance(
                        text, self._rows[candidate]["text"], self._max_edits
                    ):
                        yield candidate


def is_within_edit_distance(source: str, target: str, max_edits: int) -> bool:
    """Check whether the edit distance is at most ``max_edits``, using Ukkonen's algorithm."""
    final_diagonal = len(target) - len(source)
    furthest = {0: -1}
    for edits_left in range(max_edits, -1, -1):
        edits_used = max_edits - edits_left
        next_furthest = {}
        min_diagonal = max(-edits_used, final_diagonal - edits_left, -len(source))
        max_diagonal = min(edits_used, final_diagonal + edits_left, len(target))
        for diagonal in range(min_diagonal, max_diagonal + 1):
            row = max(
                furthest.get(diagonal, -2) + 1,
                furthest.get(diagonal + 1, -2) + 1,
                furthest.get(diagonal - 1, -1),
            )
            end = min(len(source), len(target) - diagonal)
            row, stride = min(row, end), 1
            while stride := min(stride, end - row):
                if target.startswith(source[row : row + stride], row + diagonal):
                    row, stride = row + stride, 2 * stride
                else:
                    stride //= 2
            next_furthest[diagonal] = row
        if next_furthest.get(final_diagonal) == len(source):
            return True
        furthest = next_furthest
    return False


def generate_random_draws(seed: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield random bits, indexed by step, walk and symbol, and a sample mask per 64-step round.

    Step ``i`` of round ``r`` replaces reservoir sample ``i`` with probability ``1 / r``.
    """
    rng = np.random.PCG64(seed)
    for round_num in count(1):
        raw = rng.random_raw(
            SAMPLES_PER_WALK * NUM_WALKS * _ALPHABET_SIZE // 64
        ).astype("<u8", copy=False)
        coins = np.unpackbits(raw.view(np.uint8)).reshape(
            SAMPLES_PER_WALK, NUM_WALKS, _ALPHABET_SIZE
        )
        yield coins, rng.random_raw(SAMPLES_PER_WALK) % np.uint64(round_num) == 0


def _compute_fingerprints(seed: int, texts: pa.Array) -> pa.Array:
    """Fingerprint texts by running all walks in lockstep, sampling each until its text ends."""
    code_points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4")
    low, middle, high, _ = code_points.view(np.uint8).reshape(-1, 4).T
    symbols = (low ^ middle ^ high).tobytes() + bytes(SAMPLES_PER_WALK)
    offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())

    # For each walk and reservoir slot, track the last sampled step and the position at that step.
    sampled_steps, sampled_positions = np.full(
        (2, len(texts) * NUM_WALKS, SAMPLES_PER_WALK), -1
    )
    walk_ids = np.arange(len(sampled_steps))
    positions = np.repeat(offsets[:-1], NUM_WALKS)
    ends = np.repeat(offsets[1:], NUM_WALKS)
    for round_idx, (coins, sample_mask) in enumerate(generate_random_draws(seed)):
        is_active = positions < ends
        walk_ids = walk_ids[is_active]
        positions = positions[is_active]
        ends = ends[is_active]
        if not len(walk_ids):
            break
        walk_fn = (
            _walk_vectorized if len(walk_ids) > _SCALAR_WALK_THRESHOLD else _walk_scalar
        )
        paths = walk_fn(
            symbols, coins, walk_ids % NUM_WALKS * _ALPHABET_SIZE, positions
        )
        for step in sample_mask.nonzero()[0]:
            is_active = paths[step] < ends
            sampled_steps[walk_ids[is_active], step] = (
                round_idx * SAMPLES_PER_WALK + step
            )
            sampled_positions[walk_ids[is_active], step] = paths[step, is_active]
        positions = paths[-1]

    samples = np.zeros(sampled_steps.shape, np.uint8)
    is_sampled = sampled_steps >= 0
    samples[is_sampled] = (
        mix64(
            code_points[sampled_positions[is_sampled]]
            + (sampled_steps[is_sampled] << 21)
        )
        % 255
        + 1
    )
    return pa.array(
        [row.tobytes() for row in samples.reshape(len(texts), -1)], pa.binary()
    )


def _walk_vectorized(
    symbols: bytes, coins: np.ndarray, first_coins: np.ndarray, places: np.ndarray
) -> np.ndarray:
    """Return each walk's position before every step of a round and after the last step."""
    text = np.frombuffer(symbols, np.uint8)
    paths = [places]
    for step_coins in coins:
        paths.append(paths[-1] + step_coins.take(text.take(paths[-1]) + first_coins))
    return np.array(paths)


def _walk_scalar(
    symbols: bytes, coins: np.ndarray, first_coins: np.ndarray, places: np.ndarray
) -> np.ndarray:
    """Scalar version of ``_walk_vectorized``, faster once only the longest texts remain."""
    flat_coins, paths = coins.tobytes(), []
    for first_offset, position in zip(first_coins.tolist(), places.tolist()):
        paths.append(position)
        for step_offset in range(
            first_offset, len(flat_coins), NUM_WALKS * _ALPHABET_SIZE
        ):
            position += flat_coins[step_offset + symbols[position]]
            paths.append(position)
    return np.array(paths).reshape(len(places), -1).T
