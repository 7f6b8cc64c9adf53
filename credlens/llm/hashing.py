"""64-bit hashing of words and word n-grams."""

from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash

# The increment and the multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to pseudorandom unsigned 64-bit values."""
    mixed = values.astype(np.uint64) + _INCREMENT
    for multiplier in _MULTIPLIERS:
        mixed ^= mixed >> np.uint64(30)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Return the hash of each n-gram extended by one word."""
    return mix64(ngram_hashes) ^ word_hashes


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words, in order, and the word count of each text.

    Texts are split on ASCII whitespace, and only A to Z are lowercased.
    """
    words = [text.lower().split() for text in texts.cast(pa.large_binary()).to_pylist()]
    word_counts = np.fromiter(map(len, words), np.int64, len(words))
    hashes = map(xxhash.xxh3_64_intdigest, chain.from_iterable(words))
    return np.fromiter(hashes, np.uint64, word_counts.sum()), word_counts


def hash_to_shard(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition hashes into equal-width shards, preserving hash order across shards."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).astype(
        np.int64
    )
