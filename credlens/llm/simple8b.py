"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of a word are a selector that sets how many equal-width codes are packed into
the other 60 bits, least significant first. A code is the token id plus one. Code 0 is an escape
that stops a rare large id from increasing the bit width of its neighbours: the value
``id - ESCAPE_THRESHOLD`` is stored in the block's escape words instead.

A block holds the code words for ``IDS_PER_BLOCK`` ids, followed by their escape words. Words never
span blocks, so given the segment offsets, any range of blocks can be decoded independently in a
single call.
"""

import numpy as np

from credlens.llm.columns import sizes_to_offsets

IDS_PER_BLOCK = 1024
ESCAPE_THRESHOLD = 2**15 - 1
WORD_DTYPE = np.dtype("<u8")

# Codes per word and bits per code for each of the 16 selectors.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_SELECTOR_SHIFT = np.uint64(60)


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 ids, returning the packed words and each block's (code, escape) word counts."""
    escape_indices = np.flatnonzero(ids >= ESCAPE_THRESHOLD)
    codes = ids.astype(np.uint32) + np.uint32(1)
    codes[escape_indices] = 0
    block_offsets = np.append(np.arange(0, len(ids), IDS_PER_BLOCK), len(ids))
    code_words, code_sizes = _pack_parts(codes, block_offsets)
    escape_words, escape_sizes = _pack_parts(
        ids[escape_indices] - ESCAPE_THRESHOLD,
        np.searchsorted(escape_indices, block_offsets),
    )
    segment_sizes = np.column_stack([code_sizes, escape_sizes])
    is_escape = _is_escape_word(segment_sizes)
    words = np.empty(len(is_escape), WORD_DTYPE)
    words[~is_escape], words[is_escape] = code_words, escape_words
    return words, segment_sizes


def decode(words: np.ndarray, segment_sizes: np.ndarray) -> np.ndarray:
    """Decode consecutive blocks into ids, given each block's (code, escape) word counts."""
    is_escape = _is_escape_word(segment_sizes)
    codes = _unpack(words[~is_escape])
    ids = codes - np.uint32(1)
    ids[codes == 0] = _unpack(words[is_escape]) + np.uint32(ESCAPE_THRESHOLD)
    return ids


def _is_escape_word(segment_sizes: np.ndarray) -> np.ndarray:
    return np.repeat(np.tile([False, True], len(segment_sizes)), segment_sizes.ravel())


def _densest_selectors(codes: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most codes into a word starting at each position."""
    selectors = np.full(len(codes), len(COUNTS) - 1, np.uint8)
    rolling_max, window_size = codes, 1
    for count, width in zip(COUNTS[-2::-1].tolist(), WIDTHS[-2::-1].tolist()):
        step, window_size = count - window_size, count
        rolling_max = np.maximum(rolling_max[:-step], rolling_max[step:])
        fits = rolling_max < 2**width
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _pack_parts(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily pack the segments delimited by ``offsets``, vectorized across segments.

    Return the packed words and the word count of each segment.
    """
    selectors = _densest_selectors(codes)
    is_word_start = np.zeros(len(codes), bool)
    positions, ends = offsets[:-1], offsets[1:]
    while (is_active := positions < ends).any():
        positions = positions[is_active]
        ends = ends[is_active]
        min_selectors = np.searchsorted(-COUNTS, positions - ends)
        selectors[positions] = current_selectors = np.maximum(
            selectors[positions], min_selectors
        )
        is_word_start[positions] = True
        positions = positions + COUNTS[current_selectors]

    word_starts = np.flatnonzero(is_word_start)
    selectors = selectors[word_starts]
    words = selectors.astype(WORD_DTYPE) << _SELECTOR_SHIFT
    for selector in np.flatnonzero(np.bincount(selectors)):
        indices = np.flatnonzero(selectors == selector)
        slots, shifts = _slot_layout(selector)
        words[indices] |= np.bitwise_or.reduce(
            codes[word_starts[indices] + slots].astype(WORD_DTYPE) << shifts
        )
    return words, np.diff(np.searchsorted(word_starts, offsets))


def _unpack(words: np.ndarray) -> np.ndarray:
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    offsets = sizes_to_offsets(COUNTS[selectors])
    codes = np.empty(offsets[-1], np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors)):
        indices = np.flatnonzero(selectors == selector)
        slots, shifts = _slot_layout(selector)
        codes[offsets[indices] + slots] = words[indices] >> shifts & np.uint64(
            2 ** WIDTHS[selector] - 1
        )
    return codes


def _slot_layout(selector: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a selector's slot indices and their bit offsets as column vectors."""
    slots = np.arange(COUNTS[selector])[:, None]
    return slots, (slots * WIDTHS[selector]).astype(np.uint64)
