"""Encode full texts as token ids using a Hugging Face ``tokenizers`` file."""

import json
import os
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from credlens.llm.columns import split_ranges_by_size, sizes_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
TOKEN_DTYPE = np.dtype("<u4")
ENCODE_BYTES = 3 * 2**20

_REMEMBERED_WORDS = 850_000
_WORDS_PER_LINE = 128
_BYTES_PER_ENCODE_CALL = 32 * 2**10


class TextEncoder:
    """Tokenizes texts in Spark tasks, appending ``end_id`` to each but no other special tokens.

    The tokenizer file (default: ``$TOKENIZER_DIR/byte_bpe_50k.json``) is read once and broadcast.
    A plain byte-level tokenizer never merges a word with the space or punctuation after it. For
    such tokenizers, each Python worker keeps a bounded cache of token ids per word and tokenizes
    only cache misses, which produces the same ids several times faster.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | os.PathLike | None = None,
        end_id: int = EOS_TOKEN_ID,
    ) -> None:
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        config_json = path.read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(config_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        byte_lengths = (
            _token_byte_lengths(tokenizer)
            if _supports_per_word_encoding(json.loads(config_json))
            else None
        )
        # Workers reuse broadcast values, so the word cache persists across tasks.
        cache = dict.fromkeys(["words", "ids"], pa.array([], pa.large_binary()))
        self._shared = spark.sparkContext.broadcast((tokenizer, byte_lengths, cache))
        self._end_id = end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's token count. Texts must be non-null."""
        tokenizer, byte_lengths, cache = self._shared.value
        if byte_lengths is None:
            ids, offsets = _encode_full_texts(tokenizer, texts)
        else:
            ids, offsets = _encode_with_word_cache(
                tokenizer, byte_lengths, cache, texts
            )
        return np.insert(ids, offsets[1:], self._end_id), np.diff(offsets) + 1


def _supports_per_word_encoding(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
        and config["model"].get("type") == "BPE"
        and sum(len(token) == 1 for token in config["model"]["vocab"]) == 256
        and not any(
            config["model"].get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            re.fullmatch(r"[<|>\w]+", added_token["content"], re.ASCII)
            and not (added_token["lstrip"] or added_token["rstrip"])
            for added_token in config["added_tokens"]
        )
    )


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, indexed by id. Byte-level tokens have one character per byte."""
    vocabulary = tokenizer.get_vocab()
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return byte_lengths


def _to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _slice_by_offsets(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``items`` at ``offsets`` into an Arrow binary array without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _is_space_or_newline(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == ord("\n"))


def _is_definitely_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a conservative non-whitespace mask, valid at the last byte of each character."""
    # In UTF-8, the second-to-last byte of any non-ASCII whitespace character is at most 0xC2.
    return (data > ord(" ")) & ((data < 0x80) | (np.roll(data, 1) > 0xC2))


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token can span.

    These are text boundaries, spaces or newlines after a word, and periods or commas after a letter.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        _is_definitely_non_whitespace(data)[:-1] & _is_space_or_newline(data)[1:]
    )
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _encode_full_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and the offsets that delimit each text."""
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    strings = texts.cast(pa.large_string()).to_pylist()
    id_chunks = [np.empty(0, TOKEN_DTYPE)]
    token_counts = []
    for start, end in split_ranges_by_size(
        np.diff(_to_bytes_and_offsets(texts)[1]), _BYTES_PER_ENCODE_CALL
    ):
        encodings = tokenizer.encode_batch_fast(
            strings[start:end], add_special_tokens=False
        )
        id_chunks.append(
            np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_DTYPE
            )
        )
        token_counts += map(len, encodings)
    return np.concatenate(id_chunks), sizes_to_offsets(token_counts)


def _encode_with_word_cache(
    tokenizer: Tokenizer,
    byte_lengths: np.ndarray,
    cache: dict[str, pa.Array],
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the same result as ``_encode_full_texts``, using and updating the word cache."""
    data, text_offsets = _to_bytes_and_offsets(texts)
    word_offsets = _find_word_boundaries(data, text_offsets)
    # Frequent words tend to be seen first, so keep the older half when the cache is full.
    n_cached = len(cache["words"])
    n_cached = n_cached if n_cached <= _REMEMBERED_WORDS else _REMEMBERED_WORDS // 2
    words = pa.concat_arrays(
        [cache["words"][:n_cached], _slice_by_offsets(data, word_offsets)]
    )
    words = words.dictionary_encode()
    new_ids = _encode_words(tokenizer, byte_lengths, words.dictionary[n_cached:])
    cache.update(
        words=words.dictionary, ids=pa.concat_arrays([cache["ids"][:n_cached], new_ids])
    )
    id_bytes, id_offsets = _to_bytes_and_offsets(
        cache["ids"].take(words.indices[n_cached:])
    )
    return (
        id_bytes.view(TOKEN_DTYPE),
        id_offsets[np.searchsorted(word_offsets, text_offsets)] // TOKEN_DTYPE.itemsize,
    )


def _encode_words(
    tokenizer: Tokenizer, byte_lengths: np.ndarray, words: pa.Array
) -> pa.Array:
    """Return each word's token ids. Most words are concatenated, encoded, then split by byte offset."""
    data, offsets = _to_bytes_and_offsets(words)
    can_concat = (
        _is_space_or_newline(data[offsets[:-1]])
        & _is_definitely_non_whitespace(data)[offsets[1:] - 1]
    )
    data, offsets = _to_bytes_and_offsets(words.filter(can_concat))
    ids, _ = _encode_full_texts(
        tokenizer,
        _slice_by_offsets(data, np.append(offsets[::_WORDS_PER_LINE], len(data))),
    )
    concat_ids = _slice_by_offsets(
        ids, np.searchsorted(sizes_to_offsets(byte_lengths[ids]), offsets)
    )
    standalone_ids = _slice_by_offsets(
        *_encode_full_texts(tokenizer, words.filter(~can_concat))
    )
    inverse_permutation = np.argsort(np.argsort(~can_concat, kind="stable"))
    return pa.concat_arrays([concat_ids, standalone_ids]).take(inverse_permutation)
