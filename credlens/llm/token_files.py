"""Read and write a corpus as binary files of Simple-8b token ids, in ascending ``doc_id`` order.

A file consists of little-endian 64-bit integers:

    words          blocks encoded by ``credlens.llm.simple8b``
    word offsets   start offsets of each block's code words and escape words, plus the end offset
    id offsets     start offset of each document's token ids, plus the end offset
    doc ids        one per document, 0 for null
    trailer        counts of words, blocks, documents and leading null doc ids, then ``MAGIC``

Each task attempt writes to unique file names, and Spark commits a ``manifest`` table listing the
files from successful attempts. Executor loss therefore never leaves a partial or duplicate file
in the corpus. Tasks access the folder through PyArrow.
"""

import os
from collections.abc import Iterator
from functools import partial
from itertools import chain, count
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from credlens.execution.scratch import staged
from credlens.execution.sizing import get_shuffle_partitions
from credlens.execution.tasks import Batches, map_batches
from credlens.llm import simple8b
from credlens.llm.columns import (
    split_ranges_by_size,
    sizes_to_offsets,
    iter_text_chunks,
)
from credlens.llm.running_totals import with_exclusive_running_totals
from credlens.llm.tokenizing import ENCODE_BYTES, TOKEN_DTYPE, TextEncoder
from credlens.sources.storage import Location, resolve_arrow_filesystem

MAGIC = int.from_bytes(b"S8BTOK01", "little")
TOKENS_PER_FILE = 2**26

_INTEGER_DTYPE = np.dtype("<i8")
_TRAILER_INTEGERS = 5
_DECODE_BATCH_TOKENS = 2**18


def write_token_files(
    documents_df: DataFrame,
    folder: str | os.PathLike,
    encoder: TextEncoder,
    file_tokens: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize the documents and write them to files of about ``file_tokens`` tokens each.

    ``folder`` must not already contain a corpus. Documents are never split across files, regardless
    of length. Null or empty text is encoded as just the EOS token. Null doc ids sort first, and rows
    with duplicate ids are all written, ordered by text hash. Empty input produces an empty manifest.
    """
    target = Location(documents_df.sparkSession, folder)
    if (target / "manifest").exists():
        raise FileExistsError(f"{target.uri} already holds a corpus")
    keyed_df = documents_df.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("tie")
    )
    sorted_df = keyed_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    file_stats_df = map_batches(
        sorted_df,
        partial(_write_partition, target.uri, encoder, file_tokens),
        "file string, n_documents long, n_tokens long",
    )
    with staged(file_stats_df, "token-files") as staged_df:
        manifest_df = with_exclusive_running_totals(
            staged_df, [], ["file"], {"start": col("n_tokens")}
        )
        manifest_df.write.parquet((target / "manifest").uri)


def read_token_files(spark: SparkSession, folder: str | os.PathLike) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit token ids.
    """
    source = Location(spark, folder)
    manifest_df = spark.read.parquet((source / "manifest").uri).select("file", "start")
    return map_batches(
        manifest_df.repartitionByRange(get_shuffle_partitions(spark), "file"),
        partial(_read_token_files, source.uri),
        "doc_id long, start long, n_tokens long, ids binary",
    )


class TokenFile:
    """Random-access reader for the token ids and documents in an open token file."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        trailer_offset = source.size() // _INTEGER_DTYPE.itemsize - _TRAILER_INTEGERS
        if (
            trailer_offset < 0
            or self._read(trailer_offset, _TRAILER_INTEGERS)[-1] != MAGIC
        ):
            raise ValueError("not a whole token file")
        n_words, n_blocks, n_documents, n_nulls, _ = self._read(
            trailer_offset, _TRAILER_INTEGERS
        )
        self._word_offsets, self.id_offsets, doc_ids = np.split(
            self._read(n_words, trailer_offset - n_words),
            np.cumsum([2 * n_blocks + 1, n_documents + 1]),
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_documents) < n_nulls)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)``, reading only the blocks needed."""
        start_block, offset_in_block = divmod(start, simple8b.IDS_PER_BLOCK)
        end_block = -(-end // simple8b.IDS_PER_BLOCK)
        offsets = self._word_offsets[2 * start_block : 2 * end_block + 1]
        words = self._read(offsets[0], offsets[-1] - offsets[0]).view(
            simple8b.WORD_DTYPE
        )
        ids = simple8b.decode(words, np.diff(offsets).reshape(-1, 2))
        return ids[offset_in_block : offset_in_block + end - start].astype(
            TOKEN_DTYPE, copy=False
        )

    def _read(self, offset: int, n_items: int) -> np.ndarray:
        item_size = _INTEGER_DTYPE.itemsize
        return np.frombuffer(
            self._source.read_at(n_items * item_size, offset * item_size),
            _INTEGER_DTYPE,
        )


def _write_partition(
    folder: str, encoder: TextEncoder, file_tokens: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_arrow_filesystem(folder)
    chunks = iter_text_chunks(batches, ENCODE_BYTES)
    for file_index, first_chunk in zip(count(), chunks):
        file_name = (
            f"{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid4().hex}.s8b"
        )
        file_system.create_dir(root)
        doc_lengths = _write_token_file(
            file_system,
            f"{root}/{file_name}",
            encoder,
            file_tokens,
            chain([first_chunk], chunks),
        )
        yield pa.record_batch(
            {
                "file": [file_name],
                "n_documents": [len(doc_lengths)],
                "n_tokens": [int(doc_lengths.sum())],
            }
        )


def _write_token_file(
    file_system: FileSystem,
    path: str,
    encoder: TextEncoder,
    file_tokens: int,
    chunks: Batches,
) -> np.ndarray:
    """Write chunks until the file reaches ``file_tokens``, and return each document's token count."""
    doc_ids, doc_lengths, block_sizes = [], [], []
    pending_ids = np.empty(0, TOKEN_DTYPE)
    n_tokens = 0
    with file_system.open_output_stream(path, compression=None) as sink:

        def write_blocks(ids: np.ndarray) -> None:
            words, segment_sizes = simple8b.encode(ids)
            sink.write(words.tobytes())
            block_sizes.append(segment_sizes.ravel())

        for chunk in chunks:
            ids, chunk_doc_lengths = encoder.encode(chunk["text"])
            doc_ids += chunk["doc_id"].to_pylist()
            doc_lengths += chunk_doc_lengths.tolist()
            n_tokens += len(ids)
            ids = np.concatenate([pending_ids, ids])
            full_blocks, pending_ids = np.split(
                ids, [len(ids) - len(ids) % simple8b.IDS_PER_BLOCK]
            )
            write_blocks(full_blocks)
            if n_tokens >= file_tokens:
                break
        write_blocks(pending_ids)

        offsets = sizes_to_offsets(np.concatenate(block_sizes))
        trailer = [
            offsets[-1],
            len(offsets) // 2,
            len(doc_lengths),
            doc_ids.count(None),
            MAGIC,
        ]
        for section in (
            offsets,
            sizes_to_offsets(doc_lengths),
            [doc_id or 0 for doc_id in doc_ids],
            trailer,
        ):
            sink.write(np.asarray(section, _INTEGER_DTYPE).tobytes())
    return np.array(doc_lengths)


def _read_token_files(folder: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_arrow_filesystem(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{root}/{entry['file']}") as source:
            token_file = TokenFile(source)
            for start, end in split_ranges_by_size(
                np.diff(token_file.id_offsets), _DECODE_BATCH_TOKENS
            ):
                offsets = token_file.id_offsets[start : end + 1]
                ids_by_doc = np.split(
                    token_file.ids(offsets[0], offsets[-1]), offsets[1:-1] - offsets[0]
                )
                yield pa.record_batch(
                    {
                        "doc_id": token_file.doc_ids[start:end],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": pa.array(
                            [ids.tobytes() for ids in ids_by_doc], pa.binary()
                        ),
                    }
                )
