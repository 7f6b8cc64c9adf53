"""Helpers for applying vectorized functions to text columns in size-bounded chunks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from credlens.execution.tasks import Batches, enable_pickle_by_value

CHUNK_BYTES = 2 * 2**20


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous (start, end) ranges that exceed ``limit`` by at most one item."""
    range_ids = (np.cumsum(sizes) - sizes) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(range_ids, prepend=-1)).tolist(), len(sizes)]
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the indices in sorted records where any key changes, including the first record."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def iter_text_chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks with about ``chunk_bytes`` of ``text``, replacing null text with empty strings."""
    for batch in batches:
        texts = batch["text"].fill_null("")
        batch = batch.set_column(batch.schema.get_field_index("text"), "text", texts)
        for start, end in split_ranges_by_size(
            pc.binary_length(texts).to_numpy(), chunk_bytes
        ):
            yield batch.slice(start, end - start)
        release_freed_memory()


def release_freed_memory() -> None:
    """Release unused Arrow pool memory to the OS, since Python workers outlive their tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def make_text_udf(
    transform_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function mapping an array of non-null texts to one value each."""

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})], chunk_bytes)
        return pa.concat_arrays([transform_fn(chunk["text"]) for chunk in chunks])

    enable_pickle_by_value()
    return arrow_udf(process_batch, return_type)
