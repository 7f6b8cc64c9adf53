"""Helpers for running Spark jobs concurrently and applying Arrow functions on executors."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

Item = TypeVar("Item")
Result = TypeVar("Result")
Batches = Iterable[pa.RecordBatch]

_MAX_CONCURRENT_JOBS = 10


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job`` for each item concurrently so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def enable_pickle_by_value() -> None:
    """Pickle ``credlens`` code by value so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(import_module("credlens"))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Call ``mapInArrow`` with ``credlens`` code pickled by value."""
    enable_pickle_by_value()
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``applyInArrow`` with ``credlens`` code pickled by value. Group size must be bounded."""
    enable_pickle_by_value()
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def map_values(column: Column, func: Callable, return_type: DataType) -> Column:
    """Apply a ``credlens`` function to each non-null value using an Arrow UDF."""
    arrow_type = to_arrow_type(return_type)

    def process_batch(values: pa.Array) -> pa.Array:
        results = [None if item is None else func(item) for item in values.to_pylist()]
        return pa.array(results, arrow_type)

    enable_pickle_by_value()
    return arrow_udf(process_batch, return_type)(column)


def iter_chunks(batches: Batches, chunk_bytes: int) -> Iterator[pa.Table]:
    """Buffer a task's Arrow batches into tables of about ``chunk_bytes`` to bound memory usage."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= chunk_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
