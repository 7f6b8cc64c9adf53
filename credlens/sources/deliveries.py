"""Readers for numbered device files, delivered as a folder or a table with one row per file."""

import os
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from credlens.execution.scratch import materialize, materialize_for_broadcast
from credlens.execution.tasks import Batches, Result, map_batches
from credlens.functions.file_names import format_file_name
from credlens.operators.file_selection import first_missing_number, numbered_files
from credlens.schemas import SCHEMAS
from credlens.sources.storage import Location, resolve_arrow_filesystem

_FILES_PER_TASK = 20_000
_FIRST_PROBE = 16_384
_BATCH_BYTES = 16 * 2**20
_CONCURRENT_REQUESTS = 32


class Delivery(Protocol):
    """A source of device files, keyed by file number."""

    def first_gap(self, start: int) -> int:
        """Return the first missing file number at or after ``start``."""

    def read(self, start: int, stop: int, only: DataFrame | None = None) -> DataFrame:
        """Read ``filename`` and ``content`` for file numbers in the range ``[start, stop)``.

        If ``only`` is given, restrict the result to the files in its ``file_number`` column.
        """


class TableDelivery:
    """A delivery backed by a table with ``filename`` and ``content`` columns."""

    def __init__(self, files: DataFrame) -> None:
        self._files = numbered_files(files)

    def first_gap(self, start: int) -> int:
        return first_missing_number(self._files, start)

    def read(self, start: int, stop: int, only: DataFrame | None = None) -> DataFrame:
        files = self._files.filter(col("file_number").between(start, stop - 1))
        first_filename = format_file_name(start)
        last_filename = format_file_name(stop - 1)
        if len(first_filename) == len(last_filename):
            # Equal-length names sort in numeric order, so Parquet pushdown can skip imported rows.
            files = files.filter(col("filename").between(first_filename, last_filename))
        if only is not None:
            files = files.join(
                materialize_for_broadcast(only, "wanted-files"), "file_number", "semi"
            )
        return files.select("filename", "content")


class FolderDelivery:
    """A delivery backed by a folder accessible to all executors.

    The folder is never listed, since billions of filenames would not fit in one process's memory.
    Each task receives a range of file numbers and opens the files by name. This also finds
    zero-byte files, which Spark's file sources skip and which would otherwise look like gaps.
    """

    def __init__(self, spark: SparkSession, folder: str | os.PathLike) -> None:
        self._spark = spark
        self._folder = Location(spark, folder)

    def first_gap(self, start: int) -> int:
        find_missing = partial(_find_first_missing, self._folder.uri)
        probe_size = _FIRST_PROBE
        while (self._folder / format_file_name(start)).exists():
            gaps = map_batches(
                self._numbers(start, start + probe_size), find_missing, "gap long"
            )
            gap = gaps.agg(F.min("gap")).first()[0]
            if gap is not None:
                return gap
            start = start + probe_size
            probe_size = probe_size * 2
        return start

    def read(self, start: int, stop: int, only: DataFrame | None = None) -> DataFrame:
        file_numbers = self._numbers(start, stop)
        if only is not None:
            # Each small row expands to a whole file, so size partitions by file count, not bytes.
            file_numbers = only.repartition(
                _task_count(self._spark, only.count()), "file_number"
            )
        read_files = partial(_read_numbered_files, self._folder.uri)
        return map_batches(file_numbers, read_files, "filename string, content binary")

    def _numbers(self, start: int, stop: int) -> DataFrame:
        num_partitions = _task_count(self._spark, stop - start)
        return self._spark.range(start, stop, 1, num_partitions).toDF("file_number")


Source = DataFrame | str | os.PathLike


def open_delivery(spark: SparkSession, source: Source) -> Delivery:
    """Create a delivery from a DataFrame of files or a folder path."""
    return (
        TableDelivery(source)
        if isinstance(source, DataFrame)
        else FolderDelivery(spark, source)
    )


def file_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return every ``filename`` in a delivery, numbered or not, without reading file contents.

    A folder source requires a directory listing, which runs in a single task. Imports never
    need this listing.
    """
    if isinstance(source, DataFrame):
        return source.select("filename")
    folder = Location(spark, source)
    if not folder.exists():
        raise FileNotFoundError(folder.uri)
    names_df = map_batches(
        spark.range(0, 1, 1, 1), partial(_list_filenames, folder.uri), "filename string"
    )
    return materialize(names_df, "file-names")


def all_files(spark: SparkSession, source: Source) -> DataFrame:
    """Read ``filename``, ``modified_at`` and ``content`` for every file in a delivery."""
    if isinstance(source, DataFrame):
        return source
    names_df = file_names(spark, source)
    repartitioned_df = names_df.repartition(
        _task_count(spark, names_df.count()), "filename"
    )
    return map_batches(
        repartitioned_df,
        partial(_build_file_batches, Location(spark, source).uri),
        SCHEMAS["device_files"],
    )


def _task_count(spark: SparkSession, files: int) -> int:
    return max(spark.sparkContext.defaultParallelism, files // _FILES_PER_TASK)


def _map_concurrently(
    func: Callable[[str], Result], paths: Iterable[str]
) -> Iterator[Result]:
    """Yield ``func(path)`` in input order, with a bounded number of in-flight storage requests."""
    with ThreadPoolExecutor(_CONCURRENT_REQUESTS) as pool:
        futures = deque()
        for path in paths:
            futures.append(pool.submit(func, path))
            if len(futures) == _CONCURRENT_REQUESTS:
                yield futures.popleft().result()
        yield from (future.result() for future in futures)


def _list_filenames(folder_uri: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    file_system, folder = resolve_arrow_filesystem(folder_uri)
    for _ in batches:
        names = [
            info.base_name
            for info in file_system.get_file_info(fs.FileSelector(folder))
        ]
        yield from pa.table({"filename": pa.array(names, pa.string())}).to_batches(
            _FILES_PER_TASK
        )


def _find_first_missing(folder_uri: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    file_system, folder = resolve_arrow_filesystem(folder_uri)
    for batch in batches:
        file_numbers = batch["file_number"].to_pylist()
        paths = (f"{folder}/{format_file_name(number)}" for number in file_numbers)
        for number, info in zip(
            file_numbers, _map_concurrently(file_system.get_file_info, paths)
        ):
            if info.type == fs.FileType.NotFound:
                yield pa.record_batch({"gap": [number]})
                break


def _read_file_bytes(
    file_system: fs.FileSystem, folder: str, name: str
) -> dict[str, bytes | None]:
    """Return ``{name: content}``, ``{name: None}`` if permanently unreadable, or ``{}`` if missing.

    Transient errors are re-raised and fail the task.
    """
    path = f"{folder}/{name}"
    try:
        with file_system.open_input_stream(path, compression=None) as stream:
            return {name: stream.read()}
    except OSError as error:
        file_type = file_system.get_file_info(path).type
        if file_type == fs.FileType.NotFound:
            return {}
        if file_type == fs.FileType.Directory or isinstance(error, PermissionError):
            return {name: None}
        raise


def _read_content_batches(
    file_system: fs.FileSystem, folder: str, names: list[str]
) -> Batches:
    buffer, buffered_bytes = {}, 0
    for name, result in zip(
        names, _map_concurrently(partial(_read_file_bytes, file_system, folder), names)
    ):
        buffer |= result
        buffered_bytes += len(result.get(name) or b"")
        if buffer and (buffered_bytes >= _BATCH_BYTES or name == names[-1]):
            contents = pa.array(buffer.values(), pa.binary())
            yield pa.record_batch({"filename": list(buffer), "content": contents})
            buffer, buffered_bytes = {}, 0


def _read_numbered_files(folder_uri: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    file_system, folder = resolve_arrow_filesystem(folder_uri)
    for batch in batches:
        names = [
            format_file_name(number) for number in batch["file_number"].to_pylist()
        ]
        yield from _read_content_batches(file_system, folder, names)


def _build_file_batches(folder_uri: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    file_system, folder = resolve_arrow_filesystem(folder_uri)
    for batch in batches:
        for files in _read_content_batches(
            file_system, folder, batch["filename"].to_pylist()
        ):
            paths = (f"{folder}/{name}" for name in files["filename"].to_pylist())
            mtimes = [
                info.mtime
                for info in _map_concurrently(file_system.get_file_info, paths)
            ]
            yield files.add_column(
                1, "modified_at", pa.array(mtimes, pa.timestamp("us", "UTC"))
            )
