"""Intermediate tables in the cluster's shared checkpoint directory.

Writing Parquet there truncates lineage. A materialized table survives executor loss, is computed
once, supports column pruning and gives the optimizer accurate size statistics.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from credlens.execution.sizing import fits_broadcast
from credlens.sources.storage import Location


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="credlens-", ignore_cleanup_errors=True)


def get_scratch_root(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``; unset, a temporary folder on one machine and else an error."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_temp_dir().name


def new_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Return a unique folder location under ``get_scratch_root``."""
    return Location(spark, get_scratch_root(spark)) / f"{purpose}-{uuid4().hex}"


def _write_and_read(table: DataFrame, folder: Location) -> DataFrame:
    table.write.parquet(folder.uri)
    return table.sparkSession.read.schema(table.schema).parquet(folder.uri)


def materialize(table: DataFrame, purpose: str) -> DataFrame:
    """Eagerly write the table to a scratch folder and read it back."""
    return _write_and_read(table, new_scratch_folder(table.sparkSession, purpose))


def materialize_for_broadcast(table: DataFrame, purpose: str) -> DataFrame:
    """Materialize a typically small table if its size estimate exceeds the broadcast threshold."""
    # Fail fast on a missing checkpoint directory, even while the data is too small to need it.
    get_scratch_root(table.sparkSession)
    return table if fits_broadcast(table) else materialize(table, purpose)


@contextmanager
def passing_folder(spark: SparkSession, purpose: str) -> Iterator[Location]:
    """Yield a temporary scratch folder and delete it on exit."""
    folder = new_scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        folder.file_system.delete(folder.hadoop_path, True)


@contextmanager
def staged(table: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Yield the table materialized in a temporary folder that is deleted on exit."""
    with passing_folder(table.sparkSession, purpose) as folder:
        yield _write_and_read(table, folder)
