"""Shared streaming helpers: the file source, checkpointing and the exactly-once sink."""

import os
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from credlens.execution.sizing import get_shuffle_partitions
from credlens.schemas import SCHEMAS
from credlens.sources.warehouse import Transaction, Warehouse

# State has a row per record or link, far too many for the executor heap, so store it in RocksDB.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_SMALL_STATE_PARTITIONS = 4


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str | os.PathLike,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing directory, using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(os.fspath(landing_dir))


def start_stream(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    write_batch: Callable[[Transaction, DataFrame], None],
    every: str | None,
    table_schemas: Mapping[str, str] | None = None,
    small_state: bool = False,
) -> StreamingQuery:
    """Start an update-mode stream that runs ``write_batch`` in one transaction per micro-batch.

    The batch ID is committed atomically with the writes, so a batch replayed after a restart is not
    written twice. ``every`` is the trigger interval, such as ``"1 minute"``; without one the stream
    processes all available data and then stops.
    ``table_schemas`` maps the tables that must exist before the first batch to their DDL schemas.
    ``small_state`` caps the state partitions, for state that grows with time, not with data volume.
    """
    last_batch_key = f"last_batch:{name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        txn = warehouse.begin()
        if batch_id <= txn.marks.get(last_batch_key, -1):
            # Already committed, but Spark only saves a batch's state when its rows are consumed.
            batch.write.format("noop").mode("append").save()
            return
        write_batch(txn, batch)
        txn.marks[last_batch_key] = batch_id
        txn.commit()

    checkpoint = warehouse.root / f"streams/{name}"
    setup_txn = warehouse.begin()
    if last_batch_key in setup_txn.marks and not checkpoint.exists():
        raise RuntimeError(
            f"stream {name} has stored batches, but {checkpoint.uri} is missing"
        )
    for table, schema in (table_schemas or {}).items():
        if table not in setup_txn:
            setup_txn.create(table, StructType.fromDDL(schema))
    setup_txn.commit()

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint.uri)
        .foreachBatch(commit_batch)
    )
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _temporary_conf(
        stream_df.sparkSession,
        _get_state_store_conf(stream_df.sparkSession, small_state),
    ):
        return triggered_writer.start()


def _get_state_store_conf(spark: SparkSession, small_state: bool) -> dict[str, str]:
    settings = {
        key: spark.conf.get(key, default)
        for key, default in _STATE_STORE_DEFAULTS.items()
    }
    if small_state:
        n_partitions = min(get_shuffle_partitions(spark), _SMALL_STATE_PARTITIONS)
        settings["spark.sql.shuffle.partitions"] = str(n_partitions)
    return settings


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config. A stream started inside keeps its own copy."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
