"""Sessionize a stream of ledger entries into import runs, split by inactivity gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    timestamp_micros,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from credlens.functions.shares import percent
from credlens.sources.merged_table import MergedTable, latest
from credlens.sources.warehouse import Warehouse
from credlens.streaming.runner import start_stream

MAX_RUN_GAP = timedelta(minutes=30)

_LIVE_LEDGER_SLOTS = MergedTable(
    "live_ledger_slots",
    "slot timestamp, started_at timestamp, ended_at timestamp, open_until timestamp, "
    "file_count long, failed_count long",
    dict.fromkeys(
        ("started_at", "ended_at", "open_until", "file_count", "failed_count"), latest
    ),
)


def start_import_run_monitor(
    ledger: DataFrame,
    warehouse: Warehouse,
    max_pause: timedelta = MAX_RUN_GAP,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains the ledger aggregates read by ``import_runs``.

    Runs have no grouping key, so a session window would send every entry to a single task.
    Entries are instead aggregated in tumbling windows (slots) of length ``max_pause``. A window
    never spans two runs, and a late entry simply updates its window.
    """
    max_gap_micros = max_pause // timedelta(microseconds=1)
    updates_df = (
        ledger.groupBy(window("processed_at", f"{max_gap_micros} microseconds"))
        .agg(
            F.min("processed_at").alias("started_at"),
            F.max("processed_at").alias("ended_at"),
            count("*").alias("file_count"),
            count_if(~col("success")).alias("failed_count"),
        )
        .withColumn("slot", col("window.start"))
        .withColumn(
            "open_until", timestamp_micros(unix_micros("ended_at") + max_gap_micros)
        )
    )
    return start_stream(
        _LIVE_LEDGER_SLOTS.name,
        updates_df,
        warehouse,
        _LIVE_LEDGER_SLOTS.upsert,
        every,
        small_state=True,
    )


def import_runs(warehouse: Warehouse) -> DataFrame:
    """Return all import runs, including any still in progress, with their failure rates."""
    # An unpartitioned window is safe: a year has 17,520 half-hour slots regardless of ledger size.
    slot_window = Window.orderBy("slot")
    is_run_start = col("started_at") > lag("open_until").over(slot_window)
    return (
        _LIVE_LEDGER_SLOTS.read(warehouse)
        .withColumn("opens_run", is_run_start)
        .withColumn("run", count_if("opens_run").over(slot_window))
        .groupBy("run")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("file_count").alias("file_count"),
            F.sum("failed_count").alias("failed_count"),
        )
        .withColumn("failed_pct", percent(col("failed_count"), col("file_count")))
        .drop("run")
    )
