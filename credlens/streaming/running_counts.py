"""Running counts that handle out-of-order and arbitrarily late data.

Each is a single streaming aggregation, so rows are partially aggregated within each task before
they reach the state store. A micro-batch writes only the rows that it updated.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, trunc, xxhash64
from pyspark.sql.streaming import StreamingQuery

from credlens.execution.frames import union_by_name
from credlens.functions.text import country_bucket
from credlens.operators import facts
from credlens.operators.cleaning import service_mentions
from credlens.schemas import CHILD_TABLES, COUNT_COLUMNS, RECORDS
from credlens.sources.merged_table import MergedTable, latest
from credlens.sources.warehouse import Transaction, Warehouse
from credlens.streaming.runner import start_stream

LIVE_FACTS = MergedTable(
    "live_record_aggregates",
    "record_id long, country string, timestamp date, device_ip_addr string, "
    + ", ".join(f"{column} long" for column in COUNT_COLUMNS),
    dict.fromkeys((*facts.HEADER_COLUMNS, *COUNT_COLUMNS), latest),
)

LIVE_SERVICE_USAGE = MergedTable(
    "live_service_domain_usage",
    "base_domain string, leak_count long, distinct_records long",
    {"leak_count": latest, "distinct_records": F.sum},
)

LIVE_MONTHLY_COUNTS = MergedTable(
    "live_monthly_country_counts",
    "country_clean string, month date, record_count long",
    {"record_count": latest},
)


def start_record_aggregates(
    streams: Mapping[str, DataFrame], warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``LIVE_FACTS`` from streams of ``records`` and the five child tables.

    The streams are unioned, not joined, so state is one row per record regardless of child count.
    Child rows that arrive before their parent record are counted in state until it arrives.
    """
    header = struct(*facts.HEADER_COLUMNS).alias("header")
    headers_df = facts.record_headers(streams[RECORDS]).select("record_id", header)
    unit_count_dfs = (
        facts.to_unit_counts(streams[child.name], child.count_column)
        for child in CHILD_TABLES
    )
    count_exprs = (count(column).alias(column) for column in COUNT_COLUMNS)
    updates_df = (
        union_by_name([headers_df, *unit_count_dfs])
        .filter(col("record_id").isNotNull())
        .groupBy("record_id")
        .agg(F.max("header").alias("header"), *count_exprs)
        .filter(col("header").isNotNull())
        .select("record_id", "header.*", *COUNT_COLUMNS)
    )
    return start_stream(
        LIVE_FACTS.name, updates_df, warehouse, LIVE_FACTS.upsert, every
    )


def start_service_domain_usage(
    services: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``LIVE_SERVICE_USAGE`` with exact distinct record counts.

    State has one row per domain and one per (domain, record) pair, rather than a set per domain.
    Rows are tagged with a random token generated once per batch, so a record is new to a domain
    if and only if all its mentions have the same token.
    """
    batch_token = expr("(SELECT reflect('java.util.UUID', 'randomUUID') FROM range(1))")
    updates_df = (
        service_mentions(services)
        .withColumn("batch", xxhash64(batch_token))
        .groupingSets(
            [["base_domain"], ["base_domain", "record_id"]], "base_domain", "record_id"
        )
        .agg(
            count("*").alias("mentions"),
            (F.min("batch") == F.max("batch")).alias("is_new"),
        )
    )

    def write_batch(change: Transaction, batch: DataFrame) -> None:
        usage_df = batch.groupBy("base_domain").agg(
            # The max is the domain-level total, since no per-record count can exceed it.
            F.max("mentions").alias("leak_count"),
            count_if(col("is_new") & col("record_id").isNotNull()).alias(
                "distinct_records"
            ),
        )
        LIVE_SERVICE_USAGE.upsert(change, usage_df)

    return start_stream(
        LIVE_SERVICE_USAGE.name, updates_df, warehouse, write_batch, every
    )


def start_monthly_country_counts(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``LIVE_MONTHLY_COUNTS``. A late record updates the stored count for its month."""
    updates_df = (
        records.filter(col("timestamp").isNotNull())
        .groupBy(
            country_bucket(col("country")).alias("country_clean"),
            trunc("timestamp", "month").alias("month"),
        )
        .agg(count("*").alias("record_count"))
    )
    table = LIVE_MONTHLY_COUNTS
    return start_stream(
        table.name, updates_df, warehouse, table.upsert, every, small_state=True
    )
