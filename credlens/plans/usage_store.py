"""Incrementally maintain exact usage aggregates per service domain.

Distinct counts are not additive, so the store also tracks the (domain, record) pairs already
counted. Each delivery adds all of its mentions, but only new pairs increase the distinct count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from credlens.execution.joins import filter_new_rows
from credlens.execution.scratch import staged
from credlens.operators import file_parsing
from credlens.operators.cleaning import service_mentions
from credlens.plans.importing import pending_files
from credlens.schemas import LEDGER, SERVICES
from credlens.settings import FIRST_FILE_NUMBER
from credlens.sources.deliveries import Source
from credlens.sources.merged_table import MergedTable
from credlens.sources.warehouse import Transaction, Warehouse

# ``added_leaks`` is the portion of ``leak_count`` added incrementally since the last full rebuild.
USAGE = MergedTable(
    "stored_service_usage",
    "base_domain string, leak_count long, distinct_records long, added_leaks long",
    {"leak_count": F.sum, "distinct_records": F.sum, "added_leaks": F.sum},
)
_COUNTED_RECORDS = "stored_service_usage_records"
_COUNTED_FILES = "stored_service_usage_files"

_LINK_KEYS = ["base_domain", "record_id"]


def store_usage(warehouse: Warehouse) -> DataFrame:
    """Rebuild the usage store from the ``services`` table and return the aggregates."""
    txn = warehouse.begin()
    links_df = _count_mentions_per_link(txn[SERVICES.name])
    files_df = txn[LEDGER].select("filename", "success")
    links_df = txn.replace({_COUNTED_RECORDS: links_df, _COUNTED_FILES: files_df})[
        _COUNTED_RECORDS
    ]
    USAGE.replace(
        txn,
        _aggregate_usage(links_df, links_df).withColumn(
            "added_leaks", lit(0).cast("long")
        ),
    )
    txn.commit()
    return USAGE.read(txn)


def merge_usage_increment(
    source: Source, warehouse: Warehouse, start: int = FIRST_FILE_NUMBER
) -> DataFrame:
    """Merge service counts from valid files not yet in the store and return the aggregates.

    The merge is idempotent. Previously failed files are skipped until a retry imports them
    successfully.
    """
    txn = warehouse.begin()
    _, pending_df = pending_files(source, _get_processed_files(txn), start)
    if pending_df is not None:
        required_cols = ("filename", "reason", "id", SERVICES.name)
        with staged(
            file_parsing.parse_files(pending_df).select(*required_cols), "parsed-files"
        ) as parsed_df:
            _merge(txn, parsed_df)
        txn.commit()
    return USAGE.read(txn)


def _get_processed_files(txn: Transaction) -> DataFrame:
    attempted_df = txn[_COUNTED_FILES]
    imported_df = txn[LEDGER].filter("success")
    still_failed_df = attempted_df.filter("success IS NOT TRUE").join(
        imported_df, "filename", "anti"
    )
    return attempted_df.filter("success").unionByName(still_failed_df)


def _merge(txn: Transaction, parsed_df: DataFrame) -> None:
    services_df = file_parsing.child_rows(file_parsing.valid_files(parsed_df), SERVICES)
    with staged(_count_mentions_per_link(services_df), "delivered-links") as links_df:
        new_links_df = filter_new_rows(links_df, txn[_COUNTED_RECORDS], _LINK_KEYS)
        files_df = parsed_df.withColumn("success", col("reason").isNull())
        appended = txn.append(
            {_COUNTED_RECORDS: new_links_df, _COUNTED_FILES: files_df}
        )
        increments_df = _aggregate_usage(links_df, appended[_COUNTED_RECORDS])
        USAGE.upsert(txn, increments_df.withColumn("added_leaks", col("leak_count")))


def _count_mentions_per_link(services_df: DataFrame) -> DataFrame:
    return (
        service_mentions(services_df)
        .groupBy(*_LINK_KEYS)
        .agg(count("*").alias("mentions"))
    )


def _aggregate_usage(links_df: DataFrame, new_links_df: DataFrame) -> DataFrame:
    return (
        links_df.drop("record_id")
        .unionByName(new_links_df.drop("mentions"), allowMissingColumns=True)
        .groupBy("base_domain")
        .agg(
            F.sum("mentions").alias("leak_count"),
            count("record_id").alias("distinct_records"),
        )
    )
