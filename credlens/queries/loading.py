"""Queries for base table ingestion, maintenance and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from credlens.execution.frames import create_literal_df
from credlens.operators import quality
from credlens.plans import deletion, importing, ledger, setup, usage_store
from credlens.queries.trial import create_scratch_warehouse
from credlens.schemas import BASE_SCHEMAS, LEDGER, RECORDS
from credlens.sources.table_folder import TableFolder


def table_status(spark: SparkSession, folder: str) -> DataFrame:
    """Report which of the seven base tables exist and their row counts."""
    existing_tables = BASE_SCHEMAS.keys() & TableFolder(spark, folder).table_names()
    return setup.table_status(
        create_scratch_warehouse(spark, folder, *existing_tables).snapshot()
    )


def resume_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import pending files and return the run metrics and resulting table row counts."""
    warehouse = create_scratch_warehouse(spark, folder, *BASE_SCHEMAS)
    report = importing.import_files(
        TableFolder(spark, folder)["device_files"], warehouse
    )
    metrics_df = create_literal_df(
        spark, report.counts().items(), "metric string, value long"
    )
    return metrics_df.union(setup.table_status(warehouse.snapshot()).drop("present"))


def retry_failed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Import previously failed files that have been corrected and return each retry's result."""
    files_df = TableFolder(spark, folder)["device_files"]
    results_df = importing.retry_failed_files(
        files_df, create_scratch_warehouse(spark, folder, *BASE_SCHEMAS)
    )
    return results_df.drop("processed_at")


def insert_new_records(spark: SparkSession, folder: str) -> DataFrame:
    """Merge incoming records into ``records`` and return the newly inserted rows."""
    files_df = TableFolder(spark, folder)["device_files"]
    return importing.insert_new_records(
        files_df, create_scratch_warehouse(spark, folder, RECORDS)
    )


def upsert_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Validate failed and unprocessed files, upsert the results, and return the updated ledger."""
    files_df = TableFolder(spark, folder)["device_files"]
    return ledger.upsert_ledger(
        files_df, create_scratch_warehouse(spark, folder, LEDGER)
    )


def merge_usage_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Build the usage aggregates per service domain, then incrementally merge pending files."""
    warehouse = create_scratch_warehouse(spark, folder, "services", LEDGER)
    usage_store.store_usage(warehouse)
    return usage_store.merge_usage_increment(
        TableFolder(spark, folder)["device_files"], warehouse
    )


def cascade_delete_records(spark: SparkSession, folder: str) -> DataFrame:
    """Cascade-delete the requested records and return each table's row count before and after."""
    requests_df = TableFolder(spark, folder)["deletion_requests"]
    return deletion.delete_records(
        create_scratch_warehouse(spark, folder, *BASE_SCHEMAS), requests_df
    )


def check_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Check the base tables for null keys, duplicate keys and orphan rows."""
    return quality.check_integrity(TableFolder(spark, folder))


def column_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw string column for null, empty, blank and padded values."""
    return quality.column_quality_profile(TableFolder(spark, folder))
