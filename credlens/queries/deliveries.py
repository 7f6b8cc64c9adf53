"""Queries for inspecting a delivery of raw device files."""

from pyspark.sql import DataFrame, SparkSession

from credlens.operators import delivery_audit, file_parsing, file_selection
from credlens.plans import ledger
from credlens.queries.trial import create_scratch_warehouse
from credlens.schemas import LEDGER
from credlens.sources.table_folder import TableFolder


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return TableFolder(spark, folder)["device_files"]


def _load_valid_files(spark: SparkSession, folder: str) -> DataFrame:
    return file_parsing.valid_files(file_parsing.parse_files(_files(spark, folder)))


def plan_pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report which files the next import will process and why the others are skipped."""
    tables = TableFolder(spark, folder)
    return file_selection.plan_pending_files(tables["device_files"], tables[LEDGER])


def file_number_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report file sequence gaps that stop an import, with the files blocked by each gap."""
    return file_selection.file_number_gaps(_files(spark, folder))


def validate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a validation result per file and quarantine invalid files."""
    results_df = ledger.validate_files(
        _files(spark, folder), create_scratch_warehouse(spark, folder)
    )
    return results_df.drop("error_msg")


def parse_file_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each valid file into a typed record."""
    return file_parsing.extract_records(_load_valid_files(spark, folder))


def explode_file_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the five arrays in each valid file into one row per element."""
    return file_parsing.explode_list_elements(_load_valid_files(spark, folder))


def repeated_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find record IDs duplicated across files and measure how much those files conflict."""
    return delivery_audit.repeated_id_conflicts(_files(spark, folder))


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find unprocessed files for existing records and count elements an import would duplicate."""
    tables = TableFolder(spark, folder)
    return delivery_audit.redelivered_files(tables["device_files"], tables)


def file_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the files' top-level keys, showing their JSON types and whether they are imported."""
    return delivery_audit.file_key_profile(_files(spark, folder))
