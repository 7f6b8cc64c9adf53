"""Queries that build, refresh and export the derived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from credlens.execution.frames import union_by_name
from credlens.execution.scratch import new_scratch_folder
from credlens.operators.facts import diff_facts, build_flagged_facts
from credlens.plans import dashboards, derived
from credlens.plans.importing import import_files
from credlens.queries.trial import create_scratch_warehouse
from credlens.schemas import BASE_SCHEMAS, CHILD_TABLES, DATA_TABLES
from credlens.sources.table_folder import TableFolder


def _build_derived_table(
    spark: SparkSession, folder: str, name: str, source: str
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, folder, source)
    derived.build_derived_tables(warehouse, names=(name,))
    return warehouse[name]


def clean_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return the observed domains, trimmed and lowercased."""
    return _build_derived_table(spark, folder, derived.CLEAN_DOMAINS, "domain_names")


def clean_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Return the email addresses, trimmed and lowercased."""
    return _build_derived_table(spark, folder, derived.CLEAN_EMAILS, "email_addresses")


def clean_passwords(spark: SparkSession, folder: str) -> DataFrame:
    """Return non-null, non-empty password tokens without normalizing them."""
    return _build_derived_table(spark, folder, derived.CLEAN_PASSWORDS, "passwords")


def weak_passwords(spark: SparkSession, folder: str) -> DataFrame:
    """Return password tokens that occur in more than 500 rows."""
    return _build_derived_table(spark, folder, derived.WEAK_PASSWORDS, "passwords")


def child_counts_per_record(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of the five per-record child row count tables."""
    warehouse = create_scratch_warehouse(
        spark, folder, *(child.name for child in CHILD_TABLES)
    )
    derived.build_derived_tables(warehouse, names=derived.COUNT_TABLES)
    return union_by_name(
        warehouse[name]
        .select(lit(name), "*")
        .toDF("table_name", "record_id", "row_count")
        for name in derived.COUNT_TABLES
    )


def record_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fact table in a single pass over the base tables, without writing any tables."""
    return build_flagged_facts(TableFolder(spark, folder))


def build_derived_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Build all ten derived tables and return the fact table with its weak-password flag."""
    warehouse = create_scratch_warehouse(spark, folder, *DATA_TABLES)
    derived.build_derived_tables(warehouse)
    return warehouse[derived.FACTS]


def refresh_derived_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Build derived tables, import pending files, refresh, and return new or updated fact rows."""
    warehouse = create_scratch_warehouse(spark, folder, *BASE_SCHEMAS)
    derived.build_derived_tables(warehouse)
    previous_facts_df = warehouse[derived.FACTS]
    import_files(TableFolder(spark, folder)["device_files"], warehouse)
    derived.build_derived_tables(warehouse, refresh=True)
    return diff_facts(previous_facts_df, warehouse[derived.FACTS])


def export_bi_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Export the nine dashboard tables to CSV and return the fact table read back from CSV."""
    warehouse = create_scratch_warehouse(spark, folder, *DATA_TABLES)
    return dashboards.export_bi_tables(warehouse, new_scratch_folder(spark, "exports"))[
        derived.FACTS
    ]
