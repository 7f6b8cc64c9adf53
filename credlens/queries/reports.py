"""Queries that build and write complete reports in a single run."""

from pyspark.sql import DataFrame, SparkSession

from credlens.plans import end_to_end, reports
from credlens.queries.trial import create_scratch_warehouse
from credlens.sources.table_folder import TableFolder

_CASE_STUDY_TABLES = ("records", "passwords", "domain_names", "countries")


def exposure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the global report on countries, services, domains, password hygiene and ecosystems."""
    warehouse = create_scratch_warehouse(
        spark, folder, *_CASE_STUDY_TABLES, "services", "ecosystem_domains"
    )
    return reports.report_overview(reports.exposure_report(warehouse))


def country_case_study(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ``US`` case study: password counts, histogram, weak-password share, top domains."""
    warehouse = create_scratch_warehouse(spark, folder, *_CASE_STUDY_TABLES)
    return reports.case_study_overview(reports.country_case_study(warehouse))


def files_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build both reports from raw files and return the 30 most exposed service domains."""
    warehouse = create_scratch_warehouse(
        spark, folder, "countries", "ecosystem_domains"
    )
    report, _ = end_to_end.run_pipeline(
        TableFolder(spark, folder)["device_files"], warehouse
    )
    return report["top_service_domains"]
