"""Queries for password frequency, reuse and weakness."""

from pyspark.sql import DataFrame, SparkSession

from credlens.operators import hygiene, passwords, usage
from credlens.operators.cohorts import in_cohort
from credlens.operators.facts import build_flagged_facts
from credlens.sources.table_folder import TableFolder


def _flagged_cohort(tables: TableFolder) -> DataFrame:
    return in_cohort(build_flagged_facts(tables, children=()))


def password_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences and affected records per password token."""
    return usage.password_frequency(TableFolder(spark, folder)["passwords"])


def top_weak_passwords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 most frequent weak password tokens."""
    weak_df = passwords.weak_passwords(TableFolder(spark, folder)["passwords"])
    return passwords.top_weak_passwords(weak_df)


def weak_flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count cohort records with and without a weak password."""
    return hygiene.weak_flag_counts(_flagged_cohort(TableFolder(spark, folder)))


def weak_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 countries by weak-password share, among those with enough records."""
    tables = TableFolder(spark, folder)
    return hygiene.weak_share_by_country(_flagged_cohort(tables), tables["countries"])


def weak_share_by_service_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of cohort devices with a weak password, by service domain."""
    tables = TableFolder(spark, folder)
    return hygiene.weak_share_by_service_domain(
        _flagged_cohort(tables), tables["services"]
    )


def weak_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count weak password tokens and the affected rows and records at six thresholds."""
    tables = TableFolder(spark, folder)
    return passwords.weak_threshold_sweep(tables["records"], tables["passwords"])


def password_reuse_per_record(spark: SparkSession, folder: str) -> DataFrame:
    """Measure password reuse within each device and across devices."""
    return passwords.password_reuse_per_record(TableFolder(spark, folder)["passwords"])


def identifier_reuse_spectrum(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of password tokens, usernames and emails by device count."""
    tables = TableFolder(spark, folder)
    return passwords.identifier_reuse_spectrum(
        tables["passwords"], tables["usernames"], tables["email_addresses"]
    )
