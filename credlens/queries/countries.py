"""Queries for exposure by country and over time.

The cohort consists of records dated 2019 to 2022 whose raw country is not null, '' or ``UNKNOWN``.
"""

from pyspark.sql import DataFrame, SparkSession

from credlens.operators import cohorts, countries, ecosystems, facts, trends, usage
from credlens.schemas import PASSWORDS
from credlens.sources.table_folder import TableFolder


def analysis_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Return cohort records with their child row counts, country name and year."""
    tables = TableFolder(spark, folder)
    return cohorts.analysis_cohort(facts.build_count_facts(tables), tables["countries"])


def country_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count records per country across all dates, with one bucket for missing countries."""
    return usage.country_stats(TableFolder(spark, folder)["records"])


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 countries by cohort record count."""
    tables = TableFolder(spark, folder)
    return countries.top_countries(
        cohorts.in_cohort(tables["records"]), tables["countries"]
    )


def top_country_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the individual and combined cohort share of the top 15 countries."""
    tables = TableFolder(spark, folder)
    return countries.top_country_share(
        cohorts.in_cohort(tables["records"]), tables["countries"]
    )


def compare_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Compare ``US`` and ``IN`` on passwords per record and weak-password share."""
    tables = TableFolder(spark, folder)
    facts_df = facts.build_flagged_facts(tables, [PASSWORDS])
    return countries.compare_countries(facts_df, tables["countries"])


def country_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the cohort by country and year, with subtotals and a grand total."""
    facts_df = facts.build_flagged_facts(TableFolder(spark, folder))
    return countries.country_year_totals(cohorts.in_cohort(facts_df))


def top_domains_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most frequent base domains for each country in the cohort."""
    tables = TableFolder(spark, folder)
    cohort_df = cohorts.in_cohort(tables["records"])
    return countries.top_domains_per_country(cohort_df, tables["domain_names"])


def ecosystem_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of cohort records exposing each provider ecosystem, by country."""
    tables = TableFolder(spark, folder)
    return ecosystems.ecosystem_share_by_country(
        cohorts.in_cohort(tables["records"]),
        tables["services"],
        tables["ecosystem_domains"],
    )


def keyboard_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of keyboard layouts by country."""
    return countries.keyboard_by_country(TableFolder(spark, folder)["records"])


def records_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count cohort records per year, with the year-over-year change."""
    return trends.records_per_year(TableFolder(spark, folder)["records"])


def monthly_country_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled monthly infection counts for each country in the cohort."""
    return trends.monthly_country_trend(TableFolder(spark, folder)["records"])


def service_domain_rank_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 30 most exposed service domains per year, with their previous-year rank."""
    tables = TableFolder(spark, folder)
    return trends.service_domain_rank_by_year(tables["records"], tables["services"])
