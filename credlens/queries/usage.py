"""Domain, service and provider usage queries across all dates and countries."""

from pyspark.sql import DataFrame, SparkSession

from credlens.operators import cleaning, ecosystems, usage
from credlens.plans import views
from credlens.sources.table_folder import TableFolder


def top_service_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 30 most exposed service base domains."""
    return usage.top_service_domains(TableFolder(spark, folder)["services"])


def top_base_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 30 base domains observed most often on infected devices."""
    return usage.top_base_domains(TableFolder(spark, folder)["domain_names"])


def domain_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count mentions and affected records per cleaned domain."""
    return usage.domain_usage(TableFolder(spark, folder)["domain_names"])


def domain_base_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count domain mentions and affected records per base domain."""
    return usage.domain_base_usage(TableFolder(spark, folder)["domain_names"])


def service_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count mentions and affected records per full service URL."""
    return usage.service_usage(TableFolder(spark, folder)["services"])


def service_host_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count mentions and affected records per service host."""
    return usage.service_host_usage(TableFolder(spark, folder)["services"])


def service_domain_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count mentions and affected records per service base domain."""
    return usage.service_domain_usage(TableFolder(spark, folder)["services"])


def service_flow_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count mentions per service domain by page type: login, signup, reset or other."""
    return usage.service_flow_usage(TableFolder(spark, folder)["services"])


def publish_usage_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the seven usage views and query each one's row count, total and maximum count."""
    summary_queries = (f"""SELECT '{name}' AS view_name, count(*) AS row_count,
                   zeroifnull(sum({view.count})) AS count_total,
                   zeroifnull(max({view.count})) AS count_max
            FROM {name}""" for name, view in views.VIEWS.items())
    return views.run_sql(
        TableFolder(spark, folder), " UNION ALL ".join(summary_queries)
    )


def normalize_service_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the host, base domain and ecosystem of each service URL."""
    tables = TableFolder(spark, folder)
    return cleaning.normalize_service_urls(
        tables["services"], tables["ecosystem_domains"]
    )


def valid_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return domains that are plain hostnames, with the base domain used in country reports."""
    return cleaning.valid_domains(TableFolder(spark, folder)["domain_names"])


def base_domain_rule_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Return domains whose base domain differs between the global and country report rules."""
    return usage.base_domain_rule_differences(
        TableFolder(spark, folder)["domain_names"]
    )


def domain_service_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the devices that list each base domain as a domain, a service, or both."""
    tables = TableFolder(spark, folder)
    return usage.domain_service_coverage(tables["domain_names"], tables["services"])


def email_provider_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count exposed addresses and records per email provider."""
    tables = TableFolder(spark, folder)
    return usage.email_provider_usage(
        tables["email_addresses"], tables["ecosystem_domains"]
    )


def ecosystem_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate service mention and record counts per provider ecosystem."""
    tables = TableFolder(spark, folder)
    ecosystem_lookup = tables["ecosystem_domains"]
    domain_counts = ecosystems.ecosystem_domain_usage(
        tables["services"], ecosystem_lookup
    )
    return ecosystems.ecosystem_totals(domain_counts, ecosystem_lookup)


def ecosystem_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count devices per combination of exposed provider ecosystems."""
    tables = TableFolder(spark, folder)
    return ecosystems.ecosystem_overlap(
        tables["records"], tables["services"], tables["ecosystem_domains"]
    )
