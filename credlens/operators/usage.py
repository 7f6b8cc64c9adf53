"""Occurrence and distinct device counts by domain, service, provider and country."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, count_if, lit

from credlens.execution.frames import with_column_no_pushdown
from credlens.execution.ranking import sort_by_measure
from credlens.functions import hosts
from credlens.functions.addresses import email_provider
from credlens.functions.text import country_bucket, null_if_empty
from credlens.operators import cleaning

TOP_DOMAINS = 30


def usage_counts(
    df: DataFrame, *keys: str | Column, count: str = "leak_count"
) -> DataFrame:
    """Count rows and exact ``distinct_records`` per key.

    Spark first shuffles by key and record, then shuffles only the partial counts by key, so a
    skewed key is never processed by a single task.
    """
    return df.groupBy(*keys).agg(
        F.count("*").alias(count), count_distinct("record_id").alias("distinct_records")
    )


def _rank_by_usage(df: DataFrame, key: str, count: str = "leak_count") -> DataFrame:
    return sort_by_measure(usage_counts(df, key, count=count), count, key)


def domain_usage(domain_names: DataFrame) -> DataFrame:
    """Return usage counts per cleaned domain."""
    return _rank_by_usage(cleaning.clean_domains(domain_names), "domain_clean")


def domain_base_usage(domain_names: DataFrame) -> DataFrame:
    """Return usage counts of the observed domains, grouped by base domain."""
    return _rank_by_usage(cleaning.domain_mentions(domain_names), "base_domain")


def service_usage(services: DataFrame) -> DataFrame:
    """Return usage counts per full service URL."""
    return _rank_by_usage(cleaning.clean_services(services), "service_clean")


def service_host_usage(services: DataFrame) -> DataFrame:
    """Return usage counts per service host, including the empty host."""
    return _rank_by_usage(cleaning.service_hosts(services), "host")


def service_domain_usage(services: DataFrame) -> DataFrame:
    """Return usage counts per service base domain."""
    return _rank_by_usage(cleaning.service_mentions(services), "base_domain")


def password_frequency(passwords: DataFrame) -> DataFrame:
    """Count ``occurrences`` and distinct records per password token."""
    return _rank_by_usage(
        cleaning.clean_passwords(passwords), "password", "occurrences"
    )


def country_stats(records: DataFrame) -> DataFrame:
    """Count records per country across all dates, with one bucket for missing countries."""
    country = country_bucket(col("country")).alias("country_clean")
    counts = records.groupBy(country).agg(F.count("*").alias("record_count"))
    return sort_by_measure(counts, "record_count", "country_clean")


def top_domains(domain_counts: DataFrame, limit: int = TOP_DOMAINS) -> DataFrame:
    """Return the top rows by ``leak_count`` from a table of usage counts per base domain."""
    return sort_by_measure(domain_counts, "leak_count", "base_domain").limit(limit)


def top_service_domains(services: DataFrame, limit: int = TOP_DOMAINS) -> DataFrame:
    """Return the most exposed service base domains across all dates and countries."""
    return top_domains(service_domain_usage(services), limit)


def top_base_domains(domain_names: DataFrame, limit: int = TOP_DOMAINS) -> DataFrame:
    """Return the most frequently observed base domains across all dates and countries."""
    return top_domains(domain_base_usage(domain_names), limit)


def service_flow_usage(services: DataFrame) -> DataFrame:
    """Return usage counts per service base domain and page flow (login, signup, reset, other)."""
    mentions = cleaning.service_mentions(services, keep=["service_url"])
    pages = mentions.withColumn("path", hosts.extract_url_path(col("service_url")))
    return usage_counts(
        pages, "base_domain", hosts.classify_page_flow(col("path")).alias("flow")
    )


def email_provider_usage(
    email_addresses: DataFrame, ecosystem_domains: DataFrame
) -> DataFrame:
    """Count rows, distinct records and distinct addresses per provider, and add its ecosystem."""
    provider = email_provider(col("email_clean"))
    provider_counts = (
        with_column_no_pushdown(
            cleaning.clean_emails(email_addresses), "provider", provider
        )
        .filter(col("provider").isNotNull())
        .groupBy("provider")
        .agg(
            F.count("*").alias("leak_count"),
            count_distinct("record_id").alias("distinct_records"),
            count_distinct("email_clean").alias("distinct_addresses"),
        )
    )
    return cleaning.with_ecosystem(provider_counts, ecosystem_domains, "provider")


def base_domain_rule_differences(domain_names: DataFrame) -> DataFrame:
    """Return the domains that the global and country reports map to different base domains."""
    counts = cleaning.clean_domains(domain_names).groupBy("domain_clean").count()
    return (
        cleaning.with_base_domain(counts, "domain_clean")
        .select(
            "domain_clean",
            null_if_empty(col("base_domain")).alias("view_base"),
            hosts.strict_base_domain(col("domain_clean")).alias("report_base"),
            col("count").alias("leak_count"),
        )
        .filter(~col("view_base").eqNullSafe(col("report_base")))
    )


def domain_service_coverage(domain_names: DataFrame, services: DataFrame) -> DataFrame:
    """Count the records that list each base domain as a domain only, a service only, or both."""
    domain_mentions = cleaning.domain_mentions(domain_names).withColumn(
        "is_service", lit(False)
    )
    service_mentions = cleaning.service_mentions(services).withColumn(
        "is_service", lit(True)
    )
    in_domains = col("in_domains")
    in_services = col("in_services")
    return (
        domain_mentions.unionByName(service_mentions)
        .filter(col("record_id").isNotNull())
        .groupBy("base_domain", "record_id")
        .agg(
            bool_or(~col("is_service")).alias("in_domains"),
            bool_or("is_service").alias("in_services"),
        )
        .groupBy("base_domain")
        .agg(
            count_if(in_domains & in_services).alias("both_records"),
            count_if(~in_services).alias("domain_only_records"),
            count_if(~in_domains).alias("service_only_records"),
        )
    )
