"""Row-level cleaning of the child tables. Duplicates and orphan rows are always preserved."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, trim

from credlens.execution.frames import with_column_no_pushdown
from credlens.execution.joins import skew_aware_join
from credlens.functions import hosts
from credlens.functions.text import is_non_empty, normalized
from credlens.settings import OTHER_ECOSYSTEM


def _normalize_rows(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    value = col(input_col)
    return df.filter(is_non_empty(value)).select(
        "id", "record_id", normalized(value).alias(output_col)
    )


def clean_domains(domain_names: DataFrame) -> DataFrame:
    """Return non-empty domains, trimmed and lowercased. Space-only values are kept as ''."""
    return _normalize_rows(domain_names, "domain", "domain_clean")


def clean_emails(email_addresses: DataFrame) -> DataFrame:
    """Return non-empty emails, trimmed and lowercased. Space-only values are kept as ''."""
    return _normalize_rows(email_addresses, "email", "email_clean")


def clean_services(services: DataFrame) -> DataFrame:
    """Return non-empty full URLs, trimmed and lowercased. Space-only values are kept as ''."""
    return _normalize_rows(services, "service_url", "service_clean")


def clean_passwords(passwords: DataFrame) -> DataFrame:
    """Return non-empty password tokens unchanged, since normalizing would merge distinct ones."""
    return passwords.filter(is_non_empty(col("password"))).select(
        "id", "record_id", "password"
    )


def clean_identifiers(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Trim and lowercase identifiers, dropping null and blank values."""
    return _normalize_rows(df.filter(trim(input_col) != ""), input_col, output_col)


def email_identifiers(email_addresses: DataFrame) -> DataFrame:
    """Return ``id``, ``record_id`` and the normalized ``address`` for non-blank emails."""
    return clean_identifiers(email_addresses, "email", "address")


def service_hosts(services: DataFrame) -> DataFrame:
    """Keep rows with a non-empty URL and add its ``host``, which may be ''."""
    url = col("service_url")
    return services.filter(is_non_empty(url)).withColumn("host", hosts.url_host(url))


def with_base_domain(
    df: DataFrame, host_col: str, prefixes: Sequence[str] = hosts.HOST_PREFIXES
) -> DataFrame:
    """Add ``host_stripped`` (the host with at most one prefix removed) and its ``base_domain``."""
    stripped = df.withColumn(
        "host_stripped", hosts.strip_prefix(col(host_col), prefixes)
    )
    return with_column_no_pushdown(
        stripped, "base_domain", hosts.base_domain(col("host_stripped"))
    )


def service_mentions(services: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return ``id``, ``record_id`` and ``base_domain`` for service URLs with a base domain."""
    mentions = with_base_domain(service_hosts(services), "host").filter(
        col("base_domain") != ""
    )
    return mentions.select("id", "record_id", "base_domain", *keep)


def domain_mentions(domain_names: DataFrame) -> DataFrame:
    """Return ``id``, ``record_id`` and ``base_domain`` for observed domains with a base domain."""
    mentions = with_base_domain(clean_domains(domain_names), "domain_clean")
    return mentions.filter(col("base_domain") != "").select(
        "id", "record_id", "base_domain"
    )


def valid_domains(domain_names: DataFrame) -> DataFrame:
    """Keep cleaned domains that are plain hostnames and add the country reports' ``base_domain``."""
    domain = col("domain_clean")
    valid_hosts = clean_domains(domain_names).filter(hosts.is_plain_domain(domain))
    return valid_hosts.withColumn("base_domain", hosts.last_two_labels(domain))


def strict_domain_mentions(domain_names: DataFrame) -> DataFrame:
    """Return ``id``, ``record_id`` and the country reports' ``base_domain`` for valid domains."""
    return valid_domains(domain_names).drop("domain_clean")


def with_ecosystem(
    df: DataFrame, ecosystem_domains: DataFrame, domain_col: str = "base_domain"
) -> DataFrame:
    """Add the provider ``ecosystem`` by exact domain match, defaulting to ``Other``."""
    lookup = ecosystem_domains.select(col("base_domain").alias(domain_col), "ecosystem")
    ecosystem = coalesce("ecosystem", lit(OTHER_ECOSYSTEM)).alias("ecosystem")
    return skew_aware_join(df, lookup, domain_col, "left").select(
        *df.columns, ecosystem
    )


def normalize_service_urls(
    services: DataFrame, ecosystem_domains: DataFrame
) -> DataFrame:
    """Derive the host, stripped host, base domain and ecosystem of each non-empty service URL."""
    urls = with_base_domain(service_hosts(services), "host")
    return with_ecosystem(
        urls.select("id", "record_id", "host", "host_stripped", "base_domain"),
        ecosystem_domains,
    )
