"""Exposure metrics for the major provider ecosystems."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    sort_array,
)

from credlens.execution.joins import skew_aware_join
from credlens.execution.ranking import sort_by_measure
from credlens.functions.shares import percent
from credlens.operators.cleaning import service_mentions
from credlens.operators.usage import usage_counts


def ecosystem_mentions(services: DataFrame, ecosystem_domains: DataFrame) -> DataFrame:
    """Return service mentions that match a provider domain, with the provider's ``ecosystem``."""
    return skew_aware_join(service_mentions(services), ecosystem_domains, "base_domain")


def ecosystem_domain_usage(
    services: DataFrame, ecosystem_domains: DataFrame
) -> DataFrame:
    """Count usage of provider base domains, filtering out all other rows before the shuffle."""
    return usage_counts(ecosystem_mentions(services, ecosystem_domains), "base_domain")


def ecosystem_totals(
    domain_usage: DataFrame, ecosystem_domains: DataFrame
) -> DataFrame:
    """Sum service domain usage by ecosystem. A record is counted once per domain."""
    totals = (
        domain_usage.join(ecosystem_domains, "base_domain")
        .groupBy("ecosystem")
        .agg(
            F.sum("leak_count").alias("total_leaks"),
            F.sum("distinct_records").alias("total_records"),
        )
    )
    return sort_by_measure(totals, "total_leaks", "ecosystem")


def ecosystem_share_by_country(
    cohort: DataFrame, services: DataFrame, ecosystem_domains: DataFrame
) -> DataFrame:
    """Compute the share of distinct records that expose each ecosystem, per raw country code."""
    mentions = ecosystem_mentions(services, ecosystem_domains)
    exposed_counts = (
        mentions.select(col("record_id").alias("id"), "ecosystem")
        .distinct()
        .join(cohort, "id")
        .groupBy("country", "ecosystem")
        .agg(count("*").alias("exposed_records"))
    )
    totals = cohort.groupBy("country").agg(count("*").alias("total_records"))
    share = percent(col("exposed_records"), col("total_records"))
    return exposed_counts.join(totals, "country").withColumn("share_pct", share)


def ecosystem_overlap(
    records: DataFrame, services: DataFrame, ecosystem_domains: DataFrame
) -> DataFrame:
    """Count records by their set of exposed ecosystems (``+``-delimited, or '' for none)."""
    # collect_set is bounded by the number of providers, regardless of a record's service count.
    record_ecosystems = (
        ecosystem_mentions(services, ecosystem_domains)
        .groupBy(col("record_id").alias("id"))
        .agg(array_join(sort_array(collect_set("ecosystem")), "+").alias("ecosystems"))
    )
    return (
        records.join(record_ecosystems, "id", "left")
        .groupBy(coalesce("ecosystems", lit("")).alias("ecosystems"))
        .agg(count("*").alias("record_count"))
    )
