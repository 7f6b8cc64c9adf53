"""Weak-password prevalence. ``cohort_facts`` holds the cohort's fact rows, including the flag."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from credlens.execution.ranking import sort_by_measure
from credlens.functions.shares import rounded_percent
from credlens.operators.cleaning import service_mentions
from credlens.operators.cohorts import join_child_rows, with_country_name
from credlens.operators.facts import WEAK_FLAG


def weak_share(facts: DataFrame, *group_keys: str) -> DataFrame:
    """Compute total records, weak records and the rounded weak percentage per group."""
    return facts.groupBy(*group_keys).agg(
        count("*").alias("total_records"),
        count_if(WEAK_FLAG).alias("weak_records"),
        rounded_percent(count_if(WEAK_FLAG), count("*")).alias("weak_share_pct"),
    )


def weak_flag_counts(cohort_facts: DataFrame) -> DataFrame:
    """Count records with and without a weak password."""
    return cohort_facts.groupBy(WEAK_FLAG).agg(count("*").alias("record_count"))


def weak_share_by_country(
    cohort_facts: DataFrame,
    countries: DataFrame,
    min_records: int = 500,
    limit: int = 15,
) -> DataFrame:
    """Return the top raw country codes by weak share, among those exceeding ``min_records``."""
    eligible_countries = weak_share(cohort_facts, "country").filter(
        col("total_records") > min_records
    )
    return sort_by_measure(
        with_country_name(eligible_countries, countries), "weak_share_pct", "country"
    ).limit(limit)


def weak_share_by_service_domain(
    cohort_facts: DataFrame, services: DataFrame
) -> DataFrame:
    """Compute the share of each service's devices that have a weak password on any account."""
    records = cohort_facts.withColumnRenamed("record_id", "id")
    mentions = join_child_rows(records, services, service_mentions, WEAK_FLAG)
    return weak_share(mentions.drop("id").distinct(), "base_domain")
