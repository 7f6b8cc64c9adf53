"""Comparisons between countries. ``cohort`` is the output of ``cohorts.in_cohort``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, count_if, desc, row_number

from credlens.execution.frames import create_literal_df
from credlens.execution.joins import skew_aware_join
from credlens.execution.ranking import sort_by_measure, top_n_per_group
from credlens.execution.scratch import materialize_for_broadcast
from credlens.functions.shares import percent, rounded_percent
from credlens.functions.text import country_bucket, normalized, unknown_if_empty
from credlens.operators import cohorts
from credlens.operators.cleaning import strict_domain_mentions
from credlens.operators.facts import WEAK_FLAG
from credlens.schemas import COUNT_COLUMNS
from credlens.settings import STUDY_PERIOD, Period

COMPARED_COUNTRIES = ("US", "IN")


def _count_records_by_country_name(
    cohort: DataFrame, countries: DataFrame
) -> DataFrame:
    country_counts = cohorts.with_country_name(
        cohort.groupBy("country").count(), countries
    )
    return country_counts.groupBy("country_name").agg(
        F.sum("count").alias("record_count")
    )


def top_countries(
    cohort: DataFrame, countries: DataFrame, limit: int = 15
) -> DataFrame:
    """Return the top countries by record count, ignoring code case and dropping unmatched codes."""
    country_counts = _count_records_by_country_name(cohort, countries).filter(
        col("country_name").isNotNull()
    )
    return sort_by_measure(country_counts, "record_count", "country_name").limit(limit)


def top_country_share(
    cohort: DataFrame, countries: DataFrame, limit: int = 15
) -> DataFrame:
    """Compute the top countries' individual and cumulative shares of the whole cohort."""
    total = cohort.agg(count("*")).scalar()
    top_df = top_countries(cohort, countries, limit).withColumn("total", total)
    rank_window = Window.orderBy(desc("record_count"), "country_name")
    return top_df.select(
        "country_name",
        row_number().over(rank_window).alias("position"),
        "record_count",
        percent(col("record_count"), col("total")).alias("share_pct"),
        percent(F.sum("record_count").over(rank_window), col("total")).alias(
            "cumulative_pct"
        ),
    )


def compare_countries(
    facts: DataFrame,
    countries: DataFrame,
    country_codes: Sequence[str] = COMPARED_COUNTRIES,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Compare mean password count and weak share by country, including codes with no records."""
    measures = (
        cohorts.in_period(facts, period)
        .filter(col("country").isin(*country_codes))
        .groupBy("country")
        .agg(
            count("*").alias("total_records"),
            avg("password_count").alias("mean_passwords"),
            count_if(WEAK_FLAG).alias("weak_records"),
            rounded_percent(count_if(WEAK_FLAG), count("*")).alias("weak_share_pct"),
        )
    )
    codes_df = create_literal_df(
        facts.sparkSession, [(code,) for code in set(country_codes)], "country string"
    )
    comparison_df = codes_df.join(measures, "country", "left").fillna(
        0, ["total_records", "weak_records"]
    )
    return cohorts.with_country_name(comparison_df, countries)


def country_year_totals(cohort_facts: DataFrame) -> DataFrame:
    """Count records, weak records and child rows by country and year, with subtotals and a total."""
    return cohorts.aggregate_by_country_and_year(
        cohorts.with_year(cohort_facts),
        count("*").alias("record_count"),
        count_if(WEAK_FLAG).alias("weak_records"),
        *(F.sum(column).alias(column) for column in COUNT_COLUMNS),
    )


def top_domains_per_country(
    cohort: DataFrame, domain_names: DataFrame, limit: int = 20
) -> DataFrame:
    """Compute the case study's domain ranking for every raw country code."""
    counts = (
        cohorts.join_child_rows(cohort, domain_names, strict_domain_mentions, "country")
        .groupBy("country", "base_domain")
        .agg(count("*").alias("leak_count"))
    )
    sort_order = [desc("leak_count"), asc("base_domain")]
    return top_n_per_group(counts, "country", sort_order, limit, unique="base_domain")


def keyboard_by_country(records: DataFrame) -> DataFrame:
    """Compute each keyboard layout's share of records per country, over all dates."""
    country = country_bucket(col("country")).alias("country_clean")
    keyboard = unknown_if_empty(normalized(col("keyboard"))).alias("keyboard_clean")
    layout_counts = records.groupBy(country, keyboard).agg(
        count("*").alias("record_count")
    )
    layout_counts = materialize_for_broadcast(layout_counts, "keyboard-counts")
    totals = layout_counts.groupBy("country_clean").agg(
        F.sum("record_count").alias("total")
    )
    share = percent(col("record_count"), col("total")).alias("share_pct")
    return skew_aware_join(layout_counts, totals, "country_clean").select(
        *layout_counts.columns, share
    )
