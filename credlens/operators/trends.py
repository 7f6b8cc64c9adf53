"""Exposure trends over time. Periods without records appear with a count of 0."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lag,
    lit,
    map_from_entries,
    sequence,
    struct,
    trunc,
    try_element_at,
    zeroifnull,
)

from credlens.execution.frames import create_literal_df
from credlens.execution.ranking import top_n_per_group
from credlens.execution.scratch import materialize
from credlens.functions.shares import percent
from credlens.operators import cohorts
from credlens.operators.cleaning import service_mentions
from credlens.settings import STUDY_PERIOD, Period


def records_per_year(records: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    """Count cohort records for each year of the period, with the year-over-year change."""
    counts = (
        cohorts.with_year(cohorts.in_cohort(records, period)).groupBy("year").count()
    )
    zero_counts = [(year, 0) for year in range(period.start.year, period.end.year + 1)]
    previous_count = lag("record_count").over(Window.orderBy("year"))
    change = col("record_count") - previous_count
    return (
        counts.union(
            create_literal_df(records.sparkSession, zero_counts, "year int, count long")
        )
        .groupBy("year")
        .agg(F.sum("count").alias("record_count"))
        .withColumns({"change": change, "growth_pct": percent(change, previous_count)})
    )


def monthly_country_counts(
    records: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Count cohort records per raw country value for every month of the period."""
    first_month = lit(period.start.replace(day=1))
    months = sequence(first_month, lit(period.end), expr("INTERVAL 1 MONTH"))
    # Each country's map has at most one entry per month of the period.
    return (
        cohorts.in_cohort(records, period)
        .groupBy("country", trunc("timestamp", "month").alias("month"))
        .count()
        .groupBy("country")
        .agg(map_from_entries(collect_list(struct("month", "count"))).alias("counts"))
        .withColumn("month", explode(months))
        .withColumn("record_count", zeroifnull(try_element_at("counts", "month")))
        .drop("counts")
    )


def monthly_country_trend(
    records: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return monthly counts per country with change, 3-month moving average and running total."""
    country_window = Window.partitionBy("country").orderBy("month")
    count = col("record_count")
    return monthly_country_counts(records, period).withColumns(
        {
            "change": count - lag(count).over(country_window),
            "moving_mean": avg(count).over(country_window.rowsBetween(-2, 0)),
            "running_total": F.sum(count).over(country_window),
        }
    )


def service_domain_rank_by_year(
    records: DataFrame,
    services: DataFrame,
    period: Period = STUDY_PERIOD,
    limit: int = 30,
) -> DataFrame:
    """Return each year's top service domains with their overall rank in the previous year.

    To avoid a full sort, a domain's previous rank is computed by counting the domains that ranked
    at or above it.
    """
    cohort = cohorts.with_year(cohorts.in_cohort(records, period))
    counts = materialize(
        cohorts.join_child_rows(cohort, services, service_mentions, "year")
        .groupBy("year", "base_domain")
        .agg(F.count("*").alias("leak_count")),
        "yearly-service-counts",
    )
    sort_key = struct((-col("leak_count")).alias("deficit"), "base_domain")
    top_domains = top_n_per_group(
        counts, "year", [sort_key], limit, unique="base_domain"
    )

    join_keys = ["year", "base_domain"]
    previous_year = counts.select(
        (col("year") + 1).alias("year"), "base_domain", sort_key.alias("standing")
    )
    # Both broadcast tables have at most ``limit`` rows per year of the period.
    previous_sort_keys = previous_year.join(broadcast(top_domains), join_keys, "semi")
    previous_ranks = (
        previous_year.select("year", col("standing").alias("rival"))
        .join(broadcast(previous_sort_keys), "year")
        .filter(col("rival") <= col("standing"))
        .groupBy(*join_keys)
        .agg(F.count("*").cast("int").alias("previous_position"))
    )
    return top_domains.join(previous_ranks, join_keys, "left").select(
        *join_keys, "position", "leak_count", "previous_position"
    )
