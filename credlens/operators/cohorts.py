"""Study cohort selection. The filters apply to both ``records`` and fact rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, grouping_id, lit, upper, year

from credlens.execution.joins import skew_aware_join
from credlens.execution.scratch import materialize_for_broadcast
from credlens.settings import FOCUS_COUNTRY, STUDY_PERIOD, UNKNOWN, Period


def in_period(rows: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    """Filter to rows whose timestamp falls within the period, inclusive."""
    return rows.filter(col("timestamp").between(period.start, period.end))


def in_cohort(rows: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    """Filter to rows in the period whose raw country is not null, '' or ``UNKNOWN``."""
    return in_period(rows, period).filter(~col("country").isin("", UNKNOWN))


def in_focus(
    rows: DataFrame, country: str = FOCUS_COUNTRY, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Filter to rows in the period with this country code (case- and whitespace-sensitive)."""
    return in_period(rows, period).filter(col("country") == country)


def with_year(rows: DataFrame) -> DataFrame:
    """Add the calendar ``year`` of the infection."""
    return rows.withColumn("year", year("timestamp"))


def with_country_name(rows: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``country_name`` by looking up the upper-cased, untrimmed code; null if unmatched."""
    keyed_df = rows.withColumn("alpha_2", upper("country"))
    return skew_aware_join(keyed_df, countries, "alpha_2", "left").select(
        *rows.columns, "country_name"
    )


def analysis_cohort(
    facts: DataFrame, countries: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the cohort's fact rows, enriched with country name and year."""
    return with_year(with_country_name(in_cohort(facts, period), countries))


def join_child_rows(
    records: DataFrame,
    child_table: DataFrame,
    clean_fn: Callable[[DataFrame], DataFrame],
    *record_columns: str,
) -> DataFrame:
    """Join cleaned child rows to the given records, adding ``record_columns`` from the parent.

    Cleaning runs before the join so that only the narrow, cleaned rows are shuffled.
    """
    parents = records.select(col("id").alias("record_id"), *record_columns)
    join_type = "inner" if record_columns else "semi"
    return skew_aware_join(
        clean_fn(child_table),
        materialize_for_broadcast(parents, "parents"),
        "record_id",
        join_type,
        child_table,
    )


def aggregate_by_country_and_year(rows: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate at each ``level``: ``country_year``, ``country``, ``year`` and ``total``."""
    levels = lit(["country_year", "country", "year", "total"])
    totals = rows.cube("country", "year").agg(
        get(levels, grouping_id().cast("int")).alias("level"), *measures
    )
    return totals.select("level", *totals.drop("level").columns)
