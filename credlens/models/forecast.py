"""Forecast monthly infections per country one year ahead."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    lit,
    month,
    months_between,
    regr_sxx,
    regr_sxy,
    try_divide,
    when,
    zeroifnull,
)

from credlens.operators.trends import monthly_country_counts
from credlens.settings import STUDY_PERIOD, Period

_MIN_FORECAST = 1e-6


def forecast_monthly_records(
    records: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Forecast the twelve months after ``period`` using a linear trend with monthly seasonality.

    The least-squares fit has a closed form, so one aggregation fits all countries. The slope is the
    covariance of time and count divided by the variance of time, both pooled within calendar months,
    and each month's line passes through that month's means. Periods of a year or less have no
    trend, and forecasts are clipped at zero.
    """
    first_month = lit(period.start.replace(day=1))
    elapsed = months_between("month", first_month)
    count = col("record_count")
    monthly_stats = (
        monthly_country_counts(records, period)
        .groupBy("country", month("month"))
        .agg(
            add_months(F.max("month"), 12).alias("month"),
            avg(elapsed).alias("mean_elapsed"),
            avg(count).alias("mean_count"),
            regr_sxy(count, elapsed).alias("covariation"),
            regr_sxx(count, elapsed).alias("variation"),
        )
    )
    country_window = Window.partitionBy("country")
    slope = try_divide(
        F.sum("covariation").over(country_window),
        F.sum("variation").over(country_window),
    )
    fitted = col("mean_count") + zeroifnull(slope) * (elapsed - col("mean_elapsed"))
    forecast = when(fitted < _MIN_FORECAST, 0.0).otherwise(fitted)
    return monthly_stats.select("country", "month", forecast.alias("forecast"))
