"""Queries that return statistical model outputs."""

from pyspark.sql import DataFrame, SparkSession

from credlens.models import country_inference, forecast, interests, segments
from credlens.operators.facts import build_count_facts
from credlens.plans.risk_scoring import score_weak_password_risk
from credlens.queries.trial import create_scratch_warehouse
from credlens.schemas import DATA_TABLES
from credlens.sources.table_folder import TableFolder


def infer_missing_country(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each record's country from its keyboard layout, IP address and domains."""
    tables = TableFolder(spark, folder)
    return country_inference.infer_missing_country(
        tables["records"], tables["domain_names"], tables["countries"]
    )


def weak_password_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each cohort record's weak-password probability from its size and country."""
    return score_weak_password_risk(
        create_scratch_warehouse(spark, folder, *DATA_TABLES)
    )


def segment_records(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster devices into five behavioural segments by their counts of each exposed item type."""
    return segments.segment_records(build_count_facts(TableFolder(spark, folder)))


def service_interest_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each device's weights on eight interest topics learned from service co-occurrence."""
    return interests.fit_interest_model(TableFolder(spark, folder)["services"]).profiles


def forecast_monthly_records(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast 2023 monthly infections for each cohort country from trend and seasonality."""
    return forecast.forecast_monthly_records(TableFolder(spark, folder)["records"])
