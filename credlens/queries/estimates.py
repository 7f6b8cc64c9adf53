"""Low-cost approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from credlens.operators import sketches
from credlens.operators.cohorts import in_cohort
from credlens.operators.facts import build_count_facts
from credlens.plans import summaries
from credlens.queries.trial import create_scratch_warehouse
from credlens.schemas import PASSWORDS
from credlens.sources.table_folder import TableFolder


def approx_service_domain_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of affected records per service base domain."""
    return sketches.approx_service_domain_reach(TableFolder(spark, folder)["services"])


def approx_frequent_passwords(spark: SparkSession, folder: str) -> DataFrame:
    """Find password tokens that occur in more than 0.1% of rows, without counting every token."""
    return sketches.approx_frequent_passwords(TableFolder(spark, folder)["passwords"])


def approx_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of passwords per device for each country in the cohort."""
    facts_df = build_count_facts(TableFolder(spark, folder), [PASSWORDS])
    return sketches.approx_count_quantiles(in_cohort(facts_df))


def approx_email_reach_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct email counts by country and year by merging stored sketches."""
    warehouse = create_scratch_warehouse(spark, folder, "records", "email_addresses")
    return sketches.email_reach_rollup(summaries.store_email_sketches(warehouse))


def approx_seen_passwords(spark: SparkSession, folder: str) -> DataFrame:
    """Check which incoming tokens are definitely new, using a Bloom filter of known tokens."""
    warehouse = create_scratch_warehouse(spark, folder, "passwords")
    summaries.store_known_tokens(warehouse)
    return summaries.check_delivered_tokens(
        TableFolder(spark, folder)["device_files"], warehouse
    )
