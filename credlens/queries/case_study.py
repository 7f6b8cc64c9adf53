"""Case study queries for the focus cohort: ``US`` records dated 2019 to 2022."""

from pyspark.sql import DataFrame, SparkSession

from credlens.operators import case_study
from credlens.operators.cohorts import in_focus
from credlens.operators.facts import build_count_facts, build_flagged_facts
from credlens.schemas import PASSWORDS
from credlens.sources.table_folder import TableFolder


def focus_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the focus cohort's fact rows without the IP address column."""
    return in_focus(build_flagged_facts(TableFolder(spark, folder))).drop(
        "device_ip_addr"
    )


def password_count_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean, spread and quartiles of passwords per device in the focus cohort."""
    facts_df = build_count_facts(TableFolder(spark, folder), [PASSWORDS])
    return case_study.password_count_summary(in_focus(facts_df))


def password_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return a 20-bin histogram of passwords per device in the focus cohort, clipped at 20."""
    facts_df = build_count_facts(TableFolder(spark, folder), [PASSWORDS])
    return case_study.password_count_histogram(in_focus(facts_df))


def focus_weak_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of focus cohort records with and without a weak password."""
    facts_df = build_flagged_facts(TableFolder(spark, folder), children=())
    return case_study.focus_weak_share(in_focus(facts_df))


def focus_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return the focus cohort's plain hostnames, which are the input to its domain ranking."""
    tables = TableFolder(spark, folder)
    return case_study.focus_domains(in_focus(tables["records"]), tables["domain_names"])


def focus_top_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most frequent base domains in the focus cohort."""
    tables = TableFolder(spark, folder)
    return case_study.focus_top_domains(
        in_focus(tables["records"]), tables["domain_names"]
    )
