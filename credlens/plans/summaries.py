"""Stored sketches and Bloom filters that serve queries without scanning the base tables."""

from pyspark.sql import DataFrame

from credlens.operators import sketches
from credlens.operators.cohorts import in_cohort
from credlens.operators.file_parsing import valid_files, parse_files
from credlens.operators.token_filter import TokenFilter, delivered_tokens
from credlens.schemas import EMAILS, PASSWORDS, RECORDS
from credlens.settings import STUDY_PERIOD, Period
from credlens.sources.warehouse import Warehouse

EMAIL_SKETCHES = "email_reach_sketches"
KNOWN_TOKENS = "known_token_filter"


def store_email_sketches(
    warehouse: Warehouse, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Write and return a mergeable sketch of exposed email addresses per country and year."""
    txn = warehouse.begin()
    cohort_df = in_cohort(txn[RECORDS], period)
    txn.replace({EMAIL_SKETCHES: sketches.email_sketches(cohort_df, txn[EMAILS.name])})
    txn.commit()
    return txn[EMAIL_SKETCHES]


def store_known_tokens(warehouse: Warehouse) -> None:
    """Write a Bloom filter of all password tokens, using about two bytes per distinct token."""
    txn = warehouse.begin()
    bloom_filter = TokenFilter.of(txn[PASSWORDS.name])
    txn.replace({KNOWN_TOKENS: bloom_filter.words})
    txn.marks[KNOWN_TOKENS] = {"word_count": bloom_filter.word_count}
    txn.commit()


def check_delivered_tokens(files_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Check which tokens in a delivery are definitely new, using only the stored Bloom filter."""
    snapshot = warehouse.snapshot()
    bloom_filter = TokenFilter(
        snapshot[KNOWN_TOKENS], snapshot.marks[KNOWN_TOKENS]["word_count"]
    )
    return bloom_filter.check(delivered_tokens(valid_files(parse_files(files_df))))
