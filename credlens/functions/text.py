"""Cleaning rules for raw text. Trimming removes only spaces (U+0020)."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, nullif, trim

from credlens.settings import UNKNOWN


def is_non_empty(value: Column) -> Column:
    """Return whether the value is neither null nor empty. Space-only values count as non-empty."""
    return value.isNotNull() & (value != "")


def normalized(value: Column) -> Column:
    """Trim and lowercase the value."""
    return lower(trim(value))


def null_if_empty(value: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(value, lit(""))


def unknown_if_empty(value: Column) -> Column:
    """Replace null or empty values with ``UNKNOWN``."""
    return coalesce(null_if_empty(value), lit(UNKNOWN))


def country_bucket(country: Column) -> Column:
    """Trim the country code, preserving case, and map missing values to ``UNKNOWN``."""
    return unknown_if_empty(trim(country))
