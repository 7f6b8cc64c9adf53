"""Column expressions for computing percentages from counts."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, nullifzero, try_divide


def percent(count: Column, total: Column) -> Column:
    """Return ``count`` as an unrounded percentage of ``total``; null if ``total`` is zero."""
    return try_divide(100.0 * count, total)


def rounded_percent(count: Column, total: Column) -> Column:
    """Return the percentage rounded half up to two decimals; null if ``total`` is zero.

    Uses integer arithmetic because doubles round 92 out of 640 to 14.37 instead of 14.38.
    """
    basis_points = call_function("div", 20_000 * count + total, 2 * nullifzero(total))
    return basis_points / 100
