"""Tests that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col, expr, lit, md5, when

from credlens.operators import sketches
from credlens.operators.token_filter import TokenFilter
from credlens.queries import estimates
from credlens.queries.sql import load_statements, with_definitions
from tests.support import brute_force
from tests.support.comparison import collect_rows, run_in_duckdb


@pytest.fixture(params=["realistic", "awkward", "empty"])
def folder(request, folders):
    return folders[request.param]


def exact(statement, folder):
    return run_in_duckdb(with_definitions(statement), folder)[1]


def assert_distinct_counts_close(estimated, expected):
    """Assert that keys match and counts (the last column) are within the larger of 5% and 2."""
    estimates_by_key = {row[:-1]: row[-1] for row in collect_rows(estimated)}
    assert estimates_by_key.keys() == {row[:-1] for row in expected}
    for *key, exact_count in expected:
        assert abs(estimates_by_key[tuple(key)] - exact_count) <= max(
            2, 0.05 * exact_count
        )


def assert_frequent_tokens(estimated, counts):
    total = sum(counts.values())
    estimated = dict(collect_rows(estimated))
    assert {
        token for token, count in counts.items() if count > total / 1000
    } <= estimated.keys()
    for token, estimate in estimated.items():
        assert counts[token] >= total / 2000
        assert abs(estimate - counts[token]) <= total / 2000


def test_service_domain_reach(spark, folder):
    expected = run_in_duckdb(load_statements()["service_domain_usage"], folder)[1]
    assert_distinct_counts_close(
        estimates.approx_service_domain_reach(spark, folder), expected
    )


def test_email_reach_rollup(spark, folder):
    expected = exact(
        """SELECT ['country_year', 'country', 'year', 'total'][grouping(country, year) + 1],
                  country, year, count(*), count(DISTINCT email_clean)
           FROM cleaned_emails JOIN cohort ON cohort.id = record_id
           WHERE email_clean <> '' GROUP BY CUBE (country, year) HAVING count(*) > 0""",
        folder,
    )
    assert_distinct_counts_close(
        estimates.approx_email_reach_rollup(spark, folder), expected
    )


def test_frequent_passwords(spark, folder):
    counts = dict(exact("SELECT password, occurrences FROM token_counts", folder))
    assert_frequent_tokens(estimates.approx_frequent_passwords(spark, folder), counts)


def test_frequent_passwords_near_threshold_are_detected_in_long_tailed_data(spark):
    # Synthetic tokens: 400 occur 1,001 times each in a million rows; the rest are unique.
    index = col("id") * 7919 % 1_000_000
    token = when(index < 400_400, index % 400).otherwise(index).cast("string")
    passwords_df = spark.range(0, 1_000_000, 1, 13).select("*", lit(1), token)
    counts = Counter(
        str(index % 400 if index < 400_400 else index) for index in range(1_000_000)
    )
    result_df = sketches.approx_frequent_passwords(
        passwords_df.toDF("id", "record_id", "password")
    )
    assert_frequent_tokens(result_df, counts)


def test_count_quantiles(spark, folder):
    statement = "SELECT country, list_sort(list(password_count)) FROM flagged_cohort GROUP BY ALL"
    counts = dict(exact(statement, folder))
    rows = sorted(collect_rows(estimates.approx_count_quantiles(spark, folder)))
    assert [row[:2] for row in rows] == sorted(product(counts, sketches.PERCENTILES))
    for country, percentile, size, value in rows:
        values = counts[country]
        assert size == len(values) and value in values
        assert 100 * bisect_left(values, value) <= (percentile + 1) * size
        assert 100 * bisect_right(values, value) >= (percentile - 1) * size


def test_seen_passwords(spark, folder):
    known_tokens = {row[2] for row in brute_force.read_table(folder, "passwords")}
    valid_files = brute_force.parse_valid_files(brute_force.read_files(folder)).values()
    incoming_counts = Counter(
        token for parsed in valid_files for token in parsed.lists["passwords"] if token
    )

    rows = estimates.approx_seen_passwords(spark, folder).collect()

    assert {row.password: row.occurrences for row in rows} == incoming_counts
    assert all(row.maybe_seen is True for row in rows if row.password in known_tokens)
    false_positive_flags = [
        row.maybe_seen for row in rows if row.password not in known_tokens
    ]
    assert sum(false_positive_flags) <= max(10, 0.02 * len(false_positive_flags))


def test_full_token_filter_is_compact_with_low_false_positive_rate(
    spark, without_broadcasts
):
    # Synthetic tokens.
    tokens_df = spark.range(400_000).select("*", lit(1), md5(col("id").cast("string")))
    tokens_df = tokens_df.toDF("id", "record_id", "password")
    token_filter = TokenFilter.of(tokens_df.filter("id < 200000"))
    maybe_seen_df = token_filter.check(tokens_df).filter("maybe_seen")
    positive_counts = dict(maybe_seen_df.groupBy(expr("id < 200000")).count().collect())
    assert positive_counts[True] == 200_000
    assert positive_counts[False] < 0.01 * 200_000
    assert token_filter.words.count() < 0.3 * 200_000
