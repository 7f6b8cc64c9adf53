"""Weak and reused passwords. Tokens are hashed, so weakness is measured by frequency alone."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from credlens.execution.frames import union_by_name
from credlens.execution.joins import skew_aware_join, filter_by_keys, prune_stored_rows
from credlens.execution.ranking import sort_by_measure
from credlens.execution.scratch import materialize_for_broadcast
from credlens.functions.shares import percent
from credlens.operators.cleaning import clean_passwords, clean_identifiers
from credlens.operators.usage import usage_counts
from credlens.settings import WEAK_THRESHOLD

SWEEP_THRESHOLDS = (10, 50, 100, 500, 1000, 5000)


def weak_tokens(passwords: DataFrame, threshold: int = WEAK_THRESHOLD) -> DataFrame:
    """Return ``password`` and ``occurrences`` for tokens with more than ``threshold`` rows."""
    counts = (
        clean_passwords(passwords)
        .groupBy("password")
        .agg(count("*").alias("occurrences"))
    )
    return counts.filter(col("occurrences") > threshold)


def weak_passwords(passwords: DataFrame, threshold: int = WEAK_THRESHOLD) -> DataFrame:
    """Return weak tokens with distinct record counts, which are computed only for those tokens."""
    weak_rows = weak_password_rows(passwords, weak_tokens(passwords, threshold))
    return usage_counts(weak_rows, "password", count="occurrences")


def update_weak_passwords(
    weak_df: DataFrame,
    passwords: DataFrame,
    appended_rows: DataFrame,
    threshold: int = WEAK_THRESHOLD,
) -> DataFrame:
    """Incrementally update ``weak_df``, a previous result of ``weak_passwords``.

    Assumes ``appended_rows`` are the only change to ``passwords`` since then. Tokens without new
    rows are unchanged, so a small delivery shuffles only the counts of its own tokens. Neither
    measure can decrease, so the maximum of the old and new values is the current one.
    """
    recomputed_df = weak_passwords(
        prune_stored_rows(passwords, appended_rows, ["password"]), threshold
    )
    measures = (F.max(name).alias(name) for name in weak_df.drop("password").columns)
    return union_by_name([weak_df, recomputed_df]).groupBy("password").agg(*measures)


def top_weak_passwords(weak_df: DataFrame, limit: int = 50) -> DataFrame:
    """Return the most frequent weak passwords."""
    return sort_by_measure(weak_df, "occurrences", "password").limit(limit)


def weak_password_rows(passwords: DataFrame, weak_df: DataFrame) -> DataFrame:
    """Filter ``passwords`` to rows that match a weak token."""
    return filter_by_keys(passwords, weak_df, "password")


def weak_threshold_sweep(
    records: DataFrame,
    passwords: DataFrame,
    thresholds: Sequence[int] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Count weak tokens, rows and records at each threshold.

    A record is weak at every threshold below the count of its most frequent token, so all
    thresholds are evaluated in a single pass.
    """
    tokens = materialize_for_broadcast(
        weak_tokens(passwords, min(thresholds)), "frequent-tokens"
    )
    max_occurrences = (
        skew_aware_join(passwords, tokens, "password")
        .groupBy(col("record_id").alias("id"))
        .agg(F.max("occurrences").alias("worst"))
    )
    tokens_and_records = union_by_name(
        [
            tokens.select("occurrences"),
            records.select("id").join(max_occurrences, "id", "left"),
        ]
    )

    def build_measures(threshold: int) -> Column:
        is_weak = col("occurrences") > threshold
        weak_records = count_if(col("worst") > threshold)
        return struct(
            lit(threshold).alias("threshold"),
            count_if(is_weak).alias("weak_tokens"),
            zeroifnull(F.sum(when(is_weak, col("occurrences")))).alias("weak_rows"),
            weak_records.alias("weak_records"),
            percent(weak_records, count("id")).alias("weak_share_pct"),
        )

    measures = tokens_and_records.agg(
        array(*map(build_measures, thresholds)).alias("outcomes")
    )
    return measures.select(inline("outcomes"))


def password_reuse_per_record(passwords: DataFrame) -> DataFrame:
    """Measure token reuse within each record and count the tokens shared with other records.

    The shared count is derived by subtracting tokens unique to one record, so high-frequency
    tokens are only aggregated and never joined back to their records.
    """
    record_token_counts = (
        clean_passwords(passwords)
        .filter(col("record_id").isNotNull())
        .groupBy("record_id", "password")
        .agg(count("*").alias("repeats"))
    )
    record_stats = record_token_counts.groupBy("record_id").agg(
        F.sum("repeats").alias("token_rows"),
        count("*").alias("distinct_tokens"),
        F.max("repeats").alias("max_repeats"),
    )
    unshared_counts = (
        clean_passwords(passwords)
        .groupBy("password")
        .agg(
            F.min("record_id").alias("record_id"),
            F.max("record_id").alias("last_holder"),
        )
        .filter(col("record_id") == col("last_holder"))
        .groupBy("record_id")
        .agg(count("*").alias("private_tokens"))
    )
    row_count = col("token_rows")
    distinct_count = col("distinct_tokens")
    return record_stats.join(unshared_counts, "record_id", "left").select(
        *record_stats.columns,
        (distinct_count - zeroifnull("private_tokens")).alias("shared_tokens"),
        ((row_count - distinct_count) / row_count).alias("reuse_ratio"),
    )


def identifier_reuse_spectrum(
    passwords: DataFrame, usernames: DataFrame, email_addresses: DataFrame
) -> DataFrame:
    """Build a histogram of distinct devices per password token, username and email address."""
    dfs_by_kind = {
        "password": clean_passwords(passwords).withColumnRenamed("password", "value"),
        "username": clean_identifiers(usernames, "username", "value"),
        "email": clean_identifiers(email_addresses, "email", "value"),
    }
    identifiers = union_by_name(
        df.withColumn("kind", lit(kind)) for kind, df in dfs_by_kind.items()
    )
    histogram = (
        usage_counts(identifiers.filter(col("record_id").isNotNull()), "kind", "value")
        .groupBy("kind", col("distinct_records").alias("spread"))
        .agg(count("*").alias("value_count"), F.sum("leak_count").alias("row_count"))
    )
    # n rows produce at most sqrt(2n) distinct spread values, so this window stays small.
    cumulative_window = Window.partitionBy("kind").orderBy(desc("spread"))
    return histogram.withColumn(
        "values_at_least", F.sum("value_count").over(cumulative_window)
    )
