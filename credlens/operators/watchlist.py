"""Exposure of the addresses and domains whose owners requested alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    lit,
    sort_array,
    struct,
    transform,
    trim,
)

from credlens.execution.frames import union_by_name
from credlens.execution.joins import skew_aware_join, filter_by_keys
from credlens.execution.scratch import materialize_for_broadcast
from credlens.functions import hosts
from credlens.functions.text import normalized
from credlens.operators.cleaning import clean_identifiers


def watchlist_terms(watchlist: DataFrame, kind: str) -> DataFrame:
    """Return ``watch_id`` and the normalized ``term`` for non-blank entries of the given kind."""
    entries = watchlist.filter((col("kind") == kind) & (trim("term") != ""))
    return entries.select("watch_id", normalized(col("term")).alias("term"))


def _email_matches(watchlist: DataFrame, email_addresses: DataFrame) -> DataFrame:
    terms = watchlist_terms(watchlist, "email").select("term").distinct()
    return filter_by_keys(
        clean_identifiers(email_addresses, "email", "term"), terms, "term"
    )


def _domain_matches(watchlist: DataFrame, domain_names: DataFrame) -> DataFrame:
    """Match subdomains by equi-joining on domain suffixes with the same label count as a term."""
    terms = watchlist_terms(watchlist, "domain").select("term").distinct()
    term_depths = sort_array(collect_set(hosts.label_count(col("term"))))
    depths = terms.agg(term_depths).first()[0] or [1]
    domain, depth = col("domain"), col("depth")
    suffixes = (
        clean_identifiers(domain_names, "domain", "domain")
        .withColumn("labels", hosts.label_count(domain))
        .withColumn("depth", explode(F.slice(lit(depths), 1, "labels")))
        .filter(depth <= col("labels"))
        .select("id", "record_id", hosts.last_labels(domain, depth).alias("term"))
    )
    return filter_by_keys(suffixes, terms, "term")


def watchlist_exposure(
    watchlist: DataFrame,
    email_addresses: DataFrame,
    domain_names: DataFrame,
    records: DataFrame,
) -> DataFrame:
    """Return the leak count, device count and first and last seen times per watchlist entry.

    An ``email`` entry matches that address; a ``domain`` entry matches that domain and its
    subdomains. Each term is aggregated once, even if several entries share it.
    """
    matches = {
        "email": _email_matches(watchlist, email_addresses),
        "domain": _domain_matches(watchlist, domain_names),
    }
    mentions = (
        union_by_name(df.withColumn("kind", lit(kind)) for kind, df in matches.items())
        .groupBy(struct("kind", "term").alias("watched"), "record_id")
        .count()
    )
    timestamps = records.select(col("id").alias("record_id"), "timestamp")
    exposure = (
        skew_aware_join(
            mentions,
            timestamps,
            "record_id",
            "left",
            raw=union_by_name([email_addresses, domain_names]),
        )
        .groupBy("watched")
        .agg(
            F.sum("count").alias("leak_count"),
            count("record_id").alias("distinct_records"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    join_key = struct("kind", normalized(col("term")).alias("term")).alias("watched")
    entries = watchlist.select("watch_id", join_key)
    entry_exposure = skew_aware_join(
        entries, materialize_for_broadcast(exposure, "term-exposure"), "watched", "left"
    )
    return entry_exposure.drop("watched").fillna(0, ["leak_count", "distinct_records"])


def email_alerts(valid_files: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return one row per watchlist entry and record whose files contain the entry's address."""
    entries = watchlist_terms(watchlist, "email")
    addresses = array_distinct(transform("email_addresses", normalized))
    exposed_emails = valid_files.select(
        "filename", col("id").alias("record_id"), explode(addresses).alias("term")
    )
    matches = filter_by_keys(exposed_emails, entries.select("term").distinct(), "term")
    return skew_aware_join(matches.drop("filename").distinct(), entries, "term").select(
        "watch_id", "record_id", col("term").alias("email_clean")
    )
