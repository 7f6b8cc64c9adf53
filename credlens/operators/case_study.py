"""Single-country case study. ``focus`` is the output of ``cohorts.in_focus``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    call_function,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    percentile,
    sequence,
    stddev_samp,
    struct,
    when,
)

from credlens.execution.ranking import sort_by_measure
from credlens.functions.shares import percent
from credlens.operators.cleaning import strict_domain_mentions, valid_domains
from credlens.operators.cohorts import join_child_rows
from credlens.operators.facts import WEAK_FLAG


def password_count_summary(focus_facts: DataFrame) -> DataFrame:
    """Summarize passwords per record: count, mean, sample stddev, range and exact quartiles.

    The exact percentile stores one counter per distinct value rather than one entry per record.
    """
    password_count = col("password_count")
    quartiles = percentile(password_count, [0.25, 0.5, 0.75])
    return focus_facts.agg(
        count("*").alias("record_count"),
        avg(password_count).alias("mean"),
        stddev_samp(password_count).alias("std"),
        F.min(password_count).alias("min"),
        quartiles[0].alias("p25"),
        quartiles[1].alias("p50"),
        quartiles[2].alias("p75"),
        F.max(password_count).alias("max"),
    )


def password_count_histogram(
    focus_facts: DataFrame, clip: int = 20, bins: int = 20
) -> DataFrame:
    """Build an equal-width histogram of passwords per record, capping values at ``clip``.

    The bins span the observed range, padded by 0.5 on each side if all values are equal. The last
    bin includes its upper edge.
    """
    value = col("value")
    low = col("low")
    high = col("high")
    # Double the values so the 0.5 padding and all comparisons use integer arithmetic.
    doubled = 2 * least("password_count", lit(clip))
    padding = (F.min(value) == F.max(value)).cast("int")
    # After clipping there are at most ``clip`` + 1 frequencies to collect.
    distribution = (
        focus_facts.groupBy(doubled.alias("value"))
        .count()
        .agg(
            (F.min(value) - padding).alias("low"),
            (F.max(value) + padding).alias("high"),
            collect_list(struct("value", "count")).alias("frequencies"),
        )
        .filter(low.isNotNull())
    )

    def get_bin_edge(index: Column) -> Column:
        return (low * bins + (high - low) * index) / (2 * bins)

    def add_if_in_bin(acc: Column, entry: Column) -> Column:
        index = call_function("div", (entry["value"] - low) * bins, high - low)
        in_bin = least(index, lit(bins - 1)) == col("bin")
        return when(in_bin, acc + entry["count"]).otherwise(acc)

    return distribution.withColumn(
        "bin", explode(sequence(lit(0), lit(bins - 1)))
    ).select(
        "bin",
        get_bin_edge(col("bin")).alias("lower"),
        get_bin_edge(col("bin") + 1).alias("upper"),
        aggregate("frequencies", lit(0).cast("long"), add_if_in_bin).alias(
            "record_count"
        ),
    )


def focus_weak_share(focus_facts: DataFrame) -> DataFrame:
    """Return the percentage of ``weak`` and ``non_weak`` records, omitting empty categories."""
    category = when(col(WEAK_FLAG), "weak").otherwise("non_weak").alias("category")
    share = percent(col("count"), F.sum("count").over(Window.partitionBy()))
    shares = (
        focus_facts.groupBy(category)
        .count()
        .select("category", share.alias("share_pct"))
    )
    return sort_by_measure(shares, "share_pct", "category")


def focus_domains(focus: DataFrame, domain_names: DataFrame) -> DataFrame:
    """Return the valid hostnames in the focus records, with their base domains."""
    return join_child_rows(focus, domain_names, valid_domains)


def focus_top_domains(
    focus: DataFrame, domain_names: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the most frequent base domains in the focus records."""
    domains = join_child_rows(focus, domain_names, strict_domain_mentions)
    counts = domains.groupBy("base_domain").agg(count("*").alias("leak_count"))
    return sort_by_measure(counts, "leak_count", "base_domain").limit(limit)
