"""Approximate aggregations using fixed-size sketches, for when exact ones shuffle too much."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from credlens.operators import cleaning, cohorts

# A HyperLogLog sketch with 2**14 registers takes 8 KB and has a standard error below 1%. Small
# sets use a sparse representation that is nearly exact.
_HLL_LG_CONFIG_K = 14

# Per-partition frequent-items sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256

PERCENTILES = (25, 50, 75, 90, 99)


def approx_service_domain_reach(services: DataFrame) -> DataFrame:
    """Return the exact mention count and approximate distinct records per service base domain."""
    approx_records = hll_sketch_estimate(hll_sketch_agg("record_id", _HLL_LG_CONFIG_K))
    return (
        cleaning.service_mentions(services)
        .groupBy("base_domain")
        .agg(count("*").alias("leak_count"), approx_records.alias("approx_records"))
    )


def approx_frequent_passwords(passwords: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find tokens that occur in more than one in ``one_in`` rows, in a single pass.

    A frequent-items sketch never undercounts, and at this size it overcounts by less than half
    the threshold. Every frequent token is therefore returned, and none below half the threshold.
    """
    max_items = lit(10 * one_in)
    partial_sketches = (
        cleaning.clean_passwords(passwords)
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            call_function("approx_top_k_accumulate", col("password"), max_items).alias(
                "sketch"
            ),
            count("*").alias("row_count"),
        )
    )
    # Group by a constant so empty input yields no rows; an empty merge would have no item type.
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items).alias("sketch"),
        F.sum("row_count").alias("row_count"),
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), lit(2 * one_in))
    return (
        merged.select("row_count", inline(top_items))
        .filter(col("count") * one_in > col("row_count"))
        .select(col("item").alias("password"), col("count").alias("approx_occurrences"))
    )


def approx_count_quantiles(
    cohort_facts: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of passwords per record by country, with a rank error of 0.1%."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("password_count", fractions, accuracy=1000)
    return (
        cohort_facts.groupBy("country")
        .agg(
            count("*").alias("record_count"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select("*", explode("estimates").alias("percentile", "approx_passwords"))
        .select("country", "percentile", "record_count", "approx_passwords")
    )


def email_sketches(cohort: DataFrame, email_addresses: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of exposed addresses for each country and year."""

    def hash_addresses(emails: DataFrame) -> DataFrame:
        return cleaning.email_identifiers(emails).withColumn(
            "address", xxhash64("address")
        )

    return (
        cohorts.join_child_rows(
            cohorts.with_year(cohort),
            email_addresses,
            hash_addresses,
            "country",
            "year",
        )
        .groupBy("country", "year")
        .agg(
            count("*").alias("leak_count"),
            hll_sketch_agg("address", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def email_reach_rollup(sketches: DataFrame) -> DataFrame:
    """Estimate distinct addresses at each rollup level by merging the sketches."""
    return cohorts.aggregate_by_country_and_year(
        sketches,
        F.sum("leak_count").alias("leak_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_addresses"),
    )
