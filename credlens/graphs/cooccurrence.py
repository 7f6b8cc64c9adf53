"""Co-occurrence analysis of services exposed on the same devices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, size, sort_array

from credlens.execution.frames import create_literal_df
from credlens.execution.joins import skew_aware_join
from credlens.execution.scratch import materialize
from credlens.execution.sizing import get_shuffle_partitions
from credlens.execution.tasks import Batches, iter_chunks, map_batches
from credlens.graphs.service_links import CommonServices, SupportThreshold

PAIR_SUPPORT = SupportThreshold(at_least=5, one_in=1000)
SET_SUPPORT = SupportThreshold(at_least=10, one_in=100)

_CHUNK_BYTES = 64 * 2**20


def count_shared_devices(common_services: CommonServices) -> DataFrame:
    """Count ``shared_records`` per co-occurring pair of frequent domains (``domain_a < domain_b``).

    This is the product of the sparse device-by-domain matrix with its transpose. Each task
    computes the partial product for its own devices and emits only the non-zero entries, so
    per-device pairs are never exploded into rows.
    """
    baskets = common_services.baskets(min_size=2).select("basket")
    partial_counts = map_batches(
        baskets,
        _count_partial_cooccurrences,
        "domain_a string, domain_b string, devices long",
    )
    return partial_counts.groupBy("domain_a", "domain_b").agg(
        F.sum("devices").alias("shared_records")
    )


def _count_partial_cooccurrences(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        baskets = chunk["basket"].combine_chunks()
        encoded = baskets.flatten().dictionary_encode()
        basket_sizes = baskets.value_lengths().to_numpy()
        for row, columns, device_counts in _iter_upper_triangle_rows(
            encoded.indices.to_numpy(), basket_sizes
        ):
            yield pa.record_batch(
                {
                    "domain_a": pa.repeat(encoded.dictionary[row], len(columns)),
                    "domain_b": encoded.dictionary.take(columns),
                    "devices": device_counts,
                }
            )


def _iter_upper_triangle_rows(
    items: np.ndarray, basket_sizes: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each item, the items that follow it in a basket, and their co-occurrence counts.

    ``items`` is the concatenation of all baskets. A row never needs more memory than ``items``.
    """
    basket_ends = np.repeat(np.cumsum(basket_sizes), basket_sizes)
    indices_by_item = np.split(
        np.argsort(items, kind="stable"), np.cumsum(np.bincount(items))[:-1]
    )
    for item, indices in enumerate(indices_by_item):
        suffix_lengths = basket_ends[indices] - indices - 1
        suffix_offsets = np.repeat(
            basket_ends[indices] - np.cumsum(suffix_lengths), suffix_lengths
        )
        if len(suffix_offsets):
            yield item, *np.unique(
                items[suffix_offsets + np.arange(len(suffix_offsets))],
                return_counts=True,
            )


def service_domain_pairs(
    services: DataFrame, support: SupportThreshold = PAIR_SUPPORT
) -> DataFrame:
    """Return service domain pairs that meet the support threshold, with lift and Jaccard index."""
    common_services = CommonServices.of(services, support)
    pairs = count_shared_devices(common_services).filter(
        col("shared_records") >= common_services.min_devices
    )
    pairs = materialize(pairs, "domain-pairs")
    for side in ("a", "b"):
        domain_counts = common_services.domains.toDF(
            f"domain_{side}", f"records_{side}"
        )
        pairs = skew_aware_join(pairs, domain_counts, f"domain_{side}")
    shared_count = col("shared_records")
    count_a = col("records_a")
    count_b = col("records_b")
    return pairs.select(
        "domain_a",
        "domain_b",
        shared_count,
        count_a,
        count_b,
        (
            shared_count
            * float(common_services.device_count)
            / (count_a.cast("double") * count_b)
        ).alias("lift"),
        (shared_count / (count_a + count_b - shared_count)).alias("jaccard"),
    )


def frequent_service_sets(
    services: DataFrame, support: SupportThreshold = SET_SUPPORT
) -> DataFrame:
    """Mine all frequent itemsets of two or more service domains exposed on the same devices."""
    spark = services.sparkSession
    common_services = CommonServices.of(services, support)
    baskets = materialize(
        common_services.baskets(min_size=2).select("basket"), "service-baskets"
    )
    basket_count = baskets.count()
    if basket_count < common_services.min_devices:
        itemsets = create_literal_df(spark, [], "items array<string>, freq long")
    else:
        # FP-growth rounds minSupport * count up; subtracting 0.5 keeps the threshold exact.
        min_support = (common_services.min_devices - 0.5) / basket_count
        fp_growth = FPGrowth(
            itemsCol="basket",
            minSupport=min_support,
            numPartitions=get_shuffle_partitions(spark),
        )
        itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.filter(size("items") > 1).select(
        array_join(sort_array("items"), "/").alias("base_domains"),
        size("items").alias("set_size"),
        col("freq").alias("record_count"),
        (col("freq") / common_services.device_count).alias("support"),
    )
