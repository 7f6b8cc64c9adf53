"""Links between devices and service base domains, the input to all service graphs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, size, sort_array

from credlens.execution.joins import skew_aware_join
from credlens.execution.scratch import materialize, materialize_for_broadcast
from credlens.operators.cleaning import service_mentions


def distinct_links(services: DataFrame) -> DataFrame:
    """Return the distinct (``record_id``, ``base_domain``) pairs, excluding null record ids."""
    mentions = service_mentions(services).filter(col("record_id").isNotNull())
    return mentions.select("record_id", "base_domain").distinct()


def service_links(services: DataFrame) -> DataFrame:
    """Return the distinct links, materialized for reuse."""
    return materialize(distinct_links(services), "service-links")


@dataclass(frozen=True)
class SupportThreshold:
    """Minimum support: both ``at_least`` devices and a fraction ``1 / one_in`` of all devices."""

    at_least: int
    one_in: int

    def minimum(self, device_count: int) -> int:
        return max(self.at_least, -(-device_count // self.one_in))


@dataclass(frozen=True)
class CommonServices:
    """Base domains that meet a support threshold among devices with at least one service.

    An itemset is never more frequent than its rarest item, so pruning the other domains is
    lossless. At most ``one_in`` times the mean number of domains per device remain. This bound
    does not grow with the number of devices, and it also limits the size of every basket.
    """

    links: DataFrame
    domains: DataFrame
    device_count: int
    min_devices: int

    @classmethod
    def of(cls, services: DataFrame, support: SupportThreshold) -> "CommonServices":
        links = service_links(services)
        device_count = links.select("record_id").distinct().count()
        min_devices = support.minimum(device_count)
        domains = (
            links.groupBy("base_domain")
            .agg(count("*").alias("distinct_records"))
            .filter(col("distinct_records") >= min_devices)
        )
        return cls(
            links,
            materialize_for_broadcast(domains, "common-domains"),
            device_count,
            min_devices,
        )

    def baskets(self, min_size: int) -> DataFrame:
        """Return a sorted ``basket`` per ``record_id`` with at least ``min_size`` frequent domains."""
        return (
            skew_aware_join(self.links, self.domains, "base_domain", "semi")
            .groupBy("record_id")
            .agg(sort_array(collect_list("base_domain")).alias("basket"))
            .filter(size("basket") >= min_size)
        )
