"""Graph queries over service co-occurrence on devices."""

from pyspark.sql import DataFrame, SparkSession

from credlens.graphs import centrality, communities, cooccurrence
from credlens.sources.table_folder import TableFolder


def service_domain_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of services exposed on the same devices, with their association strength."""
    return cooccurrence.service_domain_pairs(TableFolder(spark, folder)["services"])


def frequent_service_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent service itemsets of any size with a minimum support of 1% of devices."""
    return cooccurrence.frequent_service_sets(TableFolder(spark, folder)["services"])


def service_domain_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each service's PageRank in the device-service graph."""
    return centrality.service_domain_centrality(TableFolder(spark, folder)["services"])


def service_domain_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of frequent services that tend to co-occur on devices."""
    return communities.service_domain_communities(
        TableFolder(spark, folder)["services"]
    )
