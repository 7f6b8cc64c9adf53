"""Victim queries: watchlist exposure, network exposure, repeat infections and record linkage."""

from pyspark.sql import DataFrame, SparkSession

from credlens.graphs import linked_records
from credlens.operators import networks, watchlist
from credlens.sources.table_folder import TableFolder


def watchlist_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Return exposure counts and dates for each watchlist address or domain."""
    tables = TableFolder(spark, folder)
    return watchlist.watchlist_exposure(
        tables["watchlist"],
        tables["email_addresses"],
        tables["domain_names"],
        tables["records"],
    )


def ip_network_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Count infected devices per /24 network."""
    return networks.ip_network_exposure(TableFolder(spark, folder)["records"])


def repeat_infection_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group each IP's infections into episodes to separate persistent from repeat infections."""
    return networks.repeat_infection_episodes(TableFolder(spark, folder)["records"])


def linked_record_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group records connected by shared email addresses to estimate distinct victims."""
    tables = TableFolder(spark, folder)
    return linked_records.linked_record_groups(
        tables["records"], tables["email_addresses"]
    )
