"""Infections by network address."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, lag, trim, when

from credlens.functions.addresses import ip_network
from credlens.functions.text import null_if_empty

EPISODE_GAP_DAYS = 30


def _ip_observations(records: DataFrame) -> DataFrame:
    return records.select(
        null_if_empty(trim("device_ip_addr")).alias("address"), "timestamp"
    )


def ip_network_exposure(records: DataFrame) -> DataFrame:
    """Count records and distinct addresses per /24 network, with first and last infection dates."""
    return (
        _ip_observations(records)
        .groupBy(ip_network(col("address")).alias("network"))
        .agg(
            count("*").alias("record_count"),
            count_distinct("address").alias("distinct_addresses"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def repeat_infection_episodes(
    records: DataFrame, gap_days: int = EPISODE_GAP_DAYS
) -> DataFrame:
    """Sessionize each address's infections into episodes, splitting on gaps over ``gap_days``.

    Records are pre-aggregated by day to limit skew: even a gateway shared by many devices
    contributes only one row per calendar day to its window partition.
    """
    address_window = Window.partitionBy("address").orderBy("timestamp")
    days_since_previous = datediff("timestamp", lag("timestamp").over(address_window))
    return (
        _ip_observations(records)
        .dropna()
        .groupBy("address", "timestamp")
        .count()
        .withColumn(
            "long_pause", when(days_since_previous > gap_days, days_since_previous)
        )
        .withColumn("episode", count("long_pause").over(address_window).cast("int") + 1)
        .groupBy("address", "episode")
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.sum("count").alias("record_count"),
            F.max("long_pause").alias("days_since_previous"),
        )
    )
