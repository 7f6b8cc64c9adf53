"""Partition and broadcast sizing based on session config and Spark plan statistics."""

import re

from pyspark.sql import DataFrame, SparkSession

_BYTE_UNITS = ("", "k", "m", "g", "t", "p")

# Target row count per task for sorts and aggregations.
TASK_ROWS = 2**19


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the shuffle partition count, increased if partitions would exceed ``TASK_ROWS``."""
    return max(get_shuffle_partitions(spark), -(-n_rows // TASK_ROWS))


def spread(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition if needed to bound task size in a join or aggregation of about ``n_rows`` rows.

    AQE coalesces shuffle partitions by compressed size, down to one per core, which can leave
    millions of narrow rows in a task. An explicit partition count is never coalesced.
    """
    spark = rows.sparkSession
    min_partitions = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    if n_rows <= min_partitions * TASK_ROWS:
        return rows
    return rows.repartition(get_partition_count(spark, n_rows), *keys)


def estimate_size_bytes(table: DataFrame) -> int:
    """Return Spark's size estimate: file sizes for scans, scaled conservatively downstream."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** _BYTE_UNITS.index(unit)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the session's broadcast threshold."""
    return estimate_size_bytes(table) <= get_broadcast_threshold(table.sparkSession)
