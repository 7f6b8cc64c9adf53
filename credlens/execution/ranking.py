"""Ranking and ordering without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from credlens.execution.scratch import materialize
from credlens.execution.sizing import get_shuffle_partitions


def sort_by_measure(df: DataFrame, measure_col: str, tiebreaker_col: str) -> DataFrame:
    """Sort by a measure in descending order. The tiebreaker also distributes ties across tasks."""
    return df.orderBy(desc(measure_col), tiebreaker_col)


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], limit: int, unique: str
) -> DataFrame:
    """Return the top ``limit`` rows per group by ``order_by``, with a 1-based ``position``.

    Each group is first ranked within hash buckets of the ``unique`` column. Only each bucket's top
    rows are shuffled to one task for final ranking; these always include the group's top rows.
    """
    bucket = pmod(xxhash64(unique), lit(get_shuffle_partitions(df.sparkSession)))
    bucket_window = Window.partitionBy(group_col, bucket).orderBy(*order_by)
    group_window = Window.partitionBy(group_col).orderBy(*order_by)
    for window in (bucket_window, group_window):
        df = df.withColumn("position", row_number().over(window))
        df = df.filter(col("position") <= limit)
    return df


def with_range_bucket(df: DataFrame, order_col: str) -> DataFrame:
    """Range-partition evenly by ``order_col`` and add the ascending bucket ID as ``slice``.

    A global window can then be computed as a per-bucket window plus a prefix scan over one summary
    row per bucket. The result is materialized so that all consumers see the same boundaries.
    """
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), order_col
    )
    return materialize(
        partitioned_df.withColumn("slice", spark_partition_id()), "range-slices"
    )
