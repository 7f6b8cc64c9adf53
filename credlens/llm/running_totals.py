"""Running totals over groups of any size, using only DataFrame operations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from credlens.execution.scratch import materialize
from credlens.execution.sizing import fits_broadcast

_RANGE_BUCKET_COLUMN = "running_slice"


def with_exclusive_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each entry in ``value_exprs``, summing it over the group's preceding rows.

    Inputs above the broadcast threshold are range-partitioned, so a large group is spread across
    many tasks and only its per-partition subtotals go to a single task. ``df`` is scanned more than
    once and should be materialized. ``group_cols`` must be non-null, and ``order_cols`` must
    uniquely order the rows within each group.
    """
    if fits_broadcast(df):
        return df.withColumns(
            _exclusive_prefix_sums(group_cols, order_cols, value_exprs)
        )
    partitioned_df = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        _RANGE_BUCKET_COLUMN, spark_partition_id()
    )
    bucketed_df = materialize(partitioned_df, "running-totals")
    offset_cols = {f"{name}_carried": expr for name, expr in value_exprs.items()}
    subtotals_df = bucketed_df.groupBy(_RANGE_BUCKET_COLUMN, *group_cols).agg(
        *(F.sum(expr).alias(name) for name, expr in offset_cols.items())
    )
    offsets_df = subtotals_df.withColumns(
        _exclusive_prefix_sums(
            group_cols, [_RANGE_BUCKET_COLUMN], {c: col(c) for c in offset_cols}
        )
    )
    local_sums = _exclusive_prefix_sums(
        [_RANGE_BUCKET_COLUMN, *group_cols], order_cols, value_exprs
    )
    totals = {
        name: total + col(f"{name}_carried") for name, total in local_sums.items()
    }
    return (
        bucketed_df.join(offsets_df, [_RANGE_BUCKET_COLUMN, *group_cols])
        .withColumns(totals)
        .drop(_RANGE_BUCKET_COLUMN, *offset_cols)
    )


def _exclusive_prefix_sums(
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_exprs: Mapping[str, Column],
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        name: coalesce(F.sum(expr).over(window), lit(0))
        for name, expr in value_exprs.items()
    }
