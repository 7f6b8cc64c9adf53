"""The fact table: one row per record with the size of each list and the weak-password flag."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from credlens.execution.frames import union_by_name
from credlens.execution.joins import skew_aware_join
from credlens.execution.scratch import materialize_for_broadcast
from credlens.operators.passwords import weak_tokens
from credlens.schemas import (
    CHILD_TABLES,
    COUNT_COLUMNS,
    PASSWORDS,
    RECORDS,
    ChildTable,
    Tables,
)
from credlens.settings import WEAK_THRESHOLD

HEADER_COLUMNS = ("country", "timestamp", "device_ip_addr")
WEAK_FLAG = "has_weak_password"


def record_headers(records: DataFrame) -> DataFrame:
    """Select the fact table's header columns from ``records``, with ``id`` as ``record_id``."""
    return records.select(col("id").alias("record_id"), *HEADER_COLUMNS)


def to_unit_counts(rows: DataFrame, count_column: str) -> DataFrame:
    """Map each row to its ``record_id`` and a count of 1."""
    return rows.select("record_id", lit(1).cast("long").alias(count_column))


def sum_counts_by_record(count_dfs: Iterable[DataFrame]) -> DataFrame:
    """Union and sum counts by ``record_id`` in one shuffle, with map-side partial aggregation."""
    unioned_df = union_by_name(count_dfs)
    count_columns = [column for column in unioned_df.columns if column != "record_id"]
    return unioned_df.groupBy("record_id").agg(
        *(F.sum(column).alias(column) for column in count_columns)
    )


def child_counts(rows: DataFrame, child: ChildTable) -> DataFrame:
    """Count raw rows per ``record_id``, including null, empty and duplicate values."""
    return sum_counts_by_record([to_unit_counts(rows, child.count_column)])


def assemble_facts(records: DataFrame, count_dfs: Sequence[DataFrame]) -> DataFrame:
    """Build one fact row per record with its summed counts, defaulting to 0.

    A ``WEAK_FLAG`` count is converted to a boolean. Counts are aggregated before the only join, so
    it is one-to-one regardless of how many child rows a record has.
    """
    totals = sum_counts_by_record(count_dfs)
    count_columns = [
        zeroifnull(name).alias(name) for name in COUNT_COLUMNS if name in totals.columns
    ]
    flag_columns = (
        [col(WEAK_FLAG).isNotNull().alias(WEAK_FLAG)]
        if WEAK_FLAG in totals.columns
        else []
    )
    facts = record_headers(records).join(totals, "record_id", "left")
    return facts.select("record_id", *HEADER_COLUMNS, *count_columns, *flag_columns)


def build_count_facts(
    tables: Tables, children: Sequence[ChildTable] = CHILD_TABLES
) -> DataFrame:
    """Build fact rows without ``WEAK_FLAG`` from the base tables, counting only ``children``."""
    return assemble_facts(tables[RECORDS], _child_unit_counts(tables, children))


def build_flagged_facts(
    tables: Tables,
    children: Sequence[ChildTable] = CHILD_TABLES,
    threshold: int = WEAK_THRESHOLD,
    weak: DataFrame | None = None,
) -> DataFrame:
    """Build fact rows with ``WEAK_FLAG`` from the base tables, counting only ``children``.

    If ``weak`` is omitted, weak tokens are computed from the full ``passwords`` table, regardless
    of downstream filters. A single scan of that table then produces both its count and the flag.
    """
    passwords = tables[PASSWORDS.name]
    tokens = (weak_tokens(passwords, threshold) if weak is None else weak).select(
        "password"
    )
    unit_count = lit(1).cast("long")
    weak_lookup = materialize_for_broadcast(tokens, "weak-tokens").withColumn(
        WEAK_FLAG, unit_count
    )
    count_columns = (
        [unit_count.alias(PASSWORDS.count_column)] if PASSWORDS in children else []
    )
    flagged_df = skew_aware_join(
        passwords, weak_lookup, "password", "left" if count_columns else "inner"
    )
    other_counts = _child_unit_counts(
        tables, [child for child in children if child != PASSWORDS]
    )
    return assemble_facts(
        tables[RECORDS],
        [flagged_df.select("record_id", *count_columns, WEAK_FLAG), *other_counts],
    )


def _child_unit_counts(
    tables: Tables, children: Sequence[ChildTable]
) -> list[DataFrame]:
    return [
        to_unit_counts(tables[child.name], child.count_column) for child in children
    ]


def diff_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the measures of fact rows ``added`` or ``changed`` between two versions."""
    value_columns = [column for column in after.columns if column != "record_id"]
    previous_df = before.select("record_id", struct(*value_columns).alias("earlier"))
    change_type = when(col("earlier").isNull(), "added").otherwise("changed")
    return (
        after.join(previous_df, "record_id", "left")
        .filter(~col("earlier").eqNullSafe(struct(*value_columns)))
        .select("record_id", change_type.alias("change"), *COUNT_COLUMNS, WEAK_FLAG)
    )
