"""Data quality checks for the base tables, since Parquet does not enforce constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    length,
    lit,
    trim,
    when,
    zeroifnull,
)

from credlens.execution.frames import create_literal_df, union_by_name
from credlens.execution.joins import prune_stored_rows
from credlens.execution.scratch import materialize
from credlens.functions.bitsets import bit_mask, word_index
from credlens.operators.facts import sum_counts_by_record, to_unit_counts
from credlens.schemas import (
    BASE_SCHEMAS,
    CHILD_TABLES,
    DATA_TABLES,
    LEDGER,
    RECORDS,
    Tables,
)

# The tables that each rule applies to. The primary key is ``id``, or ``filename`` in the ledger.
RULES = {
    "null_key": tuple(BASE_SCHEMAS),
    "duplicate_key": tuple(BASE_SCHEMAS),
    "orphan": tuple(child.name for child in CHILD_TABLES),
    "null_success": (LEDGER,),
}

TEXT_COLUMNS = (
    (RECORDS, "device_ip_addr"),
    (RECORDS, "country"),
    (RECORDS, "keyboard"),
    *((child.name, child.value_column) for child in CHILD_TABLES),
)


def _count_rows_where(condition: Column) -> Column:
    """Sum the pre-aggregated ``count`` column over values that match the condition."""
    return zeroifnull(F.sum(when(condition, col("count"))))


def check_integrity(tables: Tables) -> DataFrame:
    """Count violations of each primary key, foreign key and not-null rule, including zero counts."""
    ids = union_by_name(
        tables[name].select(lit(name).alias("table_name"), "id") for name in DATA_TABLES
    )
    ledger = tables[LEDGER].withColumn("table_name", lit(LEDGER))
    key_dfs = [
        _find_candidate_key_violations(ids).withColumn("key", col("id").cast("string")),
        ledger.select("table_name", col("filename").alias("key")),
    ]
    is_null = col("key").isNull()
    key_violations = (
        union_by_name(key_dfs)
        .groupBy("table_name", "key")
        .count()
        .filter(is_null | (col("count") > 1))
        .select(
            "table_name",
            when(is_null, "null_key").otherwise("duplicate_key").alias("rule"),
            when(is_null, col("count")).otherwise(1).alias("violations"),
        )
    )
    null_success_violations = ledger.filter(col("success").isNull()).select(
        "table_name", lit("null_success").alias("rule"), lit(1).alias("violations")
    )
    zero_counts = create_literal_df(
        ids.sparkSession,
        [
            (table_name, rule, 0)
            for rule, table_names in RULES.items()
            for table_name in table_names
        ],
        "table_name string, rule string, violations long",
    )
    return (
        union_by_name(
            [
                zero_counts,
                key_violations,
                _count_orphans(tables),
                null_success_violations,
            ]
        )
        .groupBy("table_name", "rule")
        .agg(F.sum("violations").alias("violations"))
    )


def _find_candidate_key_violations(ids: DataFrame) -> DataFrame:
    """Filter to rows that may have a null or duplicate id, without shuffling every id.

    Ids are first packed into bitset words. A word with as many set bits as rows has no duplicates.
    """
    keys = ["table_name", "word"]
    indexed_ids = ids.withColumn("word", zeroifnull(word_index(col("id"))))
    distinct_count = zeroifnull(bit_count(bit_or(bit_mask(col("id")))))
    words = indexed_ids.groupBy(*keys).agg(
        (count("*") > distinct_count).alias("is_doubtful")
    )
    candidate_words = materialize(words.filter("is_doubtful"), "doubtful-ids")
    return (
        indexed_ids.limit(0)
        if candidate_words.isEmpty()
        else prune_stored_rows(indexed_ids, candidate_words, keys)
    )


def _count_orphans(tables: Tables) -> DataFrame:
    """Count child rows referencing a missing record. All five tables share one aggregation and join."""
    table_names = list(RULES["orphan"])
    counts_by_record = sum_counts_by_record(
        to_unit_counts(tables[name], name) for name in table_names
    )
    parent_ids = tables[RECORDS].select(col("id").alias("record_id")).distinct()
    return (
        counts_by_record.filter(col("record_id").isNotNull())
        .join(parent_ids, "record_id", "anti")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in table_names))
        .withColumn("rule", lit("orphan"))
        .unpivot("rule", table_names, "table_name", "violations")
    )


def column_quality_profile(tables: Tables) -> DataFrame:
    """Count null, empty, blank and space-padded values in each raw text column."""
    return union_by_name(
        _profile_column(tables[table_name], table_name, column)
        for table_name, column in TEXT_COLUMNS
    )


def _profile_column(df: DataFrame, table_name: str, column: str) -> DataFrame:
    value, trimmed = col(column), trim(column)
    return (
        df.groupBy(column)
        .count()
        .agg(
            lit(table_name).alias("table_name"),
            lit(column).alias("column_name"),
            _count_rows_where(lit(True)).alias("row_count"),
            _count_rows_where(value.isNull()).alias("null_count"),
            _count_rows_where(value == "").alias("empty_count"),
            _count_rows_where((value != "") & (trimmed == "")).alias("blank_count"),
            _count_rows_where((value != trimmed) & (trimmed != "")).alias(
                "padded_count"
            ),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
    )
