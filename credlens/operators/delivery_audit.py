"""Pre-import checks for a delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    inline,
    least,
    lit,
    min_by,
    sha2,
    struct,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.types import MapType, StringType

from credlens.execution.frames import union_by_name, with_column_no_pushdown
from credlens.execution.joins import skew_aware_join, prune_stored_rows
from credlens.execution.scratch import materialize, staged
from credlens.execution.tasks import map_values
from credlens.functions import documents, exact_json
from credlens.operators.file_parsing import (
    DOCUMENT_SCHEMA,
    LIST_KEYS,
    element_count,
    valid_files,
    explode_list_elements,
    parse_files,
)
from credlens.schemas import CHILD_TABLES, LEDGER, RECORD_COLUMNS, RECORDS, Tables

_JSON_MEMBERS_TYPE = MapType(StringType(), StringType())


def repeated_id_conflicts(files: DataFrame) -> DataFrame:
    """Find ids duplicated across valid files, whose extra elements inflate every count.

    Contents are compared by SHA-256 digest to avoid shuffling the raw bytes.
    """
    hashed_files = files.withColumn("digest", unhex(sha2("content", 256)))
    return (
        valid_files(parse_files(hashed_files, keep=["digest"]))
        .withColumn("elements", element_count())
        .groupBy(col("id").alias("record_id"))
        .agg(
            count("*").alias("file_count"),
            F.min("filename").alias("first_filename"),
            count_distinct("digest").alias("distinct_contents"),
            count_distinct(struct(*RECORD_COLUMNS)).alias("distinct_headers"),
            (F.sum("elements") - min_by("elements", "filename")).alias(
                "extra_elements"
            ),
        )
        .filter(col("file_count") > 1)
    )


def redelivered_files(files: DataFrame, tables: Tables) -> DataFrame:
    """Count the already stored elements of each valid file with an existing id but no ledger entry.

    A file whose ``elements`` are all stored is a duplicate, or was imported by a tool that stopped
    before writing its ledger row. Importing it would double-count every value.
    """
    lists_df = valid_files(parse_files(files)).select("filename", "id", *LIST_KEYS)
    with staged(lists_df, "delivered-lists") as valid_df:
        return materialize(
            _compute_stored_overlap(valid_df, tables), "redelivered-files"
        )


def _compute_stored_overlap(valid_df: DataFrame, tables: Tables) -> DataFrame:
    unprocessed_files = valid_df.select("filename", "id").join(
        tables[LEDGER], "filename", "anti"
    )
    candidates = materialize(
        skew_aware_join(unprocessed_files, tables[RECORDS].select("id"), "id", "semi"),
        "suspects",
    )

    element_key = struct("record_id", "list_name", "value").alias("element")
    delivered_counts = (
        explode_list_elements(
            skew_aware_join(valid_df, candidates.select("filename"), "filename", "semi")
        )
        .groupBy("filename", element_key)
        .agg(count("*").alias("delivered"))
    )
    record_ids = candidates.select(col("id").alias("record_id")).distinct()
    stored_rows = union_by_name(
        tables[child.name]
        .withColumnRenamed(child.value_column, "value")
        .withColumn("list_name", lit(child.name))
        for child in CHILD_TABLES
    )
    stored_counts = (
        prune_stored_rows(stored_rows, record_ids, ["record_id"])
        .groupBy(element_key)
        .count()
    )
    overlap = (
        skew_aware_join(delivered_counts, stored_counts, "element", "left")
        .groupBy("filename")
        .agg(
            F.sum("delivered").alias("elements"),
            F.sum(least("delivered", zeroifnull("count"))).alias("stored_elements"),
        )
    )
    return (
        candidates.join(overlap, "filename", "left")
        .fillna(0)
        .withColumnRenamed("id", "record_id")
    )


def file_key_profile(files: DataFrame) -> DataFrame:
    """Count files by top-level key and JSON type to detect schema drift.

    Includes every file that contains a single JSON object, even if it cannot be imported. For
    duplicate keys within a file, only the last value is counted.
    """
    text = documents.decode_utf8(col("content"))
    envelope = col("envelope")
    parsed = documents.parse_json_object(
        documents.tag_strings(text), _JSON_MEMBERS_TYPE
    )
    matches_schema = documents.conforms_to_schema(envelope)
    fallback_members = map_values(
        when(~matches_schema, text), _parse_tagged_members, _JSON_MEMBERS_TYPE
    )
    members = when(matches_schema, documents.get_parsed_value(envelope)).otherwise(
        fallback_members
    )
    return (
        with_column_no_pushdown(
            with_column_no_pushdown(files, "envelope", parsed), "members", members
        )
        .select(inline(documents.deduplicate_map_entries(col("members"))))
        .groupBy(
            documents.strip_string_tag(col("key")).alias("key_name"),
            documents.json_type(col("value")).alias("json_type"),
        )
        .agg(count("*").alias("file_count"))
        .withColumn("is_imported", col("key_name").isin(DOCUMENT_SCHEMA.names))
    )


def _parse_tagged_members(text: str) -> dict[str, str]:
    return {
        documents.STRING_TAG + key: documents.tagged_type_prefix(tokens[0])
        for key, tokens in (exact_json.parse_object_members(text) or {}).items()
    }
