"""Parse raw device files into validation results, records and child rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    struct,
    substring,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from credlens.execution.frames import with_column_no_pushdown
from credlens.execution.joins import prune_stored_rows
from credlens.execution.tasks import map_values
from credlens.functions import documents, exact_json
from credlens.operators.file_selection import numbered_files
from credlens.schemas import CHILD_TABLES, RECORD_COLUMNS, ChildTable

LIST_KEYS = tuple(child.name for child in CHILD_TABLES)

# The imported keys. Scalars are read as strings so that an unexpected value cannot fail a file.
DOCUMENT_SCHEMA = StructType(
    [StructField(key, StringType()) for key in RECORD_COLUMNS]
    + [StructField(key, ArrayType(StringType())) for key in LIST_KEYS]
)

# A JSON object's imported values, and the first list key that holds neither an array nor null.
_PARSE_RESULT_SCHEMA = (
    StructType().add("document", DOCUMENT_SCHEMA).add("bad_list", StringType())
)

MAX_ERROR_LENGTH = 1000


def parse_files(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each row of ``filename`` and ``content`` into a validation result and typed values.

    ``reason`` is null for a valid file, otherwise the first matching error: ``unreadable`` (no
    content), ``encoding`` (not UTF-8), ``json`` (not exactly one standard JSON object), ``id`` (no
    64-bit integer id) or ``list`` (a list key holds neither an array nor null). ``error_msg`` is
    the human-readable message. The record columns and the five lists follow, and are meaningful
    only for valid files. Columns in ``keep`` are passed through. Supports streaming DataFrames.

    There are no limits on keys, numbers or nesting, and numbers keep their original text. The
    Python fallback parser only receives content that Spark rejects or whose numbers it could alter.
    """
    text, envelope = col("text"), col("envelope")
    needs_fallback = ~documents.conforms_to_schema(
        envelope
    ) | documents.may_alter_numbers(text)
    native_result = struct(
        documents.get_parsed_fields(envelope).alias("document"),
        lit(None).cast("string").alias("bad_list"),
    )
    parsed_df = files.select(
        "filename",
        *keep,
        octet_length("content").alias("n_bytes"),
        documents.decode_utf8(col("content")).alias("text"),
    )
    parsed_df = with_column_no_pushdown(
        parsed_df, "envelope", documents.parse_json_object(text, DOCUMENT_SCHEMA)
    )
    parsed_df = with_column_no_pushdown(
        parsed_df, "doubtful_text", when(needs_fallback, text)
    )
    fallback_result = map_values(
        col("doubtful_text"), _read_exactly, _PARSE_RESULT_SCHEMA
    )
    parse_result = when(col("doubtful_text").isNull(), native_result).otherwise(
        fallback_result
    )
    parsed_df = with_column_no_pushdown(parsed_df, "reading", parse_result)
    parsed_df = with_column_no_pushdown(
        parsed_df, "fault", _classify_parse_error(col("n_bytes"), text, col("reading"))
    )

    document = col("reading.document")
    typed_columns = {
        "id": documents.parse_integer_id(document["id"]),
        "timestamp": documents.calendar_day(document["timestamp"]),
    }
    value_columns = (
        typed_columns.get(key, document[key]).alias(key)
        for key in DOCUMENT_SCHEMA.names
    )
    return parsed_df.select(
        "filename", *keep, "fault.reason", "fault.error_msg", *value_columns
    )


def _read_exactly(text: str) -> dict | None:
    members = exact_json.parse_object_members(text)
    if members is None:
        return None
    document = {
        key: exact_json.tokens_to_text(members.get(key, ["null"]))
        for key in RECORD_COLUMNS
    }
    list_tokens = {
        key: members[key] for key in LIST_KEYS if members.get(key, ["null"]) != ["null"]
    }
    invalid_list_key = next(
        (key for key, tokens in list_tokens.items() if tokens[0] != "["), None
    )
    if invalid_list_key is None:
        for key, tokens in list_tokens.items():
            document[key] = [
                exact_json.tokens_to_text(item) for item in exact_json.items(tokens)
            ]
    return {"document": document, "bad_list": invalid_list_key}


def _classify_parse_error(
    n_bytes: Column, text: Column, parse_result: Column
) -> Column:
    def build_error(reason: str, message: Column | str) -> Column:
        truncated_message = substring(lit(message), 1, MAX_ERROR_LENGTH)
        return struct(lit(reason).alias("reason"), truncated_message.alias("error_msg"))

    raw_id = parse_result["document"]["id"]
    invalid_list_key = parse_result["bad_list"]
    invalid_json_message = "the content is not exactly one standard JSON object"
    return (
        when(n_bytes.isNull(), build_error("unreadable", "the file cannot be opened"))
        .when(text.isNull(), build_error("encoding", "the content is not valid UTF-8"))
        .when(n_bytes == 0, build_error("json", "the file is empty"))
        .when(parse_result.isNull(), build_error("json", invalid_json_message))
        .when(raw_id.isNull(), build_error("id", "id is missing or null"))
        .when(
            documents.parse_integer_id(raw_id).isNull(),
            build_error("id", concat(lit("id is not a 64-bit integer: "), raw_id)),
        )
        .when(
            invalid_list_key.isNotNull(),
            build_error("list", concat(invalid_list_key, lit(" is not an array"))),
        )
    )


def valid_files(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed files that passed validation and can be imported."""
    return parsed_df.filter(col("reason").isNull()).drop("reason", "error_msg")


def invalid_files(parsed_df: DataFrame) -> DataFrame:
    """Return the filename, reason and error message of each file rejected from the import."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        "filename", "reason", "error_msg"
    )


def file_verdicts(parsed_df: DataFrame) -> DataFrame:
    """Return ``filename``, ``success``, ``reason`` and ``error_msg`` for every parsed file."""
    success = col("reason").isNull().alias("success")
    return parsed_df.select("filename", success, "reason", "error_msg")


def extract_records(good: DataFrame) -> DataFrame:
    """Return one typed record per valid file, without deduplicating ids."""
    return good.select("filename", *RECORD_COLUMNS)


def deduplicate_records(good: DataFrame) -> DataFrame:
    """Keep the whole record from each id's lowest-numbered file, with the file's name and number."""
    value_columns = [column for column in RECORD_COLUMNS if column != "id"]
    first_record = min_by(
        struct(*value_columns, "filename", "file_number"), "file_number"
    )
    return (
        numbered_files(good)
        .groupBy("id")
        .agg(first_record.alias("winner"))
        .select("id", "winner.*")
    )


def new_records(good: DataFrame, records: DataFrame) -> DataFrame:
    """Return deduplicated records whose id is not stored yet. ``good`` is read more than once."""
    existing_ids = prune_stored_rows(records.select("id"), good, ["id"])
    return deduplicate_records(good).join(existing_ids, "id", "anti")


def child_rows(good: DataFrame, child: ChildTable, first_id: int = 1) -> DataFrame:
    """Explode one list into child rows, including null, empty and duplicate elements.

    Ids are unique and at least ``first_id``, but not consecutive, as they are assigned per partition.
    """
    elements = good.select(
        col("id").alias("record_id"), explode(child.name).alias(child.value_column)
    )
    return elements.select((monotonically_increasing_id() + first_id).alias("id"), "*")


def explode_list_elements(good: DataFrame) -> DataFrame:
    """Explode all five lists into one row per element, with its filename, list name and position."""
    list_structs = (
        struct(lit(key).alias("list_name"), col(key).alias("items"))
        for key in LIST_KEYS
    )
    return (
        good.select("filename", "id", inline(array(*list_structs)))
        .select(
            "filename",
            "id",
            "list_name",
            posexplode("items").alias("position", "value"),
        )
        .select(
            "filename",
            "list_name",
            "position",
            col("id").alias("record_id"),
            "value",
            monotonically_increasing_id().alias("child_id"),
        )
    )


def element_count() -> Column:
    """Return the total number of elements across a valid file's five lists."""
    return sum(coalesce(array_size(key), lit(0)).cast("long") for key in LIST_KEYS)
