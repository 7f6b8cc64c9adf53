"""Streaming import of device files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, min_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from credlens.execution.joins import prune_stored_rows
from credlens.execution.scratch import staged
from credlens.operators import file_parsing
from credlens.operators.file_selection import numbered_files
from credlens.plans.importing import build_child_tables
from credlens.plans.ledger import outcome_tables
from credlens.plans.setup import create_missing_tables
from credlens.schemas import LEDGER, RECORDS
from credlens.settings import FIRST_FILE_NUMBER
from credlens.sources.merged_table import MergedTable, latest
from credlens.sources.warehouse import Transaction, Warehouse
from credlens.streaming.runner import start_stream

# Tracks the source file of each streamed record.
RECORD_SOURCES = MergedTable(
    "record_sources", "id long, file_number long", {"file_number": latest}
)

STREAMED_FILES = "streamed_files"
_STREAMED_FILES_SCHEMA = "filename string, file_number long, success boolean, record_id long, child_rows long"


def start_file_import(
    files: DataFrame,
    warehouse: Warehouse,
    start: int = FIRST_FILE_NUMBER,
    every: str | None = None,
) -> StreamingQuery:
    """Import every file numbered ``start`` or higher from a stream of ``device_files`` rows.

    The stream does not stop at numbering gaps, so a record's lowest-numbered file may arrive late
    and replace the existing record. Already processed filenames are skipped, as in the batch import.
    """
    eligible_df = numbered_files(files).filter(col("file_number") >= start)
    parsed_df = file_parsing.parse_files(
        eligible_df, keep=["file_number", "modified_at"]
    )
    table_schemas = {STREAMED_FILES: _STREAMED_FILES_SCHEMA}
    return start_stream(
        "file_import", parsed_df, warehouse, _import_batch, every, table_schemas
    )


def get_streamed_file_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return each streamed file's import status and the record and child rows it contributed."""
    snapshot = warehouse.snapshot()
    is_record_source = col("id").isNotNull().alias("supplies_record")
    return (
        snapshot[STREAMED_FILES]
        .join(RECORD_SOURCES.read(snapshot), "file_number", "left")
        .select("filename", "success", "record_id", is_record_source, "child_rows")
    )


def _import_batch(change: Transaction, batch: DataFrame) -> None:
    create_missing_tables(change)
    with staged(batch, "parsed-files") as parsed_df:
        filenames_df = parsed_df.select("filename")
        processed_df = prune_stored_rows(
            change[LEDGER].select("filename"), filenames_df, ["filename"]
        )
        # Duplicate filenames are rare, so avoid shuffling file contents unless there are any.
        if (
            filenames_df.union(processed_df)
            .groupBy("filename")
            .count()
            .filter("count > 1")
            .isEmpty()
        ):
            _write_parsed_files(change, parsed_df)
            return
        first_attempts_df = (
            parsed_df.groupBy("filename")
            .agg(min_by(struct(*parsed_df.columns), "modified_at").alias("attempt"))
            .join(processed_df, "filename", "anti")
            .select("attempt.*")
        )
        with staged(first_attempts_df, "first-attempts") as unprocessed_df:
            _write_parsed_files(change, unprocessed_df)


def _write_parsed_files(change: Transaction, parsed_df: DataFrame) -> None:
    valid_df = file_parsing.valid_files(parsed_df)
    is_valid = col("reason").isNull()
    outcomes_df = parsed_df.withColumns(
        {
            "success": is_valid,
            "record_id": when(is_valid, col("id")),
            "child_rows": when(is_valid, file_parsing.element_count()).otherwise(0),
        }
    )
    with staged(
        _select_records_to_upsert(change, valid_df), "accepted-records"
    ) as upserts_df:
        change.remove_rows(RECORDS, upserts_df.filter("is_stored").select("id"), "id")
        tables = {RECORDS: upserts_df, STREAMED_FILES: outcomes_df}
        tables |= build_child_tables(change, valid_df) | outcome_tables(parsed_df)
        change.append(tables)
        RECORD_SOURCES.upsert(change, upserts_df)
    for name in tables:
        change.compact(name)


def _select_records_to_upsert(change: Transaction, valid_df: DataFrame) -> DataFrame:
    """Return deduplicated records that are new or have a lower file number than the stored one."""
    existing_df = prune_stored_rows(change[RECORDS], valid_df, ["id"])
    sources_df = RECORD_SOURCES.read(change, needed_for=valid_df).toDF(
        "id", "stored_number"
    )
    return (
        file_parsing.deduplicate_records(valid_df)
        .join(existing_df.select("id", lit(True).alias("is_stored")), "id", "left")
        .join(sources_df, "id", "left")
        .filter(col("is_stored").isNull() | (col("file_number") < col("stored_number")))
    )
