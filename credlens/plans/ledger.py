"""The ledger of processed files and the quarantine table for invalid files."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, when

from credlens.execution.scratch import materialize, materialize_for_broadcast
from credlens.execution.sizing import fits_broadcast
from credlens.operators.file_parsing import invalid_files, file_verdicts, parse_files
from credlens.plans.setup import create_missing_tables
from credlens.schemas import LEDGER
from credlens.sources.deliveries import Source, all_files
from credlens.sources.warehouse import Warehouse

# Error log with one row per failed file attempt: filename, reason, error_msg and logged_at.
QUARANTINE = "quarantined_files"


def outcome_tables(results: DataFrame) -> dict[str, DataFrame]:
    """Build ledger and quarantine rows from validation results, stamped with the current time."""
    now = lit(datetime.now(UTC))
    return {
        LEDGER: file_verdicts(results)
        .withColumn("processed_at", now)
        .hint("rebalance"),
        QUARANTINE: invalid_files(results)
        .withColumn("logged_at", now)
        .hint("rebalance"),
    }


def validate_files(source: Source, warehouse: Warehouse) -> DataFrame:
    """Validate every file and quarantine the invalid ones, without importing any data."""
    files = all_files(warehouse.spark, source)
    results = materialize(file_verdicts(parse_files(files)), "file-verdicts")
    txn = warehouse.begin()
    txn.append({QUARANTINE: outcome_tables(results)[QUARANTINE]})
    txn.commit()
    return results


def upsert_ledger(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Validate failed and unprocessed files, and upsert the results into the ledger.

    No data is imported. Returns the stored ledger with each row's ``action``: ``inserted``,
    ``updated`` or ``kept``.
    """
    txn = warehouse.begin()
    create_missing_tables(txn)
    ledger_before = txn[LEDGER]
    pending = files.select("filename").join(
        ledger_before.filter("success"), "filename", "anti"
    )
    results = materialize(
        _validate_named_files(files, materialize_for_broadcast(pending, "unsettled")),
        "file-verdicts",
    )

    txn.remove_rows(LEDGER, results.select("filename"), "filename")
    txn.append(outcome_tables(results))
    txn.commit()

    action = (
        when(col("success").isNull(), "inserted").otherwise("updated").alias("action")
    )
    upserted = results.select("filename").join(ledger_before, "filename", "left")
    return (
        txn[LEDGER]
        .join(upserted.select("filename", action), "filename", "left")
        .fillna("kept", "action")
        .select("filename", "success", "action", "error_msg", "processed_at")
    )


def _validate_named_files(files: DataFrame, filenames: DataFrame) -> DataFrame:
    """Validate the files listed in ``filenames`` without shuffling their contents.

    If the list is small enough to broadcast, filter before parsing. Otherwise it is cheaper to
    parse every file and join the validation results.
    """
    if fits_broadcast(filenames):
        return file_verdicts(
            parse_files(files.join(broadcast(filenames), "filename", "semi"))
        )
    return file_verdicts(parse_files(files)).join(filenames, "filename")
