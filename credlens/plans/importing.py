"""Resumable import of numbered device files."""

import logging
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from credlens.execution.frames import union_by_name
from credlens.execution.scratch import materialize, staged
from credlens.functions.file_names import format_file_name
from credlens.operators import file_parsing
from credlens.operators.file_selection import numbered_files
from credlens.plans.ledger import QUARANTINE, outcome_tables
from credlens.plans.setup import create_missing_tables
from credlens.schemas import CHILD_TABLES, LEDGER, RECORD_COLUMNS, RECORDS
from credlens.settings import FIRST_FILE_NUMBER
from credlens.sources.deliveries import Source, open_delivery
from credlens.sources.storage import Location
from credlens.sources.warehouse import Transaction, Warehouse

logger = logging.getLogger(__name__)

_MAX_CHILD_IDS_KEY = "highest_child_ids"


@dataclass(frozen=True)
class ImportReport:
    """Counts and stop reason for one import run. ``files_seen`` includes skipped files."""

    files_seen: int
    files_skipped: int
    files_failed: int
    records_inserted: int
    stopped_because: str = field(default="", compare=False)

    def counts(self) -> dict[str, int]:
        """Return the four counts keyed by field name."""
        return {
            name: value
            for name, value in asdict(self).items()
            if isinstance(value, int)
        }


def import_files(
    source: Source, warehouse: Warehouse, start: int = FIRST_FILE_NUMBER
) -> ImportReport:
    """Import a folder or table of device files, from number ``start`` to the first missing one.

    Files already in the ledger are skipped, including failed ones. A valid file always adds its
    child rows, and adds a record if its id is new. An invalid file adds no data and is quarantined.
    Data and ledger are committed atomically, so an interrupted import is safe to rerun.
    """
    txn = warehouse.begin()
    create_missing_tables(txn)
    seen_count, pending = pending_files(source, txn[LEDGER], start)
    reason = _stop_reason(warehouse.spark, source, start + seen_count)
    report = ImportReport(
        seen_count,
        seen_count,
        files_failed=0,
        records_inserted=0,
        stopped_because=reason,
    )
    if pending is not None:
        with staged(file_parsing.parse_files(pending), "parsed-files") as parsed:
            inserted = write_data(txn, parsed)
            outcomes = txn.append(outcome_tables(parsed))[LEDGER]
        processed_count, failed_count = outcomes.agg(
            count("*"), count_if(~col("success"))
        ).first()
        report = ImportReport(
            seen_count,
            seen_count - processed_count,
            failed_count,
            inserted.count(),
            reason,
        )
    txn.commit()

    logger.info("import finished: %s", report)
    if report.files_failed:
        logger.warning(
            "%d bad files are listed in the table %s", report.files_failed, QUARANTINE
        )
    return report


def _stop_reason(spark: SparkSession, source: Source, gap: int) -> str:
    if not isinstance(source, DataFrame) and not Location(spark, source).exists():
        logger.warning("there is no folder %s", source)
        return f"the folder {source} is missing"
    return f"{format_file_name(gap)} is missing"


def retry_failed_files(source: Source, warehouse: Warehouse) -> DataFrame:
    """Retry the numbered files marked as failed in the ledger, since they may have been replaced.

    Files that are now valid are imported. Returns the new ledger rows for all retried files.
    """
    txn = warehouse.begin()
    failed_files = numbered_files(txn[LEDGER].filter(~col("success")))
    min_number, max_number = failed_files.agg(
        F.min("file_number"), F.max("file_number")
    ).first()
    if min_number is None:
        return txn[LEDGER].limit(0)
    delivery = open_delivery(warehouse.spark, source)
    files_to_retry = delivery.read(
        min_number, max_number + 1, only=failed_files.select("file_number")
    )
    with staged(file_parsing.parse_files(files_to_retry), "parsed-files") as parsed:
        write_data(txn, parsed)
        txn.remove_rows(LEDGER, parsed.select("filename"), "filename")
        outcomes = txn.append(outcome_tables(parsed))[LEDGER]
    txn.commit()
    return outcomes


def pending_files(
    source: Source, ledger: DataFrame, start: int
) -> tuple[int, DataFrame | None]:
    """Return the number of files before the first gap, and those not in the ledger (or None)."""
    delivery = open_delivery(ledger.sparkSession, source)
    gap = delivery.first_gap(start)
    file_number = col("file_number")
    processed = (
        numbered_files(ledger)
        .filter(file_number.between(start, gap - 1))
        .select(file_number)
    )
    processed_count, last_processed = processed.agg(
        count("*"), F.max(file_number)
    ).first()
    resume_at = last_processed + 1 if processed_count else start

    # Avoid joining the ledger to the file contents: read every file after its last entry, plus
    # the few earlier file numbers that it is missing.
    batches = [delivery.read(resume_at, gap)] if resume_at < gap else []
    if processed_count != resume_at - start:
        earlier_numbers = ledger.sparkSession.range(start, resume_at).toDF(
            "file_number"
        )
        batches.append(
            delivery.read(
                start, resume_at, earlier_numbers.join(processed, "file_number", "anti")
            )
        )
    return gap - start, union_by_name(batches) if batches else None


def write_data(change: Transaction, parsed: DataFrame) -> DataFrame:
    """Write the new records and all child rows from valid files, and return the new records."""
    valid_files = file_parsing.valid_files(parsed)
    records = file_parsing.new_records(valid_files, change[RECORDS])
    return change.append({RECORDS: records, **build_child_tables(change, valid_files)})[
        RECORDS
    ]


def build_child_tables(change: Transaction, good: DataFrame) -> dict[str, DataFrame]:
    """Build each child table's new rows from valid files, with ids above its high-water mark."""
    max_ids = _get_max_child_ids(change)
    return {
        child.name: file_parsing.child_rows(
            good, child, first_id=max_ids[child.name] + 1
        )
        for child in CHILD_TABLES
    }


def _get_max_child_ids(change: Transaction) -> dict[str, int]:
    """Update and return the id high-water marks, scanning only loads added since they were set."""
    initial_state = {child.name: {"id": 0, "loads": []} for child in CHILD_TABLES}
    saved_state = change.marks.get(_MAX_CHILD_IDS_KEY, initial_state)
    max_id = zeroifnull(F.max("id")).alias("id")
    new_max_ids_df = union_by_name(
        change.rows_since(name, state["loads"]).agg(lit(name).alias("table"), max_id)
        for name, state in saved_state.items()
    )
    new_max_ids = dict(new_max_ids_df.collect())
    max_ids = {
        name: max(state["id"], new_max_ids[name]) for name, state in saved_state.items()
    }
    change.marks[_MAX_CHILD_IDS_KEY] = {
        name: {"id": value, "loads": change.loads(name)}
        for name, value in max_ids.items()
    }
    return max_ids


def insert_new_records(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load valid numbered files into ``records`` only, inserting new ids and never updating.

    Returns the inserted records with their source filenames.
    """
    txn = warehouse.begin()
    create_missing_tables(txn)
    valid_files = file_parsing.valid_files(
        file_parsing.parse_files(numbered_files(files))
    )
    with staged(
        file_parsing.extract_records(valid_files), "offered-records"
    ) as candidates:
        inserted = materialize(
            file_parsing.new_records(candidates, txn[RECORDS]), "new-records"
        )
    if not inserted.isEmpty():
        txn.append({RECORDS: inserted})
    txn.commit()
    return inserted.select(*RECORD_COLUMNS, "filename")
