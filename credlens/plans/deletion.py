"""Processing of record deletion requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from credlens.execution.scratch import staged
from credlens.execution.tasks import run_concurrently
from credlens.plans.derived import refresh_stored_tables
from credlens.plans.setup import table_status
from credlens.schemas import CHILD_TABLES, RECORDS
from credlens.sources.warehouse import Warehouse


def delete_records(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Delete the records in ``requests.record_id`` and their child rows from the base tables.

    The six base tables and the stored derived tables are updated in one commit, so readers never
    see newly orphaned rows or a deleted record's facts. Rows whose id is not in ``records`` are
    retained, as is the ledger, which prevents the files from being reimported. Data is physically
    deleted once the warehouse's unused paths are cleaned up. Returns the before, deleted and after
    row counts for each base table.
    """
    snapshot_before = warehouse.snapshot()
    txn = warehouse.begin()
    requested_ids = requests.select(col("record_id").alias("id")).distinct()
    existing_ids = txn[RECORDS].select("id")
    key_columns = {RECORDS: "id"} | {child.name: "record_id" for child in CHILD_TABLES}
    with staged(
        existing_ids.join(requested_ids, "id", "semi"), "deleted-ids"
    ) as ids_to_delete:

        def delete_from_table(name: str) -> None:
            txn.remove_rows(
                name, ids_to_delete.toDF(key_columns[name]), key_columns[name]
            )

        run_concurrently(warehouse.spark, delete_from_table, key_columns)
    refresh_stored_tables(txn)
    txn.commit()

    counts_before = table_status(snapshot_before).select(
        "table_name", col("row_count").alias("rows_before")
    )
    return counts_before.join(table_status(txn), "table_name").select(
        "table_name",
        "rows_before",
        (col("rows_before") - col("row_count")).alias("rows_deleted"),
        col("row_count").alias("rows_after"),
    )
