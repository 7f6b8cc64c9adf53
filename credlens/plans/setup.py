"""Create the base tables and report their status."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from credlens.execution.frames import union_by_name
from credlens.schemas import BASE_SCHEMAS
from credlens.sources.warehouse import Transaction, Snapshot, Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SetupReport:
    """Result of warehouse setup. ``status`` holds the ``table_status`` output after setup."""

    created: list[str]
    expected_tables: int
    existing_tables: int
    status: DataFrame


def create_missing_tables(txn: Transaction) -> list[str]:
    """Create any missing base tables as empty tables and return their names."""
    missing = sorted(name for name in BASE_SCHEMAS if name not in txn)
    for name in missing:
        txn.create(name, BASE_SCHEMAS[name])
    return missing


def init_warehouse(warehouse: Warehouse) -> SetupReport:
    """Create any of the seven base tables that are missing, leaving existing tables unchanged."""
    txn = warehouse.begin()
    created = create_missing_tables(txn)
    txn.commit()
    snapshot = warehouse.snapshot()
    existing_count = sum(name in snapshot for name in BASE_SCHEMAS)
    logger.info(
        "%d of %d base tables exist; created %s",
        existing_count,
        len(BASE_SCHEMAS),
        created,
    )
    return SetupReport(
        created, len(BASE_SCHEMAS), existing_count, table_status(snapshot)
    )


def table_status(snapshot: Snapshot) -> DataFrame:
    """Return a ``present`` flag and ``row_count`` for each base table, ordered by table name."""
    return union_by_name(
        (snapshot[name] if name in snapshot else snapshot.spark.range(0)).agg(
            lit(name).alias("table_name"),
            lit(name in snapshot).alias("present"),
            count("*").alias("row_count"),
        )
        for name in sorted(BASE_SCHEMAS)
    )
