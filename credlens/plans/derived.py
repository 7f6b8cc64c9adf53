"""The ten derived tables: five count tables, three cleaned tables, weak tokens and facts."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from credlens.execution.scratch import materialize
from credlens.operators import cleaning, facts
from credlens.operators.passwords import (
    update_weak_passwords,
    weak_password_rows,
    weak_passwords,
)
from credlens.schemas import (
    CHILD_TABLES,
    DOMAINS,
    EMAILS,
    PASSWORDS,
    RECORDS,
    ChildTable,
)
from credlens.settings import WEAK_THRESHOLD
from credlens.sources.warehouse import Transaction, Snapshot, Warehouse

logger = logging.getLogger(__name__)

COUNT_TABLES = tuple(child.count_table for child in CHILD_TABLES)
CLEAN_DOMAINS = "domain_names_clean"
CLEAN_EMAILS = "email_addresses_clean"
CLEAN_PASSWORDS = "passwords_clean"
WEAK_PASSWORDS = "weak_passwords"
FACTS = "record_aggregates"

CLEAN_TABLES = (CLEAN_DOMAINS, CLEAN_EMAILS, CLEAN_PASSWORDS)
DERIVED_TABLES = (*COUNT_TABLES, *CLEAN_TABLES, WEAK_PASSWORDS, FACTS)


@dataclass(frozen=True)
class _TableSpec:
    """Definition of a derived table. ``build`` takes the ``sources`` tables in order.

    If the table's only source has just been appended to, ``growth`` selects the incremental
    strategy: ``append`` the transformed new rows, ``add`` their counts to the stored counts, or
    ``recount`` only their tokens.
    """

    sources: tuple[str, ...]
    build: Callable[..., DataFrame]
    growth: str | None = None
    parameter: int | None = None

    def lineage(self, snapshot: Snapshot) -> dict:
        loads = {source: snapshot.loads(source) for source in self.sources}
        return {"loads": loads, "parameter": self.parameter}


def _build_facts(
    records: DataFrame, passwords: DataFrame, weak: DataFrame, *counts: DataFrame
) -> DataFrame:
    weak_rows = facts.to_unit_counts(
        weak_password_rows(passwords, weak), facts.WEAK_FLAG
    )
    fact_rows = facts.assemble_facts(records, [*counts, weak_rows])
    # Studies filter on these two columns, and Parquet can skip pages only if they are sorted.
    return fact_rows.sortWithinPartitions("country", "timestamp")


def _build_table_specs(threshold: int) -> dict[str, _TableSpec]:
    count_specs = {
        child.count_table: _TableSpec(
            (child.name,), partial(facts.child_counts, child=child), "add"
        )
        for child in CHILD_TABLES
    }
    return count_specs | {
        CLEAN_DOMAINS: _TableSpec((DOMAINS.name,), cleaning.clean_domains, "append"),
        CLEAN_EMAILS: _TableSpec((EMAILS.name,), cleaning.clean_emails, "append"),
        CLEAN_PASSWORDS: _TableSpec(
            (PASSWORDS.name,), cleaning.clean_passwords, "append"
        ),
        WEAK_PASSWORDS: _TableSpec(
            (PASSWORDS.name,),
            partial(weak_passwords, threshold=threshold),
            "recount",
            threshold,
        ),
        FACTS: _TableSpec(
            (RECORDS, CLEAN_PASSWORDS, WEAK_PASSWORDS, *COUNT_TABLES), _build_facts
        ),
    }


def _lineage_key(name: str) -> str:
    return f"built_from:{name}"


def is_current(snapshot: Snapshot, name: str, threshold: int = WEAK_THRESHOLD) -> bool:
    """Return True if the derived table is stored and matches what a full rebuild would produce."""
    spec = _build_table_specs(threshold)[name]
    return snapshot.marks.get(_lineage_key(name)) == spec.lineage(snapshot) and all(
        is_current(snapshot, source, threshold)
        for source in spec.sources
        if source in DERIVED_TABLES
    )


def current_weak_passwords(snapshot: Snapshot, threshold: int) -> DataFrame:
    """Return the stored weak tokens if up to date, or recompute them into a scratch table."""
    if is_current(snapshot, WEAK_PASSWORDS, threshold):
        return snapshot[WEAK_PASSWORDS]
    return materialize(
        weak_passwords(snapshot[PASSWORDS.name], threshold), "weak-tokens"
    )


def current_facts(
    snapshot: Snapshot,
    threshold: int,
    filter_fn: Callable[[DataFrame], DataFrame],
    children: Sequence[ChildTable] = CHILD_TABLES,
    weak: DataFrame | None = None,
) -> DataFrame:
    """Return the fact rows selected by ``filter_fn`` as a DataFrame that is cheap to reread.

    Reads the stored table if it is up to date. Otherwise materializes the rows in a scratch
    table, counting only ``children`` and reusing the ``weak`` tokens if provided.
    """
    if is_current(snapshot, FACTS, threshold):
        return filter_fn(snapshot[FACTS])
    return materialize(
        filter_fn(facts.build_flagged_facts(snapshot, children, threshold, weak)),
        "facts",
    )


def build_derived_tables(
    warehouse: Warehouse,
    threshold: int = WEAK_THRESHOLD,
    refresh: bool = False,
    names: tuple[str, ...] = DERIVED_TABLES,
) -> list[str]:
    """Build any missing derived tables and return the names of the tables written.

    Existing tables are left unchanged, even after an import, unless ``refresh`` is set. A refresh
    skips up-to-date tables, reads only newly imported rows for the cleaned and count tables, and
    after a small delivery recounts only that delivery's tokens. Requesting the fact table also
    includes its upstream tables.
    """
    specs = _build_table_specs(threshold)
    required_tables = {
        *names,
        *(source for name in names for source in specs[name].sources),
    }
    txn = warehouse.begin()
    tables_to_build = [
        name
        for name in DERIVED_TABLES
        if name in required_tables
        and (name not in txn or (refresh and not is_current(txn, name, threshold)))
    ]
    _write_in_dependency_order(txn, {name: specs[name] for name in tables_to_build})
    txn.commit()
    logger.info("derived tables written: %s", tables_to_build)
    return tables_to_build


def refresh_stored_tables(txn: Transaction) -> None:
    """Refresh existing derived tables within a transaction, using their stored threshold."""
    threshold = txn.marks.get(_lineage_key(WEAK_PASSWORDS), {}).get(
        "parameter", WEAK_THRESHOLD
    )
    stale_specs = {
        name: spec
        for name, spec in _build_table_specs(threshold).items()
        if name in txn and not is_current(txn, name, threshold)
    }
    _write_in_dependency_order(txn, stale_specs)


def _write_in_dependency_order(txn: Transaction, specs: dict[str, _TableSpec]) -> None:
    _write_independent_tables(
        txn, {name: spec for name, spec in specs.items() if name != FACTS}
    )
    _write_independent_tables(
        txn, {name: spec for name, spec in specs.items() if name == FACTS}
    )


def _write_independent_tables(txn: Transaction, specs: dict[str, _TableSpec]) -> None:
    """Concurrently write tables that do not depend on each other."""
    tables = {}
    for name, spec in specs.items():
        new_rows = _get_incremental_rows(txn, name, spec)
        if new_rows is None:
            tables[name] = spec.build(*(txn[source] for source in spec.sources))
        elif spec.growth == "add":
            tables[name] = facts.sum_counts_by_record([txn[name], spec.build(new_rows)])
        elif spec.growth == "recount":
            passwords = txn[PASSWORDS.name]
            tables[name] = update_weak_passwords(
                txn[name], passwords, new_rows, spec.parameter
            )
        else:
            tables[name] = spec.build(new_rows)
        if new_rows is None or spec.growth != "append":
            txn.create(name, tables[name].schema)
        txn.marks[_lineage_key(name)] = spec.lineage(txn)
    txn.append(tables)


def _get_incremental_rows(
    txn: Transaction, name: str, spec: _TableSpec
) -> DataFrame | None:
    """Return the source rows added since the last build, or None if a full rebuild is needed."""
    lineage = txn.marks.get(_lineage_key(name))
    if spec.growth is None or lineage is None:
        return None
    ((source, seen_loads),) = lineage["loads"].items()
    return (
        txn.rows_since(source, seen_loads)
        if set(seen_loads) <= set(txn.loads(source))
        else None
    )
