"""Export of the final tables for dashboard tools."""

import os

from credlens.operators.facts import build_flagged_facts
from credlens.plans import derived
from credlens.plans.views import view_tables
from credlens.settings import WEAK_THRESHOLD
from credlens.sources.exports import ExportFolder
from credlens.sources.warehouse import Warehouse


def export_bi_tables(
    warehouse: Warehouse,
    output_dir: str | os.PathLike,
    file_format: str = "csv",
    threshold: int = WEAK_THRESHOLD,
) -> ExportFolder:
    """Export the fact table, the weak tokens and the seven views as CSV or Parquet.

    All nine come from the same snapshot of the base tables: a stored derived table is used only if
    it is up to date. Overwrites any previous export in ``output_dir``.
    """
    snapshot = warehouse.snapshot()
    weak_tokens = derived.current_weak_passwords(snapshot, threshold)
    has_current_facts = derived.is_current(snapshot, derived.FACTS, threshold)
    facts = (
        snapshot[derived.FACTS]
        if has_current_facts
        else build_flagged_facts(snapshot, weak=weak_tokens)
    )
    tables = {
        derived.FACTS: facts,
        derived.WEAK_PASSWORDS: weak_tokens,
        **view_tables(snapshot),
    }
    exports = ExportFolder(warehouse.spark, output_dir)
    exports.replace(tables, file_format)
    return exports
