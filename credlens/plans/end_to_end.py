"""End-to-end pipeline from raw files to the exposure report and country case study."""

from functools import partial

from credlens.execution.tasks import run_concurrently
from credlens.plans import reports
from credlens.plans.derived import build_derived_tables
from credlens.plans.importing import import_files
from credlens.plans.setup import init_warehouse
from credlens.plans.views import publish_usage_views
from credlens.settings import (
    FIRST_FILE_NUMBER,
    FOCUS_COUNTRY,
    STUDY_PERIOD,
    WEAK_THRESHOLD,
    Period,
)
from credlens.sources.deliveries import Source
from credlens.sources.warehouse import Warehouse


def run_pipeline(
    source: Source,
    warehouse: Warehouse,
    start: int = FIRST_FILE_NUMBER,
    threshold: int = WEAK_THRESHOLD,
    country: str = FOCUS_COUNTRY,
    period: Period = STUDY_PERIOD,
) -> tuple[reports.Sections, reports.Sections]:
    """Run setup, import, derivation and view publishing, and return the report and case study.

    Each step commits independently and skips completed work, so a rerun resumes after an
    interruption or incrementally processes a new delivery.
    """
    init_warehouse(warehouse)
    import_files(source, warehouse, start)
    build_derived_tables(warehouse, threshold, refresh=True)
    report_job = partial(reports.exposure_report, warehouse, period, threshold)
    study_job = partial(
        reports.country_case_study, warehouse, country, period, threshold
    )
    views_job = partial(publish_usage_views, warehouse)
    results = run_concurrently(
        warehouse.spark, lambda job: job(), [report_job, study_job, views_job]
    )
    return results[report_job], results[study_job]
