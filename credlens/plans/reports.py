"""Build the global exposure report and the single-country case study.

Each job writes its result tables to the warehouse in a single commit. The materialized fact and
weak password tables are reused if up to date and otherwise recomputed from the base tables, so
results are never stale.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

from credlens.execution.frames import create_literal_df, union_by_name
from credlens.execution.scratch import materialize_for_broadcast
from credlens.operators import case_study, cohorts, facts, hygiene, passwords, usage
from credlens.operators.cleaning import service_mentions
from credlens.operators.countries import top_countries
from credlens.operators.ecosystems import ecosystem_totals
from credlens.plans import derived
from credlens.schemas import PASSWORDS, RECORDS
from credlens.settings import FOCUS_COUNTRY, STUDY_PERIOD, WEAK_THRESHOLD, Period
from credlens.sources import lookups
from credlens.sources.warehouse import Transaction, Warehouse

Sections = Mapping[str, DataFrame]

# Maps each section to the (label, value) columns used in the overview.
_REPORT_OVERVIEW_COLUMNS = {
    "top_countries": ("country_name", "record_count"),
    "top_service_domains": ("base_domain", "leak_count"),
    "top_base_domains": ("base_domain", "leak_count"),
    "top_weak_passwords": ("password", "occurrences"),
    "weak_flag_counts": (facts.WEAK_FLAG, "record_count"),
    "weak_share_by_country": ("country", "weak_share_pct"),
    "ecosystem_totals": ("ecosystem", "total_leaks"),
}
_CASE_STUDY_OVERVIEW_COLUMNS = {
    "histogram": ("bin", "record_count"),
    "weak_share": ("category", "share_pct"),
    "top_domains": ("base_domain", "leak_count"),
}


def exposure_report(
    warehouse: Warehouse, period: Period = STUDY_PERIOD, threshold: int = WEAK_THRESHOLD
) -> Sections:
    """Write the seven ``report_<section>`` tables and return them keyed by section.

    ``period`` filters the three country and weak-record sections. The domain, password token and
    ecosystem rankings use all rows.
    """
    txn = warehouse.begin()
    cohort_filter = partial(cohorts.in_cohort, period=period)
    weak_df = derived.current_weak_passwords(txn, threshold)
    cohort_facts = derived.current_facts(
        txn, threshold, cohort_filter, children=(), weak=weak_df
    )
    mentions_df = service_mentions(txn["services"])
    service_counts = materialize_for_broadcast(
        usage.usage_counts(mentions_df, "base_domain"), "service-counts"
    )
    countries_df = lookups.load_country_names(txn)
    sections = {
        "top_countries": top_countries(cohort_filter(txn[RECORDS]), countries_df),
        "top_service_domains": usage.top_domains(service_counts),
        "top_base_domains": usage.top_base_domains(txn["domain_names"]),
        "top_weak_passwords": passwords.top_weak_passwords(weak_df),
        "weak_flag_counts": hygiene.weak_flag_counts(cohort_facts),
        "weak_share_by_country": hygiene.weak_share_by_country(
            cohort_facts, countries_df
        ),
        "ecosystem_totals": ecosystem_totals(
            service_counts, lookups.ecosystem_domains(txn)
        ),
    }
    return _write_sections(txn, "report", sections)


def country_case_study(
    warehouse: Warehouse,
    country: str = FOCUS_COUNTRY,
    period: Period = STUDY_PERIOD,
    threshold: int = WEAK_THRESHOLD,
) -> Sections:
    """Write one country's ``case_study_<section>`` tables and return them keyed by section.

    Includes four result sections and a single-row ``subject`` section with the country and period.
    """
    txn = warehouse.begin()
    focus_filter = partial(cohorts.in_focus, country=country, period=period)
    focus_df = focus_filter(txn[RECORDS])
    focus_facts = derived.current_facts(
        txn, threshold, focus_filter, children=[PASSWORDS]
    )
    subject_df = create_literal_df(
        txn.spark,
        [(country, period.start, period.end)],
        "country string, first_day date, last_day date",
    )
    sections = {
        "subject": cohorts.with_country_name(
            subject_df, lookups.load_country_names(txn)
        ),
        "summary": case_study.password_count_summary(focus_facts),
        "histogram": case_study.password_count_histogram(focus_facts),
        "weak_share": case_study.focus_weak_share(focus_facts),
        "top_domains": case_study.focus_top_domains(focus_df, txn["domain_names"]),
    }
    return _write_sections(txn, "case_study", sections)


def report_overview(sections: Sections) -> DataFrame:
    """Union the report sections into ``section``, ``position``, ``label`` and ``value`` columns."""
    # Each section is a short ranking, so the window partitions stay small.
    rank_window = Window.partitionBy("section").orderBy(desc("value"), "label")
    return _build_overview(sections, _REPORT_OVERVIEW_COLUMNS).select(
        "section", row_number().over(rank_window).alias("position"), "label", "value"
    )


def case_study_overview(sections: Sections) -> DataFrame:
    """Flatten a case study into ``section``, ``label``, ``value`` and ``country_name`` columns."""
    metric_cols = sections["summary"].columns
    summary_df = (
        sections["summary"]
        .select(lit("summary").alias("section"), *map(_as_double, metric_cols))
        .unpivot("section", metric_cols, "label", "value")
    )
    overview_df = summary_df.union(
        _build_overview(sections, _CASE_STUDY_OVERVIEW_COLUMNS)
    )
    return overview_df.withColumn(
        "country_name", sections["subject"].select("country_name").scalar()
    )


def _as_double(column: str) -> Column:
    return col(column).cast("double")


def _build_overview(
    sections: Sections, section_columns: Mapping[str, tuple[str, str]]
) -> DataFrame:
    return union_by_name(
        sections[name].select(
            lit(name).alias("section"),
            col(label_col).cast("string").alias("label"),
            _as_double(value_col).alias("value"),
        )
        for name, (label_col, value_col) in section_columns.items()
    )


def _write_sections(txn: Transaction, prefix: str, sections: Sections) -> Sections:
    # Each section has at most a few dozen rows, and writing a single file preserves row order.
    tables = {f"{prefix}_{name}": df.coalesce(1) for name, df in sections.items()}
    written_tables = txn.replace(tables)
    txn.commit()
    return dict(zip(sections, written_tables.values(), strict=True))
