"""Tests for views, SQL queries, both reports and the end-to-end pipeline."""

from datetime import date

import pytest

from credlens.plans import derived, end_to_end, reports, views
from credlens.plans.deletion import delete_records
from credlens.plans.importing import import_files
from credlens.queries import reports as report_queries
from credlens.queries.sql import load_statements
from credlens.queries.trial import create_scratch_warehouse
from credlens.schemas import BASE_SCHEMAS
from credlens.settings import Period
from credlens.sources.table_folder import TableFolder
from credlens.sources.warehouse import Warehouse
from tests.support import brute_force, samples
from tests.support.comparison import assert_same_rows, collect_rows, run_in_duckdb

DATASETS = ["realistic", "awkward", "empty"]


def run_reference_query(name, folder):
    return run_in_duckdb(load_statements()[name], folder)[1]


@pytest.fixture
def lookups(spark, folders):
    return create_scratch_warehouse(
        spark, folders["awkward"], "countries", "ecosystem_domains"
    )


@pytest.mark.parametrize("tables", ["realistic", "awkward"])
def test_views_match_operator_output(spark, folders, tables):
    source = TableFolder(spark, folders[tables])
    views.publish_usage_views(source)
    for name, expected_df in views.view_tables(source).items():
        assert spark.table(name).dtypes == expected_df.dtypes
        assert_same_rows(spark.table(name), expected_df, ordered=True)


def test_views_reflect_commits_from_other_jobs_without_republishing(spark, folders):
    source = TableFolder(spark, folders["awkward"])
    warehouse = create_scratch_warehouse(spark, folders["awkward"], *BASE_SCHEMAS)
    views.publish_usage_views(warehouse)
    writer = Warehouse(spark, warehouse.root.uri)
    totals = set()
    for step in (
        lambda: writer.begin().append({"services": source["services"]}),
        lambda: import_files(source["device_files"], writer),
        lambda: delete_records(writer, source["deletion_requests"]),
    ):
        step()
        rows = spark.sql("SELECT * FROM vw_service_host_usage").collect()
        assert_same_rows(rows, views.view_tables(writer)["vw_service_host_usage"])
        totals.add(sum(row.leak_count for row in rows))
    assert len(totals) == 3


def test_sql_parameters_are_bound_not_interpolated(spark, folders):
    source = TableFolder(spark, folders["awkward"])
    statement = """
        SELECT country_name FROM vw_country_stats JOIN Countries ON alpha_2 = country_clean
        WHERE country_clean = :code AND record_count > :least"""
    assert collect_rows(
        views.run_sql(source, statement, {"code": "US", "least": 1})
    ) == [("Usaria",)]
    assert (
        collect_rows(
            views.run_sql(source, statement, {"code": "' OR ''='", "least": 1})
        )
        == []
    )


@pytest.mark.parametrize("tables", DATASETS)
def test_country_case_study(spark, folders, tables):
    folder = folders[tables]
    columns, (summary,) = run_in_duckdb(
        load_statements()["password_count_summary"], folder
    )
    bins = run_reference_query("password_count_histogram", folder)
    sections = {
        "summary": zip(columns, summary, strict=True),
        "histogram": [(str(bin_number), count) for bin_number, _, _, count in bins],
        "weak_share": run_reference_query("focus_weak_share", folder),
        "top_domains": run_reference_query("focus_top_domains", folder),
    }
    country_name = dict(brute_force.read_table(folder, "countries")).get("US")
    expected = [
        (section, label, None if value is None else float(value), country_name)
        for section, entries in sections.items()
        for label, value in entries
    ]
    assert_same_rows(report_queries.country_case_study(spark, folder), expected)


@pytest.mark.parametrize("tables", DATASETS)
def test_files_to_report(spark, folders, tables):
    scanned_files = brute_force.get_scanned_files(
        brute_force.read_files(folders[tables])
    )
    usage = brute_force.ReferenceModel().add(scanned_files).service_usage()
    top_services = sorted(usage, key=lambda name: (-usage[name][0], name))[:30]
    result_df = report_queries.files_to_report(spark, folders[tables])
    assert_same_rows(
        result_df, [(name, *usage[name]) for name in top_services], ordered=True
    )


def test_pipeline_matches_hand_computed_results_after_interruptions(
    spark, lookups, monkeypatch
):
    files_df = samples.make_device_files_df(spark, samples.SMALL_DELIVERY)

    def raise_interrupt(*args, **kwargs):
        raise KeyboardInterrupt

    for step in ("build_derived_tables", "publish_usage_views"):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(end_to_end, step, raise_interrupt)
            end_to_end.run_pipeline(files_df, lookups, start=1, threshold=2)
    report, study = end_to_end.run_pipeline(files_df, lookups, start=1, threshold=2)

    assert_same_rows(
        lookups[derived.FACTS],
        [
            (1, "US", date(2020, 3, 1), None, 4, 3, 2, 1, 1, True),
            (2, "US", date(2022, 12, 31), None, 3, 3, 2, 0, 1, False),
            (3, "us", date(2019, 1, 1), None, 1, 0, 1, 0, 0, True),
            (4, "", None, None, 0, 0, 0, 0, 0, False),
            (8, "ZZ", date(2021, 6, 15), None, 1, 0, 0, 0, 0, False),
        ],
    )
    assert collect_rows(spark.table("vw_country_stats")) == [
        ("US", 2),
        ("UNKNOWN", 1),
        ("ZZ", 1),
        ("us", 1),
    ]
    assert collect_rows(report["top_countries"]) == [("Usaria", 3)]
    assert collect_rows(report["top_weak_passwords"]) == [("h1", 3, 2)]
    assert_same_rows(report["weak_flag_counts"], [(True, 2), (False, 2)])
    assert_same_rows(lookups["report_ecosystem_totals"], [("Zed", 2, 2), ("Ab", 1, 1)])
    assert_same_rows(study["summary"], [(2, 3.5, 0.5**0.5, 3, 3.25, 3.5, 3.75, 4)])
    assert_same_rows(study["weak_share"], [("weak", 50.0), ("non_weak", 50.0)])
    assert collect_rows(study["top_domains"]) == [
        ("alpha.test", 2),
        ("co.test", 1),
        ("example.", 1),
        ("login.test", 1),
    ]


def test_reports_ignore_stale_facts_and_accept_parameters(spark, lookups):
    import_files(samples.make_device_files_df(spark, {}), lookups)
    derived.build_derived_tables(lookups)
    import_files(
        samples.make_device_files_df(spark, samples.SMALL_DELIVERY), lookups, start=1
    )
    year = Period(date(2021, 1, 1), date(2021, 12, 31))
    assert collect_rows(reports.exposure_report(lookups, year)["weak_flag_counts"]) == [
        (False, 1)
    ]
    study = reports.country_case_study(lookups, "ZZ", year, threshold=0)
    assert collect_rows(study["weak_share"]) == [("weak", 100.0)]
    assert collect_rows(study["subject"]) == [("ZZ", year.start, year.end, None)]


def test_report_falls_back_to_builtin_lookup_tables(spark, warehouse):
    content = samples.document(
        id=1, timestamp="2020-1-1", country="fr", services=["m.fb.com/"]
    )
    import_files(
        samples.make_device_files_df(spark, {"0000001.json": content}),
        warehouse,
        start=1,
    )
    report = reports.exposure_report(warehouse)
    assert collect_rows(report["top_countries"]) == [("France", 1)]
    assert collect_rows(report["ecosystem_totals"]) == [("Meta", 1, 1)]
