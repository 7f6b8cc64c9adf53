"""Test imports and related jobs against the sequential reference model."""

from collections import Counter
from datetime import UTC, datetime
from threading import Barrier

import pytest

from credlens.plans import deletion, importing, ledger, usage_store
from credlens.plans.importing import ImportReport, import_files
from credlens.queries import loading
from credlens.queries.trial import create_scratch_warehouse
from credlens.schemas import BASE_SCHEMAS, LEDGER
from credlens.sources import deliveries
from credlens.sources.table_folder import TableFolder
from credlens.sources.warehouse import Warehouse
from tests.support import brute_force, samples
from tests.support.brute_force import ReferenceModel
from tests.support.comparison import (
    assert_warehouse_matches_model,
    assert_same_rows,
    collect_rows,
)

DATASETS = ["realistic", "awkward", "empty"]


def make_populated_warehouse(spark, folder):
    return (
        create_scratch_warehouse(spark, folder, *BASE_SCHEMAS),
        TableFolder(spark, folder)["device_files"],
    )


def test_folder_import_matches_reference_model(folders, warehouse, tmp_path):
    files = brute_force.read_files(folders["awkward"])
    scanned_files = brute_force.get_scanned_files(files)
    reasons = {
        name: brute_force.parse_file(data).reason
        for name, data in scanned_files.items()
    }
    failures = {name: reason for name, reason in reasons.items() if reason}
    model = ReferenceModel().add(scanned_files)

    report = import_files(
        samples.write_files(tmp_path / "a delivery", files), warehouse
    )

    assert report == ImportReport(
        len(scanned_files), 0, len(failures), len(model.records)
    )
    assert_warehouse_matches_model(warehouse, model)
    entries = warehouse[LEDGER].collect()
    statuses = [(entry.filename, entry.success) for entry in entries]
    assert_same_rows(statuses, [(name, name not in failures) for name in scanned_files])
    assert all(e.processed_at and (e.error_msg is None) == e.success for e in entries)
    assert max(len(e.error_msg or "") for e in entries) == 1000
    assert_same_rows(
        warehouse[ledger.QUARANTINE].select("filename", "reason"), failures.items()
    )


def test_missing_folder_imports_nothing(warehouse, tmp_path):
    report = import_files(tmp_path / "absent", warehouse)
    assert report == ImportReport(0, 0, 0, 0)
    assert report.stopped_because == f"the folder {tmp_path / 'absent'} is missing"
    assert_warehouse_matches_model(warehouse, ReferenceModel())


def test_unreadable_entry_is_quarantined_without_stopping_import(warehouse, tmp_path):
    folder = samples.write_files(
        tmp_path / "in", {"0000002.json": samples.document(id=1)}
    )
    (folder / "0000001.json").mkdir()
    assert import_files(folder, warehouse, start=1) == ImportReport(2, 0, 1, 1)
    assert warehouse[ledger.QUARANTINE].first().reason == "unreadable"


@pytest.mark.parametrize("packed", [False, True])
def test_import_resumes_into_eight_digit_filenames_after_gap_is_filled(
    spark, warehouse, tmp_path, monkeypatch, packed
):
    monkeypatch.setattr(deliveries, "_FIRST_PROBE", 4)
    start = 9_999_980
    files = {
        f"{start + index}.json": samples.document(id=index % 25, usernames=[str(index)])
        for index in range(40)
    }

    def run_import(input_files):
        folder = samples.write_files(tmp_path / "in", input_files)
        source = samples.make_device_files_df(spark, input_files) if packed else folder
        return import_files(source, warehouse, start)

    files_with_gap = {
        name: data for name, data in files.items() if name != f"{start + 12}.json"
    }
    assert run_import(files_with_gap) == ImportReport(12, 0, 0, 12)
    assert run_import(files) == ImportReport(40, 12, 0, 13)
    assert_warehouse_matches_model(warehouse, ReferenceModel().add(files))


@pytest.mark.parametrize("tables", DATASETS)
def test_resume_import(spark, folders, tables):
    folder = folders[tables]
    pending_files = brute_force.pending(folder)
    scanned_files = brute_force.get_scanned_files(brute_force.read_files(folder))
    expected_model = ReferenceModel.of_folder(folder).add(pending_files)
    assert dict(loading.resume_import(spark, folder).collect()) == {
        "files_seen": len(scanned_files),
        "files_skipped": len(scanned_files) - len(pending_files),
        "files_failed": len(pending_files)
        - len(brute_force.parse_valid_files(pending_files)),
        "records_inserted": len(expected_model.records)
        - len(ReferenceModel.of_folder(folder).records),
        "records": len(expected_model.records),
        **{name: len(rows) for name, rows in expected_model.children.items()},
        LEDGER: len(brute_force.read_table(folder, LEDGER)) + len(pending_files),
    }


def test_crash_before_ledger_write_does_not_lose_or_duplicate_rows(
    spark, folders, monkeypatch, without_broadcasts
):
    folder = folders["awkward"]
    warehouse, files_df = make_populated_warehouse(spark, folder)

    def simulate_crash(parsed_df):
        raise ConnectionError("the job was killed")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(importing, "outcome_tables", simulate_crash)
        import_files(files_df, warehouse)
    assert len(warehouse.unused_folders()) == 6
    assert_warehouse_matches_model(warehouse, ReferenceModel.of_folder(folder))

    reopened_warehouse = Warehouse(spark, warehouse.root.uri)
    import_files(files_df, reopened_warehouse)
    assert_warehouse_matches_model(
        reopened_warehouse,
        ReferenceModel.of_folder(folder).add(brute_force.pending(folder)),
    )
    assert (
        reopened_warehouse[LEDGER].count()
        == reopened_warehouse[LEDGER].select("filename").distinct().count()
    )

    version = reopened_warehouse.snapshot().version
    rerun_report = import_files(files_df, reopened_warehouse)
    assert rerun_report == ImportReport(
        rerun_report.files_seen, rerun_report.files_seen, 0, 0
    )
    assert reopened_warehouse.snapshot().version == version


@pytest.mark.parametrize("tables", DATASETS)
def test_insert_new_records(spark, folders, tables):
    warehouse, files_df = make_populated_warehouse(spark, folders[tables])
    records = ReferenceModel.of_folder(folders[tables]).records
    expected = []
    sorted_files = brute_force.sort_by_file_number(
        brute_force.read_files(folders[tables])
    )
    for name, parsed in brute_force.parse_valid_files(sorted_files).items():
        if parsed.record[0] not in records:
            records[parsed.record[0]] = parsed.record
            expected.append((*parsed.record, name))

    assert_same_rows(importing.insert_new_records(files_df, warehouse), expected)
    assert collect_rows(importing.insert_new_records(files_df, warehouse)) == []
    assert_same_rows(warehouse["records"], records.values())


@pytest.mark.parametrize("tables", DATASETS)
def test_upsert_ledger(spark, folders, tables):
    warehouse, files_df = make_populated_warehouse(spark, folders[tables])
    previous_entries = {row.filename: row for row in warehouse[LEDGER].collect()}
    contents = brute_force.read_files(folders[tables])
    started_at = datetime.now(UTC)

    rows = ledger.upsert_ledger(files_df, warehouse).collect()

    assert sorted(row.filename for row in rows) == sorted(
        previous_entries.keys() | contents.keys()
    )
    assert warehouse[LEDGER].count() == len(rows)
    for row in rows:
        previous_entry = previous_entries.get(row.filename)
        if row.filename not in contents or (previous_entry and previous_entry.success):
            assert row.asDict() == previous_entry.asDict() | {"action": "kept"}
        else:
            assert row.action == ("updated" if previous_entry else "inserted")
            assert row.success == (
                brute_force.parse_file(contents[row.filename]).reason is None
            )
            assert (row.error_msg is None) == row.success
            assert row.processed_at.astimezone(UTC) >= started_at


def test_validation_quarantines_without_importing(spark, warehouse):
    files_df = samples.make_device_files_df(
        spark, {"good": samples.document(id=1), "bad": b"{"}
    )
    ledger.validate_files(files_df, warehouse)
    assert warehouse.table_names() == [ledger.QUARANTINE]
    assert collect_rows(warehouse[ledger.QUARANTINE].select("filename", "reason")) == [
        ("bad", "json")
    ]


@pytest.mark.parametrize("tables", DATASETS)
def test_incremental_usage_merge_matches_full_recompute(spark, folders, tables):
    folder = folders[tables]
    warehouse, files_df = make_populated_warehouse(spark, folder)
    initial_usage = ReferenceModel.of_folder(folder).service_usage()
    initial_leaks = Counter(
        {domain: leaks for domain, (leaks, _) in initial_usage.items()}
    )
    updated_usage = (
        ReferenceModel.of_folder(folder)
        .add(brute_force.pending(folder))
        .service_usage()
    )
    expected = [
        (domain, leaks, records, leaks - initial_leaks[domain])
        for domain, (leaks, records) in updated_usage.items()
    ]

    usage_store.store_usage(warehouse)
    assert_same_rows(usage_store.merge_usage_increment(files_df, warehouse), expected)
    assert_same_rows(usage_store.merge_usage_increment(files_df, warehouse), expected)


def test_deletion_cascades_and_preserves_unrelated_rows(spark, folders):
    folder = folders["awkward"]
    warehouse, _ = make_populated_warehouse(spark, folder)
    requests_df = TableFolder(spark, folder)["deletion_requests"]
    ledger_loads = warehouse.snapshot().loads(LEDGER)

    deletion.delete_records(warehouse, requests_df)

    for table, record_id_index in {
        "records": 0,
        **dict.fromkeys(brute_force.LIST_FIELDS, 1),
    }.items():
        rows = brute_force.read_table(folder, table)
        assert_same_rows(
            warehouse[table],
            [row for row in rows if row[record_id_index] not in (3, -5, 77)],
        )
    assert warehouse.snapshot().loads(LEDGER) == ledger_loads
    rerun_df = deletion.delete_records(warehouse, requests_df)
    assert not any(row.rows_deleted for row in rerun_df.collect())


@pytest.mark.parametrize("tables", DATASETS)
def test_retry_imports_repaired_files_exactly_once(spark, folders, tables):
    folder = folders[tables]
    warehouse, files_df = make_populated_warehouse(spark, folder)
    entries = brute_force.read_table(folder, LEDGER)
    failed_files = {name for name, _, success, _ in entries if not success}
    contents = brute_force.sort_by_file_number(brute_force.read_files(folder))
    retried_files = {
        name: data for name, data in contents.items() if name in failed_files
    }
    repaired_files = brute_force.parse_valid_files(retried_files)

    first_retry_df = importing.retry_failed_files(files_df, warehouse).select(
        "filename", "success"
    )
    second_retry_df = importing.retry_failed_files(files_df, warehouse).select(
        "filename", "success"
    )

    assert_same_rows(
        first_retry_df, [(name, name in repaired_files) for name in retried_files]
    )
    assert_same_rows(
        second_retry_df,
        [(name, False) for name in retried_files if name not in repaired_files],
    )
    assert_warehouse_matches_model(
        warehouse, ReferenceModel.of_folder(folder).add(retried_files)
    )
    assert warehouse[LEDGER].count() == len(entries)


@pytest.mark.parametrize("packed", [False, True])
def test_earlier_start_backfills_only_unprocessed_files(
    spark, warehouse, tmp_path, packed
):
    files = {
        f"{record_id:07d}.json": samples.document(id=record_id, usernames=["u"])
        for record_id in range(6)
    }
    source = (
        samples.make_device_files_df(spark, files)
        if packed
        else samples.write_files(tmp_path, files)
    )
    assert import_files(source, warehouse, start=4) == ImportReport(2, 0, 0, 2)
    assert import_files(source, warehouse, start=0) == ImportReport(6, 2, 0, 4)
    assert_warehouse_matches_model(warehouse, ReferenceModel().add(files))


def test_usage_merge_includes_files_retried_from_folder(warehouse, tmp_path):
    def make_document(record_id):
        return samples.document(id=record_id, services=["https://site.test/"])

    files = {
        "0000001.json": make_document(1),
        "0000002.json": b"{",
        "0000003.json": b"",
    }
    folder = samples.write_files(tmp_path / "in", files)
    assert (
        import_files(folder, warehouse, start=1).stopped_because
        == "0000004.json is missing"
    )
    usage_store.store_usage(warehouse)

    repaired_files = {
        "0000001.json": make_document(1),
        "0000002.json": make_document(2),
    }
    folder = samples.write_files(tmp_path / "again", repaired_files)
    retry_df = importing.retry_failed_files(folder, warehouse).select(
        "filename", "success"
    )
    assert collect_rows(retry_df) == [("0000002.json", True)]
    for _ in range(2):
        usage_df = usage_store.merge_usage_increment(folder, warehouse, start=1)
        assert collect_rows(usage_df) == [("site.test", 2, 2, 1)]


def test_map_concurrently_overlaps_requests_and_preserves_order():
    barrier = Barrier(16, timeout=20)
    results = deliveries._map_concurrently(
        lambda path: (barrier.wait(), path)[1], map(str, range(64))
    )
    assert list(results) == list(map(str, range(64)))
