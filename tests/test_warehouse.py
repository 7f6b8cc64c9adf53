"""Tests for warehouse commits, snapshots, file rewrites and merged tables."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from credlens.cli import main
from credlens.plans.setup import init_warehouse, table_status
from credlens.plans.views import (
    publish_usage_views,
    run_sql,
    share_usage_views,
    view_tables,
)
from credlens.schemas import BASE_SCHEMAS
from credlens.sources import warehouse as warehouse_module
from credlens.sources.lookups import load_country_names
from credlens.sources.merged_table import MergedTable, latest
from credlens.sources.warehouse import ConflictError, MissingTableError, Warehouse
from tests.support.comparison import assert_same_rows, collect_rows


def append(warehouse, **tables):
    txn = warehouse.begin()
    txn.append(tables)
    txn.commit()


def test_writes_become_visible_atomically_on_commit(spark, warehouse):
    append(warehouse, first=spark.range(2))
    snapshot_before = warehouse.snapshot()
    txn = warehouse.begin()
    txn.append({"first": spark.range(2, 3), "second": spark.range(5)})
    assert (txn["first"].count(), warehouse["first"].count()) == (3, 2)
    assert "second" not in warehouse
    assert len(warehouse.unused_folders()) == 2

    txn.commit()
    reopened = Warehouse(spark, warehouse.root.uri)
    assert (reopened["first"].count(), reopened["second"].count()) == (3, 5)
    assert snapshot_before["first"].count() == 2
    assert warehouse.unused_folders() == []


def test_concurrent_transactions_conflict_only_on_same_table(spark, warehouse):
    first_txn = warehouse.begin()
    second_txn = warehouse.begin()
    conflicting_txn = warehouse.begin()
    first_txn.append({"first": spark.range(1)})
    second_txn.append({"second": spark.range(2)})
    conflicting_txn.append({"first": spark.range(3), "third": spark.range(3)})
    first_txn.commit()
    second_txn.commit()
    with pytest.raises(ConflictError):
        conflicting_txn.commit()
    assert {name: warehouse[name].count() for name in warehouse.table_names()} == {
        "first": 1,
        "second": 2,
    }


def test_snapshot_resolves_latest_commit(spark, warehouse):
    for commit_number in range(1, 23):
        txn = warehouse.begin()
        txn.marks["number"] = commit_number
        txn.commit()
        assert Warehouse(spark, warehouse.root).snapshot().marks == {
            "number": commit_number
        }


def test_remove_rows_rewrites_only_affected_loads(spark, warehouse):
    append(warehouse, rows=spark.range(10))
    append(warehouse, rows=spark.range(10, 20))
    txn = warehouse.begin()
    unaffected_load, affected_load = txn.loads("rows")
    txn.remove_rows("rows", spark.range(18, 30), "id")
    assert unaffected_load in txn.loads("rows") and affected_load not in txn.loads(
        "rows"
    )
    assert_same_rows(txn["rows"], spark.range(18))


def test_remove_rows_rewrites_only_affected_files_in_large_load(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_FILE_ROWS", 100)
    warehouse = Warehouse(spark, tmp_path / "with space")
    append(warehouse, rows=spark.range(0, 2000, 1, 1))
    files_before = set(warehouse["rows"].inputFiles())
    txn = warehouse.begin()
    for key in (150, 1150):
        txn.remove_rows("rows", spark.range(key, key + 1), "id")
    txn.commit()
    assert (
        len(files_before),
        len(files_before & set(warehouse["rows"].inputFiles())),
    ) == (20, 18)
    assert len(warehouse.unused_folders()) == 2
    assert_same_rows(
        warehouse["rows"], spark.range(2000).filter("id NOT IN (150, 1150)")
    )


def test_views_reflect_attached_table_without_scanning_commit_history(
    spark, warehouse, folders
):
    init_warehouse(warehouse)
    publish_usage_views(warehouse)
    warehouse.attach({"records": Path(folders["awkward"], "records.parquet")})
    for commit_number in range(5):
        txn = warehouse.begin()
        txn.marks["number"] = commit_number
        txn.commit()
    view_df = spark.table("vw_country_stats")
    assert view_df.agg(F.sum("record_count")).first()[0] == warehouse["records"].count()
    assert len(view_df.inputFiles()) == 2


def test_stale_view_fails_after_commit_from_another_session(spark, warehouse, folders):
    init_warehouse(warehouse)
    publish_usage_views(warehouse)
    writer = Warehouse(spark.newSession(), warehouse.root.uri)
    writer.attach({"services": Path(folders["awkward"], "services.parquet")})
    for statement in (
        "SELECT count(*) FROM services",
        "SELECT * FROM vw_service_domain_usage",
    ):
        with pytest.raises(Exception, match="publish its views again"):
            spark.sql(statement).collect()
    assert not run_sql(warehouse, statement).isEmpty()


@pytest.fixture
def database(spark, tmp_path):
    spark.sql(f"CREATE DATABASE exposure LOCATION '{tmp_path / 'database'}'")
    yield "exposure"
    spark.sql("DROP DATABASE exposure CASCADE")


def test_shared_views_reflect_commits_across_sessions(
    spark, warehouse, folders, database
):
    init_warehouse(warehouse)
    assert main(["share", warehouse.root.uri, database]) == 0
    reader = spark.newSession()
    writer = Warehouse(spark.newSession(), warehouse.root.uri)
    assert reader.table(f"{database}.vw_country_stats").isEmpty()

    writer.attach(
        {name: Path(folders["awkward"], f"{name}.parquet") for name in BASE_SCHEMAS}
    )
    txn = writer.begin()
    txn.append({"records": writer["records"], "services": writer["services"]})
    txn.append({"services": writer["services"]})
    txn.commit()
    for name, expected_df in view_tables(warehouse).items():
        assert_same_rows(reader.table(f"{database}.{name}"), expected_df)


def test_stale_shared_views_fail_until_republished(
    spark, warehouse, database, monkeypatch
):
    init_warehouse(warehouse)
    share_usage_views(warehouse, database)
    with monkeypatch.context() as patch:
        patch.setattr(warehouse_module, "catalog_view_source", lambda *_: None)
        spark.range(3).write.parquet(ids_path := f"{warehouse.root.uri}-ids")
        warehouse.attach({"records": ids_path})
    with pytest.raises(Exception, match="publish its views again"):
        spark.table(f"{database}.vw_country_stats").collect()
    share_usage_views(warehouse, database)
    assert collect_rows(spark.table(f"{database}.vw_country_stats")) == [("UNKNOWN", 3)]


def test_commit_does_not_overwrite_redefined_view(spark, warehouse, database):
    append(warehouse, numbers=spark.range(2))
    warehouse.share_views(["numbers"], database)
    spark.sql(f"CREATE OR REPLACE VIEW {database}.numbers AS SELECT 7 AS id")
    append(warehouse, numbers=spark.range(2))
    assert collect_rows(spark.table(f"{database}.numbers")) == [(7,)]
    with pytest.raises(ValueError, match="database name"):
        warehouse.share_views(["numbers"], "no such; name")


def test_merged_table_compaction_preserves_rows(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_LOADS", 3)
    merge_rules = {"total": F.sum, "last": latest}
    table = MergedTable("totals", "id long, total long, last long", merge_rules)
    assert collect_rows(table.read(warehouse)) == []
    batch_sizes = [3, 400, 1, 2, 300, 5, 4, 1]
    for step, size in enumerate(batch_sizes):
        txn = warehouse.begin()
        table.upsert(
            txn, spark.range(size).selectExpr("id", "1 AS total", f"{step} AS last")
        )
        txn.commit()
    steps_by_key = {
        key: [step for step, size in enumerate(batch_sizes) if key < size]
        for key in range(400)
    }
    expected = [(key, len(steps), steps[-1]) for key, steps in steps_by_key.items()]
    assert_same_rows(table.read(warehouse), expected)
    assert len(warehouse.snapshot().loads("totals")) <= 3


def test_setup_creates_all_base_tables_and_is_idempotent(warehouse):
    assert not any(row.present for row in table_status(warehouse.snapshot()).collect())
    result = init_warehouse(warehouse)
    version = warehouse.snapshot().version
    assert (result.created, result.expected_tables) == (
        sorted(BASE_SCHEMAS),
        result.existing_tables,
    )
    assert collect_rows(result.status) == [
        (name, True, 0) for name in sorted(BASE_SCHEMAS)
    ]
    assert all(
        warehouse[name].schema == schema for name, schema in BASE_SCHEMAS.items()
    )
    assert init_warehouse(warehouse).created == []
    assert warehouse.snapshot().version == version


def test_setup_and_row_removal_preserve_attached_source_file(spark, warehouse, folders):
    path = Path(folders["awkward"], "records.parquet")
    original_bytes = path.read_bytes()
    warehouse.attach({"records": path})
    assert "records" not in init_warehouse(warehouse).created
    original_count = warehouse["records"].count()
    txn = warehouse.begin()
    txn.remove_rows("records", spark.range(10), "id")
    txn.commit()
    assert warehouse["records"].count() == original_count - 10
    assert path.read_bytes() == original_bytes


def test_missing_tables_and_paths_raise_descriptive_errors(warehouse, tmp_path):
    with pytest.raises(MissingTableError, match="no table 'records'"):
        warehouse["records"]
    with pytest.raises(FileNotFoundError):
        warehouse.attach({"records": tmp_path / "absent"})


def test_country_lookup_falls_back_to_iso_short_names(warehouse):
    names = dict(load_country_names(warehouse.snapshot()).collect())
    assert (len(names), names["US"], names["VN"]) == (249, "United States", "Viet Nam")
