"""Tests for building, refreshing and exporting the derived tables."""

import csv
from collections import Counter
from itertools import product

import pytest

from credlens.execution.frames import create_literal_df
from credlens.operators.passwords import update_weak_passwords, weak_passwords
from credlens.plans import derived
from credlens.plans.dashboards import export_bi_tables
from credlens.plans.deletion import delete_records
from credlens.plans.derived import DERIVED_TABLES, build_derived_tables
from credlens.plans.importing import import_files
from credlens.plans.views import view_tables
from credlens.queries.derived_tables import refresh_derived_tables
from credlens.queries.trial import create_scratch_warehouse
from credlens.schemas import BASE_SCHEMAS, DATA_TABLES
from credlens.sources.exports import ExportFolder
from credlens.sources.table_folder import TableFolder
from tests.support import brute_force
from tests.support.brute_force import ReferenceModel
from tests.support.comparison import assert_same_rows, collect_rows


@pytest.fixture
def filled(spark, folders):
    return create_scratch_warehouse(spark, folders["awkward"], *BASE_SCHEMAS)


def test_rerun_builds_only_missing_tables(filled):
    assert build_derived_tables(filled, names=derived.COUNT_TABLES) == list(
        derived.COUNT_TABLES
    )
    assert build_derived_tables(filled) == list(DERIVED_TABLES[5:])
    assert build_derived_tables(filled) == []
    assert build_derived_tables(filled, refresh=True) == []
    assert build_derived_tables(filled, threshold=1) == []
    assert build_derived_tables(filled, threshold=1, refresh=True) == list(
        DERIVED_TABLES[-2:]
    )
    counts = Counter(
        row.password for row in filled["passwords"].collect() if row.password
    )
    expected = [(token, count) for token, count in counts.items() if count > 1]
    assert_same_rows(filled[derived.WEAK_PASSWORDS].drop("distinct_records"), expected)


@pytest.mark.parametrize("event", ["import", "deletion"])
def test_refreshed_tables_match_full_rebuild(spark, folders, filled, warehouse, event):
    source_tables = TableFolder(spark, folders["awkward"])
    build_derived_tables(filled, threshold=2)
    if event == "import":
        import_files(source_tables["device_files"], filled)
    else:
        delete_records(filled, source_tables["deletion_requests"])
    assert build_derived_tables(filled) == []
    assert derived.is_current(filled.snapshot(), derived.FACTS, 2) == (
        event == "deletion"
    )

    stale_tables = list(DERIVED_TABLES) if event == "import" else []
    assert build_derived_tables(filled, threshold=2, refresh=True) == stale_tables
    assert len(filled.snapshot().loads(derived.CLEAN_PASSWORDS)) == (
        2 if event == "import" else 1
    )

    transaction = warehouse.begin()
    transaction.append({name: filled[name] for name in DATA_TABLES})
    transaction.commit()
    build_derived_tables(warehouse, threshold=2)
    for name in DERIVED_TABLES:
        assert_same_rows(filled[name], warehouse[name])


@pytest.mark.parametrize("tokens", [["t1", "t9", "t9", "new", "", None], [None], []])
def test_incremental_weak_password_update_matches_full_recompute_on_large_table(
    spark, monkeypatch, tokens
):
    # Treat only the single-column token DataFrames as small enough to broadcast.
    monkeypatch.setattr(
        "credlens.execution.joins.fits_broadcast", lambda df: len(df.columns) == 1
    )
    existing_df, new_df = (
        create_literal_df(
            spark,
            [(n, n % 3, t) for n, t in enumerate(batch)],
            BASE_SCHEMAS["passwords"],
        )
        for batch in ([f"t{n % 10}" for n in range(35)], tokens)
    )
    combined_df = existing_df.union(new_df)
    updated_df = update_weak_passwords(
        weak_passwords(existing_df, 3), combined_df, new_df, 3
    )
    assert_same_rows(updated_df, weak_passwords(combined_df, 3))


@pytest.mark.parametrize("tables", ["realistic", "awkward", "empty"])
def test_refresh_reports_added_and_changed_facts(spark, folders, tables):
    before = ReferenceModel.of_folder(folders[tables]).measures()
    after = (
        ReferenceModel.of_folder(folders[tables])
        .add(brute_force.pending(folders[tables]))
        .measures()
    )
    expected = [
        (key, "changed" if key in before else "added", *values)
        for key, values in after.items()
        if before.get(key) != values
    ]
    if tables == "awkward":
        assert any(
            before.get(key, ())[:5] == tuple(values[:5]) for key, _, *values in expected
        )
    assert_same_rows(refresh_derived_tables(spark, folders[tables]), expected)


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_all_exported_tables_round_trip(filled, tmp_path, file_format):
    exports = export_bi_tables(filled, tmp_path / "exports", file_format)
    assert build_derived_tables(filled) == list(DERIVED_TABLES)
    stored_tables = {
        name: filled[name] for name in (derived.FACTS, derived.WEAK_PASSWORDS)
    }
    expected = stored_tables | view_tables(filled)
    exported_names = [
        path.name for path in (tmp_path / "exports").glob("export-000001/*/")
    ]
    assert sorted(exported_names) == sorted(expected)
    for name, expected_df in expected.items():
        assert exports[name].dtypes == expected_df.dtypes
        assert_same_rows(exports[name], expected_df)


def test_csv_export_preserves_edge_case_strings(spark, tmp_path):
    chars = ['"', "\\", ",", "\n", "\r", " ", "\t", "#", "\x00", "é", "\ufeff", "a"]
    values = [None, "", "NA", "null", "\\N", "left", "x" * 100_000]
    values += [
        "".join(parts) for size in (1, 2, 3) for parts in product(chars, repeat=size)
    ]
    rows = [(value, index, value) for index, value in enumerate(values)]
    exports = ExportFolder(spark, tmp_path)
    exports.replace(
        {"cells": create_literal_df(spark, rows, "left string, id long, right string")}
    )
    assert_same_rows(exports["cells"], rows)

    csv_reader_rows = []
    for path in tmp_path.glob("export-000001/cells/*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            csv_reader_rows += [
                (row["left"], row["right"]) for row in csv.DictReader(file)
            ]
    assert_same_rows(csv_reader_rows, [(value or "", value or "") for value in values])


def test_export_replaces_previous_version_atomically(spark, tmp_path):
    exports = ExportFolder(spark, tmp_path)
    exports.replace({"rows": spark.range(1)})
    with pytest.raises(Exception, match="disk full"):
        exports.replace(
            {"rows": spark.range(1).selectExpr("int(raise_error('disk full')) id")}
        )
    assert collect_rows(exports["rows"]) == [(0,)]
    exports.replace({"rows": spark.range(5, 6)}, "parquet")
    assert collect_rows(exports["rows"]) == [(5,)]
