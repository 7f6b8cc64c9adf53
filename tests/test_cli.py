"""End-to-end tests that run the CLI commands in typical workflow order."""

import pytest

from credlens.cli import main
from credlens.queries.catalog import named_queries
from tests.support import samples


@pytest.fixture
def run(spark, capsys):
    original_conf = spark.conf.getAll

    def run_command(*args, status=0):
        assert main(list(map(str, args))) == status
        return capsys.readouterr().out

    yield run_command
    for key in spark.conf.getAll.keys() - original_conf.keys():
        spark.conf.unset(key)


def test_workflow_from_init_to_export(run, folders, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    tables_dir = folders["awkward"]
    input_dir = samples.write_files(tmp_path / "delivery", samples.SMALL_DELIVERY)

    run("report", warehouse_dir, status=2)
    assert "7 of 7 tables exist" in run("init", warehouse_dir)
    for name in ("countries", "ecosystem_domains"):
        run("attach", warehouse_dir, name, f"{tables_dir}/{name}.parquet")
    assert "records_inserted: 5" in run(
        "import", input_dir, warehouse_dir, "--start", 1
    )
    assert "record_aggregates" in run("derive", warehouse_dir, "--threshold", 2)
    assert "Usaria" in run(
        "run", input_dir, warehouse_dir, "--start", 1, "--threshold", 2
    )
    assert "h1" in run("report", warehouse_dir, "--threshold", 2)
    assert "2021-01-01" in run(
        "case-study", warehouse_dir, "--country", "ZZ", "--first-day", "2021-01-01"
    )
    statement = "SELECT * FROM vw_password_frequency WHERE password = :token"
    assert "h4" in run("sql", warehouse_dir, statement, "--param", "token=h4")
    assert "intercept" in run("risk", warehouse_dir, "--threshold", 2)
    samples.write_files(
        input_dir, {"0000006.json": samples.document(id=6), "0000099.json": b""}
    )
    assert "past_gap" in run("pending", input_dir, warehouse_dir, "--start", 1)
    assert "json" in run("validate", input_dir, warehouse_dir)
    run("pack", input_dir, tmp_path / "packed")
    assert "true" in run("retry", tmp_path / "packed", warehouse_dir, "--packed")
    assert "absent is missing" in run(
        "import", tmp_path / "absent", warehouse_dir, status=1
    )
    assert (
        run("export", warehouse_dir, tmp_path / "exports")
        .strip()
        .endswith("export-000001")
    )
    assert "rows_deleted" in run(
        "delete", warehouse_dir, f"{tables_dir}/deletion_requests.parquet"
    )
    assert run("check", warehouse_dir) == ""
    assert "tables/records/load=" in run("unused", warehouse_dir)

    run("attach", warehouse_dir, "services", f"{tables_dir}/services.parquet")
    assert "x orphan" in run("check", warehouse_dir, status=1)


def test_stream_processes_available_files_and_terminates(run, tmp_path):
    (tmp_path / "landing" / "device_files").mkdir(parents=True)
    files = [("0414700.json", samples.NOON, samples.document(id=4711))]
    samples.write_table(
        tmp_path / "landing/device_files/first.parquet", "device_files", files
    )
    run(
        "stream",
        "import",
        tmp_path / "landing",
        tmp_path / "warehouse",
        "--files-per-batch",
        1,
    )
    assert "4711" in run("sql", tmp_path / "warehouse", "SELECT id FROM records")


def test_queries_are_listed_and_run_by_name(run, spark, folders, tmp_path):
    assert len(run("queries").splitlines()) == len(named_queries())
    run("query", "top_service_domains", folders["tiny"], "--output", tmp_path / "top")
    assert spark.read.parquet(str(tmp_path / "top")).count() == 30
