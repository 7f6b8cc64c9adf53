"""Tests that streaming output is independent of batching, arrival order and restarts."""

import random
from datetime import UTC, date, timedelta
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from credlens.operators.facts import build_count_facts
from credlens.plans.importing import import_files
from credlens.plans.ledger import QUARANTINE
from credlens.schemas import DATA_TABLES, LEDGER
from credlens.sources import warehouse as warehouse_module
from credlens.sources.table_folder import TableFolder
from credlens.sources.warehouse import Transaction
from credlens.streaming import alerts, file_import, import_runs, running_counts
from credlens.streaming.runner import read_landing_stream
from tests.support import brute_force, samples
from tests.support.brute_force import ReferenceModel
from tests.support.comparison import (
    assert_warehouse_matches_model,
    assert_same_rows,
    collect_rows,
)
from tests.support.samples import NOON


class LandingFolder:
    """Test landing folder. `feed` writes batches and restarts a stream, running it to completion."""

    def __init__(self, folder, warehouse):
        self._folder = folder
        self._warehouse = warehouse
        self._numbers = count()

    def land(self, table, *batches):
        (self._folder / table).mkdir(exist_ok=True)
        for rows in batches:
            staging_path = self._folder / "draft.parquet"
            samples.write_table(staging_path, table, rows)
            staging_path.rename(self._folder / table / f"{next(self._numbers)}.parquet")
        return read_landing_stream(
            self._warehouse.spark, self._folder / table, table, files_per_batch=1
        )

    def feed(self, start, table, *batches):
        start(self.land(table, *batches), self._warehouse).awaitTermination()


@pytest.fixture
def landing(tmp_path, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_LOADS", 2)
    return LandingFolder(tmp_path, warehouse)


def split_randomly(rows, num_batches):
    rows = random.Random(3).sample(rows, len(rows))
    return [rows[offset::num_batches] for offset in range(num_batches)]


@pytest.mark.parametrize("broadcasts", [True, False])
def test_reverse_order_import_matches_in_order_import(
    folders, landing, warehouse, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("without_broadcasts")
    rows = brute_force.read_table(folders["awkward"], "device_files")
    start = file_import.start_file_import
    landing.feed(start, "device_files", rows[120:], rows[80:120])
    landing.feed(start, "device_files", rows[:80])

    files = brute_force.sort_by_file_number(
        brute_force.read_files(folders["awkward"]), start=414_700
    )
    expected = brute_force.compute_streamed_outcomes(files)
    assert_same_rows(file_import.get_streamed_file_outcomes(warehouse), expected)
    assert_warehouse_matches_model(warehouse, ReferenceModel().add(files))
    assert_same_rows(
        warehouse[LEDGER].select("filename", "success"), [r[:2] for r in expected]
    )
    assert warehouse[QUARANTINE].count() == len(files) - len(
        brute_force.parse_valid_files(files)
    )


def test_stream_skips_duplicate_filenames_and_preserves_batch_imported_records(
    spark, landing, warehouse
):
    def make_file(file_number, record_id, label, delay_days=0):
        content = samples.document(id=record_id, country=label, usernames=[label])
        return f"{file_number:07d}.json", NOON + timedelta(delay_days), content

    import_files(
        samples.make_df(spark, "device_files", [make_file(5, 1, "batch")]),
        warehouse,
        start=5,
    )
    landing.feed(
        partial(file_import.start_file_import, start=1),
        "device_files",
        [
            make_file(5, 2, "again"),
            make_file(4, 1, "lower"),
            make_file(6, 3, "late", 1),
            make_file(6, 3, "first"),
        ],
    )
    assert_same_rows(
        warehouse["records"].select("id", "country"), [(1, "batch"), (3, "first")]
    )
    usernames = sorted(row.username for row in warehouse["usernames"].collect())
    assert usernames == ["batch", "first", "lower"]


def test_late_lower_numbered_file_rewrites_one_records_file(
    landing, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_FILE_ROWS", 50)
    start = partial(file_import.start_file_import, start=0)
    files = [
        (f"{key:07d}.json", NOON, samples.document(id=key)) for key in range(1, 601)
    ]
    landing.feed(start, "device_files", files)
    files_before = set(warehouse["records"].inputFiles())

    late_file = ("0000000.json", NOON, samples.document(id=300, country="late"))
    landing.feed(start, "device_files", [late_file])

    records_df = warehouse["records"]
    assert (
        len(files_before) >= 12
        and len(files_before - set(records_df.inputFiles())) == 1
    )
    assert (records_df.count(), records_df.filter("id = 300").first().country) == (
        600,
        "late",
    )


def test_facts_are_independent_of_child_row_arrival_order(
    spark, folders, landing, warehouse
):
    folder = folders["awkward"]
    batches = {
        name: split_randomly(brute_force.read_table(folder, name), 2)
        for name in DATA_TABLES
    }
    batches = {
        name: [[], *b] if name == "records" else [b[0], [], b[1]]
        for name, b in batches.items()
    }
    for step in range(3):
        streams = {
            name: landing.land(name, batches[name][step]) for name in DATA_TABLES
        }
        running_counts.start_record_aggregates(streams, warehouse).awaitTermination()
        expected_count = sum(map(len, batches["records"][: step + 1]))
        assert running_counts.LIVE_FACTS.read(warehouse).count() == expected_count
    expected_df = build_count_facts(TableFolder(spark, folder))
    assert_same_rows(running_counts.LIVE_FACTS.read(warehouse), expected_df)


@pytest.mark.parametrize("moment", ["before", "after"])
def test_usage_is_counted_exactly_once_on_crash_before_or_after_commit(
    folders, landing, warehouse, monkeypatch, moment
):
    first, second, *rest = split_randomly(
        brute_force.read_table(folders["awkward"], "services"), 4
    )
    start = running_counts.start_service_domain_usage
    original_commit = Transaction.commit

    def failing_commit(txn):
        is_second_batch = 1 in txn.marks.values()
        if moment == "after" or not is_second_batch:
            original_commit(txn)
        if is_second_batch:
            raise ConnectionError("the job was killed")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="killed"
    ):
        patch.setattr(Transaction, "commit", failing_commit)
        landing.feed(start, "services", first, second)
    landing.feed(start, "services", *rest)

    usage = ReferenceModel.of_folder(folders["awkward"]).service_usage()
    expected = [(name, *counts) for name, counts in usage.items()]
    assert_same_rows(running_counts.LIVE_SERVICE_USAGE.read(warehouse), expected)


def test_late_record_updates_monthly_count_after_future_dated_record(
    landing, warehouse
):
    def make_record(event_date, country="US"):
        return 1, None, event_date, country, None

    start = running_counts.start_monthly_country_counts
    landing.feed(
        start,
        "records",
        [make_record(date(2020, 1, 31)), make_record(date(2036, 2, 7), " ")],
    )
    landing.feed(
        start, "records", [make_record(None)], [make_record(date(2020, 1, 1), " US ")]
    )
    assert_same_rows(
        running_counts.LIVE_MONTHLY_COUNTS.read(warehouse),
        [("US", date(2020, 1, 1), 2), ("UNKNOWN", date(2036, 2, 1), 1)],
    )


def test_weak_password_alert_is_emitted_once_in_triggering_batch(landing, warehouse):
    # The password tokens are synthetic.
    start = partial(alerts.start_weak_password_alerts, threshold=2)
    feed = partial(landing.feed, start, "passwords")
    feed(
        [
            (4, 40, "a"),
            (3, None, "a"),
            (2, 20, "a"),
            (1, 10, "a"),
            (5, 50, " "),
            (6, 50, " "),
        ]
    )
    assert collect_rows(warehouse[alerts.WEAK_PASSWORD_ALERTS]) == [("a", 3, None)]
    feed([(7, 70, "a"), (8, 80, "b"), *((key, 90, "") for key in range(9, 15))])
    feed([(18, 1, " "), (15, 2, " "), (16, 3, "b"), (17, 4, "b"), (19, 5, "B")])
    assert_same_rows(
        warehouse[alerts.WEAK_PASSWORD_ALERTS],
        [("a", 3, None), (" ", 15, 2), ("b", 17, 4)],
    )


def test_watchlist_alerts_are_deduplicated_by_entry_and_record(
    folders, landing, warehouse
):
    folder = folders["awkward"]
    warehouse.attach({"watchlist": f"{folder}/watchlist.parquet"})
    first, second, third = split_randomly(
        brute_force.read_table(folder, "device_files"), 3
    )
    landing.feed(alerts.start_watchlist_alerts, "device_files", first, second)
    landing.feed(alerts.start_watchlist_alerts, "device_files", third + first)
    expected = brute_force.watchlist_alerts(folder)
    assert expected
    assert_same_rows(warehouse[alerts.WATCHLIST_ALERTS], expected)


def test_late_ledger_entry_merges_two_import_runs(landing, warehouse):
    def after_noon(minutes, microseconds=0):
        return NOON + timedelta(minutes=minutes, microseconds=microseconds)

    def collect_runs():
        rows = sorted(import_runs.import_runs(warehouse).collect())
        return [
            (row[0].astimezone(UTC), row[1].astimezone(UTC), *row[2:]) for row in rows
        ]

    feed = partial(landing.feed, import_runs.start_import_run_monitor, LEDGER)
    feed(
        [
            ("a", after_noon(7), True, None),
            ("b", after_noon(67), True, None),
            ("c", after_noon(97, 1), False, "bad"),
        ]
    )
    assert len(collect_runs()) == 3
    feed(
        [
            ("d", after_noon(37), False, "bad"),
            ("e", None, False, "bad"),
            ("f", after_noon(67), True, None),
        ]
    )
    assert collect_runs() == [
        (after_noon(7), after_noon(67), 4, 1, 25.0),
        (after_noon(97, 1), after_noon(97, 1), 1, 1, 100.0),
    ]


def test_stream_fails_when_checkpoint_is_missing_for_committed_batches(
    landing, warehouse
):
    txn = warehouse.begin()
    txn.marks[f"last_batch:{running_counts.LIVE_MONTHLY_COUNTS.name}"] = 4
    txn.commit()
    with pytest.raises(RuntimeError, match="is missing"):
        landing.feed(running_counts.start_monthly_country_counts, "records")


def test_long_running_stream_uses_rocksdb_state_store_and_preserves_session_conf(
    spark, landing, warehouse
):
    original_conf = spark.conf.getAll
    records_stream = landing.land("records")
    query = running_counts.start_monthly_country_counts(
        records_stream, warehouse, every="1 second"
    )
    try:
        assert spark.conf.getAll == original_conf
        landing.land("records", [(1, None, date(2020, 1, 5), "US", None)])
        query.processAllAvailable()
        assert query.isActive
        (state_operator,) = query.lastProgress.stateOperators
        assert any(
            metric.startswith("rocksdb") for metric in state_operator.customMetrics
        )
    finally:
        query.stop()
    counts_df = running_counts.LIVE_MONTHLY_COUNTS.read(warehouse)
    assert collect_rows(counts_df) == [("US", date(2020, 1, 1), 1)]
