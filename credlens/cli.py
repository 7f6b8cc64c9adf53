"""Command-line interface: ``python -m credlens <command>``."""

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from credlens import settings
from credlens.operators.file_selection import file_number_gaps, plan_pending_files
from credlens.operators.quality import check_integrity
from credlens.plans import (
    dashboards,
    deletion,
    derived,
    end_to_end,
    importing,
    ledger,
    reports,
    risk_scoring,
    views,
)
from credlens.plans.setup import init_warehouse
from credlens.queries.catalog import named_queries
from credlens.schemas import DATA_TABLES, LEDGER, SCHEMAS
from credlens.session import build_session
from credlens.sources.deliveries import Source, all_files, file_names
from credlens.sources.exports import FORMATS
from credlens.sources.warehouse import ConflictError, MissingTableError, Warehouse
from credlens.streaming import alerts, file_import, import_runs, running_counts
from credlens.streaming.runner import read_landing_stream

_MAX_DISPLAY_ROWS = 100

# Source table and start function for each single-source streaming job.
_STREAMING_JOBS = {
    "import": ("device_files", file_import.start_file_import),
    "service-usage": ("services", running_counts.start_service_domain_usage),
    "monthly-counts": ("records", running_counts.start_monthly_country_counts),
    "weak-alerts": ("passwords", alerts.start_weak_password_alerts),
    "watchlist-alerts": ("device_files", alerts.start_watchlist_alerts),
    "import-runs": (LEDGER, import_runs.start_import_run_monitor),
}


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


_KEY_VALUE_ARG_OPTIONS = {
    "type": _parse_key_value,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
_DATE_ARG_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

_ARGUMENTS = {
    "warehouse": {"help": "root folder of the warehouse"},
    "source": {"help": "folder of numbered JSON files"},
    "table": {"choices": sorted(SCHEMAS)},
    "path": {"help": "Parquet file or folder"},
    "target": {"help": "folder that holds the exports"},
    "statement": {"help": "SQL over the warehouse's tables and the usage views"},
    "database": {
        "help": "existing database of a lasting catalog, such as a Hive metastore"
    },
    "stream": {"choices": ["facts", *_STREAMING_JOBS]},
    "landing": {
        "help": "folder in which Parquet files arrive, in one sub-folder per table"
    },
    "name": {
        "choices": named_queries(),
        "metavar": "name",
        "help": "see the command 'queries'",
    },
    "folder": {"help": "folder of <table>.parquet"},
    "--packed": {
        "action": "store_true",
        "help": "the source is Parquet with one row per file",
    },
    "--start": {
        "type": int,
        "default": settings.FIRST_FILE_NUMBER,
        "help": "first file number",
    },
    "--threshold": {
        "type": int,
        "default": settings.WEAK_THRESHOLD,
        "help": "a token with more rows than this is weak",
    },
    "--country": {
        "default": settings.FOCUS_COUNTRY,
        "help": "exact code of the focus country",
    },
    "--first-day": _DATE_ARG_OPTIONS | {"default": settings.STUDY_PERIOD.start},
    "--last-day": _DATE_ARG_OPTIONS | {"default": settings.STUDY_PERIOD.end},
    "--refresh": {
        "action": "store_true",
        "help": "also bring existing tables up to date",
    },
    "--format": {"choices": FORMATS, "default": "csv"},
    "--param": _KEY_VALUE_ARG_OPTIONS | {"help": "value of a :NAME marker"},
    "--every": {"help": "interval between batches; without it, stop when caught up"},
    "--files-per-batch": {
        "type": int,
        "help": "work off a backlog this many files at a time",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
}


def _show_or_write(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _show_sections(sections: Mapping[str, DataFrame]) -> None:
    for name, df in sections.items():
        print(name)
        _show_or_write(df)


def _read(spark: SparkSession, table: str, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def _source(spark: SparkSession, args: Namespace) -> Source:
    return _read(spark, "device_files", args.source) if args.packed else args.source


def _period_from_args(args: Namespace) -> settings.Period:
    return settings.Period(args.first_day, args.last_day)


def _cmd_init(warehouse: Warehouse, args: Namespace) -> None:
    """Create the missing base tables and show the size of all seven."""
    report = init_warehouse(warehouse)
    print(f"{report.existing_tables} of {report.expected_tables} tables exist")
    print(f"created: {', '.join(report.created) or 'none'}")
    _show_or_write(report.status)


def _cmd_attach(warehouse: Warehouse, args: Namespace) -> None:
    """Adopt existing Parquet data as a table, without copying it."""
    warehouse.attach({args.table: args.path})


def _cmd_import(warehouse: Warehouse, args: Namespace) -> int:
    """Import the files that the ledger does not know yet; the exit status is 1 if it finds none."""
    report = importing.import_files(
        _source(warehouse.spark, args), warehouse, args.start
    )
    for metric, value in asdict(report).items():
        print(f"{metric}: {value}")
    return int(report.files_seen == 0)


def _cmd_retry(warehouse: Warehouse, args: Namespace) -> None:
    """Try the failed files again."""
    results_df = importing.retry_failed_files(_source(warehouse.spark, args), warehouse)
    _show_or_write(results_df.groupBy("success").count())


def _cmd_validate(warehouse: Warehouse, args: Namespace) -> None:
    """Check every file and quarantine the bad ones, without importing anything."""
    validation_df = ledger.validate_files(_source(warehouse.spark, args), warehouse)
    _show_or_write(validation_df.groupBy("reason").count())


def _cmd_pending(warehouse: Warehouse, args: Namespace) -> None:
    """Show what the next import would do with the files, and the gaps in their numbers."""
    files_df = file_names(warehouse.spark, _source(warehouse.spark, args))
    _show_or_write(
        plan_pending_files(files_df, warehouse[LEDGER], args.start)
        .groupBy("status")
        .count()
    )
    _show_or_write(file_number_gaps(files_df, args.start).orderBy("gap_start"))


def _cmd_derive(warehouse: Warehouse, args: Namespace) -> None:
    """Build the derived tables that are missing."""
    written_tables = derived.build_derived_tables(
        warehouse, args.threshold, args.refresh
    )
    print(f"written: {', '.join(written_tables) or 'none'}")


def _cmd_report(warehouse: Warehouse, args: Namespace) -> None:
    """Store and show the global exposure report."""
    _show_sections(
        reports.exposure_report(warehouse, _period_from_args(args), args.threshold)
    )


def _cmd_case_study(warehouse: Warehouse, args: Namespace) -> None:
    """Store and show the case study of one country."""
    period = _period_from_args(args)
    _show_sections(
        reports.country_case_study(warehouse, args.country, period, args.threshold)
    )


def _cmd_risk(warehouse: Warehouse, args: Namespace) -> None:
    """Fit the weak-password risk model; show its coefficients and each record's probability."""
    scores_df = risk_scoring.score_weak_password_risk(
        warehouse, _period_from_args(args), args.threshold
    )
    _show_or_write(
        warehouse[risk_scoring.COEFFICIENTS].orderBy("term", ascending=False)
    )
    _show_or_write(scores_df, args.output)


def _cmd_run(warehouse: Warehouse, args: Namespace) -> None:
    """Do everything from raw files to both reports."""
    source = _source(warehouse.spark, args)
    for sections in end_to_end.run_pipeline(
        source,
        warehouse,
        args.start,
        args.threshold,
        args.country,
        _period_from_args(args),
    ):
        _show_sections(sections)


def _cmd_export(warehouse: Warehouse, args: Namespace) -> None:
    """Export the final tables for dashboard tools and print the export's folder."""
    exports = dashboards.export_bi_tables(
        warehouse, args.target, args.format, args.threshold
    )
    print(exports.finished()[-1])


def _cmd_delete(warehouse: Warehouse, args: Namespace) -> None:
    """Delete the records named in a table of record_id, with their child rows."""
    requests_df = _read(warehouse.spark, "deletion_requests", args.path)
    _show_or_write(deletion.delete_records(warehouse, requests_df))


def _cmd_check(warehouse: Warehouse, args: Namespace) -> int:
    """List violations of keys and parent links; the exit status is 1 if there are any."""
    violations = (
        check_integrity(warehouse.snapshot()).filter("violations > 0").collect()
    )
    for table, rule, count in sorted(violations):
        print(f"{table}: {count} x {rule}")
    return int(bool(violations))


def _cmd_sql(warehouse: Warehouse, args: Namespace) -> None:
    """Answer SQL over the tables and the usage views."""
    _show_or_write(
        views.run_sql(warehouse, args.statement, dict(args.param)), args.output
    )


def _cmd_share(warehouse: Warehouse, args: Namespace) -> None:
    """Keep the usage views in a database of the catalog, where other sessions can read them."""
    print(*views.share_usage_views(warehouse, args.database), sep="\n")


def _cmd_stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job over the files that arrive in a landing folder."""

    def read_stream(table: str) -> DataFrame:
        folder = f"{args.landing}/{table}"
        return read_landing_stream(warehouse.spark, folder, table, args.files_per_batch)

    if args.stream == "facts":
        streams = {table: read_stream(table) for table in DATA_TABLES}
        query = running_counts.start_record_aggregates(
            streams, warehouse, every=args.every
        )
    else:
        table, start_job = _STREAMING_JOBS[args.stream]
        query = start_job(read_stream(table), warehouse, every=args.every)
    query.awaitTermination()


def _cmd_unused(warehouse: Warehouse, args: Namespace) -> None:
    """List the folders that no table reads any more."""
    for folder in warehouse.unused_folders():
        print(folder)


_CASE_STUDY_ARGS = "--threshold --first-day --last-day"

_WAREHOUSE_COMMANDS: dict[
    str, tuple[Callable[[Warehouse, Namespace], int | None], str]
] = {
    "init": (_cmd_init, "warehouse"),
    "attach": (_cmd_attach, "warehouse table path"),
    "import": (_cmd_import, "source warehouse --packed --start"),
    "retry": (_cmd_retry, "source warehouse --packed"),
    "validate": (_cmd_validate, "source warehouse --packed"),
    "pending": (_cmd_pending, "source warehouse --packed --start"),
    "derive": (_cmd_derive, "warehouse --threshold --refresh"),
    "report": (_cmd_report, f"warehouse {_CASE_STUDY_ARGS}"),
    "case-study": (_cmd_case_study, f"warehouse --country {_CASE_STUDY_ARGS}"),
    "risk": (_cmd_risk, f"warehouse {_CASE_STUDY_ARGS} --output"),
    "run": (
        _cmd_run,
        f"source warehouse --packed --start --country {_CASE_STUDY_ARGS}",
    ),
    "export": (_cmd_export, "warehouse target --format --threshold"),
    "delete": (_cmd_delete, "warehouse path"),
    "check": (_cmd_check, "warehouse"),
    "sql": (_cmd_sql, "warehouse statement --param --output"),
    "share": (_cmd_share, "warehouse database"),
    "stream": (_cmd_stream, "stream landing warehouse --every --files-per-batch"),
    "unused": (_cmd_unused, "warehouse"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="credlens", description="Credential-exposure analytics."
    )
    parser.add_argument("--conf", **_KEY_VALUE_ARG_OPTIONS, help="a Spark setting")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, summary: str, arguments: str) -> None:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    for name, (handler, arguments) in _WAREHOUSE_COMMANDS.items():
        add_command(name, handler.__doc__, arguments)
    add_command(
        "pack",
        "Write a folder of files as new Parquet with one row per file.",
        "source path",
    )
    add_command(
        "query",
        "Run a ready-made query over a folder of tables.",
        "name folder --output",
    )
    add_command("queries", "List the ready-made queries.", "")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in named_queries().items():
            print(f"{name:30} {query.__doc__}")
        return 0

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("credlens").setLevel(logging.INFO)
    spark = build_session(dict(args.conf))
    if args.command == "query":
        _show_or_write(named_queries()[args.name](spark, args.folder), args.output)
        return 0
    if args.command == "pack":
        all_files(spark, args.source).write.parquet(args.path)
        return 0
    handler, _ = _WAREHOUSE_COMMANDS[args.command]
    try:
        return handler(Warehouse(spark, args.warehouse), args) or 0
    except (ConflictError, FileNotFoundError, MissingTableError) as error:
        print(f"credlens: {type(error).__name__}: {error}", file=sys.stderr)
        return 2
