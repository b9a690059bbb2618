"""The command line: one command per job, and one for the reports."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgermill import plans, streaming
from ledgermill.learning import anomalies, behaviour, volume
from ledgermill.periods import Period
from ledgermill.plans.csv_load import QUARANTINE_ROWS, REJECT_FILE
from ledgermill.plans.file_repairs import REPAIRS_SCHEMA
from ledgermill.plans.form101 import REPLACE, UPSERT, matches_any_period
from ledgermill.plans.marts import CHECKS
from ledgermill.reports import (
    accounts,
    balances,
    feeds,
    files,
    flows,
    form101,
    postings,
    profiles,
    runs,
    turnover,
)
from ledgermill.schemas import (
    ACCOUNT_FEED,
    ALL_TABLES,
    BALANCE_FEED,
    DETAIL_TABLES,
    ETL_LOG,
    F101_VIEW,
    POSTING_FEED,
    POSTINGS,
)
from ledgermill.session import get_session
from ledgermill.sources.books import Extract, open_data_source
from ledgermill.sources.warehouse import Warehouse
from ledgermill.streaming.tables import STREAM_TABLES

TABLES = {spec.name: spec for spec in (*ALL_TABLES, *STREAM_TABLES)}

# Every public function of these modules that starts from a session is a report.
REPORTS = {
    name: function
    for module in (
        *(
            accounts,
            balances,
            feeds,
            files,
            flows,
            form101,
            postings,
            profiles,
            runs,
            turnover,
        ),
        *(anomalies, behaviour, volume),
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and "spark" in inspect.signature(function).parameters
}

FEED_JOBS = {
    "upsert-balances": (plans.upsert_balances, BALANCE_FEED),
    "merge-accounts": (plans.merge_account_history, ACCOUNT_FEED),
    "append-postings": (plans.append_postings, POSTING_FEED),
    "reload-postings": (plans.reload_postings, POSTING_FEED),
    "late-postings": (plans.rerun_backdated_postings, POSTING_FEED),
    "replace-turnover": (plans.replace_turnover_period, POSTING_FEED),
}

STREAMS = {
    "turnover-mart": (streaming.stream_turnover_mart, POSTINGS),
    "account-balances": (streaming.stream_account_balances, POSTINGS),
    "posting-ingest": (streaming.stream_posting_ingest, POSTING_FEED),
    "balance-upserts": (streaming.stream_balance_upserts, BALANCE_FEED),
    "feed-lateness": (streaming.stream_feed_lateness, POSTING_FEED),
    "reversal-alerts": (streaming.stream_reversal_alerts, POSTING_FEED),
    "log-incidents": (streaming.stream_log_incidents, ETL_LOG),
}


def _call_job(job: Callable, *arguments: object, **options: object) -> object:
    """Call ``job`` with the options that were given, and explain it if they don't fit."""
    given = {name: value for name, value in options.items() if value is not None}
    try:
        inspect.signature(job).bind(*arguments, **given)
    except TypeError as mismatch:
        raise SystemExit(f"{job.__name__}: {mismatch}") from None
    return job(*arguments, **given)


def _init(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Create the tables, and optionally copy a folder of Parquet extracts into them."""
    plans.init_tables(warehouse, reset=args.reset)
    if args.adopt:
        plans.adopt_tables(warehouse, Extract(warehouse.spark, args.adopt))
    return plans.describe_tables(warehouse)


def _load_csv(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Load a folder of CSV files into the detail tables."""
    tables = [TABLES[name] for name in args.tables]
    return plans.load_csv_folder(
        warehouse, args.folder, tables, args.on_error
    ).summary()


def _release(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Load the quarantined rows for which a Parquet table holds good repairs."""
    return plans.release_quarantine(
        warehouse, warehouse.spark.read.schema(REPAIRS_SCHEMA).parquet(args.repairs)
    )


def _back_out(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Undo what the loaded files of a subfolder did."""
    plans.back_out_delivery(warehouse, args.delivery)


def _load_inferred(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Load any CSV files into tables called csv_<file name>, with types worked out from their values."""
    plans.load_inferred_tables(warehouse, args.folder)
    return plans.profile_inferred_tables(warehouse).orderBy("table_name", "column_name")


def _load_feeds(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load the Parquet feeds of accounts and balances, then the posting feed files of a folder."""
    spark = warehouse.spark
    keyed = ((ACCOUNT_FEED, args.accounts), (BALANCE_FEED, args.balances))
    deliveries = [spark.read.schema(feed.schema).parquet(path) for feed, path in keyed]
    streaming.load_feeds(
        warehouse,
        *deliveries,
        streaming.read_stream(spark, args.postings, POSTING_FEED),
    )


def _watch(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load CSV files as they arrive in a folder."""
    tables = [TABLES[name] for name in args.tables]
    streaming.stream_csv_folder(
        warehouse, args.folder, tables, args.every
    ).awaitTermination()


def _feed(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame | None:
    """Apply a Parquet delivery of text rows."""
    job, feed = FEED_JOBS[args.job]
    return _call_job(
        job,
        warehouse,
        warehouse.spark.read.schema(feed.schema).parquet(args.path),
        period=args.period,
    )


def _stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that appear in a folder."""
    job, source = STREAMS[args.job]
    options = {
        "every": args.every,
        "opening_date": args.opening_date,
        "f101_turnovers": args.f101_turnovers,
    }
    _call_job(
        job,
        warehouse,
        streaming.read_stream(warehouse.spark, args.folder, source),
        **options,
    ).awaitTermination()


def _marts(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Build the turnover and balance marts for a day or a period."""
    build = plans.resume_daily_marts if args.resume else plans.build_daily_marts
    build(warehouse, args.period, args.allow_empty, args.fail_on)
    return plans.mart_control_totals(warehouse, args.period).orderBy("on_date")


def _verify_marts(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """List the days on which the stored marts differ from what the detail tables give now."""
    return plans.verify_marts(warehouse, args.period).orderBy("on_date", "mart")


def _reprice(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Load corrected rate files and restate the turnovers that they affect."""
    return plans.reprice_after_rate_files(warehouse, args.folder)


def _f101(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Build Form 101 for some periods and refresh the readers' copy."""
    plans.build_f101(warehouse, args.periods, not args.keep_marts, args.allow_empty)
    return plans.refresh_report_view(warehouse)


def _restate(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Rebuild what is out of date in a period's marts and monthly reports, and publish them."""
    return plans.restate_f101(warehouse, args.period, args.allow_empty)


def _load_f101(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load Form 101 rows from CSV files."""
    plans.load_f101(warehouse, args.source, args.mode, args.any_name, args.allow_empty)


def _export_f101(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write a period's Form 101 as CSV to a new folder."""
    plans.export_f101_csv(warehouse, args.period, args.folder)


def _close_month(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Load a folder, build the marts and Form 101 for a month, and publish it."""
    plans.close_month(warehouse, args.folder, args.month.start, args.allow_empty)
    return warehouse.read(F101_VIEW).where(
        matches_any_period([Period.month(args.month.start)])
    )


def _compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge a table's small files."""
    plans.compact_table(warehouse, TABLES[args.table])


def _unused(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """List the folders that no table uses any more."""
    for folder in plans.unused_folders(
        warehouse, [*TABLES.values(), *plans.inferred_tables(warehouse).values()]
    ):
        print(folder)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a report or a model."""
    report = REPORTS[args.name]
    for option in ("period", "day"):
        if (
            option in inspect.signature(report).parameters
            and getattr(args, option) is None
        ):
            raise SystemExit(f"{args.name} needs --{option}")
    return _call_job(
        report, spark, args.books, period=args.period, day=args.day, feeds=args.feeds
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Query the tables with Spark SQL."""
    books = open_data_source(spark, args.books)
    inferred = (
        plans.inferred_tables(books).values() if isinstance(books, Warehouse) else ()
    )
    plans.register_views(
        books,
        [*TABLES.values(), *(spec for spec in inferred if spec.name.isidentifier())],
    )
    return spark.sql(args.query)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgermill",
        description="A period is a day, a month or a range: 2018-01-09, 2018-01, 2018-01..2018-03.",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, target: str = "warehouse") -> Callable:
        name = run.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.add_argument(
            target,
            help=(
                "path of the warehouse"
                if target == "warehouse"
                else "path to read from"
            ),
        )
        sub.add_argument(
            "--out",
            help="write the result as Parquet to this new folder instead of showing its start",
        )
        sub.set_defaults(run=run)
        return sub.add_argument

    detail_names = [spec.name for spec in DETAIL_TABLES]
    tables = {
        "nargs": "+",
        "choices": detail_names,
        "default": detail_names,
        "metavar": "TABLE",
    }
    allow_empty = {
        "action": "store_true",
        "help": "start from zero if there are no opening balances",
    }
    every = {
        "help": "keep running at this interval, such as '1 minute', instead of taking what is there"
    }

    add = command(_init)
    add("--adopt", metavar="EXTRACTS")
    add("--reset", action="store_true", help="empty all tables first")
    add = command(_load_csv)
    add("folder")
    add("--tables", **tables)
    add("--on-error", choices=[REJECT_FILE, QUARANTINE_ROWS], default=REJECT_FILE)
    command(_release)("repairs")
    command(_back_out)("delivery")
    command(_load_inferred)("folder")
    add = command(_load_feeds)
    add("accounts")
    add("balances")
    add("postings")
    add = command(_watch)
    add("folder")
    add("--tables", **tables)
    add("--every", **every)
    add = command(_feed)
    add("job", choices=FEED_JOBS)
    add("path")
    add("--period", type=Period.parse, help="for late-postings and replace-turnover")
    add = command(_stream)
    add("job", choices=STREAMS)
    add("folder")
    add("--every", **every)
    add("--opening-date", type=date.fromisoformat, help="for account-balances")
    add("--f101-turnovers", action="store_true", default=None, help="for turnover-mart")
    add = command(_marts)
    add("period", type=Period.parse)
    add(
        "--resume",
        action="store_true",
        help="start at the first day that is missing or out of date",
    )
    add("--fail-on", nargs="+", choices=CHECKS, default=())
    add("--allow-empty", **allow_empty)
    command(_verify_marts)("period", type=Period.parse)
    command(_reprice)("folder")
    add = command(_f101)
    add("periods", nargs="+", type=Period.parse)
    add(
        "--keep-marts",
        action="store_true",
        help="build only the days that the marts lack",
    )
    add("--allow-empty", **allow_empty)
    add = command(_restate)
    add("period", type=Period.parse)
    add("--allow-empty", **allow_empty)
    add = command(_load_f101)
    add("source")
    add("--mode", choices=[REPLACE, UPSERT], default=REPLACE)
    add(
        "--any-name",
        action="store_true",
        help="take all CSV files, whatever their names",
    )
    add(
        "--allow-empty",
        action="store_true",
        help="replace the table even if there are no good rows",
    )
    add = command(_export_f101)
    add("period", type=Period.parse)
    add("folder")
    add = command(_close_month)
    add("folder")
    add("month", type=Period.parse)
    add("--allow-empty", **allow_empty)
    command(_compact)("table", choices=TABLES, metavar="table")
    command(_unused)
    add = command(_report, "books")
    add(
        "name",
        choices=sorted(REPORTS),
        metavar="name",
        help="one of " + ", ".join(sorted(REPORTS)),
    )
    add("--period", type=Period.parse)
    add("--day", type=date.fromisoformat)
    add(
        "--feeds",
        help="for f101_restatement: the folder with the posting and balance feeds",
    )
    command(_sql, "books")("query")
    return parser


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    """A mistyped path must not quietly become a second warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.run is not _init and not warehouse.has(POSTINGS):
        raise SystemExit(
            f"there is no warehouse at {warehouse.root}; create one with the init command"
        )
    return warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show its result or write it to ``--out``."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or get_session()
    try:
        result = args.run(
            _open_warehouse(spark, args) if "warehouse" in args else spark, args
        )
        if result is not None and args.out:
            result.write.parquet(args.out)
        elif result is not None:
            result.show(100, truncate=False)
    except (plans.CheckFailed, AnalysisException) as error:
        raise SystemExit(f"ledgermill: {error}") from None
