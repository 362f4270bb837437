"""Load fund holdings into a store of daily snapshots, and report on how they change."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fundtrail.operators.position_lists import DEFAULT_MOVERS
from fundtrail.operators.snapshots import snapshot_totals
from fundtrail.plans import ingest, reports
from fundtrail.queries.catalog import QUERIES
from fundtrail.schemas import SNAPSHOT_KEY
from fundtrail.session import build_session
from fundtrail.sources.captures import FUND_VARIABLE
from fundtrail.sources.feed_files import read_feed_file
from fundtrail.sources.file_tree import FileTree
from fundtrail.sources.tables import read_table, read_tables
from fundtrail.storage.outputs import publish
from fundtrail.storage.store import SnapshotStore, read_store
from fundtrail.streaming.batches import StreamHome
from fundtrail.streaming.ingest import watch_folder

# Exit codes: all went well; the job ran but some loads failed; the job could not run.
DONE, SOME_FAILED, REFUSED = 0, 1, 2

ARGUMENTS = {
    "path": {"help": "a file, or a folder with one subfolder per fund"},
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "one of the queries in the README",
    },
    "--data": {"help": "the folder with the input tables, each as NAME.parquet"},
    "--store": {"help": "the folder of the holdings store"},
    "--report": {"help": "where to publish each load's outcome"},
    "--output": {
        "help": "where to publish the whole result; its first rows are shown anyway"
    },
    "--dry-run": {
        "action": "store_true",
        "help": "report only, and leave the store as it is",
    },
    "--date": {
        "type": ingest.iso_date,
        "help": "force this as-of date, written YYYY-MM-DD",
    },
    "--fund": {"help": "the one fund that all files at the path belong to"},
    "--fund-variable": {
        "default": FUND_VARIABLE,
        "help": "the script variable naming the fund",
    },
    "--recursive": {
        "action": "store_true",
        "help": "also read folders inside a fund's folder",
    },
    "--csv": {"help": "a downloaded feed file of any size"},
    "--multiline": {
        "action": "store_true",
        "help": "its cells may hold line breaks; slower",
    },
    "--all-funds": {
        "action": "store_true",
        "help": "also load funds that are not stored yet",
    },
    "--changes": {"help": "a table of day-to-day comparisons to refresh afterwards"},
    "--home": {"help": "where the stream keeps its progress and its reports"},
    "--every": {"help": "keep running and look this often, such as '10 minutes'"},
    "--dates": {
        "nargs": 2,
        "type": ingest.iso_date,
        "help": "compare these, not the last two",
    },
    "--metric": {
        "choices": reports.METRICS,
        "default": "shares",
        "help": "what movers go by",
    },
    "--top": {
        "type": int,
        "default": DEFAULT_MOVERS,
        "help": "how many movers to keep",
    },
    "--cash": {
        "choices": reports.DISPLAY_MODES,
        "default": "show",
        "help": "how to treat cash",
    },
    "--ticker": {"help": "one more position to treat apart, such as a sweep fund"},
    "--ticker-mode": {
        "choices": reports.DISPLAY_MODES,
        "default": "hide",
        "help": "how to treat it",
    },
    "--text": {
        "action": "store_true",
        "help": "write the lists' numbers as report text",
    },
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = _build_parser().parse_args(arguments)
    try:
        spark = build_session(options.master)
        code = options.command(spark, options)
        only_read = options.command in (_snapshots, _report, _query) or vars(
            options
        ).get("dry_run")
        if not only_read:
            SnapshotStore(spark, options.store).update_index()
        return code
    except (FileExistsError, FileNotFoundError, ValueError) as refusal:
        print(refusal, file=sys.stderr)
    except AnalysisException as failure:
        if failure.getCondition() != "PATH_NOT_FOUND":
            raise
        print(failure.getMessage(), file=sys.stderr)
    return REFUSED


def _ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load the collection runs in the tables capture_runs and captures."""
    runs, responses = read_tables(spark, options.data, "capture_runs", "captures")
    store = _open_store_unless_dry_run(spark, options)
    return _report_load_result(
        ingest.ingest_captures(
            runs, responses, store, options.report, options.date, options.fund_variable
        )
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load historical CSV files and Excel workbooks from a file or a folder."""
    store = _open_store_unless_dry_run(spark, options)
    return _report_load_result(
        ingest.backfill(
            spark,
            options.path,
            store,
            options.report,
            options.recursive,
            options.date,
            options.fund,
        )
    )


def _feed(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load a multi-fund feed: the deliveries in the table feed_lines, or one CSV file."""
    tracked = None if options.all_funds else read_store(spark, options.store)
    if options.csv:
        lines = read_feed_file(spark, options.csv, multiline=options.multiline)
    else:
        lines = read_table(spark, options.data, "feed_lines")
    store = _open_store_unless_dry_run(spark, options)
    return _report_load_result(
        ingest.ingest_feed(lines, tracked, store, options.report)
    )


def _create(spark: SparkSession, options: argparse.Namespace) -> int:
    """Start a new store from an existing history in the table holdings."""
    SnapshotStore(spark, options.store).create(
        read_table(spark, options.data, "holdings")
    )
    return DONE


def _upsert(spark: SparkSession, options: argparse.Namespace) -> int:
    """Store the validated loads in the table snapshot_loads."""
    loads = read_table(spark, options.data, "snapshot_loads")
    store = SnapshotStore(spark, options.store)
    if options.changes:
        changes = reports.daily_changes_table(spark, options.changes)
        reports.load_and_refresh_changes(loads, store, changes)
    else:
        ingest.replace_snapshots(loads, store)
    return DONE


def _watch(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load the files that have arrived in a folder since the last run."""
    tree = FileTree(spark, options.path, options.fund)
    home = StreamHome(spark, options.home, options.every)
    watch_folder(tree, SnapshotStore(spark, options.store), home).awaitTermination()
    return DONE


def _snapshots(spark: SparkSession, options: argparse.Namespace) -> int:
    """List the stored snapshots with their assets and position counts."""
    return _output_result(
        snapshot_totals(read_store(spark, options.store)).orderBy(*SNAPSHOT_KEY),
        options.output,
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> int:
    """Compare two snapshots of every fund: headline figures, movers and position lists."""
    choices = reports.ReportOptions(
        dates=options.dates and tuple(options.dates),
        metric=options.metric,
        top_n=options.top,
        cash_mode=options.cash,
        listed_ticker=options.ticker,
        listed_mode=options.ticker_mode,
        as_text=options.text,
    )
    return _output_result(
        reports.publish_comparison_report(
            spark, options.store, options.output, choices
        ),
        None,
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a ready-made query on the tables in a data folder."""
    return _output_result(QUERIES[options.name](spark, options.data), options.output)


def _open_store_unless_dry_run(
    spark: SparkSession, options: argparse.Namespace
) -> SnapshotStore | None:
    return None if options.dry_run else SnapshotStore(spark, options.store)


def _report_load_result(result: ingest.IngestResult) -> int:
    print(", ".join(f"{count} {outcome}" for outcome, count in result.outcomes.items()))
    if not result.outcomes["failed"]:
        return DONE
    result.report.filter("outcome = 'failed'").drop("as_of_date", "n_rows").show(
        truncate=False
    )
    return SOME_FAILED


def _output_result(result: DataFrame, output: str | None) -> int:
    (publish(result, output) if output else result).show(truncate=60)
    return DONE


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fundtrail", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set one"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, required: str, optional: str = ""
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        own = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        own.set_defaults(command=run)
        for argument in required.split():
            own.add_argument(argument, **ARGUMENTS[argument]).required = True
        for argument in optional.split():
            own.add_argument(argument, **ARGUMENTS[argument])
        return own

    command(_create, "--data --store")
    command(_ingest, "--data --store --report", "--date --fund-variable --dry-run")
    command(_backfill, "path --store --report", "--recursive --date --fund --dry-run")
    feed = command(_feed, "--store --report", "--multiline --all-funds --dry-run")
    feed_source = feed.add_mutually_exclusive_group(required=True)
    for argument in ("--data", "--csv"):
        feed_source.add_argument(argument, **ARGUMENTS[argument])
    command(_upsert, "--data --store", "--changes")
    command(_watch, "path --store --home", "--fund --every")
    command(_snapshots, "--store", "--output")
    command(
        _report,
        "--store --output",
        "--dates --metric --top --cash --ticker --ticker-mode --text",
    )
    command(_query, "name --data", "--output")
    return parser
