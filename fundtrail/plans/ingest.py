"""Ingestion jobs that load snapshots into the store.

All jobs follow the same steps: read each source once, validate each load as a unit, overwrite the
snapshot for each fund and date with its highest-ranked valid load, and publish a report with one
row per load. A failed load does not block other loads or modify the store. Jobs are idempotent.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fundtrail.operators.cleaning import DEFAULT_SENTINELS, SentinelValues
from fundtrail.operators.loads import (
    StagedLoads,
    build_load_report,
    get_latest_loads,
    rank_loads,
)
from fundtrail.sources import archive, captures, feeds
from fundtrail.sources.documents import stage_document_loads
from fundtrail.sources.file_tree import FileTree
from fundtrail.sources.raw_tables import stage_raw_table_loads
from fundtrail.storage.outputs import publish
from fundtrail.storage.store import SnapshotStore
from fundtrail.storage.workspace import Workspace


@dataclass(frozen=True)
class IngestResult:
    """The published report of an ingest job."""

    report: DataFrame

    @cached_property
    def outcomes(self) -> dict[str, int]:
        """Load counts by outcome: ``loaded``, ``superseded`` and ``failed``."""
        counts = dict(self.report.groupBy("outcome").count().collect())
        return {
            outcome: counts.get(outcome, 0)
            for outcome in ("loaded", "superseded", "failed")
        }


def ingest_captures(
    runs: DataFrame,
    responses: DataFrame,
    store: SnapshotStore | None,
    report_location: str,
    date_override: date | str | None = None,
    fund_variable: str = captures.FUND_VARIABLE,
    words: SentinelValues = DEFAULT_SENTINELS,
) -> IngestResult:
    """Ingest the linked CSV, feed records or HTML table of each daily capture run.

    Keeps the valid load with the highest ``capture_id`` per fund and date. Performs a dry run if
    ``store`` is None.
    """
    documents = captures.read_run_documents(
        runs, responses, iso_date(date_override), fund_variable
    )
    with Workspace(runs.sparkSession) as workspace:
        staged_loads = stage_document_loads(
            documents, captures.RUN_LOAD_SPEC, words, workspace
        )
        return _store_and_publish_report(
            staged_loads, store, report_location, workspace
        )


def backfill(
    spark: SparkSession,
    source: str | DataFrame,
    store: SnapshotStore | None,
    report_location: str,
    recursive: bool = False,
    date_override: date | str | None = None,
    fund: str | None = None,
    words: SentinelValues = DEFAULT_SENTINELS,
) -> IngestResult:
    """Load historical CSV files and workbooks from a file, a directory or a DataFrame of files.

    Keeps the last valid file in path order per fund and date. ``date_override`` assigns the same
    date to all files, so only each fund's last valid file is kept. Every loadable file gets a row
    in the report, even if it is hidden, empty, unreadable or has no fund. Performs a dry run if
    ``store`` is None.
    """
    parsed_override = iso_date(date_override)
    with Workspace(spark) as workspace:
        if isinstance(source, DataFrame):
            files = listing = archive.filter_loadable_files(source, recursive)
        else:
            file_tree = FileTree(spark, source, fund)
            listing = file_tree.listing(recursive, workspace)
            files = file_tree.read(listing)
        if listing.isEmpty():
            raise FileNotFoundError("The archive has no CSV file or workbook to load.")
        staged_loads = stage_document_loads(
            archive.read_file_documents(files, parsed_override),
            archive.PATH_LOAD_SPEC,
            words,
            workspace,
        )
        return _store_and_publish_report(
            staged_loads, store, report_location, workspace
        )


def ingest_feed(
    feed_lines: DataFrame,
    tracked_funds: DataFrame | None,
    store: SnapshotStore | None,
    report_location: str,
    words: SentinelValues = DEFAULT_SENTINELS,
) -> IngestResult:
    """Ingest feed deliveries as snapshots for ``tracked_funds``, or for all funds if it is None.

    Keeps the valid load with the highest ``delivery_id`` per fund and date. Performs a dry run if
    ``store`` is None.
    """
    with Workspace(feed_lines.sparkSession) as workspace:
        staged_loads = feeds.stage_feed_loads(
            feed_lines, tracked_funds, words, workspace
        )
        return _store_and_publish_report(
            staged_loads, store, report_location, workspace
        )


def conform_snapshots(
    raw_tables: DataFrame,
    raw_rows: DataFrame,
    output_path: str,
    words: SentinelValues = DEFAULT_SENTINELS,
) -> DataFrame:
    """Conform raw tables with arbitrary schemas into validated snapshots.

    Keeps the valid load with the highest ``source_id`` per fund and date. Publishes ``snapshots``
    and a ``report`` with the failure reason for each rejected source. Returns the snapshots.
    """
    with Workspace(raw_tables.sparkSession) as workspace:
        staged_loads = stage_raw_table_loads(raw_tables, raw_rows, words, workspace)
        ranked_loads = workspace.stage(
            rank_loads(staged_loads.loads, staged_loads.kind)
        )
        publish(
            build_load_report(ranked_loads, staged_loads.kind), f"{output_path}/report"
        )
        return publish(
            staged_loads.positions(ranked_loads.filter("outcome = 'loaded'")),
            f"{output_path}/snapshots",
        )


def replace_snapshots(snapshot_loads: DataFrame, store: SnapshotStore) -> None:
    """Upsert already validated loads, keeping the highest ``load_id`` per fund and date."""
    if snapshot_loads.isEmpty():
        raise ValueError("There are no positions to store.")
    store.replace(get_latest_loads(snapshot_loads), keys=snapshot_loads)


def quarantine_feed_lines(
    feed_lines: DataFrame, location: str, words: SentinelValues = DEFAULT_SENTINELS
) -> DataFrame:
    """Publish the feed lines discarded during cleaning, to prevent silent data loss."""
    with Workspace(feed_lines.sparkSession) as workspace:
        return publish(
            feeds.get_discarded_feed_lines(feed_lines, words, workspace), location
        )


def upsert_winning_loads(
    staged_loads: StagedLoads,
    store: SnapshotStore,
    workspace: Workspace,
    stored_rows: DataFrame | None = None,
) -> DataFrame:
    """Upsert the highest-ranked valid load per fund and date, and return a report on all loads.

    If ``stored_rows`` is given, a load must also outrank the load that produced the stored snapshot.
    """
    ranked_loads = workspace.stage(
        rank_loads(staged_loads.loads, staged_loads.kind, stored_rows)
    )
    winning_loads = ranked_loads.filter("outcome = 'loaded'")
    store.replace(staged_loads.positions(winning_loads), keys=winning_loads)
    return build_load_report(ranked_loads, staged_loads.kind)


def iso_date(value: date | str | None) -> date | None:
    """Parse a string as a valid ``YYYY-MM-DD`` date. Dates and None are returned unchanged."""
    if not isinstance(value, str):
        return value
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        raise ValueError(f"{value!r} is not a date of the form YYYY-MM-DD.")
    return date.fromisoformat(value)


def _store_and_publish_report(
    staged_loads: StagedLoads,
    store: SnapshotStore | None,
    report_location: str,
    workspace: Workspace,
) -> IngestResult:
    if store is None:
        report = build_load_report(
            rank_loads(staged_loads.loads, staged_loads.kind), staged_loads.kind
        )
    else:
        report = upsert_winning_loads(staged_loads, store, workspace)
    return IngestResult(publish(report, report_location))
