"""Queries that run the ingestion jobs without modifying the input holdings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundtrail.analytics import quality
from fundtrail.operators import loads
from fundtrail.plans import ingest, reports
from fundtrail.plans.reconciliation import reconcile_routes
from fundtrail.queries.sandbox import (
    copy_holdings_to_temp_store,
    new_temp_path,
    create_temp_store,
)
from fundtrail.sources.tables import read_table, read_tables


def live_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each capture run's page, linked CSV or feed and return the updated holdings."""
    store = copy_holdings_to_temp_store(spark, data_dir)
    runs, captures = read_tables(spark, data_dir, "capture_runs", "captures")
    ingest.ingest_captures(runs, captures, store, new_temp_path(spark))
    return store.holdings()


def live_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source and load outcome of each capture run."""
    runs, captures = read_tables(spark, data_dir, "capture_runs", "captures")
    return ingest.ingest_captures(runs, captures, None, new_temp_path(spark)).report


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the entire archive recursively and return the updated holdings."""
    store = copy_holdings_to_temp_store(spark, data_dir)
    files = read_table(spark, data_dir, "archive_files")
    ingest.backfill(spark, files, store, new_temp_path(spark), recursive=True)
    return store.holdings()


def archive_backfill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load outcome of each archive file."""
    files = read_table(spark, data_dir, "archive_files")
    return ingest.backfill(
        spark, files, None, new_temp_path(spark), recursive=True
    ).report


def archive_backfill_override(
    spark: SparkSession, data_dir: str, as_of_date: str = "2024-06-28"
) -> DataFrame:
    """Backfill each fund's top-level files into a new store, with ``as_of_date`` as their date."""
    store = create_temp_store(spark)
    files = read_table(spark, data_dir, "archive_files")
    ingest.backfill(spark, files, store, new_temp_path(spark), date_override=as_of_date)
    return store.holdings("file_path")


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest feed deliveries for funds already in the store and return the updated holdings."""
    store = copy_holdings_to_temp_store(spark, data_dir)
    feed_lines, tracked_funds = read_tables(spark, data_dir, "feed_lines", "holdings")
    ingest.ingest_feed(feed_lines, tracked_funds, store, new_temp_path(spark))
    return store.holdings()


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load outcome for each feed delivery and tracked fund."""
    feed_lines, tracked_funds = read_tables(spark, data_dir, "feed_lines", "holdings")
    return ingest.ingest_feed(
        feed_lines, tracked_funds, None, new_temp_path(spark)
    ).report


def conform_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the raw tables into one validated snapshot per fund and date."""
    raw_tables, raw_rows = read_tables(spark, data_dir, "raw_tables", "raw_rows")
    return ingest.conform_snapshots(raw_tables, raw_rows, new_temp_path(spark))


def replace_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the validated loads and return the updated holdings."""
    store = copy_holdings_to_temp_store(spark, data_dir)
    ingest.replace_snapshots(read_table(spark, data_dir, "snapshot_loads"), store)
    return store.holdings()


def load_and_refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the validated loads and return the refreshed daily comparisons."""
    store = copy_holdings_to_temp_store(spark, data_dir)
    changes_table = reports.daily_changes_table(spark, new_temp_path(spark))
    reports.load_and_refresh_changes(
        read_table(spark, data_dir, "snapshot_loads"), store, changes_table
    )
    return changes_table.read()


def latest_load_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's current load and, for each older load, the one that superseded it."""
    return loads.build_load_history(read_table(spark, data_dir, "snapshot_loads"))


def restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that the validated loads would make to existing snapshots."""
    return quality.restatement_audit(
        *read_tables(spark, data_dir, "holdings", "snapshot_loads")
    )


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions that differ between the archive, feed, live captures and validated loads."""
    table_names = (
        "archive_files",
        "capture_runs",
        "captures",
        "feed_lines",
        "snapshot_loads",
    )
    return reconcile_routes(
        *read_tables(spark, data_dir, *table_names, "holdings"), new_temp_path(spark)
    )
