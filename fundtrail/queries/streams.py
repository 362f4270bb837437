"""Streaming queries that run until all available input in the data directory is processed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fundtrail.queries.sandbox import (
    copy_holdings_to_temp_store,
    new_temp_path,
    create_temp_store,
)
from fundtrail.sources.tables import read_table, stream_table
from fundtrail.streaming import feed, ingest, monitors
from fundtrail.streaming.batches import StreamHome


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archive files into a new store by arrival; return holdings with ``file_path``."""
    store = create_temp_store(spark)
    files = stream_table(spark, data_dir, "archive_files")
    ingest.ingest_files(files, store, _new_stream_context(spark)).awaitTermination()
    return store.holdings("file_path")


def stream_live_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest capture runs into a new store; return holdings with ``capture_id``."""
    store = create_temp_store(spark)
    runs = stream_table(spark, data_dir, "capture_runs")
    read_captures = partial(read_table, spark, data_dir, "captures")
    ingest.ingest_runs(
        runs, read_captures, store, _new_stream_context(spark)
    ).awaitTermination()
    return store.holdings("capture_id")


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest tracked funds' feed lines into a new store; return holdings with ``delivery_id``."""
    store = create_temp_store(spark)
    lines = stream_table(spark, data_dir, "feed_lines")
    tracked_funds = read_table(spark, data_dir, "holdings")
    feed.ingest_feed(
        lines, tracked_funds, store, _new_stream_context(spark)
    ).awaitTermination()
    return store.holdings("delivery_id")


def stream_replace_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream validated loads into a copy of the holdings and return the updated copy."""
    store = copy_holdings_to_temp_store(spark, data_dir)
    loads = stream_table(spark, data_dir, "snapshot_loads")
    ingest.replace_snapshots(
        loads, store, _new_stream_context(spark)
    ).awaitTermination()
    return store.holdings()


def stream_snapshot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current total assets and position count of each loaded snapshot."""
    context = _new_stream_context(spark)
    loads = stream_table(spark, data_dir, "snapshot_loads")
    monitors.track_snapshot_totals(loads, context).awaitTermination()
    return monitors.snapshot_totals_table(context).read()


def stream_latest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's latest buys, exits and resized positions, derived from the loads."""
    context = _new_stream_context(spark)
    loads = stream_table(spark, data_dir, "snapshot_loads")
    monitors.track_latest_changes(loads, context).awaitTermination()
    return monitors.latest_changes_table(context).read()


def stream_load_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of total and late-arriving loads."""
    context = _new_stream_context(spark)
    loads = stream_table(spark, data_dir, "snapshot_loads")
    monitors.track_load_arrivals(loads, context).awaitTermination()
    return monitors.load_arrivals_table(context).read()


def stream_page_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outages detected for the funds' pages."""
    context = _new_stream_context(spark)
    runs = stream_table(spark, data_dir, "capture_runs")
    read_captures = partial(read_table, spark, data_dir, "captures")
    monitors.track_outages(runs, read_captures, context).awaitTermination()
    return monitors.outages(context).read()


def _new_stream_context(spark: SparkSession) -> StreamHome:
    return StreamHome(spark, new_temp_path(spark))
