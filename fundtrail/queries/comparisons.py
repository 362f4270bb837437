"""Snapshot comparison queries, covering user requests and each fund's default comparison."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundtrail.analytics import requests
from fundtrail.operators import diffing, position_lists, snapshots
from fundtrail.plans import reports
from fundtrail.queries.sandbox import new_temp_path
from fundtrail.schemas import PAIR_KEY, SNAPSHOT_KEY
from fundtrail.sources.tables import read_table, read_tables


def scan_snapshot(
    spark: SparkSession, data_dir: str, as_of_date: date = date(2024, 5, 31)
) -> DataFrame:
    """Return all funds' positions dated exactly ``as_of_date``."""
    return snapshots.scan_snapshot(read_table(spark, data_dir, "holdings"), as_of_date)


def snapshot_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's snapshot dates with their default baseline dates."""
    return snapshots.snapshot_dates(read_table(spark, data_dir, "holdings"))


def comparison_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end dates for each fund's default report."""
    return snapshots.comparison_pairs(read_table(spark, data_dir, "holdings"))


def flag_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each stored position is classified as cash."""
    flagged = diffing.flag_cash(read_table(spark, data_dir, "holdings"))
    return flagged.select(*SNAPSHOT_KEY, "ticker", "is_cash")


def flag_tickers(
    spark: SparkSession, data_dir: str, tickers: Sequence[str] = ("zweep",)
) -> DataFrame:
    """Flag whether each stored position is in ``tickers``, which defaults to the sweep fund."""
    flagged = diffing.flag_tickers(read_table(spark, data_dir, "holdings"), tickers)
    return flagged.select(*SNAPSHOT_KEY, "ticker", "is_listed")


def snapshot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return AUM and position count for each fund and date referenced by a request."""
    holdings, pairs = _read_holdings_and_pairs(spark, data_dir)
    return snapshots.snapshot_totals(holdings, snapshots.get_pair_snapshots(pairs))


def align_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the start and end snapshots of each requested pair by ticker."""
    return diffing.align_snapshots(*_read_holdings_and_pairs(spark, data_dir))


def classify_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each position in each requested pair as added, removed or held on both dates."""
    classified = diffing.classify_positions(align_snapshots(spark, data_dir))
    return classified.select(*PAIR_KEY, "ticker", "status")


def diff_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the position-level diff for each requested pair of dates."""
    return diffing.diff_snapshots(*_read_holdings_and_pairs(spark, data_dir))


def label_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each position's change in shares and market value as up, down or flat."""
    labelled = diffing.label_directions(
        diff_snapshots(spark, data_dir), "shares", "market_value"
    )
    return labelled.select(
        *PAIR_KEY, "ticker", "shares_direction", "market_value_direction"
    )


def hide_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's diff, filtering out cash and the listed ticker where it hides them."""
    return requests.visible_diff(*_read_holdings_and_requests(spark, data_dir))


def all_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's positions, ranked by market value change descending."""
    return requests.position_list(
        *_read_holdings_and_requests(spark, data_dir), position_lists.ALL
    )


def added_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's newly opened positions, largest first."""
    return requests.position_list(
        *_read_holdings_and_requests(spark, data_dir), position_lists.ADDED
    )


def removed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's sold positions, largest exit first."""
    return requests.position_list(
        *_read_holdings_and_requests(spark, data_dir), position_lists.REMOVED
    )


def changed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's resized positions, ranked by market value change descending."""
    return requests.position_list(
        *_read_holdings_and_requests(spark, data_dir), position_lists.CHANGED
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top movers for each request."""
    return requests.top_movers(*_read_holdings_and_requests(spark, data_dir))


def totals_excluding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's AUM and position counts after applying its exclusions."""
    return requests.totals_excluding(*_read_holdings_and_requests(spark, data_dir))


def entry_exit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new and sold positions for each request."""
    return requests.entry_exit_counts(*_read_holdings_and_requests(spark, data_dir))


def comparison_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline metrics for each request."""
    return requests.comparison_summary(*_read_holdings_and_requests(spark, data_dir))


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each request's position list as report text."""
    return position_lists.format_report(all_positions(spark, data_dir))


def format_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each request's headline metrics and mover labels as report text."""
    return requests.format_headlines(*_read_holdings_and_requests(spark, data_dir))


def latest_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each fund's default report, including lists and movers, and return the headline."""
    return reports.publish_comparison_report(
        spark, f"{data_dir}/holdings.parquet", new_temp_path(spark)
    )


def _read_holdings_and_requests(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "holdings", "compare_requests")


def _read_holdings_and_pairs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    holdings, compare_requests = _read_holdings_and_requests(spark, data_dir)
    return holdings, compare_requests.select(*PAIR_KEY)
