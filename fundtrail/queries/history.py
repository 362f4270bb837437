"""Analytical queries over the full holdings history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundtrail.analytics import history, portfolios, quality, trades
from fundtrail.plans import reports
from fundtrail.queries.sandbox import new_temp_path
from fundtrail.sources.tables import read_table


def daily_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every position opened, closed or resized between consecutive snapshots."""
    return reports.publish_change_log(
        read_table(spark, data_dir, "holdings"), new_temp_path(spark)
    )


def position_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position's versions with their validity dates (SCD Type 2)."""
    return reports.publish_position_versions(
        read_table(spark, data_dir, "holdings"), new_temp_path(spark)
    )


def holding_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous holding periods for each fund and ticker."""
    return history.holding_spells(read_table(spark, data_dir, "holdings"))


def aum_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's AUM and position count over time."""
    return history.aum_history(read_table(spark, data_dir, "holdings"))


def month_end_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's changes between consecutive month-ends."""
    return history.month_end_comparison(read_table(spark, data_dir, "holdings"))


def lookback_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's changes over the last week, month and quarter."""
    return history.lookback_comparison(read_table(spark, data_dir, "holdings"))


def aum_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each AUM change to new positions, exits, resizing and price moves."""
    return history.aum_change_attribution(read_table(spark, data_dir, "holdings"))


def monthly_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's monthly purchases, sales and turnover."""
    return history.monthly_turnover(read_table(spark, data_dir, "holdings"))


def cash_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cash exposure of each snapshot."""
    return portfolios.cash_exposure(read_table(spark, data_dir, "holdings"))


def portfolio_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each snapshot's concentration in its largest positions."""
    return portfolios.portfolio_concentration(read_table(spark, data_dir, "holdings"))


def snapshot_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag snapshots that appear stale, truncated or incorrectly weighted."""
    return quality.snapshot_health(read_table(spark, data_dir, "holdings"))


def missing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges that need a backfill for each fund."""
    return quality.missing_snapshots(read_table(spark, data_dir, "holdings"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions whose price is an outlier relative to other funds' prices."""
    return quality.price_outliers(read_table(spark, data_dir, "holdings"))


def split_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find share count changes that suggest a stock split or reverse split."""
    return quality.split_suspects(read_table(spark, data_dir, "holdings"))


def flow_adjusted_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discretionary buys and sells, net of trades caused by fund inflows and outflows."""
    return trades.flow_adjusted_trades(read_table(spark, data_dir, "holdings"))


def position_cost_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost basis and the realised and unrealised gain of each fund's positions."""
    return trades.position_cost_basis(read_table(spark, data_dir, "holdings"))
