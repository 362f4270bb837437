"""Cross-fund queries: securities, fund relationships and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundtrail.analytics import estimates, relations, securities
from fundtrail.sources.tables import read_table


def ticker_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ticker changes by matching exits to new positions in the same security."""
    return securities.ticker_changes(read_table(spark, data_dir, "holdings"))


def ticker_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tickers that each security has traded under."""
    return securities.ticker_lineage(read_table(spark, data_dir, "holdings"))


def market_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 tickers by net traded value for each date."""
    return securities.market_top_movers(read_table(spark, data_dir, "holdings"))


def ticker_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current fund ownership of each ticker."""
    return securities.ticker_ownership(read_table(spark, data_dir, "holdings"))


def security_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per ticker with its canonical name."""
    return securities.security_master(read_table(spark, data_dir, "holdings"))


def fund_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of funds that share at least half of their tickers."""
    return relations.fund_overlap(read_table(spark, data_dir, "holdings"))


def fund_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group funds into connected components based on portfolio overlap."""
    return relations.fund_families(read_table(spark, data_dir, "holdings"))


def fund_nesting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funds that each fund holds, directly or transitively."""
    return relations.fund_nesting(read_table(spark, data_dir, "holdings"))


def lookthrough_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's look-through exposure to underlying securities."""
    return relations.lookthrough_exposure(read_table(spark, data_dir, "holdings"))


def approx_distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of tickers and fund positions, per month and overall."""
    return estimates.distinct_tickers(read_table(spark, data_dir, "holdings"))


def approx_position_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate position size quantiles for each date."""
    return estimates.position_quantiles(read_table(spark, data_dir, "holdings"))


def approx_most_traded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently traded tickers."""
    return estimates.most_traded(read_table(spark, data_dir, "holdings"))


def approx_similar_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which two funds held nearly identical portfolios."""
    return estimates.similar_snapshots(read_table(spark, data_dir, "holdings"))
