"""Security-level analytics across all funds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from fundtrail.analytics.history import change_log
from fundtrail.functions.amounts import round_to_cents, stable_sum
from fundtrail.functions.positions import is_cash
from fundtrail.operators.cleaning import MISSING_NAME
from fundtrail.operators.diffing import diff_consecutive
from fundtrail.operators.graphs import connected_components
from fundtrail.operators.joins import skew_aware_join
from fundtrail.operators.position_lists import DEFAULT_MOVERS
from fundtrail.operators.ranking import top_n_per_group
from fundtrail.operators.snapshots import latest_snapshots
from fundtrail.schemas import PAIR_KEY
from fundtrail.storage.workspace import Workspace, materialize


def ticker_changes(holdings: DataFrame) -> DataFrame:
    """Detect ticker changes by matching removed and added positions one-to-one on name."""
    return (
        diff_consecutive(holdings)
        .filter((col("status") != "changed") & (col("name") != MISSING_NAME))
        .groupBy(*PAIR_KEY, "name")
        .agg(
            expr("count(start_shares) = 1 AND count(end_shares) = 1 AS is_one_to_one"),
            expr("max(if(status = 'removed', ticker, NULL)) AS old_ticker"),
            expr("max(if(status = 'added', ticker, NULL)) AS new_ticker"),
            F.max("start_shares").alias("old_shares"),
            F.max("end_shares").alias("new_shares"),
        )
        .filter("is_one_to_one")
        .select(
            *PAIR_KEY, "old_ticker", "new_ticker", "name", "old_shares", "new_shares"
        )
    )


def ticker_lineage(holdings: DataFrame) -> DataFrame:
    """Group tickers connected by ticker changes and identify the most recently used one."""
    edges = ticker_changes(holdings).selectExpr("old_ticker AS a", "new_ticker AS b")
    last_seen = holdings.groupBy("ticker").agg(F.max("as_of_date").alias("last_date"))
    with Workspace(holdings.sparkSession) as workspace:
        components = connected_components(edges, workspace).selectExpr(
            "node AS ticker", "component AS lineage", "n_nodes AS n_tickers"
        )
        tickers = materialize(components.join(last_seen, "ticker"))
    current_tickers = tickers.groupBy("lineage").agg(
        expr("min_by(ticker, struct(-unix_date(last_date), ticker)) AS current_ticker")
    )
    return skew_aware_join(tickers, current_tickers, ["lineage"]).select(
        "ticker", "lineage", "n_tickers", "current_ticker"
    )


def market_top_movers(holdings: DataFrame, n: int = DEFAULT_MOVERS) -> DataFrame:
    """Return each date's top ``n`` non-cash tickers by absolute net change in traded position value."""
    net_changes = (
        change_log(holdings)
        .filter(~is_cash())
        .groupBy("end_date", "ticker")
        .agg(
            round_to_cents(stable_sum("market_value_delta")).alias("net_value_delta"),
            expr("count_if(shares_delta > 0) AS n_buyers"),
            expr("count_if(shares_delta < 0) AS n_sellers"),
        )
        .filter("net_value_delta != 0")
    )
    top_movers = top_n_per_group(
        net_changes,
        ["end_date"],
        [F.abs("net_value_delta").desc(), "ticker"],
        n,
        "mover_rank",
    )
    return top_movers.select(
        "end_date", "mover_rank", "ticker", "net_value_delta", "n_buyers", "n_sellers"
    )


def ticker_ownership(holdings: DataFrame) -> DataFrame:
    """Compute each ticker's fund count, total value and largest holder in the latest snapshots."""
    return (
        latest_snapshots(holdings)
        .groupBy("ticker")
        .agg(
            count("*").alias("n_funds"),
            expr("count_if(shares < 0) AS n_short"),
            round_to_cents(stable_sum("market_value")).alias("total_market_value"),
            expr("min_by(fund, struct(-market_value, fund)) AS top_fund"),
            F.max("market_value").alias("top_market_value"),
        )
    )


def security_master(holdings: DataFrame) -> DataFrame:
    """Build one record per ticker, using the most common name on the latest date that has one."""
    ticker_stats = holdings.groupBy("ticker").agg(
        count_distinct("fund").alias("n_funds"),
        F.min("as_of_date").alias("first_date"),
        F.max("as_of_date").alias("last_date"),
    )
    names = (
        holdings.filter(col("name") != MISSING_NAME)
        .groupBy("ticker", "name", "as_of_date")
        .agg(count("*").alias("votes"))
        .groupBy("ticker")
        .agg(
            expr("min_by(name, struct(-unix_date(as_of_date), -votes, name)) AS name"),
            count_distinct("name").alias("n_names"),
        )
    )
    return ticker_stats.join(names, "ticker", "left").selectExpr(
        "ticker",
        "name",
        "zeroifnull(n_names) AS n_names",
        "n_funds",
        "first_date",
        "last_date",
    )
