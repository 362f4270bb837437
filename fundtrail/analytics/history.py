"""Time-series analytics over each fund's full portfolio history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    explode,
    lag,
    lit,
    max_by,
    trunc,
    unix_date,
)

from fundtrail.functions.amounts import round_to_cents, stable_sum
from fundtrail.functions.positions import direction, is_traded
from fundtrail.operators.diffing import (
    diff_consecutive,
    diff_snapshots,
    aggregate_pair_metrics,
    position_history,
)
from fundtrail.operators.snapshots import fund_window, position_window, snapshot_totals
from fundtrail.schemas import PAIR_KEY, SNAPSHOT_KEY

LOOKBACK_DAYS = (7, 30, 90)


def change_log(holdings: DataFrame) -> DataFrame:
    """Return every position opened, closed or resized between a fund's consecutive snapshots."""
    return (
        diff_consecutive(holdings)
        .filter(is_traded())
        .select(
            *PAIR_KEY, "ticker", "name", "status", "shares_delta", "market_value_delta"
        )
    )


def aum_history(holdings: DataFrame) -> DataFrame:
    """Compute each snapshot's AUM, holdings count, deltas, 30-day average AUM and drawdown."""
    window = fund_window()
    day_window = Window.partitionBy("fund").orderBy(unix_date("as_of_date"))
    last_30_days = day_window.rangeBetween(-29, 0)
    aum = col("total_aum")
    count = col("holdings_count")
    aum_delta = round_to_cents(aum - lag(aum).over(window))
    return (
        snapshot_totals(holdings)
        .withColumn("total_aum", round_to_cents(aum))
        .withColumns(
            {
                "aum_delta": aum_delta,
                "holdings_delta": count - lag(count).over(window),
                "aum_direction": direction(aum_delta),
                "avg_aum_30d": avg(aum).over(last_30_days),
                "below_peak": round_to_cents(F.max(aum).over(window) - aum),
            }
        )
    )


def month_end_comparison(holdings: DataFrame) -> DataFrame:
    """Compare each fund's last snapshot of each month with its last snapshot before that month."""
    pairs = (
        holdings.groupBy("fund", trunc("as_of_date", "month").alias("month_start"))
        .agg(F.max("as_of_date").alias("as_of_date"))
        .withColumn("start_date", lag("as_of_date").over(fund_window()))
        .filter("start_date IS NOT NULL")
        .selectExpr("fund", "month_start", "start_date", "as_of_date AS end_date")
    )
    return aggregate_pair_metrics(
        diff_snapshots(holdings, pairs), pairs.columns
    ).select(
        *pairs.columns, "n_added", "n_removed", "n_resized", "n_unchanged", "aum_delta"
    )


def lookback_comparison(
    holdings: DataFrame, days: Sequence[int] = LOOKBACK_DAYS
) -> DataFrame:
    """Compare each fund's latest snapshot with the last one at least N days older, N in ``days``.

    The start date and metrics are null if the fund's history is too short.
    """
    eligible_date_sql = (
        "if(datediff(end_date, as_of_date) >= lookback_days, as_of_date, NULL)"
    )
    pairs = (
        holdings.select(*SNAPSHOT_KEY)
        .distinct()
        .withColumn("end_date", F.max("as_of_date").over(Window.partitionBy("fund")))
        .withColumn("lookback_days", explode(lit(list(days))))
        .groupBy("fund", "lookback_days")
        .agg(
            F.expr(f"max({eligible_date_sql}) AS start_date"),
            F.max("end_date").alias("end_date"),
        )
    )
    metrics = ("n_added", "n_removed", "n_resized", "aum_delta")
    return aggregate_pair_metrics(
        diff_snapshots(holdings, pairs), pairs.columns
    ).selectExpr(
        *pairs.columns,
        *(f"if(start_date IS NULL, NULL, {name}) AS {name}" for name in metrics),
    )


def aum_change_attribution(holdings: DataFrame) -> DataFrame:
    """Attribute each change in AUM to new positions, exits, resizing and price moves."""
    components = {
        "added_value": "if(status = 'added', market_value_delta, NULL)",
        "removed_value": "if(status = 'removed', market_value_delta, NULL)",
        "resize_effect": "if(status = 'changed', trade, NULL)",
        "held_delta": "if(status = 'changed', market_value_delta, NULL)",
    }
    return (
        _with_trade_value(holdings, without_price="market_value_delta")
        .groupBy(*PAIR_KEY)
        .agg(
            *(stable_sum(F.expr(expr)).alias(name) for name, expr in components.items())
        )
        .withColumn("price_effect", F.expr("held_delta - resize_effect"))
        .drop("held_delta")
    )


def monthly_turnover(holdings: DataFrame) -> DataFrame:
    """Compute each fund's monthly purchases, sales and turnover (the lesser over average AUM)."""
    monthly_trades = (
        _with_trade_value(holdings, without_price="-start_market_value")
        .groupBy("fund", trunc("end_date", "month").alias("month_start"))
        .agg(
            stable_sum(F.expr("if(trade > 0, trade, NULL)")).alias("bought"),
            stable_sum(F.expr("if(trade < 0, -trade, NULL)")).alias("sold"),
        )
    )
    monthly_aum = (
        snapshot_totals(holdings)
        .groupBy("fund", trunc("as_of_date", "month").alias("month_start"))
        .agg((stable_sum("total_aum") / F.count("*")).alias("avg_aum"))
    )
    return (
        monthly_aum.join(monthly_trades, ["fund", "month_start"], "left")
        .fillna(0, ["bought", "sold"])
        .selectExpr(
            "fund",
            "month_start",
            "bought",
            "sold",
            "avg_aum",
            "if(avg_aum > 0, least(bought, sold) / avg_aum, NULL) AS turnover",
        )
    )


def holding_spells(holdings: DataFrame) -> DataFrame:
    """Return each continuous holding period per fund and ticker, including re-entries."""
    return _runs(holdings, constant=()).selectExpr(
        "fund",
        "ticker",
        "run_no AS spell_no",
        "first_date",
        "last_date",
        "exit_date",
        "n_snapshots",
    )


def position_versions(holdings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each position's name and shares. ``valid_to`` is exclusive."""
    return _runs(holdings, constant=("name", "shares")).selectExpr(
        "fund",
        "ticker",
        "first_date AS valid_from",
        "exit_date AS valid_to",
        "name",
        "shares",
    )


def _with_trade_value(holdings: DataFrame, without_price: str) -> DataFrame:
    """Diff snapshots and add ``trade``: share delta times end price, else ``without_price``."""
    priced_trade_sql = "shares_delta * (end_market_value / end_shares)"
    trade_value = F.expr(f"if(end_shares != 0, {priced_trade_sql}, {without_price})")
    return diff_consecutive(holdings).withColumn("trade", trade_value)


def _runs(holdings: DataFrame, constant: Sequence[str]) -> DataFrame:
    """Group a position's consecutive snapshots into maximal runs with equal ``constant`` values."""
    new_run_condition = " OR ".join(
        ["prior_shares IS NULL", *(f"prior_{name} != {name}" for name in constant)]
    )
    return (
        position_history(holdings)
        .withColumn(
            "run_no", count_if(F.expr(new_run_condition)).over(position_window())
        )
        .groupBy("fund", "ticker", "run_no", *constant)
        .agg(
            F.min("as_of_date").alias("first_date"),
            F.max("as_of_date").alias("last_date"),
            max_by("next_date", "as_of_date").alias("exit_date"),
            F.count("*").alias("n_snapshots"),
        )
    )
