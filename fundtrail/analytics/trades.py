"""Infer each fund's trades and cost basis from its snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    product,
    try_divide,
    when,
    zeroifnull,
)

from fundtrail.analytics.quality import classify_split
from fundtrail.functions.amounts import stable_sum
from fundtrail.functions.positions import is_cash
from fundtrail.operators.diffing import align_consecutive, position_history
from fundtrail.operators.joins import get_max_group_size
from fundtrail.operators.ranking import with_group_median
from fundtrail.operators.snapshots import position_window
from fundtrail.schemas import PAIR_KEY, SNAPSHOT_KEY

# Minimum number of continuing positions needed to infer a fund flow.
MIN_FLOW_POSITIONS = 3
# Smaller relative deviations from the expected shares are treated as rounding, not trades.
MIN_TRADE_SIZE = 0.01


def flow_adjusted_trades(holdings: DataFrame) -> DataFrame:
    """Return the buys and sells that remain after adjusting for fund inflows and outflows.

    Flows scale all positions equally, so ``flow_ratio`` is the median ratio of end to start shares
    among positions that are long on both dates. ``active_shares`` is the end shares minus the start
    shares times that ratio. Cash is excluded, and stock splits are reported as trades.
    """
    aligned = align_consecutive(holdings).filter(~is_cash())
    ratios = aligned.selectExpr(
        *PAIR_KEY,
        "ticker",
        "zeroifnull(start_shares) AS before",
        "zeroifnull(end_shares) AS after",
        "if(before > 0 AND after > 0, after / before, NULL) AS ratio",
    )
    return (
        with_group_median(
            ratios,
            PAIR_KEY,
            "ratio",
            at_most=2 * get_max_group_size(holdings, SNAPSHOT_KEY),
        )
        .selectExpr(
            *PAIR_KEY,
            "ticker",
            f"if(n_values >= {MIN_FLOW_POSITIONS}, median, 1) AS flow_ratio",
            "before * flow_ratio AS expected_shares",
            "after - expected_shares AS active_shares",
            "if(active_shares > 0, 'buy', 'sell') AS side",
        )
        .filter(F.abs("active_shares") > MIN_TRADE_SIZE * F.abs("expected_shares"))
    )


def position_cost_basis(holdings: DataFrame) -> DataFrame:
    """Compute the FIFO cost basis and gains for every ticker each fund has ever held long.

    An increase in shares buys a lot at that date's price, a decrease sells the oldest lots first,
    and a suspected split is not a trade. The unsold shares are therefore the most recently bought,
    so a running sum in split-adjusted units identifies them without maintaining a queue of lots.
    """
    window = position_window()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    units_bought_later = F.sum("lot").over(unbounded_window) - F.sum("lot").over(window)
    units_held = F.sum(when(col("is_latest"), col("shares") / col("unit"))).over(
        unbounded_window
    )
    unsold_fraction = try_divide(zeroifnull(units_held) - units_bought_later, "lot")
    return (
        _position_trades(holdings)
        .withColumn("unit", product("split_ratio").over(window))
        .withColumn("lot", col("shares_bought") / col("unit"))
        .withColumn("unsold", least(greatest(unsold_fraction, lit(0)), lit(1)))
        .groupBy("fund", "ticker")
        .agg(
            expr("sum(if(is_latest, shares, 0)) AS shares"),
            expr("sum(if(is_latest, market_value, 0)) AS market_value"),
            stable_sum("bought").alias("bought"),
            stable_sum("sold").alias("sold"),
            stable_sum(col("bought") * col("unsold")).alias("cost_basis"),
        )
        .selectExpr(
            "*",
            "sold + cost_basis - bought AS realized_gain",
            "market_value - cost_basis AS unrealized_gain",
        )
    )


def _position_trades(holdings: DataFrame) -> DataFrame:
    """Infer each position's trade since the prior snapshot, plus its sale if absent from the next."""
    share_ratio = try_divide("held", "held_before")
    value_ratio = try_divide("market_value", "prior_market_value")
    is_split = (col("held") > 0) & classify_split(share_ratio, value_ratio).isNotNull()
    return (
        position_history(holdings)
        .selectExpr(
            "*",
            "if(shares > 0 AND market_value > 0, shares, 0) AS held",
            "if(prior_shares > 0 AND prior_market_value > 0, prior_shares, 0) AS held_before",
            "if(held > 0, market_value, 0) AS value",
            "coalesce(try_divide(value, held), try_divide(prior_market_value, held_before), 0)"
            " AS price",
        )
        .filter("held > 0 OR held_before > 0")
        .withColumn("split_ratio", when(is_split, share_ratio).otherwise(1.0))
        .withColumn("change", when(is_split, 0.0).otherwise(expr("held - held_before")))
        .selectExpr(
            *SNAPSHOT_KEY,
            "ticker",
            "next_date IS NULL AS is_latest",
            "held AS shares",
            "value AS market_value",
            "split_ratio",
            "greatest(change, 0) AS shares_bought",
            "greatest(change, 0) * price AS bought",
            "greatest(-change, 0) * price + if(is_sold, value, 0) AS sold",
        )
    )
