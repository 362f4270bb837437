"""Portfolio composition metrics for each snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, expr, min_by

from fundtrail.functions.amounts import round_to_cents, stable_sum
from fundtrail.operators.diffing import flag_cash
from fundtrail.operators.ranking import top_n_per_group
from fundtrail.schemas import SNAPSHOT_KEY


def cash_exposure(holdings: DataFrame) -> DataFrame:
    """Compute the count and value of cash and non-cash positions in each snapshot."""
    return (
        flag_cash(holdings)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            expr("count_if(is_cash) AS n_cash"),
            round_to_cents(stable_sum(expr("if(is_cash, market_value, NULL)"))).alias(
                "cash_value"
            ),
            expr("count_if(NOT is_cash) AS n_invested"),
            round_to_cents(stable_sum(expr("if(is_cash, NULL, market_value)"))).alias(
                "invested_value"
            ),
        )
        .withColumn(
            "cash_percent",
            expr("try_divide(100 * cash_value, cash_value + invested_value)"),
        )
    )


def portfolio_concentration(holdings: DataFrame) -> DataFrame:
    """Compute the percentage of each snapshot's long value held in its ten largest positions.

    ``effective_positions`` is the inverse Herfindahl index: the number of equally weighted
    positions that would give the same concentration.
    """
    long_positions = holdings.filter("market_value > 0")
    totals = long_positions.groupBy(*SNAPSHOT_KEY).agg(
        count("*").alias("n_long"),
        stable_sum("market_value").alias("total"),
        expr("sum(market_value * market_value) AS squares"),
    )
    top10_totals = (
        top_n_per_group(
            long_positions,
            SNAPSHOT_KEY,
            [desc("market_value"), "ticker"],
            10,
            "size_rank",
        )
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            min_by("ticker", "size_rank").alias("top_ticker"),
            stable_sum("market_value").alias("top10"),
        )
    )
    return totals.join(top10_totals, list(SNAPSHOT_KEY)).selectExpr(
        *SNAPSHOT_KEY,
        "n_long",
        "top_ticker",
        "100 * (top10 / total) AS top10_percent",
        "greatest(1, least(n_long, try_divide(total * total, squares))) AS effective_positions",
    )
