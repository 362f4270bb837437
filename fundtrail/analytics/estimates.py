"""Approximate queries over the full history, using sketches to bound memory usage."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    trunc,
    xxhash64,
)

from fundtrail.analytics.history import change_log
from fundtrail.functions.positions import is_cash
from fundtrail.operators.similarity import find_similar_pairs_lsh
from fundtrail.storage.workspace import Workspace, materialize

# 2**14 HyperLogLog registers have a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2000
PERCENTILES = (10, 50, 90, 99)
NEAR_DUPLICATE_THRESHOLD = Fraction(4, 5)


def distinct_tickers(holdings: DataFrame) -> DataFrame:
    """Count rows and estimate distinct tickers and positions, per month and overall (``all``)."""
    sketch_inputs = {
        "n_tickers": xxhash64("ticker"),
        "n_positions": xxhash64("fund", "ticker"),
    }
    monthly_sketches = holdings.groupBy(
        trunc("as_of_date", "month").alias("month")
    ).agg(
        count("*").alias("n_rows"),
        *(
            hll_sketch_agg(col, HLL_LOG_REGISTERS).alias(name)
            for name, col in sketch_inputs.items()
        ),
    )
    return (
        monthly_sketches.rollup("month")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
        .selectExpr(
            "coalesce(date_format(month, 'yyyy-MM'), 'all') AS period",
            "n_rows",
            *sketch_inputs,
        )
    )


def position_quantiles(holdings: DataFrame) -> DataFrame:
    """Estimate percentiles of position market value across all funds for each date."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    return (
        holdings.groupBy("as_of_date")
        .agg(
            count("*").alias("n_positions"),
            percentile_approx("market_value", probabilities, QUANTILE_ACCURACY).alias(
                "values"
            ),
        )
        .selectExpr(
            "as_of_date",
            "n_positions",
            *(
                f"values[{i}] AS p{percentile}"
                for i, percentile in enumerate(PERCENTILES)
            ),
        )
    )


def most_traded(holdings: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the tickers that account for at least ``min_share`` of all trades.

    Counts are exact, because map-side aggregation makes them no more expensive than a sketch here.
    """
    counts = change_log(holdings).groupBy("ticker").agg(count("*").alias("n_trades"))
    counts = materialize(counts)
    return counts.withColumn(
        "total_trades", counts.agg(F.sum("n_trades")).scalar()
    ).filter(F.col("n_trades") >= min_share * F.col("total_trades"))


def similar_snapshots(
    holdings: DataFrame, threshold: Fraction = NEAR_DUPLICATE_THRESHOLD
) -> DataFrame:
    """Find pairs of funds with near-duplicate ticker sets on each date, excluding cash."""
    fund_tickers = holdings.filter(~is_cash()).select("as_of_date", "fund", "ticker")
    with Workspace(holdings.sparkSession) as workspace:
        pairs = find_similar_pairs_lsh(
            fund_tickers, ["as_of_date"], threshold, workspace
        )
        return materialize(
            pairs.selectExpr(
                "as_of_date", "fund_a", "fund_b", "n_shared / n_either AS similarity"
            )
        )
