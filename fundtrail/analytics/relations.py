"""Current relationships between funds: portfolio overlap and fund-of-funds holdings."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fundtrail.functions.amounts import stable_sum
from fundtrail.functions.positions import is_cash
from fundtrail.operators import graphs, similarity
from fundtrail.operators.joins import skew_aware_join, join_many_to_many
from fundtrail.operators.snapshots import latest_snapshots
from fundtrail.storage.workspace import Workspace, materialize

HIGH_OVERLAP_THRESHOLD = Fraction(1, 2)


def fund_overlap(
    holdings: DataFrame, threshold: Fraction = HIGH_OVERLAP_THRESHOLD
) -> DataFrame:
    """Find fund pairs whose latest non-cash tickers have Jaccard similarity >= ``threshold``."""
    with Workspace(holdings.sparkSession) as workspace:
        non_cash = latest_snapshots(holdings).filter(~is_cash())
        fund_tickers = workspace.stage(non_cash.select("fund", "ticker", "weight"))
        pairs = similarity.find_similar_pairs(fund_tickers, threshold, workspace)
        return materialize(
            pairs.selectExpr(
                *pairs.columns[:-1],
                "n_shared / n_either AS similarity",
                "weight_overlap",
            )
        )


def fund_families(
    holdings: DataFrame, threshold: Fraction = HIGH_OVERLAP_THRESHOLD
) -> DataFrame:
    """Assign each fund to a family: its connected component in the graph of overlapping funds."""
    with Workspace(holdings.sparkSession) as workspace:
        latest = workspace.stage(
            latest_snapshots(holdings).select(
                "fund", "ticker", is_cash().alias("is_cash")
            )
        )
        components = similarity.find_similar_groups(
            latest.filter("NOT is_cash"), threshold, workspace
        )
        return materialize(
            latest.selectExpr("fund AS node")
            .distinct()
            .join(components, "node", "left")
            .selectExpr(
                "node AS fund",
                "coalesce(component, node) AS family",
                "coalesce(n_nodes, 1) AS family_size",
            )
        )


def fund_nesting(holdings: DataFrame) -> DataFrame:
    """Return the funds each fund holds directly or transitively. A fund in a cycle holds itself."""
    positions = latest_snapshots(holdings).selectExpr(
        "fund AS source", "ticker AS target"
    )
    funds = holdings.selectExpr("fund AS target").distinct()
    with Workspace(holdings.sparkSession) as workspace:
        paths = graphs.shortest_paths(
            skew_aware_join(positions, funds, ["target"], "left_semi"), workspace
        )
        return materialize(
            paths.selectExpr("source AS fund", "target AS held_fund", "depth")
        )


def lookthrough_exposure(holdings: DataFrame) -> DataFrame:
    """Compute each fund's look-through exposure to non-fund securities as a fraction of long value.

    Only the small fund-to-fund graph is iterated. This yields the share of a fund's value allocated
    to each fund's directly held securities, which are joined in once at the end.
    """
    with Workspace(holdings.sparkSession) as workspace:
        latest = latest_snapshots(holdings).select("fund", "ticker", "market_value")
        long_positions = workspace.stage(latest.filter("market_value > 0"))
        totals = long_positions.groupBy("fund").agg(
            stable_sum("market_value").alias("total")
        )
        funds = totals.selectExpr("fund AS ticker", "false AS is_final")
        positions = workspace.stage(
            skew_aware_join(
                skew_aware_join(long_positions, totals, ["fund"]),
                funds,
                ["ticker"],
                "left",
            ).selectExpr(
                "fund",
                "ticker",
                "market_value / total AS fraction",
                "is_final IS NULL AS is_final",
            )
        )
        leaf_positions = positions.filter("is_final").selectExpr(
            "fund AS target", "ticker", "fraction"
        )
        # All value flowing into a fund passes through to its securities, weighted by their fractions.
        flows = positions.selectExpr(
            "fund AS source",
            "if(is_final, fund, ticker) AS target",
            "if(is_final, 1, fraction) AS share",
            "is_final AS is_settled",
        ).distinct()
        return materialize(
            join_many_to_many(
                graphs.propagate_flows(flows, workspace),
                leaf_positions,
                ["target"],
                "ticker",
            )
            .groupBy(col("source").alias("fund"), "ticker")
            .agg(expr("sum(share * fraction) AS exposure"))
        )
