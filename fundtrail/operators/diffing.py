"""Compute position-level diffs between two snapshots of a fund.

A diff has one row per date pair and ticker held on either date: the ``name``, the ``start_`` and
``end_`` value of each amount (null where not held), a ``status`` and two deltas.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    exists,
    expr,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    when,
)

from fundtrail.functions.amounts import round_to_cents, stable_sum
from fundtrail.functions.positions import direction, is_cash, is_resized, is_ticker
from fundtrail.operators.joins import skew_aware_join
from fundtrail.operators.snapshots import (
    filter_by_dates,
    position_window,
    build_snapshot_calendar,
)
from fundtrail.schemas import AMOUNT_COLUMNS, PAIR_KEY, SNAPSHOT_KEY


def align_snapshots(holdings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Align the two snapshots of each distinct pair by ticker, preferring the end snapshot's name.

    Extra columns of ``pairs`` become part of the grouping key and are passed through. Both sides
    are read in a single scan of only the compared dates, then repartitioned by pair and ticker so
    that a very large snapshot is distributed across all tasks.
    """
    pair_sides = pairs.distinct().selectExpr(
        "*", "stack(2, start_date, false, end_date, true) AS (as_of_date, is_end)"
    )
    group_cols = [*pairs.columns, "ticker"]
    amount_aggs = [
        expr(f"max(if({side_condition}, {amount}, NULL)) AS {side}_{amount}")
        for amount in AMOUNT_COLUMNS
        for side, side_condition in (("start", "NOT is_end"), ("end", "is_end"))
    ]
    return (
        skew_aware_join(
            filter_by_dates(holdings, pairs, "start_date", "end_date"),
            pair_sides,
            SNAPSHOT_KEY,
        )
        .repartition(*group_cols)
        .groupBy(*group_cols)
        .agg(max_by("name", "is_end").alias("name"), *amount_aggs)
    )


def position_history(holdings: DataFrame) -> DataFrame:
    """Add the snapshot calendar columns, prior values and an ``is_sold`` flag to each position.

    ``prior_<field>`` is the value in the previous snapshot, or null if the position was not held
    then. ``is_sold`` is true if a next snapshot exists and does not contain the position. The
    window is partitioned by fund and ticker, so each partition has at most one row per date.
    """
    window = position_window()
    was_held = lag("as_of_date").over(window) == col("previous_date")
    prior_cols = {
        f"prior_{field}": when(was_held, lag(field).over(window))
        for field in ("name", *AMOUNT_COLUMNS)
    }
    is_sold = ~lead("as_of_date").over(window).eqNullSafe(col("next_date"))
    with_calendar = skew_aware_join(
        holdings, build_snapshot_calendar(holdings), SNAPSHOT_KEY
    )
    return with_calendar.withColumns({**prior_cols, "is_sold": is_sold})


def align_consecutive(holdings: DataFrame) -> DataFrame:
    """Align every snapshot with its fund's previous one, regardless of the gap between them.

    Equivalent to ``align_snapshots`` on consecutive pairs, but a window over each position's
    history shuffles every row once instead of twice. Each row is the end side of the preceding
    pair and, if the position is sold, also produces the exit row of the following pair.
    """
    amount_exprs = [
        column
        for amount in AMOUNT_COLUMNS
        for column in (
            f"if(is_exit, {amount}, prior_{amount}) AS start_{amount}",
            f"if(is_exit, NULL, {amount}) AS end_{amount}",
        )
    ]
    return (
        position_history(holdings)
        .withColumn(
            "is_exit", expr("explode(if(is_sold, array(false, true), array(false)))")
        )
        .filter("is_exit OR previous_date IS NOT NULL")
        .selectExpr(
            "fund",
            "if(is_exit, as_of_date, previous_date) AS start_date",
            "if(is_exit, next_date, as_of_date) AS end_date",
            "ticker",
            "name",
            *amount_exprs,
        )
    )


def classify_positions(aligned: DataFrame) -> DataFrame:
    """Add ``status``. ``changed`` means held on both dates, even if the amounts are identical."""
    status = (
        when(isnull("start_shares"), "added")
        .when(isnull("end_shares"), "removed")
        .otherwise("changed")
    )
    return aligned.withColumn("status", status)


def with_deltas(aligned: DataFrame) -> DataFrame:
    """Add the end-minus-start change in shares and market value, treating nulls as 0."""
    return aligned.selectExpr(
        "*",
        *(
            f"zeroifnull(end_{amount}) - zeroifnull(start_{amount}) AS {amount}_delta"
            for amount in ("shares", "market_value")
        ),
    )


def diff_snapshots(holdings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Diff each distinct pair. Its dates may be equal, reversed or have no snapshot."""
    return with_deltas(classify_positions(align_snapshots(holdings, pairs)))


def diff_consecutive(holdings: DataFrame) -> DataFrame:
    """Diff every snapshot against its fund's previous one."""
    return with_deltas(classify_positions(align_consecutive(holdings)))


def flag_cash(positions: DataFrame) -> DataFrame:
    """Add ``is_cash``."""
    return positions.withColumn("is_cash", is_cash())


def flag_tickers(positions: DataFrame, tickers: Iterable[str]) -> DataFrame:
    """Add ``is_listed``: whether the ticker is one of ``tickers``, ignoring case."""
    ticker_array = lit(list(tickers)).cast("array<string>")
    return positions.withColumn("is_listed", exists(ticker_array, is_ticker))


def hide_positions(
    diff: DataFrame, hide_cash: Column, hidden_ticker: Column
) -> DataFrame:
    """Filter out cash where ``hide_cash`` is true, and ``hidden_ticker`` where it is not null.

    Must run after alignment, so that a position renamed to "Cash" is excluded on both dates.
    """
    return diff.filter(~((hide_cash & is_cash()) | is_ticker(hidden_ticker)))


def label_directions(df: DataFrame, *measures: str) -> DataFrame:
    """Add ``<measure>_direction`` for each ``<measure>_delta``."""
    return df.withColumns(
        {
            f"{measure}_direction": direction(col(f"{measure}_delta"))
            for measure in measures
        }
    )


def aggregate_pair_metrics(
    diff: DataFrame, group_cols: Iterable[str] = PAIR_KEY
) -> DataFrame:
    """Aggregate start and end totals, and position counts by change type, for each pair."""
    return (
        diff.groupBy(*group_cols)
        .agg(
            stable_sum("start_market_value").alias("start_aum"),
            stable_sum("end_market_value").alias("end_aum"),
            expr("count(start_shares) AS start_count"),
            expr("count(end_shares) AS end_count"),
            expr("count_if(status = 'added') AS n_added"),
            expr("count_if(status = 'removed') AS n_removed"),
            count_if(is_resized()).alias("n_resized"),
        )
        .withColumns(
            {
                "aum_delta": round_to_cents(expr("end_aum - start_aum")),
                "holdings_delta": expr("end_count - start_count"),
                "n_unchanged": expr("end_count - n_added - n_resized"),
            }
        )
    )
