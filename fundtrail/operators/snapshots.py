"""List, filter and aggregate snapshots, and select the pairs to compare.

Window partitions here have at most one row per date, so their size is bounded by the date count.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    explode,
    lag,
    lead,
    row_number,
)

from fundtrail.functions.amounts import stable_sum
from fundtrail.operators.joins import skew_aware_join
from fundtrail.schemas import SNAPSHOT_KEY
from fundtrail.storage.workspace import materialize


def fund_window() -> WindowSpec:
    """Return a per-fund window ordered by date. Only for tables with one row per snapshot."""
    return Window.partitionBy("fund").orderBy("as_of_date")


def position_window() -> WindowSpec:
    """Return a window partitioned by fund and ticker, ordered by date."""
    return Window.partitionBy("fund", "ticker").orderBy("as_of_date")


def scan_snapshot(
    holdings: DataFrame, as_of_date: date, fund: str | None = None
) -> DataFrame:
    """Return the positions on exactly ``as_of_date``, with no fallback to a nearby date."""
    positions = holdings.filter(col("as_of_date") == as_of_date)
    return positions if fund is None else positions.filter(col("fund") == fund)


def latest_snapshots(holdings: DataFrame) -> DataFrame:
    """Return the positions of each fund's latest snapshot, regardless of its age.

    The latest dates are materialized first so that Spark knows their size. If they are small enough
    to broadcast, the history is filtered map-side instead of being shuffled.
    """
    latest_dates = materialize(
        holdings.groupBy("fund").agg(F.max("as_of_date").alias("as_of_date"))
    )
    return skew_aware_join(holdings, latest_dates, SNAPSHOT_KEY, "left_semi")


def build_snapshot_calendar(holdings: DataFrame) -> DataFrame:
    """Return one row per snapshot with its ``snapshot_no``, ``previous_date`` and ``next_date``."""
    window = fund_window()
    return (
        holdings.select(*SNAPSHOT_KEY)
        .distinct()
        .withColumns(
            {
                "snapshot_no": row_number().over(window).cast("bigint"),
                "previous_date": lag("as_of_date").over(window),
                "next_date": lead("as_of_date").over(window),
            }
        )
    )


def snapshot_dates(holdings: DataFrame) -> DataFrame:
    """Return each fund's dates and default baselines. The first snapshot is its own baseline."""
    return build_snapshot_calendar(holdings).selectExpr(
        *SNAPSHOT_KEY,
        "snapshot_no",
        "coalesce(previous_date, as_of_date) AS baseline_date",
        "next_date IS NULL AS is_latest",
    )


def comparison_pairs(holdings: DataFrame, latest_only: bool = True) -> DataFrame:
    """Pair each fund's latest snapshot, or every snapshot, with its default baseline."""
    dates = snapshot_dates(holdings)
    if latest_only:
        dates = dates.filter("is_latest")
    return dates.selectExpr(
        "fund", "baseline_date AS start_date", "as_of_date AS end_date"
    )


def get_pair_snapshots(pairs: DataFrame) -> DataFrame:
    """Return the distinct snapshots referenced by either side of ``pairs``."""
    return pairs.selectExpr(
        "fund", "explode(array(start_date, end_date)) AS as_of_date"
    ).distinct()


def filter_by_dates(
    holdings: DataFrame, reference: DataFrame, *date_cols: str
) -> DataFrame:
    """Filter holdings to the dates found in any of the ``date_cols`` of ``reference``.

    The number of distinct dates is bounded, so they are collected and inlined as literals, which
    enables partition pruning on a date-partitioned table.
    """
    date_array = array(*(col(name).cast("date").cast("string") for name in date_cols))
    date_rows = (
        reference.select(explode(array_compact(date_array))).distinct().collect()
    )
    date_literals = ", ".join(sorted(f"DATE '{day}'" for (day,) in date_rows))
    return holdings.filter(f"as_of_date IN ({date_literals})" if date_rows else "false")


def filter_by_snapshots(holdings: DataFrame, snapshot_keys: DataFrame) -> DataFrame:
    """Filter holdings to the funds and dates in ``snapshot_keys``, pruning other partitions."""
    return skew_aware_join(
        filter_by_dates(holdings, snapshot_keys, "as_of_date"),
        snapshot_keys,
        SNAPSHOT_KEY,
        "left_semi",
    )


def count_snapshots(holdings: DataFrame) -> DataFrame:
    """Return ``n_snapshots`` per fund."""
    return holdings.groupBy("fund").agg(
        count_distinct("as_of_date").alias("n_snapshots")
    )


def snapshot_totals(
    holdings: DataFrame, snapshot_keys: DataFrame | None = None
) -> DataFrame:
    """Return ``total_aum`` and ``holdings_count`` for all snapshots, or only ``snapshot_keys``.

    A requested snapshot with no rows gets 0 for both.
    """
    positions = (
        holdings
        if snapshot_keys is None
        else filter_by_snapshots(holdings, snapshot_keys)
    )
    totals = positions.groupBy(*SNAPSHOT_KEY).agg(
        stable_sum("market_value").alias("total_aum"),
        count("*").alias("holdings_count"),
    )
    if snapshot_keys is None:
        return totals
    return snapshot_keys.join(totals, list(SNAPSHOT_KEY), "left").fillna(
        0, ["total_aum", "holdings_count"]
    )
