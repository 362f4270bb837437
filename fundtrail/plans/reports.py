"""Jobs that build reports and derived tables from the snapshot store."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lag, lit

from fundtrail.analytics import history
from fundtrail.analytics.requests import OFF_LISTS, OFF_TOTALS
from fundtrail.operators import diffing, position_lists, snapshots
from fundtrail.operators.joins import get_max_group_size, split_by_bloom_filter
from fundtrail.plans.ingest import replace_snapshots
from fundtrail.schemas import PAIR_KEY, SNAPSHOT_KEY
from fundtrail.storage.keyed_table import KeyedTable, Partitioning
from fundtrail.storage.outputs import publish
from fundtrail.storage.store import SnapshotStore, read_index, read_store
from fundtrail.storage.workspace import Workspace

DISPLAY_MODES = ("show", "hide", "exclude")
METRICS = ("shares", "market_value")

POSITION_LISTS = {
    "all": position_lists.ALL,
    "new": position_lists.ADDED,
    "sold": position_lists.REMOVED,
    "changed": position_lists.CHANGED,
}

DAILY_CHANGES_SCHEMA = (
    "fund string, start_date date, end_date date, "
    "n_added bigint, n_removed bigint, n_resized bigint, aum_delta double"
)


@dataclass(frozen=True)
class ReportOptions:
    """Configuration for a comparison report.

    If ``dates`` is None, each fund's latest snapshot is compared with its previous one. The modes
    control how cash and ``listed_ticker`` are handled: ``show`` them, ``hide`` them from lists and
    movers, or also ``exclude`` them from headline metrics. ``as_text`` formats the lists for export.
    """

    dates: tuple[date, date] | None = None
    metric: str = "shares"
    top_n: int = position_lists.DEFAULT_MOVERS
    cash_mode: str = "show"
    listed_ticker: str | None = None
    listed_mode: str = "show"
    as_text: bool = False

    def __post_init__(self):
        if self.metric not in METRICS:
            raise ValueError(f"The metric must be one of {METRICS}.")
        if self.cash_mode not in DISPLAY_MODES or self.listed_mode not in DISPLAY_MODES:
            raise ValueError(f"A mode must be one of {DISPLAY_MODES}.")
        if self.top_n < 1:
            raise ValueError("A report needs room for at least one mover.")

    def without(self, diff: DataFrame, modes_to_drop: tuple[str, ...]) -> DataFrame:
        """Filter out positions whose display mode is in ``modes_to_drop``."""
        ticker = self.listed_ticker if self.listed_mode in modes_to_drop else None
        return diffing.hide_positions(
            diff, lit(self.cash_mode in modes_to_drop), lit(ticker)
        )


def publish_comparison_report(
    spark: SparkSession,
    store_path: str,
    output_path: str,
    options: ReportOptions = ReportOptions(),
) -> DataFrame:
    """Publish ``headline``, ``movers`` and the four ``POSITION_LISTS`` for every fund.

    The diff is computed once and reused for all six tables, which are written under
    ``output_path``. Returns the headline table.
    """
    holdings = read_store(spark, store_path)
    with Workspace(spark) as workspace:
        pairs = workspace.stage(
            _get_report_pairs(read_index(spark, store_path) or holdings, options.dates)
        )
        diff = workspace.stage(
            diffing.diff_snapshots(holdings, pairs.select(*PAIR_KEY))
        )
        visible_diff = options.without(diff, OFF_LISTS)

        max_group_size = get_max_group_size(visible_diff, PAIR_KEY)
        for name, list_spec in POSITION_LISTS.items():
            positions = list_spec.of(visible_diff, PAIR_KEY, max_group_size)
            if options.as_text:
                positions = position_lists.format_report(positions)
            publish(positions, f"{output_path}/{name}")
        movers = position_lists.top_movers(
            visible_diff, PAIR_KEY, options.metric, options.top_n
        )
        movers = publish(movers, f"{output_path}/movers")
        pair_metrics = diffing.aggregate_pair_metrics(options.without(diff, OFF_TOTALS))
        return publish(
            _build_headline(pairs, pair_metrics, movers), f"{output_path}/headline"
        )


def daily_changes_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of change metrics between each fund's consecutive snapshots."""
    return KeyedTable(
        spark,
        path,
        DAILY_CHANGES_SCHEMA,
        ("fund", "end_date"),
        Partitioning.by_month("end_date"),
    )


def load_and_refresh_changes(
    snapshot_loads: DataFrame, store: SnapshotStore, changes_table: KeyedTable
) -> None:
    """Upsert the daily loads, then recompute every comparison that involves a loaded snapshot.

    A late-arriving correction refreshes the comparisons with both the previous and next snapshot.
    The second write depends only on the loads and the updated store, so a rerun recovers from a
    failure between the two writes.
    """
    replace_snapshots(snapshot_loads, store)
    store.update_index()
    loaded_keys = (
        snapshot_loads.select(*SNAPSHOT_KEY)
        .distinct()
        .withColumn("is_loaded", lit(True))
    )
    follows_load = lag("is_loaded").over(snapshots.fund_window())
    with Workspace(store.spark) as workspace:
        pairs = workspace.stage(
            snapshots.build_snapshot_calendar(store.snapshots())
            .join(loaded_keys, list(SNAPSHOT_KEY), "left")
            .withColumn("follows_load", follows_load)
            .filter("previous_date IS NOT NULL AND (is_loaded OR follows_load)")
            .selectExpr("fund", "previous_date AS start_date", "as_of_date AS end_date")
        )
        # Corrections touch nearly every date but few funds per date. Prefilter with a Bloom filter
        # to avoid shuffling the unaffected funds.
        candidate_holdings, _ = split_by_bloom_filter(
            store.read(), snapshots.get_pair_snapshots(pairs)
        )
        diff = diffing.diff_snapshots(candidate_holdings, pairs)
        changes_table.replace(diffing.aggregate_pair_metrics(diff), keys=pairs)


def publish_change_log(holdings: DataFrame, location: str) -> DataFrame:
    """Publish the change log of all opened, closed and resized positions."""
    return publish(history.change_log(holdings), location)


def publish_position_versions(holdings: DataFrame, location: str) -> DataFrame:
    """Publish the holdings history as one row per position version."""
    return publish(history.position_versions(holdings), location)


def _get_report_pairs(
    holdings: DataFrame, dates: tuple[date, date] | None
) -> DataFrame:
    start_date, end_date = (
        map(lit, dates) if dates else (col("baseline_date"), col("as_of_date"))
    )
    return (
        snapshots.snapshot_dates(holdings)
        .filter("is_latest")
        .select(
            "fund",
            start_date.alias("start_date"),
            end_date.alias("end_date"),
            col("snapshot_no").alias("n_snapshots"),
        )
    )


def _build_headline(
    pairs: DataFrame, pair_metrics: DataFrame, movers: DataFrame
) -> DataFrame:
    mover_tickers = movers.groupBy(*PAIR_KEY).agg(
        position_lists.in_sort_order("ticker").alias("movers")
    )
    return (
        pairs.join(pair_metrics, list(PAIR_KEY), "left")
        .join(mover_tickers, list(PAIR_KEY), "left")
        .fillna(0)
        .selectExpr(
            *PAIR_KEY,
            "start_date = end_date AS same_date",
            "n_snapshots",
            "start_aum",
            "end_aum",
            "aum_delta",
            "start_count",
            "end_count",
            "n_added",
            "n_removed",
            "n_resized",
            "coalesce(movers, array()) AS movers",
        )
    )
