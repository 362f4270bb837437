"""Reconcile snapshots across ingestion routes before one route overwrites another's data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    expr,
    greatest,
    lit,
    size,
    sort_array,
    when,
)

from fundtrail.operators.cleaning import DEFAULT_SENTINELS, SentinelValues
from fundtrail.operators.joins import skew_aware_join
from fundtrail.operators.loads import StagedLoads, get_latest_loads, rank_loads
from fundtrail.schemas import SNAPSHOT_KEY
from fundtrail.sources import archive, captures, feeds
from fundtrail.sources.documents import stage_document_loads
from fundtrail.storage.outputs import publish
from fundtrail.storage.workspace import Workspace

# Routes price at different times of day, so values may differ by this fraction of the larger one.
VALUE_TOLERANCE = 0.01


def reconcile_routes(
    files: DataFrame,
    runs: DataFrame,
    responses: DataFrame,
    feed_lines: DataFrame,
    snapshot_loads: DataFrame,
    tracked_funds: DataFrame | None,
    location: str,
    sentinels: SentinelValues = DEFAULT_SENTINELS,
) -> DataFrame:
    """Publish the mismatches between the loads that the four ingestion jobs would store.

    Failed and superseded loads are ignored, and no store is modified.
    """
    with Workspace(files.sparkSession) as workspace:
        archive_docs = archive.read_file_documents(archive.filter_loadable_files(files))
        capture_docs = captures.read_run_documents(runs, responses)
        holdings_by_route = {
            "archive": _get_winning_positions(
                stage_document_loads(
                    archive_docs, archive.PATH_LOAD_SPEC, sentinels, workspace
                )
            ),
            "feed": _get_winning_positions(
                feeds.stage_feed_loads(feed_lines, tracked_funds, sentinels, workspace)
            ),
            "live": _get_winning_positions(
                stage_document_loads(
                    capture_docs, captures.RUN_LOAD_SPEC, sentinels, workspace
                )
            ),
            "load": get_latest_loads(snapshot_loads),
        }
        return publish(find_disagreements(holdings_by_route, workspace), location)


def find_disagreements(
    holdings_by_route: Mapping[str, DataFrame], workspace: Workspace
) -> DataFrame:
    """Return positions that differ between routes, for snapshots present in more than one route.

    ``kind`` is the first matching condition: the ticker is ``absent`` from some of those routes,
    its ``shares`` differ by any amount, or its ``market_value`` differs by more than the tolerance.
    """
    compare_columns = (*SNAPSHOT_KEY, "ticker", "shares", "market_value")
    tagged_dfs = (
        df.select(*compare_columns, lit(route).alias("route"))
        for route, df in holdings_by_route.items()
    )
    positions = workspace.stage(reduce(DataFrame.union, tagged_dfs))
    shared_snapshots = positions.groupBy(*SNAPSHOT_KEY).agg(
        collect_set("route").alias("routes")
    )
    shared_snapshots = shared_snapshots.filter(size("routes") > 1).withColumn(
        "routes", sort_array("routes")
    )
    min_max_columns = [
        f"{agg}_{amount}"
        for amount in ("shares", "market_value")
        for agg in ("min", "max")
    ]
    max_abs_value = greatest(F.abs("min_market_value"), F.abs("max_market_value"))
    value_diff = col("max_market_value") - col("min_market_value")
    mismatch_kind = (
        when(size("missing_from") > 0, "absent")
        .when(col("min_shares") != col("max_shares"), "shares")
        .when(value_diff > VALUE_TOLERANCE * max_abs_value, "market_value")
    )
    return (
        skew_aware_join(positions, shared_snapshots, SNAPSHOT_KEY)
        .groupBy(*SNAPSHOT_KEY, "ticker", "routes")
        .agg(
            size("routes").cast("bigint").alias("n_routes"),
            array_except("routes", collect_set("route")).alias("missing_from"),
            *(
                expr("{}({})".format(*name.split("_", 1))).alias(name)
                for name in min_max_columns
            ),
        )
        .select(
            *SNAPSHOT_KEY,
            "ticker",
            mismatch_kind.alias("kind"),
            "n_routes",
            "missing_from",
            *min_max_columns,
        )
        .filter("kind IS NOT NULL")
    )


def _get_winning_positions(staged_loads: StagedLoads) -> DataFrame:
    return staged_loads.positions(
        rank_loads(staged_loads.loads, staged_loads.kind).filter("outcome = 'loaded'")
    )
