"""Incrementally update snapshots from raw feed lines, where a load can span micro-batches.

A late line can change its load's imputed weights or date, or invalidate the load and restore an
earlier one. Lines are therefore stored by load key, and a load is revalidated in full whenever it
receives a new line. A table of valid loads determines the source load of each affected snapshot.
A batch reads only the buckets for its own deliveries and snapshots, regardless of history size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, to_date
from pyspark.sql.streaming import StreamingQuery

from fundtrail.functions.dates import parse_date
from fundtrail.operators.cleaning import DEFAULT_SENTINELS, SentinelValues
from fundtrail.operators.joins import filter_to_group_max
from fundtrail.operators.loads import StagedLoads
from fundtrail.schemas import SNAPSHOT_KEY
from fundtrail.sources import feeds
from fundtrail.storage.keyed_table import Partitioning
from fundtrail.storage.store import SnapshotStore
from fundtrail.storage.workspace import Workspace, materialize
from fundtrail.streaming.batches import StreamHome

VALID_LOADS_SCHEMA = (
    "delivery_id bigint, fund string, as_of_date date, total_value double"
)


def ingest_feed(
    feed_lines: DataFrame,
    tracked_funds: DataFrame | None,
    store: SnapshotStore,
    context: StreamHome,
    sentinels: SentinelValues = DEFAULT_SENTINELS,
) -> StreamingQuery:
    """Ingest ``tracked_funds`` (all if None), using each date's highest valid ``delivery_id``."""
    loads_table = context.table(
        "good_loads",
        VALID_LOADS_SCHEMA,
        SNAPSHOT_KEY,
        Partitioning.by_date("as_of_date"),
    )
    funds = (
        None
        if tracked_funds is None
        else materialize(tracked_funds.select("fund").distinct())
    )

    def process_batch(batch_df: DataFrame, batch_id: int, workspace: Workspace) -> None:
        new_lines = workspace.stage(feeds.parse_load_lines(batch_df, funds, sentinels))
        lines_table = context.table("lines", new_lines.schema, feeds.LOAD_KEY)
        load_lines = lines_table.add(new_lines, workspace)

        validated_loads = feeds.validate_feed_loads(
            feeds.aggregate_load_lines(load_lines)
        )
        valid_loads = workspace.stage(
            validated_loads.filter("error IS NULL").select(*loads_table.columns)
        )
        previously_valid = loads_table.read_for_update(
            workspace.stage(_get_candidate_dates(load_lines))
        )
        affected_keys = workspace.stage(
            valid_loads.unionByName(previously_valid).select(*SNAPSHOT_KEY).distinct()
        )
        updated_load_keys = new_lines.select(*feeds.LOAD_KEY).distinct()
        unchanged_loads = loads_table.read_for_update(affected_keys).join(
            updated_load_keys, list(feeds.LOAD_KEY), "left_anti"
        )
        candidate_loads = valid_loads.unionByName(unchanged_loads)

        latest_loads = workspace.stage(
            filter_to_group_max(candidate_loads, SNAPSHOT_KEY, "delivery_id")
        )
        tickers = feeds.aggregate_load_lines(
            lines_table.read_for_update(latest_loads.select(*feeds.LOAD_KEY))
        )
        store.replace(
            StagedLoads(feeds.DELIVERY_LOAD_SPEC, tickers, latest_loads).positions(
                latest_loads
            ),
            keys=affected_keys,
        )
        # Update this table last: a replayed batch needs its old state to find the affected dates.
        loads_table.replace(candidate_loads, keys=affected_keys)

    return context.start(feed_lines, process_batch)


def _get_candidate_dates(lines: DataFrame) -> DataFrame:
    """Return every as-of date that a load could have had, based on any subset of its lines."""
    date_sources = lines.select(
        *feeds.LOAD_KEY, "date_text", to_date("received_at").alias("day")
    ).distinct()
    dates = array_compact(array(parse_date(col("date_text")), "day"))
    return date_sources.select(*feeds.LOAD_KEY, explode(dates).alias("as_of_date"))
