"""Monitoring tables for dashboards and alerts, maintained by streaming jobs.

Each monitor has one function that opens its table in the stream's directory and one that starts
the stream that maintains it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    percentile_approx,
    split,
)
from pyspark.sql.streaming import StreamingQuery

from fundtrail.analytics.history import change_log
from fundtrail.analytics.outages import (
    extend_outages,
    page_states,
    reprocessing_start_ids,
)
from fundtrail.functions.amounts import round_to_cents, stable_sum
from fundtrail.operators.joins import skew_aware_join, prune_by_range
from fundtrail.operators.ranking import top_n_per_group
from fundtrail.schemas import HOLDINGS_SCHEMA, SNAPSHOT_KEY
from fundtrail.storage.keyed_table import KeyedTable, Partitioning
from fundtrail.storage.workspace import Workspace
from fundtrail.streaming.batches import StreamHome

# A load that arrives more than this many days after its as-of date is a late correction.
EXPECTED_LAG_DAYS = 1
ARRIVAL_AGGREGATES = (
    "sum(n_rows) AS n_rows",
    "count(DISTINCT load_id) AS n_loads",
    "count(DISTINCT fund) AS n_funds",
    f"count(DISTINCT if(lag_days > {EXPECTED_LAG_DAYS}, load_id, NULL)) AS n_late_loads",
    "max(lag_days) AS max_lag_days",
)

OUTAGES_SCHEMA = (
    "page_url string, first_capture_id bigint, began_at timestamp_ntz, n_runs bigint, "
    "recovered_at timestamp_ntz"
)
# Runs are range-partitioned by id into "eras" of about this many runs, even if the ids are sparse.
RUNS_PER_ERA = 2**20
MIN_ID = -(2**63)


def snapshot_totals_table(home: StreamHome) -> KeyedTable:
    """Open the table of each snapshot's latest AUM and holdings count, and its number of loads."""
    schema = (
        "fund string, as_of_date date, load_id bigint, "
        "total_aum double, holdings_count bigint, n_loads bigint"
    )
    return home.table(
        "totals", schema, SNAPSHOT_KEY, Partitioning.by_month("as_of_date")
    )


def track_snapshot_totals(
    snapshot_loads: DataFrame, home: StreamHome
) -> StreamingQuery:
    """Maintain ``snapshot_totals_table``. Corrections replace totals instead of adding to them."""
    schema = "fund string, as_of_date date, load_id bigint, ticker string, market_value double"
    rows_table = home.table(
        "rows", schema, SNAPSHOT_KEY, Partitioning.by_date("as_of_date")
    )
    totals_table = snapshot_totals_table(home)

    def process_batch(batch_df: DataFrame, batch_id: int, workspace: Workspace) -> None:
        snapshot_rows = rows_table.add(batch_df, workspace)
        load_totals = snapshot_rows.groupBy(*SNAPSHOT_KEY, "load_id").agg(
            round_to_cents(stable_sum("market_value")).alias("total"),
            count("*").alias("n_rows"),
        )
        snapshot_totals = load_totals.groupBy(*SNAPSHOT_KEY).agg(
            expr("max(load_id) AS load_id"),
            expr("max_by(total, load_id) AS total_aum"),
            expr("max_by(n_rows, load_id) AS holdings_count"),
            expr("count(*) AS n_loads"),
        )
        totals_table.replace(snapshot_totals, keys=snapshot_rows)

    return home.start(snapshot_loads, process_batch)


def load_arrivals_table(home: StreamHome) -> KeyedTable:
    """Open the table of row, load and fund counts and lag metrics per arrival hour."""
    schema = (
        "hour_start timestamp_ntz, n_rows bigint, n_loads bigint, n_funds bigint, "
        "n_late_loads bigint, max_lag_days int"
    )
    return home.table(
        "arrivals", schema, ["hour_start"], Partitioning.by_month("hour_start")
    )


def track_load_arrivals(snapshot_loads: DataFrame, home: StreamHome) -> StreamingQuery:
    """Maintain ``load_arrivals_table``."""
    load_key = ("load_id", "fund", "hour_start")
    load_schema = "load_id bigint, fund string, hour_start timestamp_ntz, lag_days int"
    daily_partitioning = Partitioning.by_day("hour_start")
    rows_table = home.table(
        "rows", f"{load_schema}, ticker string", load_key, daily_partitioning
    )
    # Pre-aggregate per load so a late row updates its hour without rescanning other loads' rows.
    loads_table = home.table(
        "loads", f"{load_schema}, n_rows bigint", load_key[::-1], daily_partitioning
    )
    arrivals_table = load_arrivals_table(home)

    def process_batch(batch_df: DataFrame, batch_id: int, workspace: Workspace) -> None:
        new_rows = batch_df.selectExpr(
            "*",
            "timestampadd(HOUR, hour(received_at), to_timestamp_ntz(to_date(received_at)))"
            " AS hour_start",
            "datediff(to_date(received_at), as_of_date) AS lag_days",
        )
        load_rows = rows_table.add(new_rows, workspace)
        load_stats = load_rows.groupBy(*load_key).agg(F.max("lag_days"), count("*"))
        loads_table.replace(load_stats.toDF(*loads_table.columns), keys=load_rows)
        affected_hours = load_rows.select("hour_start").distinct()
        hourly_stats = (
            loads_table.read_for_update(affected_hours)
            .groupBy("hour_start")
            .agg(*map(expr, ARRIVAL_AGGREGATES))
        )
        arrivals_table.replace(hourly_stats, keys=affected_hours)

    return home.start(snapshot_loads, process_batch)


def latest_changes_table(home: StreamHome) -> KeyedTable:
    """Open the table of positions opened, closed or resized between a fund's two latest dates."""
    schema = (
        "fund string, start_date date, end_date date, ticker string, status string, "
        "shares_delta double, market_value_delta double"
    )
    return home.table("changes", schema, ["fund"])


def track_latest_changes(snapshot_loads: DataFrame, home: StreamHome) -> StreamingQuery:
    """Maintain ``latest_changes_table``, retaining only the two latest dates needed per fund."""
    recent_table = home.table("recent", f"{HOLDINGS_SCHEMA}, load_id bigint", ["fund"])
    changes_table = latest_changes_table(home)

    def process_batch(batch_df: DataFrame, batch_id: int, workspace: Workspace) -> None:
        holdings = workspace.stage(batch_df.select(*recent_table.columns))
        affected_funds = holdings.select("fund").distinct()
        holdings = holdings.unionByName(recent_table.read_for_update(affected_funds))
        latest_loads = holdings.groupBy(*SNAPSHOT_KEY).agg(
            F.max("load_id").alias("load_id")
        )
        latest_two_snapshots = top_n_per_group(
            latest_loads, ["fund"], [desc("as_of_date")], 2, "age"
        )
        recent_holdings = workspace.stage(
            skew_aware_join(
                holdings, latest_two_snapshots, latest_loads.columns, "left_semi"
            ).distinct()
        )
        recent_table.replace(recent_holdings, keys=affected_funds)
        changes_table.replace(change_log(recent_holdings), keys=affected_funds)

    return home.start(snapshot_loads, process_batch)


def outages(home: StreamHome) -> KeyedTable:
    """Open the table of outages: sequences of consecutive runs that failed to fetch a page."""
    return home.table("outages", OUTAGES_SCHEMA, ["page_url"])


def track_outages(
    runs: DataFrame, read_responses: Callable[[], DataFrame], home: StreamHome
) -> StreamingQuery:
    """Maintain the ``outages`` table.

    A page's outages are recomputed from its earliest new run, or from the start of the outage
    that contains a late run. Earlier era partitions are not read.
    """
    schema = f"{OUTAGES_SCHEMA}, last_capture_id bigint, recovered_id bigint"
    outages_table = home.table("outages", schema, ["page_url"])
    runs_table = home.table(
        "runs",
        "page_url string, era_start bigint, capture_id bigint, started_at timestamp_ntz, "
        "page_ok boolean",
        ["page_url", "era_start"],
        Partitioning.by_number("era_start"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int, workspace: Workspace) -> None:
        states = page_states(
            batch_df, prune_by_range(read_responses(), batch_df, "capture_id")
        )
        states = workspace.stage(states)
        lower_bounds = _get_era_lower_bounds(runs_table, states)
        runs_table.add(
            states.withColumn("era_start", _assign_era("capture_id", lower_bounds)),
            workspace,
        )
        existing_outages = workspace.stage(
            outages_table.read_for_update(states.select("page_url").distinct())
        )
        start_ids = workspace.stage(reprocessing_start_ids(existing_outages, states))
        page_eras = start_ids.withColumn("era_start", explode(_id_array(lower_bounds)))
        affected_eras = page_eras.filter(
            col("era_start") >= _assign_era("since", lower_bounds)
        )
        recent_runs = runs_table.read_for_update(affected_eras.drop("since"))
        outages_table.replace(
            extend_outages(existing_outages, recent_runs, start_ids), keys=start_ids
        )

    return home.start(runs, process_batch)


def _get_era_lower_bounds(runs_table: KeyedTable, states: DataFrame) -> list[int]:
    """Return the lower id bound of each era partition, including new ones needed for ``states``.

    A new era starts above all stored ids, so a run never changes partition, even on replay.
    """
    runs_table.recover()
    lower_bounds = sorted({MIN_ID, *map(int, runs_table.partitions())})
    last_partition = runs_table.read_partition(str(lower_bounds[-1]))
    n_stored, max_stored_id = last_partition.agg(
        count("*"), F.max("capture_id")
    ).first()
    max_stored_id = max_stored_id if n_stored else lower_bounds[-1]
    newer_runs = states.filter(col("capture_id") > max_stored_id)
    n_newer = newer_runs.count()
    split_offsets = range(max(RUNS_PER_ERA - n_stored, 0), n_newer, RUNS_PER_ERA)
    if not split_offsets:
        return lower_bounds
    quantiles = [(offset + 0.5) / n_newer for offset in split_offsets]
    split_ids = newer_runs.agg(percentile_approx("capture_id", quantiles)).first()[0]
    # Percentiles are computed as doubles, which can round a very large id down.
    return lower_bounds + sorted(
        {split_id for split_id in split_ids if split_id > max_stored_id}
    )


def _assign_era(id_column: str, starts: Sequence[int]) -> Column:
    return array_max(F.filter(_id_array(starts), lambda start: start <= col(id_column)))


def _id_array(ids: Sequence[int]) -> Column:
    return split(lit(" ".join(map(str, ids))), " ").cast("array<bigint>")
