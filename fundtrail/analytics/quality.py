"""Data quality checks for stored snapshots and pending restatements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    expr,
    lag,
    lead,
    sort_array,
    struct,
    try_divide,
    when,
)

from fundtrail.functions.amounts import stable_sum
from fundtrail.operators.cleaning import MISSING_NAME
from fundtrail.operators.diffing import diff_consecutive
from fundtrail.operators.joins import skew_aware_join
from fundtrail.operators.ranking import with_group_median
from fundtrail.operators.snapshots import fund_window
from fundtrail.schemas import PAIR_KEY, SNAPSHOT_KEY
from fundtrail.storage.workspace import materialize

# Weights should add up to about 100.
WEIGHT_SUM_RANGE = (98, 102)
# Two prices or values are considered approximately equal if their ratio is in this range.
STABLE_VALUE_RATIO_RANGE = (0.8, 1.25)
# Share ratios at or beyond these thresholds may indicate a split or a reverse split.
SPLIT_RATIO = 1.8
REVERSE_SPLIT_RATIO = 0.55


def snapshot_health(holdings: DataFrame) -> DataFrame:
    """Flag snapshots that are stale, lost over half their positions or have a bad weight sum.

    A snapshot is stale if it duplicates the previous one. Snapshots are compared by a 128-bit
    fingerprint to avoid shuffling individual positions.
    """
    fingerprint = struct(
        F.count("*"),
        *(
            expr(f"bit_xor(xxhash64({seed}, ticker, shares, market_value))")
            for seed in (1, 2)
        ),
    )
    window = fund_window()
    count = col("holdings_count")
    return (
        holdings.groupBy(*SNAPSHOT_KEY)
        .agg(
            F.count("*").alias("holdings_count"),
            count_if(col("name") == MISSING_NAME).alias("n_unnamed"),
            F.round(stable_sum("weight"), 4).alias("weight_sum"),
            fingerprint.alias("content"),
        )
        .withColumns(
            {
                "weights_off": ~col("weight_sum").between(*WEIGHT_SUM_RANGE),
                "is_stale": col("content").eqNullSafe(lag("content").over(window)),
                "is_shrunk": 2 * count < lag(count, default=0).over(window),
            }
        )
        .drop("content")
    )


def missing_snapshots(holdings: DataFrame) -> DataFrame:
    """Find gaps in each fund's history: date ranges where only other funds have snapshots."""
    snapshots = holdings.select(*SNAPSHOT_KEY).distinct()
    # Collecting all dates into one sorted array is safe, as its size is bounded by the calendar.
    calendar = (
        snapshots.agg(sort_array(collect_set("as_of_date")).alias("days"))
        .selectExpr("days", "posexplode(days) AS (day_no, as_of_date)")
        .selectExpr(
            "as_of_date",
            "day_no",
            "get(days, day_no - 1) AS day_before",
            "get(days, day_no + 1) AS day_after",
        )
    )
    window = fund_window()
    n_missing = lead("day_no").over(window) - col("day_no") - 1
    return (
        skew_aware_join(snapshots, calendar, ["as_of_date"])
        .select(
            "fund",
            col("day_after").alias("gap_start"),
            lead("day_before").over(window).alias("gap_end"),
            n_missing.cast("bigint").alias("n_missing"),
        )
        .filter("n_missing > 0")
    )


def price_outliers(holdings: DataFrame, min_funds: int = 3) -> DataFrame:
    """Find positions priced far from the exact cross-fund median for their ticker and date."""
    quote_key = ["as_of_date", "ticker"]
    prices = holdings.filter("shares > 0 AND market_value > 0").selectExpr(
        "fund", *quote_key, "market_value / shares AS price"
    )
    low, high = STABLE_VALUE_RATIO_RANGE
    return (
        with_group_median(prices, quote_key, "price")
        .withColumnsRenamed({"median": "median_price", "n_values": "n_funds"})
        .filter(col("n_funds") >= min_funds)
        .filter(
            ~col("price").between(low * col("median_price"), high * col("median_price"))
        )
        .select(*prices.columns, "median_price", "n_funds")
    )


def classify_split(share_ratio: Column, value_ratio: Column) -> Column:
    """Return ``split`` or ``reverse_split`` for a large share change at stable value, else null."""
    split_type = when(share_ratio >= SPLIT_RATIO, "split").when(
        share_ratio <= REVERSE_SPLIT_RATIO, "reverse_split"
    )
    return when(value_ratio.between(*STABLE_VALUE_RATIO_RANGE), split_type)


def split_suspects(holdings: DataFrame) -> DataFrame:
    """Find likely stock splits: positions with a large share change but a stable market value."""
    split_type = classify_split(col("share_ratio"), col("value_ratio"))
    return (
        diff_consecutive(holdings)
        .filter("start_shares > 0 AND end_shares > 0 AND start_market_value > 0")
        .withColumns(
            {
                "share_ratio": try_divide("end_shares", "start_shares"),
                "value_ratio": try_divide("end_market_value", "start_market_value"),
            }
        )
        .select(
            *PAIR_KEY, "ticker", split_type.alias("kind"), "share_ratio", "value_ratio"
        )
        .filter("kind IS NOT NULL")
    )


def restatement_audit(holdings: DataFrame, snapshot_loads: DataFrame) -> DataFrame:
    """Return the rows the latest pending loads would insert, delete or update in stored snapshots."""
    audited_columns = ("name", "shares", "market_value")
    latest_loads = snapshot_loads.groupBy(*SNAPSHOT_KEY).agg(
        F.max("load_id").alias("load_id")
    )
    # Materialize the few restated snapshot keys so they can filter the history without shuffling it.
    restated_keys = materialize(
        latest_loads.join(holdings.select(*SNAPSHOT_KEY).distinct(), list(SNAPSHOT_KEY))
    )

    def select_restated(df: DataFrame, join_keys: list[str], alias: str) -> DataFrame:
        matched = skew_aware_join(df, restated_keys, join_keys, "left_semi")
        return matched.select(
            *SNAPSHOT_KEY, "ticker", struct(*audited_columns).alias(alias)
        )

    old = select_restated(holdings, [*SNAPSHOT_KEY], "old")
    new = select_restated(snapshot_loads, [*SNAPSHOT_KEY, "load_id"], "new").distinct()
    return (
        old.join(new, [*SNAPSHOT_KEY, "ticker"], "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            *SNAPSHOT_KEY,
            "ticker",
            """CASE WHEN old IS NULL THEN 'insert'
                    WHEN new IS NULL THEN 'delete'
                    ELSE 'update' END AS action""",
            *(
                f"{side}.{field} AS {side}_{field}"
                for field in audited_columns
                for side in ("old", "new")
            ),
        )
    )
