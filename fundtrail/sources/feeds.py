"""Process sponsors' multi-fund feeds. A load consists of one fund's lines within a delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, upper, when

from fundtrail.functions.dates import parse_date
from fundtrail.functions.text import null_if_missing
from fundtrail.operators import cleaning
from fundtrail.operators.cleaning import DEFAULT_SENTINELS, SentinelValues
from fundtrail.operators.joins import skew_aware_join, split_by_bloom_filter
from fundtrail.operators.loads import StagedLoads, LoadSpec, resolve_load_errors
from fundtrail.storage.workspace import Workspace, small_splits

LOAD_KEY = ("delivery_id", "fund")
DELIVERY_LOAD_SPEC = LoadSpec(key=LOAD_KEY, precedence="delivery_id")

RAW_COLUMNS = (
    "date_text",
    "account",
    "stock_ticker",
    "security_name",
    "shares",
    "market_value",
    "weightings",
)


def normalize_feed_lines(
    feed_lines: DataFrame,
    tracked_funds: DataFrame | None = None,
    repeated: DataFrame | None = None,
) -> DataFrame:
    """Rename feed columns to the canonical field names and deduplicate the lines.

    ``fund`` is the uppercased, untrimmed account, or null if the account is missing. If
    ``tracked_funds`` is given, lines of other funds are dropped before deduplication. Passing the
    result of ``find_duplicate_line_keys`` as ``repeated`` limits the deduplication shuffle to lines
    with those keys, plus a few Bloom filter false positives.
    """
    if repeated is None:
        return _with_fund(feed_lines, tracked_funds).distinct()
    possible_duplicates, unique_lines = (
        _with_fund(df, tracked_funds)
        for df in split_by_bloom_filter(feed_lines, repeated)
    )
    return possible_duplicates.distinct().unionByName(unique_lines)


def find_duplicate_line_keys(feed_lines: DataFrame) -> DataFrame:
    """Return the (``delivery_id``, ``line_no``) keys that occur more than once."""
    return (
        feed_lines.groupBy("delivery_id", "line_no")
        .count()
        .filter("count > 1")
        .drop("count")
    )


def parse_load_lines(
    feed_lines: DataFrame,
    tracked_funds: DataFrame | None = None,
    sentinels: SentinelValues = DEFAULT_SENTINELS,
    repeated: DataFrame | None = None,
) -> DataFrame:
    """Parse the lines with a non-null ``fund``, restricted to ``tracked_funds`` if given."""
    lines = normalize_feed_lines(feed_lines, tracked_funds, repeated)
    return cleaning.parse_lines(lines.filter("fund IS NOT NULL"), sentinels)


def assign_dates(lines: DataFrame) -> DataFrame:
    """Return each load's ``as_of_date``.

    Uses the first non-missing date cell, falling back to the date of the earliest ``received_at``.
    """
    dated_loads = _with_as_of_date(lines.groupBy(*LOAD_KEY).agg(*_date_aggregates()))
    return dated_loads.select(*LOAD_KEY, "as_of_date", "from_content")


def aggregate_load_lines(lines: DataFrame) -> DataFrame:
    """Aggregate parsed lines by load and ticker, keeping the columns needed to date each load."""
    return cleaning.aggregate_by_ticker(lines, LOAD_KEY, *_date_aggregates())


def validate_feed_loads(ticker_totals: DataFrame) -> DataFrame:
    """Return the as-of date and validation result of each aggregated load."""
    date_aggs = {name: F.min(name) for name in ("date_cell", "received_at")}
    dated_loads = _with_as_of_date(
        cleaning.validate_aggregated_loads(ticker_totals, LOAD_KEY, **date_aggs)
    )
    return resolve_load_errors(
        dated_loads.withColumn("error", lit(None).cast("string")), DELIVERY_LOAD_SPEC
    )


def stage_feed_loads(
    feed_lines: DataFrame,
    tracked_funds: DataFrame | None,
    sentinels: SentinelValues,
    workspace: Workspace,
) -> StagedLoads:
    """Stage the tracked funds' aggregated lines and the validation result of each load."""
    # Stage the funds first so Spark knows this side of the join is small before shuffling lines.
    funds = (
        None
        if tracked_funds is None
        else workspace.stage(tracked_funds.select("fund").distinct())
    )
    with small_splits(workspace.spark):
        duplicate_keys = workspace.stage(find_duplicate_line_keys(feed_lines))
        ticker_totals = workspace.stage(
            aggregate_load_lines(
                parse_load_lines(feed_lines, funds, sentinels, duplicate_keys)
            )
        )
        return StagedLoads(
            DELIVERY_LOAD_SPEC,
            ticker_totals,
            workspace.stage(validate_feed_loads(ticker_totals)),
        )


def get_discarded_feed_lines(
    feed_lines: DataFrame, sentinels: SentinelValues, workspace: Workspace
) -> DataFrame:
    """Return each distinct line discarded during cleaning, with its raw cells and ``reason``."""
    lines_with_raw = normalize_feed_lines(
        feed_lines.withColumn("raw", struct(*RAW_COLUMNS))
    )
    lines = workspace.stage(cleaning.parse_lines(lines_with_raw, sentinels))
    no_account_lines = lines.filter("fund IS NULL").withColumn(
        "reason", lit("no_account")
    )
    discarded = cleaning.discarded_lines(lines.filter("fund IS NOT NULL"), LOAD_KEY)
    return no_account_lines.unionByName(discarded).select(
        "delivery_id", "line_no", "received_at", "raw.*", "reason"
    )


def _with_fund(feed_lines: DataFrame, tracked_funds: DataFrame | None) -> DataFrame:
    lines = feed_lines.withColumn("fund", upper(null_if_missing(col("account"))))
    if tracked_funds is not None:
        lines = skew_aware_join(
            lines, tracked_funds.select("fund").distinct(), ["fund"], "left_semi"
        )
    column_mapping = {
        "stock_ticker": "ticker",
        "security_name": "name",
        "weightings": "weight",
    }
    return lines.drop("account").withColumnsRenamed(column_mapping)


def _date_aggregates() -> list[Column]:
    """Return aggregates for the first non-missing date cell and the earliest ``received_at``."""
    has_date_text = null_if_missing(col("date_text")).isNotNull()
    return [
        F.min(when(has_date_text, struct("line_no", "date_text"))).alias("date_cell"),
        F.min("received_at").alias("received_at"),
    ]


def _with_as_of_date(loads: DataFrame) -> DataFrame:
    return loads.withColumn(
        "content_date", parse_date(col("date_cell.date_text"))
    ).selectExpr(
        "*",
        "coalesce(content_date, to_date(received_at)) AS as_of_date",
        "content_date IS NOT NULL AS from_content",
    )
