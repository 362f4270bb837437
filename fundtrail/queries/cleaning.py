"""Queries that apply the cleaning rules to feed lines, individually and end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundtrail.operators import cleaning
from fundtrail.plans import ingest
from fundtrail.queries.sandbox import new_temp_path
from fundtrail.schemas import AMOUNT_COLUMNS, POSITION_FIELDS
from fundtrail.sources import feeds
from fundtrail.sources.feeds import LOAD_KEY
from fundtrail.sources.tables import read_table
from fundtrail.storage.workspace import materialize

LINE_KEY = ("delivery_id", "line_no")
IDENTIFIER_COLUMNS = ("stock_ticker", "security_name")
RAW_AMOUNT_COLUMNS = ("shares", "market_value", "weightings")


def clean_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned ticker and name for each position line."""
    lines = cleaning.clean_identifiers(
        feeds.normalize_feed_lines(_feed(spark, data_dir, *IDENTIFIER_COLUMNS))
    )
    return cleaning.drop_junk_rows(lines).select(*LINE_KEY, "ticker", "name")


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's shares, market value and weight as numbers."""
    lines = feeds.normalize_feed_lines(_feed(spark, data_dir, *RAW_AMOUNT_COLUMNS))
    return cleaning.parse_amounts(lines).select(*LINE_KEY, *AMOUNT_COLUMNS)


def drop_junk_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's parsed lines, excluding total, footnote and blank lines."""
    return cleaning.drop_junk_rows(_read_load_lines(spark, data_dir)).select(
        *LINE_KEY, "fund", *POSITION_FIELDS
    )


def impute_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplied or imputed weight for each complete line."""
    return _read_complete_lines(spark, data_dir).select(
        *LINE_KEY, "fund", "market_value", "weight", "imputed"
    )


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines used in validation: those with all three amounts after weight imputation."""
    return _read_complete_lines(spark, data_dir).select(
        *LINE_KEY, "fund", *POSITION_FIELDS
    )


def dedupe_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the last complete line per load and ticker, even for loads that fail validation."""
    positions = cleaning.dedupe_positions(
        _read_complete_lines(spark, data_dir), LOAD_KEY
    )
    return positions.select(*LOAD_KEY, "ticker", "line_no")


def assign_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's as-of date and whether it was stated in the load's lines."""
    lines = feeds.normalize_feed_lines(
        _feed(spark, data_dir, "date_text", "received_at")
    )
    return feeds.assign_dates(lines.filter("fund IS NOT NULL"))


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's validation result with a breakdown of its line counts."""
    return cleaning.validate_loads(_read_load_lines(spark, data_dir), LOAD_KEY).drop(
        "total_value"
    )


def clean_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned positions of every load that passes validation."""
    positions = cleaning.clean_loads(
        materialize(_read_load_lines(spark, data_dir)), LOAD_KEY
    )
    return positions.select(*LOAD_KEY, "ticker", "line_no", "name", *AMOUNT_COLUMNS)


def quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line discarded during cleaning, with the reason."""
    feed_lines = read_table(spark, data_dir, "feed_lines")
    discarded_lines = ingest.quarantine_feed_lines(feed_lines, new_temp_path(spark))
    return discarded_lines.select(
        *LINE_KEY, "account", "stock_ticker", "security_name", "reason"
    )


def _feed(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read only the required feed columns, since deduplication would read and shuffle them all."""
    return read_table(spark, data_dir, "feed_lines").select(
        *LINE_KEY, "account", *columns
    )


def _read_load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.parse_load_lines(
        _feed(spark, data_dir, *IDENTIFIER_COLUMNS, *RAW_AMOUNT_COLUMNS)
    )


def _read_complete_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = materialize(_read_load_lines(spark, data_dir))
    return cleaning.select_complete_lines(
        lines, cleaning.validate_loads(lines, LOAD_KEY), LOAD_KEY
    )
