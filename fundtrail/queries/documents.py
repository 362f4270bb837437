"""Queries for each step of parsing archive files, captured responses and raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundtrail.operators import conform
from fundtrail.sources import archive, captures
from fundtrail.sources.tables import read_table, read_tables


def scan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loadable archive files in backfill order."""
    return archive.scan_files(read_table(spark, data_dir, "archive_files"))


def filename_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the as-of date from each archive filename."""
    return archive.filename_dates(read_table(spark, data_dir, "archive_files"))


def detect_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the header row of each CSV file."""
    return archive.detect_header_rows(read_table(spark, data_dir, "archive_files"))


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records of all CSV files into string cells."""
    return archive.scan_csv(read_table(spark, data_dir, "archive_files"))


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rows of all workbook sheets into string cells."""
    return archive.scan_workbooks(read_table(spark, data_dir, "archive_files"))


def scan_html_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rows of all HTML tables in the captured pages into string cells."""
    return captures.scan_html_tables(read_table(spark, data_dir, "captures"))


def extract_csv_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first CSV link from each captured page as an absolute URL."""
    return captures.extract_csv_links(*_read_capture_tables(spark, data_dir))


def extract_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the fund identifier for each capture run."""
    return captures.extract_funds(*_read_capture_tables(spark, data_dir))


def filter_feed_by_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each captured feed to the records for the run's fund."""
    return captures.filter_feed_by_fund(*_read_capture_tables(spark, data_dir))


def choose_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the response to read positions from for each capture run."""
    selected_sources = captures.choose_sources(*_read_capture_tables(spark, data_dir))
    return selected_sources.select("capture_id", "fund", "source", "error")


def flatten_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each raw table's multi-level headers into a single level."""
    return _read_flattened_tables(spark, data_dir).select(*conform.TABLE_KEY, "headers")


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header and normalized key for each raw table column."""
    return conform.normalize_headers(_read_flattened_tables(spark, data_dir))


def pick_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the positions table for each source."""
    position_tables = conform.select_position_tables(
        _read_flattened_tables(spark, data_dir)
    )
    return position_tables.select(*conform.TABLE_KEY, "has_ticker", "n_tables")


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the five position fields to columns in each raw table."""
    resolved = conform.resolve_aliases(_read_flattened_tables(spark, data_dir))
    return resolved.select(*conform.TABLE_KEY, *conform.FIELD_COLUMNS, "missing")


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source's positions table for required fields and list any that are missing."""
    return _resolve_source_columns(spark, data_dir).selectExpr(
        "source_id", "fund", "size(missing) = 0 AS is_complete", "missing"
    )


def project_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the rows of each source's positions table onto the canonical five-field schema."""
    raw_rows = read_table(spark, data_dir, "raw_rows")
    return conform.project_canonical(_resolve_source_columns(spark, data_dir), raw_rows)


def content_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the as-of date from each raw table's cells."""
    dated_tables = conform.content_dates(
        _read_flattened_tables(spark, data_dir), read_table(spark, data_dir, "raw_rows")
    )
    return dated_tables.select(*conform.TABLE_KEY, "content_date", "date_key")


def header_layout_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: sources whose columns differ from the fund's previous source."""
    return conform.header_layout_changes(
        conform.select_position_tables(_read_flattened_tables(spark, data_dir))
    )


def _read_capture_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "capture_runs", "captures")


def _read_flattened_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.flatten_headers(read_table(spark, data_dir, "raw_tables"))


def _resolve_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.resolve_aliases(
        conform.select_position_tables(_read_flattened_tables(spark, data_dir))
    )
