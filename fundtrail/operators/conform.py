"""Map source tables with varying headers to the five canonical position fields.

``raw_tables`` has one row per source table with its ``header_levels``, and ``raw_rows`` holds the
tables' ``cells``. Headers are resolved once per table; cells are then read by column index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_sort,
    col,
    count,
    expr,
    get,
    lit,
    min_by,
    posexplode,
    struct,
    transform,
)

from fundtrail.functions import headers
from fundtrail.functions.arrays import with_columns_no_pushdown
from fundtrail.functions.dates import parse_date
from fundtrail.functions.text import MISSING_TOKENS, null_if_missing
from fundtrail.operators.joins import skew_aware_join
from fundtrail.operators.ranking import with_lag_columns
from fundtrail.schemas import POSITION_FIELDS

TABLE_KEY = ("source_id", "table_idx")
FIELD_COLUMNS = tuple(f"{field}_col" for field in POSITION_FIELDS)


def flatten_headers(raw_tables: DataFrame) -> DataFrame:
    """Flatten ``header_levels`` into ``headers``, one string per column. Must run first."""
    flat_headers = transform("header_levels", headers.flatten_header)
    return raw_tables.withColumn("headers", flat_headers).drop("header_levels")


def normalize_headers(tables: DataFrame) -> DataFrame:
    """Return one row per column, with its ``header`` and normalized ``header_key``."""
    columns = tables.select(
        *TABLE_KEY, posexplode("headers").alias("col_idx", "header")
    )
    return columns.withColumn("header_key", headers.header_key(col("header")))


def select_position_tables(tables: DataFrame) -> DataFrame:
    """Select each source's first table with a ticker column, and add ``n_tables``.

    Falls back to the source's first table if none has a ticker column.
    """
    flagged = tables.withColumn("has_ticker", headers.has_ticker_column(col("headers")))
    table_struct = struct(*(name for name in flagged.columns if name != "source_id"))
    sort_key = expr("struct(NOT has_ticker, table_idx)")
    return (
        flagged.groupBy("source_id")
        .agg(
            min_by(table_struct, sort_key).alias("table"), count("*").alias("n_tables")
        )
        .select("source_id", "table.*", "n_tables")
    )


def resolve_aliases(tables: DataFrame) -> DataFrame:
    """Add the header ``keys``, each ``<field>_col`` index and the ``missing`` required fields."""
    with_keys = tables.withColumn(
        "keys", headers.deduplicated_header_keys(col("headers"))
    )
    with_indices = with_columns_no_pushdown(
        with_keys, headers.field_column_indices(col("keys"))
    )
    return with_indices.withColumn("missing", headers.missing_fields())


def project_canonical(
    resolved_tables: DataFrame,
    raw_rows: DataFrame,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Project rows to five unparsed string fields, skipping tables that lack a required field."""
    valid_tables = resolved_tables.filter("size(missing) = 0").select(
        *TABLE_KEY, "fund", *FIELD_COLUMNS
    )
    fields = (
        null_if_missing(expr(f"get(cells, {field}_col)"), missing_tokens).alias(field)
        for field in POSITION_FIELDS
    )
    return skew_aware_join(raw_rows, valid_tables, TABLE_KEY).select(
        "source_id", "row_idx", "fund", *fields
    )


def content_dates(tables: DataFrame, raw_rows: DataFrame) -> DataFrame:
    """Add the ``content_date`` parsed from each table and the ``date_key`` of its source column.

    Only the first non-missing cell of a date column is read. If it does not parse as a date, the
    next date column is tried, never the next row.
    """
    date_indices = headers.date_column_indices(
        headers.deduplicated_header_keys(col("headers"))
    )
    candidates = tables.select(
        *TABLE_KEY, posexplode(date_indices).alias("preference", "col_idx")
    ).filter("col_idx IS NOT NULL")
    content_dates = (
        skew_aware_join(raw_rows, candidates, TABLE_KEY)
        .withColumn("cell", null_if_missing(expr("get(cells, col_idx)")))
        .filter("cell IS NOT NULL")
        .groupBy(*TABLE_KEY, "preference")
        .agg(min_by("cell", "row_idx").alias("cell"))
        .withColumn("day", parse_date(col("cell")))
        .groupBy(*TABLE_KEY)
        .agg(expr("min(if(day IS NULL, NULL, struct(preference, day))) AS best"))
        .select(
            *TABLE_KEY,
            col("best.day").alias("content_date"),
            get(lit(headers.DATE_KEYS), col("best.preference")).alias("date_key"),
        )
    )
    return tables.join(content_dates, list(TABLE_KEY), "left")


def header_layout_changes(position_tables: DataFrame) -> DataFrame:
    """Detect schema drift: sources whose header key set differs from the fund's previous source."""
    keys = transform("headers", headers.header_key)
    layout = array_sort(array_distinct(array_remove(keys, "")))
    layouts = with_lag_columns(
        position_tables.select("source_id", "fund", layout.alias("layout")),
        ["fund"],
        ["source_id"],
        {"previous_source_id": "source_id", "previous_layout": "layout"},
    )
    return layouts.filter("layout != previous_layout").selectExpr(
        "source_id",
        "fund",
        "previous_source_id",
        "array_except(layout, previous_layout) AS added_keys",
        "array_except(previous_layout, layout) AS dropped_keys",
    )
