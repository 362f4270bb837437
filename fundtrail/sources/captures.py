"""Readers for the responses from scheduled capture runs: a page, its linked CSV and a feed."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    exists,
    expr,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    nullif,
    regexp_extract,
    size,
    struct,
    to_date,
    transform,
    upper,
    when,
    zeroifnull,
)

from fundtrail.functions import delimited
from fundtrail.functions.arrays import bind, pad_with_nulls
from fundtrail.functions.headers import (
    flatten_header,
    has_ticker_column,
    single_row_headers,
)
from fundtrail.functions.text import trim_whitespace
from fundtrail.functions.urls import resolve_url
from fundtrail.operators.loads import LoadSpec
from fundtrail.sources import html_cells
from fundtrail.sources.documents import (
    apply_decoder,
    split_csv_documents,
    repartition_if_skewed,
)

SOURCES = ("linked_csv", "feed", "page")

# Matches a quoted href value that contains ".csv".
CSV_HREF_PATTERN = r"""(?i)href=["'](?=[^"']+?\.csv)([^"']++)["']"""
# The script variable that holds the fund name on a page.
FUND_VARIABLE = "FundName"
# Exact header names of the feed column that identifies each record's fund, in priority order.
ACCOUNT_HEADERS = ["Account", "Account Ticker", "Fund Ticker"]

RUN_LOAD_SPEC = LoadSpec(
    key=("capture_id",), precedence="capture_id", details=("source",)
)


def get_successful_pages(captures: DataFrame) -> DataFrame:
    """Return the successfully captured pages. The body of a failed response is never read."""
    return captures.filter("ok AND kind = 'page'")


def extract_csv_links(runs: DataFrame, captures: DataFrame) -> DataFrame:
    """Extract each run's first CSV link as a raw ``href`` and an absolute ``csv_url``."""
    links = get_successful_pages(captures).select(
        "capture_id", _extract_csv_href(col("body")).alias("href")
    )
    csv_url = resolve_url(col("page_url"), col("href"))
    return runs.join(links, "capture_id", "left").select(
        "capture_id", "href", csv_url.alias("csv_url")
    )


def extract_funds(
    runs: DataFrame, captures: DataFrame, variable: str = FUND_VARIABLE
) -> DataFrame:
    """Extract each run's fund from its page's script, falling back to the run's default fund."""
    page_funds = get_successful_pages(captures).select(
        "capture_id", _extract_fund_name(col("body"), variable).alias("named")
    )
    return runs.join(page_funds, "capture_id", "left").select(
        "capture_id",
        _resolve_fund().alias("fund"),
        isnotnull("named").alias("from_page"),
    )


def filter_feed_by_fund(runs: DataFrame, captures: DataFrame) -> DataFrame:
    """Filter each run's feed to the records of its fund, preserving the original row indices."""
    feeds = _join_run_responses(runs, captures, FUND_VARIABLE).selectExpr(
        "capture_id", "fund", "account_col", "feed_body AS text"
    )
    return (
        split_csv_documents(feeds, "capture_id")
        .withColumn("feed", delimited.parse_csv(col("text")))
        .withColumn("width", expr("size(get(feed, 0))"))
        .selectExpr("*", "posexplode_outer(feed) AS (at, cells)")
        .filter((col("at") > 0) & _is_fund_record(col("cells")))
        .select(
            "capture_id",
            "fund",
            expr("first_line_no + at AS row_idx"),
            pad_with_nulls(col("cells"), col("width")).alias("cells"),
        )
    )


def scan_html_tables(captures: DataFrame) -> DataFrame:
    """Return the rows of every HTML table in the successfully captured pages.

    A page whose row or column spans are too large to expand produces one row with null ``cells``.
    """
    placeholder = expr("array(struct(0, array(NULL)))").cast(html_cells.TABLES_SCHEMA)
    return (
        repartition_if_skewed(get_successful_pages(captures))
        .select(
            "capture_id",
            inline_outer(coalesce(_parse_page_tables(col("body")), placeholder)),
        )
        .selectExpr("capture_id", "table_idx", "posexplode(rows) AS (at, row)")
        .selectExpr("capture_id", "table_idx", "bigint(at) AS row_idx", "row.*")
    )


def choose_sources(
    runs: DataFrame, captures: DataFrame, variable: str = FUND_VARIABLE
) -> DataFrame:
    """Add each run's ``fund`` and either its ``source`` or its ``error``.

    A linked CSV always takes precedence, with no fallback if its download failed. Without a link,
    the feed is used if it has records for the fund. The page's HTML tables are parsed only as a
    last resort. CSV parsing is deferred to a later step.
    """
    feed_body = col("feed_body")
    choice = col("choice")
    accounts = delimited.distinct_column_values(feed_body, zeroifnull("account_col"))
    csv_choice = (
        when(col("has_link"), expr("if(linked_csv_ok, 'linked_csv', 'link_failed')"))
        .when(col("feed_ok") & ~delimited.is_parseable_csv(feed_body), "unreadable")
        .when(exists(accounts, _is_fund_account), "feed")
    )
    page_fallback_sql = """coalesce(choice, CASE WHEN page_tables IS NULL THEN 'unreadable'
                                         WHEN size(page_tables) > 0 THEN 'page'
                                         ELSE 'no_source' END)"""
    is_source = choice.isin(*SOURCES)
    return (
        _join_run_responses(runs, captures, variable)
        .withColumn("choice", csv_choice)
        .withColumn(
            "page_tables",
            _parse_page_tables(expr("if(choice IS NULL, page_body, NULL)")),
        )
        .withColumn("choice", expr(page_fallback_sql))
        .withColumns(
            {"source": when(is_source, choice), "error": when(~is_source, choice)}
        )
    )


def read_run_documents(
    runs: DataFrame,
    captures: DataFrame,
    date_override: date | None = None,
    variable: str = FUND_VARIABLE,
) -> DataFrame:
    """Parse each run's selected source into documents, splitting long CSV text into chunks.

    As-of date precedence: the job's override, the run's override, the date in the table, then the
    run's start date.
    """
    run_sources = choose_sources(runs, captures, variable).select(
        *RUN_LOAD_SPEC.labels,
        "error",
        "page_tables",
        expr("if(source = 'feed', account_col, NULL) AS account_col"),
        coalesce(lit(date_override), "date_override").alias("given_date"),
        to_date("started_at").alias("default_date"),
        expr(
            "decode(source, 'feed', feed_body, 'linked_csv', linked_csv_body) AS text"
        ),
    )
    csv_table = bind(delimited.parse_csv(col("text")), _build_fund_table)
    page_table = when(
        col("source") == "page", _select_positions_table(col("page_tables"))
    )
    return (
        split_csv_documents(run_sources, "capture_id")
        .withColumn("table", page_table.otherwise(csv_table))
        .select(
            *RUN_LOAD_SPEC.labels,
            *("table.*", "first_line_no", "given_date", "default_date"),
            expr(
                "coalesce(error, if(table.rows IS NULL, 'unreadable', NULL)) AS error"
            ),
        )
    )


def account_column(header: Column) -> Column:
    """Return the zero-based index of a feed's account column (leftmost if duplicated), or null."""
    account_header = get(array_intersect(lit(ACCOUNT_HEADERS), header), 0)
    return (array_position(header, account_header) - 1).cast("int")


def _join_run_responses(
    runs: DataFrame, captures: DataFrame, variable: str
) -> DataFrame:
    """Return one row per run with its ``fund``, its responses and its feed's ``account_col``.

    A union and aggregation combine each run with its responses (at most three), using one shuffle
    and a single scan of the bodies.
    """
    feed_body = col("feed_body")
    linked_csv_body = col("linked_csv_body")
    responses = (
        captures.filter("ok")
        .selectExpr(
            "capture_id",
            *(f"kind = '{kind}' AS {kind}_ok" for kind in SOURCES),
            *(f"if(kind = '{kind}', body, NULL) AS {kind}_body" for kind in SOURCES),
        )
        .withColumns(
            {
                "has_link": _extract_csv_href(col("page_body")).isNotNull(),
                "named": _extract_fund_name(col("page_body"), variable),
                "feed_body": delimited.strip_bom(feed_body),
                "linked_csv_body": delimited.strip_bom(linked_csv_body),
            }
        )
        .withColumn("page_body", expr("if(has_link, NULL, page_body)"))
    )
    combined = runs.unionByName(responses, allowMissingColumns=True)
    return (
        repartition_if_skewed(combined, "capture_id")
        .groupBy("capture_id")
        .agg(
            *(
                expr(f"max({name}) AS {name}")
                for name in combined.columns
                if name != "capture_id"
            )
        )
        .filter("started_at IS NOT NULL")
        .withColumns(
            {
                "fund": _resolve_fund(),
                "account_col": bind(delimited.parse_header(feed_body), account_column),
            }
        )
    )


def _extract_csv_href(html: Column) -> Column:
    return nullif(regexp_extract(html, CSV_HREF_PATTERN, 1), lit(""))


def _extract_fund_name(html: Column, variable: str) -> Column:
    assignment_pattern = rf"""(?U){re.escape(variable)}\s*+=\s*+["']([^"']++)["']"""
    return nullif(trim_whitespace(regexp_extract(html, assignment_pattern, 1)), lit(""))


def _resolve_fund() -> Column:
    return upper(coalesce("named", "default_fund"))


def _is_fund_account(account: Column) -> Column:
    """Return whether the uppercased, untrimmed account matches the run's fund.

    A feed with no account column is treated as a single-fund feed, so every record matches.
    """
    return isnull("account_col") | (upper(account) == col("fund"))


def _is_fund_record(cells: Column) -> Column:
    return _is_fund_account(get(cells, col("account_col")))


def _parse_page_tables(html: Column) -> Column:
    """Parse a page's HTML tables, returning null if the page is too large.

    Only HTML that contains a table tag is sent to the Python UDF.
    """
    filtered_html = when(html.rlike("(?i)<table"), html).otherwise("")
    return apply_decoder(
        html_cells.read_tables, html_cells.TABLES_SCHEMA, filtered_html
    )


def _table_struct(headers: Column, rows: Column) -> Column:
    return struct(headers.alias("headers"), rows.alias("rows"))


def _build_fund_table(records: Column) -> Column:
    rows = F.filter(records, lambda cells, idx: (idx > 0) & _is_fund_record(cells))
    return _table_struct(single_row_headers(get(records, 0)), rows)


def _select_positions_table(page_tables: Column) -> Column:
    """Return the page's first table with a ticker column, falling back to its first table."""

    def flatten_header_rows(header_rows: Column) -> Column:
        width = zeroifnull(array_max(transform(header_rows, lambda cells: size(cells))))
        return transform(
            array_repeat(lit(0), width),
            lambda _, idx: flatten_header(
                transform(header_rows, lambda cells: get(cells, idx))
            ),
        )

    def split_header_and_body(rows: Column) -> Column:
        header_rows = F.filter(rows, lambda row: row["is_header"])["cells"]
        body_rows = F.filter(rows, lambda row: ~row["is_header"])["cells"]
        return _table_struct(bind(header_rows, flatten_header_rows), body_rows)

    def select_table(tables: Column) -> Column:
        ticker_tables = F.filter(
            tables, lambda table: has_ticker_column(table["headers"])
        )
        return coalesce(get(ticker_tables, 0), get(tables, 0))

    return bind(transform(page_tables["rows"], split_header_and_body), select_table)
