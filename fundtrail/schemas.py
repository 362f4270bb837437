"""Schemas and key columns of the input tables."""

# A snapshot is all positions of one fund on one date. It is always replaced as a unit.
SNAPSHOT_KEY = ("fund", "as_of_date")

# Identifies a comparison between two snapshots of the same fund.
PAIR_KEY = ("fund", "start_date", "end_date")

AMOUNT_COLUMNS = ("shares", "market_value", "weight")
POSITION_FIELDS = ("ticker", "name", *AMOUNT_COLUMNS)
POSITION_COLUMNS = (*SNAPSHOT_KEY, *POSITION_FIELDS)

# market_value is in dollars and weight in percentage points, so 5.0 means 5%.
HOLDINGS_SCHEMA = (
    "fund string, as_of_date date, ticker string, name string, "
    "shares double, market_value double, weight double"
)

TABLE_SCHEMAS = {
    "holdings": HOLDINGS_SCHEMA,
    "snapshot_loads": f"load_id bigint, received_at timestamp_ntz, {HOLDINGS_SCHEMA}",
    "feed_lines": (
        "delivery_id bigint, line_no bigint, received_at timestamp_ntz, date_text string, "
        "account string, stock_ticker string, security_name string, shares string, "
        "market_value string, weightings string"
    ),
    "archive_files": "file_path string, fund string, arrived_at timestamp_ntz, content binary",
    "capture_runs": (
        "capture_id bigint, started_at timestamp_ntz, page_url string, default_fund string, "
        "date_override date"
    ),
    "captures": "capture_id bigint, kind string, ok boolean, body string",
    "raw_tables": (
        "source_id bigint, table_idx int, fund string, received_at timestamp_ntz, "
        "header_levels array<array<string>>"
    ),
    "raw_rows": "source_id bigint, table_idx int, row_idx bigint, cells array<string>",
    "compare_requests": (
        "request_id bigint, fund string, start_date date, end_date date, metric string, "
        "top_n int, listed_ticker string, cash_mode string, listed_mode string"
    ),
}
