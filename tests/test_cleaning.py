"""Tests for cleaning rules and header mapping, using hand-computed expected results."""

from __future__ import annotations

from fundtrail.operators import cleaning, conform
from tests.support import make_timestamp, make_df, collect_sorted_rows

LINES_SCHEMA = (
    "load string, line_no bigint, ticker string, name string, "
    "shares string, market_value string, weight string"
)
LOADS = {
    "messy": [
        (" aaa ", "Alpha Income", "1,000", "$2,000.00", None),
        ("BBB", "Beta, Credit", "50", "$5,000.00", "55%"),
        ("CCC", "Gamma Trust", "--", "$1,000.00", None),
        ("DDD", None, "(10)", "($500.00)", None),
        ("AAA", "Alpha Income", "1,200", "$2,500.00", None),
        (None, "Footnote", None, None, None),
        ("Total", None, None, "$10,000.00", "100%"),
    ],
    "cancels": [("A", "a", "1", "100", None), ("B", " ", "1", "-100", None)],
    "blank name": [("A", " ", "1", "1", "1"), ("A", "a", "1", "1", "1")],
    "last incomplete": [
        ("Totals", "first", "1", "4", None),
        ("TOTALS", "second", None, "4", None),
    ],
}


def parsed_lines(spark):
    rows = [
        (load, line_no, *line)
        for load, lines in LOADS.items()
        for line_no, line in enumerate(lines)
    ]
    return cleaning.parse_lines(make_df(spark, LINES_SCHEMA, rows))


def test_weights_include_duplicate_and_incomplete_lines_but_exclude_totals(spark):
    assert collect_sorted_rows(cleaning.clean_loads(parsed_lines(spark), ["load"])) == [
        ("last incomplete", 0, "TOTALS", "first", 1, 4, 50),
        ("messy", 1, "BBB", "Beta, Credit", 50, 5000, 55),
        ("messy", 3, "DDD", "nan", -10, -500, -5),
        ("messy", 4, "AAA", "Alpha Income", 1200, 2500, 25),
    ]


def test_validation_counts_cover_every_line(spark):
    assert collect_sorted_rows(
        cleaning.validate_loads(parsed_lines(spark), ["load"])
    ) == [
        ("blank name", 2, 2, 0, 0, 1, 1, 1, "invalid_record"),
        ("cancels", 0, 2, 0, 2, 0, 0, 0, "nothing_to_load"),
        ("last incomplete", 8, 2, 0, 1, 0, 1, 1, "valid"),
        ("messy", 10000, 7, 2, 1, 0, 4, 3, "valid"),
    ]


def test_discarded_lines_include_rejection_reason(spark):
    discarded_df = cleaning.discarded_lines(parsed_lines(spark), ["load"])
    assert collect_sorted_rows(discarded_df, "load", "line_no", "reason") == [
        ("blank name", 0, "empty_name"),
        ("blank name", 1, "load_failed"),
        ("cancels", 0, "incomplete"),
        ("cancels", 1, "incomplete"),
        ("last incomplete", 1, "incomplete"),
        ("messy", 0, "repeated_ticker"),
        ("messy", 2, "incomplete"),
        ("messy", 5, "junk_ticker"),
        ("messy", 6, "junk_ticker"),
    ]


def test_aliases_resolve_by_priority_not_column_order(spark):
    cases = {
        "Symbol|Holding|Shs|Market Value|Pct of NAV": (0, 1, 2, 3, 4, []),
        "Symbol|Ticker|Name|Shares/Par Value|MarketValue|% of NAV": (
            1,
            2,
            3,
            4,
            None,
            [],
        ),
        "Ticker|Name|Shares|Market Value|Avg Weight|Fund Weight|Net Weight": (
            0,
            1,
            2,
            3,
            5,
            [],
        ),
        "Ticker|Name|Shares|Market Value|% Market Value|Ticker": (0, 1, 2, 4, None, []),
        "Ticker|Name|Price": (0, 1, None, None, None, ["market_value", "shares"]),
    }
    rows = [
        (n, 0, "F", make_timestamp(1), [[None, h] for h in line.split("|")])
        for n, line in enumerate(cases)
    ]
    resolved_df = conform.resolve_aliases(
        conform.flatten_headers(make_df(spark, "raw_tables", rows))
    )
    actual = collect_sorted_rows(
        resolved_df, "source_id", *conform.FIELD_COLUMNS, "missing"
    )
    assert [row[1:] for row in actual] == list(cases.values())
