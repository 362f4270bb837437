"""Test column expressions on explicit cases and against Python's standard parsers and formats."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, concat, lit, repeat, size, transform

from fundtrail.functions import delimited, paths
from fundtrail.functions.amounts import parse_amount, stable_sum
from fundtrail.functions.arrays import bind, pad_with_nulls
from fundtrail.functions.dates import parse_file_name_date, parse_date
from fundtrail.functions.text import null_if_missing, trim_whitespace
from fundtrail.functions.urls import resolve_url
from tests import by_hand
from tests.support import make_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of a dict to its value."""

    def assert_cases(expression, cases: dict, data_type: str = "string"):
        input_df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
        assert (
            dict(input_df.select("value", expression(col("value"))).collect()) == cases
        )

    return assert_cases


def test_parse_amount_supports_accounting_notation(check):
    valid_cases = {
        "$1,234.50": 1234.5,
        "($1,234.50)": -1234.5,
        "5.25%": 5.25,
        "$ 5": 5,
        "(5": -5,
        "1e3": 1000,
        "1.234,56": 1.23456,
        "5.": 5,
        ".5": 0.5,
        "\xa0+7\t": 7,
        "1.7e308": 1.7e308,
    }
    invalid_inputs = [
        None,
        "",
        "-",
        ".",
        "(-5)",
        "($ 5)",
        "12d",
        "1_000",
        "NAN",
        "inf",
        "-1e999",
        "１２",
    ]
    check(parse_amount, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_date_accepts_only_supported_formats(check):
    valid_inputs = [
        "2024-01-05",
        "2024-1-5",
        "2024-01-05T23:59:59+09:00",
        " 2024-01-05 9:30",
        "1/5/2024",
        "01/05/2024",
        "2024/1/5",
        "jan 5, 2024",
        "JANUARY 05, 2024",
        "5-JAN-2024",
        "20240105",
        "2024-01-05T103000",
        "2024-01-05T10",
        "2024-01-05 4 PM",
    ]
    invalid_inputs = [
        None,
        "",
        "2023-02-29",
        "13/1/2024",
        "1/5/24",
        "Janu 5, 2024",
        "2024-01-05x",
        "2024-01",
        "2024-01-05 or later",
        "0000-01-05",
        "202401055",
    ]
    check(
        parse_date,
        dict.fromkeys(valid_inputs, date(2024, 1, 5)) | dict.fromkeys(invalid_inputs),
    )


def test_parse_file_name_date_uses_first_format_with_a_valid_date(check):
    cases = {
        "F/x_2024_01-05.csv": date(2024, 1, 5),
        "F/x 01-02-2024.xlsx": date(2024, 1, 2),
        "F/x_2024-13-40_02-03-2024.csv": date(2024, 2, 3),
        "F/x_2024-13-40_2024-01-05.csv": None,
        "F/x_25-12-2024.csv": None,
        "F/x_20240105.csv": None,
        "F/2024-01-05/x.csv": None,
        "F/x.2024-01-05": None,
    }
    check(lambda path: parse_file_name_date(paths.stem(path)), cases)


def test_missing_tokens_match_exactly_before_trimming(check):
    cases = {
        "N/A": None,
        " N/A": "N/A",
        "na": "na",
        "": None,
        "　a b\xa0\t": "a b",
        "\n": "",
    }
    check(lambda cell: trim_whitespace(null_if_missing(cell)), cases)


def test_resolve_url_matches_rfc_3986_examples(check):
    cases = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g": "http://a/b/c/g",
        "g/": "http://a/b/c/g/",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        "g?y#s": "http://a/b/c/g?y#s",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "..": "http://a/b/",
        "../..": "http://a/",
        "../../../g": "http://a/g",
        "/../g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "g//h": "http://a/b/c/g//h",
        "HTTPS://X/a/../B.CSV?": "HTTPS://X/B.CSV?",
        None: None,
    }
    check(lambda href: resolve_url(lit("http://a/b/c/d;p?q"), href), cases)


def generate_random_texts() -> list[str | None]:
    """Generate seeded random strings, most of which are malformed CSV."""
    rng = Random(3)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        "a",
        "é",
        " ",
        "\\",
        "$1",
        "\x85",
    ]
    bodies = ("".join(rng.choices(tokens, k=n % 14)) for n in range(4000))
    return [None, *(rng.choice(["", "h,h,h\n"]) + body for body in bodies)]


def padded_records(text):
    def pad_to_header_width(table):
        return transform(table, lambda cells: pad_with_nulls(cells, size(table[0])))

    return bind(delimited.parse_csv(text), pad_to_header_width)


def test_parse_csv_matches_csv_module_on_random_text(check):
    check(
        padded_records,
        {text: by_hand.parse_csv_text(text) for text in generate_random_texts()},
    )


def test_csv_chunking_preserves_records_on_random_text(check):
    def chunk_records(records):
        if records is None:
            return [None]
        return [
            records[:1] + records[start : start + 2]
            for start in range(1, max(len(records), 2), 2)
        ]

    check(
        lambda text: transform(
            delimited.split_csv_into_chunks(text, 2), padded_records
        ),
        {
            text: chunk_records(by_hand.parse_csv_text(text))
            for text in generate_random_texts()
        },
    )


def test_header_line_is_first_line_with_all_three_keywords(check):
    cases = {
        "Ticker,Name,Market Value": 0,
        'Fund\r\n\r"a\nb"\nMARKET na\'me "tick"er\nTicker,Name,Market': 4,
        "Ticker,Name\nMarket Value\n": None,
        "": None,
    }
    check(delimited.header_line, cases)


def test_long_documents_and_cells_do_not_overflow_the_stack(spark):
    cell = concat(lit('"'), repeat(lit('x,""\n'), 100_000), lit('"'))
    text = concat(
        repeat(lit("h,"), 20_000), repeat(lit('\n1,"2"'), 100_000), lit("\n"), cell
    )
    parsed_df = spark.range(1).select(delimited.parse_csv(text).alias("table"))
    shape_df = parsed_df.selectExpr(
        "size(table)", "size(table[0])", "length(element_at(table, -1)[0])"
    )
    assert tuple(shape_df.first()) == (100_002, 20_001, 400_000)


def test_stable_sum_is_exact_under_any_partitioning(spark):
    rng = Random(5)
    amounts = [Decimal(rng.randint(-(10**10), 10**10)) / 100 for _ in range(2000)]
    amounts_df = make_df(
        spark, "amount double", [(float(amount),) for amount in amounts]
    )
    totals = {
        amounts_df.repartition(n).agg(stable_sum("amount")).first()[0]
        for n in (1, 3, 7)
    }
    assert totals == {float(sum(amounts))}


def test_stable_sum_avoids_rounding_error_and_preserves_small_amounts(spark):
    rows = [
        ("cancels", 0.1),
        ("cancels", 0.2),
        ("cancels", -0.3),
        ("tiny", 1e-9),
        ("none", None),
    ]
    totals_df = (
        make_df(spark, "kind string, amount double", rows)
        .groupBy("kind")
        .agg(stable_sum("amount"))
    )
    assert dict(totals_df.collect()) == {
        "cancels": 0,
        "tiny": pytest.approx(1e-9, abs=0),
        "none": 0,
    }
