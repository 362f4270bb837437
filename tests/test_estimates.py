"""Check that approximate queries stay within their stated error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from fundtrail.queries import market, sql
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    _, exact_rows = run_sql(data_dir, sql.load_sql("exact_distinct_tickers"))
    for actual, expected in zip(
        collect_sorted_rows(market.approx_distinct_tickers(spark, data_dir)),
        sorted(exact_rows),
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05)


def test_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    values_by_date = dict(run_sql(data_dir, sql.load_sql("sorted_position_values"))[1])
    actual = collect_sorted_rows(market.approx_position_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        date: len(values) for date, values in values_by_date.items()
    }
    for date, n, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(values_by_date[date], estimate) + 1
            max_rank = bisect_right(values_by_date[date], estimate)
            tolerance = 0.005 * n + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * n <= max_rank + tolerance


def test_most_traded_returns_all_frequent_tickers_with_exact_counts(spark, data_dir):
    counts = dict(run_sql(data_dir, sql.load_sql("trade_counts"))[1])
    total = sum(counts.values())
    expected = [
        (ticker, n, total) for ticker, n in counts.items() if n >= 0.0015 * total
    ]
    assert collect_sorted_rows(market.approx_most_traded(spark, data_dir)) == sorted(
        expected
    )


def test_similar_snapshots_have_no_false_positives_and_high_recall(spark, data_dir):
    expected = set(run_sql(data_dir, sql.load_sql("exact_similar_snapshots"))[1])
    actual = collect_sorted_rows(market.approx_similar_snapshots(spark, data_dir))
    false_negatives = expected - set(actual)
    assert expected
    assert len(actual) == len(expected) - len(false_negatives)
    assert len(false_negatives) <= 0.01 * len(expected)
    assert all(similarity < 1 for *_, similarity in false_negatives)
