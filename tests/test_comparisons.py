"""Example-based and property-based tests for snapshot diffs and comparison reports."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from fundtrail.operators import diffing
from fundtrail.operators.joins import skew_aware_join
from fundtrail.operators.snapshots import comparison_pairs
from fundtrail.plans.reports import ReportOptions, publish_comparison_report
from fundtrail.schemas import PAIR_KEY
from fundtrail.storage.outputs import read_latest
from fundtrail.storage.store import SnapshotStore
from tests.support import day, make_df, collect_sorted_rows

PAIRS_SCHEMA = "fund string, start_date date, end_date date"
TWO_DAY_HOLDINGS = [
    ("F", day(2), "AAA", "Alpha Income", 100, 1000, 20),
    ("F", day(2), "BBB", "Beta Credit", 200, 2000, 40),
    ("F", day(2), "CCC", "Gamma Trust", 50, 500, 10),
    ("F", day(2), "DDD", "Delta Bond", 80, 800, 16),
    ("F", day(2), "CASH", "Cash & Other", 400, 400, 8),
    ("F", day(2), "SWEEP", "Government Portfolio", 300, 300, 6),
    ("F", day(3), "AAA", "Alpha Income II", 150, 1650, 27.5),
    ("F", day(3), "BBB", "Beta Credit", 200, 2100, 35),
    ("F", day(3), "DDD", "Delta Bond", 80, 800, 13.33),
    ("F", day(3), "EEE", "Cashmere Mills", 30, 900, 15),
    ("F", day(3), "CASH", "Cash & Other", 250, 250, 4.17),
    ("F", day(3), "SWEEP", "Government Portfolio", 300, 300, 5),
]


@pytest.fixture
def store_path(spark, tmp_path):
    store = SnapshotStore(spark, tmp_path / "store")
    store.create(make_df(spark, "holdings", TWO_DAY_HOLDINGS))
    return store.folder.path


def read_latest_tickers(spark, path) -> list[str]:
    return [
        ticker
        for _, ticker in collect_sorted_rows(
            read_latest(spark, path), "sort_order", "ticker"
        )
    ]


def test_default_report_writes_six_tables(spark, store_path, tmp_path):
    publish_comparison_report(spark, store_path, tmp_path)

    movers = ["CASH", "CCC", "EEE", "AAA"]
    assert collect_sorted_rows(read_latest(spark, tmp_path / "headline")) == [
        ("F", day(2), day(3), False, 2, 5000, 6000, 1000, 6, 6, 1, 1, 2, movers)
    ]
    assert read_latest_tickers(spark, tmp_path / "movers") == movers
    assert read_latest_tickers(spark, tmp_path / "all") == [
        "EEE",
        "AAA",
        "BBB",
        "DDD",
        "SWEEP",
        "CASH",
        "CCC",
    ]
    assert read_latest_tickers(spark, tmp_path / "new") == ["EEE"]
    assert read_latest_tickers(spark, tmp_path / "sold") == ["CCC"]
    assert read_latest_tickers(spark, tmp_path / "changed") == ["AAA", "CASH"]


def test_hide_mode_filters_lists_and_exclude_mode_also_changes_totals(
    spark, store_path, tmp_path
):
    options = ReportOptions(
        metric="market_value",
        top_n=2,
        cash_mode="hide",
        listed_ticker="sweep",
        listed_mode="exclude",
        as_text=True,
    )
    headline_df = publish_comparison_report(spark, store_path, tmp_path, options)

    metrics = collect_sorted_rows(
        headline_df, "start_aum", "end_aum", "end_count", "n_added", "movers"
    )
    assert metrics == [(4700, 5700, 5, 1, ["CCC", "AAA"])]
    assert read_latest_tickers(spark, tmp_path / "all") == ["AAA", "BBB", "DDD", "CCC"]
    assert read_latest_tickers(spark, tmp_path / "new") == []
    assert collect_sorted_rows(read_latest(spark, tmp_path / "sold"))[0][-3:] == (
        "50",
        "$500.00",
        "10.00%",
    )


def test_dates_without_a_snapshot_report_zeros(spark, store_path, tmp_path):
    headline_df = publish_comparison_report(
        spark, store_path, tmp_path, ReportOptions(dates=(day(9), day(9)))
    )
    assert collect_sorted_rows(headline_df) == [
        ("F", day(9), day(9), True, 2, *[0] * 8, [])
    ]


def test_report_raises_on_missing_or_empty_store(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no store"):
        publish_comparison_report(spark, str(tmp_path / "absent"), tmp_path / "out")
    with pytest.raises(ValueError, match="is empty"):
        publish_comparison_report(spark, str(tmp_path), tmp_path / "out")


@pytest.mark.parametrize(
    "choice", [{"metric": "price"}, {"cash_mode": "drop"}, {"top_n": 0}]
)
def test_invalid_report_options_are_rejected(choice):
    with pytest.raises(ValueError):
        ReportOptions(**choice)


def test_diff_accepts_pairs_with_string_dates(spark):
    holdings_df = make_df(
        spark, "holdings", [("F", day(n), f"T{n}", "t", 1, 1, 1) for n in (1, 2)]
    )
    pairs_df = comparison_pairs(holdings_df)
    string_pairs_df = pairs_df.selectExpr(
        *(f"string({name}) AS {name}" for name in PAIR_KEY)
    )
    diff = collect_sorted_rows(
        diffing.diff_snapshots(holdings_df, string_pairs_df), "ticker", "status"
    )
    assert diff == [("T1", "removed"), ("T2", "added")]


@pytest.mark.parametrize("other_type", ["int", "double", "string"])
def test_skew_aware_join_matches_plain_join_on_mixed_key_types(spark, other_type):
    keys_df = spark.range(-2, 3)
    facts_df = spark.range(-1, 9).selectExpr(f"{other_type}(id) AS id")
    assert collect_sorted_rows(skew_aware_join(keys_df, facts_df, ["id"])) == [
        (-1,),
        (0,),
        (1,),
        (2,),
    ]
    assert skew_aware_join(facts_df, keys_df, ["id"]).count() == 4


history_strategy = st.dictionaries(
    st.tuples(
        st.sampled_from("FGH"), st.integers(1, 5).map(day), st.sampled_from("abcd")
    ),
    st.tuples(st.sampled_from("mn"), *[st.integers(-2, 2)] * 3),
    min_size=12,
).map(lambda positions: [(*key, *values) for key, values in positions.items()])
few_examples_settings = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


@few_examples_settings
@given(history_strategy)
def test_diff_consecutive_matches_diff_snapshots(spark, rows):
    holdings_df = make_df(spark, "holdings", rows)
    pairs_df = comparison_pairs(holdings_df, latest_only=False).filter(
        "start_date < end_date"
    )
    assert collect_sorted_rows(
        diffing.diff_consecutive(holdings_df)
    ) == collect_sorted_rows(diffing.diff_snapshots(holdings_df, pairs_df))


@few_examples_settings
@given(history_strategy)
def test_swapping_dates_inverts_pair_metrics(spark, rows):
    pairs = [
        (fund, day(a), day(b))
        for fund in "FGH"
        for a in range(1, 6)
        for b in range(1, 6)
    ]
    diff_df = diffing.diff_snapshots(
        make_df(spark, "holdings", rows), make_df(spark, PAIRS_SCHEMA, pairs)
    )
    metrics_by_pair = {
        row[: len(PAIR_KEY)]: row
        for row in diffing.aggregate_pair_metrics(diff_df).collect()
    }
    for (fund, start, end), forward in metrics_by_pair.items():
        backward = metrics_by_pair[fund, end, start]
        assert (forward.n_added, forward.aum_delta) == (
            backward.n_removed,
            -backward.aum_delta,
        )
        assert forward.holdings_delta == forward.n_added - forward.n_removed
        assert start != end or forward.n_unchanged == forward.end_count
