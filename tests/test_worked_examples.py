"""Boundary-condition tests for the queries, using small inputs and hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest

from fundtrail.queries.catalog import QUERIES
from tests.support import assert_rows_equal, make_timestamp, day, append_to_table

D1, D2, D3, D4, D5, D6 = map(day, range(1, 7))
JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))


def snapshot(fund: str, snapshot_date: date, **positions: tuple) -> list[tuple]:
    """Build holdings rows from ``TICKER=(shares, market_value[, name[, weight]])`` arguments."""

    def build_row(ticker, shares, market_value, name=None, weight=1):
        return (
            fund,
            snapshot_date,
            ticker,
            name or f"{ticker} Inc",
            shares,
            market_value,
            weight,
        )

    return [build_row(ticker, *values) for ticker, values in positions.items()]


def load(load_id: int, rows: list[tuple], received_at: int = 9) -> list[tuple]:
    return [(load_id, make_timestamp(received_at), *row) for row in rows]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name: str, *snapshots: list[tuple], **tables: list[tuple]):
        for table, rows in {"holdings": sum(snapshots, []), **tables}.items():
            append_to_table(tmp_path, table, rows)
        return QUERIES[query_name](spark, str(tmp_path))

    return run_query


def test_aum_moving_average_includes_29_days_ago_and_excludes_30(run):
    result = run(
        "aum_history",
        snapshot("F", D1, A=(1, 300)),
        snapshot("F", day(30), A=(1, 60), B=(1, 40.004)),
        snapshot("F", day(31), A=(1, 100)),
        snapshot("F", day(61), A=(1, 400)),
    )
    assert_rows_equal(
        result,
        [
            ("F", D1, 300, 1, None, None, None, 300, 0),
            ("F", day(30), 100, 2, -200, 1, "Down", 200, 200),
            ("F", day(31), 100, 1, 0, -1, "Flat", 100, 200),
            ("F", day(61), 400, 1, 300, 0, "Up", 400, 0),
        ],
    )


def test_month_end_baseline_is_latest_snapshot_before_month_regardless_of_age(run):
    result = run(
        "month_end_comparison",
        snapshot("F", D5, GONE=(1, 1)),
        snapshot("F", day(31), A=(1, 10), B=(2, 20), C=(3, 30)),
        snapshot("F", MARCH, BRIEF=(1, 1)),
        snapshot("F", day(91), A=(1, 15), B=(0, 0), D=(4, 50)),
    )
    assert_rows_equal(result, [("F", MARCH, day(31), day(91), 1, 1, 1, 1, 5)])


def test_30_day_lookback_skips_29_day_old_snapshot(run):
    result = run(
        "lookback_comparison",
        snapshot("F", day(70), A=(1, 10), B=(1, 10)),
        snapshot("F", day(71), A=(0, 0)),
        snapshot("F", day(94), X=(9, 9)),
        snapshot("F", day(100), A=(0, 0), C=(2, 25)),
    )
    assert_rows_equal(
        result,
        [
            ("F", 7, day(71), day(100), 1, 0, 0, 25),
            ("F", 30, day(70), day(100), 1, 1, 1, 5),
            ("F", 90, None, day(100), None, None, None, None),
        ],
    )


def test_attribution_uses_end_price_and_treats_zero_share_value_change_as_trading(run):
    result = run(
        "aum_change_attribution",
        snapshot("F", D1, MORE=(10, 100), EMPTIED=(5, 50), SOLD=(1, 7)),
        snapshot("F", D4, MORE=(15, 180), EMPTIED=(0, 2), NEW=(1, 9)),
    )
    assert_rows_equal(result, [("F", D1, D4, 9, -7, 5 * 12 - 48, 80 - 5 * 12)])


def test_turnover_is_min_of_purchases_and_sales_divided_by_positive_aum(run):
    result = run(
        "monthly_turnover",
        snapshot("F", day(31), A=(10, 100), B=(5, 50), C=(1, 10)),
        snapshot("F", day(32), A=(20, 240), B=(0, 0)),
        snapshot("F", day(33), A=(18, 180), CASH=(60, 60)),
        snapshot("F", APRIL, A=(-1, -10)),
    )
    assert_rows_equal(
        result,
        [
            ("F", JANUARY, 0, 0, 160, 0),
            ("F", FEBRUARY, 120 + 60, 50 + 10 + 20, 240, 80 / 240),
            ("F", APRIL, 0, 190 + 60, -10, None),
        ],
    )


def test_new_holding_period_starts_on_reentry_but_not_on_missing_date_or_zero_shares(
    run,
):
    result = run(
        "holding_spells",
        snapshot("F", D1, A=(1, 1)),
        snapshot("G", D2, A=(1, 1)),
        snapshot("F", D3, A=(0, 0)),
        snapshot("F", D4, a=(1, 1)),
        snapshot("F", D6, A=(1, 1)),
    )
    assert_rows_equal(
        result,
        [
            ("F", "A", 1, D1, D3, D4, 2),
            ("F", "A", 2, D6, D6, None, 1),
            ("F", "a", 1, D4, D4, D6, 1),
            ("G", "A", 1, D2, D2, None, 1),
        ],
    )


def test_position_version_closes_on_name_change_share_change_or_gap_but_not_price_change(
    run,
):
    result = run(
        "position_versions",
        snapshot("F", D1, A=(1, 10, "Acme")),
        snapshot("F", D2, A=(1, 99, "Acme")),
        snapshot("F", D3, A=(1, 99, "ACME")),
        snapshot("F", D4, B=(1, 1)),
        snapshot("F", D5, A=(1, 99, "ACME"), B=(2, 1)),
    )
    assert_rows_equal(
        result,
        [
            ("F", "A", D1, D3, "Acme", 1),
            ("F", "A", D3, D4, "ACME", 1),
            ("F", "A", D5, None, "ACME", 1),
            ("F", "B", D4, D5, "B Inc", 1),
            ("F", "B", D5, None, "B Inc", 2),
        ],
    )


def test_cash_exposure_matches_ticker_or_name_and_percentage_is_null_for_zero_aum(run):
    result = run(
        "cash_exposure",
        snapshot(
            "F", D1, Cash1=(1, 10, "Dollars"), CM=(1, 15, "Cashmere Mills"), A=(1, 75)
        ),
        snapshot("F", D2, CASH=(1, -40), CM=(1, 40, "Mills")),
        snapshot("F", D3, A=(1, 5)),
    )
    assert_rows_equal(
        result,
        [
            ("F", D1, 2, 25, 1, 75, 25),
            ("F", D2, 1, -40, 1, 40, None),
            ("F", D3, 0, 0, 1, 5, 0),
        ],
    )


def test_concentration_counts_long_positions_and_breaks_ties_by_ticker(run):
    result = run(
        "portfolio_concentration",
        snapshot("F", D1, **dict.fromkeys("KJIHGFEDCBA", (1, 10))),
        snapshot("F", D2, A=(1, 10), B=(1, 30), SHORT=(-1, -500), NIL=(1, 0)),
        snapshot("F", D3, SHORT=(-1, -5)),
    )
    assert_rows_equal(
        result, [("F", D1, 11, "A", 1000 / 11, 11), ("F", D2, 2, "B", 100, 1.6)]
    )


def test_snapshot_health_allows_total_weight_of_98_to_102_and_position_count_drop_of_half(
    run,
):
    result = run(
        "snapshot_health",
        snapshot("F", D1, A=(1, 1, "a", 49), B=(2, 2, "nan", 49)),
        snapshot("F", D2, A=(1, 1, "NaN", 51), B=(2, 2, "b", 51.00004)),
        snapshot("F", D3, A=(2, 2, "a", 50), B=(1, 1, "b", 52.0001)),
        snapshot("F", D4, A=(2, 2, "a", 97.9999)),
        snapshot("F", D5, A=(1, 1), B=(1, 1), C=(1, 1)),
        snapshot("F", D6, A=(1, 1, "a", 100)),
    )
    assert_rows_equal(
        result,
        [
            ("F", D1, 2, 1, 98, False, False, False),
            ("F", D2, 2, 0, 102, False, True, False),
            ("F", D3, 2, 0, 102.0001, True, False, False),
            ("F", D4, 1, 0, 97.9999, True, False, False),
            ("F", D5, 3, 0, 3, True, False, False),
            ("F", D6, 1, 0, 100, False, False, True),
        ],
    )


def test_missing_snapshots_counts_only_dates_other_funds_report_within_fund_date_range(
    run,
):
    positions = {"A": (1, 1)}
    result = run(
        "missing_snapshots",
        *(snapshot("ALL", day(n), **positions) for n in (1, 2, 3, 6, 8, 11, 12)),
        *(snapshot("F", day(n), **positions) for n in (2, 8, 11)),
    )
    assert_rows_equal(result, [("F", D3, D6, 2)])


def test_prices_at_exactly_80_and_125_percent_of_median_are_not_outliers(run):
    prices = {"F": 79, "G": 80, "H": 90, "I": 110, "J": 125, "K": 126}
    result = run(
        "price_outliers",
        *(snapshot(fund, D1, A=(2, 2 * price)) for fund, price in prices.items()),
        snapshot("L", D1, A=(-1, -5), B=(1, 1)),
        snapshot("M", D1, A=(1, 0), B=(1, 1000)),
    )
    assert_rows_equal(result, [("F", D1, "A", 79, 100, 6), ("K", D1, "A", 126, 100, 6)])


def test_split_ratio_thresholds_are_inclusive(run):
    current_positions = {
        "A": (180, 80),
        "B": (55, 125),
        "C": (179, 100),
        "D": (56, 100),
        "E": (200, 79),
        "G": (200, 126),
        "H": (0, 100),
    }
    result = run(
        "split_suspects",
        snapshot(
            "F", D1, **dict.fromkeys(current_positions, (100, 100)), SHORT=(-1, -10)
        ),
        snapshot("F", D3, **current_positions, SHORT=(-2, -10)),
    )
    assert_rows_equal(
        result,
        [
            ("F", D1, D3, "A", "split", 1.8, 0.8),
            ("F", D1, D3, "B", "reverse_split", 0.55, 1.25),
        ],
    )


def test_ticker_change_requires_one_exit_and_one_entry_with_identical_non_placeholder_name(
    run,
):
    unchanged_position = (1, 1, "Acme")
    result = run(
        "ticker_changes",
        snapshot(
            "F",
            D1,
            OLD=(3, 1, "Acme"),
            S=unchanged_position,
            N1=(1, 1, "nan"),
            C1=(1, 1, "Case"),
        ),
        snapshot("F", D1, T1=(1, 1, "Twin"), T2=(1, 1, "Twin")),
        snapshot(
            "F",
            D2,
            NEW=(4, 1, "Acme"),
            S=unchanged_position,
            N2=(1, 1, "nan"),
            C2=(1, 1, "CASE"),
        ),
        snapshot("F", D2, T3=(1, 1, "Twin")),
    )
    assert_rows_equal(result, [("F", D1, D2, "OLD", "NEW", "Acme", 3, 4)])


def test_ticker_lineage_resolves_to_latest_ticker_across_funds_and_cycles(run):
    acme_position = (1, 1, "Acme")
    result = run(
        "ticker_lineage",
        snapshot("F", D1, M=acme_position),
        snapshot("F", D2, B=acme_position),
        snapshot("F", D3, M=acme_position),
        snapshot("G", D1, B=acme_position),
        snapshot("G", D2, Z=acme_position),
        snapshot("H", D3, Z=acme_position, UNLINKED=(1, 1)),
    )
    assert_rows_equal(result, [(ticker, "B", 3, "M") for ticker in "BMZ"])


def test_top_movers_nets_across_funds_excludes_cash_and_limits_to_12_despite_ties(run):
    tied_positions = dict.fromkeys("LKJIHGFEDCBA", (1, 5))
    result = run(
        "market_top_movers",
        snapshot("F", D1, X=(9, 90), EVEN=(1, 50), PRICE=(1, 1), R=(1, 1, "Reserve")),
        snapshot("F", D3, PRICE=(1, 999), R=(9, 999, "Cash reserve"), **tied_positions),
        snapshot("G", D2, X=(1, 10)),
        snapshot("G", D3, X=(2, 20), EVEN=(1, 50)),
    )
    tied_rows = [
        (D3, rank, ticker, 5, 1, 0)
        for rank, ticker in enumerate("ABCDEFGHIJK", start=2)
    ]
    assert_rows_equal(result, [(D3, 1, "X", -80, 1, 1), *tied_rows])


def test_ownership_uses_latest_snapshot_per_fund_including_short_and_zero_share_positions(
    run,
):
    result = run(
        "ticker_ownership",
        snapshot("G", D1, A=(1, 50)),
        snapshot("F", D1, A=(9, 900), SOLD=(1, 1)),
        snapshot("F", D5, A=(1, 50)),
        snapshot("H", D5, A=(-1, -30.004)),
        snapshot("I", D5, A=(0, 0)),
    )
    assert_rows_equal(result, [("A", 4, 1, 70, "F", 50)])


def test_security_master_uses_most_common_name_on_latest_date_with_valid_name(run):
    result = run(
        "security_master",
        *(snapshot(fund, D1, A=(1, 1, "Old")) for fund in "FGHI"),
        snapshot("F", D2, A=(1, 1, "acme"), T=(1, 1, "tie")),
        snapshot("G", D2, A=(1, 1, "acme"), T=(1, 1, "Tie")),
        snapshot("H", D2, A=(1, 1, "Acme")),
        snapshot("F", D3, A=(1, 1, "nan"), U=(1, 1, "nan")),
    )
    assert_rows_equal(
        result,
        [
            ("A", "acme", 3, 4, D1, D3),
            ("T", "Tie", 2, 2, D2, D2),
            ("U", None, 0, 1, D3, D3),
        ],
    )


def test_restatement_audit_reports_non_weight_changes_for_existing_snapshots_only(run):
    latest_load = load(
        8, snapshot("F", D1, W=(1, 1, "w", 50), C=(1, 1, "CASE"), IN=(3, 4, "i"))
    )
    other_loads = load(7, snapshot("F", D1, X=(1, 1)), 20) + load(
        9, snapshot("F", D2, X=(1, 1))
    )
    result = run(
        "restatement_audit",
        snapshot("F", D1, W=(1, 1, "w", 5), C=(1, 1, "Case"), OUT=(5, 6, "o")),
        snapshot_loads=latest_load + latest_load + other_loads,
    )
    assert_rows_equal(
        result,
        [
            ("F", D1, "C", "update", "Case", "CASE", 1, 1, 1, 1),
            ("F", D1, "IN", "insert", None, "i", None, 3, None, 4),
            ("F", D1, "OUT", "delete", "o", None, 5, None, 6, None),
        ],
    )


def test_highest_load_id_wins_regardless_of_row_count_or_arrival_time(run):
    one_row = snapshot("F", D1, A=(1, 1))
    two_rows = snapshot("F", D1, A=(1, 1), B=(1, 1))
    loads = load(2, two_rows, 30) + load(5, two_rows + two_rows) + load(9, one_row, 2)
    result = run(
        "latest_load_wins", snapshot_loads=loads + load(3, snapshot("F", D2, A=(1, 1)))
    )
    assert_rows_equal(
        result,
        [
            (2, "F", D1, 2, "superseded", 5),
            (3, "F", D2, 1, "loaded", None),
            (5, "F", D1, 2, "superseded", 9),
            (9, "F", D1, 1, "loaded", None),
        ],
    )


def test_header_layout_ignores_order_case_duplicates_and_unselected_tables(run):
    def build_raw_table(
        source_id: int, headers: str, table_idx: int = 0, fund: str = "F"
    ) -> tuple:
        return (
            source_id,
            table_idx,
            fund,
            make_timestamp(1),
            [[header] for header in headers.split(",")],
        )

    result = run(
        "header_layout_changes",
        raw_tables=[
            build_raw_table(1, "Ticker,Market Value"),
            build_raw_table(2, "market_value,TICKER,Ticker,%"),
            build_raw_table(3, "Symbol", fund="G"),
            build_raw_table(4, "Fact,Value"),
            build_raw_table(4, "Ticker,Weight,CUSIP", 1),
            build_raw_table(7, "Ticker,Weight"),
        ],
    )
    assert_rows_equal(
        result,
        [(4, "F", 2, ["cusip", "weight"], ["marketvalue"]), (7, "F", 4, [], ["cusip"])],
    )


def test_flow_adjusted_trades_exclude_inflows_and_deviations_within_one_percent(run):
    previous_positions = dict.fromkeys(["A", "B", "C", "D", "SOLD", "CASH"], (100, 1))
    result = run(
        "flow_adjusted_trades",
        snapshot("F", D1, **previous_positions, SHORT=(-100, -1)),
        snapshot(
            "F", D2, A=(150, 1), B=(198, 1), C=(202, 1), D=(203, 1), CASH=(900, 1)
        ),
        snapshot("F", D2, NEW=(5, 1), SHORT=(-200, -1)),
        snapshot("TWO", D1, A=(1, 1), B=(1, 1)),
        snapshot("TWO", D2, A=(2, 1), B=(2, 1)),
    )
    assert_rows_equal(
        result,
        [
            ("F", D1, D2, "A", 2, 200, -50, "sell"),
            ("F", D1, D2, "D", 2, 200, 3, "buy"),
            ("F", D1, D2, "NEW", 2, 0, 5, "buy"),
            ("F", D1, D2, "SOLD", 2, 200, -200, "sell"),
            *(("TWO", D1, D2, ticker, 1, 1, 1, "buy") for ticker in "AB"),
        ],
    )


def test_cost_basis_uses_fifo_and_preserves_lot_cost_across_splits(run):
    result = run(
        "position_cost_basis",
        snapshot("F", D1, A=(10, 100), B=(4, 40), SHORT=(-1, -1)),
        snapshot("F", D2, A=(15, 300), B=(4, 60)),
        snapshot("F", D3, A=(30, 300), B=(0, 0)),
        snapshot("F", D4, A=(8, 120), B=(1, 7)),
        snapshot("F", D5, A=(8, 160)),
    )
    assert_rows_equal(
        result,
        [
            ("F", "A", 8, 160, 100 + 100, 22 * 15, 80, 210, 80),
            ("F", "B", 0, 0, 40 + 7, 60 + 7, 0, 20, 0),
        ],
    )
