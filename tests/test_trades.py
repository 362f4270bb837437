"""Tests for FIFO cost basis and for reconciliation between ingestion routes."""

from __future__ import annotations

from collections import defaultdict, deque

import pytest

from fundtrail.plans.reconciliation import find_disagreements
from fundtrail.queries.catalog import QUERIES
from fundtrail.storage.workspace import Workspace
from tests.support import day, make_df, collect_sorted_rows, read_table_rows


def compute_position_totals(history: list[tuple[float, float]]) -> list[float]:
    """Return final shares, value, purchases, proceeds and FIFO cost basis for a position.

    ``history`` holds the position's (shares, market value) pairs in date order.
    """
    lots, purchases, proceeds, shares, value = deque(), 0.0, 0.0, 0.0, 0.0
    for new_shares, new_value in history:
        new_shares, new_value = (
            (new_shares, new_value) if new_shares > 0 and new_value > 0 else (0.0, 0.0)
        )
        if (
            new_shares
            and shares
            and 0.8 <= new_value / value <= 1.25
            and not 0.55 < new_shares / shares < 1.8
        ):
            lots = deque((size * new_shares / shares, cost) for size, cost in lots)
        elif new_shares > shares:
            lots.append(
                (new_shares - shares, (new_shares - shares) * new_value / new_shares)
            )
            purchases += lots[-1][1]
        elif (to_sell := shares - new_shares) > 0:
            proceeds += to_sell * (
                new_value / new_shares if new_shares else value / shares
            )
            while lots and to_sell > 0:
                size, cost = lots.popleft()
                if size > to_sell:
                    lots.appendleft((size - to_sell, cost * (1 - to_sell / size)))
                to_sell -= size
        shares, value = new_shares, new_value
    return [shares, value, purchases, proceeds, sum(cost for _, cost in lots)]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_cost_basis_matches_fifo_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    dates_by_fund = defaultdict(set)
    positions = defaultdict(dict)
    for fund, as_of_date, ticker, _, shares, value, _ in read_table_rows(
        data_dir, "holdings"
    ):
        dates_by_fund[fund].add(as_of_date)
        if shares > 0 and value > 0:
            positions[fund, ticker][as_of_date] = (shares, value)

    rows = collect_sorted_rows(QUERIES["position_cost_basis"](spark, data_dir))
    assert [row[:2] for row in rows] == sorted(positions)
    for fund, ticker, *totals in rows:
        history = [
            positions[fund, ticker].get(as_of_date, (0, 0))
            for as_of_date in sorted(dates_by_fund[fund])
        ]
        assert totals[:5] == pytest.approx(
            compute_position_totals(history), rel=1e-11, abs=0.001
        )


def test_disagreement_is_classified_by_first_matching_rule(spark):
    def make_route_df(*positions: tuple):
        rows = [
            (fund, day(1), ticker, "n", *amounts, 1)
            for fund, ticker, *amounts in positions
        ]
        return make_df(spark, "holdings", rows)

    routes = {
        "b": make_route_df(
            ("F", "EDGE", 1, 100), ("F", "VALUE", 1, -100), ("F", "SHARES", 0, 0)
        ),
        "a": make_route_df(
            ("F", "EDGE", 1, 99), ("F", "VALUE", 1, -98.9), ("F", "SHARES", 0.5, 9)
        ),
        "c": make_route_df(("G", "ALONE", 1, 1)),
    }
    routes["b"] = routes["b"].union(make_route_df(("F", "ONLY", 0, 0)))
    with Workspace(spark) as workspace:
        assert [
            row[2:]
            for row in collect_sorted_rows(find_disagreements(routes, workspace))
        ] == [
            ("ONLY", "absent", 2, ["a"], 0, 0, 0, 0),
            ("SHARES", "shares", 2, [], 0, 0.5, 0, 9),
            ("VALUE", "market_value", 2, [], 1, 1, -100, -98.9),
        ]
