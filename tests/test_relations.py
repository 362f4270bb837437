"""Check similarity search and graph algorithms against brute force on adversarial inputs."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random
from unittest.mock import patch

import numpy as np
import pytest

from fundtrail.analytics import relations
from fundtrail.operators import graphs, joins, similarity
from fundtrail.queries import sql
from fundtrail.queries.catalog import QUERIES
from fundtrail.storage.workspace import Workspace
from tests.support import (
    assert_rows_equal,
    day,
    append_to_table,
    make_df,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def work(spark):
    with Workspace(spark) as workspace:
        yield workspace


@pytest.fixture
def small_blocks():
    with patch.object(joins, "BLOCK_ROWS", 4), patch.object(
        similarity, "BLOCK_ROWS", 4
    ):
        yield


def generate_overlapping_portfolios() -> dict[str, set[str]]:
    """Generate random portfolios, exact duplicates, near duplicates and a chain of overlaps."""
    rng = Random(4)
    ticker_sets = [rng.sample(range(60), rng.randint(1, 9)) for _ in range(90)]
    ticker_sets += [range(3)] * 20
    ticker_sets += [
        [*rng.sample(range(100, 112), 9), rng.randrange(60)] for _ in range(50)
    ]
    ticker_sets += [range(start, start + 6) for start in range(200, 240, 2)]
    return {
        f"F{n}": {f"t{item}" for item in items} for n, items in enumerate(ticker_sets)
    }


def make_membership_df(spark, portfolios):
    return make_df(
        spark,
        "fund string, ticker string",
        [(f, t) for f in portfolios for t in portfolios[f]],
    )


def brute_force_similar_pairs(portfolios, threshold) -> list[tuple]:
    pairs = combinations(sorted(portfolios.items()), 2)
    overlaps = [(a, b, len(x & y), len(x | y)) for (a, x), (b, y) in pairs]
    return [pair for pair in overlaps if pair[2] >= threshold * pair[3]]


def compute_connected_components(edges) -> list[tuple]:
    components = {}
    for a, b, *_ in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(1, 2), Fraction(1)])
def test_exact_search_finds_all_similar_pairs(spark, work, small_blocks, threshold):
    portfolios = generate_overlapping_portfolios()
    actual = similarity.find_similar_pairs(
        make_membership_df(spark, portfolios), threshold, work
    )
    assert_rows_equal(actual, brute_force_similar_pairs(portfolios, threshold))


def test_similar_groups_are_complete_without_enumerating_all_pairs(
    spark, work, small_blocks
):
    portfolios = generate_overlapping_portfolios()
    actual = similarity.find_similar_groups(
        make_membership_df(spark, portfolios), Fraction(1, 2), work
    )
    assert_rows_equal(
        actual,
        compute_connected_components(
            brute_force_similar_pairs(portfolios, Fraction(1, 2))
        ),
    )


def test_ticker_held_by_every_fund_generates_no_candidates(spark, work):
    members = spark.range(200_000).selectExpr(
        "1 AS day",
        "string(id DIV 2) AS fund",
        "if(id % 2 = 0, 'SWEEP', string(id)) AS ticker",
    )
    with patch.object(
        similarity, "_verified", wraps=similarity._verified
    ) as verify_spy:
        similarity.find_similar_pairs_lsh(members, ["day"], Fraction(4, 5), work)
    candidates = verify_spy.call_args.args[0]
    assert candidates.isEmpty()


def test_only_holders_of_hot_tickers_are_replicated_per_bucket(spark, work):
    portfolios = {
        f"F{family}.{n}": {f"t{family}.{item}" for item in range(20) if item != n}
        for family in range(10)
        for n in range(2 + family % 4)
    }
    members = make_membership_df(spark, portfolios).selectExpr("1 AS day", "*")
    expected = [
        (1, *pair) for pair in brute_force_similar_pairs(portfolios, Fraction(4, 5))
    ]

    def measure_max_replication() -> int:
        with patch.object(
            similarity, "_prefix_candidates", wraps=similarity._prefix_candidates
        ) as candidates_spy:
            actual = similarity.find_similar_pairs_lsh(
                members, ["day"], Fraction(4, 5), work
            )
        assert_rows_equal(actual, expected)
        return joins.get_max_group_size(
            candidates_spy.call_args.args[0], ["fund", "ticker"]
        )

    assert measure_max_replication() == 1
    with patch.object(similarity, "BLOCK_ROWS", 2):
        assert measure_max_replication() > 1


def test_connected_components_on_chain_star_and_cycle(spark, work):
    edges = [(f"c{n:03}", f"c{n + 1:03}") for n in range(60)]
    edges += [("hub", f"a{n}") for n in range(100)] + [
        ("x", "y"),
        ("y", "x"),
        ("y", "z"),
        ("z", "x"),
    ]
    actual = graphs.connected_components(
        make_df(spark, "a string, b string", edges), work
    )
    assert_rows_equal(actual, compute_connected_components(edges))


def test_shortest_paths_through_chains_hubs_and_cycles(spark, work):
    edges = [(n, n + 1) for n in range(40)] + [(40, 20), (5, 15), (50, 50)]
    edges += [edge for n in range(61, 80) for edge in ((60, n), (n, 60))]
    depths = dict.fromkeys(edges, 1)
    for depth in range(2, 50):
        extended_paths = {
            (source, target)
            for source, via in depths
            for start, target in edges
            if start == via
        }
        depths = dict.fromkeys(extended_paths, depth) | depths
    actual = graphs.shortest_paths(
        make_df(spark, "source int, target int", edges), work
    )
    assert_rows_equal(actual, [(*pair, depth) for pair, depth in depths.items()])


def compute_exposures_by_matrix(data_dir) -> dict[tuple, float]:
    """Compute look-through exposures by repeatedly squaring the holdings transition matrix."""
    market_values = defaultdict(dict)
    for fund, _, ticker, _, _, value, _ in run_sql(
        data_dir, sql.load_sql("latest_holdings")
    )[1]:
        if value > 0:
            market_values[fund][ticker] = value
    nodes = sorted(
        {
            *market_values,
            *(ticker for holdings in market_values.values() for ticker in holdings),
        }
    )
    transition = np.array(
        [[market_values.get(a, {a: 1}).get(b, 0) for b in nodes] for a in nodes],
        dtype=float,
    )
    for _ in range(40):
        transition /= transition.sum(axis=1, keepdims=True)
        transition = transition @ transition
    exposures = (
        (nodes[a], nodes[b], transition[a, b]) for a, b in zip(*transition.nonzero())
    )
    return {
        (a, b): share
        for a, b, share in exposures
        if a in market_values and b not in market_values
    }


def assert_exposures(spark, data_dir) -> None:
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            QUERIES["lookthrough_exposure"](spark, str(data_dir))
        )
    }
    assert actual == pytest.approx(
        compute_exposures_by_matrix(data_dir), rel=1e-9, abs=0
    )


def test_exposures_on_sample_tables(spark, sample_dir):
    assert_exposures(spark, sample_dir)


def test_exposures_with_slow_convergence_closed_cycles_and_short_positions(
    spark, tmp_path
):
    market_values = {
        "LEAK1": {"LEAK2": 999, "x": 1},
        "LEAK2": {"LEAK1": 998, "y": 2},
        "TRAP1": {"TRAP2": 5},
        "TRAP2": {"TRAP1": 5, "x": -5},
        "SELF": {"SELF": 1, "TRAP1": 1, "LEAK1": 1, "SHORT": 1},
        "SHORT": {"x": -1},
        **{f"CHAIN{n}": {f"CHAIN{n + 1}": 1} for n in range(12)},
    }
    rows = [
        (fund, day(1), t, "n", 1, value, 1)
        for fund in market_values
        for t, value in market_values[fund].items()
    ]
    append_to_table(tmp_path, "holdings", rows)
    assert_exposures(spark, tmp_path)


@pytest.mark.parametrize(
    "analysis",
    [
        relations.fund_overlap,
        relations.fund_families,
        relations.fund_nesting,
        relations.lookthrough_exposure,
    ],
)
def test_empty_holdings_produce_no_relations(spark, analysis):
    assert analysis(make_df(spark, "holdings", [])).isEmpty()
