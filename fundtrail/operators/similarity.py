"""Set similarity joins that find portfolios with overlapping tickers without comparing all pairs.

``members`` has one row per ``fund`` and ``ticker``. Similarity is the Jaccard index of two funds'
ticker sets. Every search has the same four steps: deduplicate identical portfolios, generate
candidate pairs, verify their overlap, and expand the results back to the duplicates.
A portfolio is never collected into a single row, so there is no limit on its size.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode_outer,
    expr,
    least,
    sort_array,
    xxhash64,
)

from fundtrail.functions.amounts import stable_sum
from fundtrail.operators.graphs import connected_components
from fundtrail.operators.joins import (
    BLOCK_ROWS,
    skew_aware_join,
    join_many_to_many,
    get_max_group_size,
)
from fundtrail.operators.ranking import with_row_number
from fundtrail.storage.workspace import Workspace

# A pair with similarity s is missed with probability (1 - s**5)**18: 0.08% at s = 0.8.
NUM_BANDS = 18
HASHES_PER_BAND = 5


def find_similar_pairs(
    members: DataFrame, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Return every ``(fund_a, fund_b, n_shared, n_either)`` at or above ``threshold``.

    The search is exact. If ``members`` has a ``weight`` column, each pair also gets
    ``weight_overlap``, the sum of the smaller weight of each shared ticker, and portfolios count
    as duplicates only if their weights match too.
    """
    duplicate_map = workspace.stage(_mark_duplicates(_fingerprint_portfolios(members)))
    prefixes = workspace.stage(
        _build_prefixes(members, duplicate_map.drop("weight_overlap"), threshold)
    )
    pairs = _verified(_prefix_candidates(prefixes, threshold), members, threshold)
    return _expand_duplicate_pairs(pairs, duplicate_map)


def find_similar_groups(
    members: DataFrame, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Return the connected components of ``find_similar_pairs`` without enumerating all pairs.

    If many near-duplicates share a hot ticker, each is first compared with a single hub portfolio.
    This connects most of them, and the exact search then skips pairs in the same component.
    """
    duplicate_map = workspace.stage(_mark_duplicates(_fingerprint_portfolios(members)))
    prefixes = workspace.stage(_build_prefixes(members, duplicate_map, threshold))
    edges = duplicate_map.selectExpr("fund AS a", "original AS b")
    if get_max_group_size(prefixes.filter("is_indexed"), ["ticker"]) > BLOCK_ROWS:
        hub_edges = _pairs_to_edges(
            _verified(_hub_candidates(prefixes), members, threshold)
        )
        components = workspace.stage(
            connected_components(hub_edges, workspace).selectExpr(
                "node AS fund", "component"
            )
        )
        edges = edges.unionByName(components.toDF("a", "b"))
        candidates = _cross_component_candidates(prefixes, components, threshold)
    else:
        candidates = _prefix_candidates(prefixes, threshold)
    verified_edges = _pairs_to_edges(_verified(candidates, members, threshold))
    return connected_components(edges.unionByName(verified_edges), workspace)


def find_similar_pairs_lsh(
    members: DataFrame, scope: Sequence[str], threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Like ``find_similar_pairs``, but within each ``scope`` and prefiltered with MinHash LSH.

    A single aggregation prunes every portfolio that shares no LSH bucket with another. Among the
    rest, a candidate pair must share both a bucket and a prefix ticker. Either filter alone can
    yield too many candidates: buckets when small funds all hold one popular ticker, and prefixes
    when there are few distinct tickers. Reported similarities are exact, and identical sets are
    always found. The bands are tuned for thresholds of 0.8 and above.
    """
    portfolio_key = [*scope, "fund"]
    # Include the scope in the hash so that false negatives are independent across scopes.
    hashed = members.withColumn("token", xxhash64(*scope, "ticker"))
    portfolios = workspace.stage(_fingerprint_portfolios(hashed, scope, _lsh_buckets()))
    bucket_entries = portfolios.select(
        *portfolio_key, explode_outer("buckets").alias("bucket")
    )
    shared_buckets = bucket_entries.groupBy("bucket").count().filter("count > 1")
    buckets = (
        skew_aware_join(bucket_entries, shared_buckets, ["bucket"], "left_semi")
        .groupBy(*portfolio_key)
        .agg(sort_array(collect_list("bucket")).alias("buckets"))
    )
    buckets = workspace.stage(buckets)
    candidate_portfolios = skew_aware_join(
        portfolios.drop("buckets"), buckets, portfolio_key, "left_semi"
    )
    duplicate_map = workspace.stage(_mark_duplicates(candidate_portfolios, scope))
    members = workspace.stage(
        skew_aware_join(
            members, duplicate_map.filter("fund = original"), portfolio_key, "left_semi"
        )
    )

    # Bucket arrays are much wider than a member row, so join them only to shared prefix tickers.
    prefixes = _build_prefixes(members, duplicate_map, threshold, scope).filter(
        "n_holders > 1"
    )
    prefixes = workspace.stage(skew_aware_join(prefixes, buckets, portfolio_key))
    candidates = _lsh_candidates(prefixes, threshold, scope)
    return _expand_duplicate_pairs(
        _verified(candidates, members, threshold, scope), duplicate_map, scope
    )


def _lsh_buckets() -> Column:
    """Build an aggregate that hashes each band of the ``token`` MinHash signature to a bucket."""
    minhashes = [
        f"min(xxhash64({seed}, token))" for seed in range(NUM_BANDS * HASHES_PER_BAND)
    ]
    bands = (
        f"xxhash64({', '.join(minhashes[band::NUM_BANDS])})"
        for band in range(NUM_BANDS)
    )
    return expr(f"array({', '.join(bands)}) AS buckets")


def _fingerprint_portfolios(
    members: DataFrame, scope: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Return each portfolio's ``size`` and a 128-bit ``fingerprint`` of its members."""
    hash_cols = "ticker"
    if "weight" in members.columns:
        hash_cols = "ticker, weight"
        extra_aggs = (*extra_aggs, stable_sum("weight").alias("weight_overlap"))
    fingerprint = expr(
        f"struct(bit_xor(xxhash64(1, {hash_cols})), bit_xor(xxhash64(2, {hash_cols})))"
    )
    return members.groupBy(*scope, "fund").agg(
        count("*").alias("size"), fingerprint.alias("fingerprint"), *extra_aggs
    )


def _mark_duplicates(portfolios: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``original``, the canonical (first) fund with identical tickers, and ``n_copies``."""
    dedup_key = [*scope, "size", "fingerprint"]
    canonical_funds = portfolios.groupBy(*dedup_key).agg(
        F.min("fund").alias("original"), count("*").alias("n_copies")
    )
    return skew_aware_join(portfolios, canonical_funds, dedup_key).drop("fingerprint")


def _expand_duplicate_pairs(
    pairs: DataFrame, duplicate_map: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Expand pairs of canonical funds to all their duplicates. The output needs no verification."""
    self_pairs = duplicate_map.filter("fund = original AND n_copies > 1").selectExpr(
        "*", "fund AS fund_a", "fund AS fund_b", "size AS n_shared", "size AS n_either"
    )
    metric_cols = pairs.drop(*scope, "fund_a", "fund_b").columns
    pairs = pairs.unionByName(self_pairs.select(*pairs.columns))
    for side in ("a", "b"):
        funds = duplicate_map.selectExpr(
            *scope, f"original AS fund_{side}", f"fund AS copy_{side}"
        )
        pairs = join_many_to_many(
            pairs, funds, [*scope, f"fund_{side}"], f"copy_{side}"
        )
    return pairs.filter("fund_a != fund_b OR copy_a < copy_b").selectExpr(
        *scope,
        "least(copy_a, copy_b) AS fund_a",
        "greatest(copy_a, copy_b) AS fund_b",
        *metric_cols,
    )


def _build_prefixes(
    members: DataFrame,
    duplicate_map: DataFrame,
    threshold: Fraction,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return each canonical fund's prefix: its rarest tickers, one of which any match must hold.

    This is the prefix filter of PPJoin (Xiao, Wang, Lin and Yu, 2008). ``rest`` counts the
    remaining tickers, including this one, and so bounds the overlap of two portfolios whose first
    shared ticker is this one. The smaller portfolio of a pair needs only the shorter indexing
    prefix, flagged by ``is_indexed``.
    """
    portfolio_key = [*scope, "fund"]
    ticker_key = [*scope, "ticker"]
    canonical_funds = duplicate_map.filter("fund = original").drop(
        "original", "n_copies"
    )
    holdings = skew_aware_join(
        members.select(*portfolio_key, "ticker"), canonical_funds, portfolio_key
    )
    holder_counts = holdings.groupBy(*ticker_key).agg(count("*").alias("n_holders"))
    frequency_order = [desc("n_holders"), "ticker"]
    max_size = duplicate_map.agg(F.max("size")).first()[0] or 0
    ranked = with_row_number(
        skew_aware_join(holdings, holder_counts, ticker_key),
        portfolio_key,
        frequency_order,
        "rest",
        max_size,
    )
    p, q = threshold.as_integer_ratio()
    is_indexed = expr(f"rest * {p + q} >= size * {2 * p}")
    return ranked.filter(f"rest * {q} >= size * {p}").withColumn(
        "is_indexed", is_indexed
    )


def _prefix_candidates(
    prefixes: DataFrame, threshold: Fraction, within: Sequence[str] = ()
) -> DataFrame:
    index, probes = _split_index_and_probes(prefixes)
    joined = join_many_to_many(probes, index, [*within, "ticker"], "fund_a")
    return joined.filter(_positional_filter(threshold))


def _lsh_candidates(
    prefixes: DataFrame, threshold: Fraction, scope: Sequence[str]
) -> DataFrame:
    """Return the ``_prefix_candidates`` that also share at least one LSH bucket.

    Tickers with few holders are joined once and filtered on overlapping ``buckets``. Only hot
    tickers are exploded to one row per bucket; their pairs are kept in the first shared bucket.
    """
    exploded = prefixes.withColumn(
        "is_crowd", col("n_holders") > BLOCK_ROWS
    ).withColumn("bucket", explode_outer(expr("if(is_crowd, buckets, array(0L))")))
    shares_earlier_bucket = "exists(buckets_a, other -> other < bucket AND array_contains(buckets_b, other))"
    return _prefix_candidates(
        exploded, threshold, [*scope, "is_crowd", "bucket"]
    ).filter(
        f"if(is_crowd, NOT {shares_earlier_bucket}, arrays_overlap(buckets_a, buckets_b))"
    )


def _hub_candidates(prefixes: DataFrame) -> DataFrame:
    """Pair each portfolio with one pseudo-randomly chosen holder of each of its prefix tickers."""
    index, probes = _split_index_and_probes(prefixes)
    hub = expr("min_by(struct(fund_a, size_a), xxhash64(fund_a)) AS hub")
    hubs = index.groupBy("ticker").agg(hub).select("ticker", "hub.*")
    return skew_aware_join(probes, hubs, ["ticker"]).filter("fund_a != fund_b")


def _cross_component_candidates(
    prefixes: DataFrame, components: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``_prefix_candidates`` across components, without generating pairs within one."""
    labelled = skew_aware_join(prefixes, components, ["fund"], "left").withColumn(
        "component", coalesce("component", "fund")
    )
    index, probes = _split_index_and_probes(labelled)
    ticker_components = index.select("ticker", "component_a").distinct()
    cross_component_probes = join_many_to_many(
        probes, ticker_components, ["ticker"], "component_a"
    ).filter("component_a != component_b")
    joined = join_many_to_many(
        cross_component_probes, index, ["ticker", "component_a"], "fund_a"
    )
    return joined.filter(_positional_filter(threshold))


def _verified(
    candidates: DataFrame,
    members: DataFrame,
    threshold: Fraction,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Count each candidate pair's shared tickers and keep the pairs that meet the threshold."""
    pair_cols = [*scope, "fund_a", "size_a", "fund_b", "size_b"]
    weight_cols = ["weight"] * ("weight" in members.columns)
    holdings = members.select(*scope, "fund", "ticker", *weight_cols)
    holdings_a = _suffix_columns(holdings, "a")
    holdings_b = _suffix_columns(holdings, "b")
    weight_overlap = stable_sum(least("weight_a", "weight_b")).alias("weight_overlap")
    pair_tickers = skew_aware_join(
        candidates.select(*pair_cols).distinct(), holdings_a, [*scope, "fund_a"]
    )
    p, q = threshold.as_integer_ratio()
    return (
        pair_tickers.join(holdings_b, [*scope, "fund_b", "ticker"])
        .groupBy(*pair_cols)
        .agg(
            expr("count(*) AS n_shared"),
            expr("size_a + size_b - count(*) AS n_either"),
            *([weight_overlap] if weight_cols else []),
        )
        .drop("size_a", "size_b")
        .filter(f"n_shared * {q} >= n_either * {p}")
    )


def _size_filter(threshold: Fraction) -> str:
    """Build a predicate keeping each pair once, smaller first, if its size ratio qualifies."""
    p, q = threshold.as_integer_ratio()
    return f"if(size_a = size_b, fund_a < fund_b, size_a < size_b) AND size_a * {q} >= size_b * {p}"


def _positional_filter(threshold: Fraction) -> str:
    """Extend ``_size_filter`` to require enough remaining tickers to reach the minimum overlap."""
    p, q = threshold.as_integer_ratio()
    can_reach_overlap = f"least(rest_a, rest_b) * {p + q} >= (size_a + size_b) * {p}"
    return f"{_size_filter(threshold)} AND {can_reach_overlap}"


def _split_index_and_probes(prefixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    prefixes = prefixes.drop("n_holders")
    index = prefixes.filter("is_indexed")
    return _suffix_columns(index.drop("is_indexed"), "a"), _suffix_columns(
        prefixes.drop("is_indexed"), "b"
    )


def _suffix_columns(rows: DataFrame, side: str) -> DataFrame:
    names = ("fund", "size", "rest", "component", "buckets", "weight")
    return rows.withColumnsRenamed({name: f"{name}_{side}" for name in names})


def _pairs_to_edges(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("fund_a AS a", "fund_b AS b")
