"""Cluster funds into peer groups that invest in similar securities.

Each fund is represented by the unit vector of its long, non-cash position values. Spark ML's
k-means needs dense, fixed-size centroids, so it runs on tickers hashed into ``NUM_HASH_FEATURES``
buckets. The clusters are then refined on the exact tickers using joins, with the centroids stored
in a table that can be any size.
"""

from __future__ import annotations

from itertools import count

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    from_json,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from fundtrail.functions.positions import is_cash
from fundtrail.models.training import repartition_deterministically
from fundtrail.operators.joins import skew_aware_join
from fundtrail.operators.snapshots import latest_snapshots
from fundtrail.storage.workspace import Workspace, materialize

NUM_HASH_FEATURES = 2**16
# Clustering has converged when at most this fraction of funds is closer to another centroid.
CONVERGENCE_TOLERANCE = 0.01
# Portfolios overlap so little that a fund is closest to whichever centroid it contributes to. The
# first iterations therefore use Hartigan's rule, which corrects for the fund's effect on each one.
HARTIGAN_PASSES = 4


def style_clusters(holdings: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Return each fund's ``cluster``, of at most ``k``, and squared ``distance`` to its centroid."""
    with Workspace(holdings.sparkSession) as workspace:
        vectors = workspace.stage(_unit_vectors(holdings, workspace))
        clusters = _initial_clusters(vectors, k, seed, workspace)
        for iteration in count():
            use_hartigan = iteration < HARTIGAN_PASSES
            assignments = workspace.stage(
                _assign_clusters(vectors, clusters, use_hartigan, workspace)
            )
            reassignment_rate, surviving_clusters = assignments.selectExpr(
                "zeroifnull(avg(int(best != cluster)))",
                "collect_set(if(best = cluster, cluster, NULL))",
            ).first()
            if reassignment_rate <= CONVERGENCE_TOLERANCE:
                break
            # Batch reassignment could empty a cluster, so one that would lose all members keeps them.
            can_reassign = (
                col("cluster").isin(surviving_clusters) if use_hartigan else lit(True)
            )
            next_cluster = when(can_reassign, col("best")).otherwise(col("cluster"))
            clusters = assignments.select("fund", next_cluster.alias("cluster"))
        return materialize(assignments.select("fund", "cluster", "distance"))


def _unit_vectors(holdings: DataFrame, workspace: Workspace) -> DataFrame:
    long_positions = latest_snapshots(holdings).filter(
        (col("market_value") > 0) & ~is_cash()
    )
    long_positions = workspace.stage(
        long_positions.select("fund", "ticker", "market_value")
    )
    norms = long_positions.groupBy("fund").agg(
        expr("sqrt(sum(market_value * market_value)) AS length")
    )
    return skew_aware_join(long_positions, norms, ["fund"]).selectExpr(
        "fund", "ticker", "market_value / length AS x"
    )


def _initial_clusters(
    vectors: DataFrame, k: int, seed: int, workspace: Workspace
) -> DataFrame:
    hashed_vectors = workspace.stage(_hash_features(vectors))
    n_funds = hashed_vectors.count()
    if min(n_funds, k) < 2:
        return hashed_vectors.selectExpr("fund", "0 AS cluster")
    # The block solver fails when there are fewer than k distinct funds.
    k_means = KMeans(k=k, seed=seed, solver="row", predictionCol="cluster")
    model = k_means.fit(repartition_deterministically(hashed_vectors, n_funds, "fund"))
    return workspace.stage(model.transform(hashed_vectors).select("fund", "cluster"))


def _hash_features(vectors: DataFrame) -> DataFrame:
    """Hash tickers into one sparse ML vector per fund, which Spark SQL can only build from JSON."""
    sparse_struct = struct(
        lit(0).alias("type"),
        lit(NUM_HASH_FEATURES).alias("size"),
        col("slots.slot").alias("indices"),
        col("slots.x").alias("values"),
    )
    vector_json = to_json(struct(sparse_struct.alias("features")))
    features = from_json(vector_json, StructType().add("features", VectorUDT()))[
        "features"
    ]
    return (
        vectors.groupBy(
            "fund", pmod(F.hash("ticker"), lit(NUM_HASH_FEATURES)).alias("slot")
        )
        .agg(F.round(F.sum("x"), 9).alias("x"))
        .groupBy("fund")
        .agg(sort_array(collect_list(struct("slot", "x"))).alias("slots"))
        .select("fund", features.alias("features"))
    )


def _assign_clusters(
    vectors: DataFrame, clusters: DataFrame, use_hartigan: bool, workspace: Workspace
) -> DataFrame:
    """Return each fund's squared ``distance`` to its current centroid and its ``best`` cluster."""
    cluster_sizes = dict(sorted(clusters.groupBy("cluster").count().collect())) or {
        0: 1
    }
    members = skew_aware_join(vectors, clusters, ["fund"])
    centroids = workspace.stage(
        members.groupBy("ticker").agg(
            *(
                expr(f"sum(if(cluster = {c}, x, 0)) / {n} AS mean_{c}")
                for c, n in cluster_sizes.items()
            )
        )
    )
    squared_norms = centroids.selectExpr(
        *(f"zeroifnull(sum(mean_{c} * mean_{c}))" for c in cluster_sizes)
    ).first()
    # |x - m|^2 = 1 - 2 x.m + |m|^2. Round so that results do not depend on summation order.
    distances = (
        expr(f"round(abs(1 - 2 * sum(x * mean_{c}) + {squared_norm!r}D), 10) AS to_{c}")
        for c, squared_norm in zip(cluster_sizes, squared_norms)
    )

    def build_candidate_expr(c: int, n: int) -> str:
        correction = (
            f"if(cluster = {c}, {n} / {max(n - 1, 1)}, {n} / {n + 1})"
            if use_hartigan
            else "1"
        )
        return f"named_struct('cost', {correction} * to_{c}, 'is_move', cluster != {c}, 'cluster', {c})"

    when_clauses = " ".join(f"WHEN {c} THEN to_{c}" for c in cluster_sizes)
    candidates = ", ".join(build_candidate_expr(c, n) for c, n in cluster_sizes.items())
    return (
        skew_aware_join(members, centroids, ["ticker"])
        .groupBy("fund", "cluster")
        .agg(*distances)
        .selectExpr(
            "fund",
            "cluster",
            f"CASE cluster {when_clauses} END AS distance",
            f"array_min(array({candidates})).cluster AS best",
        )
    )
