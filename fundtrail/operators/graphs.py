"""Graph algorithms implemented as iterative joins. Each iteration is staged to truncate lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from fundtrail.operators.joins import skew_aware_join, join_many_to_many
from fundtrail.storage.workspace import Workspace

# Convergence is quadratic, so a final relative change of 1e-7 leaves an error of about 1e-14.
CONVERGENCE_TOLERANCE = 1e-7


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``component`` and ``n_nodes`` for each ``node`` of the undirected edges ``(a, b)``.

    A component's ID is its smallest node. Uses randomised contraction (Bögeholz, Brand and Todor,
    2020): each node is merged into the node with the lowest hash within two hops. A star contracts
    in one iteration, and any graph, even a long chain, shrinks by a constant factor per iteration.
    """
    leader_mappings = []
    edges = workspace.stage(_normalize_edges(edges))
    while not leader_mappings or not edges.isEmpty():
        leaders = workspace.stage(_elect_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        for endpoint in ("a", "b"):
            edges = skew_aware_join(
                edges, leaders.toDF(endpoint, f"leader_{endpoint}"), [endpoint]
            )
        edges = workspace.stage(
            _normalize_edges(edges.selectExpr("leader_a AS a", "leader_b AS b"))
        )

    labels = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        final_labels = labels.toDF("leader", "final")
        labels = skew_aware_join(mapping, final_labels, ["leader"], "left").selectExpr(
            "node", "coalesce(final, leader) AS leader"
        )
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("n_nodes")
    )
    return skew_aware_join(labels, components, ["leader"]).drop("leader")


def shortest_paths(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return every ``(source, target)`` linked by one or more edges, with the minimum ``depth``.

    Each iteration extends only the frontier, the longest paths found so far. While the result is
    sparse, as in long chains, the frontier is extended by all known paths, which doubles the depth.
    Once it is dense the stride stops growing, as a long stride would generate many duplicate pairs.
    """
    paths = new_paths = workspace.stage(edges.distinct().withColumn("depth", lit(1)))
    n_paths = n_edges = paths.count()
    depth = max_depth_found = stride = 1
    while max_depth_found == depth:
        if n_paths <= 2 * depth * n_edges:
            stride = depth
        frontier = new_paths.filter(col("depth") == depth).selectExpr(
            "source", "target AS via"
        )
        extensions = paths.filter(col("depth") <= stride).withColumnRenamed(
            "source", "via"
        )
        new_paths = workspace.stage(
            join_many_to_many(frontier, extensions, ["via"], "target")
            .groupBy("source", "target")
            .agg((F.min("depth") + depth).alias("depth"))
            .join(paths, ["source", "target"], "left_anti")
        )
        n_new_paths, max_depth_found = new_paths.agg(count("*"), F.max("depth")).first()
        paths = paths.unionByName(new_paths)
        n_paths = n_paths + n_new_paths
        depth = depth + stride
    return paths


def propagate_flows(flows: DataFrame, workspace: Workspace) -> DataFrame:
    """Propagate weighted flows through chains and cycles to compute each source's final shares.

    A flow sends ``share`` of ``source`` to ``target``, where it either terminates (``is_settled``)
    or follows the target's outgoing flows. Each iteration self-joins the flows, doubling the path
    length covered, until no settled pair is new and all shares have converged. Value that cycles
    indefinitely never settles and is excluded.
    """
    flows = workspace.stage(flows.withColumn("is_growing", lit(True)))
    while all(
        flows.selectExpr(
            "any(NOT is_settled)", "any(is_settled AND is_growing)"
        ).first()
    ):
        unsettled = flows.filter("NOT is_settled").selectExpr(
            "source", "target AS via", "share AS sent"
        )
        outgoing = flows.withColumnRenamed("source", "via")
        propagated = join_many_to_many(
            unsettled, outgoing, ["via"], "target"
        ).selectExpr(
            "source", "target", "is_settled", "sent * share AS share", "true AS is_new"
        )
        settled = flows.filter("is_settled").selectExpr(
            *propagated.columns[:-1], "false AS is_new"
        )
        flows = workspace.stage(
            propagated.unionByName(settled)
            .groupBy("source", "target", "is_settled")
            .agg(
                F.sum("share").alias("share"),
                expr(
                    f"every(is_new) OR sum(if(is_new, share, 0)) > {CONVERGENCE_TOLERANCE} * sum(share)"
                ).alias("is_growing"),
            )
        )
    return flows.filter("is_settled").select("source", "target", "share")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    neighbors = edges.selectExpr("stack(4, a, b, b, a, a, a, b, b) AS (node, via)")
    one_hop_min = neighbors.groupBy("node").agg(
        expr(f"min(struct(xxhash64({seed}, via), via))")
    )
    return (
        skew_aware_join(neighbors, one_hop_min.toDF("via", "lowest"), ["via"])
        .groupBy("node")
        .agg(F.min("lowest")["via"].alias("leader"))
    )
