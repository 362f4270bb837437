"""A random forest trained with Spark ML and evaluated as a column expression.

An expression can score array elements in place, so the parts of a document can be classified
without exploding it into rows and shuffling them back together.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    from_json,
    lit,
    when,
    xxhash64,
)

from fundtrail.functions.arrays import bind

NODES_SCHEMA = (
    "array<struct<feature: int, limit: double, low: int, high: int, vote: double>>"
)
NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class Forest:
    """All trees flattened into one node list. Each leaf holds a vote and points to itself."""

    nodes: list[dict]
    roots: list[int]
    depth: int

    def vote(self, features: Column) -> Column:
        """Return the fraction of trees that predict the positive class for a feature array."""
        nodes = from_json(lit(json.dumps(self.nodes)), NODES_SCHEMA)

        def count_votes(values: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                is_low = values[node["feature"]] <= node["limit"]
                return nodes[when(is_low, node["low"]).otherwise(node["high"])]

            def add_tree_vote(acc: Column, root: Column) -> Column:
                steps = array_repeat(lit(0), self.depth)
                return acc + aggregate(steps, nodes[root], descend)["vote"]

            return aggregate(lit(self.roots), lit(0.0), add_tree_vote)

        return bind(features, count_votes) / len(self.roots)


def fit(
    examples: DataFrame, max_rows: int, n_trees: int, depth: int, seed: int = 0
) -> Forest:
    """Train a forest to predict the boolean ``label`` from the ``features`` array.

    Larger inputs are sampled down to the ``max_rows`` rows with the lowest hash over all columns.
    The result is independent of row order and partitioning.
    """
    sample = (
        examples.filter(col("label").isNotNull())
        .orderBy(xxhash64(*examples.columns))
        .limit(max_rows)
        .coalesce(1)
        .select(
            array_to_vector("features").alias("features"), col("label").cast("double")
        )
        .cache()
    )
    try:
        if sample.select("label").distinct().count() < 2:
            raise ValueError("Training needs examples of both labels.")
        classifier = RandomForestClassifier(
            numTrees=n_trees, maxDepth=depth, maxBins=64, seed=seed
        )
        model = classifier.fit(sample)
    finally:
        sample.unpersist()
    nodes = []
    matches = NODE_PATTERN.finditer(model.toDebugString)
    return Forest(nodes, [_parse_tree(matches, nodes) for _ in range(n_trees)], depth)


def _parse_tree(matches: Iterator[re.Match], nodes: list[dict]) -> int:
    """Parse one tree in preorder from ``matches`` into ``nodes`` and return its root index."""
    feature, threshold, vote = next(matches).groups()
    index = len(nodes)
    node = {
        "feature": int(feature or 0),
        "limit": float(threshold or 0),
        "vote": float(vote or 0),
    }
    nodes.append(node)
    for branch in ("low", "high"):
        node[branch] = index if vote else _parse_tree(matches, nodes)
    return index
