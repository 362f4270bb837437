"""Helpers for reproducible model training."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

EXAMPLES_PER_TASK = 100_000


def repartition_deterministically(
    examples: DataFrame, n_examples: int, *key_cols: str
) -> DataFrame:
    """Repartition and sort examples by ``key_cols`` so that their layout depends only on the data.

    Spark ML seeds its sampling per partition, so a seed reproduces a model only if the partitions
    and their row order are independent of the cluster and of the input partitioning.
    """
    n_partitions = max(1, math.ceil(n_examples / EXAMPLES_PER_TASK))
    return examples.repartition(n_partitions, *key_cols).sortWithinPartitions(*key_cols)
