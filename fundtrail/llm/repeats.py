"""Find duplicate occurrences of hashed document segments and merge them into spans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from fundtrail.operators.joins import skew_aware_join
from fundtrail.storage.workspace import Workspace


def find_duplicate_occurrences(
    segments: DataFrame, digest_cols: Sequence[str], workspace: Workspace
) -> DataFrame:
    """Return all but the first occurrence of each digest (``doc``, ``start`` and ``digest_cols``).

    Most digests are unique, so an initial count over the digest columns alone limits the remaining
    work to duplicates. Counts and first occurrences use map-side aggregation and are joined back,
    so a very common passage never ends up in a single task.
    """
    duplicate_digests = (
        segments.groupBy(*digest_cols).count().filter("count > 1").drop("count")
    )
    occurrences = workspace.stage(
        skew_aware_join(segments, duplicate_digests, digest_cols, "left_semi")
    )
    position = struct("doc", "start")
    first_positions = occurrences.groupBy(*digest_cols).agg(
        F.min(position).alias("first")
    )
    return (
        skew_aware_join(occurrences, first_positions, digest_cols)
        .filter(position != col("first"))
        .drop("first")
    )


def merge_spans(ranges: DataFrame, min_length: int = 1) -> DataFrame:
    """Merge each ``doc``'s overlapping or adjacent ranges into a sorted ``spans`` array.

    Ranges run from ``start`` to ``end``, and merged ranges shorter than ``min_length`` are dropped.
    Identical ranges are deduplicated map-side first, so a document's task receives each range
    once, regardless of how many duplicate rows there are.
    """
    doc_window = Window.partitionBy("doc").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = when(
        coalesce(col("start") > prev_max_end, lit(True)), col("start")
    )
    return (
        ranges.select("doc", "start", "end")
        .distinct()
        .withColumn("opening", new_span_start)
        .select("doc", "end", F.max("opening").over(doc_window).alias("start"))
        .groupBy("doc", "start")
        .agg(F.max("end").alias("end"))
        .filter(col("end") - col("start") >= min_length)
        .groupBy("doc")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )
