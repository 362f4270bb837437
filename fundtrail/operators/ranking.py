"""Skew-safe ranking and window operations for groups of any size.

A window sorts each group in a single task. These operators use one only after checking that no
group exceeds ``spark.fundtrail.hotGroupRows``, and otherwise fall back to range partitioning.
The sort order must have no ties.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lag,
    median,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from fundtrail.operators.joins import skew_aware_join, get_max_group_size
from fundtrail.storage.workspace import materialize

HOT_GROUP_ROWS_KEY = "spark.fundtrail.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 250_000

SortOrder = Sequence[Column | str]


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    output_col: str,
    at_most: int | None = None,
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within each group, sorted by ``order_by``.

    ``at_most`` is an upper bound on the group size, for callers that can compute one more cheaply
    than by counting ``df``.
    """
    if _fits_one_task(df, group_cols, at_most):
        window = Window.partitionBy(*group_cols).orderBy(*order_by)
        return df.withColumn(output_col, row_number().over(window).cast("bigint"))
    return _row_number_by_range_partition(df, group_cols, order_by, output_col)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    n: int,
    output_col: str,
) -> DataFrame:
    """Return each group's first ``n`` rows by ``order_by``, numbered in ``output_col``."""
    # Up to this limit Spark keeps only n rows per group in each map task, before the shuffle.
    limit = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n > limit:
        return with_row_number(df, group_cols, order_by, output_col).filter(
            col(output_col) <= n
        )
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    top_n = df.withColumn(output_col, row_number().over(window)).filter(
        col(output_col) <= n
    )
    return top_n.withColumn(output_col, col(output_col).cast("bigint"))


def with_lag_columns(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    lag_cols: Mapping[str, str],
) -> DataFrame:
    """Add values from each group's previous row; ``lag_cols`` maps new names to source columns."""
    if _fits_one_task(df, group_cols):
        window = Window.partitionBy(*group_cols).orderBy(*order_by)
        return df.withColumns(
            {alias: lag(source).over(window) for alias, source in lag_cols.items()}
        )
    numbered = _row_number_by_range_partition(df, group_cols, order_by, "_place")
    lagged = numbered.select(
        *group_cols,
        (col("_place") + 1).alias("_place"),
        *(col(source).alias(alias) for alias, source in lag_cols.items()),
    )
    return _null_safe_join(numbered, lagged, [*group_cols, "_place"], "left").drop(
        "_place"
    )


def with_group_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, at_most: int | None = None
) -> DataFrame:
    """Add each group's exact ``median`` of ``value_col`` and its non-null count, ``n_values``.

    Needs only one shuffle if every group fits in a task. See ``with_row_number`` for ``at_most``.
    """
    if _fits_one_task(df, group_cols, at_most):
        window = Window.partitionBy(*group_cols)
        return df.withColumns(
            {
                "n_values": count(value_col).over(window),
                "median": median(value_col).over(window),
            }
        )
    numbered = _row_number_by_range_partition(
        df, group_cols, [col(value_col).asc_nulls_last()], "_place"
    )
    counts = numbered.groupBy(*group_cols).agg(count(value_col).alias("n_values"))
    medians = (
        _null_safe_join(
            numbered.select(*group_cols, value_col, "_place"), counts, group_cols
        )
        .filter("2 * _place BETWEEN n_values AND n_values + 2")
        .groupBy(*group_cols, "n_values")
        .agg(avg(value_col).alias("median"))
    )
    return _null_safe_join(numbered.drop("_place"), medians, group_cols)


def _fits_one_task(
    df: DataFrame, group_cols: Sequence[str], at_most: int | None = None
) -> bool:
    limit = int(
        df.sparkSession.conf.get(HOT_GROUP_ROWS_KEY, str(DEFAULT_HOT_GROUP_ROWS))
    )
    return (get_max_group_size(df, group_cols) if at_most is None else at_most) <= limit


def _row_number_by_range_partition(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Number rows within range partitions, offset by the group's row count in earlier partitions.

    The partitioned data is materialized because the range boundaries come from sampling and could
    change on recomputation.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    running_count = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    )
    offsets = (
        partitioned.groupBy(*group_cols, "_slice")
        .agg(count("*").alias("_rows"), F.max("_serial").alias("_last"))
        .select(*group_cols, "_slice", (running_count - col("_last")).alias("_shift"))
    )
    with_offsets = _null_safe_join(partitioned, offsets, [*group_cols, "_slice"])
    return with_offsets.select(*df.columns, expr("_serial + _shift").alias(output_col))


def _null_safe_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``skew_aware_join`` with null-safe key equality, matching how windows partition nulls."""
    df, lookup = (side.withColumn("_key", struct(*key)) for side in (df, lookup))
    return skew_aware_join(df, lookup.drop(*key), ["_key"], how).drop("_key")
