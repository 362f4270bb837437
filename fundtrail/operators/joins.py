"""Join helpers for skewed data, where one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

BLOCK_ROWS = 256
# With a million keys, a Bloom filter of this size has a false positive rate of 3%.
SIEVE_BITS = 2**25


def get_max_group_size(rows: DataFrame, group_cols: Sequence[str]) -> int:
    """Return the number of rows in the largest group."""
    return rows.groupBy(*group_cols).count().agg(F.max("count")).first()[0] or 0


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a per-group ``lookup`` so that Spark can split a hot key across tasks.

    Adaptive query execution (AQE) broadcasts a side that is small at runtime, and otherwise splits
    skewed partitions. It skips the split when one side is an aggregate on the same key, or when a
    downstream step reuses the join's partitioning. An extra join column prevents both cases.
    """
    key_hash = xxhash64(*_coerce_join_keys(rows, lookup, key))
    hashed = rows.withColumn("_route", key_hash)
    return hashed.join(
        lookup.withColumn("_route", key_hash), [*key, "_route"], how
    ).drop("_route")


def _coerce_join_keys(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> list[Column | str]:
    """Cast join keys to their common types, as equal values of different types hash differently."""
    if all(rows.schema[name].dataType == lookup.schema[name].dataType for name in key):
        return list(key)
    common_schema = rows.select(*key).union(lookup.select(*key)).schema
    return [col(field.name).cast(field.dataType) for field in common_schema]


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without a shuffle, into possible matches of ``keys`` and non-matches.

    The key hashes are broadcast as a bitmap whose size is bounded regardless of the key count. The
    first DataFrame contains every match, including null keys, plus some false positives, so callers
    must follow up with an exact match.
    """
    bit_index = pmod(xxhash64(*_coerce_join_keys(rows, keys, keys.columns)), SIEVE_BITS)
    bit_position_cols = {
        "_word": shiftright(bit_index, 6),
        "_bit": (bit_index % 64).cast("int"),
    }
    word_bits = expr("bit_or(shiftleft(1L, _bit)) AS _bits")
    bitmap = keys.withColumns(bit_position_cols).groupBy("_word").agg(word_bits)
    probed = rows.withColumns(bit_position_cols).join(
        broadcast(bitmap), "_word", "left"
    )
    is_hit = expr("getbit(_bits, _bit) <=> 1")
    return probed.filter(is_hit)[rows.columns], probed.filter(~is_hit)[rows.columns]


def filter_to_group_max(
    rows: DataFrame, group_cols: Sequence[str], value: Column | str
) -> DataFrame:
    """Return all rows whose ``value`` equals the maximum of their group.

    The maximum is aggregated map-side and joined back, because a window would sort each group in
    a single task.
    """
    rows = rows.withColumn("_value", col(value) if isinstance(value, str) else value)
    group_max = rows.groupBy(*group_cols).agg(F.max("_value").alias("_value"))
    return skew_aware_join(rows, group_max, [*group_cols, "_value"], "left_semi").drop(
        "_value"
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, key: Sequence[str], right_id: str
) -> DataFrame:
    """Inner join on keys that may be heavily skewed on both sides.

    The cost of such a key is the product of its row counts on each side, which AQE cannot detect.
    Each key's right rows are therefore salted by ``right_id`` into blocks of about ``BLOCK_ROWS``,
    and its left rows are replicated to every block. Salting is skipped if all keys fit one block.
    """
    if get_max_group_size(right, key) <= BLOCK_ROWS:
        return skew_aware_join(left, right, key)
    block_counts = right.groupBy(*key).agg(
        ceil(count("*") / BLOCK_ROWS).alias("_blocks")
    )
    salted = skew_aware_join(right, block_counts, key).withColumn(
        "_block", pmod(xxhash64(right_id), "_blocks")
    )
    replicated = skew_aware_join(left, block_counts, key).withColumn(
        "_block", expr("explode(sequence(0, _blocks - 1))")
    )
    # The join can fan out heavily, so repartition even if the other side gets broadcast.
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = skew_aware_join(
        replicated.repartition(n_partitions), salted.drop("_blocks"), [*key, "_block"]
    )
    return joined.drop("_block", "_blocks")


def prune_by_range(table: DataFrame, reference: DataFrame, column: str) -> DataFrame:
    """Filter a large table to the min/max range of ``column`` in ``reference``, before a join.

    The bounds are pushed down to the Parquet scan, so IDs that increase over time let it skip
    nearly all historical data.
    """
    lower_bound, upper_bound = reference.agg(F.min(column), F.max(column)).first()
    return table.filter(col(column).between(lit(lower_bound), lit(upper_bound)))
