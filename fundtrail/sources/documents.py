"""Parsing and staging logic shared by archive files and captured responses.

A *document* is a row that holds a table, or one chunk of a long table, as ``headers`` and ``rows``
of cells. This avoids having to join data rows to their header. A document also has:

- ``first_line_no``: the offset of its first row within the full table.
- ``given_date``: takes precedence over any date in the table.
- ``default_date``: the fallback when the table has no date.
- ``error``: set if the reader found no usable table.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    expr,
    get,
    lit,
    posexplode,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fundtrail.functions import delimited
from fundtrail.functions.dates import parse_date
from fundtrail.functions.headers import DATE_KEYS, date_column_indices
from fundtrail.functions.text import null_if_missing
from fundtrail.operators import cleaning
from fundtrail.operators.conform import resolve_aliases
from fundtrail.operators.loads import StagedLoads, LoadSpec, resolve_load_errors
from fundtrail.schemas import POSITION_FIELDS
from fundtrail.storage.workspace import Workspace

# A single value can be up to 2 GB, the equivalent of this many input splits.
SPLITS_PER_VALUE = 16
# CSV text with more records than this is split into chunks that tasks can parse in parallel.
RECORDS_PER_PART = 20_000


def repartition_if_skewed(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a scan if a single split or very large value could cause a straggler task.

    The shuffle is skipped when the input per core is at least the maximum size of a single value.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if num_partitions >= SPLITS_PER_VALUE * num_cores:
        return df
    return df.repartition(max(num_partitions, num_cores), *partition_cols)


def split_csv_documents(documents: DataFrame, key_col: str) -> DataFrame:
    """Split each document's CSV ``text`` into one row per chunk, with its ``first_line_no``.

    Every chunk includes the header. Chunks are always repartitioned, regardless of the number of
    input splits, because shuffling the raw text once is far cheaper than parsing it.
    """
    spark = documents.sparkSession
    chunks = posexplode(delimited.split_csv_into_chunks(col("text"), RECORDS_PER_PART))
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        documents.select(
            *documents.drop("text").columns, chunks.alias("part_no", "text")
        )
        .withColumn("first_line_no", col("part_no").cast("bigint") * RECORDS_PER_PART)
        .repartition(
            max(shuffle_partitions, spark.sparkContext.defaultParallelism),
            key_col,
            "part_no",
        )
    )


def apply_decoder(
    decoder: Callable[[Any], Any], return_type: str, column: Column
) -> Column:
    """Apply a Python decoder to a column as an Arrow UDF, skipping nulls.

    The decoder's module is pickled by value, so executors do not need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[decoder.__module__])
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)
    # Python objects use far more memory than Arrow data, so materialize only a few at a time.
    chunk_size = 32

    def decode_batch(batch):
        chunks = []
        for start in range(0, len(batch), chunk_size):
            values = batch.slice(start, chunk_size).to_pylist()
            decoded = [None if value is None else decoder(value) for value in values]
            chunks.append(pa.array(decoded, arrow_type))
        return pa.concat_arrays(chunks)

    return arrow_udf(decode_batch, spark_type)(column)


def stage_document_loads(
    documents: DataFrame,
    spec: LoadSpec,
    sentinels: cleaning.SentinelValues,
    workspace: Workspace,
) -> StagedLoads:
    """Map documents to the position fields, then date, validate and stage their loads."""
    lines = cleaning.parse_lines(_explode_lines(documents, spec), sentinels)
    # Carry the table metadata on each chunk's first line through both aggregations.
    metadata_cols = ["about", *(f"date_cell_{n}" for n in range(len(DATE_KEYS)))]
    metadata_aggs = {name: F.min(name).alias(name) for name in metadata_cols}
    ticker_totals = workspace.stage(
        cleaning.aggregate_by_ticker(lines, spec.labels, *metadata_aggs.values())
    )
    loads = resolve_load_errors(
        _with_date_and_error(
            cleaning.validate_aggregated_loads(
                ticker_totals, spec.labels, **metadata_aggs
            )
        ),
        spec,
    )
    return StagedLoads(spec, ticker_totals, workspace.stage(loads))


def _explode_lines(documents: DataFrame, spec: LoadSpec) -> DataFrame:
    """Explode documents into one line per table row, with metadata in the first line's ``about``.

    A document with no usable rows produces one line with a null ``line_no``, so it can be reported
    without being read again.
    """

    def first_non_missing(col_idx: Column) -> Column:
        return aggregate(
            when(col_idx.isNotNull(), col("rows")),
            lit(None).cast("string"),
            lambda acc, cells: coalesce(acc, null_if_missing(get(cells, col_idx))),
        )

    metadata = struct("error", "missing", "given_date", "default_date")
    date_cells = transform(date_column_indices(col("keys")), first_non_missing)
    usable_rows = "if(error IS NULL AND size(missing) = 0, rows, NULL)"
    return (
        resolve_aliases(documents)
        .withColumns({"about": metadata, "date_cells": date_cells})
        .selectExpr("*", f"posexplode_outer({usable_rows}) AS (at, cells)")
        .selectExpr(
            *spec.labels,
            "if(at > 0, NULL, about) AS about",
            *(
                f"""if(at > 0 OR date_cells[{n}] IS NULL, NULL,
                       struct(first_line_no, date_cells[{n}] AS text)) AS date_cell_{n}"""
                for n in range(len(DATE_KEYS))
            ),
            "first_line_no + at AS line_no",
            *(f"get(cells, {field}_col) AS {field}" for field in POSITION_FIELDS),
        )
    )


def _with_date_and_error(loads: DataFrame) -> DataFrame:
    """Add each load's ``as_of_date`` and table-level ``error``.

    Only the first non-missing value of each date column, across all chunks, is parsed.
    """
    date_cells = array(*(f"date_cell_{n}.text" for n in range(len(DATE_KEYS))))
    content_date = get(array_compact(transform(date_cells, parse_date)), 0)
    error = """CASE WHEN about.error IS NOT NULL THEN about.error
                    WHEN as_of_date IS NULL THEN 'no_date'
                    WHEN size(about.missing) > 0 THEN 'missing_columns' END"""
    as_of_date = coalesce("about.given_date", content_date, "about.default_date")
    return loads.withColumn("as_of_date", as_of_date).withColumn("error", expr(error))
