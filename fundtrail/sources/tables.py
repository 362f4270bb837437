"""Read input tables stored as ``NAME.parquet`` (a file or a directory) under one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundtrail.schemas import TABLE_SCHEMAS

# Maximum input size per micro-batch, which limits how much is reprocessed after a restart.
BATCH_BYTES = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables as batch DataFrames, in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a table's files regardless of age. By default, Spark skips files over a week old."""
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    # The file source requires a directory or a glob; the braces turn a single file name into a glob.
    return reader.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{{{name}.parquet}}")
