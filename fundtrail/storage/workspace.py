"""Intermediate tables in the cluster's shared checkpoint directory.

Writing a result and reading it back truncates its lineage, makes it resilient to executor loss,
and gives the optimiser accurate size statistics for downstream joins.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fundtrail.storage.folders import Folder, OwnedFolder

# Small row groups let several tasks read one task's output, such as the lines of a large file.
ROW_GROUP_ROWS = 200_000
# Rows take over 10x their on-disk size in memory. A task can sort this much without spilling.
SPLIT_BYTES = 16 * 2**20


class Workspace(OwnedFolder):
    """A per-job scratch directory, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        super().__init__(Folder(spark, get_checkpoint_root(spark)) / "fundtrail")

    def stage(self, df: DataFrame) -> DataFrame:
        """Eagerly write ``df`` to Parquet and return a DataFrame that reads it back."""
        path = OwnedFolder(self).path
        df.write.option("parquet.block.row.count.limit", ROW_GROUP_ROWS).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Stage a DataFrame that must outlive the call. As with a checkpoint, its files are kept."""
    return Workspace(df.sparkSession).stage(df)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file splits at ``SPLIT_BYTES``, unless the session's limit is lower."""
    conf_key = "spark.sql.files.maxPartitionBytes"
    previous_value = spark.conf.get(conf_key, None)
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    if previous_value is not None and parse_bytes(previous_value) <= SPLIT_BYTES:
        yield
        return
    spark.conf.set(conf_key, SPLIT_BYTES)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(conf_key)
        else:
            spark.conf.set(conf_key, previous_value)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    master = spark.conf.get("spark.master")
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fundtrail-"))
    return spark.sparkContext.getCheckpointDir()
