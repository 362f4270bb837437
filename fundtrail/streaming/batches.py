"""Micro-batch utilities shared by all streaming jobs.

Corrections can arrive arbitrarily late, so no stream uses a watermark. Each stream merges its
micro-batches into tables using idempotent, order-independent operations. Combined with Spark's
checkpointed offsets, this lets a stream restart at any point without losing or duplicating rows.
No stream uses Spark's state store: state lives in those tables, and a batch reads only the
buckets that contain its keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fundtrail.storage.folders import Folder
from fundtrail.storage.keyed_table import SINGLE_PARTITION, KeyedTable, Partitioning
from fundtrail.storage.workspace import Workspace


@dataclass(frozen=True)
class StreamHome:
    """A stream's trigger settings and the shared directory for its checkpoint and tables.

    Without ``interval`` (such as ``"10 minutes"``) the stream processes all available data and
    stops, which suits scheduled jobs.
    """

    spark: SparkSession
    path: str
    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int, Workspace], None],
    ) -> StreamingQuery:
        """Run ``process_batch(batch_df, batch_id, workspace)`` on every micro-batch."""

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            with Workspace(self.spark) as workspace:
                process_batch(batch_df, batch_id, workspace)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(on_batch)
            .option("checkpointLocation", f"{self.path}/progress")
            .trigger(**trigger)
            .start()
        )

    def table(
        self,
        name: str,
        schema: str | StructType,
        key_columns: Sequence[str],
        partitioning: Partitioning = SINGLE_PARTITION,
    ) -> KeyedTable:
        """Open one of the stream's tables. Its bucket count grows with its size."""
        return KeyedTable(
            self.spark, f"{self.path}/{name}", schema, key_columns, partitioning
        )

    def log(self, name: str, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's rows to a log and read them back. A replay overwrites its partition."""
        (
            df.withColumn("batch_id", lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{self.path}/{name}")
        )
        partition_dir = Folder(self.spark, self.path) / name / f"batch_id={batch_id}"
        partition_dir.make()
        return self.spark.read.schema(df.schema).parquet(partition_dir.path)

    def read_log(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read all rows of a log. With ``schema``, an empty log yields an empty DataFrame."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(f"{self.path}/{name}").drop("batch_id")
