"""The holdings store: one row per fund, date and ticker."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit, split

from fundtrail.operators.snapshots import scan_snapshot
from fundtrail.schemas import HOLDINGS_SCHEMA, POSITION_COLUMNS, SNAPSHOT_KEY
from fundtrail.storage.folders import Folder
from fundtrail.storage.keyed_table import (
    PARQUET_COMPRESSION_OPTIONS,
    Bucket,
    KeyedTable,
    Partitioning,
    require_no_pending_writes,
)

# Columns identifying the load that supplied a row. Each job populates those for its source type.
PROVENANCE_COLUMN_TYPES = {
    "file_path": "string",
    "arrived_at": "timestamp_ntz",
    "capture_id": "bigint",
    "delivery_id": "bigint",
    "load_id": "bigint",
}

# The store's small snapshot index table, and the marker file listing the dates it is valid for.
INDEX, INDEXED = "_snapshots", "_INDEXED"


class SnapshotStore(KeyedTable):
    """A Parquet table of holdings, partitioned by date and hash-bucketed by fund.

    A daily load writes one date partition, and a correction rewrites a single bucket. Partitioning
    by both fund and date would create millions of small files. Rows also carry the columns in
    ``PROVENANCE_COLUMN_TYPES``, which streaming jobs use to distinguish corrections from stale data.
    """

    file_options = PARQUET_COMPRESSION_OPTIONS

    def __init__(self, spark: SparkSession, path: str):
        schema = ", ".join(
            [HOLDINGS_SCHEMA, *map(" ".join, PROVENANCE_COLUMN_TYPES.items())]
        )
        partitioning = Partitioning.by_date("as_of_date")
        super().__init__(
            spark,
            path,
            schema,
            SNAPSHOT_KEY,
            partitioning,
            optional=PROVENANCE_COLUMN_TYPES,
        )
        self._index = KeyedTable(
            spark,
            (self.folder / INDEX).path,
            "as_of_date date, fund string, n_rows bigint",
            ["as_of_date"],
            Partitioning.by_month("as_of_date"),
        )

    def holdings(self, *provenance_columns: str) -> DataFrame:
        """Return all positions, with the requested provenance columns."""
        return self.read().select(*POSITION_COLUMNS, *provenance_columns)

    def snapshot(self, as_of_date: date, fund: str | None = None) -> DataFrame:
        """Return the positions for exactly ``as_of_date``, optionally filtered to one fund."""
        return scan_snapshot(self.holdings(), as_of_date, fund)

    def snapshots(self) -> DataFrame:
        """Return ``n_rows`` per snapshot, scanning only the dates written since ``update_index``."""
        require_no_pending_writes(self.folder)
        indexed_dates = self._indexed()
        unindexed_counts_df = self._counted(set(self.partitions()) - indexed_dates)
        if not indexed_dates:
            return unindexed_counts_df
        return (
            self._index.read()
            .join(self._dates(indexed_dates), "as_of_date")
            .unionByName(unindexed_counts_df)
        )

    def update_index(self) -> None:
        """Index the dates written since the last call. The single-writer restriction applies."""
        self.recover()
        indexed_dates = self._indexed()
        dates = self.partitions()
        if stale_dates := set(dates) - indexed_dates:
            # Invalidate the index so that readers ignore it until the update completes.
            self.folder.mark(INDEXED)
            self._index.replace(
                self._counted(stale_dates), keys=self._dates(stale_dates)
            )
            self.folder.mark(INDEXED, " ".join(dates))

    def _overwrite(
        self,
        rows: DataFrame,
        counts: Mapping[str, int],
        touched: list[Bucket],
        retained_df: DataFrame | None = None,
    ) -> None:
        if (indexed_dates := self._indexed()).intersection(counts):
            self.folder.mark(INDEXED, " ".join(indexed_dates.difference(counts)))
        super()._overwrite(rows, counts, touched, retained_df)

    def _indexed(self) -> set[str]:
        marker = self.folder / INDEXED
        if not marker.exists():
            return set()
        return set(marker.read_text().split()).intersection(self.partitions())

    def _counted(self, dates: set[str]) -> DataFrame:
        rows = self._scan([self._partition(day) for day in sorted(dates)])
        return rows.groupBy("as_of_date", "fund").agg(count("*").alias("n_rows"))

    def _dates(self, dates: set[str]) -> DataFrame:
        date_array = split(lit(" ".join(dates)), " ").cast("array<date>")
        return self.spark.range(1, numPartitions=1).select(
            explode(date_array).alias("as_of_date")
        )


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read holdings from the store or Parquet table at ``path``. Raise if it is missing or empty."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(
            f"There is no store at {path}. Load a snapshot to create it."
        )
    require_no_pending_writes(Folder(spark, path))
    holdings_df = spark.read.schema(HOLDINGS_SCHEMA).parquet(path)
    if (read_index(spark, path) or holdings_df).isEmpty():
        raise ValueError(f"The store at {path} is empty. Load a snapshot first.")
    return holdings_df.select(*POSITION_COLUMNS)


def read_index(spark: SparkSession, path: str) -> DataFrame | None:
    """Return the row count per snapshot, or None if ``path`` is not an indexed store."""
    has_index = (Folder(spark, path) / INDEXED).exists()
    return SnapshotStore(spark, path).snapshots() if has_index else None
