"""A partitioned Parquet table with upserts that replace all rows of a key."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    expr,
    floor,
    lit,
    pmod,
    raise_error,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, DateType, LongType, StructType

from fundtrail.operators.joins import skew_aware_join, split_by_bloom_filter
from fundtrail.storage.folders import Folder, OwnedFolder
from fundtrail.storage.workspace import Workspace, small_splits

BUCKET_BYTES_KEY = "spark.fundtrail.bucketBytes"
DEFAULT_BUCKET_BYTES = 32 * 2**20
MAX_BUCKETS = 2**14
# Estimated row size in Parquet, used to size a bulk load before it is written.
ESTIMATED_ROW_BYTES = 32
ROWS_PER_FILE = 2_000_000

# Buckets are compacted on rewrite if their total size is within the threshold, or if they average
# at least ``COMPACT_FILES`` files. All large files in a bucket count as one.
COMPACTION_THRESHOLD_BYTES = 4 * 2**20
COMPACT_FILES = 4
LARGE_FILE_BYTES = 2**17
MAX_BROADCAST_KEYS = 500_000

# A bulk load inspects its input in chunks of ``STRETCH_ROWS`` rows. If a chunk averages at least
# ``MIN_FILE_ROWS`` rows per bucket of a partition, those rows are written without a shuffle.
STRETCH_ROWS = 2**18
MIN_FILE_ROWS = 10_000

# Parquet falls back to plain encoding once a column's dictionary reaches 1 MB, and Snappy compresses
# that poorly. With the defaults, the size per row would grow with the number of distinct names.
PARQUET_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(8 * 2**20),
}

# A partition's bucket count is the highest value among its marker files, or 1 if it has none.
BUCKET_COUNT_PREFIX = "_BUCKETS_"
JOURNAL_DIR = "_journal"
# Marker files in a journal entry. ``BEGUN`` lists the buckets being overwritten.
BEGUN, ENDED = "_BEGUN", "_ENDED"

# (partition value, bucket ID)
Bucket = tuple[str, int]


@dataclass(frozen=True)
class Partitioning:
    """A low-cardinality partition column, such as a date, derived from a table's key."""

    name: str
    data_type: DataType
    sql: str

    @classmethod
    def by_date(cls, column: str) -> Partitioning:
        return cls(column, DateType(), column)

    @classmethod
    def by_day(cls, column: str) -> Partitioning:
        return cls("day", DateType(), f"to_date({column})")

    @classmethod
    def by_month(cls, column: str) -> Partitioning:
        return cls("month", DateType(), f"trunc(to_date({column}), 'month')")

    @classmethod
    def by_number(cls, column: str) -> Partitioning:
        return cls(column, LongType(), column)

    @property
    def value(self) -> Column:
        return expr(self.sql).cast(self.data_type)


SINGLE_PARTITION = Partitioning("part", LongType(), "0")


class IncompleteWriteError(ValueError):
    """Raised when a write is in progress or was interrupted, so a read might miss rows."""


def require_no_pending_writes(folder: Folder) -> None:
    """Raise ``IncompleteWriteError`` if the table in ``folder`` has an uncommitted write."""
    if _list_pending_writes(folder):
        raise IncompleteWriteError(
            f"A write to {folder.path} is running or was interrupted. If it was, run it again."
        )


class KeyedTable:
    """A plain Parquet table that supports upserts by key, from one writer at a time.

    Each partition is hash-bucketed on the first key column, with enough buckets to keep their
    average size near ``spark.fundtrail.bucketBytes``. An upsert uses dynamic partition overwrite to
    rewrite only the buckets containing its keys, and writes its rows once. The overwrite is not
    atomic, and buckets also hold rows for other keys that a rerun could not restore. The buckets
    are therefore backed up to a journal first, so the next writer can roll back an interrupted write.

    Scattered corrections touch most buckets but few rows in each. The retained rows are already
    clustered by bucket, so a large rewrite writes them to separate files without a shuffle.
    """

    file_options: Mapping[str, str] = {}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str],
        partitioning: Partitioning = SINGLE_PARTITION,
        optional: Collection[str] = (),
    ):
        """Key columns must be non-null. The ``optional`` columns may be omitted on write."""
        self.spark = spark
        self.folder = Folder(spark, path)
        self.key = list(key)
        self.partitioning = partitioning
        stored_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self.columns = stored_schema.fieldNames()
        if partitioning.name not in self.columns:
            stored_schema.add(partitioning.name, partitioning.data_type)
        self._stored_schema = stored_schema
        self._optional = optional

    def exists(self) -> bool:
        return self.folder.exists()

    def partitions(self) -> list[str]:
        """Return the existing partition values, sorted lexicographically."""
        prefix = f"{self.partitioning.name}="
        return [
            name.removeprefix(prefix)
            for name in _list_visible_names(self.folder, prefix)
        ]

    def read(self) -> DataFrame:
        """The whole table; empty if it does not exist yet."""
        require_no_pending_writes(self.folder)
        return self._scan([self.folder] if self.exists() else [])

    def read_partition(self, value: str) -> DataFrame:
        """One partition, without listing the others; empty if it does not exist yet."""
        require_no_pending_writes(self.folder)
        partition = self._partition(value)
        return self._scan([partition] if partition.exists() else [])

    def read_for_update(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows matching ``lookup_df`` on all its columns, as the next write will see them.

        Any interrupted write is rolled back first. Only the matching buckets are listed and scanned.
        """
        self.recover()
        if not self.exists():
            return self._scan([])
        slots = self._slots(lookup_df)
        buckets = _slots_to_buckets(
            slots, {value: self._n_buckets(value) for value in slots}
        )
        return skew_aware_join(
            self._scan(self._stored(buckets)), lookup_df, lookup_df.columns, "left_semi"
        )

    def create(self, rows: DataFrame) -> None:
        """Bulk-load a table that does not exist yet. Only scattered rows are shuffled."""
        if self.exists():
            raise FileExistsError(f"There already is a table at {self.folder.path}.")
        row_counts = rows.groupBy(self._partition_text()).count().collect()
        counts = {
            value: self._fitting(n_rows * ESTIMATED_ROW_BYTES)
            for value, n_rows in row_counts
        }
        self._record(counts)
        clustered_df = None
        if any(n_rows >= MIN_FILE_ROWS for _, n_rows in row_counts):
            rows, clustered_df = self._scattered_and_together(rows, counts)
        rows = self._gathered(self._bucketed(rows, counts))
        if clustered_df is not None:
            rows = rows.unionByName(self._bucketed(clustered_df, counts))
        with small_splits(self.spark):
            self._writer(rows).parquet(self.folder.path, "append")

    def replace(self, rows: DataFrame, keys: DataFrame | None = None) -> None:
        """Upsert ``rows``, replacing all existing rows for their keys. Create the table if needed.

        ``keys`` lists the keys to replace and must include every key in ``rows``; a listed key with
        no rows is deleted. Passing it also ensures that ``rows`` is evaluated only once.
        """
        self.recover()
        keys = (rows if keys is None else keys).select(*self.key)
        counts, touched = self._plan(self._slots(keys))
        existing_buckets = self._stored(touched)
        journal_entry = OwnedFolder(self.folder / JOURNAL_DIR)
        rows = self._in_table_order(rows)
        retained_df = None
        should_compact = self._should_compact(existing_buckets)
        with nullcontext() if should_compact else small_splits(self.spark):
            if existing_buckets:
                self._scan(existing_buckets).write.options(
                    **PARQUET_COMPRESSION_OPTIONS
                ).parquet(journal_entry.path)
                existing_df = self._journalled(journal_entry)
                replaced_keys_df = self._in_stored_partitions(keys).distinct()
                if should_compact:
                    rows = rows.unionByName(
                        skew_aware_join(
                            existing_df, replaced_keys_df, self.key, "left_anti"
                        )
                    )
                elif replaced_keys_df.count() > MAX_BROADCAST_KEYS:
                    candidates_df, retained_df = split_by_bloom_filter(
                        existing_df, replaced_keys_df
                    )
                    rows = rows.unionByName(
                        skew_aware_join(
                            candidates_df, replaced_keys_df, self.key, "left_anti"
                        )
                    )
                else:
                    retained_df = existing_df.join(
                        broadcast(replaced_keys_df), self.key, "left_anti"
                    )
            journal_entry.mark(
                BEGUN, json.dumps({"counts": counts, "touched": touched})
            )
            try:
                self._overwrite(rows, counts, touched, retained_df)
            except _UnlistedKeyError:
                journal_entry.discard()
                raise
        journal_entry.mark(ENDED)
        journal_entry.discard()

    def add(self, rows: DataFrame, workspace: Workspace) -> DataFrame:
        """Insert the ``rows`` not already in the table, and return all current rows for their keys.

        This deduplicates against the full history, at a cost that depends only on the affected
        keys. ``rows`` is evaluated more than once.
        """
        existing_df = self.read_for_update(rows.select(*self.key).distinct())
        merged_df = workspace.stage(
            rows.select(*self.columns).unionByName(existing_df).distinct()
        )
        self.replace(merged_df)
        return merged_df

    def recover(self) -> None:
        """Roll back any interrupted overwrite using the journal."""
        for journal_entry in _list_pending_writes(self.folder):
            # A truncated marker means the overwrite never started.
            if (plan_json := (journal_entry / BEGUN).read_text()).endswith("]}"):
                self._overwrite(
                    self._journalled(journal_entry), **json.loads(plan_json)
                )
            journal_entry.mark(ENDED)

    def _plan(
        self, slots: Mapping[str, list[int]]
    ) -> tuple[dict[str, int], list[Bucket]]:
        """Return the bucket count of each partition to be written, and the buckets to overwrite.

        A new partition is sized from the last existing one. An existing partition is rebucketed once
        its buckets average twice the target size, so it at least doubles between such rewrites.
        """
        existing_partitions = self.partitions()
        default_count = (
            self._fitting(self._partition(existing_partitions[-1]).size())
            if existing_partitions
            else 1
        )
        counts = dict.fromkeys(slots, default_count)
        rebucketed_slots = {}
        for value in set(existing_partitions).intersection(slots):
            current_count = self._n_buckets(value)
            required_count = self._fitting(self._partition(value).size())
            counts[value] = current_count
            if required_count > 2 * current_count:
                counts[value], rebucketed_slots[value] = required_count, range(
                    required_count
                )
        return counts, _slots_to_buckets({**slots, **rebucketed_slots}, counts)

    def _scattered_and_together(
        self, rows: DataFrame, counts: Mapping[str, int]
    ) -> tuple[DataFrame, DataFrame | None]:
        """Split rows into (unclustered, clustered) by partition locality in their Parquet files.

        A row is clustered if its file chunk holds many rows of the same partition. Row indexes are
        stable across scans, so each row lands in exactly one output. Without file metadata, all
        rows are treated as unclustered.
        """
        try:
            metadata = rows.metadataColumn("_metadata")
            chunk_idx = floor(metadata["row_index"] / STRETCH_ROWS)
            chunk_key = xxhash64(
                metadata["file_path"], chunk_idx, self.partitioning.value
            )
            chunked_df = rows.withColumn("_piece", chunk_key)
        except AnalysisException:
            return rows, None
        large_chunks_df = broadcast(
            chunked_df.groupBy(
                "_piece", self.partitioning.value.alias(self.partitioning.name)
            )
            .count()
            .filter(col("count") >= MIN_FILE_ROWS * self._bucket_count(counts))
            .select("_piece")
        )
        return chunked_df.join(large_chunks_df, "_piece", "left_anti"), chunked_df.join(
            large_chunks_df, "_piece", "left_semi"
        )

    def _should_compact(self, buckets: Sequence[Folder]) -> bool:
        if sum(bucket.size() for bucket in buckets) <= COMPACTION_THRESHOLD_BYTES:
            return True
        return sum(map(_count_fragments, buckets)) >= COMPACT_FILES * len(buckets)

    def _in_stored_partitions(self, keys: DataFrame) -> DataFrame:
        partition_filter = f"_partition IN {_sql_list(self.partitions())}"
        return keys.withColumn("_partition", self._partition_text()).filter(
            partition_filter
        )[self.key]

    def _overwrite(
        self,
        rows: DataFrame,
        counts: Mapping[str, int],
        touched: list[Bucket],
        retained_df: DataFrame | None = None,
    ) -> None:
        """Overwrite the ``touched`` buckets. Rows in ``retained_df`` are written without a shuffle."""
        files_before = {folder.path: folder.names() for folder in self._stored(touched)}
        touched_sql = _sql_list(f"{value}/{bucket}" for value, bucket in touched)
        is_touched = expr(
            f"concat({self.partitioning.name}, '/', bucket) IN {touched_sql}"
        )
        validated_bucket = when(is_touched, col("bucket")).otherwise(
            raise_error(_UnlistedKeyError.SAYS)
        )
        rows = self._gathered(
            self._bucketed(rows, counts).withColumn("bucket", validated_bucket)
        )
        if retained_df is not None:
            rows = rows.unionByName(
                self._bucketed(retained_df, counts).withColumn(
                    "bucket", validated_bucket
                )
            )
        writer = self._writer(rows)
        try:
            writer.save(
                self.folder.path,
                "parquet",
                "overwrite",
                partitionOverwriteMode="dynamic",
            )
        except Exception as exc:
            if _UnlistedKeyError.SAYS in str(exc):
                raise _UnlistedKeyError(_UnlistedKeyError.SAYS) from exc
            raise
        self._record(counts)
        # Dynamic overwrite skips buckets that receive no rows, so overwrite those with an empty file.
        for path, names in files_before.items():
            if Folder(self.spark, path).names() == names:
                self._scan([]).drop(self.partitioning.name).write.parquet(
                    path, "overwrite"
                )

    def _fitting(self, n_bytes: int) -> int:
        """Return the smallest power-of-two bucket count that fits ``n_bytes``, up to ``MAX_BUCKETS``."""
        bucket_bytes = int(
            self.spark.conf.get(BUCKET_BYTES_KEY, str(DEFAULT_BUCKET_BYTES))
        )
        return min(1 << (n_bytes // bucket_bytes).bit_length(), MAX_BUCKETS)

    def _n_buckets(self, value: str) -> int:
        markers = (
            name
            for name in self._partition(value).names()
            if name.startswith(BUCKET_COUNT_PREFIX)
        )
        return max(
            (int(name.removeprefix(BUCKET_COUNT_PREFIX)) for name in markers), default=1
        )

    def _record(self, counts: Mapping[str, int]) -> None:
        for value, count in counts.items():
            if count > 1:
                self._partition(value).mark(f"{BUCKET_COUNT_PREFIX}{count}")

    def _slot(self) -> Column:
        """Return a key's hash slot out of ``MAX_BUCKETS``. Its bucket is ``slot % bucket count``."""
        bucket_field = self._stored_schema[self.key[0]]
        return pmod(
            F.hash(col(bucket_field.name).cast(bucket_field.dataType)), MAX_BUCKETS
        )

    def _slots(self, keys: DataFrame) -> dict[str, list[int]]:
        partition_slots = (
            keys.groupBy(self._partition_text())
            .agg(collect_set(self._slot()))
            .collect()
        )
        return {value: slots for value, slots in partition_slots if value is not None}

    def _partition_text(self) -> Column:
        return self.partitioning.value.cast("string")

    def _partition(self, value: str) -> Folder:
        return self.folder / f"{self.partitioning.name}={value}"

    def _stored(self, buckets: Sequence[Bucket]) -> list[Folder]:
        """Return the directories of the given buckets, skipping those that do not exist."""
        existing_names = {
            value: set(_list_visible_names(self._partition(value), "bucket="))
            for value in dict(buckets)
        }
        requested = ((value, f"bucket={bucket}") for value, bucket in buckets)
        return [
            self._partition(value) / name
            for value, name in requested
            if name in existing_names[value]
        ]

    def _journalled(self, journal_entry: Folder) -> DataFrame:
        return (
            self.spark.read.schema(self._stored_schema)
            .parquet(journal_entry.path)
            .select(*self.columns)
        )

    def _scan(self, folders: Sequence[Folder]) -> DataFrame:
        if not folders:
            return (
                self.spark.range(0)
                .to(self._stored_schema)
                .select(*self.columns)
                .limit(0)
            )
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*(folder.path for folder in folders)).select(
            *self.columns
        )

    def _in_table_order(self, rows: DataFrame) -> DataFrame:
        omitted_columns = set(self._optional).difference(rows.columns)
        rows = rows.selectExpr(
            *(name for name in self.columns if name not in omitted_columns)
        )
        return rows.to(self._stored_schema).select(*self.columns)

    def _bucket_count(self, counts: Mapping[str, int]) -> Column:
        """Return an expression for the bucket count of each row's partition."""
        partition_column = self.partitioning.name
        n_buckets = lit(1)
        for count in set(counts.values()) - {1}:
            values_sql = _sql_list(value for value in counts if counts[value] == count)
            n_buckets = when(
                expr(f"string({partition_column}) IN {values_sql}"), count
            ).otherwise(n_buckets)
        return n_buckets

    def _bucketed(self, rows: DataFrame, counts: Mapping[str, int]) -> DataFrame:
        """Add the partition and ``bucket`` columns. A null in any key column fails the write."""
        has_key = expr(" AND ".join(f"{column} IS NOT NULL" for column in self.key))
        bucket = when(has_key, self._slot() % self._bucket_count(counts))
        return (
            self._in_table_order(rows)
            .withColumn(self.partitioning.name, self.partitioning.value)
            .withColumn("bucket", bucket.otherwise(raise_error(_UnlistedKeyError.SAYS)))
        )

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by partition and bucket, so AQE coalesces small buckets and splits skewed ones."""
        return rows.hint("rebalance", self.partitioning.name, "bucket")

    def _writer(self, rows: DataFrame):
        """Return a writer that sorts files by the key, then the first non-key column as tiebreaker."""
        partition_columns = [self.partitioning.name, "bucket"]
        tiebreaker = [name for name in self.columns if name not in self.key][:1]
        sort_columns = dict.fromkeys([*partition_columns, *self.key, *tiebreaker])
        writer = rows.sortWithinPartitions(*sort_columns).write.partitionBy(
            *partition_columns
        )
        return writer.options(maxRecordsPerFile=ROWS_PER_FILE, **self.file_options)


class _UnlistedKeyError(ValueError):
    SAYS = "Some rows have a key that is null or not listed among those to replace."


def _slots_to_buckets(
    slots: Mapping[str, Iterable[int]], counts: Mapping[str, int]
) -> list[Bucket]:
    return sorted(
        {(value, slot % counts[value]) for value in slots for slot in slots[value]}
    )


def _count_fragments(bucket: Folder) -> int:
    is_large = [size >= LARGE_FILE_BYTES for size in bucket.sizes(".parquet")]
    return is_large.count(False) + any(is_large)


def _sql_list(values: Iterable[str]) -> str:
    return "(" + ", ".join(f"'{value}'" for value in ["", *values]) + ")"


def _list_visible_names(folder: Folder, prefix: str) -> list[str]:
    """List the entry names that Spark would read, raising if any does not start with ``prefix``."""
    names = [name for name in folder.names() if not name.startswith(("_", "."))]
    if not all(name.startswith(prefix) for name in names):
        raise ValueError(f"{folder.path} holds other things than {prefix}... folders.")
    return names


def _list_pending_writes(table_dir: Folder) -> list[Folder]:
    entries = (
        table_dir / JOURNAL_DIR / name for name in (table_dir / JOURNAL_DIR).names()
    )
    return [
        entry
        for entry in entries
        if (entry / BEGUN).exists() and not (entry / ENDED).exists()
    ]
