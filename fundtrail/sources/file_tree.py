"""Read an archive from a directory tree into the files DataFrame that ``sources.archive`` expects.

Executors list the tree breadth-first, so the listing stays distributed and is never collected to
the driver. Hidden files are included. Unreadable files have a null ``content``, and files outside
any fund directory have a null ``fund``; both are kept so they can be reported downstream.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    decode,
    isnull,
    lit,
    struct,
    substring_index,
    timestamp_micros,
    try_validate_utf8,
    when,
)

from fundtrail.sources import file_access
from fundtrail.sources.archive import is_loadable
from fundtrail.storage.folders import Folder
from fundtrail.storage.workspace import Workspace

# Target workload per task. Opening a file costs about as much as reading ``FILE_OPEN_COST_BYTES``.
FOLDERS_PER_TASK = 1000
BYTES_PER_TASK = 128 * 2**20
FILE_OPEN_COST_BYTES = 2**16

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(file_access)


class FileTree:
    """A directory with one subdirectory per fund, or a single fund's files if ``fund`` is set.

    ``path`` may also be a single file, which is read regardless of its extension. Its fund is
    ``fund`` if given, otherwise the name of its parent directory.
    """

    def __init__(self, spark: SparkSession, path: str, fund: str | None = None):
        location = Folder(spark, path)
        if not location.exists():
            raise FileNotFoundError(f"There is no file or folder at {path}.")
        self.spark = spark
        self.root = location.qualified()
        self.fund = fund
        self.only_file = None
        if location.is_file():
            self.root, _, self.only_file = self.root.rpartition("/")
            self.fund = fund or self.root.rpartition("/")[2]

    def listing(self, recursive: bool, workspace: Workspace) -> DataFrame:
        """Return the ``file_path``, ``fund``, ``arrived_at`` and ``size`` of each loadable file.

        Subdirectories of a fund directory are only listed if ``recursive`` is set. A directory
        that cannot be listed is returned as a file whose path ends in ``/``.
        """
        if self.only_file:
            return self._as_files(self._entry(self.only_file))
        max_depth = 1 if self.fund else 2
        list_folders = partial(file_access.list_folders, self.root)
        level_dfs = []
        folders_df = self._entry("")
        n_folders = 1
        while n_folders and (recursive or len(level_dfs) < max_depth):
            folders_df = folders_df.repartition(
                self._tasks(n_folders, n_folders // FOLDERS_PER_TASK)
            )
            level_df = workspace.stage(
                folders_df.mapInArrow(list_folders, file_access.ENTRY_SCHEMA)
            )
            level_dfs.append(level_df)
            folders_df = level_df.filter("is_folder AND size IS NOT NULL")
            n_folders = folders_df.count()
        files_df = self._as_files(reduce(DataFrame.union, level_dfs))
        return files_df.filter(
            when(col("is_folder"), isnull("size")).otherwise(is_loadable())
        )

    def read(self, listing_df: DataFrame) -> DataFrame:
        """Read the listed files and return them with a binary ``content`` column."""
        n_files, n_bytes = listing_df.selectExpr(
            "count(*)", "zeroifnull(sum(size))"
        ).first()
        n_tasks = self._tasks(
            n_files, (n_bytes + n_files * FILE_OPEN_COST_BYTES) // BYTES_PER_TASK
        )
        schema = listing_df.withColumn("content", lit(None).cast("binary")).schema
        return (
            listing_df.repartition(n_tasks)
            .mapInArrow(partial(file_access.read_contents, self.root), schema)
            .select("file_path", "fund", "arrived_at", "content")
        )

    def _tasks(self, n_items: int, target_tasks: int) -> int:
        return max(
            1,
            min(n_items, max(target_tasks, self.spark.sparkContext.defaultParallelism)),
        )

    def _entry(self, name: str) -> DataFrame:
        values = struct(lit(name), lit(not name), lit(0), lit(None))
        entry = values.try_cast(f"struct<{file_access.ENTRY_SCHEMA}>")
        return (
            self.spark.range(1, numPartitions=1)
            .select(entry.alias("entry"))
            .select("entry.*")
        )

    def _as_files(self, entries_df: DataFrame) -> DataFrame:
        relative_path = col("relative").cast("string")
        # Fall back to Latin-1 for names that are not valid UTF-8, so distinct names stay distinct.
        relative_path = coalesce(
            try_validate_utf8(relative_path), decode("relative", "ISO-8859-1")
        )
        file_path = (
            concat(lit(f"{self.fund}/"), relative_path) if self.fund else relative_path
        )
        return entries_df.select(
            file_path.alias("file_path"),
            when(file_path.contains("/"), substring_index(file_path, "/", 1)).alias(
                "fund"
            ),
            timestamp_micros("modified_micros")
            .cast("timestamp_ntz")
            .alias("arrived_at"),
            *("size", "relative", "is_folder"),
        )


def read_files(
    spark: SparkSession, path: str, recursive: bool = False, fund: str | None = None
) -> DataFrame:
    """Read the loadable files of a ``FileTree``. The listing remains in the checkpoint directory."""
    tree = FileTree(spark, path, fund)
    return tree.read(tree.listing(recursive, Workspace(spark)))
