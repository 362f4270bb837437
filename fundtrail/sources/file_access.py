"""List directories and read files from within Spark tasks.

Spark's built-in readers ignore names that start with ``_`` or ``.``, skip empty files, and fail the
whole job if one file cannot be opened. Archive ingestion must account for all of these files, so
tasks use OS calls for local paths and Arrow file systems (HDFS, S3, GCS, Azure) for remote ones.
"""

from __future__ import annotations

import os
import re
import stat
from collections.abc import Iterator
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

# Paths are relative to the root and stored as bytes because local file names may not be valid
# UTF-8. The size is null if the entry cannot be opened.
ENTRY_SCHEMA = "relative binary, is_folder boolean, size bigint, modified_micros bigint"
MAX_FILE_BYTES = 2**31 - 2**10
BATCH_BYTES = 16 * 2**20

Entry = tuple[bytes, bool, int | None, int | None]


def open_tree(root: str) -> LocalFileSystem | RemoteFileSystem:
    """Return a local or remote file system rooted at a fully qualified path."""
    return (
        LocalFileSystem(root.removeprefix("file:"))
        if root.startswith("file:")
        else RemoteFileSystem(root)
    )


class LocalFileSystem:
    """A directory mounted on every node. Symlinks are followed unless they point to an ancestor."""

    def __init__(self, root: str):
        self.root = Path(root)

    def entries(self, folder: bytes) -> list[Entry]:
        folder_path = self.root / os.fsdecode(folder)
        entries = []
        for name in os.listdir(folder_path):
            path = folder_path / name
            relative_path = os.path.join(folder, os.fsencode(name))
            try:
                file_stat = path.stat()
            except OSError:
                entries.append((relative_path, False, None, None))
                continue
            is_folder = stat.S_ISDIR(file_stat.st_mode)
            if (
                is_folder
                and path.is_symlink()
                and any(map(path.samefile, path.parents))
            ):
                continue
            size = (
                file_stat.st_size
                if is_folder or stat.S_ISREG(file_stat.st_mode)
                else None
            )
            entries.append(
                (relative_path, is_folder, size, file_stat.st_mtime_ns // 1000)
            )
        return entries

    def read(self, file: bytes) -> bytes:
        return (self.root / os.fsdecode(file)).read_bytes()


class RemoteFileSystem:
    """A directory in HDFS or an object store."""

    def __init__(self, root: str):
        uri = quote(re.sub("^s3[an]:", "s3:", root), safe=":/@")
        self.system, self.root = fs.FileSystem.from_uri(uri)

    def entries(self, folder: bytes) -> list[Entry]:
        return [
            (
                os.path.join(folder, info.base_name.encode()),
                info.type == fs.FileType.Directory,
                info.size or 0,
                info.mtime_ns and info.mtime_ns // 1000,
            )
            for info in self.system.get_file_info(
                fs.FileSelector(f"{self.root}/{folder.decode()}")
            )
        ]

    def read(self, file: bytes) -> bytes:
        with self.system.open_input_file(f"{self.root}/{file.decode()}") as stream:
            return stream.read()


def list_folders(
    root: str, folders: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the entries of the given directories.

    A subdirectory that cannot be listed is returned with a null size. An unlistable root raises.
    """
    filesystem = open_tree(root)
    for batch in folders:
        for folder in batch["relative"].to_pylist():
            try:
                entries = filesystem.entries(folder)
            except OSError:
                if not folder:
                    raise
                entries = [(folder + b"/", True, None, None)]
            if entries:
                yield pa.record_batch(list(zip(*entries)), schema=batch.schema)


def read_contents(
    root: str, files: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the given entries with a ``content`` column, which is null for unreadable files."""
    filesystem = open_tree(root)

    def read_or_none(file: bytes, size: int | None) -> bytes | None:
        try:
            return (
                None if size is None or size > MAX_FILE_BYTES else filesystem.read(file)
            )
        except OSError:
            return None

    for batch in files:
        paths = batch["relative"].to_pylist()
        sizes = batch["size"].to_pylist()
        for row_slice in _batch_by_size(sizes):
            contents = pa.array(
                map(read_or_none, paths[row_slice], sizes[row_slice]), pa.binary()
            )
            yield batch[row_slice].append_column("content", contents)


def _batch_by_size(sizes: list[int | None]) -> Iterator[slice]:
    """Yield slices of files totaling at most ``BATCH_BYTES``. A larger file gets its own slice."""
    start = total_bytes = 0
    for idx, size in enumerate(sizes):
        if idx > start and total_bytes + (size or 0) > BATCH_BYTES:
            yield slice(start, idx)
            start, total_bytes = idx, 0
        total_bytes += size or 0
    yield slice(start, len(sizes))
