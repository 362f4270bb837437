"""Directory helpers built on the Hadoop FileSystem API, for HDFS, object stores and local disks."""

from __future__ import annotations

import uuid
from contextlib import closing
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def generate_unique_name() -> str:
    """Return a directory name that is unique across runs and sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class Folder:
    """A file system path that can be inspected and written to, but not deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        file_system, path = self._locate()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._locate()
        return file_system.getFileStatus(path).isFile()

    def qualified(self) -> str:
        """Return the fully qualified path, with its scheme, as Spark reports it for files inside."""
        file_system, path = self._locate()
        return file_system.makeQualified(path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        file_system, path = self._locate()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def make(self) -> None:
        file_system, path = self._locate()
        file_system.mkdirs(path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        file_system, path = self._locate()
        return file_system.getContentSummary(path).getLength()

    def sizes(self, suffix: str) -> list[int]:
        """Return the size in bytes of each entry whose name ends with ``suffix``."""
        file_system, path = self._locate()
        statuses = file_system.listStatus(path)
        return [
            status.getLen()
            for status in statuses
            if status.getPath().getName().endswith(suffix)
        ]

    def mark(self, name: str, text: str = "") -> None:
        """Write a small marker file in this directory."""
        file_system, path = (self / name)._locate()
        with closing(file_system.create(path)) as stream:
            stream.write(bytearray(text.encode()))

    def read_text(self) -> str:
        """Read a small file as text."""
        file_system, path = self._locate()
        with closing(file_system.open(path)) as stream:
            return stream.readAllBytes().decode()

    def _locate(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnedFolder(Folder):
    """A uniquely named directory under ``parent``, private to its creator and so safe to delete."""

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, f"{parent.path}/{generate_unique_name()}")

    def discard(self) -> None:
        file_system, path = self._locate()
        file_system.delete(path, True)
