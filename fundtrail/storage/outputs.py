"""Publish and read versioned job outputs, such as reports and derived tables.

Each run writes a new directory under the output location and adds a marker file on success.
Nothing is overwritten, so an interrupted job leaves the previous version intact and readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundtrail.storage.folders import Folder, OwnedFolder

PUBLISHED_MARKER = "_PUBLISHED"


def publish(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` as a new version at ``location`` and return the written data."""
    version_dir = OwnedFolder(Folder(df.sparkSession, location))
    df.write.parquet(version_dir.path)
    version_dir.mark(PUBLISHED_MARKER)
    return df.sparkSession.read.schema(df.schema).parquet(version_dir.path)


def read_latest(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest published version at ``location``."""
    output_dir = Folder(spark, location)
    for version in reversed(output_dir.names()):
        if (output_dir / version / PUBLISHED_MARKER).exists():
            return spark.read.parquet((output_dir / version).path)
    raise FileNotFoundError(f"Nothing has been published at {location}.")
