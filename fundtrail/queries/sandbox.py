"""Temporary paths and stores for jobs run by queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from fundtrail.sources.tables import read_table
from fundtrail.storage.store import SnapshotStore
from fundtrail.storage.workspace import Workspace


def new_temp_path(spark: SparkSession) -> str:
    """Return an unused path under the shared checkpoint directory."""
    return Workspace(spark).path


def create_temp_store(spark: SparkSession) -> SnapshotStore:
    """A store that does not exist yet."""
    return SnapshotStore(spark, new_temp_path(spark))


def copy_holdings_to_temp_store(spark: SparkSession, data_dir: str) -> SnapshotStore:
    """Copy the ``holdings`` table into a new temporary store and return the store."""
    store = create_temp_store(spark)
    store.create(read_table(spark, data_dir, "holdings"))
    return store
