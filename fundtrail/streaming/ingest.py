"""Streaming ingestion of files, collection runs and validated loads into the store.

Each stored row records its source load, so an outdated load that arrives out of order is detected
and ignored. Any load takes precedence over rows from another source type or an imported history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from fundtrail.operators.cleaning import DEFAULT_SENTINELS, SentinelValues
from fundtrail.operators.joins import prune_by_range
from fundtrail.operators.loads import StagedLoads, get_latest_loads
from fundtrail.plans.ingest import upsert_winning_loads
from fundtrail.schemas import POSITION_COLUMNS, SNAPSHOT_KEY
from fundtrail.sources import archive, captures
from fundtrail.sources.documents import stage_document_loads
from fundtrail.sources.file_tree import FileTree
from fundtrail.storage.keyed_table import Partitioning
from fundtrail.storage.store import SnapshotStore
from fundtrail.storage.workspace import Workspace
from fundtrail.streaming.batches import StreamHome

# Log under the stream's directory that records each load's status and error at ingestion time.
REPORTS_DIR = "reports"

SEEN_FILES_SCHEMA = "file_path string, stamp bigint, batch_id bigint"
# Group several batches per partition to limit both the directory count and the rewrite size.
SEEN_FILES_PARTITIONING = Partitioning("era", LongType(), "batch_id DIV 32")


def ingest_files(
    files: DataFrame,
    store: SnapshotStore,
    context: StreamHome,
    sentinels: SentinelValues = DEFAULT_SENTINELS,
) -> StreamingQuery:
    """Upsert each valid file as the snapshot for its date, keeping the latest arrival."""

    def process_batch(batch_df: DataFrame, batch_id: int, workspace: Workspace) -> None:
        context.log(
            REPORTS_DIR, _store_files(batch_df, store, sentinels, workspace), batch_id
        )

    return context.start(archive.filter_loadable_files(files), process_batch)


def watch_folder(
    tree: FileTree,
    store: SnapshotStore,
    context: StreamHome,
    sentinels: SentinelValues = DEFAULT_SENTINELS,
) -> StreamingQuery:
    """Ingest new and modified files from a directory, with the semantics of ``ingest_files``.

    Spark's file source silently skips hidden and empty files. Instead, each trigger lists the
    tree as a backfill does and anti-joins the listing against a table of already processed files.
    """
    seen_files_table = context.table(
        "seen", SEEN_FILES_SCHEMA, ["batch_id"], SEEN_FILES_PARTITIONING
    )

    def process_batch(_: DataFrame, batch_id: int, workspace: Workspace) -> None:
        seen_files_table.recover()
        processed_files = seen_files_table.read().filter(col("batch_id") < batch_id)
        listing = tree.listing(True, workspace).withColumn(
            "stamp", xxhash64("arrived_at", "size")
        )
        new_files = workspace.stage(
            listing.join(processed_files, ["file_path", "stamp"], "left_anti")
        )
        if not new_files.isEmpty():
            context.log(
                REPORTS_DIR,
                _store_files(tree.read(new_files), store, sentinels, workspace),
                batch_id,
            )
            seen_files_table.replace(new_files.withColumn("batch_id", lit(batch_id)))

    trigger_stream = (
        context.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return context.start(trigger_stream, process_batch)


def ingest_runs(
    runs: DataFrame,
    read_responses: Callable[[], DataFrame],
    store: SnapshotStore,
    context: StreamHome,
    fund_variable: str = captures.FUND_VARIABLE,
    sentinels: SentinelValues = DEFAULT_SENTINELS,
) -> StreamingQuery:
    """Ingest collection runs as they finish, using each snapshot's highest valid ``capture_id``.

    ``read_responses`` re-reads the captures table for each batch to pick up newly added rows.
    """

    def process_batch(batch_df: DataFrame, batch_id: int, workspace: Workspace) -> None:
        new_runs = workspace.stage(batch_df)
        responses = prune_by_range(read_responses(), new_runs, "capture_id")
        documents = captures.read_run_documents(
            new_runs, responses, variable=fund_variable
        )
        staged_loads = stage_document_loads(
            documents, captures.RUN_LOAD_SPEC, sentinels, workspace
        )
        context.log(
            REPORTS_DIR, _upsert_if_newer(staged_loads, store, workspace), batch_id
        )

    return context.start(runs, process_batch)


def replace_snapshots(
    snapshot_loads: DataFrame, store: SnapshotStore, context: StreamHome
) -> StreamingQuery:
    """Upsert validated loads whose rows may be duplicated, late, or split across batches."""

    def process_batch(batch_df: DataFrame, batch_id: int, workspace: Workspace) -> None:
        new_rows = workspace.stage(batch_df.select(*POSITION_COLUMNS, "load_id"))
        affected_keys = new_rows.select(*SNAPSHOT_KEY).distinct()
        existing_rows = (
            store.read_for_update(affected_keys)
            .select(*new_rows.columns)
            .filter("load_id IS NOT NULL")
        )
        store.replace(
            get_latest_loads(new_rows.unionByName(existing_rows)), keys=affected_keys
        )

    return context.start(snapshot_loads, process_batch)


def _store_files(
    files: DataFrame,
    store: SnapshotStore,
    sentinels: SentinelValues,
    workspace: Workspace,
) -> DataFrame:
    staged_loads = stage_document_loads(
        archive.read_file_documents(files),
        archive.ARRIVAL_LOAD_SPEC,
        sentinels,
        workspace,
    )
    return _upsert_if_newer(staged_loads, store, workspace)


def _upsert_if_newer(
    staged_loads: StagedLoads, store: SnapshotStore, workspace: Workspace
) -> DataFrame:
    affected_keys = (
        staged_loads.loads.filter("error IS NULL").select(*SNAPSHOT_KEY).distinct()
    )
    return upsert_winning_loads(
        staged_loads, store, workspace, store.read_for_update(affected_keys)
    )
