"""Tests for the snapshot store, published outputs and staging tables, including crash recovery."""

from __future__ import annotations

import shutil
from pathlib import Path
from unittest.mock import Mock, patch

import pytest

from fundtrail.plans.ingest import replace_snapshots
from fundtrail.plans.reports import (
    publish_comparison_report,
    daily_changes_table,
    load_and_refresh_changes,
)
from fundtrail.storage import keyed_table
from fundtrail.storage.outputs import publish, read_latest
from fundtrail.storage.store import SnapshotStore, read_store
from fundtrail.storage.workspace import Workspace, get_checkpoint_root
from tests.support import make_timestamp, day, make_df, collect_sorted_rows, settings

KEY_SCHEMA = "fund string, as_of_date date"


def positions(spark, *holdings: tuple[str, int, str]):
    return make_df(
        spark,
        "holdings",
        [
            (fund, day(day_no), ticker, "n", 1, 1, 1)
            for fund, day_no, ticker in holdings
        ],
    )


def content(store: SnapshotStore) -> list[tuple]:
    return [
        (fund, date.day, ticker)
        for fund, date, ticker, *_ in collect_sorted_rows(store.read())
    ]


def list_partition_files(store: SnapshotStore, day_no: int) -> set[Path]:
    return set(Path(store.folder.path).glob(f"as_of_date={day(day_no)}/*/*.parquet"))


@pytest.fixture
def store(spark, tmp_path):
    store = SnapshotStore(spark, tmp_path / "store")
    store.replace(
        positions(spark, ("F", 1, "a"), ("F", 1, "b"), ("007", 1, "a"), ("F", 3, "a"))
    )
    return store


def test_replace_overwrites_only_matching_snapshots(spark, store):
    untouched_files = list_partition_files(store, 3)
    for _ in range(2):
        store.replace(positions(spark, ("F", 1, "c"), ("F", 2, "a")))
        assert content(store) == [
            ("007", 1, "a"),
            ("F", 1, "c"),
            ("F", 2, "a"),
            ("F", 3, "a"),
        ]
    assert list_partition_files(store, 3) == untouched_files
    assert (store.folder / "_journal").names() == []


def test_replace_preserves_provenance_from_other_jobs(spark, store):
    replace_snapshots(
        make_df(
            spark,
            "snapshot_loads",
            [(7, make_timestamp(9), "F", day(1), "b", "n", 1, 1, 1)],
        ),
        store,
    )
    store.replace(
        positions(spark, ("G", 1, "a")).selectExpr("*", "'G/a.csv' AS file_path")
    )
    first_day = store.holdings("load_id", "file_path").filter("day(as_of_date) = 1")
    assert collect_sorted_rows(first_day, "fund", "load_id", "file_path") == [
        ("007", None, None),
        ("F", 7, None),
        ("G", None, "G/a.csv"),
    ]


def test_last_snapshot_in_partition_can_be_deleted(spark, store):
    store.replace(
        positions(spark),
        keys=make_df(spark, KEY_SCHEMA, [("F", day(1)), ("F", day(3))]),
    )
    assert content(store) == [("007", 1, "a")]
    assert collect_sorted_rows(
        spark.read.parquet(store.folder.path), "fund", "ticker"
    ) == [("007", "a")]


def make_multi_fund_positions(spark, day_no: int, n_funds: int = 1000):
    return positions(
        spark, *((f"F{k}", day_no, ticker) for k in range(n_funds) for ticker in "ab")
    )


def test_correcting_one_fund_rewrites_only_its_bucket(spark, tmp_path):
    store = SnapshotStore(spark, tmp_path / "store")
    with settings(spark, {keyed_table.BUCKET_BYTES_KEY: 8000}):
        store.create(make_multi_fund_positions(spark, 1))
    before = list_partition_files(store, 1)
    assert len(before) == 16

    # The bucket count is stored with the table, so this writer needs no configuration.
    SnapshotStore(spark, store.folder.path).replace(positions(spark, ("F500", 1, "c")))
    assert (
        len(before - list_partition_files(store, 1))
        == len(list_partition_files(store, 1) - before)
        == 1
    )
    assert len(content(store)) == 1999 and ("F500", 1, "c") in content(store)
    assert (
        len(
            store.read_for_update(
                make_df(spark, KEY_SCHEMA, [("F7", day(1))])
            ).inputFiles()
        )
        == 1
    )


def test_bucket_count_increases_as_table_grows(spark, store):
    store.replace(make_multi_fund_positions(spark, 5))
    (only_file,) = list_partition_files(store, 5)
    expected = sorted({*content(store), ("G", 5, "a")})
    with settings(spark, {keyed_table.BUCKET_BYTES_KEY: only_file.stat().st_size // 3}):
        store.replace(make_multi_fund_positions(spark, 6))
        store.replace(positions(spark, ("G", 5, "a")))
    assert (
        len(list_partition_files(store, 5)) == len(list_partition_files(store, 6)) == 4
    )
    store.replace(make_multi_fund_positions(spark, 5))
    assert [row for row in content(store) if row[1] < 6] == expected


def test_reading_one_date_prunes_other_partitions(store):
    snapshot = store.snapshot(day(1), fund="007")
    assert collect_sorted_rows(snapshot, "fund", "ticker") == [("007", "a")]
    plan = snapshot._jdf.queryExecution().executedPlan().toString()
    assert "= 2024-01-01" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]
    assert store.snapshot(day(2)).isEmpty()


def test_large_snapshot_is_written_in_parallel(spark, store):
    df = positions(spark, *(("F", 9, f"t{n}") for n in range(400))).repartition(4)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": 100}):
        store.replace(df)
    assert len(list_partition_files(store, 9)) == 4
    assert store.snapshot(day(9)).count() == 400


@pytest.mark.parametrize("lost_a_partition", [True, False])
def test_interrupted_overwrite_fails_reads_until_next_writer_rolls_back(
    spark, store, lost_a_partition
):
    def simulate_crash(*_):
        if lost_a_partition:
            shutil.rmtree(f"{store.folder.path}/as_of_date={day(1)}")
        raise InterruptedError

    with patch.object(store, "_record", simulate_crash), pytest.raises(
        InterruptedError
    ):
        store.replace(positions(spark, ("F", 1, "c"), ("F", 2, "c")))
    for read in (store.read, lambda: read_store(spark, store.folder.path)):
        with pytest.raises(keyed_table.IncompleteWriteError):
            read()

    store.replace(positions(spark, ("F", 3, "d")))
    assert content(store) == [
        ("007", 1, "a"),
        ("F", 1, "a"),
        ("F", 1, "b"),
        ("F", 3, "d"),
    ]
    store.replace(positions(spark, ("F", 1, "e")))
    store.recover()
    assert ("F", 1, "e") in content(store)


def test_rejects_unlisted_keys_null_keys_and_non_store_directories(
    spark, store, tmp_path
):
    before = content(store)
    with pytest.raises(ValueError, match="not listed"):
        store.replace(
            positions(spark, ("F", 1, "c")),
            keys=make_df(spark, KEY_SCHEMA, [("F", day(3))]),
        )
    with pytest.raises(ValueError, match="null"):
        store.replace(positions(spark, (None, 1, "c")))
    with pytest.raises(ValueError, match="other things"):
        SnapshotStore(spark, tmp_path).replace(positions(spark, ("F", 1, "c")))
    assert content(store) == before


def test_rejects_empty_input_without_modifying_store(spark, store):
    before = content(store)
    with pytest.raises(ValueError, match="no positions"):
        replace_snapshots(make_df(spark, "snapshot_loads", []), store)
    assert content(store) == before


def test_rerun_recovers_from_failure_between_daily_writes(spark, store, tmp_path):
    changes = daily_changes_table(spark, tmp_path / "changes")
    late_loads = make_df(
        spark,
        "snapshot_loads",
        [(1, make_timestamp(9), "F", day(2), "b", "n", 5, 7, 1)],
    )
    with patch.object(changes, "replace", side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        load_and_refresh_changes(late_loads, store, changes)

    load_and_refresh_changes(late_loads, store, changes)
    assert collect_sorted_rows(changes.read()) == [
        ("F", day(1), day(2), 0, 1, 1, 5),
        ("F", day(2), day(3), 1, 1, 0, -6),
    ]


def test_index_is_never_stale_and_lets_reports_skip_old_partitions(
    spark, store, tmp_path
):
    def list_snapshots() -> list[tuple]:
        return [
            (date.day, fund, n_rows)
            for date, fund, n_rows in collect_sorted_rows(store.snapshots())
        ]

    store.update_index()
    assert list_snapshots() == [(1, "007", 1), (1, "F", 2), (3, "F", 1)]
    keys = [("007", day(1)), ("F", day(3)), ("F", day(4)), ("F", day(5))]
    store.replace(
        positions(spark, ("F", 4, "a"), ("F", 5, "b")), make_df(spark, KEY_SCHEMA, keys)
    )
    assert list_snapshots() == [(1, "F", 2), (4, "F", 1), (5, "F", 1)]

    store.update_index()
    # Corrupt this partition so that any attempt to read it fails.
    for file in list_partition_files(store, 1):
        file.write_bytes(b"not Parquet")
    assert list_snapshots() == [(1, "F", 2), (4, "F", 1), (5, "F", 1)]
    summary = publish_comparison_report(spark, store.folder.path, f"{tmp_path}/report")
    assert collect_sorted_rows(summary, "start_date", "end_date", "n_snapshots") == [
        (day(4), day(5), 3)
    ]


def test_read_latest_returns_latest_complete_version(spark, tmp_path):
    publish(spark.range(1), tmp_path)
    publish(spark.range(2), tmp_path)
    with pytest.raises(Exception, match="stopped"):
        publish(
            spark.range(3).selectExpr("string(raise_error('stopped')) AS id"), tmp_path
        )
    assert collect_sorted_rows(read_latest(spark, tmp_path)) == [(0,), (1,)]


def test_workspace_removes_only_its_own_tables(spark):
    with Workspace(spark) as outer:
        staged_df = outer.stage(spark.range(3))
        with Workspace(spark) as inner:
            inner.stage(spark.range(1))
        assert inner.path.startswith(get_checkpoint_root(spark))
        assert not inner.exists()
        assert staged_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = Mock(conf={"spark.master": "yarn"})
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///checkpoints"
    assert get_checkpoint_root(cluster_session) == "hdfs:///checkpoints"
