"""Check that streams reach the same final state regardless of input order, batching or restarts."""

from __future__ import annotations

from functools import partial
from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest

from fundtrail.queries import sql
from fundtrail.sources.tables import read_table, stream_table
from fundtrail.storage.keyed_table import BUCKET_BYTES_KEY, KeyedTable
from fundtrail.storage.store import SnapshotStore
from fundtrail.streaming import feed, ingest, monitors
from fundtrail.streaming.batches import StreamHome
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_timestamp,
    day,
    append_to_table,
    collect_sorted_rows,
    settings,
)
from tests.test_documents_by_hand import ExpectedResults

STREAMED_TABLES = {
    "stream_archive_ingest": "archive_files",
    "stream_live_ingest": "capture_runs",
    "stream_feed_ingest": "feed_lines",
    "stream_replace_snapshots": "snapshot_loads",
    "stream_snapshot_totals": "snapshot_loads",
    "stream_latest_changes": "snapshot_loads",
    "stream_load_arrivals": "snapshot_loads",
    "stream_page_outages": "capture_runs",
}


class ResumableStream:
    """A stream over the edge-case tables whose checkpoint, state and store persist across runs."""

    def __init__(self, spark, name: str, base_dir: Path):
        self.spark = spark
        self.name = name
        self.folder = base_dir
        self.home = StreamHome(spark, str(base_dir / "home"))
        self.store = SnapshotStore(spark, base_dir / "store")
        self.table = partial(read_table, spark, str(base_dir))
        tables = odd_tables.generate_tables()
        self.rows = tables.pop(STREAMED_TABLES[name])
        for table, rows in tables.items():
            append_to_table(base_dir, table, rows)

    def run(self, new_rows: list[tuple] | None = None):
        return self.advance(new_rows)()

    def advance(self, new_rows: list[tuple] | None):
        """Append any new rows, process all available input and return a result reader function."""
        table = STREAMED_TABLES[self.name]
        if new_rows is not None:
            append_to_table(self.folder, table, new_rows)
        query, read_result = getattr(self, self.name)(
            stream_table(self.spark, str(self.folder), table)
        )
        query.awaitTermination()
        assert not any(progress.stateOperators for progress in query.recentProgress)
        return read_result

    def stream_archive_ingest(self, files):
        query = ingest.ingest_files(files, self.store, self.home)
        return query, partial(self.store.holdings, "file_path")

    def stream_live_ingest(self, runs):
        query = ingest.ingest_runs(
            runs, partial(self.table, "captures"), self.store, self.home
        )
        return query, partial(self.store.holdings, "capture_id")

    def stream_feed_ingest(self, lines):
        query = feed.ingest_feed(lines, self.table("holdings"), self.store, self.home)
        return query, partial(self.store.holdings, "delivery_id")

    def stream_replace_snapshots(self, loads):
        if not self.store.exists():
            self.store.create(self.table("holdings"))
        return (
            ingest.replace_snapshots(loads, self.store, self.home),
            self.store.holdings,
        )

    def stream_snapshot_totals(self, loads):
        query = monitors.track_snapshot_totals(loads, self.home)
        return query, monitors.snapshot_totals_table(self.home).read

    def stream_latest_changes(self, loads):
        query = monitors.track_latest_changes(loads, self.home)
        return query, monitors.latest_changes_table(self.home).read

    def stream_load_arrivals(self, loads):
        query = monitors.track_load_arrivals(loads, self.home)
        return query, monitors.load_arrivals_table(self.home).read

    def stream_page_outages(self, runs):
        query = monitors.track_outages(runs, partial(self.table, "captures"), self.home)
        return query, monitors.outages(self.home).read

    def forget_commit(self, batch_id: int) -> None:
        """Delete the batch's commit log entry to simulate a crash just before the commit."""
        for commit_file in (self.folder / "home/progress/commits").glob(
            f"*{batch_id}*"
        ):
            commit_file.unlink()


def check_shuffled_and_replayed(spark, parent: Path, name: str) -> None:
    stream = ResumableStream(spark, name, parent / name)
    Random(2).shuffle(stream.rows)
    stream.run(stream.rows[::2])
    stream.run(stream.rows[1::2])
    stream.forget_commit(1)
    result = stream.run()

    if name in sql.names():
        assert_matches_sql(result, name, stream.folder)
        return
    expected = ExpectedResults(str(stream.folder))
    assert_rows_equal(result, getattr(expected, name)())
    expected_report = (
        expected.live_ingest_report()
        if "live" in name
        else expected.archive_backfill_report()
    )
    report_log = stream.home.read_log(ingest.REPORTS_DIR)
    assert_rows_equal(
        report_log.select(report_log.columns[0], "error"),
        [(row[0], row[-1]) for row in expected_report],
    )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_out_of_order_and_replayed_batches_give_same_result(
    spark, tmp_path, together, name
):
    together(partial(check_shuffled_and_replayed, spark, tmp_path), name)


def test_late_feed_lines_update_load_weights_validity_and_date(spark, tmp_path):
    def make_line(delivery_id, line_no, ticker, name="n", date_text="2024-01-02"):
        return (
            delivery_id,
            line_no,
            make_timestamp(9),
            date_text,
            "A",
            ticker,
            name,
            "1",
            "100",
            None,
        )

    stream = ResumableStream(spark, "stream_feed_ingest", tmp_path)

    def ingest_lines(*lines):
        return collect_sorted_rows(
            stream.run(list(lines)), "as_of_date", "ticker", "weight", "delivery_id"
        )

    assert ingest_lines(make_line(1, 5, "OLD"), make_line(2, 5, "X")) == [
        (day(2), "X", 100, 2)
    ]
    assert ingest_lines(make_line(2, 5, "X"), make_line(2, 6, "Y")) == [
        (day(2), "X", 50, 2),
        (day(2), "Y", 50, 2),
    ]
    assert ingest_lines(make_line(2, 7, "Z", name=" ")) == [(day(2), "OLD", 100, 1)]
    assert ingest_lines(make_line(1, 4, "Total", date_text="2024-03-01")) == [
        (day(61), "OLD", 100, 1)
    ]


def test_backlog_is_processed_in_bounded_batches(spark, odd_dir, tmp_path):
    context = StreamHome(spark, str(tmp_path))
    loads = stream_table(spark, odd_dir, "snapshot_loads", batch_bytes=1)
    query = monitors.track_snapshot_totals(loads, context)
    query.awaitTermination()
    assert len(query.recentProgress) == 2
    assert_matches_sql(
        monitors.snapshot_totals_table(context).read(),
        "stream_snapshot_totals",
        odd_dir,
    )


def test_run_without_new_files_is_noop(spark, tmp_path):
    stream = ResumableStream(spark, "stream_archive_ingest", tmp_path)
    written_files = stream.run(stream.rows).inputFiles()
    assert written_files
    assert sorted(stream.run().inputFiles()) == sorted(written_files)


def make_daily_stream_input(name: str, day_no: int, late: bool = False) -> list[tuple]:
    """Build one day of stream input, or a single late-arriving row for that day if ``late``."""
    tickers = (
        ["LATE"]
        if late
        else [Random(day_no * 999 + k).randbytes(8).hex() for k in range(400)]
    )
    if name == "stream_feed_ingest":
        lines = [
            (str(day(day_no)), "A", ticker, "n", "1", "2", None) for ticker in tickers
        ]
        return [
            (day_no, line_no - late, make_timestamp(day_no), *line)
            for line_no, line in enumerate(lines)
        ]
    if name == "stream_page_outages":
        capture_ids = (
            [1000 * day_no + 999] if late else range(1000 * day_no, 1000 * day_no + 400)
        )
        return [
            (
                capture_id,
                make_timestamp(day_no),
                f"https://f.example/{capture_id % 400}",
                "F",
                None,
            )
            for capture_id in capture_ids
        ]
    return [
        (
            day_no,
            make_timestamp(day_no),
            f"F{day_no}",
            day(day_no),
            ticker,
            "n",
            1,
            2,
            3,
        )
        for ticker in tickers
    ]


@pytest.mark.parametrize(
    "name", [name for name in STREAMED_TABLES if name in sql.names()]
)
def test_small_batch_scans_small_fraction_of_history(spark, tmp_path, name):
    stream = ResumableStream(spark, name, tmp_path)
    original_scan = KeyedTable._scan
    scanned_files = set()

    def scan_spy(table, folders):
        scanned_files.update(
            file for folder in folders for file in Path(folder.path).rglob("*.parquet")
        )
        return original_scan(table, folders)

    with settings(spark, {BUCKET_BYTES_KEY: 24_000}), patch.object(
        monitors, "RUNS_PER_ERA", 1000
    ):
        stream.run(
            [
                row
                for day_no in range(1, 24)
                for row in make_daily_stream_input(name, day_no)
            ]
        )
        stream.run(make_daily_stream_input(name, 24))
        table_dirs = (tmp_path / "home", tmp_path / "store")
        file_sizes = {
            file: file.stat().st_size
            for table_dir in table_dirs
            for file in table_dir.rglob("*.parquet")
        }
        # A late row for an old date or, for outages, another run for a page that was always down.
        late_rows = make_daily_stream_input(
            name, 24 if name == "stream_page_outages" else 3, late=True
        )
        with patch.object(KeyedTable, "_scan", scan_spy):
            read_result = stream.advance(late_rows)

    assert (
        0
        < sum(file_sizes.get(file, 0) for file in scanned_files)
        < 0.2 * sum(file_sizes.values())
    )
    assert_matches_sql(read_result(), name, tmp_path)


def test_outages_are_independent_of_run_arrival_order(spark, tmp_path):
    rng = Random(4)
    stream = ResumableStream(spark, "stream_page_outages", tmp_path)
    runs = [
        (n, make_timestamp(1, n // 60 % 24, n % 60), f"p{n % 25}", "F", None)
        for n in range(1000, 1300)
    ]
    append_to_table(
        tmp_path, "captures", [(run[0], "page", rng.random() < 0.4, "") for run in runs]
    )
    runs.sort(key=lambda run: run[0] + rng.gauss(0, 40))
    with patch.object(monitors, "RUNS_PER_ERA", 100):
        for batch in range(3):
            result = stream.run(runs[100 * batch : 100 * batch + 100])
    assert_matches_sql(result, "stream_page_outages", tmp_path)


def test_runs_with_sparse_ids_share_partitions(spark, tmp_path):
    stream = ResumableStream(spark, "stream_page_outages", tmp_path)
    runs = [
        (2**60 + n * (10**9 + 7), make_timestamp(1, 0, n), f"p{n % 2}", "F", None)
        for n in range(60)
    ]
    append_to_table(
        tmp_path, "captures", [(run[0], "page", True, "") for run in runs[::7]]
    )
    with patch.object(monitors, "RUNS_PER_ERA", 20):
        stream.run(runs[5:35])
        stream.run(runs[:5] + runs[35:])
        stream.forget_commit(1)
        result = stream.run()
    assert len(list(tmp_path.glob("home/runs/*=*"))) == 3
    assert_matches_sql(result, "stream_page_outages", tmp_path)
