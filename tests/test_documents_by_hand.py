"""Compare queries on files and captured responses with a plain-Python reference implementation."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from functools import partial
from urllib.parse import urljoin

import pytest

from fundtrail.queries import sql
from fundtrail.queries.catalog import QUERIES
from tests import by_hand
from tests.support import assert_rows_equal, run_sql, read_table_rows


class ExpectedResults:
    """Compute the expected rows of each query for the tables in one data directory."""

    def __init__(self, data_dir: str):
        def run_query(name: str) -> list[tuple]:
            return run_sql(data_dir, sql.load_sql(name))[1]

        self._query = run_query
        self._loads = read_table_rows(data_dir, "snapshot_loads")
        self._holdings = read_table_rows(data_dir, "holdings")
        self._name_dates = dict(run_query("filename_dates"))
        scanned_paths = {row[0] for row in run_query("scan_files")}
        self._files = [
            row
            for row in read_table_rows(data_dir, "archive_files")
            if row[0] in scanned_paths
        ]
        self._runs = read_table_rows(data_dir, "capture_runs")
        self._funds = {
            capture_id: fund for capture_id, fund, _ in run_query("extract_funds")
        }
        self._responses = defaultdict(dict)
        for capture_id, kind, ok, body in read_table_rows(data_dir, "captures"):
            if ok:
                self._responses[capture_id][kind] = body

    def detect_header_rows(self):
        for path, content in self._contents(csv=True):
            header_idx = by_hand.find_header_index(content.decode(errors="replace"))
            yield path, header_idx or 0, header_idx is not None

    def scan_csv(self):
        for path, content in self._contents(csv=True):
            for row_idx, cells in enumerate(by_hand.parse_csv_file(content) or [None]):
                yield path, row_idx, cells, None if cells else "unreadable"

    def scan_workbooks(self):
        for path, content in self._contents(csv=False):
            sheets = by_hand.parse_workbook_sheets(content)
            for sheet_idx, name, rows in (
                [(0, None, [None])] if sheets is None else sheets
            ):
                for row_idx, cells in enumerate(rows):
                    yield path, sheet_idx, name, row_idx, cells, (
                        None if cells else "unreadable"
                    )

    def scan_html_tables(self):
        for capture_id, responses in self._responses.items():
            for table_idx, rows in enumerate(
                by_hand.parse_page_tables(responses.get("page"))
            ):
                yield from (
                    (capture_id, table_idx, row_idx, *row)
                    for row_idx, row in enumerate(rows)
                )

    def extract_csv_links(self):
        for capture_id, _, page_url, *_ in self._runs:
            href = by_hand.find_csv_link(self._responses[capture_id].get("page"))
            yield capture_id, href, href and urljoin(page_url, href)

    def filter_feed_by_fund(self):
        for capture_id, fund in self._funds.items():
            if feed := by_hand.parse_csv_text(self._responses[capture_id].get("feed")):
                yield from (
                    (capture_id, fund, *record)
                    for record in by_hand.filter_fund_records(feed, fund)
                )

    def choose_sources(self):
        for load in self._run_loads():
            yield load.label, load.fund, load.source, (
                None if load.source else load.error
            )

    def live_ingest(self):
        return by_hand.apply_loads(self._holdings, self._run_loads())

    def live_ingest_report(self):
        return by_hand.report(self._run_loads(), with_source=True)

    def stream_live_ingest(self):
        return by_hand.get_labelled_positions(self._run_loads())

    def archive_backfill(self):
        return by_hand.apply_loads(self._holdings, self._file_loads())

    def archive_backfill_report(self):
        return by_hand.report(self._file_loads())

    def archive_backfill_override(self):
        loads = self._file_loads(override=date(2024, 6, 28))
        return by_hand.get_labelled_positions(
            [load for load in loads if load.label.count("/") == 1]
        )

    def stream_archive_ingest(self):
        return by_hand.get_labelled_positions(self._file_loads(by_arrival=True))

    def source_reconciliation(self):
        latest_load_ids = {row[2:4]: row[0] for row in sorted(self._loads)}
        rows_by_source = {
            "archive": by_hand.get_labelled_positions(self._file_loads()),
            "feed": self._query("stream_feed_ingest"),
            "live": self.stream_live_ingest(),
            "load": [
                row[2:] for row in self._loads if latest_load_ids[row[2:4]] == row[0]
            ],
        }
        snapshot_sources = defaultdict(set)
        position_amounts = defaultdict(dict)
        for source, rows in rows_by_source.items():
            for fund, as_of_date, ticker, _, shares, value, *_ in rows:
                snapshot_sources[fund, as_of_date].add(source)
                position_amounts[fund, as_of_date, ticker][source] = (shares, value)
        for key, amounts in position_amounts.items():
            missing_sources = sorted(snapshot_sources[key[:2]] - set(amounts))
            shares, values = zip(*amounts.values())
            exceeds_tolerance = max(values) - min(values) > 0.01 * max(map(abs, values))
            mismatches = {
                "absent": missing_sources,
                "shares": len(set(shares)) > 1,
                "market_value": exceeds_tolerance,
            }
            if mismatch_type := next(filter(mismatches.get, mismatches), None):
                ranges = (min(shares), max(shares), min(values), max(values))
                yield *key, mismatch_type, len(
                    snapshot_sources[key[:2]]
                ), missing_sources, *ranges

    def _contents(self, csv: bool):
        return [
            (row[0], row[3])
            for row in self._files
            if row[0].lower().endswith(".csv") == csv
        ]

    def _file_loads(self, override: date | None = None, by_arrival: bool = False):
        return [
            by_hand.build_file_load(
                path,
                fund,
                (by_arrival and arrived_at, path.split("/")),
                content,
                override or self._name_dates[path],
            )
            for path, fund, arrived_at, content in self._files
        ]

    def _run_loads(self):
        return [
            by_hand.build_run_load(r, self._funds[r[0]], self._responses[r[0]])
            for r in self._runs
        ]


QUERY_NAMES = [name for name in vars(ExpectedResults) if not name.startswith("_")]


def check(spark, data_dir: str, name: str) -> None:
    assert_rows_equal(
        QUERIES[name](spark, data_dir), getattr(ExpectedResults(data_dir), name)()
    )


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_reference_on_sample_data(spark, sample_dir, together, name):
    together(partial(check, spark, sample_dir), name)


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_reference_on_edge_case_data(
    spark, odd_dir, at_scale, together, name
):
    together(partial(check, spark, odd_dir), name)
