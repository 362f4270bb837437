"""Integration tests for ingest jobs on real directories and via the CLI. All input is synthetic."""

from __future__ import annotations

import os
from pathlib import Path
from unittest.mock import patch

import pytest

from fundtrail import cli
from fundtrail.operators.cleaning import SentinelValues
from fundtrail.plans.ingest import (
    backfill,
    conform_snapshots,
    ingest_captures,
    ingest_feed,
)
from fundtrail.sources import file_access
from fundtrail.sources.feed_files import read_feed_file
from fundtrail.sources.file_tree import FileTree, read_files
from fundtrail.storage.outputs import read_latest
from fundtrail.storage.store import SnapshotStore
from fundtrail.storage.workspace import Workspace
from fundtrail.streaming.batches import StreamHome
from fundtrail.streaming.ingest import REPORTS_DIR, watch_folder
from tests.support import (
    make_arrow_table,
    make_timestamp,
    day,
    append_to_table,
    make_df,
    collect_sorted_rows,
    settings,
)
from tests.workbooks import build_workbook

CSV_HEADER = "Ticker,Name,Shares,Market Value\n"


def make_holdings_csv(*tickers: str) -> str:
    return CSV_HEADER + "".join(f"{ticker},Some name,10,100\n" for ticker in tickers)


def write_files(folder: Path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def read_stored_keys(store: SnapshotStore) -> list[tuple]:
    return collect_sorted_rows(store.read(), "fund", "as_of_date", "ticker")


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, tmp_path / "store")


def test_backfill_isolates_failures_per_file(spark, store, tmp_path):
    sheet = [
        ["Symbol", "Name", "Shares", "Market Value", "Date"],
        ["EEE", "e", 1, 2, day(8)],
    ]
    archive = write_files(
        tmp_path / "archive [2024]",
        {
            "F/a_2024-01-02.csv": make_holdings_csv("AAA", "BBB"),
            "F/b 01-02-2024.csv": "Example Income Fund\n\n"
            + make_holdings_csv("AAA", "CCC"),
            "F/c_2024-01-02.csv": "Ticker,Name\nAAA,a\n",
            "F/d_2024-01-03.csv": CSV_HEADER,
            "F/e_2024-01-03.csv": make_holdings_csv("Total"),
            "F/f.csv": make_holdings_csv("AAA"),
            "F/g_2024-01-03.xlsx": b"no workbook",
            "F/h 100%+é.csv": b"",
            "F/i_2024-01-02.csv": CSV_HEADER + "AAA, ,1,1\n",
            "F/notes.txt": "not listed",
            "G/sub/book.XLSX": build_workbook(
                {"Notes": [["Note"], ["x"]], "Positions": sheet}
            ),
        },
    )
    for _ in range(2):
        result = backfill(spark, archive, store, tmp_path / "report", recursive=True)
        assert read_stored_keys(store) == [
            ("F", day(2), "AAA"),
            ("F", day(2), "CCC"),
            ("G", day(8), "EEE"),
        ]

    assert result.outcomes == {"loaded": 2, "superseded": 1, "failed": 7}
    assert collect_sorted_rows(
        result.report.filter("outcome = 'failed'"), "file_path", "error"
    ) == [
        ("F/c_2024-01-02.csv", "missing_columns"),
        ("F/d_2024-01-03.csv", "no_rows"),
        ("F/e_2024-01-03.csv", "nothing_to_load"),
        ("F/f.csv", "no_date"),
        ("F/g_2024-01-03.xlsx", "unreadable"),
        ("F/h 100%+é.csv", "unreadable"),
        ("F/i_2024-01-02.csv", "invalid_record"),
    ]


def test_custom_sentinel_values_preserve_na_ticker(spark, store, tmp_path):
    archive = write_files(
        tmp_path / "archive",
        {"F/2024-01-02.csv": make_holdings_csv("NA", "Summe") + "B,,1,1"},
    )
    sentinels = SentinelValues(
        missing_tokens=("",), junk_tickers=("SUMME",), unnamed="?"
    )
    backfill(spark, archive, store, tmp_path / "report", words=sentinels)
    assert collect_sorted_rows(store.holdings(), "ticker", "name") == [
        ("B", "?"),
        ("NA", "Some name"),
    ]


def test_read_files_accepts_archive_root_fund_folder_or_single_file(spark, tmp_path):
    write_files(tmp_path, dict.fromkeys(["F/a.csv", "F/sub/b.csv", "F/c.dat"], "x"))

    def list_files(path, **options):
        return collect_sorted_rows(
            read_files(spark, str(path), **options), "file_path", "fund"
        )

    assert list_files(tmp_path) == [("F/a.csv", "F")]
    assert list_files(tmp_path / "F", fund="X", recursive=True) == [
        ("X/a.csv", "X"),
        ("X/sub/b.csv", "X"),
    ]
    assert list_files(tmp_path / "F/c.dat") == [("F/c.dat", "F")]


def create_edge_case_archive(folder: Path) -> list[tuple]:
    """Create entries that Spark's built-in readers miss and return the expected report rows."""
    valid_prefixes = ["F/_a", "F/.b", "F/_old/c", "F/relevé", "F/h T10:30", "_G/x=1/d"]
    names = [
        f"{prefix} 2024-01-0{n}.csv" for n, prefix in enumerate(valid_prefixes, start=1)
    ]
    write_files(
        folder,
        {
            **dict.fromkeys([*names, "top 2024-01-09.csv"], make_holdings_csv("A")),
            "F/empty.csv": "",
        },
    )
    (folder / "F/dangling.csv").symlink_to(folder / "nowhere")
    (folder / "F/loop").symlink_to(folder)
    os.mkfifo(folder / "F/pipe.csv")
    return sorted(
        [(name, None) for name in names]
        + [(f"F/{name}.csv", "unreadable") for name in ("dangling", "empty", "pipe")]
        + [("top 2024-01-09.csv", "no_fund")]
    )


def test_backfill_reports_hidden_top_level_empty_and_unreadable_files(
    spark, store, tmp_path
):
    expected_report = create_edge_case_archive(tmp_path / "archive")
    with patch.object(
        type(spark), "createDataFrame", side_effect=AssertionError("a local list")
    ):
        result = backfill(
            spark, str(tmp_path / "archive"), store, tmp_path / "report", True
        )
    assert collect_sorted_rows(result.report, "file_path", "error") == expected_report
    assert result.outcomes == {"loaded": 6, "superseded": 0, "failed": 4}
    assert read_stored_keys(store) == [
        *(("F", day(n), "A") for n in range(1, 6)),
        ("_G", day(6), "A"),
    ]


def test_watch_folder_reports_edge_case_files_exactly_once(spark, store, tmp_path):
    expected_report = create_edge_case_archive(tmp_path / "inbox")
    tree = FileTree(spark, str(tmp_path / "inbox"))
    context = StreamHome(spark, str(tmp_path / "home"))
    watch_folder(tree, store, context).awaitTermination()
    # Simulate a crash just before the first micro-batch is committed to the checkpoint.
    for commit_file in (tmp_path / "home/progress/commits").iterdir():
        commit_file.unlink()
    for _ in range(2):
        watch_folder(tree, store, context).awaitTermination()
        assert (
            collect_sorted_rows(context.read_log(REPORTS_DIR), "file_path", "error")
            == expected_report
        )
    assert len(read_stored_keys(store)) == 6

    write_files(
        tmp_path / "inbox", {"F/empty.csv": f"Date,{CSV_HEADER}1/7/2024,B,b,1,1"}
    )
    watch_folder(tree, store, context).awaitTermination()
    assert ("F", day(7), "B") in read_stored_keys(store)


def test_backfill_of_flat_folder_requires_explicit_fund(spark, store, tmp_path):
    folder = write_files(tmp_path / "flat", {"2024-01-02.csv": make_holdings_csv("A")})
    assert backfill(spark, folder, store, tmp_path / "report").outcomes["failed"] == 1
    assert (
        backfill(spark, folder, store, tmp_path / "report", fund="F").outcomes["failed"]
        == 0
    )
    assert read_stored_keys(store) == [("F", day(2), "A")]


def test_remote_file_system_reads_hidden_files_and_reports_missing_folders(tmp_path):
    write_files(tmp_path, {"_F/.a b.csv": "text"})
    folders = make_arrow_table(
        file_access.ENTRY_SCHEMA, [(b"_F", True, 0, None), (b"gone", True, 0, None)]
    )
    with patch.object(file_access, "open_tree", file_access.RemoteFileSystem):
        entry_batches = file_access.list_folders(
            tmp_path.as_uri(), folders.to_batches()
        )
        content_batches = file_access.read_contents(tmp_path.as_uri(), entry_batches)
        files = [file for batch in content_batches for file in batch.to_pylist()]
    assert [(file["relative"], file["content"]) for file in files] == [
        (b"_F/.a b.csv", b"text"),
        (b"gone/", None),
    ]


def test_backfill_rejects_invalid_arguments_before_writing(spark, store, tmp_path):
    archive = write_files(tmp_path / "archive", {"F/notes.txt": "x"})
    with pytest.raises(FileNotFoundError, match="no file or folder"):
        backfill(spark, f"{archive}/absent", store, tmp_path / "report")
    with pytest.raises(FileNotFoundError, match="no CSV file or workbook"):
        backfill(spark, archive, store, tmp_path / "report")
    for override in ("01/02/2024", "20240102", "2024-02-30"):
        with pytest.raises(ValueError):
            backfill(spark, archive, store, tmp_path / "report", date_override=override)
    assert not store.exists()


def test_ingest_captures_prefers_linked_csv_then_feed_then_page(spark, store, tmp_path):
    link = '<a href="today.csv">'
    table = "<table><tr><th>Symbol<th>Name<th>Shares<th>Market Value<tr><td>PAGE<td>p<td>1<td>1"
    feed = f"Account,{CSV_HEADER}f3,FEED,f,1,1\nF4,FEED,f,1,1\n F5,FEED,f,1,1\n"
    responses = {
        1: {
            "page": link + table,
            "linked_csv": make_holdings_csv("LINK"),
            "feed": feed,
        },
        2: {"page": link + table, "feed": feed},
        3: {"page": table, "feed": feed},
        4: {"feed": feed},
        5: {"page": "Symbol = ' named '" + table, "feed": feed},
        6: {"page": table, "feed": '"open'},
        7: {"page": "nothing here"},
        8: {"page": table + "<td colspan=99999999999>"},
    }
    runs_df = make_df(
        spark,
        "capture_runs",
        [
            (n, make_timestamp(1), "https://f.example/", f"F{n}", day(2))
            for n in responses
        ],
    )
    capture_rows = [
        (n, kind, True, body)
        for n, bodies in responses.items()
        for kind, body in bodies.items()
    ]

    result = ingest_captures(
        runs_df,
        make_df(spark, "captures", capture_rows),
        store,
        tmp_path / "report",
        "2024-01-09",
        "Symbol",
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(result.report, "capture_id", "source", "error")
    ] == [
        ("linked_csv", None),
        (None, "link_failed"),
        ("feed", None),
        ("feed", None),
        ("page", None),
        (None, "unreadable"),
        (None, "no_source"),
        (None, "unreadable"),
    ]
    expected_tickers = {"F1": "LINK", "F3": "FEED", "F4": "FEED", "NAMED": "PAGE"}
    assert read_stored_keys(store) == [
        (fund, day(9), ticker) for fund, ticker in expected_tickers.items()
    ]


def test_large_feed_file_is_partitioned_and_preserves_row_order(spark, tmp_path):
    records = "".join(f'{n},"A ""B"", C",1,2,f\r\n' for n in range(20_000))
    write_files(
        tmp_path,
        {"feed.csv": f"\ufeffSymbol,Security,Shs,Market Value,Account\r\n{records}"},
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50k"}):
        lines_df = read_feed_file(spark, str(tmp_path / "feed.csv"), delivery_id=3)
        assert lines_df.rdd.getNumPartitions() > 5
        actual = collect_sorted_rows(lines_df)
    assert lines_df.dtypes == make_df(spark, "feed_lines", []).dtypes
    assert len({row[1] for row in actual}) == len(actual)
    assert [row[3:] for row in actual] == [
        (None, "f", str(n), 'A "B", C', "1", "2", None) for n in range(20_000)
    ]


@pytest.mark.parametrize("text", ["", CSV_HEADER, "Account,Ticker\n"])
def test_read_feed_file_rejects_missing_account_or_required_columns(
    spark, tmp_path, text
):
    write_files(tmp_path, {"feed.csv": text})
    with pytest.raises(ValueError, match="no column for"):
        read_feed_file(spark, str(tmp_path / "feed.csv"))


@pytest.mark.parametrize("multiline", [[], ["--multiline"]])
def test_feed_delivery_fails_on_extra_fields_but_allows_short_records(
    spark, store, tmp_path, multiline
):
    def run_feed_command(record: str) -> int:
        header = "Date,Account,Ticker,Name,Shares,Market Value,Weight"
        write_files(
            tmp_path,
            {"feed.csv": f"{header}\n1/2/2024,F,B,Beta,1,1,1\n{record}\nFootnote\n"},
        )
        path_args = ["--csv", f"{tmp_path}/feed.csv", "--report", f"{tmp_path}/report"]
        return cli.main(
            [
                "feed",
                *path_args,
                "--store",
                store.folder.path,
                "--all-funds",
                *multiline,
            ]
        )

    assert run_feed_command('1/2/2024,F,A,"A,l,p,h,a",7,25000') == cli.DONE
    rows_before = collect_sorted_rows(store.read())
    assert run_feed_command("1/2/2024,F,A,Alpha,1,000,25000,5") == cli.REFUSED
    assert collect_sorted_rows(store.read()) == rows_before and len(rows_before) == 2


def test_read_feed_file_escapes_glob_characters_and_rejects_hidden_files(
    spark, tmp_path
):
    tickers = {"feed[1].csv": "NAMED", "feed1.csv": "OTHER", "_feed.csv": "HIDDEN"}
    write_files(
        tmp_path,
        {
            name: f"Account,{CSV_HEADER}F,{ticker},a,1,1\n"
            for name, ticker in tickers.items()
        },
    )
    assert collect_sorted_rows(
        read_feed_file(spark, f"{tmp_path}/feed[1].csv"), "stock_ticker"
    ) == [("NAMED",)]
    with pytest.raises(ValueError, match="Rename"):
        read_feed_file(spark, f"{tmp_path}/_feed.csv")


def test_invalid_feed_date_falls_back_to_next_date_column(spark, store, tmp_path):
    records = (
        "soon,1/5/2024,F,A,a,1,1\n1/9/2024,,F,B,b,1,1\n1/3/2024,1/5/2024,G,A,a,1,1\n"
    )
    write_files(tmp_path, {"feed.csv": f"Date,As Of,Account,{CSV_HEADER}{records}"})
    ingest_feed(
        read_feed_file(spark, f"{tmp_path}/feed.csv"), None, store, tmp_path / "report"
    )
    assert read_stored_keys(store) == [
        ("F", day(5), "A"),
        ("F", day(5), "B"),
        ("G", day(3), "A"),
    ]


def test_non_recursive_listing_skips_nested_files(spark, tmp_path):
    write_files(tmp_path, {"F/a.csv": "x", "F/sub/b.csv": "y"})
    tree = FileTree(spark, str(tmp_path))
    with Workspace(spark) as workspace:
        files_df = tree.read(tree.listing(False, workspace))
        assert collect_sorted_rows(files_df, "file_path", "content") == [
            ("F/a.csv", b"x")
        ]
        assert (
            spark.read.parquet(f"{workspace.path}/*").filter("NOT is_folder").count()
            == 1
        )


def test_rejected_raw_sources_are_reported_with_reason(spark, tmp_path):
    headers = [[name] for name in CSV_HEADER.split(",")]
    tables = [
        (1, 0, "F", make_timestamp(2), headers),
        (2, 0, "F", make_timestamp(2), headers[:2]),
        (3, 0, "F", make_timestamp(2), headers),
    ]
    rows = [(n, 0, 0, ["a", "b", "1", "2"]) for n in (1, 2)]
    conform_snapshots(
        make_df(spark, "raw_tables", tables), make_df(spark, "raw_rows", rows), tmp_path
    )
    assert collect_sorted_rows(
        read_latest(spark, tmp_path / "report"), "source_id", "outcome", "error"
    ) == [
        (1, "loaded", None),
        (2, "failed", "missing_columns"),
        (3, "failed", "nothing_to_load"),
    ]


def test_cli_ingests_data_and_writes_report(spark, store, tmp_path, capsys):
    def run_cli(*args) -> int:
        return cli.main([*map(str, args), "--store", store.folder.path])

    archive = write_files(
        tmp_path / "archive",
        {"F/2024-01-02.csv": make_holdings_csv("AAA"), "F/bad.csv": CSV_HEADER},
    )
    append_to_table(
        tmp_path,
        "feed_lines",
        [
            (1, n, make_timestamp(3), None, fund, "BBB", "b", "1", "1", None)
            for n, fund in enumerate("FG")
        ],
    )
    report_args = ("--report", tmp_path / "report")

    assert run_cli("backfill", archive, *report_args, "--dry-run") == cli.SOME_FAILED
    assert "1 loaded, 0 superseded, 1 failed" in capsys.readouterr().out
    assert run_cli("snapshots") == cli.REFUSED
    assert run_cli("backfill", f"{archive}/F/2024-01-02.csv", *report_args) == cli.DONE
    assert run_cli("feed", "--data", tmp_path, *report_args) == cli.DONE
    assert run_cli("report", "--output", tmp_path / "out", "--top", 1) == cli.DONE
    assert collect_sorted_rows(
        read_latest(spark, tmp_path / "out/headline"), "fund", "movers"
    ) == [("F", ["AAA"])]


def test_cli_create_rejects_missing_input_and_existing_store(
    spark, odd_dir, tmp_path, capsys
):
    create_args = ["create", "--store", str(tmp_path / "store"), "--data"]
    assert cli.main([*create_args, str(tmp_path)]) == cli.REFUSED
    assert "does not exist" in capsys.readouterr().err
    assert cli.main([*create_args, odd_dir]) == cli.DONE
    assert cli.main([*create_args, odd_dir]) == cli.REFUSED


def test_watch_folder_overwrites_snapshot_with_latest_arrival(spark, store, tmp_path):
    inbox = tmp_path / "inbox"
    watch_args = [
        "watch",
        str(inbox),
        "--store",
        store.folder.path,
        "--home",
        str(tmp_path / "home"),
    ]
    write_files(
        inbox,
        {
            "F/z_2024-01-02.csv": make_holdings_csv("AAA"),
            "F/z_2024-01-04.csv": make_holdings_csv("DDD"),
        },
    )
    assert cli.main(watch_args) == cli.DONE

    write_files(
        inbox,
        {
            "F/a_2024-01-02.csv": make_holdings_csv("BBB"),
            "F/restored_2024-01-05.csv": make_holdings_csv("OLD"),
        },
    )
    # A file copied in with its original modification time must still be detected as new.
    os.utime(inbox / "F/restored_2024-01-05.csv", (1e9, 1e9))
    assert cli.main(watch_args) == cli.DONE
    assert read_stored_keys(store) == [
        ("F", day(2), "BBB"),
        ("F", day(4), "DDD"),
        ("F", day(5), "OLD"),
    ]
