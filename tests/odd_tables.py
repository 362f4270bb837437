"""Generate small input tables with ties, duplicates and edge-case values.

All data is synthetic, including the corrupted files and cells. Values are sampled from short lists
so that otherwise rare collisions occur often.
"""

from __future__ import annotations

import csv
import html
import io
from pathlib import Path
from random import Random

from tests.support import make_timestamp, day, append_to_table
from tests.workbooks import build_workbook

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
FUNDS = ["A", "B", "C", "007", "É", "Ｚ", "\U0001f4b0"]
TICKERS = [
    "X",
    "x",
    "Y Z",
    "007",
    "A",
    "B",
    "C",
    "CASH",
    "ZWEEP",
    "P",
    "Q",
    "Ｚ1",
    "\U0001f4b01",
]
NAMES = ["Alpha", "Alpha", "ALPHA", "Beta", "nan", "Cashmere Mills", "Ω"]
DAY_OFFSETS = [2, 31, 32, 61, 122, 145, 152, 171, 172, 175]

TICKER_CELLS = [
    "X",
    " x ",
    "\xa0y\t",
    "Z",
    "Q",
    "007",
    "straße",
    "Total",
    "TOTALS",
    "NA",
    " nan",
    "",
    None,
]
NAME_CELLS = [*["Alpha", " Beta, Inc ", 'Two\n"lines"', "N/A", " N/A", None] * 5, " \t"]
AMOUNT_CELLS = [
    *[
        "100",
        "$1,234.50",
        "(100)",
        "0.1",
        "0.2",
        "-0.3",
        "5.",
        ".5",
        "1e3",
        "0",
        "$ 5",
        "5.25%",
    ]
    * 2,
    *["(-5)", "($ 5)", "12d", "1_000", "inf", "1e999", "１２", "--", "n/a", "", None],
]
DATE_CELLS = [
    "2024-01-02",
    " 1/2/2024",
    "2024/1/31",
    "jan 2, 2024",
    "JANUARY 31, 2024",
    "02-Jan-2024",
    "20240201",
    "2024-02-01T23:59:00",
    "2024-02-30",
    "1/2/24",
    "pending",
    " ",
    "N/A",
    "",
    None,
]
HEADERS = [
    (["Ticker", " symbol ", "Stock Ticker"], TICKER_CELLS),
    (["Name", "Security", "security_name"], NAME_CELLS),
    (["Shares", "Shs.", "Shares/Par Value"], AMOUNT_CELLS),
    (["Market Value", "% Market Value", "Market Value (USD)"], AMOUNT_CELLS),
    (
        ["Weight (%)", "Avg Weight", "Fund weight", "FUND WEIGHT", "Pct of NAV"],
        AMOUNT_CELLS,
    ),
    (["Date", "DATE", "As Of", "As-of Date", "Trade Date"], DATE_CELLS),
    (["数量", "nan", None], NAME_CELLS),
]


def write(data_dir: Path, seed: int = 1) -> None:
    for table, rows in generate_tables(seed).items():
        for batch in (rows[::2], rows[1::2]):
            append_to_table(data_dir, table, batch)


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    pick = Random(seed)
    raw_tables, raw_rows = _generate_raw_tables(pick)
    runs, captures = _generate_runs_and_captures(pick)
    return {
        "holdings": _holdings(pick),
        "snapshot_loads": _generate_snapshot_loads(pick),
        "feed_lines": _generate_feed_lines(pick),
        "archive_files": _generate_archive_files(pick),
        "capture_runs": runs,
        "captures": captures,
        "raw_tables": raw_tables,
        "raw_rows": raw_rows,
        "compare_requests": _generate_requests(pick),
    }


def _generate_positions(pick: Random) -> list[tuple]:
    return [
        (
            ticker,
            pick.choice(NAMES),
            pick.choice([0.0, -5.0, 2.5, 100.0, 100.0, 100.0, 200.0]),
            pick.choice([0.0, -0.4, 0.1, 1000.0, 1000.0, 1250.0, -1000.0, 1234567.5]),
            pick.choice([0.0, -0.001, 0.00005, 12.5, 49.0]),
        )
        for ticker in pick.sample(TICKERS, pick.randint(1, 10))
    ]


def _holdings(pick: Random) -> list[tuple]:
    snapshots = {
        (fund, day(n)): _generate_positions(pick)
        for fund in FUNDS
        for n in pick.sample(DAY_OFFSETS, pick.randint(2, 9))
    }
    snapshots["A", day(176)] = snapshots["A", day(177)] = snapshots[
        "TWIN", day(177)
    ] = _generate_positions(pick)
    snapshots["LIQUID", day(2)] = [("CASH", "Cash", 1.0, 0.0, 100.0)]
    return [
        (*snapshot_key, *position)
        for snapshot_key, positions in snapshots.items()
        for position in positions
    ]


def _generate_snapshot_loads(pick: Random) -> list[tuple]:
    rows = []
    for load_id in pick.sample(range(-5, 60), 30):
        snapshot_key = pick.choice([*FUNDS[:4], "NEW"]), day(
            pick.choice([1, 31, 152, 177, 180])
        )
        rows += [
            (
                load_id,
                make_timestamp(
                    pick.choice([181, 183]), pick.choice([0, 23]), pick.choice([0, 59])
                ),
                *snapshot_key,
                *position,
            )
            for position in _generate_positions(pick)
        ]
    return rows + pick.choices(rows, k=30)


def _generate_feed_lines(pick: Random) -> list[tuple]:
    accounts = ["A", "a", "B", "B", "é", " A", "UNKNOWN", "N/A", None]
    column_values = [
        DATE_CELLS,
        accounts,
        TICKER_CELLS,
        NAME_CELLS,
        AMOUNT_CELLS,
        AMOUNT_CELLS,
        ["5%", None],
    ]
    rows = [
        (
            delivery_id,
            line_no,
            make_timestamp(pick.choice([2, 31])),
            *map(pick.choice, column_values),
        )
        for delivery_id in range(12)
        for line_no in pick.sample(range(-3, 10**12), 30)
    ]
    offsetting_amounts = [("0.1", None), ("0.2", "7"), ("(0.3)", None)]
    rows += [
        (50, n, make_timestamp(61), None, "A", f"T{n}", "Alpha", "1", *amounts)
        for n, amounts in enumerate(offsetting_amounts)
    ]
    return rows + pick.choices(rows, k=60)


def _generate_grid(pick: Random) -> list[list]:
    """Generate a header and data rows with randomly missing, duplicated and shuffled columns."""
    columns = [column for column in HEADERS if pick.random() < 0.93] + pick.choices(
        HEADERS, k=2
    )
    pick.shuffle(columns)
    rows = [
        [pick.choice(cells) for _, cells in columns]
        for _ in range(pick.choice([0, 1, 4, 7]))
    ]
    truncated_rows = [row[: pick.choice([3, 9, 9, 9])] for row in rows]
    return [[pick.choice(headers) for headers, _ in columns], *truncated_rows]


def _generate_csv_text(pick: Random, grid: list[list]) -> str:
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=pick.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    ).writerows(grid)
    line_ending = pick.choice(["\r\n", "\n", "\r", "\n\n"])
    return buffer.getvalue().replace("\r\n", line_ending) + pick.choice(
        [*[""] * 12, " ", '"open', "," * 20]
    )


def _generate_archive_files(pick: Random) -> list[tuple]:
    files = {
        "A/empty.csv": b"",
        "A/latin_2024-01-02.csv": b"Ticker\n\xe9",
        "A/old.xls": b"\xd0\xcf",
    }
    files |= {
        "A/.csv": b"a",
        "A/copy.csv.bak": b"a",
        "A/blank.xlsx": build_workbook({"Sheet": []}),
    }
    stems = [
        "x_2024-01-02",
        "X 01_02-2024",
        "x_2024-13-40_01-31-2024",
        "x_20240102",
        "a.b",
    ]
    for _ in range(90):
        subfolder = pick.choice(["", "", "2024/", "2024-fixes/"])
        path = f"{pick.choice(FUNDS[2:5])}/{subfolder}{pick.choice(stems)}"
        if pick.random() < 0.3:
            sheets = {
                "Notes": [["Note"], ["text"]],
                "P & L": _generate_grid(pick),
                "Old": _generate_grid(pick),
            }
            files[f"{path}.{pick.choice(['xlsx', 'XLSM'])}"] = build_workbook(sheets)
        else:
            preamble = pick.choice(
                ["", "", "\ufeff", '\ufeffTitle "\n\n', "Tick'er names, by market\r"]
            )
            files[f"{path}.{pick.choice(['csv', 'Csv'])}"] = (
                preamble + _generate_csv_text(pick, _generate_grid(pick))
            ).encode()
    return [
        (path, path.split("/")[0], make_timestamp(pick.choice(DAY_OFFSETS[:3])), data)
        for path, data in files.items()
    ]


def _generate_html_page(pick: Random) -> str:
    def render_table(grid: list[list]) -> str:
        tags = ["th", *["td"] * len(grid)]
        rows = (
            "".join(f"<{tag}>{html.escape(cell or '')}" for cell in row)
            for tag, row in zip(tags, grid)
        )
        return f"<TABLE><tr>{'<tr>'.join(rows)}</TABLE>"

    script = pick.choice(
        ["", "var FundName\n= ' b '", 'FundName=" "; FundName="C"', "fundname='C'"]
    )
    link = pick.choice(
        [*[""] * 4, "href='.csv'", 'HREF="../f.CSV?a=1&amp;b#c"', "href='//h/?f=a.csv'"]
    )
    tables = pick.choice(
        [[], [_generate_grid(pick)], [[["Fact"], ["NAV"]], _generate_grid(pick)]]
    )
    preamble = (
        f"<script>{script}</script><!-- {render_table([['Ticker']])} --><a {link}>"
    )
    return preamble + "".join(map(render_table, tables))


def _generate_feed_csv(pick: Random) -> str:
    header, *rows = _generate_grid(pick)
    account_header = pick.choice(["Account", "Account", "Fund Ticker", "account"])
    return _generate_csv_text(
        pick,
        [
            [account_header, *header],
            *([pick.choice(["A", "b", " A", ""]), *row] for row in rows),
        ],
    )


def _generate_runs_and_captures(pick: Random) -> tuple[list[tuple], list[tuple]]:
    urls = [
        "https://a.example/f/holdings/",
        "https://b.example/x.html?tab=1",
        "https://c.example",
    ]
    runs = [
        (
            n,
            make_timestamp(pick.choice(DAY_OFFSETS[:3])),
            pick.choice(urls),
            pick.choice("aB"),
            pick.choice([None, None, day(2)]),
        )
        for n in range(80)
    ]
    body_generators = {
        "page": _generate_html_page,
        "feed": _generate_feed_csv,
        "linked_csv": lambda _: _generate_csv_text(pick, _generate_grid(pick)),
    }
    captures = [
        (
            capture_id,
            kind,
            pick.random() < 0.75,
            pick.choice([*[generate_body(pick)] * 12, "", None]),
        )
        for capture_id in range(83)
        for kind, generate_body in body_generators.items()
        if pick.random() < 0.85
    ]
    return runs, captures


def _generate_raw_tables(pick: Random) -> tuple[list[tuple], list[tuple]]:
    raw_tables = [(99, 0, "A", make_timestamp(2), [])]
    raw_rows = [(98, 0, 0, ["no table"]), (99, 0, 0, [])]
    for source_id in range(50):
        fund = pick.choice(FUNDS[:3])
        received_at = make_timestamp(pick.choice(DAY_OFFSETS[:5]))
        for table_idx in pick.sample(range(5), pick.randint(1, 2)):
            header, *rows = _generate_grid(pick)
            header_levels = [
                [*pick.choice([*[[], [None], ["nan"]] * 9, ["Fund"]]), name]
                for name in header
            ]
            raw_tables.append((source_id, table_idx, fund, received_at, header_levels))
            raw_rows += [
                (source_id, table_idx, 3 * n, cells) for n, cells in enumerate(rows)
            ]
    return raw_tables, raw_rows


def _generate_requests(pick: Random) -> list[tuple]:
    modes = ["show", "hide", "exclude", "other"]
    dates = [day(n) for n in (*DAY_OFFSETS[:5], 300)]
    column_values = [
        [*FUNDS[:3], "UNKNOWN"],
        dates,
        dates,
        ["shares", "market_value", "other"],
        [0, 1, 3, 20],
        ["zweep", "X", "", None],
        modes,
        modes,
    ]
    rows = [tuple(map(pick.choice, column_values)) for _ in range(120)]
    return [(request_id, *row) for request_id, row in enumerate(rows + rows[:9])]
