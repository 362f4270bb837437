"""Pure-Python reference implementation of document parsing and cleaning, to verify the Spark jobs.

It shares no logic with the library and only handles the markup that the sample tables use.
"""

from __future__ import annotations

import csv
import html
import io
import re
import zipfile
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import PurePosixPath

from fundtrail.functions.headers import DATE_KEYS, FIELD_ALIASES
from fundtrail.functions.text import MISSING_TOKENS
from fundtrail.sources.captures import ACCOUNT_HEADERS

DATE_FORMATS = (
    "%Y-%m-%d",
    "%m/%d/%Y",
    "%Y/%m/%d",
    "%b %d, %Y",
    "%B %d, %Y",
    "%d-%b-%Y",
    "%Y%m%d",
)


@dataclass
class Load:
    """The result of loading one document. ``rank`` orders loads with the same fund and date."""

    label: object
    fund: str
    rank: object
    source: str | None = None
    as_of_date: date | None = None
    error: str | None = None
    positions: dict = field(default_factory=dict)


def find_header_index(text: str) -> int | None:
    normalized_lines = [
        re.sub("[\"']", "", line).lower() for line in re.split("\r\n|\r|\n", text)
    ]
    header_indices = (
        i
        for i, line in enumerate(normalized_lines)
        if re.match("(?=.*ticker)(?=.*name).*market", line)
    )
    return next(header_indices, None)


def parse_csv_text(text: str | None) -> list[list] | None:
    """Return the header and records, padded to the header width, or None if unreadable."""
    # Append a sentinel record to detect an unclosed quote, which would consume it.
    buffer = io.StringIO((text or "").removeprefix("\ufeff") + "\nEND", newline="")
    *records, last_record = filter(None, csv.reader(buffer))
    if (
        last_record != ["END"]
        or not records
        or max(map(len, records)) > len(records[0])
    ):
        return None
    return [
        [cell or None for cell in r] + [None] * (len(records[0]) - len(r))
        for r in records
    ]


def parse_csv_file(content: bytes) -> list[list] | None:
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return None
    return parse_csv_text(
        "".join(io.StringIO(text, newline="").readlines()[find_header_index(text) :])
    )


def parse_workbook_sheets(content: bytes) -> list[tuple[int, str, list[list]]] | None:
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    package = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: package.read(name).decode() for name in package.namelist()}
    shared_strings = [
        _strip_markup(s)
        for s in re.findall("(?s)<si>.*?</si>", parts.get("xl/sharedStrings.xml", ""))
    ]
    format_ids = re.findall(
        r'numFmtId="(\d+)"', parts["xl/styles.xml"].split("<cellXfs")[1]
    )
    targets = dict(
        re.findall(
            r'Id="(\w+)"[^>]*Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
        )
    )

    def parse_cell(attributes: str, inner_xml: str) -> str:
        text = _strip_markup(re.sub("<f>.*?</f>", "", inner_xml))
        style = re.search(r' s="(\d+)"', attributes)
        if 't="s"' in attributes:
            return shared_strings[int(text)]
        if style and format_ids[int(style[1])] in ("14", "164"):
            return str(date(1899, 12, 30) + timedelta(days=float(text)))
        return text

    sheets = []
    for sheet_index, (name, rel_id) in enumerate(
        re.findall(r'name="(.*?)".*?r:id="(\w+)"', parts["xl/workbook.xml"])
    ):
        rows = [
            {
                ord(c) - 65: parse_cell(attrs, inner_xml)
                for c, attrs, inner_xml in re.findall(
                    r'(?s)<c r="(\w)\d+"(.*?)>(.*?)</c>', row
                )
            }
            for row in parts[f"xl/{targets[rel_id]}"].split("<row")
        ]
        rows = list(
            filter(None, ({c: text for c, text in row.items() if text} for row in rows))
        )
        if len(rows) > 1:
            columns = range(max(map(max, rows)) + 1)
            sheets.append(
                (
                    sheet_index,
                    html.unescape(name),
                    [[row.get(c) for c in columns] for row in rows],
                )
            )
    return sheets


def parse_page_tables(page: str | None) -> list[list[tuple[bool, list]]]:
    visible_html = re.sub("(?is)<!--.*?-->|<script.*?</script>", "", page or "")
    tables = []
    for markup in re.findall("(?is)<table.*?</table>", visible_html):
        grid, rows = {}, []
        for y, row in enumerate(
            re.finditer(r"(?is)<tr\b.*?(?=<tr\b|</table>)", markup)
        ):
            cells = re.findall(r"(?is)<(t[dh])\b(.*?)>(.*?)(?=</?t[dhr]\b|\Z)", row[0])
            for _, attributes, inner_html in cells:
                spans = {
                    axis: int(n)
                    for axis, n in re.findall(r'(\w+)span="?(\d+)', attributes)
                }
                x = min(x for x in range(99) if (y, x) not in grid)
                text = (
                    " ".join(
                        _strip_markup(re.sub("(?i)<br/?>", " ", inner_html)).split()
                    )
                    or None
                )
                for dy in range(spans.get("row", 1)):
                    grid.update(
                        {(y + dy, x + dx): text for dx in range(spans.get("col", 1))}
                    )
            if "</thead>" in markup.lower():
                is_header = row.start() < markup.lower().index("</thead>")
            else:
                is_header = all(r[0] for r in rows) and all(
                    c[0].lower() == "th" for c in cells
                )
            width = max((x + 1 for x in range(99) if (y, x) in grid), default=0)
            rows.append((is_header, [grid.get((y, x)) for x in range(width)]))
        tables.append(rows)
    return tables


def find_csv_link(page: str | None) -> str | None:
    hrefs = re.findall("(?i)(?=href=[\"']([^\"']*)[\"'])", page or "")
    return next((href for href in hrefs if ".csv" in href[1:].lower()), None)


def filter_fund_records(feed: list[list], fund: str) -> list[tuple[int, list]]:
    account_columns = [
        feed[0].index(header) for header in ACCOUNT_HEADERS if header in feed[0]
    ]
    indexed_records = list(enumerate(feed))[1:]
    return [
        (i, r)
        for i, r in indexed_records
        if not account_columns or (r[account_columns[0]] or "").upper() == fund
    ]


def build_file_load(
    path: str, fund: str, rank: object, content: bytes, known_date: date | None
) -> Load:
    load = Load(path, fund, rank)
    if PurePosixPath(path).suffix.lower() == ".csv":
        tables = (records := parse_csv_file(content)) and [records]
    else:
        tables = (sheets := parse_workbook_sheets(content)) and [
            rows for _, _, rows in sheets
        ]
    if not tables:
        load.error = "unreadable" if tables is None else "no_rows"
        return load
    column_by_key, rows = _pick_positions_table(
        [(_index_header_keys(table[:1]), table[1:]) for table in tables]
    )
    as_of_date = known_date or _extract_content_date(column_by_key, rows)
    if not rows or not as_of_date:
        load.error = "no_date" if rows else "no_rows"
        return load
    return _clean_load(load, column_by_key, rows, as_of_date)


def build_run_load(run: tuple, fund: str, responses: dict[str, str | None]) -> Load:
    """Build a run's load. ``responses`` maps each successfully captured kind to its body."""
    capture_id, started_at, _, _, date_override = run
    load = Load(capture_id, fund, capture_id)
    feed = parse_csv_text(responses.get("feed"))
    if find_csv_link(responses.get("page")):
        records = parse_csv_text(responses.get("linked_csv"))
        load.source = "linked_csv" if "linked_csv" in responses else None
        load.error = None if records else "unreadable" if load.source else "link_failed"
        tables = records and [(records[:1], records[1:])]
    elif "feed" in responses and not feed:
        load.error = "unreadable"
    elif feed and filter_fund_records(feed, fund):
        load.source, tables = "feed", [
            (feed[:1], [r for _, r in filter_fund_records(feed, fund)])
        ]
    elif page_tables := list(filter(None, parse_page_tables(responses.get("page")))):
        load.source = "page"
        tables = [
            (
                [c for is_header, c in t if is_header],
                [c for is_header, c in t if not is_header],
            )
            for t in page_tables
        ]
    else:
        load.error = "no_source"
    if load.error:
        return load
    column_by_key, rows = _pick_positions_table(
        [(_index_header_keys(head), body) for head, body in tables]
    )
    return _clean_load(
        load,
        column_by_key,
        rows,
        date_override
        or _extract_content_date(column_by_key, rows)
        or started_at.date(),
    )


def select_winning_loads(loads: list[Load]) -> dict[tuple, Load]:
    sorted_loads = sorted(loads, key=lambda load: load.rank)
    return {
        (load.fund, load.as_of_date): load for load in sorted_loads if not load.error
    }


def report(loads: list[Load], with_source: bool = False) -> list[tuple]:
    loaded_labels = {load.label for load in select_winning_loads(loads).values()}
    return [
        (
            load.label,
            load.fund,
            *([load.source] if with_source else []),
            load.as_of_date,
            len(load.positions) or None,
            (
                "failed"
                if load.error
                else "loaded" if load.label in loaded_labels else "superseded"
            ),
            load.error,
        )
        for load in loads
    ]


def get_labelled_positions(loads: list[Load]) -> list[tuple]:
    return [
        (*snapshot_key, ticker, *values, load.label)
        for snapshot_key, load in select_winning_loads(loads).items()
        for ticker, values in load.positions.items()
    ]


def apply_loads(holdings: list[tuple], loads: list[Load]) -> list[tuple]:
    replaced_snapshots = select_winning_loads(loads)
    unchanged_rows = [row for row in holdings if row[:2] not in replaced_snapshots]
    return unchanged_rows + [row[:-1] for row in get_labelled_positions(loads)]


def _strip_markup(markup: str) -> str:
    return html.unescape(re.sub("<[^>]*>", "", markup))


def _index_header_keys(header_rows: list[list]) -> dict[str, int]:
    """Map each normalised header key to its column index, in order of first appearance."""
    width = max(map(len, header_rows), default=0)
    levels = [[row[i] for row in header_rows if i < len(row)] for i in range(width)]
    headers = [
        " ".join(c for c in cells if c not in (None, "nan")).strip() for cells in levels
    ]
    return {
        "".join(re.findall("[a-z0-9]", h.lower())): headers.index(h)
        for h in dict.fromkeys(headers)
    }


def _pick_positions_table(tables: list[tuple[dict, list]]) -> tuple[dict, list]:
    return min(
        tables, key=lambda table: table[0].keys().isdisjoint(FIELD_ALIASES["ticker"])
    )


def _get_cell(row: list, index: int | None) -> str | None:
    return (
        None
        if index is None or index >= len(row) or row[index] in MISSING_TOKENS
        else row[index]
    )


def _extract_content_date(
    column_by_key: dict[str, int], rows: list[list]
) -> date | None:
    for key in DATE_KEYS:
        first_value = next(
            filter(None, (_get_cell(row, column_by_key.get(key)) for row in rows)), ""
        )
        date_text = re.sub(r"(?s)^(\d{4}-\d+-\d+)[ T]\d.*", r"\1", first_value.strip())
        for date_format in DATE_FORMATS:
            try:
                return datetime.strptime(date_text, date_format).date()
            except ValueError:
                pass
    return None


def _parse_amount(cell: str | None) -> Decimal | None:
    cleaned = re.sub("[,$%)]", "", cell or "").replace("(", "-").strip()
    is_number = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cleaned, re.ASCII
    )
    return (
        Decimal(cleaned)
        if is_number and abs(Decimal(cleaned)) < Decimal("1.8e308")
        else None
    )


def _clean_load(
    load: Load, column_by_key: dict[str, int], rows: list[list], as_of_date: date
) -> Load:
    fallback_weight_keys = [
        key
        for key in column_by_key
        if re.search("weight", key) and not re.search("average|avg", key)
    ]
    alias_lists = {
        **FIELD_ALIASES,
        "weight": FIELD_ALIASES["weight"] + fallback_weight_keys,
    }.values()
    columns = [
        next(
            (column_by_key[alias] for alias in aliases if alias in column_by_key), None
        )
        for aliases in alias_lists
    ]
    if None in columns[:4]:
        load.error = "missing_columns"
        return load
    lines = [
        (
            (ticker or "").strip().upper(),
            (name or "nan").strip(),
            *map(_parse_amount, amounts),
        )
        for ticker, name, *amounts in (
            [_get_cell(row, i) for i in columns] for row in rows
        )
    ]
    lines = [line for line in lines if line[0] not in ("", "NAN", "TOTAL")]
    total = sum(line[3] or 0 for line in lines)
    complete_positions = [
        (
            ticker,
            (
                name,
                float(shares),
                float(value),
                float(100 * value / total if weight is None else weight),
            ),
        )
        for ticker, name, shares, value, weight in lines
        if None not in (shares, value) and (total or weight is not None)
    ]
    if not complete_positions or not all(values[0] for _, values in complete_positions):
        load.error = "invalid_record" if complete_positions else "nothing_to_load"
    else:
        load.as_of_date, load.positions = as_of_date, dict(complete_positions)
    return load
