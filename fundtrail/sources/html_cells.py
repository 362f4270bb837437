"""Extract table cell text from an HTML page. Spark's XML functions reject ordinary HTML."""

from __future__ import annotations

import re
from html import unescape

TABLES_SCHEMA = "array<struct<table_idx: int, rows: array<struct<is_header: boolean, cells: array<string>>>>>"

SECTION_TAGS = ("thead", "tbody", "tfoot", "/thead", "/tbody", "/tfoot")
# Maximum cells that colspan/rowspan may add per page. A tiny input could otherwise exhaust memory.
MAX_ADDED_CELLS = 5_000_000

# Matches all non-text markup. Unclosed markup extends to the end of the page, as in a browser.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?[a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+) >?
           | [!?/][^>]*+>?
         )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_SPAN_PATTERN = re.compile(
    r"""(?<![\w-])(col|row)span\s*=[\s"']*0*([1-9][0-9]{0,17})"""
)


def read_tables(
    html: str,
) -> list[tuple[int, list[tuple[bool, list[str | None]]]]] | None:
    """Return the non-empty tables in document order, repeating cells across their spans.

    A nested table is returned separately, and its text is excluded from the enclosing cell. Spans
    are never truncated; if expanding them exceeds the page's cell limit, return None.
    """
    budget = _CellBudget(len(html) + MAX_ADDED_CELLS)
    try:
        parsed_tables = enumerate(
            table.finish() for table in _parse_tables(html, budget)
        )
        return [(table_idx, rows) for table_idx, rows in parsed_tables if rows]
    except OverflowError:
        return None


def _parse_tables(html: str, budget: _CellBudget) -> list[_TableBuilder]:
    tables, open_tables = [], []
    tokens = _MARKUP_PATTERN.split(html)
    for tag, attributes, text in zip(tokens[2::4], tokens[3::4], tokens[4::4]):
        tag = tag and tag.lower()
        if tag == "table":
            tables.append(_TableBuilder(budget))
            open_tables.append(tables[-1])
        elif tag == "/table":
            del open_tables[-1:]
        if open_tables:
            open_tables[-1].take(tag, attributes, text)
    return tables


class _CellBudget:
    """Tracks the remaining number of cells allowed for a page."""

    def __init__(self, n_cells: int):
        self.n_cells = n_cells

    def require(self, n_cells: int) -> None:
        if n_cells > self.n_cells:
            raise OverflowError

    def take(self, n_cells: int) -> None:
        self.require(n_cells)
        self.n_cells -= n_cells


class _TableBuilder:
    def __init__(self, budget: _CellBudget):
        self.room = budget
        self.rows = []
        self.in_head = self.has_head = False
        self.only_th_so_far = True
        # Text fragments of the current row (by column) and current cell, and the active rowspans.
        self.row = self.cell = None
        self.reaching = {}
        self.column = 0

    def take(self, tag: str | None, attributes: str | None, text: str) -> None:
        """Consume one tag and the text after it. Closing tags for cells and rows are optional."""
        if tag in ("td", "th"):
            self.start_cell(tag, attributes)
        elif tag in ("/td", "/th"):
            self.cell = None
        elif tag == "tr":
            self.start_row()
        elif tag == "/tr":
            self.end_row()
        elif tag in SECTION_TAGS:
            self.end_row()
            self.reaching = {}
            self.in_head = tag == "thead"
            self.has_head |= self.in_head
        if self.cell is not None:
            self.cell.append(unescape(f" {text}" if tag == "br" else text))

    def start_row(self) -> None:
        self.end_row()
        self.row = {
            col_idx: cell
            for col_idx, (cell, end) in self.reaching.items()
            if end > len(self.rows)
        }
        self.column = 0

    def start_cell(self, tag: str, attributes: str) -> None:
        if self.row is None:
            self.start_row()
        spans = dict(_SPAN_PATTERN.findall(attributes.lower())) if attributes else {}
        colspan = int(spans.get("col", 1))
        rowspan = int(spans.get("row", 1))
        self.cell = []
        self.only_th_so_far &= tag == "th"
        while self.column in self.row:
            self.column += 1
        self.room.require(self.column + colspan)
        for col_idx in range(self.column, self.column + colspan):
            self.row[col_idx] = self.cell
            if rowspan > 1:
                self.reaching[col_idx] = (self.cell, len(self.rows) + rowspan)

    def end_row(self) -> None:
        if self.row is not None:
            fragments = (
                self.row.get(col_idx, ())
                for col_idx in range(max(self.row, default=-1) + 1)
            )
            cells = [" ".join("".join(cell).split()) or None for cell in fragments]
            self.room.take(len(cells))
            self.rows.append((self.in_head, self.only_th_so_far, cells))
        self.row = self.cell = None

    def finish(self) -> list[tuple[bool, list[str | None]]]:
        self.end_row()
        return [
            (in_head if self.has_head else is_leading_th, cells)
            for in_head, is_leading_th, cells in self.rows
        ]
