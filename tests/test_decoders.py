"""Tests for the workbook and HTML table parsers. The corrupt files and markup are synthetic."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundtrail.sources.html_cells import read_tables
from fundtrail.sources.workbook_cells import read_sheets
from tests.workbooks import build_workbook, build_zip

HEADER_ROW_XML = '<row><c t="str"><v>h</v></c></row>'


def decode_second_row(cells: str, **parts: str) -> list:
    return read_sheets(
        build_workbook({"S": f"{HEADER_ROW_XML}<row>{cells}</row>"}, **parts)
    )[0][2][1]


def test_read_sheets_preserves_tab_order_and_skips_empty_sheets():
    sheets = {
        "Template": [["Ticker"]],
        "P & L": [["a"], [], [None, None, 5]],
        "Last": [["b"], [" c "]],
    }
    assert read_sheets(build_workbook(sheets)) == [
        (1, "P & L", [["a"], [None, None, "5"]]),
        (2, "Last", [["b"], [" c "]]),
    ]


def test_all_cell_types_are_read_as_strings():
    shared_strings = "<si><r><t>Al</t></r><r><t>pha</t></r><rPh><t>sound</t></rPh></si>"
    cells = (
        '<c t="s"><v>0</v></c><c><f>1/20</f><v>0.05</v></c><c><f>1+1</f></c><c t="b"><v>1</v></c>'
        '<c t="e"><v>#N/A</v></c><c t="d"><v>2024-01-08T10:00:00</v></c><c r="AA2"><v>7</v></c>'
    )
    expected = ["Alpha", "0.05", None, "TRUE", "#N/A", "2024-01-08", *[None] * 20, "7"]
    assert decode_second_row(cells, strings=shared_strings) == expected


@pytest.mark.parametrize(
    ("code", "text"),
    [
        (r"dd\-mmm\-yy", "2024-01-08"),
        ("mmm", "2024-01-08"),
        ("h:mm", "45299.5"),
        ("0.0 &quot;days&quot;", "45299.5"),
        ("[Red]0.00", "45299.5"),
    ],
)
def test_only_date_formats_convert_numbers_to_dates(code, text):
    styles = (
        f'<numFmts><numFmt numFmtId="164" formatCode="{code}"/></numFmts>'
        '<cellXfs><xf numFmtId="164"/></cellXfs>'
    )
    assert decode_second_row("<c><v>45299.5</v></c>", styles=styles) == [text]


def test_read_sheets_supports_1904_date_system():
    cells = '<c s="1"><v>43837</v></c><c s="1"><v>1e30</v></c>'
    assert decode_second_row(cells, settings='<workbookPr date1904="1"/>') == [
        "2024-01-08",
        "1e30",
    ]


@pytest.mark.parametrize(
    "content",
    [
        b"",
        build_zip({"notes.txt": "no workbook"}),
        build_workbook({"S": "<row><c>"}),
        build_workbook({"S": '<row><c t="s"><v>3</v></c></row>'}),
        build_workbook({"S": [["a"], ["b"]]})[:-30],
    ],
    ids=["empty", "other zip", "broken XML", "unknown string", "cut short"],
)
def test_read_sheets_returns_none_for_corrupt_workbooks(content):
    assert read_sheets(content) is None


def test_read_sheets_does_not_raise_on_single_byte_corruption():
    original = build_workbook({"S": [["a"], [1]]})
    for offset in range(len(original)):
        for mask in (0x01, 0x04, 0x06, 0xFF):
            corrupted = (
                original[:offset]
                + bytes([original[offset] ^ mask])
                + original[offset + 1 :]
            )
            assert read_sheets(corrupted) in (None, read_sheets(original))


def test_large_spans_are_not_truncated_and_oversized_pages_return_none():
    ((_, [(_, cells)]),) = read_tables("<table><tr><td colspan=1200>a<td>b")
    assert cells == ["a"] * 1200 + ["b"]
    ((_, rows),) = read_tables("<table><tr><td rowspan=70000>a" + "<tr><td>b" * 70000)
    assert [cells for _, cells in rows[-2:]] == [["a", "b"], ["b"]]
    assert read_tables("<table><td colspan=10000000000>") is None
    assert read_tables("<table><td colspan=100000 rowspan=99>" + "<tr>" * 99) is None


def test_rowspan_and_colspan_repeat_cell_values():
    page = """<table><thead><tr><th rowspan=2>Ticker<th COLSPAN="2">Market<tr><th>Value<th>Weight
              <tbody><tr><td>A<td>1<td rowspan='9'>5<tr><td>B<tfoot><tr><th>Total</table>"""
    assert read_tables(page)[0][1] == [
        (True, ["Ticker", "Market", "Market"]),
        (True, ["Ticker", "Value", "Weight"]),
        (False, ["A", "1", "5"]),
        (False, ["B", None, "5"]),
        (False, ["Total"]),
    ]


def test_only_leading_th_rows_are_headers_without_thead():
    rows = read_tables("<TABLE><TR><TH>a<TR><TH>b<TD>c<TR><TH>d")[0][1]
    assert [is_header for is_header, _ in rows] == [True, False, False]


def test_cell_text_matches_rendered_text():
    cell = '<a title="a>b<td>">A</a>&nbsp;&amp;lt;<br>B <!-- c --><style>d{}</style>\n 1 < 2'
    assert read_tables(f"<table><td>{cell}</td>stray<td> </table>") == [
        (0, [(False, ["A &lt; B 1 < 2", None])])
    ]


def test_comments_and_scripts_are_ignored_and_empty_tables_consume_an_index():
    skipped_markup = (
        "<!-- <table><td>x --><script>'<table><td>y'</script><![if !IE]><table></table>"
    )
    assert read_tables(
        f"{skipped_markup}<table><td>a<table><td>b</table>c</table>"
    ) == [
        (1, [(False, ["ac"])]),
        (2, [(False, ["b"])]),
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "/",
                "<table>",
                "table",
                "tr",
                "td",
                " colspan=",
                "2",
                '"',
                "!--",
            ]
        )
    )
)
def test_read_tables_does_not_raise_on_malformed_markup(tokens):
    assert isinstance(read_tables("".join(tokens)), list)
