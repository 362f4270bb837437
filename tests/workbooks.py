"""Helpers for building minimal Excel workbooks in tests."""

from __future__ import annotations

import io
import zipfile
from datetime import date
from xml.sax.saxutils import escape

SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Style 0 is the General number format and style 1 is a date format.
STYLES_XML = '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs>'


def build_workbook(
    sheets: dict[str, list[list] | str], strings="", styles=STYLES_XML, settings=""
) -> bytes:
    """Build an XLSX file from sheets given as rows or raw XML, writing parts in reverse order."""
    sheets_xml = "".join(
        f'<sheet name="{escape(name)}" r:id="s{idx}"/>'
        for idx, name in enumerate(sheets)
    )
    relationships = {
        f"s{idx}": ("worksheet", f"sheets/{len(sheets) - idx}.xml")
        for idx in range(len(sheets))
    }
    parts = {
        f"xl/{target}": f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{_rows(rows)}</sheetData></worksheet>"
        for (_, target), rows in zip(relationships.values(), sheets.values())
    }
    relationships |= {
        "t": ("sharedStrings", "sharedStrings.xml"),
        "f": ("styles", "styles.xml"),
    }
    parts |= {
        "_rels/.rels": _links({"w": ("officeDocument", "/xl/workbook.xml")}),
        "xl/_rels/workbook.xml.rels": _links(relationships),
        "xl/workbook.xml": (
            f'<workbook {SPREADSHEET_XMLNS} xmlns:r="{DOCUMENT_RELS_NS}">{settings}<sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/sharedStrings.xml": f"<sst {SPREADSHEET_XMLNS}>{strings}</sst>",
        "xl/styles.xml": f"<styleSheet {SPREADSHEET_XMLNS}>{styles}</styleSheet>",
    }
    return build_zip(dict(reversed(parts.items())))


def build_zip(parts: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _links(relationships: dict[str, tuple[str, str]]) -> str:
    relationships_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    return (
        f'<Relationships xmlns="{PACKAGE_RELS_NS}">{relationships_xml}</Relationships>'
    )


def _rows(rows: list[list] | str) -> str:
    if isinstance(rows, str):
        return rows
    cells_by_row = (
        "".join(
            _build_cell_xml(f"{chr(65 + col_idx)}{row_num}", value)
            for col_idx, value in enumerate(row)
        )
        for row_num, row in enumerate(rows, 1)
    )
    return "".join(f"<row>{cells_xml}</row>" for cells_xml in cells_by_row)


def _build_cell_xml(cell_ref: str, value: object) -> str:
    if value is None:
        return ""
    if isinstance(value, str):
        return f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    if isinstance(value, date):
        return f'<c r="{cell_ref}" s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
    return f'<c r="{cell_ref}"><v>{value}</v></c>'
