"""Extract cell text from an XLSX workbook (ECMA-376), which Spark has no built-in reader for."""

from __future__ import annotations

import io
import posixpath
import re
import struct
import zlib
from collections.abc import Iterator
from datetime import date, timedelta
from lzma import LZMAError
from string import ascii_uppercase
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

SHEETS_SCHEMA = (
    "array<struct<sheet_idx: int, sheet_name: string, rows: array<array<string>>>>"
)

# IDs of the built-in number formats that display a date.
DATE_FORMAT_IDS = frozenset([*range(14, 18), 22, *range(27, 32), 36, *range(50, 59)])
# Matches the non-placeholder parts of a format code: quoted text, [colours] and escapes.
FORMAT_LITERAL_PATTERN = r'"[^"]*"|\[[^\]]*\]|[\\_*].'

# Exceptions a corrupt file can raise in the zip and XML readers, or in lookups on their results.
CORRUPT_FILE_ERRORS = (
    BadZipFile,
    LZMAError,
    zlib.error,
    struct.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def read_sheets(content: bytes) -> list[tuple[int, str, list[list[str | None]]]] | None:
    """Return the sheets with a header and a data row in tab order, or None for a corrupt file."""
    try:
        with ZipFile(io.BytesIO(content)) as package:
            return [sheet for sheet in _Workbook(package).sheets() if len(sheet[2]) > 1]
    except CORRUPT_FILE_ERRORS:
        return None


class _Workbook:
    def __init__(self, package: ZipFile):
        self.package = package
        workbook_part = dict(self._links("").values())["officeDocument"]
        self.root = self._xml(workbook_part)
        # The XML namespace, in braces, shared by all elements in the workbook's parts.
        self.ns = self.root.tag.removesuffix("workbook")
        if self.root.find(f"{self.ns}sheets") is None:
            raise ValueError("The package is no workbook.")
        self.links = self._links(workbook_part)
        parts = dict(self.links.values())
        shared_strings = (
            self._xml(parts["sharedStrings"]) if "sharedStrings" in parts else ()
        )
        self.strings = [self._rich_text(item) for item in shared_strings]
        self.date_styles = (
            _find_date_styles(self._xml(parts["styles"]))
            if "styles" in parts
            else set()
        )
        properties = self.root.find("{*}workbookPr")
        self.from_1904 = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )

    def sheets(self) -> Iterator[tuple[int, str, list[list[str | None]]]]:
        for sheet_idx, sheet in enumerate(self.root.iterfind("{*}sheets/{*}sheet")):
            rel_id = {name.rpartition("}")[2]: value for name, value in sheet.items()}[
                "id"
            ]
            yield sheet_idx, sheet.get("name"), list(self._rows(self.links[rel_id][1]))

    def _rows(self, part: str) -> Iterator[list[str | None]]:
        """Stream the sheet's XML and yield its non-empty rows, without trailing empty cells."""
        row_tag = f"{self.ns}row"
        with self.package.open(part) as sheet:
            for _, row in ElementTree.iterparse(sheet):
                if row.tag != row_tag:
                    continue
                values, column = {}, -1
                for cell in row.findall(f"{self.ns}c"):
                    letters = cell.get("r", "").rstrip("0123456789")
                    column = _column_index(letters) if letters else column + 1
                    if text := self._text(cell):
                        values[column] = text
                row.clear()
                if values:
                    yield [values.get(col_idx) for col_idx in range(max(values) + 1)]

    def _text(self, cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(f"{self.ns}v")
        if cell_type == "inlineStr":
            return "".join(map(self._rich_text, cell.findall(f"{self.ns}is")))
        if not raw_value:
            return None
        if cell_type == "s":
            return self.strings[int(raw_value)]
        if cell_type == "b":
            return "TRUE" if raw_value == "1" else "FALSE"
        if cell_type == "d":
            return raw_value.partition("T")[0]
        if cell_type == "n" and int(cell.get("s", "0")) in self.date_styles:
            return self._serial_date(raw_value)
        return raw_value

    def _rich_text(self, item: ElementTree.Element) -> str:
        runs = [item, *item.findall(f"{self.ns}r")]
        return "".join([run.findtext(f"{self.ns}t", "") for run in runs])

    def _serial_date(self, raw_value: str) -> str:
        days = float(raw_value)
        # The 1900 date system treats 1900 as a leap year: day 60 is a nonexistent 29 February.
        epoch = (
            date(1904, 1, 1)
            if self.from_1904
            else date(1899, 12, 31 if days < 60 else 30)
        )
        try:
            return (epoch + timedelta(days=int(days))).isoformat()
        except OverflowError:
            return raw_value

    def _xml(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self.package.read(part))

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """Return a part's relationships as a mapping from ID to (type, target part name)."""
        folder, name = posixpath.split(part)
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                    "/"
                ),
            )
            for rel in self._xml(posixpath.join(folder, "_rels", f"{name}.rels"))
        }


def _column_index(letters: str) -> int:
    if len(letters) > 3:
        raise ValueError(f"There is no column {letters}.")
    number = 0
    for letter in letters:
        number = 26 * number + ascii_uppercase.index(letter) + 1
    return number - 1


def _find_date_styles(styles: ElementTree.Element) -> set[int]:
    is_date_format = dict.fromkeys(DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        letters = set(
            re.sub(
                FORMAT_LITERAL_PATTERN, "", custom_format.get("formatCode", "")
            ).lower()
        )
        # "m" means minutes rather than months when it appears with hours or seconds.
        is_date = bool(letters & set("dy")) or letters & set("hms") == {"m"}
        is_date_format[int(custom_format.attrib["numFmtId"])] = is_date
    format_ids = (
        int(style.get("numFmtId", "0")) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        style_idx
        for style_idx, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }
