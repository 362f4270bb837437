"""Parsing CSV text stored in a column.

Spark's CSV source applies one schema to all its files. These expressions parse documents that
each have their own header and column count, and run entirely in the JVM. Quantifiers are
possessive, so the patterns run in linear time and constant stack space on a document of any size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    forall,
    format_string,
    get,
    greatest,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    size,
    transform,
    try_element_at,
    when,
)

from fundtrail.functions.arrays import bind

# A header line contains all of these keywords, ignoring case and any quotes between the letters.
HEADER_KEYWORDS = ("ticker", "name", "market")

_LINE_END = r"(?:\r\n?+|\n)"
_OPTIONAL_QUOTES = """["']*+"""
_HEADER_LOOKAHEAD = "".join(
    rf"(?=[^\r\n]*?{_OPTIONAL_QUOTES.join(word)})" for word in HEADER_KEYWORDS
)
_PREAMBLE = (
    rf"(?i)\A(?:(?!{_HEADER_LOOKAHEAD})[^\r\n]*+{_LINE_END})*+{_HEADER_LOOKAHEAD}"
)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,\r\n]*+'
_WELL_FORMED_RECORD = rf"{_CELL}(?:,{_CELL})*+(?![^\r\n])"
# A record with an unclosed quote consumes the rest of the text.
_RECORD = rf"(?s)(?=[^\r\n])(?:{_WELL_FORMED_RECORD}|.++)"


def strip_bom(text: Column) -> Column:
    """Remove a leading UTF-8 byte order mark (BOM)."""
    return regexp_replace(text, "\\A\ufeff", "")


def header_line(text: Column) -> Column:
    """Return the zero-based index of the first line containing all ``HEADER_KEYWORDS``, or null.

    Lines end at LF, CRLF or CR, even inside quotes, and blank lines are counted.
    """
    preamble = regexp_extract(text, _PREAMBLE, 0)
    return when(text.rlike(_PREAMBLE), regexp_count(preamble, lit(_LINE_END)))


def strip_preamble(text: Column) -> Column:
    """Remove the lines before the header. Text with no detected header is returned unchanged."""
    return regexp_replace(text, _PREAMBLE, "")


def count_header_cells(text: Column) -> Column:
    """Count the cells in the first record."""
    header = regexp_extract(text, _RECORD, 0)
    return regexp_count(concat(header, lit(",")), lit(f"{_CELL},"))


def is_parseable_csv(text: Column) -> Column:
    """Check whether ``parse_csv`` would accept the text. Fast, as no records are materialised."""

    def fits_header_width(csv_text: Column) -> Column:
        max_commas = greatest(count_header_cells(csv_text) - 1, lit(0))
        pattern = (
            rf"\A(?=[\r\n]*+[^\r\n])(?:{_CELL}(?:,{_CELL}){{0,%d}}+(?:[\r\n]++|\z))*+\z"
        )
        return rlike(csv_text, format_string(pattern, max_commas))

    return coalesce(bind(text, fits_header_width), lit(False))


def parse_header(text: Column) -> Column:
    """Return the cells of the first record. The text must be parseable CSV."""
    return bind(regexp_extract(text, _RECORD, 0), _split_cells)


def distinct_column_values(text: Column, index: Column) -> Column:
    """Return the distinct data cells at a zero-based column index of parseable CSV text."""
    record = rf"[\r\n]++(?!\z)(?=(?:{_CELL},){{%d}}+({_CELL})|){_WELL_FORMED_RECORD}"
    cells = regexp_extract_all(_strip_header(text), format_string(record, index), 1)
    return transform(array_distinct(cells), _unquote_cell)


def split_csv_into_chunks(text: Column, records_per_chunk: int) -> Column:
    """Split CSV text into chunks, each with the header and up to ``records_per_chunk`` records.

    Text that ``parse_csv`` would reject yields a single unparseable chunk, never a partial result.
    No records are materialised, which makes this far faster than parsing.
    """

    def split(csv_text: Column, header: Column) -> Column:
        # The second alternative gives header-only text a single chunk.
        block_pattern = (
            rf"(?:[\r\n]++(?!\z){_WELL_FORMED_RECORD}){{1,{records_per_chunk}}}+|\A"
        )
        blocks = regexp_extract_all(_strip_header(csv_text), lit(block_pattern), 0)
        chunks = transform(blocks, lambda records: concat(header, records))
        return when(is_parseable_csv(csv_text), chunks).otherwise(array(lit(None)))

    def split_if_long(csv_text: Column) -> Column:
        chunks = bind(
            regexp_extract(csv_text, _RECORD, 0), lambda header: split(csv_text, header)
        )
        return when(octet_length(csv_text) > 2 * records_per_chunk, chunks).otherwise(
            array(csv_text)
        )

    return bind(text, split_if_long)


def parse_csv(text: Column) -> Column:
    """Parse CSV text into records, header first, as arrays of unquoted cells (null if empty).

    Returns null if the text is null, has no records, has an unclosed quote, or has a record wider
    than its header. Empty lines are skipped and short records are not padded.
    """

    def split_records(records: Column) -> Column:
        is_well_formed = try_element_at(records, lit(-1)).rlike(
            rf"\A{_WELL_FORMED_RECORD}\z"
        )
        return when(is_well_formed, transform(records, _split_cells))

    def null_if_too_wide(rows: Column) -> Column:
        header_width = size(get(rows, 0))
        return when(forall(rows, lambda cells: size(cells) <= header_width), rows)

    return bind(
        bind(regexp_extract_all(text, lit(_RECORD), 0), split_records), null_if_too_wide
    )


def _strip_header(text: Column) -> Column:
    return regexp_replace(text, rf"\A[\r\n]*+{_WELL_FORMED_RECORD}", "")


def _split_cells(record: Column) -> Column:
    cells = when(
        record.contains('"'),
        regexp_extract_all(concat(record, lit(",")), lit(f"({_CELL}),"), 1),
    ).otherwise(F.split(record, ","))
    return transform(cells, _unquote_cell)


def _unquote_cell(cell: Column) -> Column:
    """Unquote a cell, preserving any text after the closing quote. Empty cells become null."""
    quoted, suffix = (
        regexp_extract(cell, rf'(?s)"({_QUOTED_TEXT})"(.*)', group) for group in (1, 2)
    )
    return (
        when(cell.isin("", '""'), None)
        .when(
            cell.startswith('"'), concat(replace(quoted, lit('""'), lit('"')), suffix)
        )
        .otherwise(cell)
    )
