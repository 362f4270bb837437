"""Readers for an archive of CSV files and Excel workbooks, each containing one fund's snapshot.

A ``files`` DataFrame has a ``file_path`` of the form ``FUND/name`` or ``FUND/folders/name``, a
``fund`` and the file's ``content``. Unreadable files produce an error row instead of raising.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    isnull,
    length,
    lit,
    make_valid_utf8,
    size,
    transform,
    try_validate_utf8,
    when,
    zeroifnull,
)

from fundtrail.functions import delimited, paths
from fundtrail.functions.arrays import bind, pad_with_nulls
from fundtrail.functions.dates import parse_file_name_date
from fundtrail.functions.headers import has_ticker_column, single_row_headers
from fundtrail.operators.loads import LoadSpec
from fundtrail.operators.ranking import with_row_number
from fundtrail.sources import workbook_cells
from fundtrail.sources.documents import (
    apply_decoder,
    split_csv_documents,
    repartition_if_skewed,
)

# File extensions loaded by a backfill.
CSV_EXTENSIONS = ("csv",)
WORKBOOK_EXTENSIONS = ("xlsx", "xlsm", "xls")

PATH_LOAD_SPEC = LoadSpec(key=("file_path",), precedence="split(file_path, '/')")
ARRIVAL_LOAD_SPEC = LoadSpec(
    key=("file_path",),
    precedence="struct(arrived_at, split(file_path, '/') AS path)",
    details=("arrived_at",),
)


def is_loadable() -> Column:
    """Return whether ``file_path`` has a CSV or workbook extension."""
    return _has_extension(*CSV_EXTENSIONS, *WORKBOOK_EXTENSIONS)


def filter_loadable_files(files: DataFrame, recursive: bool = True) -> DataFrame:
    """Keep CSV files and workbooks, skipping a fund's subdirectories unless ``recursive``."""
    loadable = files.filter(is_loadable())
    return loadable if recursive else loadable.filter(paths.is_top_level("file_path"))


def scan_files(files: DataFrame) -> DataFrame:
    """List the loadable files, numbered per fund in backfill load order."""
    listing = filter_loadable_files(files).select(
        "file_path",
        "fund",
        paths.file_extension("file_path").alias("ext"),
        length("content").cast("bigint").alias("n_bytes"),
        paths.is_top_level("file_path").alias("top_level"),
    )
    return with_row_number(
        listing, ["fund"], [paths.path_sort_key("file_path")], "load_order"
    )


def filename_dates(files: DataFrame) -> DataFrame:
    """Extract the as-of date, if any, from each file name. Directory names are ignored."""
    return files.select("file_path", _filename_date().alias("filename_date"))


def detect_header_rows(files: DataFrame) -> DataFrame:
    """Find the zero-based index of each CSV file's header line, after any titles and notices."""
    text = make_valid_utf8(col("content").cast("string"))
    return (
        files.filter(_has_extension(*CSV_EXTENSIONS))
        .select("file_path", delimited.header_line(text).cast("bigint").alias("line"))
        .selectExpr(
            "file_path", "zeroifnull(line) AS header_idx", "line IS NOT NULL AS found"
        )
    )


def scan_csv(files: DataFrame) -> DataFrame:
    """Return one row per CSV record, header first, or one error row for an unreadable file."""
    return (
        _split_files(files.filter(_has_extension(*CSV_EXTENSIONS)))
        .withColumn("table", delimited.parse_csv(col("text")))
        .withColumn("width", expr("size(get(table, 0))"))
        .selectExpr("*", "posexplode_outer(table) AS (at, cells)")
        .filter("at > 0 OR first_line_no = 0")
        .withColumn("row_idx", expr("first_line_no + at"))
        .select("file_path", *_record_columns())
    )


def scan_workbooks(files: DataFrame) -> DataFrame:
    """Return the non-empty rows of each sheet with data, or one error row per unreadable file."""
    return (
        repartition_if_skewed(files.filter(_has_extension(*WORKBOOK_EXTENSIONS)))
        .select("file_path", _decode_sheets(col("content")).alias("sheets"))
        .withColumn("is_damaged", isnull("sheets"))
        .selectExpr("file_path", "is_damaged", "inline_outer(sheets)")
        .filter("is_damaged OR rows IS NOT NULL")
        .withColumn("width", array_max(transform("rows", lambda cells: size(cells))))
        .selectExpr("*", "posexplode_outer(rows) AS (row_idx, cells)")
        .select(
            "file_path",
            zeroifnull("sheet_idx").alias("sheet_idx"),
            "sheet_name",
            *_record_columns(),
        )
    )


def read_file_documents(
    files: DataFrame, date_override: date | None = None
) -> DataFrame:
    """Parse all files into documents in a single pass, treating non-CSV files as workbooks.

    As-of date precedence: ``date_override``, the date in the file name, then the date in the table.
    """
    sheet_rows = bind(_decode_sheets(col("workbook")), _select_positions_sheet)
    error = (
        when(isnull("fund"), "no_fund")
        .when(isnull("table"), "unreadable")
        .when(size("table") < 2, "no_rows")
    )
    return (
        _split_files(files)
        .withColumn("table", coalesce(sheet_rows, delimited.parse_csv(col("text"))))
        .withColumns(
            {
                "headers": single_row_headers(expr("get(table, 0)")),
                "rows": expr("slice(table, 2, size(table))"),
                "given_date": coalesce(lit(date_override), _filename_date()),
                "default_date": lit(None).cast("date"),
                "error": error,
            }
        )
    )


def _split_files(files: DataFrame) -> DataFrame:
    """Return one row per ``workbook`` and per chunk of CSV ``text``, with the preamble removed."""
    is_csv = _has_extension(*CSV_EXTENSIONS)
    content = col("content")
    decoded = try_validate_utf8(when(is_csv, content).cast("string"))
    text = delimited.strip_preamble(delimited.strip_bom(decoded))
    documents = files.withColumns({"workbook": when(~is_csv, content), "text": text})
    return split_csv_documents(documents.drop("content"), "file_path")


def _has_extension(*extensions: str) -> Column:
    return paths.file_extension("file_path").isin(*extensions)


def _filename_date() -> Column:
    return parse_file_name_date(paths.stem("file_path"))


def _decode_sheets(content: Column) -> Column:
    return apply_decoder(
        workbook_cells.read_sheets, workbook_cells.SHEETS_SCHEMA, content
    )


def _select_positions_sheet(sheets: Column) -> Column:
    """Return the rows of the first sheet with a ticker column, falling back to the first sheet.

    Returns no rows if there are no sheets.
    """
    tables = sheets["rows"]
    ticker_tables = F.filter(
        tables, lambda rows: has_ticker_column(single_row_headers(rows[0]))
    )
    return flatten(F.slice(concat(ticker_tables, tables), 1, 1))


def _record_columns() -> list[Column]:
    return [
        expr("bigint(zeroifnull(row_idx)) AS row_idx"),
        pad_with_nulls(col("cells"), col("width")).alias("cells"),
        expr("if(cells IS NULL, 'unreadable', NULL) AS error"),
    ]
