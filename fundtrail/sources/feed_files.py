"""Read a downloaded multi-fund feed file of any size into the ``feed_lines`` schema."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    get,
    lit,
    min_by,
    unix_micros,
    upper,
    when,
)

from fundtrail.functions import delimited
from fundtrail.functions.dates import parse_date
from fundtrail.functions.headers import date_column_indices, single_row_headers
from fundtrail.functions.text import null_if_missing
from fundtrail.operators.conform import resolve_aliases
from fundtrail.operators.joins import skew_aware_join
from fundtrail.sources.captures import account_column
from fundtrail.storage.folders import Folder

# Maps each resolved source column to its target column in ``feed_lines``.
CELL_COLUMNS = {
    "account_col": "account",
    "ticker_col": "stock_ticker",
    "name_col": "security_name",
    "shares_col": "shares",
    "market_value_col": "market_value",
    "weight_col": "weightings",
}


def read_feed_file(
    spark: SparkSession,
    path: str,
    delivery_id: int | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file as a single delivery.

    The file's modification time provides ``received_at`` and the default ``delivery_id``.

    Spark's CSV source splits the file across tasks, unless quoted cells may contain line breaks
    (``multiline``). Line numbers increase with file position but are not consecutive. A record
    with more cells than the header has misaligned columns and fails the entire delivery.
    """
    location = Folder(spark, path)
    if not (location.exists() and location.is_file()):
        raise FileNotFoundError(f"There is no file at {path}.")
    if location.path.rpartition("/")[2].startswith(("_", ".")):
        raise ValueError(
            f"Spark reads no file whose name starts with _ or a dot. Rename {path}."
        )
    # Escape glob characters, or Spark would read feed1.csv when given feed[1].csv.
    path = re.sub(r"[][{}*?\\]", r"\\\g<0>", location.path)
    options = {"escape": '"', "multiLine": multiline}
    header = spark.read.options(**options).csv(path).first()
    col_indices = _locate_columns(spark, list(header or ()))
    schema = ", ".join(f"cell_{idx} string" for idx in range(len(header)))

    def get_cell(idx: int | None) -> Column:
        return lit(None).cast("string") if idx is None else col(f"cell_{idx}")

    modified_at = col("_metadata.file_modification_time")
    delivery_id_col = (
        unix_micros(modified_at)
        if delivery_id is None
        else lit(delivery_id).cast("bigint")
    )
    # The high bits encode the split's file offset; the low 33 bits count rows within the task.
    line_no = """shiftleft(_metadata.file_block_start DIV 4096, 33)
                 + monotonically_increasing_id() % shiftleft(1L, 33)"""
    reader = spark.read.options(
        **options, header=True, columnNameOfCorruptRecord="misfit"
    )
    _validate_record_width(reader.csv(path, f"{schema}, misfit string"), len(header))
    lines = reader.csv(path, schema).select(
        delivery_id_col.alias("delivery_id"),
        expr(line_no).alias("line_no"),
        modified_at.cast("timestamp_ntz").alias("received_at"),
        array(*map(get_cell, col_indices.date_cols or [None])).alias("date_cells"),
        *(
            get_cell(col_indices[index_field]).alias(name)
            for index_field, name in CELL_COLUMNS.items()
        ),
    )
    return _with_date_text(lines, len(col_indices.date_cols)).select(
        "delivery_id", "line_no", "received_at", "date_text", *CELL_COLUMNS.values()
    )


def _validate_record_width(records: DataFrame, header_width: int) -> None:
    """Raise ``ValueError`` if any record has more cells than the header.

    Spark puts the raw text of both short and long records in the corrupt record column, but short
    records are allowed.
    """
    wide_record = records.filter(
        delimited.count_header_cells(col("misfit")) > header_width
    ).first()
    if wide_record:
        raise ValueError(
            f"The feed has a record wider than its header: {wide_record.misfit[:200]}"
        )


def _with_date_text(lines: DataFrame, num_date_cols: int) -> DataFrame:
    """Add ``date_text`` from the feed's date columns.

    If there are several, each fund uses the first column whose first non-missing value is a date.
    """
    if num_date_cols <= 1:
        return lines.withColumn("date_text", col("date_cells")[0])
    lines = lines.withColumn("fund", upper("account"))
    cells = (null_if_missing(col("date_cells")[n]) for n in range(num_date_cols))
    first_values = (
        min_by(cell, when(cell.isNotNull(), col("line_no"))) for cell in cells
    )
    valid_dates = F.filter("firsts", lambda cell: parse_date(cell).isNotNull())
    fund_dates = lines.groupBy("fund").agg(array(*first_values).alias("firsts"))
    fund_dates = fund_dates.select("fund", get(valid_dates, 0).alias("date_text"))
    return skew_aware_join(lines, fund_dates, ["fund"], "left")


def _locate_columns(spark: SparkSession, header: list[str | None]) -> Row:
    header_df = spark.range(1).select(lit(header).cast("array<string>").alias("cells"))
    col_indices = (
        resolve_aliases(
            header_df.withColumn("headers", single_row_headers(col("cells")))
        )
        .withColumn("account_col", account_column(col("cells")))
        .withColumn("date_cols", array_compact(date_column_indices(col("keys"))))
        .first()
    )
    missing = ["account"] * (col_indices.account_col is None) + col_indices.missing
    if missing:
        raise ValueError(f"The feed has no column for {', '.join(missing)}.")
    return col_indices
