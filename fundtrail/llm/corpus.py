"""Input contract and shared helpers for operators on a documents table.

The table has an integer ``doc_id`` and a string ``text``. For every operator:

- Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD.
- Text is never truncated, so each document must fit in the memory of one task.
- A document's key is its id plus a hash of its text. A null id is therefore valid and sorts
  first; different texts with the same id are different documents; and identical rows are the
  same document, never duplicates of each other. The hash also breaks ties between equal ids.
- Extra columns may have any name. Operators that return documents pass them through,
  overwriting any that share a name with an output column. Other operators ignore them.
- Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct

from fundtrail.storage.workspace import Workspace

# A table below this size may well be a single Parquet row group, which only one task can read.
SMALL_TABLE_BYTES = 24 * 2**20
TEXT_BYTES_PER_STAGED_FILE = 256 * 2**20
AQE_COALESCE_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def document_text() -> Column:
    """Return the ``text`` column as non-null, valid UTF-8."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def document_key() -> Column:
    """Return the ``doc`` key. It sorts by id and, being a struct, is a null-safe join key."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        F.hash(document_text()).alias("text_hash"),
    ).alias("doc")


def optional_column(docs: DataFrame, name: str | None) -> Column:
    """Return the named column cast to string, or null if it does not exist."""
    return (_quoted_col(name) if name in docs.columns else lit(None)).cast("string")


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc``, ``text`` and ``extra_cols``, repartitioning small inputs to use all cores."""
    return repartition_if_small(docs).select(
        document_key(), document_text().alias("text"), *extra_cols
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the total file size for a table on disk."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table with few files across all cores. Others have enough splits."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if estimate_size_bytes(df) > SMALL_TABLE_BYTES or len(df.inputFiles()) >= num_cores:
        return df
    return df.repartition(num_cores)


class MetadataStaging(Workspace):
    """A staging directory for metadata tables that are much smaller than the source ``docs``.

    Rows are shuffled into a few partitions before writing, to avoid one tiny file per task.
    """

    def __init__(self, docs: DataFrame):
        super().__init__(docs.sparkSession)
        self.n_files = estimate_size_bytes(docs) // TEXT_BYTES_PER_STAGED_FILE + 1

    def stage(self, df: DataFrame) -> DataFrame:
        conf = self.spark.conf
        if all(conf.get(key) == "true" for key in AQE_COALESCE_KEYS):
            df = df.hint("rebalance")
        elif self.n_files < int(conf.get("spark.sql.shuffle.partitions")):
            df = df.repartition(self.n_files)
        return super().stage(df)


def to_report(df: DataFrame) -> DataFrame:
    """Flatten the ``doc`` key into the report schema: ``doc_id``, other columns, ``text_hash``."""
    return df.select("doc.doc_id", *df.drop("doc").columns, "doc.text_hash")


def key_by_doc(report: DataFrame) -> DataFrame:
    """Rebuild a report's ``doc`` key for joining with another report or with its documents."""
    return report.withColumn("doc", struct("doc_id", "text_hash")).drop(
        "doc_id", "text_hash"
    )


def stash_columns(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc``, ``text``, ``extra_cols`` and the input columns under positional aliases."""
    stashed_cols = (
        _quoted_col(name).alias(f"own_{i}") for i, name in enumerate(docs.columns)
    )
    return docs.select(
        document_key(), document_text().alias("text"), *extra_cols, *stashed_cols
    )


def restore_columns(
    df: DataFrame, names: Sequence[str], results: Mapping[str, Column]
) -> DataFrame:
    """Restore stashed columns to their ``names``, overwriting or appending ``results`` by name."""
    new_cols = dict(results)
    restored_cols = [
        new_cols.pop(name.lower(), col(f"own_{i}")) for i, name in enumerate(names)
    ]
    # Rename last, or a result expression could resolve to a restored column with the same name.
    return df.select(*restored_cols, *new_cols.values()).toDF(*names, *new_cols)


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
