"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last returns documents with the same columns as its input.

All stages handle edge cases consistently. Null text is treated as empty: the quality rules drop it,
and later stages would keep or pack it as empty text. A null id sorts first, and nulls in other
columns are preserved. Long texts are not truncated. Duplicate rows are treated as the same document
and are all kept or all dropped; ties between distinct documents are broken by lowest id, then text
hash. Extra columns may have any name, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from fundtrail.llm import (
    corpus,
    line_dedup,
    packing,
    quality,
    secret_examples,
    secret_scan,
    simhash,
)
from fundtrail.storage.workspace import Workspace


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or tokenise atypically for their language."""
    return quality.drop_rejected(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate sequences of lines and drop documents with no lines left."""
    deduplicated = line_dedup.remove_repeated_lines(_alias_input_columns(docs))
    return _restore_with_updated_text(deduplicated.filter("n_removed < n_lines"), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every credential in the text without dropping any documents."""
    model = secret_scan.train(secret_examples.generate_labelled_findings(spark))
    return _restore_with_updated_text(
        secret_scan.scan(_alias_input_columns(docs), model), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents, returning one row of token ids per document and sequence."""
    return packing.pack(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir``, so losing an
    executor does not recompute earlier stages. A checkpoint is deleted once the next is written.
    """
    docs = corpus.read_documents(spark, sf_dir)
    previous_workspace = None
    for _, stage in STAGES:
        workspace = Workspace(spark)
        docs = workspace.stage(stage(spark, docs, sf_dir))
        if previous_workspace:
            previous_workspace.discard()
        previous_workspace = workspace
    return docs


def _alias_input_columns(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and alias all original columns to avoid output name collisions."""
    return corpus.stash_columns(
        docs, col("doc_id"), corpus.optional_column(docs, "source").alias("source")
    )


def _restore_with_updated_text(results: DataFrame, docs: DataFrame) -> DataFrame:
    overrides = {"text": col("text")}
    if "n_chars" in docs.columns:
        overrides["n_chars"] = length("text").cast("long")
    return corpus.restore_columns(results, docs.columns, overrides)
