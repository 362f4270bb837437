"""Join an operator's per-document verdicts back to the full document table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fundtrail.llm import corpus
from fundtrail.operators.joins import skew_aware_join

# Measured as Parquet size, which is about a tenth of the size of the same rows in a hash table.
MAX_BROADCAST_BYTES_KEY = "spark.fundtrail.broadcastVerdictBytes"
DEFAULT_MAX_BROADCAST_BYTES = 8 * 2**20


def join_verdicts(docs: DataFrame, verdicts: DataFrame, how: str = "left") -> DataFrame:
    """Apply ``corpus.stash_columns`` to the documents and join them to ``verdicts`` on ``doc``.

    The verdicts are staged eagerly. If they are small enough they are broadcast, which avoids
    shuffling the texts. Otherwise the texts are shuffled once, on a join key that is never skewed.
    """
    verdicts = corpus.MetadataStaging(docs).stage(verdicts)
    max_broadcast_bytes = docs.sparkSession.conf.get(
        MAX_BROADCAST_BYTES_KEY, str(DEFAULT_MAX_BROADCAST_BYTES)
    )
    if corpus.estimate_size_bytes(verdicts) <= int(max_broadcast_bytes):
        return corpus.stash_columns(docs).join(broadcast(verdicts), "doc", how)
    return skew_aware_join(corpus.stash_columns(docs), verdicts, ["doc"], how)


def without(docs: DataFrame, report: DataFrame) -> DataFrame:
    """Drop the documents listed in ``report`` and return the rest unchanged."""
    remaining_docs = join_verdicts(
        docs, corpus.key_by_doc(report).select("doc"), "left_anti"
    )
    return corpus.restore_columns(remaining_docs, docs.columns, {})
