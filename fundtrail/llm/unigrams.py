"""Exact unigram model, used as the baseline for the randomised n-gram model.

Tokenization matches ``language_model``, and tokens are identified by a 64-bit hash. The vocabulary
grows with the corpus, so it is kept as a DataFrame. Only frequent tokens are broadcast; rare
tokens, which make up a few percent of a text, are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
)

from fundtrail.llm import corpus
from fundtrail.llm.batches import (
    TextBatchFn,
    encode_text_utf8,
    hash_tokens,
    to_list_array,
    map_texts,
    slice_batches,
    small_batches,
)
from fundtrail.llm.language_model import BLOCK_BYTES, UNIGRAM_PRIOR
from fundtrail.operators.joins import skew_aware_join
from fundtrail.storage.workspace import materialize

# At most N tokens can have a frequency of 1/N or more, so tokens and counts broadcast in 64 MB.
MAX_FREQUENT_TOKENS = 2**22


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return a staged table with the ``count`` of each ``token`` in the documents."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, BLOCK_BYTES):
            tokens = hash_tokens(batch["text"].to_pylist())[0].view(np.int64)
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), ["token", "count"]
            )

    texts = encode_text_utf8(corpus.select_keyed_texts(docs).select("text"))
    partial_counts = texts.mapInArrow(count_batches, "token long, count long")
    counts = partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    with small_batches(docs.sparkSession):
        return corpus.MetadataStaging(docs).stage(counts)


def score(
    docs: DataFrame, counts: DataFrame, max_frequent_tokens: int = MAX_FREQUENT_TOKENS
) -> DataFrame:
    """Score each document with the unigram model given by ``counts``.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``. The score
    sums log10((c + 0.1) / (N + 0.1 * (V + 1))) over the tokens, where c is the token's count, N is
    the total count and V is the vocabulary size. A token is known if c is not 0.
    """
    n_train, vocab_size = counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    is_frequent = col("count") >= math.ceil(n_train / max_frequent_tokens)
    frequent_counts = counts.where(is_frequent).toArrow()
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in frequent_counts.columns]
    )

    def make_scorer() -> TextBatchFn:
        token_index = pd.Index(broadcast_counts.value[0])
        # Tokens missing from the index map to -1, which selects the appended gain of zero.
        gains = np.append(np.log10(broadcast_counts.value[1] / UNIGRAM_PRIOR + 1), 0)

        def score_batch(texts: list[bytes]) -> dict:
            tokens, offsets = hash_tokens(texts)
            indices = token_index.get_indexer(tokens.view(np.int64))
            rare_positions = np.flatnonzero(indices < 0)
            return {
                "n_tokens": np.diff(offsets),
                "n_frequent": np.add.reduceat(
                    indices >= 0, offsets[:-1], dtype=np.int64
                ),
                "gain": np.add.reduceat(gains[indices], offsets[:-1]),
                "rare": to_list_array(
                    tokens[rare_positions].view(np.int64),
                    np.searchsorted(rare_positions, offsets),
                ),
            }

        return score_batch

    result_schema = "n_tokens long, n_frequent long, gain double, rare array<long>"
    partial_scores = map_texts(
        corpus.select_keyed_texts(docs), make_scorer, result_schema
    )
    with small_batches(docs.sparkSession):
        partial_scores = materialize(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
    rare_tokens = partial_scores.select("row", explode("rare").alias("token"))
    rare_scores = (
        skew_aware_join(rare_tokens, counts.where(~is_frequent), ["token"])
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log10(col("count") / UNIGRAM_PRIOR + 1)).alias("rare_gain"),
        )
    )
    oov_log_prob = math.log10(
        UNIGRAM_PRIOR / (n_train + UNIGRAM_PRIOR * (vocab_size + 1))
    )
    total_gain = expr("gain + coalesce(rare_gain, 0)")
    return corpus.to_report(
        skew_aware_join(partial_scores, rare_scores, ["row"], "left").select(
            "doc",
            "n_tokens",
            expr("n_frequent + coalesce(n_rare, 0)").alias("n_known"),
            lit(n_train).cast("long").alias("train_tokens"),
            (col("n_tokens") * oov_log_prob + total_gain).alias("base_score"),
        )
    )
