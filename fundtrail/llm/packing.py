"""Pack documents into training sequences by concatenating tokens and splitting at a fixed length.

Global offsets come from a two-pass prefix sum. The first pass tokenises and writes each document
with its partition-local offset. The per-partition token counts then give each partition's base
offset, which the second pass adds before splitting. Computing offsets shuffles no tokens.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
)

from fundtrail.llm import corpus
from fundtrail.llm.batches import TextBatchFn, map_texts, small_batches
from fundtrail.llm.vocabularies import BYTE_BPE_FILE, ByteBpe, distribute_tokenizer
from fundtrail.storage.workspace import materialize

SEQUENCE_TOKENS = 1024
# Token ids are stored as little-endian uint32, the format that data loaders memory-map.
TOKEN_ID_DTYPE = np.dtype("<u4")


def pack(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Split documents at sequence boundaries and return one row per segment.

    A segment is ``length`` tokens from position ``start`` of document ``doc_id``, which has
    ``doc_tokens`` tokens in total. It is placed in ``sequence_id`` at ``offset``, and ``ids`` holds
    its token ids as binary. Every row of ``docs`` is packed, including duplicates, and terminated
    with ``eos_id``; empty or null text has only that token. Documents keep the order in which
    Spark reads them. All sequences but the last are full, and a long text spans several. Null ids
    are preserved and extra columns are ignored. Empty input produces empty output.
    """
    if sequence_tokens < 1:
        raise ValueError("A sequence must hold a token at least.")
    # Materialize to keep offsets stable: a recomputed task could see its rows in a different order.
    with small_batches(docs.sparkSession):
        tokens = materialize(_tokenize(docs, tokenizer_path, eos_id))
    # Small enough to broadcast: one row per first-pass task.
    base_offsets = broadcast(_partition_offsets(tokens))
    seq_len = sequence_tokens
    id_bytes = TOKEN_ID_DTYPE.itemsize
    return (
        tokens.join(base_offsets, "partition")
        .selectExpr("doc_id", "ids", "doc_tokens", "base + local_offset AS first")
        .withColumn(
            "sequence_id",
            expr(
                f"explode(sequence(first div {seq_len}, (first + doc_tokens - 1) div {seq_len}))"
            ),
        )
        .withColumn("start", expr(f"greatest(sequence_id * {seq_len} - first, 0)"))
        .withColumn(
            "end", expr(f"least((sequence_id + 1) * {seq_len} - first, doc_tokens)")
        )
        .selectExpr(
            "doc_id",
            "start",
            "end - start AS length",
            "doc_tokens",
            "sequence_id",
            f"(first + start) % {seq_len} AS offset",
            f"substring(ids, int(start * {id_bytes} + 1), int((end - start) * {id_bytes})) AS ids",
        )
    )


def build_sequences(
    segments: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return ``ids``, ``n_tokens`` (before padding) and ``boundaries`` for each ``sequence_id``.

    A short sequence is padded to full length, unless its own length is a power of two.
    """
    pad_bytes = np.array(pad_id, TOKEN_ID_DTYPE).tobytes()
    padded_length = expr(f"if(bit_count(n_tokens) = 1, n_tokens, {sequence_tokens})")
    return (
        segments.groupBy("sequence_id")
        .agg(
            expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
            F.sum("length").alias("n_tokens"),
            sort_array(
                collect_list(struct("offset", "doc_id", "start", "length"))
            ).alias("boundaries"),
        )
        .withColumn(
            "ids",
            rpad("ids", (padded_length * len(pad_bytes)).cast("int"), lit(pad_bytes)),
        )
    )


def _tokenize(docs: DataFrame, tokenizer_path: str | None, eos_id: int) -> DataFrame:
    load_tokenizer = distribute_tokenizer(
        docs.sparkSession, ByteBpe, tokenizer_path, BYTE_BPE_FILE
    )

    def init_partition() -> TextBatchFn:
        tokenizer, partition_id, n_tokens = (
            load_tokenizer(),
            TaskContext.get().partitionId(),
            0,
        )

        def tokenize_batch(texts: list[bytes]) -> dict:
            nonlocal n_tokens
            ids, offsets = tokenizer.encode(texts)
            ids = np.insert(ids.astype(TOKEN_ID_DTYPE), offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            local_offsets, n_tokens = n_tokens + offsets[:-1], n_tokens + len(ids)
            return {
                "ids": [ids[start:end].tobytes() for start, end in pairwise(offsets)],
                "doc_tokens": np.diff(offsets),
                "partition": [partition_id] * len(texts),
                "local_offset": local_offsets,
            }

        return tokenize_batch

    texts = corpus.select_keyed_texts(docs).select("doc.doc_id", "text")
    return map_texts(
        texts,
        init_partition,
        "ids binary, doc_tokens long, partition int, local_offset long",
    )


def _partition_offsets(tokens: DataFrame) -> DataFrame:
    totals = tokens.groupBy("partition").agg(F.sum("doc_tokens").alias("n")).toArrow()
    totals = totals.sort_by("partition")
    counts = totals["n"].to_numpy()
    base_offsets = pa.table(
        {"partition": totals["partition"], "base": np.cumsum(counts) - counts}
    )
    return tokens.sparkSession.createDataFrame(base_offsets)
