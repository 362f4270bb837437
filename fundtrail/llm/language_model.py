"""Score documents with an n-gram model stored in a log-frequency Bloom filter.

Training counts every n-gram of every training text, with no pruning, and keeps only the filter:
about two bytes per distinct n-gram. Probabilities are smoothed with a Dirichlet prior on the next
lower order (MacKay and Peto, 1995), which requires only the raw counts:

    P(w | h) = (count(h w) + prior * P(w | h without its first word)) / (count(h) + prior)

An n-gram's count is capped by the counts of its prefix and suffix (n-1)-grams, which eliminates
most of the filter's false positives.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length, octet_length, pmod, xxhash64

from fundtrail.llm import corpus
from fundtrail.llm.batches import (
    encode_text_utf8,
    hash_tokens,
    map_texts,
    slice_batches,
    small_batches,
)
from fundtrail.llm.bloom import GOLDEN_GAMMA, FilterConfig, mix64
from fundtrail.storage.workspace import Workspace, materialize

NGRAM_ORDER = 2
PRIOR = 300.0
UNIGRAM_PRIOR = 0.1
# Quantized counts are accurate to within 20%, and the false positive rate is about 1% per probe.
QUANTIZATION_BASE = 1.5
BITS_PER_ENTRY = 12

MAX_BROADCAST_BYTES = 192 * 2**20
# Bytes of text per counting or scoring block, and per filter shard.
BLOCK_BYTES = 4 * 2**20
SHARD_TEXT_BYTES = 16 * 2**20

COUNTS_SCHEMA = pa.schema(
    {"shard": pa.int32(), "n": pa.int32(), "keys": pa.binary(), "counts": pa.binary()}
)
PROBES_SCHEMA = pa.schema(
    {"block": pa.int64(), "shard": pa.int64(), "data": pa.binary()}
)


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for converting n-gram counts to probabilities."""

    order: int
    prior: float
    n_tokens: int
    n_distinct_tokens: int

    def log_probabilities(
        self, texts: list[bytes], lookup_counts: Callable[[np.ndarray], np.ndarray]
    ) -> dict[str, np.ndarray]:
        """Return ``n_tokens`` and ``score`` per text. ``lookup_counts`` maps keys to counts."""
        tokens, offsets = hash_tokens(texts)
        lower_order_counts = None
        for keys, is_valid in _ngram_keys(tokens, offsets, self.order):
            if lower_order_counts is None:
                unigrams = pa.array(keys).dictionary_encode()
                counts = lookup_counts(unigrams.dictionary.to_numpy())[
                    unigrams.indices.to_numpy()
                ]
                counts = np.minimum(counts, self.n_tokens)
                total = self.n_tokens + UNIGRAM_PRIOR * (self.n_distinct_tokens + 1)
                probability = (counts + UNIGRAM_PRIOR) / total
            else:
                context_counts = np.roll(lower_order_counts, 1) * is_valid
                counts = np.minimum(context_counts, lower_order_counts)
                candidates = np.flatnonzero(counts)
                counts[candidates] = np.minimum(
                    counts[candidates], lookup_counts(keys[candidates])
                )
                probability = (counts + self.prior * probability) / (
                    context_counts + self.prior
                )
            lower_order_counts = counts
        scores = np.add.reduceat(np.log10(probability), offsets[:-1])
        return {"n_tokens": np.diff(offsets), "score": scores}


@dataclass(frozen=True)
class NgramModel:
    """A trained model. ``shards`` is a materialized table of ``shard`` ids and their ``bits``."""

    shards: DataFrame
    n_bytes: int
    layout: FilterConfig
    smoothing: Smoothing


def train(
    docs: DataFrame,
    order: int = NGRAM_ORDER,
    prior: float = PRIOR,
    base: float = QUANTIZATION_BASE,
    bits_per_entry: int = BITS_PER_ENTRY,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> NgramModel:
    """Count the n-grams of all rows, including duplicates, into a Bloom filter sized to fit.

    Text is split on ASCII whitespace, with A-Z lowercased and an end token appended; empty or
    null text has only the end token. Counts are pre-aggregated per block before the shuffle, so
    frequent n-grams do not cause skew.
    """
    if order < 1 or base <= 1 or prior <= 0:
        raise ValueError(
            "The order must be 1 or more, the base above 1 and the prior above 0."
        )
    texts = corpus.select_keyed_texts(docs).select("text")
    layout = FilterConfig(
        _num_partitions(texts, shard_text_bytes / order), base, bits_per_entry
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in slice_batches(batches, BLOCK_BYTES):
            ngrams = _ngram_keys(*hash_tokens(block["text"].to_pylist()), order)
            for n, (keys, is_valid) in enumerate(ngrams, start=1):
                keys, counts = np.unique(keys[is_valid], return_counts=True)
                counts = counts.astype(np.uint32)
                shard_indices = layout.by_shard(keys)
                yield _to_record_batch(
                    COUNTS_SCHEMA,
                    [
                        (shard, n, keys[idx].tobytes(), counts[idx].tobytes())
                        for shard, idx in shard_indices
                    ],
                )

    def build_shard(partial_counts: pa.Table) -> pa.Table:
        keys, inverse = np.unique(
            _concat_to_numpy(partial_counts["keys"], np.uint64), return_inverse=True
        )
        counts = np.bincount(
            inverse, _concat_to_numpy(partial_counts["counts"], np.uint32)
        )
        unigrams = partial_counts.filter(partial_counts["n"].to_numpy() == 1)
        return pa.table(
            {
                "shard": partial_counts["shard"][:1],
                "bits": [layout.build(keys, counts)],
                "n_tokens": [
                    int(_concat_to_numpy(unigrams["counts"], np.uint32).sum())
                ],
                "n_distinct": [
                    len(np.unique(_concat_to_numpy(unigrams["keys"], np.uint64)))
                ],
            }
        )

    built_shards = (
        encode_text_utf8(texts)
        .mapInArrow(count_ngrams, "shard int, n int, keys binary, counts binary")
        # Shards are equal in size, so round-robin by id balances tasks better than hashing.
        .repartitionById(
            int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "shard"
        )
        .groupBy("shard")
        .applyInArrow(
            build_shard, "shard int, bits binary, n_tokens long, n_distinct long"
        )
        .withColumn("n_bytes", length("bits"))
    )
    with small_batches(docs.sparkSession):
        shards = materialize(built_shards)
    totals = shards.select(
        F.sum("n_bytes"), F.sum("n_tokens"), F.sum("n_distinct")
    ).first()
    n_bytes, n_tokens, n_distinct = (total or 0 for total in totals)
    smoothing = Smoothing(order, prior, n_tokens, n_distinct)
    return NgramModel(
        shards.select("shard", "n_bytes", "bits"), n_bytes, layout, smoothing
    )


def score(
    docs: DataFrame,
    model: NgramModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``score`` (log10 probability) and ``perplexity`` per row.

    A filter of up to ``max_broadcast_bytes`` is broadcast, which avoids shuffling the texts. A
    larger one stays sharded and the probes are shuffled to the shards; the scores are the same. A
    model trained on no data has only the unknown token, and scores every text 0.

    Each row is scored independently and in full, regardless of its id; empty or null text has only
    the end token. Extra columns are ignored. Empty input produces empty output.
    """
    texts = corpus.select_keyed_texts(docs)
    if model.n_bytes <= max_broadcast_bytes:
        scores = _score_by_broadcast(texts, model, corpus.MetadataStaging(docs))
    else:
        scores = _score_by_shard(texts, model, block_bytes)
    return corpus.to_report(
        scores.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))
    )


def _score_by_broadcast(
    texts: DataFrame, model: NgramModel, staging: Workspace
) -> DataFrame:
    """Score with a broadcast filter, staging eagerly so the broadcast can be destroyed on exit."""
    layout, smoothing = model.layout, model.smoothing
    # A shard with no n-grams is a single zeroed 64-bit word.
    shard_sizes = np.ones(layout.n_shards, np.uint64)
    for shard, n_bytes in model.shards.select("shard", "n_bytes").collect():
        shard_sizes[shard] = n_bytes // 8
    offsets = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shard_sizes)])
    filter_words = np.zeros(offsets[-1], "<u8")
    for shard, bits in model.shards.select("shard", "bits").toLocalIterator():
        filter_words[offsets[shard] : offsets[shard + 1]] = np.frombuffer(bits, "<u8")
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(filter_words)
    del filter_words

    def score_batch(texts: list[bytes]) -> dict:
        return smoothing.log_probabilities(
            texts, lambda keys: layout.read_all(broadcast_filter.value, offsets, keys)
        )

    try:
        with small_batches(texts.sparkSession):
            return staging.stage(
                map_texts(texts, lambda: score_batch, "n_tokens long, score double")
            )
    finally:
        broadcast_filter.destroy()


def _score_by_shard(texts: DataFrame, model: NgramModel, block_bytes: int) -> DataFrame:
    """Score each block of texts by shuffling its distinct keys to their shards for lookup."""
    layout, smoothing = model.layout, model.smoothing
    block_col = pmod(xxhash64("doc"), _num_partitions(texts, block_bytes))
    probes_ddl = "block long, shard long, data binary"

    def get_distinct_keys(block: pa.Table) -> np.ndarray:
        ngrams = _ngram_keys(*hash_tokens(block["text"].to_pylist()), smoothing.order)
        return np.unique(np.concatenate([keys[is_valid] for keys, is_valid in ngrams]))

    def build_probes(block: pa.Table) -> pa.Table:
        keys = get_distinct_keys(block)
        block_id = block["block"][0].as_py()
        probes = [
            (block_id, shard, keys[idx].tobytes())
            for shard, idx in layout.by_shard(keys)
        ]
        return pa.Table.from_batches([_to_record_batch(PROBES_SCHEMA, probes)])

    def probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_bits = {}
        for batch in batches:
            responses = []
            for block_id, shard, data in zip(*batch.to_pydict().values()):
                if block_id is None:
                    shard_bits = {shard: data}
                else:
                    counts = layout.read(
                        shard_bits.get(shard, bytes(8)), np.frombuffer(data, np.uint64)
                    )
                    responses.append((block_id, shard, counts.tobytes()))
            yield _to_record_batch(PROBES_SCHEMA, responses)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        keys = get_distinct_keys(block)
        counts = _concat_to_numpy(responses.sort_by("shard")["data"], np.float64)
        scores = smoothing.log_probabilities(
            block["text"].to_pylist(),
            lambda query_keys: counts[np.searchsorted(keys, query_keys)],
        )
        return pa.table({"doc": block["doc"], **scores})

    blocks = encode_text_utf8(texts).withColumn("block", block_col).groupBy("block")
    # The row holding a shard's bits has a null block, so it sorts before that shard's probes.
    responses = materialize(
        blocks.applyInArrow(build_probes, probes_ddl)
        .unionByName(
            model.shards.selectExpr("bigint(NULL) AS block", "shard", "bits AS data")
        )
        .repartition("shard")
        .sortWithinPartitions("shard", "block")
        .mapInArrow(probe_shards, probes_ddl)
    )
    output_schema = texts.selectExpr(
        "doc", "bigint(NULL) AS n_tokens", "double(NULL) AS score"
    ).schema
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(
        score_block, output_schema
    )


def _ngram_keys(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the n-gram key ending at each token and a mask of those within one text."""
    positions = np.arange(len(tokens)) - np.repeat(offsets[:-1], np.diff(offsets))
    keys = tokens
    for context_length in range(order):
        if context_length:
            keys = mix64(np.roll(keys, 1) * GOLDEN_GAMMA + tokens)
        yield keys, positions >= context_length


def _num_partitions(texts: DataFrame, partition_bytes: float) -> int:
    # Add a fixed overhead per row, since even an empty text has a token.
    n_bytes = texts.select(F.sum(octet_length("text") + 16)).first()[0] or 1
    return math.ceil(n_bytes / partition_bytes)


def _to_record_batch(schema: pa.Schema, rows: Iterable[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )


def _concat_to_numpy(buffers: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(buffers.to_pylist()), dtype)
