"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over the bytes of each text, and chunk boundaries are placed at its
local maxima. Each boundary depends on only a few dozen bytes, so the interior of a passage yields
the same chunks regardless of its position or any earlier insertions. Duplicate chunks are matched
by digest; the first occurrence is kept, and long runs of later occurrences are removed.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    expr,
    length,
    posexplode,
    substring,
    zip_with,
)

from fundtrail.functions.arrays import bind
from fundtrail.llm import corpus, verdicts
from fundtrail.llm.batches import to_list_array, map_texts, compute_offsets
from fundtrail.llm.repeats import find_duplicate_occurrences, merge_spans
from fundtrail.storage.workspace import Workspace

MIN_CHUNK_BYTES = 24
MAX_CHUNK_BYTES = 256
MIN_PASSAGE_BYTES = 100

# The hash is ``(hash << 1) + GEAR_TABLE[byte]`` in 16 bits, so it depends on only the last 16 bytes.
GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)
AT_CHARACTER, AT_WORD = 1 << 16, 1 << 17


def remove_repeated_passages(
    docs: DataFrame,
    min_passage_bytes: int = MIN_PASSAGE_BYTES,
    min_chunk_bytes: int = MIN_CHUNK_BYTES,
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``removed_spans`` and ``removed_bytes``.

    Spans are byte ranges in the original text. A span is removed if it is at least
    ``min_passage_bytes`` long and consists of chunks already seen in a document with a lower id or
    earlier in the same document. Shorter spans are kept because they are usually common phrases.
    The parts of a passage before its first and after its last chunk boundary are also kept.

    Null texts are returned as empty strings, and null ids sort first. Duplicate rows are preserved
    and get the same result. Extra columns are passed through, and empty input produces empty output.
    """
    with Workspace(docs.sparkSession) as workspace, corpus.MetadataStaging(
        docs
    ) as staging:
        duplicates = find_duplicate_occurrences(
            chunk_documents(docs, workspace, min_chunk_bytes),
            ["digest", "length"],
            staging,
        )
        spans = merge_spans(
            duplicates.withColumn("end", expr("start + length")), min_passage_bytes
        )
        joined = verdicts.join_verdicts(docs, spans)
    joined = joined.withColumn("spans", coalesce("spans", array()))
    retained_segments = bind(
        col("text").cast("binary"),
        lambda text: zip_with(
            array_prepend("spans.end", 0),
            array_append("spans.start", length(text)),
            lambda start, end: substring(text, start + 1, end - start).cast("string"),
        ),
    )
    return corpus.restore_columns(
        joined,
        docs.columns,
        {
            "text": array_join(retained_segments, ""),
            "removed_spans": col("spans"),
            "removed_bytes": expr(
                "aggregate(spans, 0L, (n, span) -> n + span.end - span.start)"
            ),
        },
    )


def chunk_documents(
    docs: DataFrame, workspace: Workspace, min_chunk_bytes: int = MIN_CHUNK_BYTES
) -> DataFrame:
    """Return one row per chunk, with its ``doc``, ``start`` and ``length`` in bytes, and ``digest``."""

    def chunk_batch(texts: list[bytes]) -> dict:
        boundaries = [find_chunk_boundaries(text, min_chunk_bytes) for text in texts]
        digests = [
            [
                xxhash.xxh3_64_intdigest(text[start:end])
                for start, end in pairwise(offsets)
            ]
            for text, offsets in zip(texts, boundaries)
        ]
        flat_digests = np.array(
            [digest for row in digests for digest in row], np.uint64
        )
        return {
            "bounds": boundaries,
            "digests": to_list_array(
                flat_digests.view(np.int64), compute_offsets(digests)
            ),
        }

    chunked = map_texts(
        corpus.select_keyed_texts(docs),
        lambda: chunk_batch,
        "bounds array<int>, digests array<long>",
    )
    return (
        workspace.stage(chunked)
        .select("doc", "bounds", posexplode("digests").alias("at", "digest"))
        .selectExpr(
            "doc",
            "bounds[at] AS start",
            "bounds[at + 1] - bounds[at] AS length",
            "digest",
        )
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Return the rolling gear hash at each byte. Each pass doubles the window size."""
    hashes = GEAR_TABLE[data]
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] << width
    return hashes


def find_chunk_boundaries(
    text: bytes, min_chunk_bytes: int = MIN_CHUNK_BYTES
) -> list[int]:
    """Return the byte offsets of a text's chunk boundaries, from 0 to its length.

    An offset is a boundary if it has the highest priority of all offsets less than
    ``min_chunk_bytes`` away, so chunks average twice that size. Word starts take priority over other
    character starts, and the hash breaks ties. Periodic text has no local maximum and is split at
    fixed intervals.
    """
    data = np.frombuffer(text, np.uint8)
    radius = max(1, min_chunk_bytes - 1)
    prev_bytes, next_bytes = data[:-1], data[1:]
    padded = np.zeros(len(next_bytes) + 2 * radius, np.int32)
    priority = padded[radius:-radius]
    priority[:] = np.where(
        prev_bytes <= ord(" "), np.int32(AT_WORD), np.int32(AT_CHARACTER)
    )
    priority += gear_hashes(prev_bytes)
    priority[next_bytes & 0xC0 == 0x80] = 0
    window_max = _sliding_max(padded, radius)
    is_local_max = (priority > window_max[: len(priority)]) & (
        priority >= window_max[radius + 1 :]
    )

    boundaries = [0]
    for boundary in (
        [*(np.flatnonzero(is_local_max) + 1).tolist(), len(text)] if text else []
    ):
        while boundary - boundaries[-1] > MAX_CHUNK_BYTES:
            forced_boundary = boundaries[-1] + MAX_CHUNK_BYTES
            while text[forced_boundary] & 0xC0 == 0x80:
                forced_boundary -= 1
            boundaries.append(forced_boundary)
        boundaries.append(boundary)
    return boundaries


def _sliding_max(values: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.maximum(values[:-step], values[step:])
        width = width + step
    return values
