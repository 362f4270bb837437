"""SimHash near-duplicate detection using a segment-popcount embedding.

Each fingerprint is split into segments whose popcounts form the coordinates of a point. Flipping
one bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound
on the Hamming distance between their fingerprints. The range join replicates each point to all grid
cells within half the maximum distance, so any two points in range share a cell midway between them.
Exact Hamming distance is computed only for those candidate pairs, with no false negatives.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    shiftleft,
    shiftrightunsigned,
)

from fundtrail.llm import corpus, verdicts
from fundtrail.llm.batches import map_texts, small_batches
from fundtrail.operators.graphs import connected_components
from fundtrail.operators.joins import skew_aware_join, join_many_to_many
from fundtrail.storage.workspace import Workspace

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Unrelated fingerprints are candidates in 1 of 4e10 pairs with 32 segments, or 1 of 3e6 with 16.
NUM_SEGMENTS = 32
# Maximum number of shingles that can be counted without overflowing a uint16.
VOTE_BATCH_SIZE = 2**16 - 1


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``is_first`` for each row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. Each
    connected component is identified by its lowest document id, and ``is_first`` marks that
    document. Texts with no words have a zero fingerprint and are linked like any other. Fingerprints
    are deduplicated before the search, so exact copies add nothing to its cost.

    Null texts are treated as empty, and null ids sort first. Duplicate rows are preserved and get
    the same result. Extra columns are ignored, and empty input produces empty output.
    """
    with corpus.MetadataStaging(docs) as staging, small_batches(docs.sparkSession):
        fingerprints = staging.stage(compute_fingerprints(docs, shingle_words))
        distinct_fingerprints = staging.stage(
            fingerprints.groupBy("fingerprint").agg(F.min("doc").alias("first"))
        )
        components = connected_components(
            links(distinct_fingerprints, max_distance, segments, staging), staging
        )
        labelled = skew_aware_join(
            distinct_fingerprints,
            components.withColumnRenamed("node", "fingerprint"),
            ["fingerprint"],
            "left",
        ).select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
        )
        labelled = staging.stage(labelled)
        first_docs = labelled.groupBy("component").agg(F.min("first").alias("first"))
        component_lookup = skew_aware_join(
            labelled.drop("first"), first_docs, ["component"]
        )
        doc_components = skew_aware_join(
            fingerprints, component_lookup, ["fingerprint"]
        ).selectExpr(
            "doc",
            "fingerprint",
            "first.doc_id AS component_id",
            "doc = first AS is_first",
        )
        return corpus.MetadataStaging(docs).stage(corpus.to_report(doc_components))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the first document of each connected component, unchanged."""
    return verdicts.without(
        docs, find_near_duplicates(docs, **options).filter(~col("is_first"))
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc`` and a 64-bit SimHash ``fingerprint`` for each row.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, including
    duplicates. Words are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than
    one shingle is treated as a single shingle.
    """

    def fingerprint_batch(texts: list[bytes]) -> dict:
        packed = b"".join(_compute_simhash(text, shingle_words) for text in texts)
        return {"fingerprint": np.frombuffer(packed, np.int64)}

    return map_texts(
        corpus.select_keyed_texts(docs), lambda: fingerprint_batch, "fingerprint long"
    )


def links(
    fingerprints: DataFrame, max_distance: int, segments: int, workspace: Workspace
) -> DataFrame:
    """Return the pairs ``a`` < ``b`` within ``max_distance`` bits, given distinct fingerprints.

    A pair is emitted once per shared cell. Almost all cells contain a single point and are pruned
    using a count with map-side aggregation. Skewed cells are split into blocks.
    """
    if segments not in (2, 4, 8, 16, 32) or max_distance < 0:
        raise ValueError(
            "Segments must be 2, 4, 8, 16 or 32, and the distance not negative."
        )
    width = 64 // segments
    cells = fingerprints.select(
        "fingerprint", embed_fingerprint(col("fingerprint"), segments).alias("cell")
    )
    # Repartition first, since the explode greatly increases the row count.
    cells = corpus.repartition_if_small(cells).select(
        "fingerprint",
        explode(_neighbor_cells("cell", (max_distance + 1) // 2, width)).alias("cell"),
    )
    shared_cells = workspace.stage(
        cells.groupBy("cell").count().filter("count > 1").select("cell")
    )
    candidates = workspace.stage(
        skew_aware_join(cells, shared_cells, ["cell"], "left_semi").select(
            cells.columns
        )
    )
    candidate_pairs = join_many_to_many(
        candidates.toDF("a", "cell"), candidates.toDF("b", "cell"), ["cell"], "b"
    )
    return candidate_pairs.filter(
        f"a < b AND bit_count(a ^ b) <= {max_distance}"
    ).select("a", "b")


def embed_fingerprint(fingerprint: Column, segments: int) -> Column:
    """Map a fingerprint to a grid point by replacing each segment with its popcount."""
    width = 64 // segments
    popcounts = [
        shiftleft(
            bit_count(_extract_segment(fingerprint, shift, width)).cast("long"), shift
        )
        for shift in range(0, 64, width)
    ]
    while len(popcounts) > 1:
        popcounts = [
            low.bitwiseOR(high) for low, high in zip(popcounts[::2], popcounts[1::2])
        ]
    return popcounts[0]


def _extract_segment(bits: Column, shift: int, width: int) -> Column:
    return shiftrightunsigned(bits, shift).bitwiseAND((1 << width) - 1)


def _neighbor_cells(cell_col: str, radius: int, width: int) -> Column:
    """Return all cells within Manhattan distance ``radius`` of the cell in ``cell_col``."""
    coordinate_sql = f"(shiftrightunsigned(here, move.shift) & {(1 << width) - 1}L)"
    moves_sql = ", ".join(
        f"named_struct('shift', {shift}, 'by', {delta})"
        for shift in range(0, 64, width)
        for delta in (-1, 1)
    )
    adjacent_sql = f"""transform(
        filter(array({moves_sql}), move -> {coordinate_sql} + move.by BETWEEN 0 AND {width}),
        move -> here ^ shiftleft({coordinate_sql} ^ ({coordinate_sql} + move.by), move.shift))"""
    neighbors_sql = f"array({cell_col})"
    for _ in range(radius):
        neighbors_sql = f"array_distinct(flatten(transform({neighbors_sql}, here -> array_append({adjacent_sql}, here))))"
    return expr(neighbors_sql)


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(votes > len(hashes) // 2).tobytes()
