"""Tests for SimHash fingerprints, the grid join and connected components against brute force."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest
import xxhash

from fundtrail.llm import simhash
from fundtrail.operators.joins import BLOCK_ROWS
from fundtrail.storage.workspace import Workspace
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, make_df, collect_sorted_rows


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    majority_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in majority_bits))


@pytest.mark.parametrize(
    ("max_distance", "segments"), [(2, 32), (2, 8), (1, 16), (3, 16), (4, 2), (0, 32)]
)
def test_grid_join_finds_exactly_the_pairs_within_max_distance(
    spark, at_scale, max_distance, segments
):
    rng = Random(segments)
    centres = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(5))]
    flip_positions = [0, 1, 2, 3, 17, 31, 32, 61, 62, 63]
    fingerprints = {
        to_signed_int64(
            centre
            ^ sum(1 << bit for bit in rng.sample(flip_positions, rng.randrange(5)))
        )
        for centre in centres * 40
    }
    df = make_df(
        spark, "fingerprint bigint", [(fingerprint,) for fingerprint in fingerprints]
    )
    with Workspace(spark) as workspace:
        actual = collect_sorted_rows(
            simhash.links(df, max_distance, segments, workspace).distinct()
        )
    pairs = combinations(sorted(fingerprints), 2)
    assert actual == [
        (a, b) for a, b in pairs if hamming_distance(a, b) <= max_distance
    ]


def test_grid_join_finds_all_pairs_in_a_skewed_cell(spark, at_scale):
    # Fingerprints with two set bits in the lowest segment all map to the same grid point.
    skewed_fingerprints = [
        1 << low | 1 << high for low, high in combinations(range(28), 2)
    ]
    fingerprints = sorted(
        [
            *skewed_fingerprints,
            *(to_signed_int64(Random(seed).getrandbits(64)) for seed in range(100)),
        ]
    )
    assert len(skewed_fingerprints) > BLOCK_ROWS
    df = make_df(
        spark, "fingerprint bigint", [(fingerprint,) for fingerprint in fingerprints]
    )
    with Workspace(spark) as workspace:
        actual = collect_sorted_rows(simhash.links(df, 2, 2, workspace).distinct())
    assert actual == [
        (a, b) for a, b in combinations(fingerprints, 2) if hamming_distance(a, b) <= 2
    ]


def test_connected_components_include_transitive_near_duplicates(spark, at_scale):
    texts = [generate_text(seed) for seed in range(10)]
    for seed in (20, 21):
        words = generate_text(seed, 1500).split()
        for step in range(25):
            words[step * 50] = "changed"
            texts.append(" ".join(words))
    Random(0).shuffle(texts)
    fingerprints, labels = [reference_simhash(text) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2:
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    assert any(
        hamming_distance(fingerprints[n], fingerprints[label]) > 2
        for n, label in enumerate(labels)
    )

    docs = make_documents(spark, *texts)
    actual = collect_sorted_rows(
        simhash.find_near_duplicates(docs), "doc_id", "fingerprint", "component_id"
    )
    assert actual == list(zip(range(len(texts)), fingerprints, labels))
    deduplicated_rows = collect_sorted_rows(simhash.drop_near_duplicates(docs))
    assert deduplicated_rows == [(n, texts[n]) for n in sorted(set(labels))]


def test_groups_edge_case_rows_and_blank_texts(spark):
    groups = simhash.find_near_duplicates(make_edge_case_documents(spark))
    canonical_ids = {1: None, 2: None, 3: None, 7: 6}
    assert_rows_equal(
        groups["doc_id", "fingerprint", "component_id", "is_first"],
        [
            (
                n,
                reference_simhash(text),
                canonical_ids.get(n, n),
                n not in canonical_ids,
            )
            for n, text in EDGE_CASE_ROWS
        ],
    )
    assert_columns_preserved(
        simhash.drop_near_duplicates(make_edge_case_documents(spark))
    )
    assert simhash.find_near_duplicates(make_documents(spark)).isEmpty()
