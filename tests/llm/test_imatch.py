"""Tests that compare I-Match signatures with the term sets they represent."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import col

from fundtrail.llm import imatch
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import make_df, collect_sorted_rows

IDF_RANGE = (1.0, 3.0)


def hash_terms(text: str) -> set[int]:
    words = re.findall(r"\w+", text.lower())
    return {
        (xxhash.xxh64_intdigest(word.encode(), 42) + 2**63) % 2**64 - 2**63
        for word in words
    }


@pytest.mark.parametrize("max_broadcast_terms", [0, imatch.MAX_BROADCAST_TERMS])
def test_signatures_match_iff_lexicon_terms_match(spark, at_scale, max_broadcast_terms):
    texts = [generate_text(seed, 60) + " everywhere" for seed in range(60)]
    texts[10:20] = [f"{text} sometimes" for text in texts[10:20]]
    reworded = " ".join(reversed(texts[0].upper().split()[:-1] * 2)) + " typo"
    texts += [reworded, texts[1] + " sometimes", "unheard", "of"]
    doc_frequencies = Counter(term for text in texts for term in hash_terms(text))
    expected_terms = {
        t
        for t, n in doc_frequencies.items()
        if IDF_RANGE[0] <= math.log(len(texts) / n) <= IDF_RANGE[1]
    }

    docs = make_documents(spark, *texts)
    lexicon = imatch.build_lexicon(docs, IDF_RANGE)
    assert {term for (term,) in collect_sorted_rows(lexicon, "term")} == expected_terms
    fingerprints = imatch.fingerprint(
        docs, lexicon, 20, max_broadcast_terms=max_broadcast_terms
    )
    signatures = [row[1] for row in collect_sorted_rows(fingerprints)]

    def get_term_subsets(text: str) -> list:
        lexicon_terms = hash_terms(text) & expected_terms
        return [
            lexicon_terms or text,
            *({term for term in lexicon_terms if term % 20 == k} for k in range(20)),
        ]

    term_subsets = [get_term_subsets(text) for text in texts]
    for a, b in combinations(range(len(texts)), 2):
        signature_matches = [
            x == y for x, y in zip(signatures[a], signatures[b], strict=True)
        ]
        assert signature_matches == [
            x == y for x, y in zip(term_subsets[a], term_subsets[b])
        ]
    assert signatures[0] == signatures[60]
    assert sum(x != y for x, y in zip(signatures[1], signatures[61])) == 2


def test_similarity_ignores_subsets_missing_from_both_texts(spark):
    pairs = make_df(
        spark, "a array<long>, b array<long>", [([1, 2, None, 4], [1, 3, None, None])]
    )
    a, b = col("a"), col("b")
    row = pairs.select(
        imatch.likeness(a, b), imatch.likeness(a, a), imatch.as_text(a)
    ).first()
    assert tuple(row) == (1 / 3, 1, "1:2::4")


def test_edge_case_fingerprints_match_only_for_identical_texts(spark):
    docs = make_edge_case_documents(spark)
    fingerprints = imatch.fingerprint(
        docs, imatch.build_lexicon(docs, IDF_RANGE), carry=["term", "doc"]
    )
    assert fingerprints.columns == ["doc_id", "term", "doc", "signatures", "text_hash"]
    rows = collect_sorted_rows(fingerprints, "text_hash", "signatures")
    n_distinct_texts = len({text or "" for _, text in EDGE_CASE_ROWS})
    assert len(rows) == len(set(EDGE_CASE_ROWS))
    assert (
        len({str(row) for row in rows})
        == len({str(row[1]) for row in rows})
        == n_distinct_texts
    )
    assert imatch.fingerprint(
        make_documents(spark), imatch.build_lexicon(make_documents(spark))
    ).isEmpty()


def similarity_to_first(spark, texts: list[str], **options) -> list[float]:
    docs = make_documents(spark, *texts)
    fingerprints = imatch.fingerprint(docs, imatch.build_lexicon(docs), **options)
    pairs = fingerprints.crossJoin(
        fingerprints.filter("doc_id = 0").selectExpr("signatures AS first")
    )
    similarity = imatch.likeness(col("first"), col("signatures"))
    return [
        row[1]
        for row in collect_sorted_rows(
            pairs.select("doc_id", similarity.alias("likeness"))
        )
    ]


def make_near_duplicates(n: int) -> list[str]:
    """Return a synthetic text, a case and spacing variant, then variants with one extra word."""
    text = generate_text(0)
    return [
        text,
        text.upper().replace(" ", "  "),
        *(f"{text} edit{k}" for k in range(n - 2)),
    ]


@pytest.mark.parametrize("max_broadcast_terms", [0, imatch.MAX_BROADCAST_TERMS])
@pytest.mark.parametrize(
    ("n_copies", "n_others"), [(100, 200), (270, 30), (3, 2), (3, 0)]
)
def test_near_duplicates_match_regardless_of_corpus_share(
    spark, n_copies, n_others, max_broadcast_terms
):
    texts = make_near_duplicates(n_copies) + [
        generate_text(seed + 1) for seed in range(n_others)
    ]
    similarities = similarity_to_first(
        spark, texts, max_broadcast_terms=max_broadcast_terms
    )
    assert similarities[1] == 1
    assert min(similarities[:n_copies]) > 0.8
    assert max(similarities[n_copies:], default=0) < 0.1


def test_half_edited_text_is_similar_to_cluster_covering_a_third_of_corpus(spark):
    half_edited = f"{generate_text(0, 60)} {generate_text(1, 60)}"
    texts = [
        *make_near_duplicates(100),
        half_edited,
        *(generate_text(seed) for seed in range(2, 201)),
    ]
    similarities = similarity_to_first(spark, texts)
    assert similarities[100] > 0.1 > max(similarities[101:])


@pytest.mark.parametrize("max_broadcast_texts", [0, 1000])
def test_exact_duplicates_do_not_change_lexicon(
    spark, at_scale, monkeypatch, max_broadcast_texts
):
    monkeypatch.setattr(imatch, "MAX_BROADCAST_TEXTS", max_broadcast_texts)
    texts = [generate_text(seed) for seed in range(60)]
    expected = collect_sorted_rows(imatch.build_lexicon(make_documents(spark, *texts)))
    assert (
        expected
        and collect_sorted_rows(
            imatch.build_lexicon(make_documents(spark, *texts, *texts[:2] * 48))
        )
        == expected
    )
