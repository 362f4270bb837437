"""Tests for the Bloom filter language model, compared with exact n-gram counts."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from fundtrail.llm import language_model, queries, unigrams
from fundtrail.llm.bloom import FilterConfig
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, collect_sorted_rows


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def build_reference_scorer(training_texts: list[str | None], order: int, prior: float):
    counts = Counter(
        tuple(words[end - n : end])
        for words in map(tokens, training_texts)
        for n in range(1, order + 1)
        for end in range(n, len(words) + 1)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)

    def score(text: str | None) -> float:
        words, log_prob = tuple(tokens(text)), 0.0
        for i in range(len(words)):
            p = (counts[words[i : i + 1]] + 0.1) / total
            for start in range(i - 1, max(i - order, -1), -1):
                p = (counts[words[start : i + 1]] + prior * p) / (
                    counts[words[start:i]] + prior
                )
            log_prob += math.log10(p)
        return log_prob

    return score


def test_bloom_filter_has_bounded_count_error_and_few_false_positives():
    rng = np.random.default_rng(1)
    config = FilterConfig(1, 1.5, 12)
    keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = rng.zipf(1.8, len(keys))
    shard = config.build(keys, counts)
    ratio = config.read(shard, keys) / counts
    assert ratio.min() > 0.8
    assert (ratio > 1.26).mean() < 0.02
    assert (config.read(shard, absent_keys) > 0).mean() < 0.02


@pytest.mark.parametrize("order", [1, 2, 3])
def test_high_precision_filter_matches_exact_smoothed_probabilities(spark, order):
    texts = [generate_text(seed, 40) for seed in range(30)] + [None, "a A a", "é É"]
    model = language_model.train(
        make_documents(spark, *texts[5:]),
        order,
        2.0,
        1.01,
        bits_per_entry=400,
        shard_text_bytes=2000,
    )
    exact_score = build_reference_scorer(texts[5:], order, 2.0)
    scores = language_model.score(make_documents(spark, *texts), model)
    assert model.layout.n_shards > 2
    assert_rows_equal(
        scores["doc_id", "score"],
        [(n, exact_score(text)) for n, text in enumerate(texts)],
    )


def test_edge_case_scores_match_with_and_without_broadcast(spark):
    docs = make_edge_case_documents(spark)
    model = language_model.train(docs, order=3, shard_text_bytes=200_000)
    broadcast_rows = collect_sorted_rows(language_model.score(docs, model))
    assert_rows_equal(
        language_model.score(docs, model, 0, block_bytes=100_000), broadcast_rows
    )

    exact_score = build_reference_scorer(
        [text for _, text in EDGE_CASE_ROWS], 3, language_model.PRIOR
    )
    expected = sorted(exact_score(text) for _, text in EDGE_CASE_ROWS)
    assert sorted(row[2] for row in broadcast_rows) == pytest.approx(expected, rel=0.05)


def test_empty_shards_return_zero_counts(spark):
    model = language_model.train(make_documents(spark, "a a"), shard_text_bytes=1)
    docs = make_documents(spark, generate_text(1))
    exact_score = build_reference_scorer(["a a"], 2, language_model.PRIOR)
    for broadcast_limit in (0, 2**20):
        assert_rows_equal(
            language_model.score(docs, model, broadcast_limit).select("score"),
            [(exact_score(generate_text(1)),)],
        )


@pytest.mark.parametrize("frequent_tokens", [1, 200, unigrams.MAX_FREQUENT_TOKENS])
def test_unigram_scores_are_exact_for_any_broadcast_size(spark, frequent_tokens):
    training_texts = [text for _, text in EDGE_CASE_ROWS[:9]]
    training_tokens = [token for text in training_texts for token in tokens(text)]
    vocabulary = set(training_tokens)
    exact_score = build_reference_scorer(training_texts, 1, 1)
    counts = unigrams.count_tokens(documents(spark, EDGE_CASE_ROWS[:9]))
    assert_rows_equal(
        unigrams.score(make_edge_case_documents(spark), counts, frequent_tokens).drop(
            "text_hash"
        ),
        [
            (
                n,
                len(tokens(text)),
                sum(t in vocabulary for t in tokens(text)),
                len(training_tokens),
                exact_score(text),
            )
            for n, text in EDGE_CASE_ROWS
        ],
    )


def test_training_and_scoring_handle_empty_input(spark):
    empty_docs = make_documents(spark)
    docs = make_documents(spark, "a b")
    model = language_model.train(empty_docs)
    counts = unigrams.count_tokens(empty_docs)
    assert collect_sorted_rows(
        language_model.score(docs, model), "n_tokens", "score"
    ) == [(3, 0)]
    assert collect_sorted_rows(
        unigrams.score(docs, counts), "n_known", "base_score"
    ) == [(0, 0)]
    assert language_model.score(empty_docs, model).isEmpty()
    assert unigrams.score(empty_docs, counts).isEmpty()


def test_ngrams_predict_held_out_documents_better_than_unigrams(spark, sample_dir):
    held_out = queries.language_model_scores(spark, sample_dir).filter("held_out")
    score, base_score = held_out.selectExpr("sum(score)", "sum(base_score)").first()
    assert base_score < score < 0
