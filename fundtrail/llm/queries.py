"""Predefined queries, each applying one operator with default settings to all ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fundtrail.llm import (
    corpus,
    language_model,
    line_dedup,
    packing,
    pieces,
    quality,
    secret_examples,
    secret_scan,
    simhash,
    substring_dedup,
    unigrams,
)
from fundtrail.llm.corpus import read_documents
from fundtrail.operators.joins import skew_aware_join


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with n-gram and exact unigram models, both trained on a 90% split."""
    docs = read_documents(spark, data_dir)
    is_held_out = expr("crc32(string(doc_id)) % 10 <=> 0")
    train_docs = docs.filter(~is_held_out)
    unigram_scores = corpus.key_by_doc(
        unigrams.score(docs, unigrams.count_tokens(train_docs))
    )
    ngram_scores = corpus.key_by_doc(
        language_model.score(docs, language_model.train(train_docs))
    )
    joined = skew_aware_join(
        unigram_scores, ngram_scores.drop("n_tokens").dropDuplicates(["doc"]), ["doc"]
    )
    return corpus.to_report(joined).select(
        "doc_id",
        is_held_out.alias("held_out"),
        *("n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line windows that occur earlier in the corpus from every document."""
    cleaned = line_dedup.remove_repeated_lines(
        read_documents(spark, data_dir)["doc_id", "text"]
    )
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def masked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and mask credentials in every document."""
    model = secret_scan.train(secret_examples.generate_labelled_findings(spark))
    scanned = secret_scan.scan(
        read_documents(spark, data_dir)["doc_id", "text", "source"], model
    )
    return scanned.selectExpr(
        "doc_id",
        "n_candidates",
        "bigint(size(findings)) AS n_secrets",
        "findings",
        "text",
    )


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and of their decoded text."""
    return pieces.encode(read_documents(spark, data_dir), read_back=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "bigint(element_at(ends, -1) - starts[0]) AS covered_bytes",
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from every document."""
    docs = read_documents(spark, data_dir)["doc_id", "text"]
    return substring_dedup.remove_repeated_passages(docs).selectExpr(
        "doc_id",
        "removed_bytes > 0 AS has_repeats",
        "removed_bytes",
        "removed_spans",
        "text",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    return packing.pack(read_documents(spark, data_dir)).selectExpr(
        *("doc_id", "start", "length", "crc32(ids) AS ids_crc32"),
        *("doc_tokens", "sequence_id", "offset"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, fertility metrics and quality filter result."""
    return quality.assess_quality(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "out_of_band"),
        *("script", "chars_per_token", "fallback_share", "token_entropy"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its connected component."""
    return simhash.find_near_duplicates(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )
