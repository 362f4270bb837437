"""Tests for tokenizer fertility metrics and quality thresholds. All junk text is synthetic."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import pytest
import sentencepiece
import tokenizers

from fundtrail.llm import quality
from fundtrail.llm.corpus import read_documents
from fundtrail.llm.vocabularies import BYTE_BPE_FILE, PIECE_BPE_FILE
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import make_df, collect_sorted_rows

CYRILLIC = str.maketrans("abcdefghiklmnoprstuvwy", "абцдефгхиклмнопрстувшы")


def make_multilingual_documents(spark, rows: list[tuple[str | None, str]]):
    schema = "doc_id bigint, lang string, text string"
    return make_df(spark, schema, [(n, *row) for n, row in enumerate(rows)])


def test_base_rules_at_boundary_values(spark):
    def make_words(start: int, stop: int) -> str:
        return " ".join(f"w{n}" for n in range(start, stop))

    def make_repetitive_text(n_words: int) -> str:
        return f"{make_words(0, 9)} {make_words(18, n_words)} {make_words(0, 9)}"

    texts = [
        make_words(0, 19),
        make_words(0, 20),
        make_repetitive_text(60),
        make_repetitive_text(59),
        "a " * 8,
        "a " * 9,
    ]
    metrics = quality.measure(
        make_documents(spark, *texts, "é <b>\n \n \né <b>\né <b> \n#|")
    )
    rows = collect_sorted_rows(
        metrics, "doc_id", "n_words", "n_repeat_words", "base_failed"
    )
    assert [row[1:] for row in rows[:-1]] == [
        (19, 0, True),
        (20, 0, False),
        (60, 18, False),
        (59, 18, True),
        (8, 0, True),
        (9, 9, True),
    ]
    last_doc = metrics.filter("doc_id = 6")
    assert collect_sorted_rows(last_doc, "word_chars", "n_symbols", "n_dup_lines") == [
        (14, 8, 1)
    ]


def test_fertility_is_measured_with_both_vocabularies(spark, tokenizer_dir):
    text = "Привет, мир 𠜎\nthe cat the"
    model = sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_dir / PIECE_BPE_FILE)
    )
    piece_ids = model.encode(text)
    byte_ids = (
        tokenizers.Tokenizer.from_file(str(tokenizer_dir / BYTE_BPE_FILE))
        .encode(text)
        .ids
    )

    def entropy(ids: list[int]) -> float:
        probabilities = [count / len(ids) for count in Counter(ids).values()]
        return -sum(p * math.log(p, len(ids)) for p in probabilities)

    row = quality.measure(make_documents(spark, text)).first()
    assert row.chars_per_token == pytest.approx(
        2 * len(text) / len(piece_ids + byte_ids)
    )
    assert row.fallback_share == pytest.approx(4 / len(piece_ids))
    assert row.token_entropy == pytest.approx(
        (entropy(piece_ids) + entropy(byte_ids)) / 2
    )


def test_thresholds_are_applied_per_language(spark, at_scale):
    def generate_accented_text(seed: int) -> str:
        return generate_text(seed, 300).translate(str.maketrans("aeou", "ẵẽỡữ"))

    clean = [("la", generate_text(seed, 300)) for seed in range(50)]
    clean += [("vi", generate_accented_text(seed)) for seed in range(50, 85)]
    clean += [
        ("ru", generate_text(seed, 300).lower().translate(CYRILLIC))
        for seed in range(90, 130)
    ]
    clean += [(None, generate_text(200, 300)), ("rare", generate_text(201, 300))]
    junk = [
        ("la", generate_accented_text(300)),
        ("la", generate_text(301, 300).replace(" ", " | ")),
        ("la", " ".join(Random(1).randbytes(4).hex() for _ in range(200))),
        ("la", " ".join(Random(2).choices(["ka", "lo", "mi", "ren", "va"], k=300))),
        ("el", " ".join(Random(3).choices("αβ", k=24)).replace("β", "α" * 30)),
    ]
    accepted_docs = quality.drop_rejected(
        make_multilingual_documents(spark, clean + junk)
    )
    assert collect_sorted_rows(accepted_docs, "doc_id") == [
        (n,) for n in range(len(clean))
    ]


def test_near_duplicates_do_not_skew_thresholds(spark):
    near_duplicates = [
        ("la", generate_text(0, 300).replace(" ", " | ") + f" {n}") for n in range(200)
    ]
    docs = make_multilingual_documents(
        spark,
        [("la", generate_text(seed, 300)) for seed in range(50)] + near_duplicates,
    )
    assert collect_sorted_rows(quality.drop_rejected(docs), "doc_id") == [
        (n,) for n in range(50)
    ]


def test_quality_assessment_agrees_with_held_out_labels(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    assessed = quality.assess_quality(read_documents(spark, sample_dir)).filter(
        "NOT base_failed"
    )
    labelled = assessed.join(labels, "doc_id").selectExpr(
        "quality", "int(kept) AS kept"
    )
    acceptance_rates = dict(
        collect_sorted_rows(labelled.groupBy("quality").avg("kept"))
    )
    assert acceptance_rates[1] > 0.99
    assert acceptance_rates[0] < 0.3


def test_every_edge_case_row_is_assessed(spark):
    assessed = quality.assess_quality(make_edge_case_documents(spark))
    assert assessed.filter("kept IS NOT NULL").count() == len(EDGE_CASE_ROWS)
    accepted_docs = quality.drop_rejected(make_edge_case_documents(spark))
    assert [n for (n,) in collect_sorted_rows(accepted_docs, "doc_id")] == [
        None,
        6,
        6,
        7,
        8,
        8,
        2**63 - 1,
    ]
    assert_columns_preserved(accepted_docs)
    assert quality.assess_quality(make_documents(spark)).isEmpty()


def test_metrics_are_independent_of_batch_composition(spark):
    texts = [
        generate_text(1),
        generate_text(1),
        "a b c d",
        "e f g h",
        "",
        "a b c d",
        "e f g h",
        "x " * 9,
        "x " * 8,
    ]
    repeated_metrics = quality.measure(make_documents(spark, *texts * 8)).drop("doc_id")
    reversed_metrics = quality.measure(make_documents(spark, *reversed(texts))).drop(
        "doc_id"
    )
    assert collect_sorted_rows(repeated_metrics.distinct()) == collect_sorted_rows(
        reversed_metrics.distinct()
    )
    assert collect_sorted_rows(
        reversed_metrics.filter("n_repeat_words > 0"), "n_words", "n_repeat_words"
    ) == [(9, 9)]


def random_words(start: int, stop: int) -> str:
    """Generate junk words from random characters in the code point range [start, stop)."""
    rng = Random(start)
    letters = list(map(chr, range(start, stop)))
    return " ".join("".join(rng.choices(letters, k=6)) for _ in range(60))


def test_rare_scripts_accept_prose_and_reject_junk(spark):
    # The sentences are synthetic. The Russian text is also deliberately misdecoded into mojibake.
    russian = (
        "Рано утром рыбаки вышли в море, хотя ветер ещё не стих и небо оставалось серым. "
        "К вечеру они вернулись с полными сетями, и вся деревня собралась на берегу."
    )
    greek = (
        "Νωρίς το πρωί οι ψαράδες βγήκαν στη θάλασσα, αν και ο άνεμος δεν είχε κοπάσει. "
        "Το βράδυ γύρισαν με γεμάτα δίχτυα και όλο το χωριό μαζεύτηκε στην ακτή."
    )
    junk = [
        russian.encode().decode("cp1251", "replace"),
        russian.encode().decode("latin-1"),
        random_words(0x3400, 0x4D00),
        random_words(0x16A0, 0x16EA),
    ]
    assessed = quality.assess_quality(
        make_documents(spark, generate_text(1), russian, greek, *junk)
    )
    actual = collect_sorted_rows(assessed.filter("NOT base_failed"), "doc_id", "kept")
    assert actual == [(n, n < 3) for n in range(7)]


def test_rare_script_falls_back_to_declared_language_then_default_thresholds(spark):
    schema = (
        "family bigint, lang string, script string, chars_per_token double, "
        "fallback_share double, token_entropy double, base_failed boolean"
    )
    rows = [("en", "LATIN", 4.0, 0.0, 0.9), ("", "LATIN", 4.0, 0.0, 0.9)] * 30
    rows += [(lang, "CYRILLIC", 1.1, 0.0, 0.75) for lang in ("en", "ru", "")]
    rows += [("ru", "CYRILLIC", 0.9, 0.0, 0.75), ("ru", "CYRILLIC", 0.9, 0.1, 0.75)]
    metrics = make_df(spark, schema, [(n, *row, False) for n, row in enumerate(rows)])
    assessed = quality.apply_thresholds(metrics, quality.calibrate_thresholds(metrics))
    assert collect_sorted_rows(assessed.filter("NOT kept"), "family") == [(60,), (64,)]
