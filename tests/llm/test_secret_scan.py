"""Tests for the secret scanner. All credentials are randomly generated; none are real."""

from __future__ import annotations

import string
from random import Random

import pytest
from pyspark.sql.functions import avg, col

from fundtrail.llm import forest, secret_scan
from fundtrail.llm.secret_examples import generate_labelled_findings
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    make_edge_case_documents,
)
from tests.support import assert_rows_equal, make_df, collect_sorted_rows, settings

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def random_string(
    seed: int, length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(Random(seed).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def model(spark):
    return secret_scan.train(generate_labelled_findings(spark))


def test_classifies_held_out_findings(spark, model):
    features = secret_scan.extract_features(
        *map(col, ("value", "before", "after", "path"))
    )
    predictions = generate_labelled_findings(spark, 2200, seed=1).withColumn(
        "said", model.vote(features) >= 0.5
    )
    positive_rates = dict(
        collect_sorted_rows(
            predictions.groupBy("is_secret").agg(avg(col("said").cast("int")))
        )
    )
    assert positive_rates[True] > 0.98
    assert positive_rates[False] < 0.02


def test_masks_secrets_in_place_and_preserves_non_secrets(spark, model):
    digest = random_string(1, 40, "0123456789abcdef")
    secrets = [
        ('né token = "{}" so', digest),
        ("{}", "AKIA" + random_string(2, 16, string.ascii_uppercase + string.digits)),
        ("service_secret_access_key = {}\n", random_string(3, 40)),
        ("use ({}) here", "ghp_" + random_string(4, 36)),
        ("mysql://root:{}@host/db", random_string(5, 12)),
        ("API_KEY={}", random_string(6, 32)),
        (
            "a\n{}\nb",
            f"-----BEGIN PRIVATE KEY-----\n{random_string(7, 200)}\n-----END PRIVATE KEY-----",
        ),
    ]
    non_secrets = [
        f"commit {digest}\nAuthor: Ann",
        'api_key = "YOUR_API_KEY_HERE"',
        "class AbstractRequestHandlerFactory extends Base",
        "see https://example.com/static/images/header_large.png",
        "Donaudampfschifffahrtsgesellschaft and 4000123412341234",
    ]
    texts = [template.format(secret) for template, secret in secrets] + non_secrets
    rows = sorted(
        secret_scan.scan(
            make_documents(spark, *texts, " ".join(texts)), model
        ).collect()
    )

    for row, (template, secret) in zip(rows, secrets):
        assert row.text == template.format(secret_scan.MASK)
        assert [finding[:2] for finding in row.findings] == [
            (template.index("{}"), len(secret))
        ]
    for row, text in zip(rows[len(secrets) :], non_secrets):
        assert (row.text, row.findings) == (text, []) and row.n_candidates > 0
    detected_secrets = [
        " ".join(texts)[start : start + length]
        for start, length, _ in rows[-1].findings
    ]
    assert detected_secrets == [secret for _, secret in secrets]


def test_reports_correct_offsets_for_every_key_in_a_large_dump(spark, model):
    keys = ["ghp_" + random_string(n, 36) for n in range(5000)]
    dump = "".join(f'{"é" * (n % 7)} token = "{key}"\n' for n, key in enumerate(keys))
    findings = secret_scan.scan(make_documents(spark, dump), model).first().findings
    assert [dump[start : start + length] for start, length, _ in findings] == keys


def test_model_learns_path_features_from_custom_labels(spark):
    paths = ["config/prod.yaml", "tests/keys.py"]
    rows = [
        (random_string(n, 32), "key=", None, paths[n % 2], n % 2 == 0)
        for n in range(200)
    ]
    findings = make_df(spark, FINDINGS_SCHEMA, [*rows, (None, None, None, None, None)])
    model = secret_scan.train(findings, max_rows=150)
    assert model == secret_scan.train(findings.repartition(5), max_rows=150)

    schema = "doc_id bigint, text string, source string"
    docs = make_df(
        spark,
        schema,
        [(n, f"key={random_string(999, 32)}", paths[n]) for n in range(2)],
    )
    assert collect_sorted_rows(
        secret_scan.scan(docs, model).selectExpr("doc_id", "size(findings)")
    ) == [(0, 1), (1, 0)]
    with pytest.raises(ValueError, match="both labels"):
        secret_scan.train(findings.filter("is_secret"))


def test_vote_expression_evaluates_deep_trees(spark):
    points = spark.range(2000).selectExpr(
        "array(double(id % 10), double(id div 10 % 10)) AS features",
        "(id % 10 < 3) != (id div 10 % 10 < 6) AS label",
    )
    model = forest.fit(points, max_rows=2000, n_trees=5, depth=8)
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert forest.fit(points, max_rows=2000, n_trees=5, depth=8) == model
    assert points.filter((model.vote(col("features")) > 0.5) != col("label")).isEmpty()


def test_edge_case_rows_are_not_masked(spark, model):
    scanned = secret_scan.scan(make_edge_case_documents(spark), model)
    assert_rows_equal(
        scanned["doc_id", "text"], [(n, text or "") for n, text in EDGE_CASE_ROWS]
    )
    assert_columns_preserved(scanned)
    assert secret_scan.scan(make_documents(spark), model).isEmpty()
