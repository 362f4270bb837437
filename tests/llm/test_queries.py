"""Tests for the built-in queries against their reference SQL, and end-to-end pipeline tests."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pytest
import tokenizers
from pyspark import TaskContext
from pyspark.sql.functions import udf

import corpus_pipeline
from fundtrail.llm import queries, sql
from fundtrail.llm.vocabularies import BYTE_BPE_FILE
from fundtrail.storage.workspace import Workspace
from tests.llm.texts import (
    assert_columns_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
    run_sql,
)
from tests.support import assert_rows_equal

QUERIES_BY_SQL_NAME = {
    "unigram_scores": queries.language_model_scores,
    "deduplicated_lines": queries.deduplicated_lines,
    "word_counts": queries.quality_verdicts,
}


@pytest.mark.parametrize("name", QUERIES_BY_SQL_NAME)
def test_queries_match_reference_sql(spark, sample_dir, name):
    columns, expected = run_sql(sample_dir, sql.load_sql(name))
    assert_rows_equal(
        QUERIES_BY_SQL_NAME[name](spark, sample_dir).select(columns), expected
    )


def test_pipeline_applies_every_stage_when_write_tasks_are_retried(
    spark, tokenizer_dir, tmp_path
):
    # The token is a fake credential created for this test.
    secret_template = generate_text(3) + ' token = "{}" ' + generate_text(4)
    texts = [
        generate_text(0),
        "Too short.",
        generate_text(0),
        generate_text(1) + "\n" + generate_text(0),
        generate_text(0).replace("\n", " "),
        secret_template.format("9c41f07be2d85a36170cd4e9b8f25a6037d1ce48"),
    ]
    make_documents(spark, *texts).write.parquet(f"{tmp_path}/documents.parquet")

    def fail_first_attempt() -> bool:
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This failure is made up for the test.")
        return True

    flaky_udf = udf(fail_first_attempt, "boolean").asNondeterministic()
    original_stage = Workspace.stage
    with patch.object(
        Workspace,
        "stage",
        lambda workspace, df: original_stage(workspace, df.filter(flaky_udf())),
    ):
        pieces = corpus_pipeline.run(spark, str(tmp_path))

    tokenizer = tokenizers.Tokenizer.from_file(str(tokenizer_dir / BYTE_BPE_FILE))
    token_ids_by_doc = {}
    for piece in pieces.orderBy("doc_id", "start").collect():
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == {
        0: generate_text(0),
        3: generate_text(1),
        5: secret_template.format("[SECRET]"),
    }


def test_stages_preserve_columns_for_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark).selectExpr(
        "*", "bigint(length(text)) AS n_chars", "'own' AS n_lines", "'own' AS findings"
    )
    with Workspace(spark) as workspace:
        for _, stage in corpus_pipeline.STAGES[:-1]:
            result = workspace.stage(stage(spark, docs, ""))
            assert result.dtypes == docs.dtypes
            assert result.filter(
                "n_chars != length(text) OR n_lines != findings"
            ).isEmpty()
            assert_columns_preserved(result)
            assert stage(spark, workspace.stage(docs.limit(0)), "").isEmpty()
