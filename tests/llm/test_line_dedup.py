"""Tests for sliding-window line deduplication, compared with a sequential reference."""

from __future__ import annotations

from random import Random

import pytest

from fundtrail.llm.line_dedup import remove_repeated_lines
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    make_edge_case_documents,
)
from tests.support import assert_rows_equal, collect_sorted_rows


def reference_dedup_lines(texts: list[str], window_size: int) -> list[str]:
    seen, cleaned = set(), []
    for lines in (text.split("\n") for text in texts):
        duplicate_indices = set()
        for start in range(len(lines) - window_size + 1):
            window = tuple(lines[start : start + window_size])
            if window in seen and "".join(window).strip():
                duplicate_indices.update(range(start, start + window_size))
            seen.add(window)
        cleaned.append(
            "\n".join(
                line for i, line in enumerate(lines) if i not in duplicate_indices
            )
        )
    return cleaned


def test_removes_overlapping_duplicate_windows_and_keeps_short_matches(spark):
    texts = ["a b c d e", "x a b c d y c d e", "a b z d e", "q q q q q", "a b"]
    cleaned = remove_repeated_lines(
        make_documents(spark, *(text.replace(" ", "\n") for text in texts))
    )
    assert collect_sorted_rows(cleaned) == [
        (0, "a\nb\nc\nd\ne", 5, 0),
        (1, "x\ny", 9, 7),
        (2, "a\nb\nz\nd\ne", 5, 0),
        (3, "q", 5, 4),
        (4, "a\nb", 2, 0),
    ]


@pytest.mark.parametrize("size", [1, 3])
def test_random_lines_match_sequential_reference(spark, at_scale, size):
    rng = Random(size)
    lines = ["", " ", "a", "A", "b", "ab", "é", "c\r"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(150)]
    cleaned = remove_repeated_lines(make_documents(spark, *texts), size)
    assert collect_sorted_rows(cleaned, "doc_id", "text") == list(
        enumerate(reference_dedup_lines(texts, size))
    )


def test_edge_cases_deduplicate_only_the_copy_with_a_different_id(spark):
    cleaned = remove_repeated_lines(make_edge_case_documents(spark))
    expected = [(n, "" if n == 7 else text or "") for n, text in EDGE_CASE_ROWS]
    assert_rows_equal(cleaned["doc_id", "text"], expected)
    assert_columns_preserved(cleaned)
    assert remove_repeated_lines(make_documents(spark)).isEmpty()
