"""Deduplicate lines across the corpus using a sliding window, three lines by default.

Single lines repeat by chance, but runs of lines rarely do. Every window of consecutive lines is
hashed, the first occurrence of each hash is kept, and lines covered by later occurrences are
removed. Finding duplicates shuffles only hashes and positions; the text is shuffled at most once,
to be rebuilt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    flatten,
    md5,
    posexplode,
    size,
    split,
    transform,
    unhex,
    when,
    zip_with,
)

from fundtrail.functions.arrays import bind, with_columns_no_pushdown
from fundtrail.llm import corpus, verdicts
from fundtrail.llm.repeats import find_duplicate_occurrences, merge_spans
from fundtrail.storage.workspace import Workspace

WINDOW_LINES = 3


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove duplicate lines from ``text``, and add ``n_lines`` and ``n_removed``.

    Lines are split on ``\\n`` and compared exactly. Occurrences are ordered by id, then by line
    number, so duplicates within a document are removed too. Texts shorter than one window are
    left unchanged, and windows of blank lines are skipped.

    Null text is returned as empty, and null ids sort first. Duplicate rows are all returned, with
    the same result. Extra columns are passed through. Empty input produces empty output.
    """
    with corpus.MetadataStaging(docs) as staging:
        df = verdicts.join_verdicts(
            docs, find_repeated_line_spans(docs, window_lines, staging)
        )
    df = with_columns_no_pushdown(df, {"lines": split("text", "\n")})
    lines = col("lines")
    retained_lines = flatten(
        zip_with(
            array_prepend("spans.end", 0),
            array_append("spans.start", size(lines)),
            lambda start, end: transform(
                array_repeat(start, end - start),
                lambda _, offset: lines[start + offset],
            ),
        )
    )
    return corpus.restore_columns(
        with_columns_no_pushdown(df, {"kept": coalesce(retained_lines, lines)}),
        docs.columns,
        {
            "text": array_join("kept", "\n"),
            "n_lines": size(lines).cast("long"),
            "n_removed": (size(lines) - size("kept")).cast("long"),
        },
    )


def find_repeated_line_spans(
    docs: DataFrame, window_lines: int, staging: Workspace
) -> DataFrame:
    """Return the line ``spans`` covered by duplicate windows, for each ``doc`` that has any."""
    if window_lines < 1:
        raise ValueError("A window must hold a line at least.")
    digests = bind(
        split("text", "\n"), lambda lines: _window_digests(lines, window_lines)
    )
    windows = (
        corpus.select_keyed_texts(docs)
        .select("doc", posexplode(digests).alias("start", "digest"))
        .filter(col("digest").isNotNull())
    )
    duplicates = find_duplicate_occurrences(windows, ["digest"], staging)
    return merge_spans(duplicates.withColumn("end", col("start") + window_lines))


def _window_digests(lines: Column, window_lines: int) -> Column:
    """Return a 128-bit hash of the window starting at each line; null if incomplete or blank."""

    def hash_window(window: Column) -> Column:
        return when(window.rlike(r"\S"), unhex(md5(window)))

    return transform(
        lines,
        lambda _, start: when(
            start + window_lines <= size(lines),
            bind(
                concat_ws(
                    "\n", *(lines[start + offset] for offset in range(window_lines))
                ),
                hash_window,
            ),
        ),
    )
