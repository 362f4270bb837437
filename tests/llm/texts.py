"""Synthetic text and the edge-case rows that every operator must handle."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

SYLLABLES = (
    "ka lo mi ren sto va dul pe ari tho un bel cor fi gna es ost tri wen ya".split()
)
WORDS = [*SYLLABLES, *(a + b for a in SYLLABLES for b in SYLLABLES)]
WORDS += [word + suffix for suffix in SYLLABLES[:6] for word in WORDS[20:]]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc own_0 _route spans start end digest lines kept count term fingerprint component first "
    "score ids partition base script values gaps path block shard row token text_hash a.b`c"
).split()


def generate_text(seed: int, n_words: int = 120, words_per_line: int = 15) -> str:
    """Generate lines of synthetic words with a Zipf-like frequency distribution."""
    words = Random(seed).choices(
        WORDS, [1 / (rank + 8) for rank in range(len(WORDS))], k=n_words
    )
    lines = (
        words[start : start + words_per_line]
        for start in range(0, n_words, words_per_line)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (
        5,
        "İstanbul STRASSE ß\u00a0x\u2003y 日本語のテキスト 🙂🙂 e\u0301 \x00 ▁ <|endoftext|> </s>",
    ),
    (6, generate_text(6)),
    (6, generate_text(6)),
    (7, generate_text(6)),
    (8, generate_text(8)),
    (8, generate_text(9)),
    (None, generate_text(10)),
    (None, None),
    (-(2**63), "The  least\r\n\r\nid,   spaced. "),
    (2**63 - 1, generate_text(11, 60_000)),
    (12, "x" * 30_000),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows)


def make_documents(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return documents(spark, enumerate(texts))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of ``EDGE_CASE_ROWS`` with an extra column per conflicting name."""
    return documents(spark, EDGE_CASE_ROWS).select(
        "*", *(lit("x").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_columns_preserved(result: DataFrame) -> None:
    """Assert that every column in ``CONFLICTING_COLUMNS`` is passed through unchanged."""
    table = result.toArrow()
    assert all(set(table[name].to_pylist()) == {"x"} for name in CONFLICTING_COLUMNS)


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").to_view("documents")
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
