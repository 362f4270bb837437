"""Cleaning rules shared by all sources.

*Lines* contain the five position fields as strings, a ``line_no`` and the key columns of their
*load*: one fund's snapshot from one source, which succeeds or fails as a whole. The rules, in order:

1. Trim and upper-case the ticker; drop total, footnote and blank lines.
2. Trim the name; replace a missing name with a placeholder.
3. Parse shares, market value and weight as amounts.
4. Impute missing weights from the load's total market value.
5. Drop lines that still have a null amount.
6. Fail the whole load if any remaining line has an empty name.
7. Deduplicate by ticker, keeping the last line; amounts are not summed.

No rule collects a whole load into one task: totals and verdicts are aggregated and joined back.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    isnull,
    lit,
    upper,
    when,
)

from fundtrail.functions.amounts import parse_amount, stable_sum
from fundtrail.functions.text import MISSING_TOKENS, null_if_missing, trim_whitespace
from fundtrail.operators.joins import skew_aware_join
from fundtrail.operators.ranking import top_n_per_group
from fundtrail.schemas import AMOUNT_COLUMNS

# Cleaned tickers that mark a non-position line, and the placeholder for a missing name.
JUNK_TICKERS = ("NAN", "TOTAL")
MISSING_NAME = "nan"

IMPUTED_WEIGHT_EXPR = "coalesce(weight, try_divide(market_value, total_value) * 100)"
# Conditions for a complete line, depending on whether its load has a total to impute weights from.
PRICED_CONDITION = (
    "ticker IS NOT NULL AND shares IS NOT NULL AND market_value IS NOT NULL"
)
COMPLETENESS_CONDITIONS = {
    "imputing": PRICED_CONDITION,
    "as_supplied": f"{PRICED_CONDITION} AND weight IS NOT NULL",
}


@dataclass(frozen=True)
class SentinelValues:
    """Strings that have a special meaning in tickers and names.

    The defaults drop a real ticker ``NA`` or ``NAN``; remove it from these lists to keep it.
    """

    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    junk_tickers: tuple[str, ...] = JUNK_TICKERS
    unnamed: str = MISSING_NAME


DEFAULT_SENTINELS = SentinelValues()


def clean_identifiers(
    lines: DataFrame, sentinels: SentinelValues = DEFAULT_SENTINELS
) -> DataFrame:
    """Trim the ticker and name, upper-case the ticker, and set it to null on junk lines."""
    ticker, name = (
        trim_whitespace(null_if_missing(col(field), sentinels.missing_tokens))
        for field in ("ticker", "name")
    )
    return lines.withColumns(
        {"ticker": upper(ticker), "name": coalesce(name, lit(sentinels.unnamed))}
    ).withColumn(
        "ticker", null_if_missing(col("ticker"), ("", *sentinels.junk_tickers))
    )


def parse_amounts(
    lines: DataFrame, columns: Sequence[str] = AMOUNT_COLUMNS
) -> DataFrame:
    """Parse accounting-formatted string columns as numbers; unparseable values become null."""
    return lines.withColumns({column: parse_amount(column) for column in columns})


def parse_lines(
    lines: DataFrame, sentinels: SentinelValues = DEFAULT_SENTINELS
) -> DataFrame:
    """Parse every field without dropping any lines. The later steps expect parsed lines."""
    return parse_amounts(clean_identifiers(lines, sentinels))


def drop_junk_rows(lines: DataFrame) -> DataFrame:
    """Drop total, footnote and blank lines. Matching is exact, so ``TOTALS`` is kept."""
    return lines.filter("ticker IS NOT NULL")


def aggregate_by_ticker(
    lines: DataFrame, load: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate lines to one row per load and ticker, adding any ``extra_aggs``.

    Junk lines are grouped under a null ticker. This is the only shuffle of the lines: both
    ``validate_aggregated_loads`` and ``positions`` use its output. Whether a line without a weight
    is complete depends on its load's total, which is not known yet, so the counts and the last line
    are computed for both ``COMPLETENESS_CONDITIONS``.
    """
    line_struct = f"struct(line_no, name, {', '.join(AMOUNT_COLUMNS)})"
    agg_templates = {
        "n_complete": "count_if({})",
        "n_invalid": "count_if({} AND name = '')",
        "last": f"max(if({{}}, {line_struct}, NULL))",
    }
    return lines.groupBy(*load, "ticker").agg(
        expr("count(line_no) AS n_lines"),
        stable_sum(expr("if(ticker IS NULL, NULL, market_value)")).alias("value"),
        *(
            expr(f"{template.format(condition)} AS {name}_{case}")
            for name, template in agg_templates.items()
            for case, condition in COMPLETENESS_CONDITIONS.items()
        ),
        *extra_aggs,
    )


def positions(
    ticker_aggs: DataFrame, loads: DataFrame, load: Sequence[str]
) -> DataFrame:
    """Return the last complete line of each aggregated ticker in ``loads``, with its load's columns."""
    return (
        skew_aware_join(
            ticker_aggs.select(
                *load, "ticker", *(f"last_{c}" for c in COMPLETENESS_CONDITIONS)
            ),
            loads,
            load,
        )
        .withColumn("last", expr(_imputation_switch_expr("last")))
        .filter("last IS NOT NULL")
        .select(*loads.columns, "ticker", "last.*")
        .withColumn("weight", expr(IMPUTED_WEIGHT_EXPR))
    )


def validate_loads(lines: DataFrame, load: Sequence[str]) -> DataFrame:
    """Return one row per load with its ``total_value``, line counts and ``verdict``."""
    return validate_aggregated_loads(aggregate_by_ticker(lines, load), load)


def validate_aggregated_loads(
    ticker_aggs: DataFrame, load: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Like ``validate_loads``, but takes per-ticker aggregates and adds any ``extra_aggs`` per load."""
    count_templates = {
        "n_complete": "sum(n_complete_{0})",
        "n_invalid": "sum(n_invalid_{0})",
        "n_positions": "count_if(n_complete_{0} > n_invalid_{0})",
    }
    load_stats = (
        ticker_aggs.groupBy(*load)
        .agg(
            expr("sum(n_lines) AS n_lines"),
            expr("sum(if(ticker IS NULL, 0, n_lines)) AS n_kept"),
            stable_sum("value").alias("total_value"),
            *(
                expr(f"{template.format(case)} AS {name}_{case}")
                for name, template in count_templates.items()
                for case in COMPLETENESS_CONDITIONS
            ),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
        .selectExpr(
            "*",
            *(f"{_imputation_switch_expr(name)} AS {name}" for name in count_templates),
        )
    )
    return load_stats.selectExpr(
        *load,
        "total_value",
        "n_lines",
        "n_lines - n_kept AS n_junk",
        "n_kept - n_complete AS n_incomplete",
        "n_invalid",
        "n_complete - n_invalid AS n_valid",
        "n_positions",
        """CASE WHEN n_invalid > 0 THEN 'invalid_record'
                WHEN n_complete = 0 THEN 'nothing_to_load'
                ELSE 'valid' END AS verdict""",
        *extra_aggs,
    )


def impute_weights(
    lines: DataFrame, loads: DataFrame, load: Sequence[str]
) -> DataFrame:
    """Join lines to ``loads`` and impute null weights from ``total_value``, flagged as ``imputed``.

    Supplied weights are never rescaled, and a zero total leaves the weight null.
    """
    return skew_aware_join(lines, loads, load).withColumns(
        {"imputed": isnull("weight"), "weight": expr(IMPUTED_WEIGHT_EXPR)}
    )


def drop_incomplete_rows(lines: DataFrame) -> DataFrame:
    """Drop lines with null shares, market value or weight. Zero and negative values are kept."""
    return lines.filter(_is_complete())


def dedupe_positions(lines: DataFrame, load: Sequence[str]) -> DataFrame:
    """Deduplicate by load and ticker, keeping the last line."""
    return top_n_per_group(lines, [*load, "ticker"], [desc("line_no")], 1, "_nth").drop(
        "_nth"
    )


def select_complete_lines(
    lines: DataFrame, loads: DataFrame, load: Sequence[str]
) -> DataFrame:
    """Return the lines of ``loads`` that pass rules 1 to 5, with their load's columns."""
    return drop_incomplete_rows(impute_weights(drop_junk_rows(lines), loads, load))


def clean_loads(lines: DataFrame, load: Sequence[str]) -> DataFrame:
    """Return the positions of all valid loads. ``lines`` is read twice, so stage it first."""
    valid_loads = (
        validate_loads(lines, load)
        .filter("verdict = 'valid'")
        .select(*load, "total_value")
    )
    return dedupe_positions(
        select_complete_lines(lines, valid_loads, load), load
    ).select(*lines.columns)


def discarded_lines(lines: DataFrame, load: Sequence[str]) -> DataFrame:
    """Return every line that ``clean_loads`` drops, with the first ``reason`` that applies."""
    loads = validate_loads(lines, load).select(*load, "total_value", "verdict")
    flagged_lines = impute_weights(lines, loads, load).withColumn(
        "reason",
        when(isnull("ticker"), "junk_ticker")
        .when(~_is_complete(), "incomplete")
        .when(col("name") == "", "empty_name")
        .when(col("verdict") == "invalid_record", "load_failed"),
    )
    valid_lines = flagged_lines.filter("reason IS NULL")
    duplicate_tickers = (
        valid_lines.groupBy(*load, "ticker")
        .agg(count("*").alias("n_lines"), F.max("line_no").alias("last_line_no"))
        .filter("n_lines > 1")
    )
    superseded_lines = (
        skew_aware_join(valid_lines, duplicate_tickers, [*load, "ticker"])
        .filter("line_no < last_line_no")
        .select(*lines.columns, lit("repeated_ticker").alias("reason"))
    )
    return (
        flagged_lines.filter("reason IS NOT NULL")
        .select(*lines.columns, "reason")
        .unionByName(superseded_lines)
    )


def _imputation_switch_expr(name: str) -> str:
    return f"if(total_value != 0, {name}_imputing, {name}_as_supplied)"


def _is_complete() -> Column:
    return expr(" AND ".join(f"{amount} IS NOT NULL" for amount in AMOUNT_COLUMNS))
