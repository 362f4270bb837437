"""Ingest tables extracted from documents by another tool. Each source's positions table is a load."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundtrail.operators import cleaning, conform
from fundtrail.operators.loads import StagedLoads, LoadSpec, resolve_load_errors
from fundtrail.storage.workspace import Workspace

SOURCE_LOAD_SPEC = LoadSpec(key=("source_id",), precedence="source_id")


def stage_raw_table_loads(
    raw_tables_df: DataFrame,
    raw_rows_df: DataFrame,
    sentinels: cleaning.SentinelValues,
    workspace: Workspace,
) -> StagedLoads:
    """Stage each source's positions table, aggregated by ticker, with its validation result.

    The as-of date comes from the table content, falling back to the date the table was received.
    """
    position_tables_df = conform.select_position_tables(
        conform.flatten_headers(raw_tables_df)
    )
    resolved_df = workspace.stage(conform.resolve_aliases(position_tables_df))
    canonical_df = conform.project_canonical(
        resolved_df, raw_rows_df, sentinels.missing_tokens
    )
    lines_df = cleaning.parse_lines(
        canonical_df.withColumnRenamed("row_idx", "line_no"), sentinels
    )
    tickers_df = workspace.stage(
        cleaning.aggregate_by_ticker(lines_df, SOURCE_LOAD_SPEC.key)
    )
    sources_df = conform.content_dates(resolved_df, raw_rows_df).selectExpr(
        "source_id",
        "fund",
        "coalesce(content_date, to_date(received_at)) AS as_of_date",
        "if(size(missing) > 0, 'missing_columns', NULL) AS error",
    )
    validated_df = sources_df.join(
        cleaning.validate_aggregated_loads(tickers_df, SOURCE_LOAD_SPEC.key),
        "source_id",
        "left",
    )
    return StagedLoads(
        SOURCE_LOAD_SPEC,
        tickers_df,
        workspace.stage(resolve_load_errors(validated_df, SOURCE_LOAD_SPEC)),
    )
