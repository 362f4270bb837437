"""Select the load that supplies each snapshot. Rows from different loads are never merged."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc, expr

from fundtrail.operators import cleaning
from fundtrail.operators.joins import skew_aware_join, filter_to_group_max
from fundtrail.operators.ranking import with_lag_columns
from fundtrail.schemas import POSITION_COLUMNS, SNAPSHOT_KEY


@dataclass(frozen=True)
class LoadSpec:
    """Defines how the loads of one source type are identified and ranked.

    ``key`` identifies a load. Among a snapshot's valid loads, the one with the highest value of the
    SQL expression ``precedence`` is selected. ``details`` lists extra columns to report.
    """

    key: tuple[str, ...]
    precedence: str
    details: tuple[str, ...] = ()

    @property
    def labels(self) -> list[str]:
        return list(dict.fromkeys([*self.key, "fund", *self.details]))


@dataclass(frozen=True)
class StagedLoads:
    """A source's aggregated ``tickers`` and its ``loads`` from ``resolve_load_errors``."""

    kind: LoadSpec
    tickers: DataFrame
    loads: DataFrame

    def positions(self, loads: DataFrame) -> DataFrame:
        """Return the cleaned positions of the given loads, with each load's label columns."""
        selected_loads = loads.select(*self.kind.labels, "as_of_date", "total_value")
        positions = cleaning.positions(self.tickers, selected_loads, self.kind.key)
        return positions.select(*dict.fromkeys([*POSITION_COLUMNS, *self.kind.labels]))


def resolve_load_errors(validated: DataFrame, spec: LoadSpec) -> DataFrame:
    """Set each load's ``error`` to the reader error, falling back to its row validation failure.

    A failed load gets a null date and row count, so it never supersedes another load.
    """
    error = expr(
        "coalesce(error, nullif(coalesce(verdict, 'nothing_to_load'), 'valid'))"
    )
    return validated.withColumn("error", error).selectExpr(
        *spec.labels,
        "if(error IS NULL, as_of_date, NULL) AS as_of_date",
        "if(error IS NULL, n_positions, NULL) AS n_rows",
        "total_value",
        "error",
    )


def rank_loads(
    loads: DataFrame, spec: LoadSpec, existing: DataFrame | None = None
) -> DataFrame:
    """Add each load's ``outcome``: ``loaded``, ``superseded`` or ``failed``.

    ``existing`` holds rows from earlier runs to include in the ranking. It must have the columns
    that the precedence expression references.
    """
    ranking_exprs = [*SNAPSHOT_KEY, f"{spec.precedence} AS precedence"]
    candidates = loads.filter("error IS NULL").selectExpr(*ranking_exprs)
    if existing is not None:
        candidates = candidates.unionByName(existing.selectExpr(*ranking_exprs))
    max_precedence = candidates.groupBy(*SNAPSHOT_KEY).agg(
        F.max("precedence").alias("best")
    )
    return skew_aware_join(loads, max_precedence, SNAPSHOT_KEY, "left").selectExpr(
        *loads.columns,
        f"""CASE WHEN error IS NOT NULL THEN 'failed'
                 WHEN {spec.precedence} = best THEN 'loaded'
                 ELSE 'superseded' END AS outcome""",
    )


def build_load_report(ranked: DataFrame, spec: LoadSpec) -> DataFrame:
    """Return one row per load with its outcome and its date and position count, or its error."""
    return ranked.select(*spec.labels, "as_of_date", "n_rows", "outcome", "error")


def get_latest_loads(snapshot_loads: DataFrame) -> DataFrame:
    """Return the deduplicated rows of each snapshot's highest ``load_id``."""
    positions = snapshot_loads.select(*POSITION_COLUMNS, "load_id")
    return filter_to_group_max(positions, SNAPSHOT_KEY, "load_id").distinct()


def build_load_history(snapshot_loads: DataFrame) -> DataFrame:
    """Return one row per validated load with its size and the load that superseded it, if any."""
    loads = snapshot_loads.groupBy("load_id", *SNAPSHOT_KEY).agg(
        count_distinct("ticker").alias("n_rows")
    )
    with_successor = with_lag_columns(
        loads, SNAPSHOT_KEY, [desc("load_id")], {"replaced_by": "load_id"}
    )
    return with_successor.selectExpr(
        *loads.columns,
        "if(replaced_by IS NULL, 'loaded', 'superseded') AS outcome",
        "replaced_by",
    )
