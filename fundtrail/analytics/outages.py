"""Detect outages: periods when a fund's page could not be scraped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by, when

from fundtrail.operators.joins import skew_aware_join, get_max_group_size
from fundtrail.operators.ranking import with_row_number
from fundtrail.sources.captures import get_successful_pages


def page_states(runs: DataFrame, captures: DataFrame) -> DataFrame:
    """Flag each run with ``page_ok``, which is false for a failed page even if the feed worked."""
    return runs.join(
        get_successful_pages(captures).select("capture_id", "ok"), "capture_id", "left"
    ).selectExpr("page_url", "capture_id", "started_at", "ok IS NOT NULL AS page_ok")


def page_outages(states: DataFrame) -> DataFrame:
    """Group each page's consecutive failed runs into outages, with the recovery time if any.

    Each row of ``states`` represents ``n_runs`` runs with the same status, from ``capture_id`` to
    ``last_capture_id``.
    """
    max_group_size = get_max_group_size(states, ["page_url"])
    numbered = with_row_number(
        states, ["page_url"], ["capture_id"], "run_no", max_group_size
    )
    numbered = with_row_number(
        numbered, ["page_url", "page_ok"], ["capture_id"], "alike_no", max_group_size
    )
    # Gaps and islands: an outage and its recovery run have the same number of prior successes.
    prior_successes = expr("if(page_ok, alike_no - 1, run_no - alike_no)")
    return (
        numbered.groupBy("page_url", prior_successes.alias("good_before"))
        .agg(
            F.min("capture_id").alias("first_capture_id"),
            min_by("started_at", "capture_id").alias("began_at"),
            expr("sum(if(page_ok, 0, n_runs)) AS n_runs"),
            expr("max(if(page_ok, started_at, NULL)) AS recovered_at"),
            expr("max(if(page_ok, NULL, last_capture_id)) AS last_capture_id"),
            expr("max(if(page_ok, capture_id, NULL)) AS recovered_id"),
        )
        .filter("n_runs > 0")
        .drop("good_before")
    )


def reprocessing_start_ids(outages: DataFrame, new_states: DataFrame) -> DataFrame:
    """Return the first capture id to reprocess (``since``) for each page with new runs."""
    earliest_new_ids = new_states.groupBy("page_url").agg(
        F.min("capture_id").alias("earliest")
    )
    is_within_outage = col("earliest").between(
        col("first_capture_id"), col("last_capture_id")
    )
    start_id = when(is_within_outage, col("first_capture_id")).otherwise(
        col("earliest")
    )
    joined = skew_aware_join(earliest_new_ids, outages, ["page_url"], "left")
    return joined.groupBy("page_url").agg(F.min(start_id).alias("since"))


def extend_outages(
    outages: DataFrame, states: DataFrame, start_ids: DataFrame
) -> DataFrame:
    """Incrementally update outages, combining those before ``since`` with the runs from then on.

    An outage still open at ``since`` is carried forward as one pre-aggregated row, so the cost
    depends only on the new runs, even for a page that has been down for years.
    """
    prior_outages = skew_aware_join(outages, start_ids, ["page_url"]).filter(
        "first_capture_id < since"
    )
    has_ended = expr("coalesce(recovered_id < since, false)")
    open_outages = prior_outages.filter(~has_ended).selectExpr(
        "page_url", "first_capture_id", "began_at", "false", "n_runs", "last_capture_id"
    )
    runs = (
        skew_aware_join(states, start_ids, ["page_url"])
        .filter("capture_id >= since")
        .selectExpr(
            *("page_url", "capture_id", "started_at", "page_ok"),
            *("1L AS n_runs", "capture_id AS last_capture_id"),
        )
    )
    return page_outages(runs.union(open_outages)).unionByName(
        prior_outages.filter(has_ended).drop("since")
    )
