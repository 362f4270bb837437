"""Execution plan tests: skew handling, parallelism, pushdown and avoiding Python UDFs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode_outer, spark_partition_id
from fundtrail.analytics.history import change_log
from fundtrail.operators import cleaning, diffing, ranking, snapshots
from fundtrail.operators.joins import join_many_to_many
from fundtrail.operators.snapshots import comparison_pairs, latest_snapshots
from fundtrail.queries.catalog import QUERIES
from fundtrail.sources import archive, captures
from tests.support import make_timestamp, day, make_df, collect_sorted_rows, settings

NUM_ROWS = 120_000

# Simulate cluster-scale data: disable automatic broadcast joins and target 20 kB partitions.
SCALED_DOWN_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    ranking.HOT_GROUP_ROWS_KEY: 1000,
}


@pytest.fixture
def skewed(spark):
    """Yield holdings for two dates, with a third of the rows in a single fund."""
    with settings(spark, SCALED_DOWN_SPARK_CONF):
        yield spark.range(NUM_ROWS, numPartitions=16).selectExpr(
            "if(id % 3 = 0, 'HOT', concat('F', id DIV 60)) AS fund",
            "date_add(DATE '2024-01-02', int(id % 2)) AS as_of_date",
            "concat('T', id DIV 6, '.', id % 3) AS ticker",
            "md5(string(id)) AS name",
            "double(id) AS shares",
            "double(id % 7) AS market_value",
            "double(NULL) AS weight",
        )


def get_executed_plan(df: DataFrame) -> str:
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().split("== Initial Plan ==")[0]


def largest_task_share(df: DataFrame) -> float:
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


HOT_KEY_JOBS = {
    "latest snapshots": latest_snapshots,
    "change log": change_log,
    "diff of pairs": lambda holdings: diffing.diff_snapshots(
        holdings, comparison_pairs(holdings)
    ),
    "cleaning": lambda df: cleaning.clean_loads(
        df.withColumn("line_no", df.shares), ["fund"]
    ),
}


@pytest.mark.parametrize("job", HOT_KEY_JOBS)
def test_skewed_fund_is_split_across_tasks(skewed, job):
    result = HOT_KEY_JOBS[job](skewed)
    assert "skew=true" in get_executed_plan(result)
    assert largest_task_share(result) < 0.1


def test_row_number_splits_hot_group_with_many_ties(skewed):
    numbered = ranking.with_row_number(
        skewed, ["fund"], [desc("market_value"), "name"], "n"
    )
    assert largest_task_share(numbered) < 0.1
    hot_rows = collect_sorted_rows(
        numbered.filter("fund = 'HOT'").selectExpr("-market_value", "name", "n")
    )
    assert [n for *_, n in hot_rows] == list(range(1, NUM_ROWS // 3 + 1))


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: ranking.with_row_number(df, ["kind"], [desc("id")], "n"),
        lambda df: ranking.with_lag_columns(df, ["kind"], ["id"], {"before": "id"}),
        lambda df: ranking.with_group_median(df, ["kind"], "id"),
    ],
    ids=["numbers", "previous", "medians"],
)
def test_splitting_groups_preserves_results_including_null_keys(spark, operator):
    df = spark.range(50).selectExpr("nullif(id % 3, 0) AS kind", "id")
    expected = collect_sorted_rows(operator(df))
    with settings(spark, {**SCALED_DOWN_SPARK_CONF, ranking.HOT_GROUP_ROWS_KEY: 2}):
        assert collect_sorted_rows(operator(df)) == expected


@pytest.mark.parametrize("n", [3, 2000])
def test_top_n_avoids_full_sort_of_hot_group(skewed, n):
    top_df = ranking.top_n_per_group(skewed, ["fund"], ["shares"], n, "place")
    assert collect_sorted_rows(top_df.filter("fund = 'HOT'"), "place", "shares") == [
        (k + 1, 3 * k) for k in range(n)
    ]
    assert re.search(r"WindowGroupLimit .*Partial|_slice", get_executed_plan(top_df))


def test_many_to_many_join_splits_hot_key_across_tasks(skewed):
    left = skewed.sparkSession.range(5).selectExpr("'HOT' AS fund", "id")
    joined = join_many_to_many(
        left, skewed.select("fund", "shares"), ["fund"], "shares"
    )
    assert joined.count() == 5 * NUM_ROWS // 3
    assert largest_task_share(joined) < 0.1


@pytest.mark.parametrize("splits_per_core", [1, 17])
def test_large_file_is_parsed_in_parallel(spark, splits_per_core):
    num_splits = splits_per_core * spark.sparkContext.defaultParallelism
    files = spark.range(1, numPartitions=num_splits).selectExpr(
        "'F/huge.csv' AS file_path",
        r"""binary(repeat('a,"b\nc"\n', 600001 + id)) AS content""",
    )
    records = archive.scan_csv(files)
    assert records.selectExpr("count(DISTINCT row_idx)", "max(row_idx)").first() == (
        600001,
        600000,
    )
    assert largest_task_share(records) <= 3 / spark.sparkContext.defaultParallelism


def test_large_captured_feed_is_parsed_in_parallel(spark):
    runs = make_df(
        spark, "capture_runs", [(0, make_timestamp(1), "https://f.example/", "F", None)]
    )
    feed = spark.range(1).selectExpr(
        "id AS capture_id",
        "'feed' AS kind",
        "true AS ok",
        r"""concat('Name,Account\n', repeat('"b\nc",f\nd,G\n', int(200000 + id))) AS body""",
    )
    records = captures.filter_feed_by_fund(runs, feed)
    assert records.selectExpr("count(DISTINCT row_idx)", "max(row_idx)").first() == (
        200000,
        399999,
    )
    for df in (
        records,
        captures.read_run_documents(runs, feed).select(explode_outer("rows")),
    ):
        assert largest_task_share(df) <= 3 / spark.sparkContext.defaultParallelism


@pytest.mark.parametrize(
    "name",
    [
        "scan_csv",
        "extract_csv_links",
        "filter_feed_by_fund",
        "content_dates",
        "format_report",
    ],
)
def test_text_processing_runs_in_jvm(spark, odd_dir, name):
    plan = QUERIES[name](spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    ("name", "column"),
    [("diff_snapshots", "ticker"), ("choose_sources", "body"), ("scan_csv", "content")],
)
def test_large_table_is_scanned_once(spark, odd_dir, name, column):
    plan = QUERIES[name](spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(rf"FileScan parquet \[[^\]]*\b{column}#", plan)) == 1


def test_filters_and_projections_are_pushed_down(spark, odd_dir):
    assert "EqualTo(as_of_date,2024-05-31)" in get_executed_plan(
        QUERIES["scan_snapshot"](spark, odd_dir)
    )
    assert "struct<file_path:string>" in get_executed_plan(
        QUERIES["filename_dates"](spark, odd_dir)
    )
