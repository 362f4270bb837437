"""Queries that train and apply a machine learning model in a single call."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundtrail.models import anomalies, columns, exits, styles
from fundtrail.sources.tables import read_table, read_tables


def fund_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster funds into at most eight peer groups."""
    return styles.style_clusters(read_table(spark, data_dir, "holdings"))


def position_exit_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 6, 20)
) -> DataFrame:
    """Predict exit probabilities for positions on or after ``cutoff``, training on earlier ones."""
    return exits.exit_probabilities(read_table(spark, data_dir, "holdings"), cutoff)


def column_field_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 1)
) -> DataFrame:
    """Predict each column's field from its cell values, for raw tables on or after ``cutoff``."""
    return columns.predict_fields(
        *read_tables(spark, data_dir, "raw_tables", "raw_rows"), cutoff
    )


def snapshot_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each snapshot's change is for its fund."""
    return anomalies.snapshot_anomalies(read_table(spark, data_dir, "holdings"))
