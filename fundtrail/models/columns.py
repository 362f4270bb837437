"""Classify columns as position fields from their values, to suggest mappings for unknown headers.

Headers only supply the training labels. The features are a profile of each column's cells: their
text format, the magnitude of their numbers, and how those numbers relate to the rest of the row.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    get,
    lit,
    posexplode,
    to_date,
    transform,
)

from fundtrail.functions.amounts import parse_amount
from fundtrail.functions.text import null_if_missing, trim_whitespace
from fundtrail.models.training import repartition_deterministically
from fundtrail.operators.conform import TABLE_KEY, flatten_headers, resolve_aliases
from fundtrail.schemas import POSITION_FIELDS
from fundtrail.sources.documents import repartition_if_skewed
from fundtrail.storage.workspace import materialize

CLASSES = [*POSITION_FIELDS, "other"]
COLUMN_KEY = (*TABLE_KEY, "col_idx")

# Aggregates over a column's non-missing cells. ``scale`` is a number's order of magnitude, and
# ``below_top`` is its distance from the row's largest, which is nearly constant for weight columns.
FEATURES = (
    "count(number) / count(*)",
    "avg(length(text))",
    "avg(int(contains(text, '%')))",
    "avg(int(contains(text, '$')))",
    "avg(int(contains(text, ' ')))",
    "avg(int(text RLIKE '[A-Za-z]'))",
    "avg(int(text RLIKE '[a-z]'))",
    "avg(int(text RLIKE '[0-9]'))",
    "avg(int(number = rint(number)))",
    "int(min(hash(text)) = max(hash(text)))",
    "avg(scale)",
    "stddev_pop(scale)",
    "max(scale)",
    "log10(sum(abs(number)))",
    "avg(below_top)",
    "stddev_pop(below_top)",
    "avg(int(below_top = 0))",
    "avg(int(number = row_idx + 1))",
    "try_divide(covar_pop(scale, scale + below_top), var_pop(scale + below_top) + 0.001)",
)
# Sentinel for a feature that does not apply, such as the scale of a non-numeric column.
NOT_APPLICABLE = -9


def predict_fields(
    raw_tables: DataFrame, raw_rows: DataFrame, cutoff: date, seed: int = 7
) -> DataFrame:
    """Train on complete tables received before ``cutoff`` and classify all later columns."""
    profiles = materialize(_labelled_column_profiles(raw_tables, raw_rows))
    profiles = profiles.withColumn("features", array_to_vector("profile"))
    is_before_cutoff = to_date("received_at") < cutoff
    train_df = profiles.filter(is_before_cutoff & col("is_complete")).withColumn(
        "label", array_position(lit(CLASSES), col("known_field")) - 1
    )
    scoring_df = profiles.filter(~is_before_cutoff)
    if n_examples := train_df.count():
        classifier = RandomForestClassifier(numTrees=20, maxDepth=7, seed=seed)
        scoring_df = classifier.fit(
            repartition_deterministically(train_df, n_examples, *COLUMN_KEY)
        ).transform(scoring_df)
        predicted_field = get(lit(CLASSES), col("prediction").cast("int"))
    else:
        predicted_field = lit("other")
    return scoring_df.select(
        *COLUMN_KEY, "known_field", predicted_field.alias("predicted_field")
    )


def _labelled_column_profiles(raw_tables: DataFrame, raw_rows: DataFrame) -> DataFrame:
    """Return the ``known_field`` label and ``profile`` of each column of every non-empty table."""
    when_clauses = " ".join(
        f"WHEN {field}_col THEN '{field}'" for field in POSITION_FIELDS
    )
    return (
        resolve_aliases(flatten_headers(raw_tables))
        .join(raw_rows.select(*TABLE_KEY).distinct(), list(TABLE_KEY), "left_semi")
        .select("*", posexplode("headers").alias("col_idx", "header"))
        .join(
            _compute_profiles(repartition_if_skewed(raw_rows)), list(COLUMN_KEY), "left"
        )
        .selectExpr(
            *COLUMN_KEY,
            "received_at",
            "size(missing) = 0 AS is_complete",
            f"CASE col_idx {when_clauses} ELSE 'other' END AS known_field",
            f"coalesce(profile, array_repeat({NOT_APPLICABLE}D, {len(FEATURES)})) AS profile",
        )
    )


def _compute_profiles(raw_rows: DataFrame) -> DataFrame:
    # Round so that results do not depend on floating-point summation order.
    feature_exprs = (
        f"coalesce(round(double({sql}), 4), {NOT_APPLICABLE})" for sql in FEATURES
    )
    return (
        raw_rows.withColumn("numbers", transform("cells", parse_amount))
        .withColumn("top", expr("array_max(transform(numbers, number -> abs(number)))"))
        .selectExpr(
            *TABLE_KEY,
            "row_idx",
            "top",
            "numbers",
            "posexplode(cells) AS (col_idx, cell)",
        )
        .withColumns(
            {
                "text": trim_whitespace(null_if_missing(col("cell"))),
                "number": expr("numbers[col_idx]"),
            }
        )
        .filter("text IS NOT NULL")
        .withColumn("scale", expr("log10(abs(number))"))
        .withColumn("below_top", expr("log10(top) - scale"))
        .groupBy(*COLUMN_KEY)
        .agg(expr(f"array({', '.join(feature_exprs)}) AS profile"))
    )
