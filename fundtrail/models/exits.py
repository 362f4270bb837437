"""Predict which positions a fund is about to exit.

Funds tend to wind a position down over several snapshots, so the main signal is how much of it
was just sold. To avoid leakage, features only use data up to and including the position's date.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, isnull, lag, lit, struct, when

from fundtrail.models.training import repartition_deterministically
from fundtrail.operators.diffing import position_history
from fundtrail.operators.snapshots import position_window
from fundtrail.schemas import SNAPSHOT_KEY
from fundtrail.storage.workspace import Workspace, materialize

# Higher values always make an exit more likely. ``kept`` is the ratio of current to prior shares.
FEATURES = {
    "sold": "1 - greatest(0, least(1, kept))",
    "sold_heavily": "sqrt(0.9 - greatest(0, least(0.9, kept)))",
    "sold_heavily_before": "sqrt(0.9 - greatest(0, least(0.9, kept_before)))",
    "not_added_to": "1 / greatest(1, kept)",
}
# A truncated snapshot looks like hundreds of simultaneous exits. Constraining the coefficients to
# be positive stops that label noise from flipping their signs.
MIN_WEIGHT = 0.01


def exit_probabilities(holdings: DataFrame, cutoff: date) -> DataFrame:
    """Train on positions dated before ``cutoff`` and score those dated on or after it.

    ``exited`` is the actual outcome, and is null in a fund's latest snapshot. Positions whose next
    snapshot is on or after the cutoff are excluded from training, as their outcome was not yet known.
    """
    with Workspace(holdings.sparkSession) as workspace:
        examples = workspace.stage(_build_examples(_with_features(holdings), cutoff))
        log_odds = _fit_log_odds(examples.filter("position IS NULL").drop("position"))
        probability = (1 / (1 + exp(-log_odds))).alias("exit_probability")
        scoring_df = examples.filter("position IS NOT NULL")
        return materialize(scoring_df.select("position.*", probability, "exited"))


def _with_features(holdings: DataFrame) -> DataFrame:
    prior_share_ratio = when(isnull("prior_shares"), 1).otherwise(
        lag("kept").over(position_window())
    )
    return (
        position_history(holdings)
        .withColumn("kept", expr("coalesce(try_divide(shares, prior_shares), 1)"))
        .withColumn("kept_before", prior_share_ratio)
        .selectExpr(
            *SNAPSHOT_KEY,
            "ticker",
            "next_date",
            "if(next_date IS NULL, NULL, is_sold) AS exited",
            *(
                f"rint(100 * double({sql})) / 100 AS {name}"
                for name, sql in FEATURES.items()
            ),
        )
    )


def _build_examples(positions: DataFrame, cutoff: date) -> DataFrame:
    """Return scoring rows keyed by ``position``, and aggregated training rows where it is null.

    Features are rounded to two decimals for both training and scoring. Their low cardinality means
    that any amount of history aggregates to a small table of counts for the optimiser to iterate over.
    """
    is_scored = col("as_of_date") >= cutoff
    position = when(is_scored, struct(*SNAPSHOT_KEY, "ticker")).alias("position")
    eligible_df = positions.filter(is_scored | (col("next_date") < cutoff))
    return eligible_df.groupBy(position, "exited", *FEATURES).count()


def _fit_log_odds(counts: DataFrame) -> Column:
    """Fit a count-weighted logistic regression and return the log odds of an exit as a column."""
    n_examples, n_classes = counts.selectExpr(
        "count(*)", "size(collect_set(exited))"
    ).first()
    if n_classes < 2:
        # Training needs both classes. Fall back to a heuristic: exits are rare and follow large sales.
        return expr("6 * sold + not_added_to - 5")
    train_df = repartition_deterministically(
        counts, n_examples, "exited", *FEATURES
    ).select(
        col("exited").cast("double").alias("label"),
        array_to_vector(array(*FEATURES)).alias("features"),
        "count",
    )
    lower_bounds = Matrices.dense(1, len(FEATURES), [MIN_WEIGHT] * len(FEATURES))
    model = LogisticRegression(
        weightCol="count",
        regParam=1e-4,
        maxIter=30,
        tol=1e-4,
        lowerBoundsOnCoefficients=lower_bounds,
    ).fit(train_df)
    terms = (
        col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)
    )
    return sum(terms, lit(model.intercept))
