"""Detect anomalous snapshots by comparing their changes with a per-fund baseline.

Fixed rules apply one threshold to all funds, but a change that is routine for a high-turnover fund
is anomalous for an index fund. Each fund therefore gets its own baseline for every signal: a median
and a median absolute deviation (MAD), both of which are robust to bad loads in its history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, expr, inline_outer, lag, median, when

from fundtrail.operators.diffing import diff_consecutive, diff_snapshots
from fundtrail.operators.joins import skew_aware_join
from fundtrail.schemas import PAIR_KEY
from fundtrail.storage.workspace import Workspace, materialize

# Signal name -> (aggregate expression over a diff, minimum spread).
# Trading and price moves accumulate over time, so they are divided by the square root of the days.
SIGNALS = {
    "position_count": ("ln(count(end_shares) / count(start_shares))", 0.04),
    "assets": (
        "ln((sum(abs(end_market_value)) + 1) / (sum(abs(start_market_value)) + 1)) / sqrt(days)",
        0.02,
    ),
    "weight_sum": (
        "ln((sum(abs(end_weight)) + 1) / (sum(abs(start_weight)) + 1))",
        0.02,
    ),
    "replaced_positions": ("avg(int(status != 'changed')) / sqrt(days)", 0.04),
    "frozen_values": ("avg(int(status = 'changed' AND market_value_delta = 0))", 0.05),
    "price_level": ("zeroifnull(avg(ln(price_ratio))) / sqrt(days)", 0.02),
}

# Scale factor that converts a MAD to an estimate of a normal distribution's standard deviation.
MAD_TO_SIGMA = 1.4826
# Number of changes at which a fund's own baseline and the pooled baseline have equal weight.
PRIOR_CHANGES = 5
ANOMALY_THRESHOLD = 8.0


def snapshot_anomalies(
    holdings: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return the ``anomaly_score`` of each snapshot that has a previous snapshot.

    The score is the largest absolute robust z-score of any signal, and ``main_signal`` names that
    signal. A good snapshot that follows a bad one scores just as high, so it is also compared with
    the snapshot before the bad one. If that score is below ``threshold``, the snapshot is marked
    ``is_recovery`` and is not flagged as an anomaly.
    """
    exceeds_threshold = col("anomaly_score") >= threshold
    fund_window = Window.partitionBy("fund").orderBy("end_date")
    with Workspace(holdings.sparkSession) as workspace:
        signals = workspace.stage(_compute_signals(diff_consecutive(holdings)))
        baselines = workspace.stage(_fit_baselines(signals))
        scored = workspace.stage(
            _score_signals(signals, baselines).withColumn(
                "before_bad",
                when(
                    exceeds_threshold,
                    lag(when(exceeds_threshold, col("start_date"))).over(fund_window),
                ),
            )
        )
        recheck_pairs = scored.filter("before_bad IS NOT NULL").selectExpr(
            "fund", "before_bad AS start_date", "end_date"
        )
        recovery_flags = _score_signals(
            _compute_signals(diff_snapshots(holdings, recheck_pairs)), baselines
        ).select("fund", "end_date", (~exceeds_threshold).alias("is_recovery"))
        return materialize(
            scored.join(recovery_flags, ["fund", "end_date"], "left")
            .fillna(False, ["is_recovery"])
            .select(
                "fund",
                col("end_date").alias("as_of_date"),
                col("start_date").alias("previous_date"),
                "anomaly_score",
                "main_signal",
                "is_recovery",
                (exceeds_threshold & ~col("is_recovery")).alias("is_anomaly"),
            )
        )


def _compute_signals(diff: DataFrame) -> DataFrame:
    """Aggregate a diff to one row per snapshot pair and signal."""
    price_ratio = (
        "try_divide(end_market_value * start_shares, start_market_value * end_shares)"
    )
    signal_structs = ", ".join(
        f"named_struct('signal', '{name}', 'value', round({sql}, 6), 'least_spread', {min_spread}D)"
        for name, (sql, min_spread) in SIGNALS.items()
    )
    return (
        diff.selectExpr(
            "*",
            f"{price_ratio} AS price_ratio",
            "datediff(end_date, start_date) AS days",
        )
        .groupBy(*PAIR_KEY, "days")
        .agg(expr(f"array({signal_structs}) AS signals"))
        .select(*PAIR_KEY, inline_outer("signals"))
    )


def _fit_baselines(signals: DataFrame) -> DataFrame:
    """Estimate the baseline ``level`` and ``spread`` for each fund and signal.

    Estimates for funds with little history are shrunk towards the average of all funds.
    """
    signal_window = Window.partitionBy("fund", "signal")
    fund_stats = (
        signals.withColumn("own_level", median("value").over(signal_window))
        .groupBy("fund", "signal", "least_spread", "own_level")
        .agg(
            count("*").alias("n_changes"),
            (MAD_TO_SIGMA * expr("median(abs(value - own_level))")).alias("own_spread"),
        )
    )
    pooled_stats = fund_stats.groupBy("signal").agg(
        avg("own_level").alias("pooled_level"), avg("own_spread").alias("pooled_spread")
    )
    fund_weight = f"n_changes / (n_changes + {PRIOR_CHANGES})"
    level, spread = (
        f"{fund_weight} * own_{name} + (1 - {fund_weight}) * pooled_{name}"
        for name in ("level", "spread")
    )
    return skew_aware_join(fund_stats, pooled_stats, ["signal"]).selectExpr(
        "fund",
        "signal",
        f"{level} AS level",
        f"greatest({spread}, least_spread) AS spread",
    )


def _score_signals(signals: DataFrame, baselines: DataFrame) -> DataFrame:
    abs_z_score = "round(abs(value - level) / spread, 4)"
    return (
        skew_aware_join(signals, baselines, ["fund", "signal"])
        .groupBy(*PAIR_KEY)
        .agg(
            expr(
                f"max(struct({abs_z_score} AS anomaly_score, signal AS main_signal)) AS worst"
            )
        )
        .select(*PAIR_KEY, "worst.*")
    )
