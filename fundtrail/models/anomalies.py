"""Anomaly detection for snapshots that deviate from their fund's typical pull-to-pull behaviour."""

import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lag,
    least,
    lit,
    log,
    median,
    percentile,
    row_number,
    struct,
    when,
)

from fundtrail.functions.numbers import is_finite, null_to_zero
from fundtrail.operators.positions import compute_snapshot_turnover
from fundtrail.operators.snapshots import fund_window
from fundtrail.schema import SNAPSHOT_KEY, VALUE_COLUMNS

# Minimum spread per signal, so that tiny changes are not flagged in funds with near-zero variance.
_MIN_SPREAD = {
    "size_change": 0.05,
    "total_weight_change": 2.0,
    "ytm_change": 0.1,
    "missing_change": 0.01,
    "names_change": 0.1,
    "turnover_pct": 2.5,
}
# Converts median absolute deviation (MAD) to standard deviation, assuming a normal distribution.
_MAD_SCALE_FACTOR = 1.4826
_NAME_MINHASH_COLUMNS = [f"least_name_{seed}" for seed in range(16)]


def unusual_snapshot_scores(
    holdings: DataFrame, threshold: float = 6.0, max_anomaly_pulls: int = 3
) -> DataFrame:
    """Score every snapshot after a fund's first by its deviation from that fund's baseline.

    Five signals compare a snapshot with the rolling median of the fund's recent pulls: log row count, total weight,
    mean yield, null rate and the fraction of changed names. An anomaly lasting up to `max_anomaly_pulls` pulls
    cannot shift that median, so every affected day stands out and the recovery day does not. A longer-lasting change
    becomes the new baseline. The sixth signal, turnover since the previous pull, is used only if that pull was not
    anomalous.

    Each signal is converted to a robust z-score using its per-fund median and median absolute deviation. `score` is
    the largest absolute z-score, `main_signal` names its signal, and `is_unusual` flags scores of at least `threshold`.
    """
    by_fund = Window.partitionBy("etf_code")
    signals = _compute_signals(holdings, 2 * max_anomaly_pulls + 1)
    deviations = signals.withColumns(
        {
            f"{s}_gap": F.abs(
                col(s) - null_to_zero(median(_finite_or_null(s)).over(by_fund))
            )
            for s in _MIN_SPREAD
        }
    )

    def score_signal(signal: str) -> Column:
        mad = median(_finite_or_null(f"{signal}_gap")).over(by_fund)
        spread = greatest(_MAD_SCALE_FACTOR * mad, lit(_MIN_SPREAD[signal]))
        # Cap at the largest float so that infinite signals still produce finite scores.
        score = least(
            null_to_zero(col(f"{signal}_gap") / spread), lit(sys.float_info.max)
        )
        return struct(score.alias("score"), lit(signal).alias("signal"))

    *profile_scores, turnover_score = map(score_signal, _MIN_SPREAD)
    follows_anomaly = (
        lag(greatest("in_state.score", "in_step.score")).over(fund_window())
        >= threshold
    )
    score = col("worst.score")
    return (
        deviations.withColumns(
            {"in_state": greatest(*profile_scores), "in_step": turnover_score}
        )
        .withColumn(
            "worst",
            when(follows_anomaly, col("in_state")).otherwise(
                greatest("in_state", "in_step")
            ),
        )
        .filter(col("previous_date").isNotNull())
        .select(
            *signals.columns,
            score,
            when(score > 0, col("worst.signal")).alias("main_signal"),
            (score >= threshold).alias("is_unusual"),
        )
    )


def _finite_or_null(column: str) -> Column:
    return when(is_finite(column), col(column))


def _compute_signals(holdings: DataFrame, lookback_pulls: int) -> DataFrame:
    def compute_baseline(column: str) -> Column:
        """Return the rolling median of preceding pulls. A fund's warm-up pulls use their shared median instead."""
        is_warmup = col("pull") <= lookback_pulls
        warmup_median = median(when(is_warmup, col(column))).over(
            Window.partitionBy("etf_code")
        )
        rolling_median = percentile(column, 0.5).over(
            fund_window().rowsBetween(-lookback_pulls, -1)
        )
        return when(is_warmup, warmup_median).otherwise(rolling_median)

    null_count = sum(col(column).isNull().cast("int") for column in VALUE_COLUMNS)
    profiles = holdings.groupBy(*SNAPSHOT_KEY).agg(
        count("*").alias("num_holdings"),
        log(count("*")).alias("size"),
        null_to_zero(F.sum(_finite_or_null("weight_pct"))).alias("total_weight"),
        avg(_finite_or_null("ytm_pct")).alias("ytm"),
        (avg(null_count) / len(VALUE_COLUMNS)).alias("missing"),
        # The fraction of differing MinHash values estimates the Jaccard distance between two sets of names.
        *(
            F.min(F.hash(F.hash("name"), lit(seed))).alias(column)
            for seed, column in enumerate(_NAME_MINHASH_COLUMNS)
        ),
    )
    name_distance = sum(
        (col(column) != compute_baseline(column)).cast("int")
        for column in _NAME_MINHASH_COLUMNS
    ) / len(_NAME_MINHASH_COLUMNS)
    changes = profiles.withColumn("pull", row_number().over(fund_window())).select(
        *SNAPSHOT_KEY,
        lag("date_of_pull").over(fund_window()).alias("previous_date"),
        "num_holdings",
        *(
            (col(c) - compute_baseline(c)).alias(f"{c}_change")
            for c in ("size", "total_weight", "ytm", "missing")
        ),
        name_distance.alias("names_change"),
    )
    return changes.join(
        compute_snapshot_turnover(holdings).select(*SNAPSHOT_KEY, "turnover_pct"),
        SNAPSHOT_KEY,
        "left",
    )
