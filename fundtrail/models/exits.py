"""Predict which bonds a fund will no longer hold after a forecast horizon.

An *episode* consists of a fund's snapshots on three dates: `before`, `now` and `after`. Features come from the
first two and the label from the third. The model is trained on weekly episodes, back to the first pull, that
ended by the forecast date, and scores the episode starting on that date. Later data is used only for evaluation.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lit,
    log2,
    sequence,
    transform,
    when,
    width_bucket,
)

from fundtrail.functions.dates import as_date, parse_maturity_date
from fundtrail.functions.numbers import is_finite_positive, null_to_zero
from fundtrail.functions.text import is_bond
from fundtrail.models.evaluation import ModelResult, area_under_roc
from fundtrail.operators.snapshots import filter_by_dates, join_snapshot_rows
from fundtrail.scaling.lineage import materialize, materialize_and_measure
from fundtrail.schema import POSITION_KEY

_EPISODE_KEY = ["etf_code", "start"]
_HOLDING_KEY = ["etf_code", *POSITION_KEY]
_LOOKBACK_DAYS = 28
_FEATURES = ["months_left", "relative_weight", "newcomer", "fund_churn"]
_NUM_HASH_FEATURES = 1 << 12


def predict_position_exits(
    holdings: DataFrame, as_of: date | str, horizon_days: int = 30
) -> ModelResult:
    """Predict the `exit_probability` that each bond held on `as_of` is no longer held `horizon_days` later.

    The evaluation reports the area under the ROC curve for funds that have a snapshot on that later date.
    """
    forecast_date = as_date(as_of)
    history = holdings.filter(col("date_of_pull") <= forecast_date)
    examples = _with_features(
        materialize(
            _get_episode_bonds(
                history, _build_episodes(history, forecast_date, horizon_days)
            )
        )
    )
    is_forecast = col("start") == forecast_date
    predictions = materialize(
        _fit_and_score(examples.filter(~is_forecast), examples.filter(is_forecast))
    )

    horizon_holdings = filter_by_dates(
        holdings, [forecast_date + timedelta(days=horizon_days)]
    )
    outcomes = (
        predictions.join(horizon_holdings.select("etf_code").distinct(), "etf_code")
        .join(
            horizon_holdings.select(
                *_HOLDING_KEY, lit(True).alias("stayed")
            ).distinct(),
            _HOLDING_KEY,
            "left",
        )
        .withColumn("exited", col("stayed").isNull())
    )
    return ModelResult(
        predictions, area_under_roc(outcomes, "exit_probability", "exited")
    )


def _build_episodes(
    history: DataFrame, forecast_date: date, horizon_days: int
) -> DataFrame:
    """Build episodes by aligning each scheduled `start` with each fund's actual pull dates."""
    last_start = lit(forecast_date - timedelta(days=horizon_days))
    first_pull = array_min("pulls")
    weekly_offsets = sequence(
        lit(0), greatest(datediff(last_start, first_pull), lit(0)), lit(7)
    )
    start_dates = array_append(
        transform(weekly_offsets, lambda days: date_sub(last_start, days)),
        forecast_date,
    )

    def get_latest_pull(offset_days: int) -> Column:
        return array_max(
            F.filter(
                "pulls", lambda pull_date: pull_date <= date_add("start", offset_days)
            )
        )

    episodes = (
        history.groupBy("etf_code")
        .agg(collect_set("date_of_pull").alias("pulls"))
        .withColumn("start", explode(start_dates))
        .select(
            *_EPISODE_KEY,
            coalesce(get_latest_pull(-_LOOKBACK_DAYS), first_pull).alias("before"),
            get_latest_pull(0).alias("now"),
            get_latest_pull(horizon_days).alias("after"),
        )
    )
    covers_half_horizon = 2 * datediff("after", "now") >= horizon_days
    return episodes.filter(
        when(col("start") == forecast_date, col("now") == forecast_date).otherwise(
            covers_half_horizon
        )
    )


def _get_episode_bonds(history: DataFrame, episodes: DataFrame) -> DataFrame:
    pull_date = col("date_of_pull")
    episode_dates = episodes.withColumn(
        "date_of_pull", explode(array_distinct(array("before", "now", "after")))
    )
    is_now = pull_date == col("now")
    return (
        join_snapshot_rows(history.filter(is_bond()), episode_dates)
        .groupBy(*_EPISODE_KEY, *POSITION_KEY)
        .agg(
            F.max(when(col("before") < col("now"), pull_date == col("before"))).alias(
                "held_before"
            ),
            F.max(is_now).alias("held_now"),
            F.max(pull_date == col("after")).alias("held_after"),
            F.max(
                when(is_now & is_finite_positive("weight_pct"), log2("weight_pct"))
            ).alias("log_weight"),
            F.min(when(is_now, datediff(parse_maturity_date(), pull_date))).alias(
                "days_left"
            ),
        )
    )


def _with_features(bonds: DataFrame) -> DataFrame:
    """Add bucketized features to each bond held `now`; null values get their own bucket."""
    recently_exited = when(col("held_before"), (~col("held_now")).cast("double"))
    episode_stats = bonds.groupBy(*_EPISODE_KEY).agg(
        avg("log_weight").alias("usual_log_weight"), avg(recently_exited).alias("churn")
    )

    def bucketize(value: Column, low: float, high: float, num_buckets: int) -> Column:
        return coalesce(width_bucket(value, lit(low), lit(high), num_buckets), lit(-1))

    return (
        bonds.filter("held_now")
        .join(episode_stats, _EPISODE_KEY)
        .withColumns(
            {
                "months_left": bucketize(col("days_left"), 0.0, 730.0, 24),
                "relative_weight": bucketize(
                    col("log_weight") - col("usual_log_weight"), -2.0, 2.0, 8
                ),
                "newcomer": coalesce((~col("held_before")).cast("long"), lit(-1)),
                "fund_churn": bucketize(col("churn"), 0.0, 0.3, 6),
            }
        )
    )


def _fit_and_score(training: DataFrame, targets: DataFrame) -> DataFrame:
    """Fit a logistic regression on counts per bucket combination, which stay few as history grows, and score targets."""
    label = (~col("held_after")).cast("double").alias("label")
    bucket_counts, metrics = materialize_and_measure(
        training.groupBy(*_FEATURES, label).agg(count("*").alias("bonds")),
        bonds=null_to_zero(F.sum("bonds")),
        exits=null_to_zero(F.sum(col("bonds") * col("label"))),
    )
    if metrics["exits"] in (0, metrics["bonds"]):
        base_rate = (metrics["exits"] + 1) / (metrics["bonds"] + 2)
        return targets.select(*_HOLDING_KEY, lit(base_rate).alias("exit_probability"))

    hasher = FeatureHasher(
        inputCols=_FEATURES,
        categoricalCols=_FEATURES,
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    # The L2 penalty equals a standard normal prior on each bucket's coefficient, so it weakens as the history grows.
    regression = LogisticRegression(
        weightCol="bonds",
        regParam=1 / metrics["bonds"],
        standardization=False,
        maxIter=25,
        tol=1e-4,
    )
    scored = regression.fit(hasher.transform(bucket_counts)).transform(
        hasher.transform(targets)
    )
    return scored.select(
        *_HOLDING_KEY, vector_to_array(col("probability"))[1].alias("exit_probability")
    )
