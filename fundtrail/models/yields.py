"""Impute yields that are missing from provider data.

A bond issue is identified by name and maturity, so rows without a ticker are included. Its estimate is the first
of these available from the training data:

1. the mean yield of other rows for the same issue and date;
2. the issue's median yield, plus the median deviation of its country's issues from their medians on that date;
3. the median yield of its country and sector, or else the global median, plus the same shift.

Medians are used because feeds contain extreme outliers. The model is a set of lookup tables applied by joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    median,
    min_by,
    when,
    xxhash64,
)

from fundtrail.functions.barrier import pushdown_barrier
from fundtrail.functions.dates import parse_maturity_date
from fundtrail.functions.numbers import is_finite, null_to_zero
from fundtrail.functions.text import normalized_location
from fundtrail.models.evaluation import ModelResult, is_held_out
from fundtrail.scaling.lineage import materialize
from fundtrail.scaling.ordering import exact_median
from fundtrail.schema import SNAPSHOT_KEY


def impute_missing_yields(holdings: DataFrame) -> ModelResult:
    """For rows with a maturity date, estimate missing yields and a 20% holdout of the known yields.

    The evaluation reports the holdout mean absolute error alongside a baseline that predicts the location's mean.
    """
    ytm = col("ytm_pct")
    examples = materialize(
        holdings.withColumn("matures", pushdown_barrier(parse_maturity_date()))
        .filter(col("matures").isNotNull() & (ytm.isNull() | is_finite(ytm)))
        .select(
            "id",
            *SNAPSHOT_KEY,
            "location",
            ytm,
            (ytm.isNotNull() & is_held_out("id")).alias("held_out"),
            xxhash64(coalesce("name", "ticker", "location"), "matures").alias("issue"),
            xxhash64(normalized_location()).alias("country"),
            xxhash64(normalized_location(), "sector").alias("peers"),
        ),
        bulk=True,
    )
    is_target = col("held_out") | ytm.isNull()
    training = examples.filter(~is_target)
    estimates = materialize(_estimate(examples.filter(is_target), training), bulk=True)
    return ModelResult(
        estimates.select("id", *SNAPSHOT_KEY, "held_out", "estimated_ytm"),
        _evaluate(estimates.filter("held_out"), training),
    )


def _median(
    df: DataFrame, group_cols: list[str], value: Column, output_col: str
) -> DataFrame:
    return exact_median(df.withColumn("value", value), group_cols, "value").select(
        *group_cols, col("median").alias(output_col)
    )


def _estimate(targets: DataFrame, training: DataFrame) -> DataFrame:
    quotes = materialize(
        training.groupBy("issue", "date_of_pull").agg(
            avg("ytm_pct").alias("quote"),
            *(min_by(column, "id").alias(column) for column in ("country", "peers")),
        )
    )
    # An issue has at most one quote per day, so groups are small enough for Spark's built-in median.
    issue_medians = materialize(
        quotes.groupBy("issue").agg(
            median("quote").alias("level"),
            max_by("peers", "date_of_pull").alias("peers"),
        )
    )
    # Duplicate each issue under a null key, which represents the rollup of all peer groups.
    with_rollup = issue_medians.withColumn("peers", explode(array("peers", lit(None))))
    peer_medians = materialize(
        _median(with_rollup, ["peers"], col("level"), "peer_level")
    )
    residual = col("quote") - col("level")
    shifts = _median(
        quotes.join(issue_medians, "issue"),
        ["country", "date_of_pull"],
        residual,
        "shift",
    )
    global_median = (
        peer_medians.filter(col("peers").isNull()).select("peer_level").scalar()
    )
    base_yield = coalesce("level", "peer_level", global_median)
    candidates = (col("quote"), base_yield + null_to_zero("shift"))
    return (
        targets.join(
            quotes.select("issue", "date_of_pull", "quote"),
            ["issue", "date_of_pull"],
            "left",
        )
        .join(issue_medians.drop("peers"), "issue", "left")
        .join(peer_medians, "peers", "left")
        .join(shifts, ["country", "date_of_pull"], "left")
        .withColumn(
            "estimated_ytm",
            null_to_zero(
                coalesce(
                    *(when(is_finite(candidate), candidate) for candidate in candidates)
                )
            ),
        )
        .select("id", *SNAPSHOT_KEY, "location", "ytm_pct", "held_out", "estimated_ytm")
    )


def _evaluate(held_out: DataFrame, training: DataFrame) -> DataFrame:
    location_means = training.groupBy("location").agg(
        avg("ytm_pct").alias("location_mean")
    )
    baseline = coalesce("location_mean", training.select(avg("ytm_pct")).scalar())
    return (
        held_out.join(location_means, "location", "left")
        .withColumn("baseline", baseline)
        .agg(
            count("*").alias("held_out_rows"),
            avg(F.abs(col("estimated_ytm") - col("ytm_pct"))).alias(
                "mean_absolute_error"
            ),
            avg(F.abs(col("baseline") - col("ytm_pct"))).alias("baseline_error"),
        )
    )
