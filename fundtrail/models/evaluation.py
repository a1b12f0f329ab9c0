"""Holdout splitting and model evaluation metrics."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide

from fundtrail.functions.numbers import null_to_zero
from fundtrail.scaling.ordering import materialize_for_ordering, running_sum

_HOLDOUT_MODULUS = 5


class ModelResult(NamedTuple):
    """A model's predictions and a single row of evaluation metrics on held-out data."""

    predictions: DataFrame
    evaluation: DataFrame


def is_held_out(id_column: str) -> Column:
    """Flag a deterministic 20% of labelled rows to hold out from training."""
    return col(id_column) % _HOLDOUT_MODULUS == 0


def area_under_roc(
    scored: DataFrame, score_column: str, label_column: str
) -> DataFrame:
    """Return the exact `area_under_roc`, counting ties as 0.5, with the number of `positives` and `negatives`."""
    positives = col("positives")
    negatives = col("negatives")
    by_score, fits_in_task = materialize_for_ordering(
        scored.groupBy(lit(0).alias("all"), score_column).agg(
            count_if(label_column).alias("positives"),
            count_if(~col(label_column)).alias("negatives"),
        )
    )
    u_statistic = F.sum(positives * (col("negatives_so_far") - negatives / 2))
    return running_sum(
        by_score, ["all"], [score_column], negatives, "negatives_so_far", fits_in_task
    ).agg(
        null_to_zero(F.sum(positives)).alias("positives"),
        null_to_zero(F.sum(negatives)).alias("negatives"),
        try_divide(try_divide(u_statistic, F.sum(positives)), F.sum(negatives)).alias(
            "area_under_roc"
        ),
    )
