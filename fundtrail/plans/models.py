"""Jobs that fit models to historical holdings. Predictive jobs also log and save their evaluation metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from fundtrail.models import (
    anomalies,
    comovement,
    exits,
    peer_groups,
    regressions,
    sectors,
    yields,
)
from fundtrail.models.evaluation import ModelResult
from fundtrail.session import resolve_output_folder
from fundtrail.sources.committed import CommittedTable
from fundtrail.sources.tables import read_holdings

_log = logging.getLogger(__name__)


def price_yield_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each bond's price sensitivity to yield (empirical duration)."""
    return regressions.price_yield_sensitivity(read_holdings(spark, data_dir))


def country_yield_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a government yield curve for each country and date."""
    return regressions.country_yield_curves(read_holdings(spark, data_dir))


def fund_credit_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread of each fund's non-government bonds over their countries' government yield curves."""
    return regressions.fund_credit_spread(read_holdings(spark, data_dir))


def country_yield_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily yield changes for each pair of countries."""
    return comovement.country_yield_correlation(read_holdings(spark, data_dir))


def country_yield_factors(
    spark: SparkSession, data_dir: str, *, factors: int = 3
) -> DataFrame:
    """Extract the main common factors from countries' daily yield changes."""
    return comovement.country_yield_factors(read_holdings(spark, data_dir), factors)


def cluster_funds_by_country(
    spark: SparkSession, data_dir: str, *, clusters: int = 6
) -> DataFrame:
    """Cluster funds into peer groups by country exposure."""
    return peer_groups.cluster_funds_by_country(
        read_holdings(spark, data_dir), clusters
    )


def unusual_snapshot_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 6.0
) -> DataFrame:
    """Score snapshot anomalies against each fund's typical change between pulls, to detect broken feeds."""
    return anomalies.unusual_snapshot_scores(read_holdings(spark, data_dir), threshold)


def impute_missing_yields(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Impute missing yields and report the holdout error against a baseline."""
    result = yields.impute_missing_yields(read_holdings(spark, data_dir))
    return _report_model(result, output, "yield-estimates").select(
        "id", "held_out", "estimated_ytm"
    )


def classify_missing_sectors(
    spark: SparkSession,
    data_dir: str,
    *,
    word_slots: int = sectors.NUM_HASH_FEATURES,
    output: str | None = None,
) -> DataFrame:
    """Predict missing sectors from position names and report the holdout accuracy against a baseline."""
    result = sectors.classify_missing_sectors(
        read_holdings(spark, data_dir), word_slots
    )
    return _report_model(result, output, "sector-guesses")


def predict_position_exits(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str,
    horizon_days: int = 30,
    output: str | None = None,
) -> DataFrame:
    """Predict which bonds each fund will exit within `horizon_days` and report the ROC AUC."""
    result = exits.predict_position_exits(
        read_holdings(spark, data_dir), as_of, horizon_days
    )
    return _report_model(result, output, "exit-forecast")


def _report_model(result: ModelResult, output: str | None, name: str) -> DataFrame:
    spark = result.evaluation.sparkSession
    table = CommittedTable(
        spark,
        resolve_output_folder(spark, output, f"{name}-evaluation"),
        result.evaluation.schema,
    )
    table.replace(result.evaluation)
    if _log.isEnabledFor(logging.INFO):
        _log.info(
            "%s: %s, saved in %s", name, table.read().first().asDict(), table.path
        )
    return result.predictions
