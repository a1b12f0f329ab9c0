"""Per-group least-squares regressions. The fits use ordinary aggregates, so groups can be of any size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    log,
    log1p,
    regr_intercept,
    regr_slope,
)

from fundtrail.functions.barrier import pushdown_barrier
from fundtrail.functions.dates import parse_maturity_date
from fundtrail.functions.numbers import round_float_noise, is_finite, is_finite_positive
from fundtrail.functions.text import country, is_bond, has_value
from fundtrail.scaling.lineage import materialize
from fundtrail.schema import POSITION_KEY, SNAPSHOT_KEY

_DAYS_PER_YEAR = 365.25
_GOVERNMENT_SECTOR = "Sovereign"


def price_yield_sensitivity(holdings: DataFrame, min_points: int = 10) -> DataFrame:
    """Regress each bond's log price on its yield across all funds and dates; `duration` is -100 times the slope."""
    log_price, ytm = log("price"), col("ytm_pct")
    return (
        holdings.filter(is_bond() & is_finite(ytm) & is_finite_positive("price"))
        .groupBy(*POSITION_KEY)
        .agg(
            count("*").alias("num_points"),
            round_float_noise(-100 * regr_slope(log_price, ytm)).alias("duration"),
            round_float_noise(
                regr_slope(log_price, ytm) * regr_slope(ytm, log_price)
            ).alias("r_squared"),
            ((F.min(ytm) < F.max(ytm)) & (F.min("price") < F.max("price"))).alias(
                "varies"
            ),
        )
        .filter((col("num_points") >= min_points) & col("varies"))
        .drop("varies")
    )


def country_yield_curves(holdings: DataFrame, min_maturities: int = 3) -> DataFrame:
    """Regress government yields on ln(1 + years to maturity) per country and date, and estimate the ten-year yield."""
    intercept = regr_intercept("ytm_pct", "tenor")
    slope = regr_slope("ytm_pct", "tenor")
    return (
        _curve_points(holdings.filter(col("sector") == _GOVERNMENT_SECTOR))
        .groupBy("country", "date_of_pull")
        .agg(
            count("*").alias("num_points"),
            round_float_noise(intercept).alias("intercept"),
            round_float_noise(slope).alias("slope"),
            (intercept + slope * math.log1p(10)).alias("ytm_10y"),
            count_distinct("days_left").alias("maturities"),
        )
        .filter(col("maturities") >= min_maturities)
        .drop("maturities")
    )


def fund_credit_spread(holdings: DataFrame) -> DataFrame:
    """Return each snapshot's weighted mean spread over government bonds of the same country and maturity.

    Includes long positions with a known non-government sector whose country has a yield curve on that date.
    `spread_bp` is in basis points.
    """
    weight = col("weight_pct")
    credit_holdings = holdings.filter(
        has_value("sector")
        & (col("sector") != _GOVERNMENT_SECTOR)
        & is_finite_positive("weight_pct")
    )
    spread = col("ytm_pct") - col("intercept") - col("slope") * col("tenor")
    return (
        _curve_points(credit_holdings)
        .join(materialize(country_yield_curves(holdings)), ["country", "date_of_pull"])
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            count("*").alias("num_holdings"),
            F.sum(weight).alias("covered_weight"),
            (100 * F.sum(weight * spread) / F.sum(weight)).alias("spread_bp"),
        )
    )


def _curve_points(df: DataFrame) -> DataFrame:
    """Keep rows with a finite yield, a `country` and positive `days_left` to maturity, and add their `tenor`."""
    return (
        df.filter(is_finite("ytm_pct"))
        .withColumn("country", pushdown_barrier(country()))
        .withColumn(
            "days_left",
            pushdown_barrier(datediff(parse_maturity_date(), "date_of_pull")),
        )
        .filter(col("country").isNotNull() & (col("days_left") > 0))
        .withColumn("tenor", log1p(col("days_left") / _DAYS_PER_YEAR))
    )
