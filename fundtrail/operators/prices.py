"""Price and yield time series for the bonds in each fund.

The store enforces one row per bond and snapshot, so each fund and bond has at most one row per day and window
partitions stay small regardless of fund size. Each operator shuffles the history once, by fund and bond.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    lag,
    lit,
    product,
    signum,
    stddev_samp,
    unix_date,
)

from fundtrail.functions.numbers import is_finite, is_finite_positive, null_to_zero
from fundtrail.functions.text import is_bond
from fundtrail.operators.positions import position_window
from fundtrail.operators.snapshots import fund_window, build_snapshot_calendar
from fundtrail.schema import POSITION_KEY, SNAPSHOT_KEY

_OBSERVATION_KEY = ["etf_code", *POSITION_KEY, "date_of_pull"]
_SNAPSHOT_PAIR_KEY = [*SNAPSHOT_KEY, "previous_date"]
# A price ratio between snapshots that falls outside this range is treated as a data error.
_PLAUSIBLE_PRICE_RATIOS = (0.5, 2.0)


def build_bond_series(holdings: DataFrame) -> DataFrame:
    """Return one row per fund, bond and date. If external data has duplicates, keep the lowest `id`."""
    window = Window.partitionBy("etf_code", *POSITION_KEY).orderBy("date_of_pull", "id")
    is_duplicate = lag("date_of_pull").over(window).eqNullSafe(col("date_of_pull"))
    return (
        holdings.filter(is_bond())
        .withColumn("repeats", is_duplicate)
        .filter(~col("repeats"))
        .drop("repeats")
    )


def price_yield_moves(holdings: DataFrame) -> DataFrame:
    """Return each bond's price and yield changes since the fund last reported valid values for both.

    A bond's price and yield should move inversely, so `same_direction` flags suspect data.
    """
    valid_rows = build_bond_series(holdings).filter(
        is_finite("ytm_pct") & is_finite_positive("price")
    )
    price_change = col("price") - col("old_price")
    ytm_change = col("ytm_pct") - col("old_ytm_pct")
    return _with_previous_values(valid_rows, "price", "ytm_pct").select(
        *_OBSERVATION_KEY,
        "previous_date",
        (100 * price_change / col("old_price")).alias("price_change_pct"),
        ytm_change.alias("ytm_change"),
        (signum(price_change) * signum(ytm_change) > 0).alias("same_direction"),
    )


def compute_daily_yield_changes(holdings: DataFrame) -> DataFrame:
    """Return bond rows with a finite yield on both their date and the previous day, adding `ytm_change`."""
    return (
        _with_previous_values(
            build_bond_series(holdings).filter(is_finite("ytm_pct")), "ytm_pct"
        )
        .filter(datediff("date_of_pull", "previous_date") == 1)
        .withColumn("ytm_change", col("ytm_pct") - col("old_ytm_pct"))
    )


def rolling_yield_volatility(holdings: DataFrame, days: int = 30) -> DataFrame:
    """Return the mean and sample standard deviation of each held bond's yield over trailing calendar days."""
    rolling_window = (
        position_window().orderBy(unix_date("date_of_pull")).rangeBetween(1 - days, 0)
    )
    return (
        build_bond_series(holdings)
        .filter(is_finite("ytm_pct"))
        .select(
            *_OBSERVATION_KEY,
            count("*").over(rolling_window).alias("num_observations"),
            avg("ytm_pct").over(rolling_window).alias("mean_ytm"),
            stddev_samp("ytm_pct").over(rolling_window).alias("stddev_ytm"),
        )
    )


def attribute_value_changes(holdings: DataFrame) -> DataFrame:
    """Decompose the value change of bonds held in consecutive snapshots into price and trade effects."""
    price, shares, old_price, old_shares = map(
        col, ("price", "shares", "old_price", "old_shares")
    )
    valid_rows = build_bond_series(holdings).filter(
        is_finite(price) & is_finite(shares)
    )
    effects = _aggregate_changes_by_snapshot(
        holdings,
        _with_previous_values(valid_rows, "price", "shares"),
        F.sum(old_shares * (price - old_price)).alias("price_effect"),
        F.sum((shares - old_shares) * price).alias("trade_effect"),
    )
    return effects.filter(col("previous_date").isNotNull()).select(
        *_SNAPSHOT_PAIR_KEY,
        "num_bonds",
        *(
            F.round(null_to_zero(name), 2).alias(name)
            for name in ("price_effect", "trade_effect")
        ),
    )


def compute_fund_price_index(holdings: DataFrame, base: float = 100.0) -> DataFrame:
    """Return a chain-linked price index per fund, starting at `base` and using the previous snapshot's weights."""
    weight = col("old_weight_pct")
    price_ratio = col("price") / col("old_price")
    price_pairs = _with_previous_values(
        build_bond_series(holdings).filter(is_finite_positive("price")),
        "price",
        "weight_pct",
    )
    valid_pairs = price_pairs.filter(
        is_finite_positive("old_weight_pct")
        & price_ratio.between(*_PLAUSIBLE_PRICE_RATIOS)
    )
    factors = _aggregate_changes_by_snapshot(
        holdings,
        valid_pairs,
        (F.sum(weight * price_ratio) / F.sum(weight)).alias("factor"),
    )
    factor = coalesce("factor", lit(1.0))
    return factors.select(
        *SNAPSHOT_KEY,
        "num_bonds",
        factor.alias("factor"),
        (base * product(factor).over(fund_window())).alias("index_level"),
    )


def _with_previous_values(series: DataFrame, *columns: str) -> DataFrame:
    """Add `previous_date` and `old_<column>` values from the previous row, dropping rows that have none."""
    lag_columns = {"previous_date": "date_of_pull"} | {
        f"old_{column}": column for column in columns
    }
    lagged = series.withColumns(
        {
            name: lag(source).over(position_window())
            for name, source in lag_columns.items()
        }
    )
    return lagged.filter(col("previous_date").isNotNull())


def _aggregate_changes_by_snapshot(
    holdings: DataFrame, changes: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate each snapshot's changes for bonds also in the previous snapshot, counting them as `num_bonds`.

    Changes are aggregated before the calendar join, which drops any that skip a snapshot.
    """
    totals = changes.groupBy(*_SNAPSHOT_PAIR_KEY).agg(
        count("*").alias("num_bonds"), *aggregates
    )
    return (
        build_snapshot_calendar(holdings)
        .join(totals, _SNAPSHOT_PAIR_KEY, "left")
        .withColumn("num_bonds", null_to_zero("num_bonds"))
    )
