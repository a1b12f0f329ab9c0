"""Daily ownership and price comparisons for each bond across the funds that hold it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, min_by, struct

from fundtrail.functions.numbers import round_float_noise, is_finite
from fundtrail.functions.text import is_bond
from fundtrail.scaling.lineage import materialize
from fundtrail.scaling.ordering import exact_median
from fundtrail.schema import POSITION_KEY, SNAPSHOT_KEY

_BOND_DATE_KEY = [*POSITION_KEY, "date_of_pull"]


def deduplicate_bond_rows(holdings: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` once per snapshot and bond. If external data has duplicates, keep the lowest `id`."""
    first_values = (min_by(column, "id").alias(column) for column in columns)
    return (
        holdings.filter(is_bond())
        .groupBy(*SNAPSHOT_KEY, *POSITION_KEY)
        .agg(*first_values)
    )


def bond_ownership(holdings: DataFrame) -> DataFrame:
    """Return each bond's holder count, total market value and largest holder per date."""
    market_value = col("market_value")
    top_holder_sort_key = struct(market_value.isNull(), -market_value, "etf_code")
    return (
        deduplicate_bond_rows(holdings, "market_value")
        .groupBy(*_BOND_DATE_KEY)
        .agg(
            count("*").alias("num_funds"),
            F.sum(market_value).alias("total_market_value"),
            F.min(top_holder_sort_key)["etf_code"].alias("top_holder"),
        )
    )


def find_price_outliers(
    holdings: DataFrame, tolerance: float = 0.02, min_funds: int = 3
) -> DataFrame:
    """Find prices whose relative deviation from the bond's exact daily median exceeds `tolerance`.

    Prices usually agree across funds, so a first pass finds the minimum and maximum per bond and date.
    Medians are computed only where that range is wide enough to contain an outlier.
    """
    price = col("price")
    low = col("low")
    high = col("high")
    price_ranges = (
        holdings.filter(is_bond() & is_finite(price))
        .groupBy(*_BOND_DATE_KEY)
        .agg(
            count("*").alias("quotes"),
            F.min(price).alias("low"),
            F.max(price).alias("high"),
        )
    )
    min_abs_median = greatest(low, -high, lit(0.0))
    candidates = price_ranges.filter(
        (col("quotes") >= min_funds) & (high - low > tolerance * min_abs_median)
    )
    candidate_rows = holdings.join(
        materialize(candidates.select(*_BOND_DATE_KEY)), _BOND_DATE_KEY, "left_semi"
    )
    quotes = materialize(
        deduplicate_bond_rows(candidate_rows, "id", "price").filter(is_finite(price))
    )

    median = col("median")
    return (
        quotes.join(exact_median(quotes, _BOND_DATE_KEY, "price"), _BOND_DATE_KEY)
        .filter(col("count") >= min_funds)
        .filter(
            round_float_noise(F.abs(price - median) - tolerance * F.abs(median)) > 0
        )
        .select(
            "id",
            *SNAPSHOT_KEY,
            *POSITION_KEY,
            price,
            median.alias("median_price"),
            col("count").alias("num_funds")
        )
    )
