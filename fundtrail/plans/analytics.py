"""Portfolio analytics over the full holdings history."""

from pyspark.sql import DataFrame, SparkSession

from fundtrail.operators import (
    exposure,
    identity,
    look_through,
    overlap,
    ownership,
    positions,
    prices,
    similarity,
    sketches,
)
from fundtrail.session import resolve_output_folder
from fundtrail.sources.committed import CommittedTable
from fundtrail.sources.tables import read_holdings


def country_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    etf_code: str | None = None,
    location: str | None = None
) -> DataFrame:
    """Track each country's total weight, position count and mean yield in each fund over time."""
    return exposure.country_exposure(read_holdings(spark, data_dir), etf_code, location)


def country_exposure_shift(
    spark: SparkSession, data_dir: str, *, old_date: str, new_date: str
) -> DataFrame:
    """Compute country weight changes between two dates, and the contribution of opened and closed positions."""
    return exposure.country_exposure_shift(
        read_holdings(spark, data_dir), old_date, new_date
    )


def exposure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate market value across all funds by date, country and sector, with subtotals."""
    return exposure.exposure_rollup(read_holdings(spark, data_dir))


def fund_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each fund's weighted yield and concentration over time."""
    return exposure.fund_daily_profile(read_holdings(spark, data_dir))


def maturity_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each snapshot's weight by maturity year."""
    return exposure.maturity_ladder(read_holdings(spark, data_dir))


def position_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of positions added, removed or reweighted between consecutive snapshots."""
    return positions.build_position_change_feed(read_holdings(spark, data_dir))


def fund_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's monthly turnover by weight."""
    return positions.compute_fund_turnover(read_holdings(spark, data_dir))


def holding_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous holding periods for each fund and position."""
    return positions.find_holding_periods(read_holdings(spark, data_dir))


def top_ten_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the positions that enter or leave each fund's top ten between consecutive snapshots."""
    return positions.find_top_position_changes(read_holdings(spark, data_dir), 10)


def value_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the change in value of each fund's retained bonds to price changes and trading."""
    return prices.attribute_value_changes(read_holdings(spark, data_dir))


def price_yield_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bond's price and yield changes between consecutive observations."""
    return prices.price_yield_moves(read_holdings(spark, data_dir))


def rolling_yield_volatility(
    spark: SparkSession, data_dir: str, *, days: int = 30
) -> DataFrame:
    """Compute each held bond's mean yield and yield volatility over a trailing window of `days` days."""
    return prices.rolling_yield_volatility(read_holdings(spark, data_dir), days)


def fund_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-linked price index (base 100) from the price changes of each fund's bonds."""
    return prices.compute_fund_price_index(read_holdings(spark, data_dir))


def bond_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fund count, total amount held and largest holder for each bond and date."""
    return ownership.bond_ownership(read_holdings(spark, data_dir))


def cross_fund_price_outliers(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.02
) -> DataFrame:
    """Find prices that deviate from those reported by other funds for the same bond and date."""
    return ownership.find_price_outliers(read_holdings(spark, data_dir), tolerance)


def fund_overlap(
    spark: SparkSession, data_dir: str, *, min_overlap_pct: float = 25.0
) -> DataFrame:
    """Find fund pairs whose current portfolios meet the `min_overlap_pct` threshold for overlap by weight."""
    return overlap.compute_fund_overlap(read_holdings(spark, data_dir), min_overlap_pct)


def fund_families(
    spark: SparkSession, data_dir: str, *, min_overlap_pct: float = 50.0
) -> DataFrame:
    """Group funds into connected components by portfolio overlap."""
    return overlap.group_fund_families(read_holdings(spark, data_dir), min_overlap_pct)


def approx_similar_funds(
    spark: SparkSession, data_dir: str, *, min_similarity: float = 0.5
) -> DataFrame:
    """Find similar funds by the bonds they have ever held, using MinHash LSH to avoid an all-pairs comparison."""
    return similarity.find_similar_funds(read_holdings(spark, data_dir), min_similarity)


def bond_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the tickers and names that identify the same bond, so that it can be tracked across renames."""
    return identity.group_bond_identities(read_holdings(spark, data_dir))


def linked_bond_history(
    spark: SparkSession, data_dir: str, *, ticker: str | None = None
) -> DataFrame:
    """Return each bond's daily value, price and yield across all funds, accounting for renames."""
    return identity.linked_bond_history(read_holdings(spark, data_dir), ticker)


def match_unidentified_bonds(
    spark: SparkSession, data_dir: str, *, min_similarity: float = 0.5
) -> DataFrame:
    """Propose missing tickers by fuzzy matching position names against bonds with the same maturity."""
    return identity.match_unidentified_bonds(
        read_holdings(spark, data_dir), min_similarity
    )


def look_through_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's look-through country exposure, recursively expanding its holdings of other funds."""
    return look_through.look_through_exposure(read_holdings(spark, data_dir))


def approx_distinct_bonds(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Save a HyperLogLog sketch of bonds per country and month, and estimate distinct counts from the sketches."""
    bond_sketches = sketches.build_bond_sketches(read_holdings(spark, data_dir))
    sketch_table = CommittedTable(
        spark,
        resolve_output_folder(spark, output, "bond-sketches"),
        bond_sketches.schema,
    )
    sketch_table.append(bond_sketches)
    return sketches.estimate_distinct_bonds(sketch_table.read())


def approx_yield_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th yield percentiles per sector and date across all funds."""
    return sketches.estimate_yield_quantiles(read_holdings(spark, data_dir))


def approx_frequent_names(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.001
) -> DataFrame:
    """Find the most frequent names across all funds and dates, in bounded memory."""
    return sketches.find_frequent_names(read_holdings(spark, data_dir), min_share)
