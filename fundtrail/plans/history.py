"""Common single and batch queries over the holdings history."""

from pyspark.sql import DataFrame, SparkSession

from fundtrail.operators import (
    comparison,
    coverage,
    history_quality,
    requests,
    search,
    snapshots,
)
from fundtrail.sources.tables import read_holdings, read_table


def latest_holdings(
    spark: SparkSession, data_dir: str, *, etf_code: str | None = None
) -> DataFrame:
    """Return the latest holdings of one or all funds."""
    return snapshots.latest_holdings(read_holdings(spark, data_dir), etf_code)


def holdings_on_date(
    spark: SparkSession,
    data_dir: str,
    *,
    date_of_pull: str,
    etf_code: str | None = None,
) -> DataFrame:
    """Return the holdings for an exact pull date."""
    return snapshots.holdings_on_date(
        read_holdings(spark, data_dir), date_of_pull, etf_code
    )


def top_holdings(
    spark: SparkSession,
    data_dir: str,
    *,
    top_n: int = snapshots.DEFAULT_TOP_N,
    etf_code: str | None = None,
    date_of_pull: str | None = None,
) -> DataFrame:
    """Return each fund's top holdings by weight in its latest snapshot, or on a given date."""
    return snapshots.top_holdings(
        read_holdings(spark, data_dir), top_n, etf_code, date_of_pull
    )


def bond_history(
    spark: SparkSession,
    data_dir: str,
    *,
    ticker: str | None = None,
    name: str | None = None,
    etf_code: str | None = None,
) -> DataFrame:
    """Return the full history of bonds that match the given ticker, name substring and fund filters."""
    return search.bond_history(read_holdings(spark, data_dir), ticker, name, etf_code)


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    *,
    old_date: str,
    new_date: str,
    etf_code: str | None = None,
) -> DataFrame:
    """Compare holdings between two dates, with each position's change in weight and yield."""
    return comparison.snapshot_diff(
        read_holdings(spark, data_dir), old_date, new_date, etf_code
    )


def snapshot_diff_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    old_date: str,
    new_date: str,
    etf_code: str | None = None,
) -> DataFrame:
    """Count each fund's new, removed and changed holdings between two dates."""
    return comparison.snapshot_diff_summary(
        read_holdings(spark, data_dir), old_date, new_date, etf_code
    )


def top_weight_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    old_date: str,
    new_date: str,
    top_n: int = 20,
    etf_code: str | None = None,
) -> DataFrame:
    """Return each fund's largest weight changes between two dates."""
    return comparison.top_weight_changes(
        read_holdings(spark, data_dir), old_date, new_date, top_n, etf_code
    )


def bond_history_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved bond lookups against the full history."""
    return search.run_lookups(
        read_holdings(spark, data_dir), read_table(spark, data_dir, "bond_lookups")
    )


def top_holdings_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process a batch of top-holdings requests, each with its own fund, date and row limit."""
    holdings_requests = read_table(spark, data_dir, "holdings_requests")
    return requests.get_requested_top_holdings(
        read_holdings(spark, data_dir), holdings_requests
    )


def holdings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest snapshot on or before each request's date."""
    holdings_requests = read_table(spark, data_dir, "holdings_requests")
    return requests.get_holdings_as_of(
        read_holdings(spark, data_dir), holdings_requests
    )


def snapshot_diff_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, removed and changed holdings for each snapshot comparison request in a batch."""
    compare_requests = read_table(spark, data_dir, "compare_requests")
    return requests.compare_requested_snapshots(
        read_holdings(spark, data_dir), compare_requests
    )


def fund_dates(spark: SparkSession, data_dir: str, *, etf_code: str) -> DataFrame:
    """List the dates stored for one fund, with their row counts."""
    return coverage.fund_dates(read_holdings(spark, data_dir), etf_code)


def all_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every stored snapshot with its row count."""
    return coverage.all_dates(read_holdings(spark, data_dir))


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and date range of the full history."""
    return coverage.table_stats(read_holdings(spark, data_dir))


def fund_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's row count, number of pull dates and date range."""
    return coverage.fund_stats(read_holdings(spark, data_dir))


def missing_pull_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive weekdays for which a fund has no snapshot."""
    return coverage.missing_pull_dates(read_holdings(spark, data_dir))


def stale_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots that duplicate the previous one, such as on weekends or when a provider's file stops updating."""
    return history_quality.stale_snapshots(read_holdings(spark, data_dir))


def snapshot_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every snapshot for missing values, ambiguous identities and likely truncation."""
    return history_quality.snapshot_quality(read_holdings(spark, data_dir))
