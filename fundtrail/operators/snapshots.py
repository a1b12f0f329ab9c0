"""Snapshot selection and top-N queries over the holdings history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    count,
    desc_nulls_last,
    lag,
    lead,
    xxhash64,
)

from fundtrail.functions.dates import as_date
from fundtrail.scaling.id_filter import IdFilter
from fundtrail.scaling.lineage import materialize_and_measure
from fundtrail.scaling.ordering import top_n_per_group, number_rows
from fundtrail.schema import SNAPSHOT_KEY

DEFAULT_TOP_N = 10
TOP_COLUMNS = [
    *SNAPSHOT_KEY,
    "place",
    "name",
    "location",
    "weight_pct",
    "ytm_pct",
    "maturity",
]


def filter_by_fund(df: DataFrame, etf_code: str | None) -> DataFrame:
    """Filter to one fund, or return all rows if `etf_code` is None or empty."""
    return df.filter(col("etf_code") == etf_code) if etf_code else df


def filter_by_dates(df: DataFrame, dates: Sequence[date | str]) -> DataFrame:
    """Filter to the given pull dates with a predicate that allows partition and row group pruning."""
    return df.filter(col("date_of_pull").isin([as_date(day) for day in dates]))


def prefilter_snapshots(df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Filter to any number of `snapshots` without shuffling `df`.

    False positives are possible, but every snapshot returned is complete.
    """
    snapshot_hash = xxhash64("etf_code", col("date_of_pull").cast("date")).alias(
        "_snapshot"
    )
    return (
        IdFilter(snapshots.select(snapshot_hash), "_snapshot")
        .passed(df.select("*", snapshot_hash))
        .drop("_snapshot")
    )


def collect_pull_dates(df: DataFrame) -> list[date]:
    """Collect the sorted distinct pull dates. The result size is bounded by the date range, not the row count."""
    return sorted(df.agg(collect_set("date_of_pull")).first()[0])


def count_snapshot_rows(holdings: DataFrame) -> DataFrame:
    """Count each snapshot's rows as `num_holdings`."""
    return holdings.groupBy(*SNAPSHOT_KEY).agg(count("*").alias("num_holdings"))


def fund_window() -> WindowSpec:
    """Return a window partitioned by fund and ordered by pull date.

    Use it on one row per snapshot, so that partition size is bounded by the number of dates.
    """
    return Window.partitionBy("etf_code").orderBy("date_of_pull")


def build_snapshot_calendar(holdings: DataFrame) -> DataFrame:
    """Return each snapshot's row count and its fund's adjacent pull dates as `previous_date` and `next_date`."""
    return count_snapshot_rows(holdings).select(
        "*",
        lag("date_of_pull").over(fund_window()).alias("previous_date"),
        lead("date_of_pull").over(fund_window()).alias("next_date"),
    )


def join_snapshot_rows(holdings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join holdings to `snapshots` on the snapshot key, usually selecting a small fraction of the history.

    The snapshots are materialized first so that their dates can prune the scan. If they are small enough to
    broadcast, the history is filtered without a shuffle.
    """
    materialized_snapshots, metrics = materialize_and_measure(
        snapshots, dates=collect_set("date_of_pull")
    )
    extra_columns = [
        column for column in snapshots.columns if column not in SNAPSHOT_KEY
    ]
    return (
        filter_by_dates(holdings, metrics["dates"])
        .join(materialized_snapshots, SNAPSHOT_KEY)
        .select(*holdings.columns, *extra_columns)
    )


def get_latest_dates(holdings: DataFrame) -> DataFrame:
    """Return the latest pull date for each fund."""
    return holdings.groupBy("etf_code").agg(F.max("date_of_pull").alias("date_of_pull"))


def get_latest_rows(holdings: DataFrame) -> DataFrame:
    """Return the rows of each fund's latest snapshot, in no particular order."""
    return join_snapshot_rows(holdings, get_latest_dates(holdings))


def latest_holdings(holdings: DataFrame, etf_code: str | None = None) -> DataFrame:
    """Return the latest holdings of one or all funds, ordered by fund and descending weight."""
    return _sort_by_fund_and_weight(get_latest_rows(filter_by_fund(holdings, etf_code)))


def holdings_on_date(
    holdings: DataFrame, date_of_pull: date | str, etf_code: str | None = None
) -> DataFrame:
    """Return one pull date's holdings, ordered by fund and descending weight, with no fallback to earlier dates."""
    return _sort_by_fund_and_weight(
        filter_by_dates(filter_by_fund(holdings, etf_code), [date_of_pull])
    )


def top_holdings_order() -> list[Column]:
    """Return the sort order for top holdings, breaking ties on every output column so the top N is deterministic."""
    return [
        desc_nulls_last("weight_pct"),
        *map(asc_nulls_last, ["name", "location", "ytm_pct", "maturity"]),
    ]


def top_holdings(
    holdings: DataFrame,
    top_n: int = DEFAULT_TOP_N,
    etf_code: str | None = None,
    date_of_pull: date | str | None = None,
) -> DataFrame:
    """Return each fund's `top_n` holdings by weight on a given date, or in its latest snapshot.

    A negative `top_n` returns all but the `abs(top_n)` lowest-weighted holdings.
    """
    df = filter_by_fund(holdings, etf_code)
    df = (
        get_latest_rows(df)
        if date_of_pull is None
        else filter_by_dates(df, [date_of_pull])
    )
    if top_n < 0:
        ranked = number_rows(df, ["etf_code"], [*top_holdings_order(), "id"], "place")
        top_holdings = ranked.join(count_snapshot_rows(df), SNAPSHOT_KEY).filter(
            col("place") <= col("num_holdings") + top_n
        )
        return top_holdings.select(*TOP_COLUMNS).orderBy("etf_code", "place")
    top_holdings = top_n_per_group(
        df, ["etf_code"], top_holdings_order(), top_n
    ).select(*TOP_COLUMNS)
    return top_holdings.orderBy("place") if etf_code else top_holdings


def _sort_by_fund_and_weight(df: DataFrame) -> DataFrame:
    # Including the id lets the sort split rows with equal weights across partitions, avoiding skew.
    return df.orderBy("etf_code", desc_nulls_last("weight_pct"), "id")
