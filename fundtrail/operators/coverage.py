"""Coverage of the holdings history: row counts, date ranges, gaps and data freshness per fund."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, lit, max_by

from fundtrail.functions.dates import weekdays_between
from fundtrail.functions.numbers import null_to_zero
from fundtrail.operators.snapshots import build_snapshot_calendar, count_snapshot_rows


def fund_dates(holdings: DataFrame, etf_code: str) -> DataFrame:
    """List one fund's pull dates with their row counts, newest first."""
    snapshot_counts = count_snapshot_rows(holdings.filter(col("etf_code") == etf_code))
    return snapshot_counts.select("date_of_pull", "num_holdings").orderBy(
        desc("date_of_pull")
    )


def all_dates(holdings: DataFrame) -> DataFrame:
    """List every snapshot with its row count, newest first."""
    snapshot_counts = count_snapshot_rows(holdings).select(
        "date_of_pull", "etf_code", "num_holdings"
    )
    return snapshot_counts.orderBy(desc("date_of_pull"), "etf_code")


def available_dates(holdings: DataFrame, etf_code: str | None = None) -> DataFrame:
    """Return `fund_dates` for `etf_code`, or `all_dates` if it is None or empty."""
    return fund_dates(holdings, etf_code) if etf_code else all_dates(holdings)


def table_stats(holdings: DataFrame) -> DataFrame:
    """Return the row count and date range as a single row; the dates are null for an empty history."""
    return holdings.agg(count("*").alias("total_records"), *_date_range())


def table_stats_from_sizes(snapshot_counts: DataFrame) -> DataFrame:
    """Compute `table_stats` from the result of `all_dates`, without rescanning the history."""
    return snapshot_counts.agg(
        null_to_zero(F.sum("num_holdings")).alias("total_records"), *_date_range()
    )


def fund_stats(holdings: DataFrame) -> DataFrame:
    """Return each fund's row count, exact number of pull dates and date range."""
    return fund_stats_from_sizes(count_snapshot_rows(holdings))


def fund_stats_from_sizes(snapshot_counts: DataFrame) -> DataFrame:
    """Compute `fund_stats` from the result of `all_dates`, without rescanning the history."""
    return snapshot_counts.groupBy("etf_code").agg(
        F.sum("num_holdings").alias("records"),
        count("*").alias("dates"),
        *_date_range()
    )


def fund_overview(
    snapshot_counts: DataFrame, top_ten: DataFrame, funds: DataFrame
) -> DataFrame:
    """Summarize data freshness for every fund, registered or not, from `all_dates` and `top_holdings`."""
    history_stats = snapshot_counts.groupBy("etf_code").agg(
        F.sum("num_holdings").alias("records"),
        F.max("date_of_pull").alias("last_date"),
        max_by("num_holdings", "date_of_pull").alias("latest_rows"),
    )
    top_weights = top_ten.groupBy("etf_code").agg(
        F.sum("weight_pct").alias("top_ten_weight")
    )
    registry = funds.select(
        "etf_code", col("name").alias("fund_name"), lit(True).alias("registered")
    )
    latest_pull_date = snapshot_counts.select(F.max("date_of_pull")).scalar()
    return (
        history_stats.join(top_weights, "etf_code", "left")
        .join(registry, "etf_code", "full")
        .select(
            "etf_code",
            col("registered").isNotNull().alias("registered"),
            "fund_name",
            null_to_zero("records").alias("records"),
            "last_date",
            datediff(latest_pull_date, "last_date").alias("days_behind"),
            null_to_zero("latest_rows").alias("latest_rows"),
            "top_ten_weight",
        )
    )


def missing_pull_dates(holdings: DataFrame) -> DataFrame:
    """Find gaps of one or more weekdays between a fund's consecutive pulls. Holidays count as weekdays."""
    gaps = build_snapshot_calendar(holdings).select(
        "etf_code",
        "previous_date",
        col("date_of_pull").alias("next_date"),
        weekdays_between(col("previous_date"), col("date_of_pull")).alias(
            "missed_weekdays"
        ),
    )
    return gaps.filter(col("missed_weekdays") > 0)


def _date_range() -> tuple[Column, Column]:
    return F.min("date_of_pull").alias("first_date"), F.max("date_of_pull").alias(
        "last_date"
    )
